"""Run one job from the command line, for ``spark-submit`` or a local shell.

    python -m blotter reports.count_by_borough_year /data/extracts --show 20
    spark-submit blotter/__main__.py quality.complaint_quality_profile /data/extracts \
        --output /shared/results/profile

The job is named as ``<module>.<function>`` of ``blotter.plans``.  With
``--output`` the result is also saved there as Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import os
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="blotter", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job as <module>.<function>, e.g. reports.count_by_year")
    parser.add_argument("data_dir", help="folder holding the extracts")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="format of the extracts")
    parser.add_argument("--output", help="save the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    from blotter.session import build_session

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"blotter.plans.{module_name}"), function_name)
    spark = build_session(f"blotter {args.job}", conf={"spark.blotter.extractFormat": args.format})
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
