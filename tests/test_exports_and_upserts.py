"""CSV exports give the same rows as Parquet; a stored table takes later versions only."""

from __future__ import annotations

from blotter.plans.quality import current_complaints
from blotter.sources.tables import COMPLAINT_COLUMNS, COMPLAINT_SCHEMA, read_complaints


def complaint(number: str, reported: str, offense: str) -> tuple:
    """A made-up complaint with three filled fields."""
    fields = {"cmplnt_num": number, "rpt_dt": reported, "ofns_desc": offense}
    return tuple(fields.get(c) for c in COMPLAINT_COLUMNS)


def test_quoted_export_fields(spark, tmp_path):
    rows = [complaint("1", "01/02/2014", 'THEFT, "GRAND"'), complaint("2", "01/03/2014", "ARSON")]
    path = tmp_path / "complaints.csv"
    quoted = [",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in r) for r in rows]
    path.write_text("\n".join([",".join(COMPLAINT_COLUMNS).upper(), *quoted]) + "\n")
    assert sorted(map(tuple, read_complaints(spark, str(path)).collect())) == rows


def test_second_run_updates_the_stored_table(spark, tmp_path):
    batches = [
        [complaint("1", "01/02/2014", "ARSON"), complaint("2", "05/01/2014", "THEFT")],
        [complaint("1", "02/02/2014", "BURGLARY"), complaint("2", "04/01/2014", "STALE"), complaint("3", "01/01/2014", "NEW")],
    ]
    for i, rows in enumerate(batches):
        folder = tmp_path / str(i)
        spark.createDataFrame(rows, COMPLAINT_SCHEMA).write.parquet(str(folder / "complaints.parquet"))
        current = current_complaints(spark, str(folder), store=str(tmp_path / "store"))
    assert {r.cmplnt_num: r.ofns_desc for r in current.collect()} == {"1": "BURGLARY", "2": "THEFT", "3": "NEW"}
