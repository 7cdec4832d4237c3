"""The command-line entry runs a named job and saves its result."""

from __future__ import annotations

import os
import tempfile

from blotter.__main__ import main
from tests.conftest import data_dir


def test_cli_runs_a_job_and_saves_it(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="blotter-cli-"), "felonies")
    assert main(["reports.felonies_by_borough_year", data_dir("sf0.001"), "--output", out]) == 0
    saved = spark.read.parquet(out)
    assert saved.columns == ["borough", "year", "n"] and saved.count() > 0
