"""Counts of revised complaints equal a recount after every batch."""

from __future__ import annotations

import random

import pytest

from blotter.plans import revisions
from blotter.sources.tables import COMPLAINT_COLUMNS, COMPLAINT_SCHEMA, complaints
from tests.conftest import assert_same_rows, data_dir, duck

LEVELS = ["FELONY", "VIOLATION", "ATTEMPTED FELONY", "felony", None]


def made_up_complaints(rows: int) -> list[tuple]:
    """Complaints with few numbers, so that most are revised several times."""
    pick, out = random.Random(4), []
    for _ in range(rows):
        fields = {"cmplnt_num": str(pick.randrange(rows // 5)), "law_cat_cd": pick.choice(LEVELS),
                  "boro_nm": pick.choice(["BRONX", "QUEENS", None]), "ofns_desc": pick.choice("AB"),
                  "rpt_dt": pick.choice(["1/2/2014", "3/4/2014", "01/02/2015", "02/31/2015", None])}
        out.append(tuple(fields.get(c) for c in COMPLAINT_COLUMNS))
    return out


def recount(seen: list[tuple]):
    con = duck(data_dir("odd"))
    con.execute("CREATE OR REPLACE TABLE rows AS SELECT * FROM complaints LIMIT 0")
    con.executemany(f"INSERT INTO rows VALUES ({', '.join('?' * len(COMPLAINT_COLUMNS))})", seen)
    con.execute("CREATE OR REPLACE VIEW complaints AS SELECT * FROM rows")
    return con


def test_counts_after_every_batch(spark, tmp_path):
    rows = made_up_complaints(300)
    seen, falls, before = [], 0, {}
    for start, end in ((0, 100), (100, 180), (40, 120), (180, 300), (0, 300)):
        seen += rows[start:end]
        counts = revisions.refresh_counts(spark.createDataFrame(rows[start:end], COMPLAINT_SCHEMA), str(tmp_path), compact_after=2)
        assert_same_rows(counts, recount(seen), revisions.CURRENT_COUNTS_SQL)
        now = {tuple(r)[:3]: r.n for r in counts.collect()}
        falls += sum(now.get(group, 0) < n for group, n in before.items())
        before = now
    assert falls                                     # revisions took complaints out of groups


def test_a_stop_between_rows_and_counts(spark, tmp_path, monkeypatch):
    rows = made_up_complaints(120)
    first, second = (spark.createDataFrame(part, COMPLAINT_SCHEMA) for part in (rows[:60], rows[60:]))
    revisions.refresh_counts(first, str(tmp_path))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(revisions, "bring_up_to_date", stop)
        revisions.refresh_counts(second, str(tmp_path))
    counts = revisions.refresh_counts(second, str(tmp_path))       # the same batch again
    assert_same_rows(counts, recount(rows), revisions.CURRENT_COUNTS_SQL)


def test_given_complaints(spark, tmp_path):
    table = complaints(spark, data_dir("odd"))
    revisions.refresh_counts(table.where("rpt_dt LIKE '%2014'"), str(tmp_path))
    assert_same_rows(revisions.refresh_counts(table, str(tmp_path)), duck(data_dir("odd")), revisions.CURRENT_COUNTS_SQL)
