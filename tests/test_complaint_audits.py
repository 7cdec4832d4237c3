"""Hand-worked cases of the jobs that audit, clean and place complaints."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from blotter.operators.spatial import nearest_polygon
from blotter.plans import cleaning, hours, near_repeats, revisions
from tests.conftest import data_dir


def test_hours_between_start_and_end(spark):
    clock = 3600
    rows = [("a", 23 * clock, 25 * clock),                 # one hour before midnight, one after
            ("b", 5 * clock, 5 * clock + 48 * clock),      # two whole days: every hour the same
            ("c", 7 * clock + 60, None), ("d", 9 * clock, 8 * clock)]
    table = spark.createDataFrame(rows, "who string, start bigint, end bigint")
    found = {}
    for r in hours.hour_shares(table, ["who"]).collect():
        found.setdefault(r.who, {})[r.hour] = (round(r.n, 9), r.n_start)
    assert all(len(by_hour) == 24 for by_hour in found.values())
    assert {h: v for h, v in found["a"].items() if v != (0, 0)} == {23: (0.5, 1), 0: (0.5, 0)}
    assert {v[0] for v in found["b"].values()} == {round(1 / 24, 9)}
    assert found["c"][7] == (1, 1) and found["d"][9] == (1, 1)


def test_near_repeats_of_four_events(spark):
    rows = [("2010-01-01", 0.0, 0.0), ("2010-01-01", 0.0, 0.0), ("2010-01-11", 300.0, 400.0), ("2010-12-01", 9e5, 0.0),
            ("2011-01-01", 0.0, 0.0)]                      # alone in its year
    events = spark.createDataFrame(rows, "date string, x double, y double").withColumn("date", F.to_date("date"))
    found = {(r.max_feet, r.max_days): (r.pairs, r.expected) for r in near_repeats.near_repeats(events).collect()}
    # Six pairs: one at 0 feet and days, two at 500 feet and 10 days, three far apart.
    assert len(found) == 9
    assert found[400, 7] == (1, 1 * 1 / 6) and found[800, 14] == (2, 2 * 2 / 6) and found[1200, 28] == (0, 0)


def test_nearest_polygon_at_any_distance(spark):
    square = [(0, 0), (0, 100), (100, 100), (100, 0), (0, 0)]
    rows = [(p, name, 1, 0, seq, float(x + shift), float(y)) for p, name, shift in [(2, "west", 0), (1, "east", 100)]
            for seq, (x, y) in enumerate(square)]
    vertices = spark.createDataFrame(rows, "polygon_id bigint, nta_name string, part int, ring int, seq int, x double, y double")
    places = spark.createDataFrame([(-30.0, 50.0), (100.0, 140.0), (100.0, 50.0), (-9000.0, 50.0), (5e6, 100.0)], "x double, y double")
    assert {r.x + r.y: (r.neighborhood, r.distance) for r in nearest_polygon(places, vertices).collect()} == {
        20: ("west", 30), 240: ("east", 40), 150: ("east", 0), -8950: ("west", 9000), 5000100: ("east", 5e6 - 200)}


def test_revisions_lead_to_the_current_row(spark):
    rows = [("1", "01/01/2010", "A", None), ("1", "01/01/2010", "A", None), ("1", "02/01/2010", "A", ""), ("1", "1/2/2010", "B", None),
            ("2", "01/01/2010", "A", None), ("2", "01/01/2010", "A", None)]
    table = spark.createDataFrame(rows, "cmplnt_num string, rpt_dt string, ofns_desc string, boro_nm string")
    assert {tuple(r) for r in revisions.changes_between_versions(table).collect()} == {
        ("1", 2, "rpt_dt", "01/01/2010", "1/2/2010"), ("1", 2, "ofns_desc", "A", "B"), ("1", 3, "rpt_dt", "1/2/2010", "02/01/2010"),
        ("1", 3, "ofns_desc", "B", "A"), ("1", 3, "boro_nm", None, "")}


def test_cleaned_and_quarantined_complaints_are_all_complaints(spark):
    folder = data_dir("odd")
    clean = cleaning.cleaned_complaints(spark, folder)
    saved = os.path.dirname(clean.inputFiles()[0])
    aside = spark.read.parquet(os.path.join(os.path.dirname(saved), "quarantine"))
    numbers = spark.read.parquet(os.path.join(folder, "complaints.parquet")).select("cmplnt_num").distinct()
    kept = clean.select(F.col("complaint_id").alias("cmplnt_num")).unionByName(aside.select("cmplnt_num"))
    assert aside.where("reason = ''").count() == 0 < aside.count()
    assert kept.count() == numbers.count() == kept.distinct().count()


def test_rules_are_applied_once_to_saved_texts(spark, tmp_path, monkeypatch):
    """Made-up complaints; typing, quarantine and neighborhoods all read the texts that passed."""
    row = dict.fromkeys(cleaning.tables.COMPLAINT_COLUMNS) | {"cmplnt_num": "1", "rpt_dt": "02/03/2012", "boro_nm": "NOWHERE"}
    made = spark.createDataFrame([tuple(row.values())], cleaning.tables.COMPLAINT_SCHEMA)
    corners = spark.createDataFrame([(1, "Q", "Hill", 4, "Queens", "081", 1.0, 1.0, 0, 0, i, x, y) for i, (x, y) in enumerate(
        [(0.0, 0.0), (9.0, 0.0), (9.0, 9.0), (0.0, 0.0)])], cleaning.tables.VERTEX_SCHEMA)
    made.write.parquet(str(tmp_path / "complaints.parquet"))
    corners.write.parquet(str(tmp_path / "nta_vertices.parquet"))
    monkeypatch.setattr(cleaning, "new_output_dir", lambda *a: str(tmp_path / "out"))
    assert cleaning.cleaned_complaints(spark, str(tmp_path)).count() == 0
    saved = spark.read.parquet(str(tmp_path / "out" / "valid")).first()
    assert (saved.cmplnt_num, saved.rpt_dt, saved.boro_nm) == ("1", "02/03/2012", None)
