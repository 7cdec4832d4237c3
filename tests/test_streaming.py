"""Incremental jobs over small landing folders built by the tests."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest

from blotter.sources.tables import COMPLAINT_SCHEMA, INSPECTION_SCHEMA
from blotter.streaming import jobs
from blotter.streaming.store import newest, publisher
from tests.test_spatial import vertices


def complaint(num, fr, rpt, level="FELONY"):
    row = {c.name: None for c in COMPLAINT_SCHEMA}
    row.update(cmplnt_num=num, cmplnt_fr_dt=fr, rpt_dt=rpt, law_cat_cd=level)
    return tuple(row[c.name] for c in COMPLAINT_SCHEMA)


def inspection(camis, boro, date, kind="Pre-permit (Operational) / Initial Inspection"):
    row = {c.name: None for c in INSPECTION_SCHEMA}
    row.update(camis=camis, boro=boro, inspection_date=date, inspection_type=kind)
    return tuple(row[c.name] for c in INSPECTION_SCHEMA)


def land(spark, rows, schema, landing):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)


def folders():
    root = tempfile.mkdtemp(prefix="blotter-stream-")
    return [os.path.join(root, p) for p in ("landing", "checkpoint", "store")]


def test_daily_counts_survive_a_restart_and_count_late_rows(spark):
    landing, checkpoint, store = folders()
    # made-up complaints; the second batch holds a row a year late
    land(spark, [complaint("1", "1/1/2012", "1/2/2012"), complaint("2", "1/1/2012", "1/1/2012")],
         COMPLAINT_SCHEMA, landing)
    first = {tuple(r) for r in jobs.daily_counts_stream(spark, landing, checkpoint, store).collect()}
    assert first == {(datetime.date(2012, 1, 1), 2)}
    land(spark, [complaint("3", "1/1/2012", "1/5/2013"), complaint("4", "", "3/3/2013")],
         COMPLAINT_SCHEMA, landing)
    again = jobs.daily_counts_stream(spark, landing, checkpoint, store)
    assert {tuple(r) for r in again.collect()} == {(datetime.date(2012, 1, 1), 3),
                                                   (datetime.date(2013, 3, 3), 1)}
    # nothing new: a rerun changes nothing
    rerun = jobs.daily_counts_stream(spark, landing, checkpoint, store)
    assert {tuple(r) for r in rerun.collect()} == {tuple(r) for r in again.collect()}


def test_yearly_totals_and_quality_profile_streams(spark):
    landing, checkpoint, store = folders()
    land(spark, [complaint("1", "1/1/2012", "1/2/2012"), complaint("2", "x", "2/2/2013", "felony")],
         COMPLAINT_SCHEMA, landing)
    land(spark, [complaint("3", "1/1/2012", "bad")], COMPLAINT_SCHEMA, landing)
    totals = jobs.yearly_level_totals_stream(spark, landing, checkpoint, store)
    assert {tuple(r) for r in totals.collect()} == {(2012, "FELONY", 1), (2013, "felony", 1)}
    _, checkpoint2, store2 = folders()
    profile = {(r.column_name, r.status): r.n for r in
               jobs.quality_profile_stream(spark, landing, checkpoint2, store2).collect()}
    assert profile[("cmplnt_fr_dt", "VALID")] == 2 and profile[("cmplnt_fr_dt", "NULL")] == 1
    assert profile[("rpt_dt", "VALID")] == 2 and profile[("rpt_dt", "NULL")] == 1
    assert sum(n for (c, _), n in profile.items() if c == "law_cat_cd") == 3


def test_new_restaurants_move_when_an_earlier_visit_arrives(spark):
    landing, checkpoint, store = folders()
    # made-up inspections: restaurant 7 first seen in 2014, then a 2012 visit arrives late
    land(spark, [inspection("7", "QUEENS", "05/05/2014"), inspection("8", "BRONX", "01/01/2013"),
                 inspection("9", "BRONX", None)], INSPECTION_SCHEMA, landing)
    first = jobs.new_restaurants_stream(spark, landing, checkpoint, store)
    assert {tuple(r) for r in first.collect()} == {("QUEENS", 2014, 1), ("BRONX", 2013, 1)}
    land(spark, [inspection("7", "BROOKLYN", "03/03/2012"), inspection("8", "BRONX", "01/01/2015"),
                 inspection("9", "BRONX", "2/2/2016", "Routine Inspection / Initial Inspection")],
         INSPECTION_SCHEMA, landing)
    second = jobs.new_restaurants_stream(spark, landing, checkpoint, store)
    assert {tuple(r) for r in second.collect()} == {("BROOKLYN", 2012, 1), ("BRONX", 2013, 1)}


def test_a_stop_between_saving_and_committing_a_batch(spark, monkeypatch):
    landing, checkpoint, store = folders()
    land(spark, [complaint("1", "1/1/2012", "1/2/2012")], COMPLAINT_SCHEMA, landing)
    assert jobs.daily_counts_stream(spark, landing, checkpoint, store).count() == 1
    land(spark, [complaint("2", "1/1/2012", "1/2/2012"), complaint("3", "1/3/2012", "1/3/2012")],
         COMPLAINT_SCHEMA, landing)

    def stopping(path, shape=None):
        def publish(result, batch_id):
            publisher(path, shape)(result, batch_id)
            raise RuntimeError("stopped")
        return publish

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "publisher", stopping)
        with pytest.raises(Exception, match="stopped"):
            jobs.daily_counts_stream(spark, landing, checkpoint, store)
    want = {(datetime.date(2012, 1, 1), 2), (datetime.date(2012, 1, 3), 1)}
    for _ in range(2):
        assert {tuple(r) for r in jobs.daily_counts_stream(spark, landing, checkpoint, store).collect()} == want


def test_newest_complete_result_is_read(spark):
    store, schema = tempfile.mkdtemp(), "k string, n bigint"
    assert newest(spark, store, schema).count() == 0
    save = publisher(store)
    for batch_id, rows in enumerate([[("a", 1), ("b", 5)], [("a", 2)], [("a", 3), ("c", 2)]]):
        save(spark.createDataFrame(rows, schema), batch_id)
    save(spark.createDataFrame([("a", 3), ("c", 2)], schema), 2)     # a replayed batch
    os.mkdir(os.path.join(store, "batch-000000000003-unfinished"))
    assert {tuple(r) for r in newest(spark, store, schema).collect()} == {("a", 3), ("c", 2)}


def test_arriving_complaints_are_tagged_once(spark):
    landing, checkpoint, store = folders()
    places = {"1": ("2", "2", "Square"), "2": ("12", "3", "Triangle"), "3": ("5", "5", None), "4": (None, "1", None)}
    at = {c.name: i for i, c in enumerate(COMPLAINT_SCHEMA)}
    for number, (x, y, _) in places.items():
        row = list(complaint(number, "1/1/2012", "1/2/2012"))
        row[at["x_coord_cd"]], row[at["y_coord_cd"]] = x, y
        land(spark, [tuple(row)], COMPLAINT_SCHEMA, landing)
        tagged = jobs.neighborhood_tagging_stream(spark, landing, vertices(spark), checkpoint, store)
    got = [(r.cmplnt_num, r.level, r.year, r.neighborhood) for r in tagged.collect()]
    assert sorted(got) == [(k, "FELONY", 2012, v[2]) for k, v in places.items() if v[0]]
