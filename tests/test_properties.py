"""Properties: totals are preserved, statuses cover every row, partitioning does not matter."""

from __future__ import annotations

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from blotter.operators.counts import count_by, with_report_key
from blotter.operators.quality import status_counts
from blotter.operators.spatial import assign_neighborhood
from blotter.plans.common import typed_complaints_of
from blotter.sources import tables
from tests.conftest import data_dir
from tests.test_spatial import vertices


def test_reports_preserve_totals(spark):
    typed = typed_complaints_of(spark, data_dir("odd"))
    text = F.col("level")
    felony = text.contains("FELONY")
    misdemeanor = text.contains("MISDEMEANOR") & ~felony
    violation = text.contains("VIOLATION") & ~felony & ~text.contains("MISDEMEANOR")
    conditions = {"FELONY": felony, "MISDEMEANOR": misdemeanor, "VIOLATION": violation}
    dated = typed.where(F.col("report_date").isNotNull())
    for dims, dated_only in [(["year"], True), (["hour"], False), (["season", "location"], False)]:
        counts = count_by(typed, dims, dated_only)
        per_level = {r.level: r.n
                     for r in counts.groupBy("level").agg(F.sum("n").alias("n")).collect()}
        source = dated if dated_only else typed
        for level, condition in conditions.items():
            assert per_level.get(level, 0) == source.where(condition).count()


def test_statuses_cover_every_row_and_ignore_partitioning(spark):
    raw = tables.complaints(spark, data_dir("odd"))
    rows = raw.count()
    one = {(r.column_name, r.status): r.n for r in status_counts(raw.coalesce(1)).collect()}
    many = {(r.column_name, r.status): r.n for r in status_counts(raw.repartition(13)).collect()}
    assert one == many
    totals = {}
    for (column, _), n in one.items():
        totals[column] = totals.get(column, 0) + n
    assert len(totals) == 22 and set(totals.values()) == {rows}


def test_report_keys(spark):
    counts = spark.createDataFrame([("BRONX", 2012, 3, None), (None, 2006, 11, 7)],
                                   "borough string, year int, month int, hour int")
    got = [r.key for r in with_report_key(counts, ["borough", "year"]).collect()]
    assert got == ["BRONX_2012", "_2006"]
    got = [r.key for r in with_report_key(counts, ["month", "year", "hour"]).collect()]
    assert got == ["03_2012_", "11_2006_07"]


coordinate = st.integers(min_value=-4, max_value=24).map(float) | st.floats(
    min_value=-4, max_value=24, allow_nan=False, allow_infinity=False)


@settings(max_examples=8, deadline=None)
@given(points=st.lists(st.tuples(coordinate, coordinate), min_size=1, max_size=30),
       cell=st.sampled_from([0.5, 2.0, 6.0, 50.0]))
def test_one_row_per_point_at_any_cell_size(spark, points, cell):
    pts = spark.createDataFrame(points, "x double, y double")
    tagged = assign_neighborhood(pts, vertices(spark), cell_size=cell)
    coarse = assign_neighborhood(pts, vertices(spark), cell_size=1000.0)
    got = sorted(map(tuple, tagged.collect()), key=repr)
    assert len(got) == len(points)
    assert got == sorted(map(tuple, coarse.collect()), key=repr)
