"""Large counts, constant series, unreadable lines and replaced files."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from blotter.functions.significance import correlation_p_value
from blotter.operators.series import spikes
from blotter.operators.spatial import assign_neighborhood
from blotter.operators.statistics import pearson
from blotter.plans import neighborhoods, reports, weather
from blotter.sources.count_files import read_count_lines, write_count_lines
from tests.conftest import data_dir
from tests.test_spatial import vertices


def test_spikes_with_a_hundred_million_rows_a_day(spark):
    days = spark.range(365).select(
        F.date_add(F.lit("2014-01-01").cast("date"), F.col("id").cast("int")).alias("date"),
        F.when(F.col("id") == 200, 900_000_000).otherwise(100_000_000 + F.col("id") % 7).cast("bigint").alias("n"))
    found = spikes(days).collect()
    assert [(str(r.date), r.kind) for r in found] == [("2014-07-20", "high")]


def test_constant_side_has_no_correlation(spark):
    rows = spark.range(5000).select((F.col("id") % 8).alias("g"), F.lit(0.1).alias("x"), F.rand(1).alias("y"))
    spread = rows.repartition(13)
    assert {r.r for r in spread.groupBy("g").agg(pearson("x", "y").alias("r")).collect()} == {None}


def test_small_p_values_keep_their_digits(spark):
    # With two degrees of freedom p = 1 - |r|; with four, p = (1 - |r|)^2 (2 + |r|) / 2.
    rows = spark.createDataFrame([(0.999999, 4), (0.9999, 6)], "r double, n bigint")
    got = [r.p for r in rows.select(correlation_p_value("r", "n").alias("p")).collect()]
    assert math.isclose(got[0], 1e-6, rel_tol=1e-6)
    assert math.isclose(got[1], 1e-8 * 2.9999 / 2, rel_tol=1e-6)


def test_count_lines_keep_line_breaks_and_reject_damage(spark, tmp_path):
    # Made-up keys with characters that could break a line.
    keys = ["A\nB", "back\\slash", "literal \\n", "O'NEIL", "cr\rend"]
    table = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, n bigint")
    write_count_lines(table, str(tmp_path / "counts"), ["key"])
    back = read_count_lines(spark, str(tmp_path / "counts"))
    assert {(r.key, r.n) for r in back.collect()} == {(k, i) for i, k in enumerate(keys)}
    (tmp_path / "bad").write_text("('A', 1)\n\n('B', x)\n")
    with pytest.raises(PySparkException, match="unreadable count line"):
        read_count_lines(spark, str(tmp_path / "bad")).collect()


def test_replaced_polygon_file_is_noticed(spark, tmp_path):
    path = str(tmp_path / "polygons")
    points = spark.createDataFrame([(1.0, 1.0)], "x double, y double")
    names = []
    for name in ("OLD", "NEWER"):
        vertices(spark).withColumn("nta_name", F.lit(name)).write.mode("overwrite").parquet(path)
        names += [r.neighborhood for r in assign_neighborhood(points, spark.read.parquet(path)).collect()]
    assert names == ["OLD", "NEWER"]


def test_borough_without_rows_gives_an_empty_slice(spark):
    assert neighborhoods.borough_slice(spark, data_dir("sf0.001"), "NOWHERE").count() == 0


def test_saved_slices_are_pruned_by_level_and_year(spark):
    table = neighborhoods.borough_slice(spark, data_dir("sf0.001"))
    plan = table.where("level = 'FELONY' AND year = 2010")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(level" in plan


def test_precinct_counts_add_up_to_the_yearly_counts(spark):
    by_precinct = reports.count_by_precinct_year(spark, data_dir("sf0.001")).groupBy("level", "year").agg(F.sum("n"))
    assert set(map(tuple, by_precinct.collect())) == set(
        map(tuple, reports.count_by_year(spark, data_dir("sf0.001")).select("level", "year", "n").collect()))


def test_lagged_correlation_has_one_row_per_measure(spark):
    rows = weather.weather_lagged_correlation(spark, data_dir("sf0.001")).collect()
    assert sorted(r.measure for r in rows) == ["precipitation", "temperature", "visibility"]
