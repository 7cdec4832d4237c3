"""Tables behind the charts: level pivots, folded hours, stacked offsets, season order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.functions.calendar import LEVELS
from blotter.operators.reshape import (
    fold_midnight, label_missing, order_seasons, pivot_levels, stack_levels,
)
from blotter.plans import reports as R
from blotter.plans.reports import level_counts

MISSING_BOROUGH = "MISSING BOROUGH"


def pivot_levels_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_levels(level_counts(spark, data_dir, ["year"], True), ["year"])


def pivot_levels_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = pivot_levels(level_counts(spark, data_dir, ["borough"], True), ["borough"])
    return label_missing(wide, "borough", MISSING_BOROUGH)


def pivot_levels_by_borough_year(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = pivot_levels(level_counts(spark, data_dir, ["borough", "year"], True),
                        ["borough", "year"])
    return label_missing(wide, "borough", MISSING_BOROUGH)


def pivot_levels_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = level_counts(spark, data_dir, ["season"], False).where(F.col("season").isNotNull())
    return pivot_levels(counts, ["season"])


def pivot_levels_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return pivot_levels(level_counts(spark, data_dir, ["hour"], False), ["hour"])


def hour_counts_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_midnight(level_counts(spark, data_dir, ["hour"], False))


def stacked_level_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return stack_levels(level_counts(spark, data_dir, ["year"], True), ["year"])


def season_report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_seasons(level_counts(spark, data_dir, ["season"], False))


# DuckDB statements of the results, built on the reports' statements.
def _pivot_sql(source: str, keys: str) -> str:
    cols = ", ".join(f"coalesce(sum(n) FILTER (WHERE level = '{lv}'), 0) AS {lv.lower()}"
                     for lv in LEVELS)
    return f"SELECT {keys}, {cols} FROM ({source}) GROUP BY {keys}"


PIVOT_LEVELS_BY_YEAR_SQL = _pivot_sql(R.COUNT_BY_YEAR_SQL, "year")
PIVOT_LEVELS_BY_BOROUGH_SQL = (
    f"SELECT CASE WHEN borough = '' THEN '{MISSING_BOROUGH}' ELSE borough END AS borough, "
    f"felony, misdemeanor, violation FROM ({_pivot_sql(R.COUNT_BY_BOROUGH_SQL, 'borough')})")
PIVOT_LEVELS_BY_BOROUGH_YEAR_SQL = (
    f"SELECT CASE WHEN borough = '' THEN '{MISSING_BOROUGH}' ELSE borough END AS borough, year, "
    f"felony, misdemeanor, violation FROM "
    f"({_pivot_sql(R.COUNT_BY_BOROUGH_YEAR_SQL, 'borough, year')})")
PIVOT_LEVELS_BY_SEASON_SQL = _pivot_sql(
    f"SELECT * FROM ({R.COUNT_BY_SEASON_SQL}) WHERE season IS NOT NULL", "season")
PIVOT_LEVELS_BY_HOUR_SQL = _pivot_sql(R.COUNT_BY_HOUR_SQL, "hour")
HOUR_COUNTS_FOLDED_SQL = (
    "SELECT level, CASE WHEN hour = 24 THEN 0 ELSE hour END AS hour, sum(n) AS n "
    f"FROM ({R.COUNT_BY_HOUR_SQL}) WHERE hour BETWEEN 0 AND 24 GROUP BY 1, 2")
STACKED_LEVEL_OFFSETS_SQL = (
    "SELECT level, year, n, coalesce(sum(n) OVER (PARTITION BY year ORDER BY level "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offset "
    f"FROM ({R.COUNT_BY_YEAR_SQL})")
SEASON_REPORT_ORDER_SQL = (
    "SELECT level, upper(season[1]) || season[2:] AS season, "
    "CAST(list_position(['spring', 'summer', 'fall', 'winter'], season) AS INTEGER) "
    f"AS season_rank, n FROM ({R.COUNT_BY_SEASON_SQL}) WHERE season IS NOT NULL")
