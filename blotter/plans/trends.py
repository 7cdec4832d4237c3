"""Daily trend jobs: the series by event date, yearly statistics and unusual days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.functions.calendar import FIRST_VALID_YEAR, LAST_VALID_YEAR
from blotter.operators.counts import filter_years
from blotter.operators.series import daily_counts as daily_series
from blotter.operators.series import spikes, yearly_moments
from blotter.plans.common import COMPLAINTS_CTE
from blotter.session import new_output_dir
from blotter.sources import tables
from blotter.sources.count_files import read_daily_count_lines, write_count_lines
from blotter.sources.sinks import write_sorted


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per event date over all years, saved as the daily series."""
    series = daily_series(tables.complaints(spark, data_dir))
    return write_sorted(series, new_output_dir(spark, "daily_counts"), ["date"])


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days present, mean and population standard deviation of daily counts per year."""
    series = daily_series(tables.complaints(spark, data_dir))
    return yearly_moments(series).select("year", "days", "mean", "sd")


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days more than three standard deviations from their year's mean."""
    return spikes(daily_series(tables.complaints(spark, data_dir)), 3)


def trend_report(daily: DataFrame) -> DataFrame:
    """One row per year: its days, their mean and deviation, and its unusually low and high days."""
    def days(kind: str):
        found = F.collect_list(F.when(F.col("kind") == kind, F.struct("date", "n")))
        return F.array_sort(found).alias(f"{kind}_days")

    unusual = spikes(daily, 3).groupBy("year").agg(days("low"), days("high"))
    years = yearly_moments(daily).select("year", "days", "mean", "sd").join(unusual, "year", "left")
    none = F.array().cast("array<struct<date:date,n:bigint>>")
    return years.select("year", "days", "mean", "sd", *[F.coalesce(c, none).alias(c) for c in ("low_days", "high_days")])


def saved_daily_trend_report(spark: SparkSession, data_dir: str, first_year: int = FIRST_VALID_YEAR,
                             last_year: int = LAST_VALID_YEAR) -> DataFrame:
    """Save the daily series as text, one folder per year, and report each year from these files alone."""
    series = filter_years(daily_series(tables.complaints(spark, data_dir)), "date", first_year, last_year)
    lines = series.select(F.year("date").alias("year"), F.date_format("date", "MM/dd/yyyy").alias("day"), "n")
    path = new_output_dir(spark, "daily_count_files")
    write_count_lines(lines, path, ["day"], folder_by="year")
    return trend_report(read_daily_count_lines(spark, path))


def daily_spikes_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusual days of each borough, against that borough's own year."""
    raw = tables.complaints(spark, data_dir).withColumn(
        "borough", F.coalesce(F.col("boro_nm"), F.lit("")))
    found = spikes(daily_series(raw, ["borough"]), 3, ["borough"])
    return found.select("borough", "date", "n", "mean", "sd", "kind")


def approx_daily_count_quantiles(spark: SparkSession, data_dir: str,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily counts per year.

    ``percentile_approx`` keeps a bounded sketch per year, so no year's days
    are gathered in one place; with ``accuracy`` 10000 the rank error is at
    most 1/10000 of the days, and every answer is one of the observed counts.
    """
    series = daily_series(tables.complaints(spark, data_dir))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (series.groupBy(F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
            .select("year", "days",
                    *[F.col("q")[i].cast("double").alias(n)
                      for i, n in enumerate(["q50", "q90", "q99"])]))


_DAILY = f"WITH {COMPLAINTS_CTE}, d AS (SELECT edate AS date, count(*) AS n FROM c " \
         "WHERE edate IS NOT NULL GROUP BY 1)"
DAILY_COUNTS_SQL = _DAILY + " SELECT date, n FROM d"
DAILY_STATS_SQL = (_DAILY + " SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS days, "
                   "avg(n) AS mean, stddev_pop(n) AS sd FROM d GROUP BY 1")
DAILY_SPIKES_SQL = (
    _DAILY + ", m AS (SELECT year(date) AS y, count(*) AS nn, sum(n) AS s, sum(n * n) AS q, "
    "avg(n) AS mean, stddev_pop(n) AS sd FROM d GROUP BY 1) "
    "SELECT date, CAST(y AS INTEGER) AS year, n, mean, sd, "
    "CASE WHEN n * nn > s THEN 'high' ELSE 'low' END AS kind FROM d JOIN m ON year(date) = y "
    "WHERE (nn * n - s)::HUGEINT * (nn * n - s) > 9 * (nn::HUGEINT * q - s::HUGEINT * s)")
DAILY_SPIKES_BY_BOROUGH_SQL = (
    f"WITH {COMPLAINTS_CTE}, d AS (SELECT coalesce(boro_nm, '') AS borough, edate AS date, "
    "count(*) AS n FROM c WHERE edate IS NOT NULL GROUP BY 1, 2), "
    "m AS (SELECT borough AS b, year(date) AS y, count(*) AS nn, sum(n) AS s, sum(n * n) AS q, "
    "avg(n) AS mean, stddev_pop(n) AS sd FROM d GROUP BY 1, 2) "
    "SELECT borough, date, n, mean, sd, CASE WHEN n * nn > s THEN 'high' ELSE 'low' END AS kind "
    "FROM d JOIN m ON borough = b AND year(date) = y "
    "WHERE (nn * n - s)::HUGEINT * (nn * n - s) > 9 * (nn::HUGEINT * q - s::HUGEINT * s)")
_DAYS = "coalesce(list({'date': date, 'n': n} ORDER BY date) FILTER (WHERE kind = '%s'), []) AS %s_days"
SAVED_DAILY_TREND_REPORT_SQL = (
    f"SELECT y.year, days, y.mean, y.sd, {_DAYS % ('low', 'low')}, {_DAYS % ('high', 'high')} "
    f"FROM ({DAILY_STATS_SQL}) y LEFT JOIN ({DAILY_SPIKES_SQL}) s ON s.year = y.year GROUP BY ALL")
