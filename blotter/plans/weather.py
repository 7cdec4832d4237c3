"""Daily complaint counts against station weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.functions.calendar import LEVELS, offense_level
from blotter.functions.quality import BOROUGHS
from blotter.operators.counts import filter_years
from blotter.operators.regression import least_squares
from blotter.operators.series import daily_counts as daily_series
from blotter.operators.statistics import pairs, pearson
from blotter.operators.typed import typed_weather
from blotter.plans.common import COMPLAINTS_CTE
from blotter.session import new_output_dir
from blotter.sources import tables
from blotter.sources.sinks import write_table

# The station whose record is complete enough to pair with every day.
MAIN_STATION = "990101"
MEASURES = ["temperature", "visibility", "precipitation"]
# What stands for a missing value of each measure.
MISSING_WEATHER = {"temperature": 9999.9, "visibility": 999.9, "precipitation": 99.99}


def weather_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily weather, one row per station and day."""
    return typed_weather(tables.weather_days(spark, data_dir))


def station_days(spark: SparkSession, data_dir: str, station: str = MAIN_STATION) -> DataFrame:
    return weather_typed(spark, data_dir).where(F.col("stn") == station).drop("stn")


def pair_with_weather(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner pairing on date.

    The weather side holds one row per day of one station (a few thousand
    rows per decade).  No hint is given: adaptive execution measures both
    sides after their aggregates and broadcasts the weather side when it is
    under the broadcast threshold, else joins by shuffling on the date.
    """
    return daily.join(weather, "date")


def daily_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = daily_series(tables.complaints(spark, data_dir))
    joined = pair_with_weather(daily, station_days(spark, data_dir))
    return joined.select("date", "n", *MEASURES)


def _long(joined: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key, date and measure, so all measures share one aggregate."""
    return joined.unpivot([*keys, "n"], MEASURES, "measure", "value")


def _correlate(long: DataFrame, keys: list[str]) -> DataFrame:
    return (long.groupBy(*keys, "measure")
            .agg(pairs("n", "value").alias("n_days"), pearson("n", "value").alias("r")))


def weather_crime_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of daily counts with each weather measure over all paired days."""
    return _correlate(_long(daily_weather_join(spark, data_dir), []), [])


def borough_weather_panel(spark: SparkSession, data_dir: str, first_year: int = 2006, last_year: int = 2015) -> DataFrame:
    """Complaints per level, borough and day with complete weather; days without complaints count 0."""
    complete = F.lit(True)
    for measure, missing in MISSING_WEATHER.items():
        complete = complete & (F.col(measure) != missing)
    days = filter_years(station_days(spark, data_dir), "date", first_year, last_year).where(complete)
    raw = tables.spread(tables.complaints(spark, data_dir)).where(F.col("boro_nm").isin(BOROUGHS))
    counts = daily_series(raw.withColumns({"level": offense_level("law_cat_cd"), "borough": F.col("boro_nm")}), ["level", "borough"])
    grid = (days.withColumn("level", F.explode(F.array(*map(F.lit, LEVELS))))
            .withColumn("borough", F.explode(F.array(*map(F.lit, BOROUGHS)))))
    return grid.join(counts, ["level", "borough", "date"], "left").select(
        "level", "borough", "date", F.coalesce("n", F.lit(0)).alias("n"), *MEASURES,
        F.year("date").alias("year"), F.month("date").alias("month"), F.dayofweek("date").alias("weekday"))


def daily_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of each weather measure on a borough's complaints of a day, with borough, year, month and weekday fixed."""
    panel = write_table(borough_weather_panel(spark, data_dir), new_output_dir(spark, "borough_weather_panel"))
    terms = least_squares(panel, "n", MEASURES, ["borough", "year", "month", "weekday"], "level")
    return terms.where(F.col("term").isin(MEASURES)).select(
        "level", F.col("term").alias("measure"), "n_obs", "estimate", "std_error", "t_value", "ci_low", "ci_high")


def weather_lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of daily counts with each weather measure of the day before."""
    before = station_days(spark, data_dir).withColumn("date", F.date_add("date", 1))
    joined = pair_with_weather(daily_series(tables.complaints(spark, data_dir)), before)
    return _correlate(_long(joined.select("date", "n", *MEASURES), []), [])


def weather_correlation_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = daily_weather_join(spark, data_dir).withColumn("year", F.year("date"))
    return _correlate(_long(joined, ["year"]), ["year"])


def weather_correlation_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of each level's daily counts with each weather measure."""
    raw = tables.complaints(spark, data_dir).withColumn("level", offense_level("law_cat_cd"))
    daily = daily_series(raw.where(F.col("level").isNotNull()), ["level"])
    joined = pair_with_weather(daily, station_days(spark, data_dir))
    return _correlate(_long(joined, ["level"]), ["level"])


# DuckDB statements of the results.
_TYPED_WEATHER = (
    "SELECT stn, date, temperature, visibility, precipitation FROM (SELECT stn, "
    "CASE WHEN regexp_matches(replace(yearmoda, ' ', ''), '^[0-9]{8}$') "
    "THEN try_strptime(replace(yearmoda, ' ', ''), '%Y%m%d')::DATE END AS date, "
    + ", ".join(
        f"CASE WHEN regexp_matches({e}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') "
        f"THEN TRY_CAST({e} AS DOUBLE) END AS {name}"
        for e, name in [("replace(temp, ' ', '')", "temperature"),
                        ("replace(visib, ' ', '')", "visibility"),
                        ("left(replace(prcp, ' ', ''), length(replace(prcp, ' ', '')) - 1)",
                         "precipitation")])
    + ", row_number() OVER (PARTITION BY stn, yearmoda) AS rn FROM weather_days) WHERE rn = 1")
WEATHER_TYPED_SQL = _TYPED_WEATHER
_DAILY_WEATHER = (
    f"WITH {COMPLAINTS_CTE}, d AS (SELECT edate AS date, count(*) AS n FROM c "
    f"WHERE edate IS NOT NULL GROUP BY 1), w AS ({_TYPED_WEATHER}), "
    f"j AS (SELECT d.date, n, temperature, visibility, precipitation FROM d JOIN w "
    f"ON d.date = w.date AND w.stn = '{MAIN_STATION}')")
DAILY_WEATHER_JOIN_SQL = _DAILY_WEATHER + " SELECT * FROM j"


def _corr_sql(keys: str, source: str) -> str:
    parts = " UNION ALL ".join(
        f"SELECT {keys}'{m}' AS measure, n, {m} AS v FROM {source}" for m in MEASURES)
    return (f"SELECT {keys}measure, count(v) AS n_days, "
            "CASE WHEN count(v) < 2 OR var_pop(v) = 0 OR var_pop(CASE WHEN v IS NOT NULL THEN n END) = 0 "
            "THEN NULL ELSE corr(n, v) END AS r "
            f"FROM ({parts}) GROUP BY {keys}measure")


WEATHER_CRIME_CORRELATION_SQL = _DAILY_WEATHER + " " + _corr_sql("", "j")
WEATHER_CORRELATION_BY_YEAR_SQL = (
    _DAILY_WEATHER + ", jy AS (SELECT CAST(year(date) AS INTEGER) AS year, * FROM j) "
    + _corr_sql("year, ", "jy"))
WEATHER_CORRELATION_BY_LEVEL_SQL = (
    f"WITH {COMPLAINTS_CTE}, d AS (SELECT lvl AS level, edate AS date, count(*) AS n FROM c "
    f"WHERE edate IS NOT NULL AND lvl IS NOT NULL GROUP BY 1, 2), w AS ({_TYPED_WEATHER}), "
    f"j AS (SELECT level, d.date, n, temperature, visibility, precipitation FROM d JOIN w "
    f"ON d.date = w.date AND w.stn = '{MAIN_STATION}') " + _corr_sql("level, ", "j"))
