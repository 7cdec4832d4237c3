"""At which hours offenses happen, when only the first and last possible moment are known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from blotter.functions.calendar import event_date, offense_level
from blotter.functions.parsing import text_key
from blotter.functions.quality import VALID, time_status, with_parts
from blotter.plans.common import LEVEL_SQL, mdy_sql
from blotter.plans.quality import STATUS_SQL
from blotter.sources import tables

HOUR, DAY = 3600, 86400


def moment(date: str, time: str) -> Column:
    """Seconds since 1970-01-01 of a readable date and time; ``24:00:00`` is the midnight that ends the date."""
    parts = F.split(text_key(time), ":")
    h, m, s = (F.get(parts, i).try_cast("bigint") for i in range(3))
    clock = F.when(F.col(time) == "24:00:00", F.lit(DAY)).when(time_status(time) == VALID, h * HOUR + m * 60 + s)
    return F.unix_date(event_date(date)).cast("bigint") * DAY + clock


def time_in_hour(moment: Column, hour: int) -> Column:
    """Seconds that clock hour ``hour`` took from 1970-01-01 until ``moment``."""
    today = F.pmod(moment, F.lit(DAY)) - hour * HOUR
    return F.floor(moment / DAY) * HOUR + F.greatest(F.lit(0), F.least(F.lit(HOUR), today))


def hour_shares(spans: DataFrame, by: list[str]) -> DataFrame:
    """(``by``, hour, n, n_start) of (``by``, start, end) rows in seconds.

    Each row counts 1, spread over the clock hours between its start and end.
    A span of many years costs no more than one of minutes, and the 24 sums
    are reduced inside each task before anything is shuffled.
    """
    spread = F.col("end") > F.col("start")
    starts = F.floor(F.pmod("start", F.lit(DAY)) / HOUR)
    sums = []
    for hour in range(24):
        share = (time_in_hour(F.col("end"), hour) - time_in_hour(F.col("start"), hour)) / (F.col("end") - F.col("start"))
        sums += [F.sum(F.when(spread, share).otherwise((starts == hour).cast("double"))).alias(f"n{hour}"),
                 F.count_if(starts == hour).alias(f"s{hour}")]
    hours = F.array(*[F.struct(F.lit(h).alias("hour"), F.col(f"n{h}").alias("n"), F.col(f"s{h}").alias("n_start"))
                      for h in range(24)])
    return spans.groupBy(*by).agg(*sums).select(*by, F.inline(hours))


def offense_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per level, offense and clock hour, each spread over the time in which it may have happened.

    Rows without a level or a readable start are left out; without a later end, the start's hour gets all.
    """
    rows = with_parts(tables.spread(tables.complaints(spark, data_dir).where(F.col("cmplnt_fr_dt").isNotNull())))
    spans = rows.select(offense_level("law_cat_cd").alias("level"), text_key("ofns_desc").alias("offense"),
                        moment("cmplnt_fr_dt", "cmplnt_fr_tm").alias("start"), moment("cmplnt_to_dt", "cmplnt_to_tm").alias("end"))
    return hour_shares(spans.where("level IS NOT NULL AND start IS NOT NULL"), ["level", "offense"])


def _moment_sql(date: str, time: str) -> str:
    day = mdy_sql(date)
    clock = (f"CASE WHEN {time} = '24:00:00' THEN 86400 WHEN ({STATUS_SQL[time]}) = 'VALID' THEN "
             + " + ".join(f"TRY_CAST(split_part({time}, ':', {i}) AS BIGINT) * {w}" for i, w in ((1, 3600), (2, 60), (3, 1))) + " END")
    return f"CASE WHEN year({day}) BETWEEN 1900 AND 2015 THEN date_diff('day', DATE '1890-01-01', {day}) * 86400 + {clock} END"


# DuckDB statement: whole days give every hour the same; the rest of the span is laid over two days of hours.
OFFENSE_HOUR_PROFILE_SQL = (
    f"WITH s AS (SELECT {LEVEL_SQL} AS level, coalesce(ofns_desc, '') AS offense, {_moment_sql('cmplnt_fr_dt', 'cmplnt_fr_tm')} AS a, "
    f"{_moment_sql('cmplnt_to_dt', 'cmplnt_to_tm')} AS b FROM complaints), "
    "t AS (SELECT level, offense, a % 86400 AS a, CASE WHEN b > a THEN b - a END AS len FROM s WHERE level IS NOT NULL AND a IS NOT NULL), "
    "h AS (SELECT t.*, hour, (SELECT sum(greatest(0, least(a + len % 86400, (hour + 24 * d + 1) * 3600) - greatest(a, (hour + 24 * d) * 3600))) "
    "FROM range(2) r(d)) AS rest FROM t, range(24) g(hour)) "
    "SELECT level, offense, CAST(hour AS INTEGER) AS hour, sum(CASE WHEN len IS NULL THEN (a // 3600 = hour)::INT "
    "ELSE (len // 86400 * 3600 + rest) / len END) AS n, count(*) FILTER (a // 3600 = hour) AS n_start FROM h GROUP BY ALL")
