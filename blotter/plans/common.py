"""Inputs shared by several jobs, and the SQL that states them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.functions.calendar import LEVELS
from blotter.operators.typed import normalize_complaints
from blotter.sources import tables


def typed_complaints_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_complaints(tables.spread(tables.complaints(spark, data_dir)))


def dated_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed complaints with a report date present (a pushed filter on the scan)."""
    raw = tables.complaints(spark, data_dir).where(F.col("rpt_dt").isNotNull())
    return normalize_complaints(tables.spread(raw))


def report_complaints(spark: SparkSession, data_dir: str, dated: bool,
                      level: str | None = None, located: bool = False,
                      borough: str | None = None) -> DataFrame:
    """Typed complaints a level report can count, pre-filtered at the scan.

    The conditions are implied by the exact ones the jobs apply later (a
    level name in the level text; a report date present; coordinates
    present; the exact borough text), but they are plain column predicates,
    so Parquet receives them as pushed filters and the rows they drop are
    never spread or parsed.
    """
    text = F.col("law_cat_cd")
    names = [level] if level else LEVELS
    cond = text.contains(names[0])
    for name in names[1:]:
        cond = cond | text.contains(name)
    if dated:
        cond = cond & F.col("rpt_dt").isNotNull()
    if located:
        cond = cond & F.col("x_coord_cd").isNotNull() & F.col("y_coord_cd").isNotNull()
    if borough is not None:
        cond = cond & (F.col("boro_nm") == borough)
    return normalize_complaints(tables.spread(tables.complaints(spark, data_dir).where(cond)))


# DuckDB fragments stating the shared derivations over the raw complaint
# table, used by the DuckDB statements of the jobs.
MDY_SQL = ("CASE WHEN regexp_matches({c}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
           "THEN try_strptime({c}, '%m/%d/%Y')::DATE END")
INTEGER_SQL = "CASE WHEN regexp_matches({c}, '^[+-]?[0-9]+$') THEN TRY_CAST({c} AS {t}) END"
DECIMAL_SQL = ("CASE WHEN regexp_matches({c}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') "
               "THEN TRY_CAST({c} AS DOUBLE) END")


def mdy_sql(c: str) -> str:
    return MDY_SQL.format(c=c)


def integer_sql(c: str, t: str = "INTEGER") -> str:
    return INTEGER_SQL.format(c=c, t=t)


def decimal_sql(c: str) -> str:
    return DECIMAL_SQL.format(c=c)


LEVEL_SQL = ("CASE WHEN contains(law_cat_cd, 'FELONY') THEN 'FELONY' "
             "WHEN contains(law_cat_cd, 'MISDEMEANOR') THEN 'MISDEMEANOR' "
             "WHEN contains(law_cat_cd, 'VIOLATION') THEN 'VIOLATION' END")

SEASON_SQL = ("CASE WHEN {d} IS NULL THEN NULL "
              "WHEN month({d}) * 100 + day({d}) BETWEEN 321 AND 620 THEN 'spring' "
              "WHEN month({d}) * 100 + day({d}) BETWEEN 621 AND 922 THEN 'summer' "
              "WHEN month({d}) * 100 + day({d}) BETWEEN 923 AND 1222 THEN 'fall' "
              "ELSE 'winter' END")

_HOUR_HEAD = "split_part(coalesce(cmplnt_fr_tm, ''), ':', 1)"
HOUR_SQL = (f"CASE WHEN regexp_matches({_HOUR_HEAD}, '^[+-]?[0-9]+$') "
            f"THEN TRY_CAST({_HOUR_HEAD} AS INTEGER) END")

_TP = "string_split(coalesce(cmplnt_fr_tm, ''), ':')"
_HM = (f"(TRY_CAST({_TP}[1] AS BIGINT) * 100 + TRY_CAST({_TP}[2] AS BIGINT))")
DAY_PART_SQL = (
    f"CASE WHEN NOT (coalesce(regexp_matches({_TP}[1], '^[+-]?[0-9]+$'), false) "
    f"AND coalesce(regexp_matches({_TP}[2], '^[+-]?[0-9]+$'), false)) THEN '[blank]' "
    f"WHEN {_HM} BETWEEN 0 AND 599 THEN 'midnight_to_6am' "
    f"WHEN {_HM} BETWEEN 600 AND 1199 THEN '6am_to_noon' "
    f"WHEN {_HM} BETWEEN 1200 AND 1799 THEN 'noon_to_6pm' "
    f"WHEN {_HM} BETWEEN 1800 AND 2400 THEN '6pm_to_midnight' "
    f"ELSE '[blank]_' || CAST({_HM} AS VARCHAR) END")

EVENT_DATE_SQL = "coalesce(" + ", ".join(
    f"CASE WHEN year({mdy_sql(c)}) BETWEEN 1900 AND 2015 THEN {mdy_sql(c)} END"
    for c in ("cmplnt_fr_dt", "cmplnt_to_dt", "rpt_dt")) + ")"

# Raw complaints with the derived level, report date and event date.
COMPLAINTS_CTE = (
    "c AS (SELECT *, " + LEVEL_SQL + " AS lvl, " + mdy_sql("rpt_dt") + " AS rdate, "
    + EVENT_DATE_SQL + " AS edate FROM complaints)"
)


def t_test_p_sql(r: str, n: str) -> str:
    """Two-sided p of the t test of correlation ``r`` = 0 over ``n`` pairs (DuckDB).

    Uses the finite series for integer degrees of freedom (Abramowitz and
    Stegun 26.7.3-4) with theta = asin(|r|), written independently of the
    incomplete-beta evaluation the jobs use.
    """
    df = f"({n} - 2)"
    th = f"asin(abs({r}))"
    even = (f"sin({th}) * (1 + coalesce(list_sum(list_transform(range(1, {df} // 2), "
            f"lambda k: exp(lgamma(k + 0.5) - lgamma(k + 1)) / sqrt(pi()) "
            f"* pow(cos({th}), 2 * k))), 0))")
    odd = (f"2 / pi() * ({th} + sin({th}) * cos({th}) * (1 + coalesce(list_sum(list_transform("
           f"range(1, ({df} - 1) // 2), lambda k: sqrt(pi()) / 2 * exp(lgamma(k + 1) - "
           f"lgamma(k + 1.5)) * pow(cos({th}), 2 * k))), 0)))")
    return (f"CASE WHEN {n} < 3 OR {r} IS NULL THEN NULL WHEN abs({r}) >= 1 THEN 0.0 "
            f"WHEN {df} = 1 THEN 1 - 2 * {th} / pi() "
            f"WHEN {df} % 2 = 0 THEN greatest(0.0, least(1.0, 1 - {even})) "
            f"ELSE greatest(0.0, least(1.0, 1 - {odd})) END")
