"""Count reports over complaints, one scan each for all three levels.

Each report is saved as a count table sorted by its key columns, and the
saved table is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.operators.counts import (
    REPORTS, count_by, count_reports_one_pass, count_rows, report_from,
)
from blotter.plans.common import (
    COMPLAINTS_CTE, DAY_PART_SQL, HOUR_SQL, SEASON_SQL, dated_complaints, report_complaints,
)
from blotter.session import new_output_dir
from blotter.sources.sinks import write_sorted


def level_counts(spark: SparkSession, data_dir: str, dims: list[str], dated: bool) -> DataFrame:
    return count_by(report_complaints(spark, data_dir, dated), dims, dated)


def _saved_report(spark, data_dir, job, dims, dated) -> DataFrame:
    counts = level_counts(spark, data_dir, dims, dated)
    return write_sorted(counts, new_output_dir(spark, job), ["level", *dims])


def count_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per level and report year (dated rows)."""
    return _saved_report(spark, data_dir, "count_by_year", ["year"], True)


def count_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per level and report month pooled over years; undated rows form a NULL month."""
    return _saved_report(spark, data_dir, "count_by_month", ["month"], False)


def count_by_month_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _saved_report(spark, data_dir, "count_by_month_year", ["month", "year"], True)


def count_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per level and season of the report date; undated rows form a NULL season."""
    return _saved_report(spark, data_dir, "count_by_season", ["season"], False)


def count_by_season_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season and calendar year, so a winter holds January-March and late December."""
    return _saved_report(spark, data_dir, "count_by_season_year", ["season", "year"], False)


def count_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of the start time, keeping hour 24 and a NULL hour for unreadable times."""
    return _saved_report(spark, data_dir, "count_by_hour", ["hour"], False)


def count_by_day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    return _saved_report(spark, data_dir, "count_by_day_part", ["day_part"], False)


def count_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return _saved_report(spark, data_dir, "count_by_borough", ["borough"], True)


def count_by_borough_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _saved_report(spark, data_dir, "count_by_borough_year", ["borough", "year"], True)


def count_by_precinct_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per level, precinct number and report year; unreadable precincts form one group."""
    return _saved_report(spark, data_dir, "count_by_precinct_year", ["precinct", "year"], True)


def count_by_offense(spark: SparkSession, data_dir: str) -> DataFrame:
    return _saved_report(spark, data_dir, "count_by_offense", ["offense"], True)


def count_by_year_offense(spark: SparkSession, data_dir: str) -> DataFrame:
    return _saved_report(spark, data_dir, "count_by_year_offense", ["year", "offense"], True)


def count_by_offense_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return _saved_report(spark, data_dir, "count_by_offense_detail",
                         ["offense", "offense_detail"], True)


def count_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return _saved_report(spark, data_dir, "count_by_location", ["location"], False)


def count_by_location_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    return _saved_report(spark, data_dir, "count_by_location_premises",
                         ["location", "premises"], False)


def count_by_season_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return _saved_report(spark, data_dir, "count_by_season_location",
                         ["season", "location"], False)


def count_by_year_offense_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return _saved_report(spark, data_dir, "count_by_year_offense_borough",
                         ["year", "offense", "borough"], True)


def all_count_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every count report from one scan of the complaints.

    The combined table (report, level, dimensions, n) is saved once; each
    report is then saved as its own table sorted by its keys, read from the
    small combined table instead of from the complaints.  Returns the
    combined table.
    """
    root = new_output_dir(spark, "all_count_reports")
    combined = count_reports_one_pass(report_complaints(spark, data_dir, False))
    combined.write.mode("errorifexists").parquet(f"{root}/combined")
    saved = spark.read.schema(combined.schema).parquet(f"{root}/combined")
    for name, (dims, _) in REPORTS.items():
        report_from(saved, name).orderBy("level", *dims).write.mode("errorifexists").parquet(
            f"{root}/{name}")
    return saved


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per report year, every level together."""
    typed = dated_complaints(spark, data_dir).where(F.col("report_date").isNotNull())
    counts = count_rows(typed.select(F.year("report_date").alias("year")), ["year"])
    return write_sorted(counts, new_output_dir(spark, "yearly_totals"), ["year"])


def yearly_level_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per report year and the level text exactly as recorded."""
    counts = yearly_level_counts(dated_complaints(spark, data_dir))
    return write_sorted(counts, new_output_dir(spark, "yearly_level_totals"), ["year", "level"])


def yearly_level_counts(typed: DataFrame) -> DataFrame:
    dated = typed.where(F.col("report_date").isNotNull())
    return count_rows(dated.select(F.year("report_date").alias("year"), "level"), ["year", "level"])


def felonies_by_borough_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Felonies reported per borough and year, ordered by borough then year."""
    felonies = report_complaints(spark, data_dir, True, "FELONY")
    counts = count_by(felonies, ["borough", "year"], True)
    return (counts.where(F.col("level") == "FELONY")
            .select("borough", "year", "n").orderBy("borough", "year"))


# DuckDB statement of each report, over the raw tables.
def _report_sql(dims: dict[str, str], dated: bool) -> str:
    keys = ", ".join(f"{expr} AS {name}" for name, expr in dims.items())
    where = "lvl IS NOT NULL" + (" AND rdate IS NOT NULL" if dated else "")
    names = ", ".join(dims)
    return (f"WITH {COMPLAINTS_CTE} SELECT lvl AS level, {keys}, count(*) AS n "
            f"FROM c WHERE {where} GROUP BY level, {names}")


_YEAR = "CAST(year(rdate) AS INTEGER)"
_MONTH = "CAST(month(rdate) AS INTEGER)"
_SEASON = SEASON_SQL.format(d="rdate")


def _text(c: str) -> str:
    return f"coalesce({c}, '')"


COUNT_BY_YEAR_SQL = _report_sql({"year": _YEAR}, True)
COUNT_BY_MONTH_SQL = _report_sql({"month": _MONTH}, False)
COUNT_BY_MONTH_YEAR_SQL = _report_sql({"month": _MONTH, "year": _YEAR}, True)
COUNT_BY_SEASON_SQL = _report_sql({"season": _SEASON}, False)
COUNT_BY_SEASON_YEAR_SQL = _report_sql({"season": _SEASON, "year": _YEAR}, False)
COUNT_BY_HOUR_SQL = _report_sql({"hour": HOUR_SQL}, False)
COUNT_BY_DAY_PART_SQL = _report_sql({"day_part": DAY_PART_SQL}, False)
COUNT_BY_BOROUGH_SQL = _report_sql({"borough": _text("boro_nm")}, True)
COUNT_BY_BOROUGH_YEAR_SQL = _report_sql({"borough": _text("boro_nm"), "year": _YEAR}, True)
COUNT_BY_OFFENSE_SQL = _report_sql({"offense": _text("ofns_desc")}, True)
COUNT_BY_YEAR_OFFENSE_SQL = _report_sql({"year": _YEAR, "offense": _text("ofns_desc")}, True)
COUNT_BY_OFFENSE_DETAIL_SQL = _report_sql(
    {"offense": _text("ofns_desc"), "offense_detail": _text("pd_desc")}, True)
COUNT_BY_LOCATION_SQL = _report_sql({"location": _text("loc_of_occur_desc")}, False)
COUNT_BY_LOCATION_PREMISES_SQL = _report_sql(
    {"location": _text("loc_of_occur_desc"), "premises": _text("prem_typ_desc")}, False)
COUNT_BY_SEASON_LOCATION_SQL = _report_sql(
    {"season": _SEASON, "location": _text("loc_of_occur_desc")}, False)
COUNT_BY_YEAR_OFFENSE_BOROUGH_SQL = _report_sql(
    {"year": _YEAR, "offense": _text("ofns_desc"), "borough": _text("boro_nm")}, True)

YEARLY_TOTALS_SQL = (f"WITH {COMPLAINTS_CTE} SELECT {_YEAR} AS year, count(*) AS n "
                     "FROM c WHERE rdate IS NOT NULL GROUP BY 1")
YEARLY_LEVEL_TOTALS_SQL = (f"WITH {COMPLAINTS_CTE} SELECT {_YEAR} AS year, "
                           "coalesce(law_cat_cd, '') AS level, count(*) AS n "
                           "FROM c WHERE rdate IS NOT NULL GROUP BY 1, 2")
FELONIES_BY_BOROUGH_YEAR_SQL = (
    f"WITH {COMPLAINTS_CTE} SELECT coalesce(boro_nm, '') AS borough, {_YEAR} AS year, "
    "count(*) AS n FROM c WHERE lvl = 'FELONY' AND rdate IS NOT NULL GROUP BY 1, 2 "
    "ORDER BY 1, 2")

_DIM_TYPES = {"year": "INTEGER", "month": "INTEGER", "hour": "INTEGER"}


def _long_sql(name: str, dims: list[str]) -> str:
    from blotter.operators.counts import REPORT_DIMENSIONS
    cols = ", ".join(d if d in dims else f"CAST(NULL AS {_DIM_TYPES.get(d, 'VARCHAR')}) AS {d}"
                     for d in REPORT_DIMENSIONS)
    return f"SELECT '{name}' AS report, level, {cols}, n FROM ({globals()[name.upper() + '_SQL']})"


ALL_COUNT_REPORTS_SQL = " UNION ALL ".join(_long_sql(name, dims)
                                           for name, (dims, _) in REPORTS.items())
