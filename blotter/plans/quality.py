"""Field-quality jobs over the complaint extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from blotter.functions import quality as Q
from blotter.functions.parsing import mdy_date
from blotter.functions.quality import complaint_rules
from blotter.operators.dedupe import latest_versions, repeated_keys
from blotter.operators.quality import annotate_cells, observed_counts, rules_for, status_counts
from blotter.session import new_output_dir
from blotter.sources import tables
from blotter.sources.sinks import write_partitioned
from blotter.sources.store import merge_into


def _raw(spark, data_dir) -> DataFrame:
    return tables.spread(tables.complaints(spark, data_dir))


def _profile(spark, data_dir, columns) -> DataFrame:
    return status_counts(_raw(spark, data_dir), rules_for(columns))


def quality_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses of the start, end and report dates (end and report may not precede start)."""
    return _profile(spark, data_dir, Q.DATE_COLUMNS)


def quality_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile(spark, data_dir, Q.TIME_COLUMNS)


def quality_codes_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile(spark, data_dir, Q.CODE_TEXT_COLUMNS)


def quality_domains_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile(spark, data_dir, Q.DOMAIN_PRECINCT_COLUMNS)


def quality_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile(spark, data_dir, Q.COORDINATE_COLUMNS)


def _saved_cells(spark: SparkSession, data_dir: str, seen: Observation | None = None) -> DataFrame:
    """Labelled cells in one folder per column.

    Every task writes a file to each folder.  Neighbouring splits are joined,
    one per folder, so that a large table's files are as large as its splits;
    no fewer tasks are left than the cluster runs at once.
    """
    raw = tables.complaints(spark, data_dir)
    tasks = max(raw.rdd.getNumPartitions() // len(complaint_rules()), spark.sparkContext.defaultParallelism)
    return write_partitioned(annotate_cells(tables.spread(raw.coalesce(tasks)), seen=seen), new_output_dir(spark, "complaint_cells"),
                             {"column_name": F.col("column_name")}, rebalance=False)


def complaint_cell_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every checked cell with its status, saved in one folder per column."""
    return _saved_cells(spark, data_dir)


def complaint_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole quality job: save the labelled cells and count statuses per column in the same pass.

    The write is the last stage of its job, where Spark counts a repeated
    task once, so lost executors do not change the counts.
    """
    seen = Observation("statuses")
    _saved_cells(spark, data_dir, seen)
    return spark.createDataFrame(observed_counts(seen), "column_name string, status string, n bigint")


def quality_profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status counts per report year (NULL year for undated rows)."""
    return status_counts(_raw(spark, data_dir), by=[F.year(mdy_date("rpt_dt")).alias("year")])


def duplicate_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint numbers on several rows, with row and distinct-version counts."""
    return repeated_keys(_raw(spark, data_dir))


def current_complaints(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Upsert the extract into the table kept at ``store`` (default: a new one); return the current table.

    The store keeps one row per number: a later report date replaces the
    stored row and an older one changes nothing, in whatever order or batches
    rows arrive (``operators.dedupe.latest_versions`` is the merge rule).
    """
    return merge_complaints(_raw(spark, data_dir), store or new_output_dir(spark, "current_complaints"))


def merge_complaints(batch: DataFrame, store: str) -> DataFrame:
    """Upsert a batch of raw complaints into the table kept at ``store``; return the current table."""
    return merge_into(batch.sparkSession, store, batch, latest_versions)


# DuckDB statements of the results.  One status expression per checked column.
def _v(c):
    return f"coalesce({c}, '')"


_INT = "[+-]?[0-9]+"


def _date_sql(c):
    v = _v(c)
    return (f"CASE WHEN NOT regexp_matches({v}, '^{_INT}/{_INT}/{_INT}$') THEN 'NULL' "
            f"WHEN TRY_CAST(split_part({v}, '/', 1) AS BIGINT) BETWEEN 1 AND 12 "
            f"AND TRY_CAST(split_part({v}, '/', 2) AS BIGINT) BETWEEN 1 AND 31 "
            f"AND TRY_CAST(split_part({v}, '/', 3) AS BIGINT) BETWEEN 1900 AND 2015 "
            "THEN 'VALID' ELSE 'INVALID' END")


def _date_key_sql(c):
    v = _v(c)
    return (f"(TRY_CAST(split_part({v}, '/', 3) AS BIGINT) * 10000 + "
            f"TRY_CAST(split_part({v}, '/', 1) AS BIGINT) * 100 + "
            f"TRY_CAST(split_part({v}, '/', 2) AS BIGINT))")


def _later_date_sql(c, start):
    own = _date_sql(c)
    return (f"CASE WHEN ({own}) = 'VALID' AND ({_date_sql(start)}) = 'VALID' "
            f"AND {_date_key_sql(start)} > {_date_key_sql(c)} THEN 'INVALID' ELSE ({own}) END")


def _time_sql(c):
    v = _v(c)
    return (f"CASE WHEN NOT regexp_matches({v}, '^{_INT}:{_INT}:{_INT}$') THEN 'NULL' "
            f"WHEN TRY_CAST(split_part({v}, ':', 1) AS BIGINT) BETWEEN 0 AND 23 "
            f"AND TRY_CAST(split_part({v}, ':', 2) AS BIGINT) BETWEEN 0 AND 59 "
            f"AND TRY_CAST(split_part({v}, ':', 3) AS BIGINT) BETWEEN 0 AND 59 "
            "THEN 'VALID' ELSE 'INVALID' END")


def _code_sql(c):
    return f"CASE WHEN regexp_matches({_v(c)}, '^[0-9]{{3}}$') THEN 'VALID' ELSE 'NULL' END"


def _text_sql(c):
    words = ", ".join(f"'{w}'" for w in Q.TEXT_SENTINELS)
    return (f"CASE WHEN {_v(c)} IN ({words}) OR NOT regexp_matches({_v(c)}, '[A-Z]') "
            "THEN 'NULL' ELSE 'VALID' END")


def _domain_sql(c, values):
    words = ", ".join(f"'{w}'" for w in values)
    return f"CASE WHEN {_v(c)} IN ({words}) THEN 'VALID' ELSE 'NULL' END"


def _precinct_sql(c):
    v = _v(c)
    return (f"CASE WHEN {v} = '' THEN 'NULL' WHEN NOT regexp_matches({v}, '^{_INT}$') "
            f"THEN 'INVALID' WHEN TRY_CAST({v} AS BIGINT) BETWEEN 1 AND 123 THEN 'VALID' "
            "ELSE 'NULL' END")


def _int_range_sql(c, lo, hi):
    v = _v(c)
    return (f"CASE WHEN NOT regexp_matches({v}, '^{_INT}$') THEN 'NULL' "
            f"WHEN TRY_CAST({v} AS BIGINT) BETWEEN {lo} AND {hi} THEN 'VALID' "
            "ELSE 'INVALID' END")


def _float_range_sql(c, lo, hi):
    v = _v(c)
    num = f"TRY_CAST({v} AS DOUBLE)"
    return (f"CASE WHEN NOT regexp_matches({v}, '{Q.FLOAT_TEXT}') THEN 'NULL' "
            f"WHEN {num} > {lo} AND {num} < {hi} AND NOT isnan({num}) THEN 'VALID' "
            "ELSE 'INVALID' END")


STATUS_SQL = {
    "cmplnt_fr_dt": _date_sql("cmplnt_fr_dt"),
    "cmplnt_fr_tm": _time_sql("cmplnt_fr_tm"),
    "cmplnt_to_dt": _later_date_sql("cmplnt_to_dt", "cmplnt_fr_dt"),
    "cmplnt_to_tm": _time_sql("cmplnt_to_tm"),
    "rpt_dt": _later_date_sql("rpt_dt", "cmplnt_fr_dt"),
    "ky_cd": _code_sql("ky_cd"),
    "ofns_desc": _text_sql("ofns_desc"),
    "pd_cd": _code_sql("pd_cd"),
    "pd_desc": _text_sql("pd_desc"),
    "crm_atpt_cptd_cd": _domain_sql("crm_atpt_cptd_cd", Q.OUTCOMES),
    "law_cat_cd": _domain_sql("law_cat_cd", Q.LEVEL_LABELS),
    "juris_desc": _text_sql("juris_desc"),
    "boro_nm": _domain_sql("boro_nm", Q.BOROUGHS),
    "addr_pct_cd": _precinct_sql("addr_pct_cd"),
    "loc_of_occur_desc": _domain_sql("loc_of_occur_desc", Q.LOCATIONS),
    "prem_typ_desc": _text_sql("prem_typ_desc"),
    "parks_nm": _text_sql("parks_nm"),
    "hadevelopt": _text_sql("hadevelopt"),
    "x_coord_cd": _int_range_sql("x_coord_cd", *Q.X_RANGE),
    "y_coord_cd": _int_range_sql("y_coord_cd", *Q.Y_RANGE),
    "latitude": _float_range_sql("latitude", *Q.LATITUDE_RANGE),
    "longitude": _float_range_sql("longitude", *Q.LONGITUDE_RANGE),
}


def _profile_sql(columns, extra_select="", extra_group=""):
    parts = " UNION ALL ".join(
        f"SELECT {extra_select}'{c}' AS column_name, {STATUS_SQL[c]} AS status FROM complaints"
        for c in columns)
    return (f"SELECT {extra_group}column_name, status, count(*) AS n FROM ({parts}) "
            f"GROUP BY {extra_group}column_name, status")


QUALITY_DATES_SQL = _profile_sql(Q.DATE_COLUMNS)
QUALITY_TIMES_SQL = _profile_sql(Q.TIME_COLUMNS)
QUALITY_CODES_TEXT_SQL = _profile_sql(Q.CODE_TEXT_COLUMNS)
QUALITY_DOMAINS_PRECINCT_SQL = _profile_sql(Q.DOMAIN_PRECINCT_COLUMNS)
QUALITY_COORDINATES_SQL = _profile_sql(Q.COORDINATE_COLUMNS)
COMPLAINT_QUALITY_PROFILE_SQL = _profile_sql(list(STATUS_SQL))
_REPORT_YEAR = ("CAST(year(CASE WHEN regexp_matches(rpt_dt, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') "
                "THEN try_strptime(rpt_dt, '%m/%d/%Y')::DATE END) AS INTEGER) AS year, ")
QUALITY_PROFILE_BY_YEAR_SQL = _profile_sql(list(STATUS_SQL), _REPORT_YEAR, "year, ")

_BASE_TYPE = {r.column: r.base_type for r in Q.complaint_rules()}
COMPLAINT_CELL_ANNOTATIONS_SQL = " UNION ALL ".join(
    f"SELECT cmplnt_num, '{c}' AS column_name, coalesce({c}, '') AS value, "
    f"'{_BASE_TYPE[c]}' AS base_type, {STATUS_SQL[c]} AS status FROM complaints"
    for c in STATUS_SQL)

_ALL = ", ".join(tables.COMPLAINT_COLUMNS)
DUPLICATE_COMPLAINTS_SQL = (
    "SELECT cmplnt_num, count(*) AS n_rows, count(DISTINCT ROW(" + _ALL + ")) AS n_versions "
    "FROM complaints GROUP BY cmplnt_num HAVING count(*) >= 2")

_RANKED_DATE = ("CASE WHEN regexp_matches(rpt_dt, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') "
                "THEN try_strptime(rpt_dt, '%m/%d/%Y')::DATE END")
CURRENT_COMPLAINTS_SQL = (
    "SELECT " + _ALL + " FROM (SELECT *, row_number() OVER (PARTITION BY cmplnt_num ORDER BY "
    + _RANKED_DATE + " DESC NULLS LAST, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in tables.COMPLAINT_COLUMNS[1:])
    + ") AS rn FROM complaints) WHERE rn = 1")
