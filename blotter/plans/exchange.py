"""Typed ingests of the raw extracts and the count-file text exchange format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.plans.common import decimal_sql, integer_sql, mdy_sql, typed_complaints_of
from blotter.plans.reports import COUNT_BY_BOROUGH_YEAR_SQL, level_counts
from blotter.operators.typed import normalize_complaints, typed_inspections, typed_weather
from blotter.session import new_output_dir, table_path
from blotter.sources.count_files import read_count_lines, split_last, write_count_lines
from blotter.sources.sinks import write_partitioned, write_table
from blotter.sources.slices import repair_slice_lines
from blotter.sources.tables import (
    COMPLAINT_SCHEMA, INSPECTION_SCHEMA, WEATHER_SCHEMA, read_export, slice_lines, spread,
)


def typed_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complaint row with named, typed columns, saved by level text and report year."""
    typed = typed_complaints_of(spark, data_dir)
    return write_partitioned(typed, new_output_dir(spark, "typed_complaints"),
                             {"level_text": F.col("level"),
                              "report_year": F.year("report_date")})


def ingest_exports(spark: SparkSession, export_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the quoted CSV exports in ``export_dir`` and save them typed: complaints, inspections, weather."""
    def load(name: str, schema, typed) -> DataFrame:
        rows = typed(read_export(spark, table_path(export_dir, name, "csv"), schema))
        return write_table(rows, new_output_dir(spark, f"{name}_from_exports"))

    return (load("complaints", COMPLAINT_SCHEMA, normalize_complaints),
            load("inspections", INSPECTION_SCHEMA, typed_inspections),
            load("weather_days", WEATHER_SCHEMA, typed_weather))


def count_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save borough-year counts as tuple lines, one folder per level, and load them back."""
    counts = level_counts(spark, data_dir, ["borough", "year"], True)
    path = new_output_dir(spark, "count_files")
    write_count_lines(counts, path, ["borough", "year"], folder_by="level")
    loaded = read_count_lines(spark, path)
    borough, year = split_last(F.col("key"))
    return loaded.select("level", borough.alias("borough"), year.try_cast("int").alias("year"),
                         "n")


def slice_line_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields of every whole slice line; lines that were cut off are dropped."""
    return repair_slice_lines(spread(slice_lines(spark, data_dir)))


# DuckDB statements of the results.
_TEXT = ["cmplnt_fr_tm", "cmplnt_to_tm", "ofns_desc", "pd_desc", "crm_atpt_cptd_cd",
         "law_cat_cd", "juris_desc", "boro_nm", "addr_pct_cd", "loc_of_occur_desc",
         "prem_typ_desc", "parks_nm", "hadevelopt"]
TYPED_COMPLAINTS_SQL = (
    "SELECT cmplnt_num AS complaint_id, "
    f"{mdy_sql('cmplnt_fr_dt')} AS from_date, coalesce(cmplnt_fr_tm, '') AS from_time, "
    f"{mdy_sql('cmplnt_to_dt')} AS to_date, coalesce(cmplnt_to_tm, '') AS to_time, "
    f"{mdy_sql('rpt_dt')} AS report_date, {integer_sql('ky_cd')} AS offense_code, "
    "coalesce(ofns_desc, '') AS offense, "
    f"{integer_sql('pd_cd')} AS detail_code, coalesce(pd_desc, '') AS offense_detail, "
    "coalesce(crm_atpt_cptd_cd, '') AS outcome, coalesce(law_cat_cd, '') AS level, "
    "coalesce(juris_desc, '') AS jurisdiction, coalesce(boro_nm, '') AS borough, "
    f"{integer_sql('addr_pct_cd')} AS precinct, coalesce(loc_of_occur_desc, '') AS location, "
    "coalesce(prem_typ_desc, '') AS premises, coalesce(parks_nm, '') AS park, "
    "coalesce(hadevelopt, '') AS housing, "
    f"{decimal_sql('x_coord_cd')} AS x, {decimal_sql('y_coord_cd')} AS y, "
    f"{decimal_sql('latitude')} AS latitude, {decimal_sql('longitude')} AS longitude "
    "FROM complaints")
COUNT_FILE_ROUNDTRIP_SQL = COUNT_BY_BOROUGH_YEAR_SQL
