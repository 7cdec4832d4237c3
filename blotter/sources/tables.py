"""Readers for the raw extracts, each with an explicit schema.

The extracts arrive as text exactly as exported, so every field is read as a
string and typed later; casting on read would erase the difference between a
missing value and an unreadable one, which the quality rules need.  Parquet
scans prune to the columns a plan uses and receive its filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from blotter.functions.parsing import PLAIN_DECIMAL_TEXT, required
from blotter.session import table_path

# Complaint extract columns, in export order.
COMPLAINT_COLUMNS = [
    "cmplnt_num", "cmplnt_fr_dt", "cmplnt_fr_tm", "cmplnt_to_dt", "cmplnt_to_tm",
    "rpt_dt", "ky_cd", "ofns_desc", "pd_cd", "pd_desc", "crm_atpt_cptd_cd",
    "law_cat_cd", "juris_desc", "boro_nm", "addr_pct_cd", "loc_of_occur_desc",
    "prem_typ_desc", "parks_nm", "hadevelopt", "x_coord_cd", "y_coord_cd",
    "latitude", "longitude",
]

# Restaurant inspection extract columns, one row per cited violation.
INSPECTION_COLUMNS = [
    "camis", "dba", "boro", "building", "street", "zipcode", "phone",
    "cuisine_description", "inspection_date", "action", "violation_code",
    "violation_description", "critical_flag", "score", "grade", "grade_date",
    "record_date", "inspection_type",
]

# Rolling-sales layout of recorded property sales.
SALES_COLUMNS = [
    "borough", "neighborhood", "building_class_category", "tax_class_at_present",
    "block", "lot", "easement", "building_class_at_present", "address",
    "apartment_number", "zip_code", "residential_units", "commercial_units",
    "total_units", "land_square_feet", "gross_square_feet", "year_built",
    "tax_class_at_time_of_sale", "building_class_at_time_of_sale", "sale_price",
    "sale_date",
]

# Global surface summary of the day, fixed-width text fields.
WEATHER_COLUMNS = [
    "stn", "wban", "yearmoda", "temp", "temp_count", "dewp", "dewp_count", "slp",
    "slp_count", "stp", "stp_count", "visib", "visib_count", "wdsp", "wdsp_count",
    "mxspd", "gust", "max_temp", "min_temp", "prcp", "sndp", "frshtt",
]


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


COMPLAINT_SCHEMA = text_schema(COMPLAINT_COLUMNS)
INSPECTION_SCHEMA = text_schema(INSPECTION_COLUMNS)
SALES_SCHEMA = text_schema(SALES_COLUMNS)
WEATHER_SCHEMA = text_schema(WEATHER_COLUMNS)

VERTEX_SCHEMA = T.StructType([
    T.StructField("polygon_id", T.LongType(), True),
    T.StructField("nta_code", T.StringType(), True),
    T.StructField("nta_name", T.StringType(), True),
    T.StructField("boro_code", T.IntegerType(), True),
    T.StructField("boro_name", T.StringType(), True),
    T.StructField("county_fips", T.StringType(), True),
    T.StructField("shape_leng", T.DoubleType(), True),
    T.StructField("shape_area", T.DoubleType(), True),
    T.StructField("part", T.IntegerType(), True),
    T.StructField("ring", T.IntegerType(), True),
    T.StructField("seq", T.IntegerType(), True),
    T.StructField("x", T.DoubleType(), True),
    T.StructField("y", T.DoubleType(), True),
])

AREA_MEMBER_SCHEMA = text_schema(["area", "nta_name"])
SLICE_LINE_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a Parquet table, or of a CSV export with a header where the path ends in ``.csv``.

    Export columns are taken in order.  Quoted fields may hold commas, doubled
    quotes and line breaks.  Only reading a file from its start tells a line
    break inside a field from the end of a record, so each file is one task:
    exports should come in many files.
    """
    if path.rstrip("/").endswith(".csv"):
        return read_export(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Records of quoted CSV files, each with a header; a record with another number of fields is an error."""
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').option("mode", "FAILFAST").csv(path))


def _extract_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path of an extract; set ``spark.blotter.extractFormat`` to ``csv`` to read the exports as they come."""
    return table_path(data_dir, name, spark.conf.get("spark.blotter.extractFormat", "parquet"))


def read_complaints(spark: SparkSession, path: str) -> DataFrame:
    """Raw complaint rows: 23 text columns, untouched."""
    return _read(spark, path, COMPLAINT_SCHEMA)


def read_inspections(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, INSPECTION_SCHEMA)


def read_property_sales(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, SALES_SCHEMA)


def read_weather_days(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, WEATHER_SCHEMA)


def read_nta_vertices(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, VERTEX_SCHEMA)


def read_area_members(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, AREA_MEMBER_SCHEMA)


def read_area_prices(spark: SparkSession, path: str) -> DataFrame:
    """Area price table saved as CSV with a header: area, year, average price, count.

    Numbers may be padded with blanks; one that cannot be read is an error.
    """
    raw = read_export(spark, path, "area string, year string, avg_price string, n string")

    def number(name: str, type_name: str):
        text = F.trim(name)
        return required(name, F.when(text.rlike(PLAIN_DECIMAL_TEXT), text.try_cast(type_name)), name).alias(name)

    return raw.select("area", number("year", "int"), number("avg_price", "decimal(18,2)"), number("n", "bigint"))


def complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_complaints(spark, _extract_path(spark, data_dir, "complaints"))


def inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_inspections(spark, _extract_path(spark, data_dir, "inspections"))


def property_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_property_sales(spark, _extract_path(spark, data_dir, "property_sales"))


def weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_weather_days(spark, _extract_path(spark, data_dir, "weather_days"))


def nta_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_nta_vertices(spark, table_path(data_dir, "nta_vertices"))


def area_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_area_members(spark, table_path(data_dir, "area_members"))


def slice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, table_path(data_dir, "slice_lines"), SLICE_LINE_SCHEMA)


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan's rows round-robin to the number of tasks that the session declares.

    Set ``spark.blotter.scanPartitions`` where tables are single small files
    that one task would otherwise read and parse alone.  Unset, scans keep
    their own splits.
    """
    parts = df.sparkSession.conf.get("spark.blotter.scanPartitions", None)
    return df.repartition(int(parts)) if parts else df
