"""Typed layers over the raw extracts.

Types are applied as one projection, so a plan that needs three columns
computes three expressions: Catalyst prunes the rest, and the Parquet scan
reads only the raw columns those three need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from blotter.functions.parsing import (
    integer, mdy_date, mmddyyyy_or_iso_date, plain_decimal, strip_blanks, text_key,
    yyyymmdd_date,
)

# Typed name of each raw complaint column, in extract order, with its parser.
_COMPLAINT_TYPES = [
    ("cmplnt_num", "complaint_id", "id"),
    ("cmplnt_fr_dt", "from_date", "date"),
    ("cmplnt_fr_tm", "from_time", "text"),
    ("cmplnt_to_dt", "to_date", "date"),
    ("cmplnt_to_tm", "to_time", "text"),
    ("rpt_dt", "report_date", "date"),
    ("ky_cd", "offense_code", "int"),
    ("ofns_desc", "offense", "text"),
    ("pd_cd", "detail_code", "int"),
    ("pd_desc", "offense_detail", "text"),
    ("crm_atpt_cptd_cd", "outcome", "text"),
    ("law_cat_cd", "level", "text"),
    ("juris_desc", "jurisdiction", "text"),
    ("boro_nm", "borough", "text"),
    ("addr_pct_cd", "precinct", "int"),
    ("loc_of_occur_desc", "location", "text"),
    ("prem_typ_desc", "premises", "text"),
    ("parks_nm", "park", "text"),
    ("hadevelopt", "housing", "text"),
    ("x_coord_cd", "x", "decimal"),
    ("y_coord_cd", "y", "decimal"),
    ("latitude", "latitude", "decimal"),
    ("longitude", "longitude", "decimal"),
]

_PARSERS = {
    "id": lambda c: F.col(c),
    "date": mdy_date,
    "text": text_key,
    "int": integer,
    "decimal": plain_decimal,
}


def normalize_complaints(raw: DataFrame) -> DataFrame:
    """Named, typed complaint columns; every row kept, text untrimmed."""
    return raw.select(*[_PARSERS[kind](src).alias(name) for src, name, kind in _COMPLAINT_TYPES])


def typed_inspections(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("camis"),
        text_key("boro").alias("borough"),
        mdy_date("inspection_date").alias("inspection_date"),
        text_key("inspection_type").alias("inspection_type"),
    )


def _digits_only(c, remove: str):
    """Text with the characters in ``remove`` and outer blanks taken out."""
    return F.trim(F.translate(F.col(c), remove, ""))


def typed_sales(raw: DataFrame) -> DataFrame:
    price_text = _digits_only("sale_price", "$,")
    return raw.select(
        integer(F.trim(F.col("borough"))).alias("borough_code"),
        F.lower(F.trim(F.col("neighborhood"))).alias("area"),
        integer(F.trim(F.col("block"))).alias("block"),
        integer(F.trim(F.col("lot"))).alias("lot"),
        integer(F.trim(F.col("year_built"))).alias("year_built"),
        F.when(price_text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"),
               price_text.try_cast("decimal(18,2)")).alias("sale_price"),
        integer(_digits_only("gross_square_feet", ","), "bigint").alias("gross_square_feet"),
        mmddyyyy_or_iso_date(F.trim(F.col("sale_date"))).alias("sale_date"),
    )


def typed_weather(raw: DataFrame) -> DataFrame:
    """One row per station and day: date, temperature, visibility, precipitation.

    Rows repeated for a station and day are identical copies, so one is kept.
    Values are taken as they are, sentinels included; precipitation drops its
    trailing flag letter.
    """
    prcp = strip_blanks("prcp")
    return raw.dropDuplicates(["stn", "yearmoda"]).select(
        F.col("stn"),
        yyyymmdd_date(strip_blanks("yearmoda")).alias("date"),
        plain_decimal(strip_blanks("temp")).alias("temperature"),
        plain_decimal(strip_blanks("visib")).alias("visibility"),
        plain_decimal(F.left(prcp, F.length(prcp) - 1)).alias("precipitation"),
    )
