"""Field-quality rules for the complaint extract.

Each rule maps one raw text field to the string ``VALID``, ``INVALID`` or
``NULL`` (a status, never SQL NULL).  A missing field is empty text and
nothing is trimmed, so ``' '`` is a value like any other.  Rules are Column
expressions: a profile of all columns is a single scan with no Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, functions as F

from blotter.functions.parsing import INTEGER_TEXT, col_of

VALID, INVALID, NULL = "VALID", "INVALID", "NULL"
STATUSES = [VALID, INVALID, NULL]

# Accepted years of a date field.
DATE_YEARS = (1900, 2015)

# Texts that mean "no value" in free-text fields.
TEXT_SENTINELS = ["NA", "N/A", "NONE", "NOT SPECIFIED", "NOT-SPECIFIED",
                  "NOT AVAILABLE", "UNAVAILABLE"]

# Closed vocabularies of the label fields.
OUTCOMES = ["COMPLETED", "ATTEMPTED"]
LEVEL_LABELS = ["FELONY", "MISDEMEANOR", "VIOLATION"]
BOROUGHS = ["MANHATTAN", "BRONX", "BROOKLYN", "QUEENS", "STATEN ISLAND"]
LOCATIONS = ["INSIDE", "FRONT OF", "OPPOSITE OF", "REAR OF", "OUTSIDE"]

# Precinct numbers in use.
PRECINCTS = (1, 123)

# State Plane feet (inclusive) and degrees (exclusive) covering the city.
X_RANGE = (909900, 1067600)
Y_RANGE = (117500, 275000)
LATITUDE_RANGE = (40.0, 41.0)
LONGITUDE_RANGE = (-75.0, -73.0)

# Text a float parser accepts: decimals with optional exponent, nan, inf.
FLOAT_TEXT = (r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
              r"|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\z")


def raw(c) -> Column:
    return F.coalesce(col_of(c), F.lit(""))


# Dates and times are split into integer parts once per row, in a projection
# of their own (see ``with_parts``); the rules then read the parts column.
PARTS_PREFIX = "_parts_"


def parts_column(c: str) -> str:
    return PARTS_PREFIX + c


def split_parts(c, sep: str, n: int) -> Column:
    """Text parts of ``c`` split at ``sep`` when it is exactly ``n`` integers, else NULL."""
    v = raw(c)
    shape = "^" + sep.join([r"[+-]?[0-9]+"] * n) + r"\z"
    return F.when(v.rlike(shape), F.split(v, sep))


def _part(c, i: int) -> Column:
    return F.get(F.col(parts_column(c)), i).try_cast("bigint")


def _within(v: Column, lo, hi) -> Column:
    return F.coalesce(v.between(lo, hi), F.lit(False))


def date_status(c, years=DATE_YEARS) -> Column:
    """``m/d/y`` with integer parts; month, day and year in range (no calendar check)."""
    m, d, y = (_part(c, i) for i in range(3))
    ok = _within(m, 1, 12) & _within(d, 1, 31) & _within(y, years[0], years[1])
    return F.when(F.col(parts_column(c)).isNull(), NULL).when(ok, VALID).otherwise(INVALID)


def date_order_key(c) -> Column:
    m, d, y = (_part(c, i) for i in range(3))
    return y * 10000 + m * 100 + d


def later_date_status(c, start, years=DATE_YEARS) -> Column:
    """Date status, made INVALID when a VALID ``start`` date is later."""
    own = date_status(c, years)
    earlier = (own == VALID) & (date_status(start, years) == VALID) & (
        date_order_key(start) > date_order_key(c))
    return F.when(earlier, INVALID).otherwise(own)


def time_status(c) -> Column:
    h, m, sec = (_part(c, i) for i in range(3))
    ok = _within(h, 0, 23) & _within(m, 0, 59) & _within(sec, 0, 59)
    return F.when(F.col(parts_column(c)).isNull(), NULL).when(ok, VALID).otherwise(INVALID)


def code_status(c, digits: int = 3) -> Column:
    return F.when(raw(c).rlike(rf"^[0-9]{{{digits}}}\z"), VALID).otherwise(NULL)


def text_status(c, sentinels=TEXT_SENTINELS) -> Column:
    v = raw(c)
    return F.when(v.isin(*sentinels) | ~v.rlike("[A-Z]"), NULL).otherwise(VALID)


def domain_status(c, values) -> Column:
    return F.when(raw(c).isin(*values), VALID).otherwise(NULL)


def precinct_status(c, bounds=PRECINCTS) -> Column:
    v = raw(c)
    return (F.when(v == "", NULL)
            .when(~v.rlike(INTEGER_TEXT), INVALID)
            .when(_within(v.try_cast("bigint"), *bounds), VALID)
            .otherwise(NULL))


def int_range_status(c, lo, hi) -> Column:
    v = raw(c)
    return (F.when(~v.rlike(INTEGER_TEXT), NULL)
            .when(_within(v.try_cast("bigint"), lo, hi), VALID)
            .otherwise(INVALID))


def float_range_status(c, lo, hi) -> Column:
    """Exclusive bounds; NaN and infinities are numbers and never inside."""
    v = raw(c)
    num = v.try_cast("double")
    inside = F.coalesce((num > lo) & (num < hi) & ~F.isnan(num), F.lit(False))
    return F.when(~v.rlike(FLOAT_TEXT), NULL).when(inside, VALID).otherwise(INVALID)


@dataclass(frozen=True)
class Rule:
    column: str
    base_type: str
    status: Callable[[], Column]


# Fields read as three integer parts, with their separator.
PARTED_FIELDS = {
    "cmplnt_fr_dt": "/", "cmplnt_to_dt": "/", "rpt_dt": "/",
    "cmplnt_fr_tm": ":", "cmplnt_to_tm": ":",
}


def with_parts(df: DataFrame) -> DataFrame:
    """Add the split integer parts of every date and time field.

    Kept as its own projection: each parts column is read several times by
    the rules, so the optimizer does not inline it, and each field is split
    once per row instead of once per use.
    """
    present = [c for c in PARTED_FIELDS if c in df.columns]
    return df.select("*", *[split_parts(c, PARTED_FIELDS[c], 3).alias(parts_column(c))
                            for c in present])


def complaint_rules() -> list[Rule]:
    """The 22 checked complaint columns in extract order (the id is not checked)."""
    return [
        Rule("cmplnt_fr_dt", "DATE", lambda: date_status("cmplnt_fr_dt")),
        Rule("cmplnt_fr_tm", "TIME", lambda: time_status("cmplnt_fr_tm")),
        Rule("cmplnt_to_dt", "DATE", lambda: later_date_status("cmplnt_to_dt", "cmplnt_fr_dt")),
        Rule("cmplnt_to_tm", "TIME", lambda: time_status("cmplnt_to_tm")),
        Rule("rpt_dt", "DATE", lambda: later_date_status("rpt_dt", "cmplnt_fr_dt")),
        Rule("ky_cd", "INTEGER", lambda: code_status("ky_cd")),
        Rule("ofns_desc", "STRING", lambda: text_status("ofns_desc")),
        Rule("pd_cd", "INTEGER", lambda: code_status("pd_cd")),
        Rule("pd_desc", "STRING", lambda: text_status("pd_desc")),
        Rule("crm_atpt_cptd_cd", "STRING", lambda: domain_status("crm_atpt_cptd_cd", OUTCOMES)),
        Rule("law_cat_cd", "STRING", lambda: domain_status("law_cat_cd", LEVEL_LABELS)),
        Rule("juris_desc", "STRING", lambda: text_status("juris_desc")),
        Rule("boro_nm", "STRING", lambda: domain_status("boro_nm", BOROUGHS)),
        Rule("addr_pct_cd", "INTEGER", lambda: precinct_status("addr_pct_cd")),
        Rule("loc_of_occur_desc", "STRING", lambda: domain_status("loc_of_occur_desc", LOCATIONS)),
        Rule("prem_typ_desc", "STRING", lambda: text_status("prem_typ_desc")),
        Rule("parks_nm", "STRING", lambda: text_status("parks_nm")),
        Rule("hadevelopt", "STRING", lambda: text_status("hadevelopt")),
        Rule("x_coord_cd", "INTEGER", lambda: int_range_status("x_coord_cd", *X_RANGE)),
        Rule("y_coord_cd", "INTEGER", lambda: int_range_status("y_coord_cd", *Y_RANGE)),
        Rule("latitude", "FLOATING POINT", lambda: float_range_status("latitude", *LATITUDE_RANGE)),
        Rule("longitude", "FLOATING POINT", lambda: float_range_status("longitude", *LONGITUDE_RANGE)),
    ]


# Column groups that the focused profiles report on.
DATE_COLUMNS = ["cmplnt_fr_dt", "cmplnt_to_dt", "rpt_dt"]
TIME_COLUMNS = ["cmplnt_fr_tm", "cmplnt_to_tm"]
CODE_TEXT_COLUMNS = ["ky_cd", "pd_cd", "ofns_desc", "pd_desc", "juris_desc",
                     "prem_typ_desc", "parks_nm", "hadevelopt"]
DOMAIN_PRECINCT_COLUMNS = ["crm_atpt_cptd_cd", "law_cat_cd", "boro_nm",
                           "loc_of_occur_desc", "addr_pct_cd"]
COORDINATE_COLUMNS = ["x_coord_cd", "y_coord_cd", "latitude", "longitude"]
