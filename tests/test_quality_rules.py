"""Boundary cases of every field-quality rule."""

from __future__ import annotations

import pytest

from blotter.functions import quality as Q
from blotter.sources.tables import COMPLAINT_SCHEMA


def statuses(spark, column, values, rule, extra=None):
    rows = [(v,) + ((extra,) if extra is not None else ()) for v in values]
    cols = [column] + (["cmplnt_fr_dt"] if extra is not None else [])
    df = Q.with_parts(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)))
    return [r[0] for r in df.select(rule().alias("s")).collect()]


# Made-up field values for the tests, including deliberately malformed ones.
CASES = [
    ("cmplnt_fr_dt", lambda: Q.date_status("cmplnt_fr_dt"),
     ["01/01/1900", "12/31/2015", "2/3/2015", "02/31/2015"],
     ["13/01/2010", "01/32/2010", "12/31/1899", "01/01/2016"],
     [None, "", "2015-01-01", "a/b/c", "1/2/3/4"]),
    ("cmplnt_fr_tm", lambda: Q.time_status("cmplnt_fr_tm"),
     ["00:00:00", "23:59:59"], ["24:00:00", "12:60:00", "12:61:00"], [None, "", "12:30"]),
    ("ky_cd", lambda: Q.code_status("ky_cd"), ["101", "007"], [], [None, "", "12", "1234", "1A2"]),
    ("ofns_desc", lambda: Q.text_status("ofns_desc"), ["STREET", "aB", "None"], [],
     [None, "", "street", "123", "café"] + Q.TEXT_SENTINELS),
    ("boro_nm", lambda: Q.domain_status("boro_nm", Q.BOROUGHS), ["BRONX", "STATEN ISLAND"], [],
     ["Bronx", "", None, "BRONX "]),
    ("addr_pct_cd", lambda: Q.precinct_status("addr_pct_cd"), ["1", "123", "75"],
     ["X", "1.5", " "], [None, "", "0", "124"]),
    ("x_coord_cd", lambda: Q.int_range_status("x_coord_cd", *Q.X_RANGE), ["909900", "1067600"],
     ["909899", "1067601"], [None, "", "1000000.0"]),
    ("y_coord_cd", lambda: Q.int_range_status("y_coord_cd", *Q.Y_RANGE), ["117500", "275000"],
     ["117499", "275001"], [None, ""]),
    ("latitude", lambda: Q.float_range_status("latitude", *Q.LATITUDE_RANGE), ["40.7", "40.0001"],
     ["40", "41", "nan", "inf", "1e3"], [None, "", "40.5D", "40.5F", "abc"]),
    ("longitude", lambda: Q.float_range_status("longitude", *Q.LONGITUDE_RANGE), ["-73.9"],
     ["-73", "-75", "-74e5"], [None, ""]),
]


@pytest.mark.parametrize("column, rule, valid, invalid, null", CASES, ids=[c[0] for c in CASES])
def test_rule_boundaries(spark, column, rule, valid, invalid, null):
    values = valid + invalid + null
    got = statuses(spark, column, values, rule)
    want = ["VALID"] * len(valid) + ["INVALID"] * len(invalid) + ["NULL"] * len(null)
    assert dict(zip(values, got)) == dict(zip(values, want))


def test_later_dates_compare_with_start(spark):
    rows = [("01/05/2010", "01/05/2010"), ("01/05/2010", "01/06/2010"),
            ("01/05/2010", "01/04/2010"), ("01/05/2010", "01/01/2016"),
            ("13/05/2010", "01/04/2010"), ("01/05/2010", ""), ("01/05/2010", "02/31/2009")]
    df = Q.with_parts(spark.createDataFrame(rows, "cmplnt_fr_dt string, rpt_dt string"))
    got = [r[0] for r in df.select(Q.later_date_status("rpt_dt", "cmplnt_fr_dt")).collect()]
    assert got == ["VALID", "VALID", "INVALID", "INVALID", "VALID", "NULL", "INVALID"]


def test_statuses_are_never_sql_null(spark):
    df = spark.createDataFrame([(None,) * 23], COMPLAINT_SCHEMA)
    wp = Q.with_parts(df)
    row = wp.select(*[r.status().alias(r.column) for r in Q.complaint_rules()]).first()
    assert all(v in Q.STATUSES for v in row)
