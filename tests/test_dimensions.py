"""Derived dimensions: levels, dates, seasons, hours and day parts."""

from __future__ import annotations

import datetime

from blotter.functions.calendar import day_part, event_date, hour_of, offense_level, season
from blotter.functions.parsing import integer, mdy_date, plain_decimal


# The values below are made up for the tests, malformed ones on purpose.
def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_offense_level_is_a_case_sensitive_substring(spark):
    got = one_column(spark, ["FELONY", "ATTEMPTED FELONY", "felony", "MISDEMEANOR", "VIOLATION",
                             None, "", "FELONY MISDEMEANOR"], offense_level)
    assert got == ["FELONY", "FELONY", None, "MISDEMEANOR", "VIOLATION", None, None, "FELONY"]


def test_mdy_dates_accept_short_parts_and_real_days_only(spark):
    got = one_column(spark, ["2/3/2015", "02/03/2015", "02/31/2012", "01/01/1015", "1/1/20150",
                             "2015-01-01", None, " 2/3/2015"], mdy_date)
    assert got == [datetime.date(2015, 2, 3), datetime.date(2015, 2, 3), None,
                   datetime.date(1015, 1, 1), None, None, None, None]


def test_integer_and_decimal_text(spark):
    assert one_column(spark, ["12", "+5", "-7", "1.5", "X", " 3", "99999999999"], integer) == [
        12, 5, -7, None, None, None, None]
    assert one_column(spark, ["1.5", "-2", ".5", "nan", "40.5D", "1e3", "1000000.0"],
                      plain_decimal) == [1.5, -2.0, 0.5, None, None, None, 1000000.0]


def test_season_edges(spark):
    days = [(3, 20), (3, 21), (6, 20), (6, 21), (9, 22), (9, 23), (12, 22), (12, 23), (1, 1)]
    values = [datetime.date(2012, m, d) for m, d in days] + [None]
    got = one_column(spark, values, season, "date")
    assert got == ["winter", "spring", "spring", "summer", "summer", "fall", "fall", "winter",
                   "winter", None]


def test_day_parts_and_hours(spark):
    times = ["05:59:00", "06:00:00", "11:59:00", "12:00:00", "17:59:00", "18:00:00",
             "24:00:00", "24:01:00", "", None, "12:30", "abc", "7", "12:61:00"]
    got = one_column(spark, times, day_part)
    assert got == ["midnight_to_6am", "6am_to_noon", "6am_to_noon", "noon_to_6pm", "noon_to_6pm",
                   "6pm_to_midnight", "6pm_to_midnight", "[blank]_2401", "[blank]", "[blank]",
                   "noon_to_6pm", "[blank]", "[blank]", "noon_to_6pm"]
    hours = one_column(spark, ["24:00:00", "07:10:00", "", None, "x:1", "7"], hour_of)
    assert hours == [24, 7, None, None, None, 7]


def test_event_date_falls_through_unusable_candidates(spark):
    rows = [("01/01/1015", "03/04/2010", "03/05/2010"), ("", "02/31/2010", "03/05/2010"),
            ("", "", "13/01/2010"), ("2/2/2012", "", "")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    got = [r[0] for r in df.select(event_date("a", "b", "c")).collect()]
    assert got == [datetime.date(2010, 3, 4), datetime.date(2010, 3, 5), None,
                   datetime.date(2012, 2, 2)]
