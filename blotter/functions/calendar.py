"""Derived dimensions of a complaint: offense level, dates, seasons, hours."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from blotter.functions.parsing import INTEGER_TEXT, col_of, mdy_date

# Offense levels, most serious first; also the column order of level pivots.
LEVELS = ["FELONY", "MISDEMEANOR", "VIOLATION"]

# Seasons in calendar order with the first month-day (MMDD) of each; winter
# wraps around the new year.
SEASONS = ["spring", "summer", "fall", "winter"]
SPRING_START, SUMMER_START, FALL_START, WINTER_START = 321, 621, 923, 1223

# Six-hour bands of the clock, on hour * 100 + minute.
DAY_PARTS = [
    (0, 599, "midnight_to_6am"),
    (600, 1199, "6am_to_noon"),
    (1200, 1799, "noon_to_6pm"),
    (1800, 2400, "6pm_to_midnight"),
]

# Oldest and newest years accepted as an event date.
FIRST_VALID_YEAR, LAST_VALID_YEAR = 1900, 2015


def offense_level(c) -> Column:
    """The first level whose name the raw text contains, case-sensitively.

    ``ATTEMPTED FELONY`` is a felony; ``felony`` is no level (NULL).
    """
    c = col_of(c)
    expr = None
    for level in LEVELS:
        cond = c.contains(level)
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr


def season(date_col) -> Column:
    """Season of a date by month and day; NULL for a NULL date."""
    d = col_of(date_col)
    md = F.month(d) * 100 + F.dayofmonth(d)
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when((md >= SPRING_START) & (md < SUMMER_START), "spring")
            .when((md >= SUMMER_START) & (md < FALL_START), "summer")
            .when((md >= FALL_START) & (md < WINTER_START), "fall")
            .otherwise("winter"))


def hour_of(time_col) -> Column:
    """Integer text before the first ``:``; hour 24 stays 24."""
    head = F.substring_index(F.coalesce(col_of(time_col), F.lit("")), ":", 1)
    return F.when(head.rlike(INTEGER_TEXT), head.try_cast("int"))


def day_part(time_col) -> Column:
    """Six-hour band of ``h:m...``; ``[blank]_<hm>`` off the clock, ``[blank]`` unreadable."""
    parts = F.split(F.coalesce(col_of(time_col), F.lit("")), ":")
    h, m = F.get(parts, 0), F.get(parts, 1)
    readable = h.rlike(INTEGER_TEXT) & m.rlike(INTEGER_TEXT)
    hm = F.try_add(F.try_multiply(h.try_cast("bigint"), F.lit(100)), m.try_cast("bigint"))
    band = None
    for lo, hi, name in DAY_PARTS:
        cond = hm.between(lo, hi)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    band = band.otherwise(F.concat(F.lit("[blank]_"), hm.cast("string")))
    return F.when(F.coalesce(readable, F.lit(False)) & hm.isNotNull(), band).otherwise(F.lit("[blank]"))


def event_date(*candidates) -> Column:
    """The first candidate that is a real ``M/D/YYYY`` date in 1900-2015."""
    picks = []
    for c in candidates:
        d = mdy_date(c)
        picks.append(F.when(F.year(d).between(FIRST_VALID_YEAR, LAST_VALID_YEAR), d))
    return F.coalesce(*picks)
