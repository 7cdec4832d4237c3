"""Typing of raw text fields as Column expressions.

Every parse is total: text that does not read returns NULL instead of
raising, so these expressions are safe under ANSI mode and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
PLAIN_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
MDY_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
MMDDYYYY_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
YYYYMMDD_TEXT = r"^[0-9]{8}\z"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c) -> Column:
    """Raw text as a grouping key: unchanged, with NULL read as empty text."""
    return F.coalesce(col_of(c), F.lit(""))


def mdy_date(c) -> Column:
    """``M/D/YYYY`` (one- or two-digit month and day) as a date.

    Only real calendar dates read: ``02/31/2012`` is NULL.
    """
    c = col_of(c)
    return F.when(c.rlike(MDY_TEXT), F.try_to_date(c, "M/d/yyyy"))


def mmddyyyy_or_iso_date(c) -> Column:
    """``MM/DD/YYYY`` or ``YYYY-MM-DD`` as a date, else NULL."""
    c = col_of(c)
    return (F.when(c.rlike(MMDDYYYY_TEXT), F.try_to_date(c, "MM/dd/yyyy"))
            .when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd")))


def yyyymmdd_date(c) -> Column:
    c = col_of(c)
    return F.when(c.rlike(YYYYMMDD_TEXT), F.try_to_date(c, "yyyyMMdd"))


def integer(c, type_name: str = "int") -> Column:
    """Optional sign and digits as an integer; anything else (or overflow) is NULL."""
    c = col_of(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def plain_decimal(c) -> Column:
    """Plain decimal text (sign, digits, optional fraction) as a double.

    Exponents, ``nan``, ``inf`` and suffixed literals such as ``40.5D`` are NULL.
    """
    c = col_of(c)
    return F.when(c.rlike(PLAIN_DECIMAL_TEXT), c.try_cast("double"))


def required(c, parsed: Column, what: str) -> Column:
    """``parsed``; text that did not read ends the job with an error that shows it."""
    message = F.concat(F.lit(f"unreadable {what}: "), F.coalesce(col_of(c), F.lit("nothing")))
    return F.coalesce(parsed, F.raise_error(message))


def strip_blanks(c) -> Column:
    return F.regexp_replace(col_of(c), " ", "")
