"""Recovering fields from unquoted, comma-joined complaint slice lines.

Neither the offense text nor the final point, ``(latitude, longitude)``, is
quoted, so both may hold bare commas.  Every other field is comma-free: the
point is taken off the end, the fixed fields off both sides, and the rest,
commas included, is the offense.  Nothing inside a field is rewritten.
A line that was cut off has too few fields and is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Fields of a slice line, in order; ``offense`` is the free text.
SLICE_FIELDS = ["year", "cmplnt_num", "offense", "borough", "level", "precinct", "x", "y",
                "latitude", "longitude", "point"]
_BEFORE, _AFTER = 2, 7

POINT_PATTERN = r",(\([^(),]*,[^(),]*\))\z"
NO_PLACE = ",,,,,"             # how a line without coordinates ends: its last five fields are empty


def repair_slice_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """The eleven fields of every whole line, as text."""
    text = F.col(column)
    point = F.regexp_extract(text, POINT_PATTERN, 1)
    staged = lines.where((point != "") | text.endswith(NO_PLACE)).select(
        point.alias("point"), F.split(F.regexp_replace(text, POINT_PATTERN + r"|,\z", ""), ",").alias("f"))
    f, n = F.col("f"), F.size("f")
    names = SLICE_FIELDS[-_AFTER - 1:-1]
    return staged.where(n >= _BEFORE + 1 + _AFTER).select(
        F.get(f, 0).alias("year"), F.get(f, 1).alias("cmplnt_num"),
        F.array_join(F.slice(f, _BEFORE + 1, n - _BEFORE - _AFTER), ",").alias("offense"),
        *[F.get(f, n - _AFTER + i).alias(name) for i, name in enumerate(names)], "point")


# DuckDB statement of the repaired lines: one pattern for the fields up to the level, one for the rest.
_FIELD, _POINT = "([^,]*)", r"(|\([^(),]*,[^(),]*\))"
_TAIL = ",".join([""] + [_FIELD] * 5 + [_POINT]) + "$"
_HEAD = "^" + ",".join([_FIELD] * 2 + ["(.*)"] + [_FIELD] * 2 + ["[^,]*"] * 5 + [_POINT]) + "$"
SLICE_LINES_SQL = (
    "SELECT " + ", ".join(f"regexp_extract(line, '{_HEAD if i < 5 else _TAIL}', {i + 1 if i < 5 else i - 4}, 's') AS {name}"
                          for i, name in enumerate(SLICE_FIELDS))
    + f" FROM slice_lines WHERE regexp_matches(line, '{_HEAD}', 's') AND (line LIKE '%)' OR line LIKE '%,,,,,')")
