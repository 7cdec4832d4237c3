"""Count tables as tuple text lines, ``('KEY', n)``, one line per group.

The key joins the dimension values with ``_``; it is written in double
quotes when it holds an apostrophe; line breaks and backslashes in it are
escaped.  Readers skip blank lines, fail on unreadable ones, accept both quote
styles, and split the key back at its last underscore, so the leading
dimension may itself hold underscores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from blotter.functions.parsing import mdy_date, required

LINE_PATTERN = r"""(?s)^\((['"])(.*)\1, *([+-]?[0-9]+)\)\z"""
# A compound key written as a tuple of quoted texts: (('a', 'b'), n).
TUPLE_LINE_PATTERN = r"""(?s)^\(\((.*)\), *([+-]?[0-9]+)\)\z"""
QUOTED_ITEM = r"""(['"])(.*?)\1"""

# Characters that would break a line, and how they are written; backslashes first.
ESCAPES = [("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")]


def unescaped(text: Column) -> Column:
    """The text behind its escapes."""
    halves = F.split(text, r"\\\\", -1)     # between escaped backslashes
    return F.array_join(F.transform(halves, lambda x: F.replace(
        F.replace(x, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))), "\\")


def count_line(key: Column, n: Column) -> Column:
    quote = F.when(F.instr(key, "'") > 0, F.lit('"')).otherwise(F.lit("'"))
    for plain, escaped in ESCAPES:
        key = F.replace(key, F.lit(plain), F.lit(escaped))
    return F.concat(F.lit("("), quote, key, quote, F.lit(", "), n.cast("string"), F.lit(")"))


def write_count_lines(counts: DataFrame, path: str, key_columns: list[str],
                      folder_by: str | None = None) -> None:
    """Save each row as a tuple line, in one text folder per ``folder_by`` value."""
    key = F.concat_ws("_", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_columns])
    cols = [count_line(key, F.col("n")).alias("value")]
    writer = counts.select(*([F.col(folder_by)] if folder_by else []), *cols).write
    if folder_by:
        writer = writer.partitionBy(folder_by)
    writer.mode("errorifexists").text(path)


def read_count_lines(spark: SparkSession, path: str, n_type: str = "bigint") -> DataFrame:
    """Parse tuple lines into ``key`` text, its ``parts`` and count ``n``.

    Both ``('a_b', n)`` and ``(('a', 'b'), n)`` lines are read; a compound
    key's parts are joined with ``_`` into ``key``.  Blank lines are skipped, any
    other unreadable line is an error; folder keys (``level=FELONY``) become columns.
    """
    lines = spark.read.text(path)
    kept = lines.where(F.trim(F.col("value")) != "")
    v = F.col("value")
    is_tuple = v.rlike(TUPLE_LINE_PATTERN)
    items = F.regexp_extract_all(F.regexp_extract(v, TUPLE_LINE_PATTERN, 1),
                                 F.lit(QUOTED_ITEM), 2)
    parts = F.when(is_tuple, items).otherwise(F.array(F.regexp_extract(v, LINE_PATTERN, 2)))
    n = F.when(is_tuple, F.regexp_extract(v, TUPLE_LINE_PATTERN, 2)).otherwise(
        F.regexp_extract(v, LINE_PATTERN, 3))
    parts = F.transform(parts, unescaped)
    readable = (is_tuple | v.rlike(LINE_PATTERN)) & n.try_cast(n_type).isNotNull()
    return kept.select(
        *[c for c in kept.columns if c != "value"],
        F.array_join(parts, "_").alias("key"), parts.alias("parts"),
        F.when(readable, n.try_cast(n_type)).otherwise(
            F.raise_error(F.concat(F.lit("unreadable count line: "), v)).cast(n_type)).alias("n"))


def read_daily_count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Daily series saved as ``('MM/DD/YYYY', n)`` lines, as (date, n); any other line is an error."""
    lines = read_count_lines(spark, path)
    return lines.select(required("key", mdy_date("key"), "date").alias("date"), "n")


def split_last(key: Column, sep: str = "_"):
    """(text before the last ``sep``, text after it)."""
    head = F.regexp_extract(key, f"^(.*){sep}[^{sep}]*$", 1)
    tail = F.substring_index(key, sep, -1)
    return head, tail
