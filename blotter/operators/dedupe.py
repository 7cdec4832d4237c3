"""Keeping one row per key: latest complaint versions, first inspections, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from blotter.functions.parsing import mdy_date
from blotter.session import new_output_dir
from blotter.sources.sinks import write_table


def latest_versions(raw: DataFrame, key: str = "cmplnt_num") -> DataFrame:
    """One row per complaint number: the latest readable report date wins.

    Unreadable report dates rank earliest; remaining ties go to the greatest
    row comparing the texts in column order with NULL lowest.  The choice is a
    ``max`` over a struct, so it is associative: partial maxima are taken in
    every task before the shuffle (a key repeated on many rows is reduced
    where it lies), and merging the same rows in any order or batches gives
    the same table.

    Spark sorts whole rows for such a maximum.  So numbers are counted first, and
    only rows of those that repeat take part; all others pass as they are.
    The repeated numbers are saved, which tells Spark whether they are few enough to broadcast.
    """
    counts = raw.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_rows"))
    repeated = write_table(counts.where("_rows > 1").select("_key"), new_output_dir(raw.sparkSession, "repeated_numbers"))
    same = F.col(key).eqNullSafe(F.col("_key"))
    others = [c for c in raw.columns if c != key]
    ranked = F.struct(mdy_date("rpt_dt").alias("_rank"), *[F.col(c) for c in others])
    best = raw.join(repeated, same, "left_semi").groupBy(key).agg(F.max(ranked).alias("_best"))
    return raw.join(repeated, same, "left_anti").select(key, *others).unionByName(
        best.select(key, *[F.col(f"_best.{c}").alias(c) for c in others]))


def repeated_keys(raw: DataFrame, key: str = "cmplnt_num") -> DataFrame:
    """Keys on two or more rows, with their row count and distinct versions.

    Rows are first counted per exact version, then versions per key, so a key
    with many versions is spread over many tasks.  A version is known by the
    SHA-256 of its texts, each with its length in front (``-`` for NULL), so
    only the key and 32 bytes of a row are shuffled.
    """
    texts = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-"))
             for c in raw.columns]
    version = F.unhex(F.sha2(F.concat(*texts), 256))
    versions = raw.select(key, version.alias("_version")).groupBy(key, "_version").agg(
        F.count(F.lit(1)).alias("_rows"))
    return (versions.groupBy(key)
            .agg(F.sum("_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_rows") >= 2))


def first_rows(df: DataFrame, key: str, date: str, tie: str) -> DataFrame:
    """Per ``key``, the row with the earliest ``date`` (undated last), ties by smallest ``tie``."""
    ranked = F.struct(F.col(date).isNull().alias("_undated"), F.col(date).alias(date),
                      F.col(tie).alias(tie))
    best = df.groupBy(key).agg(F.min(ranked).alias("_first"))
    return best.select(key, F.col(f"_first.{tie}").alias(tie), F.col(f"_first.{date}").alias(date))

