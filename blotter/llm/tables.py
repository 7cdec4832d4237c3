"""Corpus tables and saved intermediate results shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.session import new_output_dir, table_path

# A word is a run of characters other than blank, tab and line-end characters.
WORD = r"[^\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and continue from the files.

    This cuts the lineage in a way that survives lost executors, and a result
    that several later steps read is computed once.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` saved with a unique number ``_row``, for tables whose keys may be missing or repeated."""
    return saved(df.withColumn("_row", F.monotonically_increasing_id()), name)
