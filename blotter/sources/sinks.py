"""Writers that save a job's result and hand back the saved table.

Reading the written table back cuts the lineage: later actions start from the
files instead of recomputing the plan, and a lost executor costs a re-read of
its input split, not a re-run of the job.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

OPEN_FILES = 64                      # folders that a task writes to at once
OPEN_FILE_BYTES = 8 * 1024 * 1024    # row group of each of these files


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Holds a session setting while a table is written."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def write_sorted(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Save a table globally sorted by ``keys`` (range-partitioned) as Parquet."""
    df.orderBy(*keys).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_sorted_csv(df: DataFrame, path: str, keys: list[str]) -> None:
    """Save a count table as CSV with a header, sorted by ``keys``.

    Leading and trailing blanks are kept, so a ``' '`` value stays its own
    group when the file is read back, and empty text is written as ``""``.
    """
    (df.orderBy(*keys).write.mode("errorifexists")
     .option("header", True)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""')
     .csv(path))


def write_export(df: DataFrame, path: str, records_per_file: int = 1_000_000) -> None:
    """Save raw text rows as quoted CSV exports with a header in every file, as ``read_export`` takes them.

    NULL and empty text are both an empty field.  Files stay small enough for
    one task, since a file whose fields hold line breaks cannot be split.
    """
    (df.write.mode("errorifexists").option("maxRecordsPerFile", records_per_file)
     .option("header", True).option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def map_order(x: str, y: str, cell: float = 100.0) -> Column:
    """Place of a point on a Z-shaped curve through map cells: near points get near places.

    The bits of the cell numbers are interleaved; cells beyond the 2 ** 20th count as the last.
    """
    def spaced(column: str) -> Column:
        bits = F.greatest(F.lit(0), F.least(F.lit((1 << 20) - 1), F.floor(F.col(column) / cell).cast("bigint")))
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                            (2, 0x3333333333333333), (1, 0x5555555555555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits

    return spaced(x).bitwiseOR(F.shiftleft(spaced(y), 1))


def write_for_maps(df: DataFrame, path: str, x: str = "x", y: str = "y", block_bytes: int = 4 * 1024 * 1024) -> DataFrame:
    """Save points so that a rectangle can be fetched without reading the rest.

    Rows are sorted along ``map_order``, over all files and inside each, so
    every file and every row group covers a small part of the map.  A filter on the
    coordinates then skips all others by the ranges that Parquet keeps of them.
    """
    order = map_order(x, y).alias("_order")
    (df.select("*", order).repartitionByRange("_order").sortWithinPartitions("_order").drop("_order")
     .write.mode("errorifexists").option("parquet.block.size", block_bytes).parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, partitions: dict, rebalance: bool = True,
                      max_records_per_file: int = 5_000_000) -> DataFrame:
    """Save ``df`` in one folder per value of each partition expression.

    ``partitions`` maps a folder key name to a Column.  A key naming an
    existing column partitions by that column (fit for values that are never
    empty or NULL); any other key is a copy, so the data files keep every
    column exactly: an empty text and a NULL would otherwise share a folder.

    With ``rebalance`` the rows pass through Spark's rebalancing shuffle on
    the folder keys: adaptive execution splits a folder holding a large share
    of the rows over many tasks and merges small ones up to the advisory
    partition size, so folders get few, well-sized files and no hot folder
    lands on one task.  Without it the write is narrow: each task writes its
    own rows into every folder they touch, which suits outputs that are many
    times their input per folder (such as one row per checked cell), where a
    shuffle would cost more than the extra files.  A task then keeps one file
    open per folder, for up to ``OPEN_FILES`` folders, instead of sorting its
    rows by folder, which would spill many times its input.  Their row groups
    are small, so that all of them fit in memory.  ``max_records_per_file``
    bounds the size of one file either way.
    """
    names = list(partitions)
    copies = [c.alias(n) for n, c in partitions.items() if n not in df.columns]
    staged = df.select("*", *copies)
    if rebalance:
        staged = staged.hint("rebalance", *names)
    writer = (staged.write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
              .partitionBy(*names))
    if rebalance:
        writer.parquet(path)
    else:
        with _setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)):
            writer.option("parquet.block.size", OPEN_FILE_BYTES).parquet(path)
    back = df.sparkSession.read.schema(staged.schema).option("basePath", path).parquet(path)
    return back.select(*df.columns)
