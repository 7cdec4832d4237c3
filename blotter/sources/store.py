"""A keyed table kept as layers in a folder, merged on read.

The table's rows are reduced per key by an associative, idempotent function
(such as "latest version wins").  A merge writes only the reduced incoming
rows as a new layer; a reader reduces the layers written since the last
compacted base.  Every ``compact_after`` layers a merge also writes the
reduction of everything as a new base, so reads stay bounded.  Each layer is
marked complete only after its files are committed; an interrupted write
leaves an unmarked folder that no reader uses, and a retry writes the next
layer number.  Nothing is ever removed or overwritten: of two merges that pick
the same number, the later one fails and can be run again.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

Reduce = Callable[[DataFrame], DataFrame]
BASE_MARK = "_BASE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def complete_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders below ``root`` whose files are all written."""
    fs, hroot = _fs(spark, root)
    found = [s.getPath() for s in fs.listStatus(hroot)] if fs.exists(hroot) else []
    return sorted(p.getName() for p in found if fs.exists(p.suffix("/_SUCCESS")))


def complete_layers(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """(layer number, is a compacted base) for every committed layer, in order."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if name.startswith("layer=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            is_base = fs.exists(status.getPath().suffix("/" + BASE_MARK))
            found.append((int(name.split("=", 1)[1]), is_base))
    return sorted(found)


def live_layers(spark: SparkSession, root: str) -> list[int]:
    """The latest base and every layer after it."""
    layers = complete_layers(spark, root)
    bases = [n for n, is_base in layers if is_base]
    start = bases[-1] if bases else -1
    return [n for n, _ in layers if n >= start]


def read_current(spark: SparkSession, root: str, schema, reduce: Reduce) -> DataFrame | None:
    layers = live_layers(spark, root)
    if not layers:
        return None
    paths = [f"{root}/layer={n}" for n in layers]
    rows = spark.read.schema(schema).parquet(*paths)
    # every layer is written reduced, so a single layer needs no second pass
    return rows if len(paths) == 1 else reduce(rows)


def write_layer(spark: SparkSession, root: str, df: DataFrame, base: bool) -> None:
    """Add ``df`` to the table as its next layer."""
    fs, hroot = _fs(spark, root)
    names = [s.getPath().getName() for s in fs.listStatus(hroot)] if fs.exists(hroot) else []
    taken = [int(n.split("=", 1)[1]) for n in names if n.startswith("layer=")]
    target = f"{root}/layer={max(taken, default=-1) + 1}"
    df.write.mode("errorifexists").parquet(target)
    if base:
        fs, hpath = _fs(spark, target + "/" + BASE_MARK)
        fs.create(hpath, True).close()


def merge_into(spark: SparkSession, root: str, incoming: DataFrame, reduce: Reduce,
               compact_after: int = 8) -> DataFrame:
    """Add ``incoming`` to the table at ``root`` and return the current table."""
    schema = incoming.schema
    first = not complete_layers(spark, root)
    write_layer(spark, root, reduce(incoming), base=first)
    if len(live_layers(spark, root)) > compact_after:
        write_layer(spark, root, read_current(spark, root, schema, reduce), base=True)
    return read_current(spark, root, schema, reduce)
