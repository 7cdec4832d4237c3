"""Publishing the running result of a stream.

Every batch saves the whole current result in a folder of its own, and readers
take the newest complete one.  A batch that is replayed after a failure saves
its result again under another name; nothing is overwritten.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession


def publisher(store: str, shape: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that saves each result, after ``shape``."""
    def publish(result: DataFrame, batch_id: int) -> None:
        out = shape(result) if shape else result
        out.write.parquet(f"{store}/batch-{batch_id:012d}-{uuid.uuid4().hex}")
    return publish


def newest_path(spark: SparkSession, store: str) -> str | None:
    """Folder of the newest complete result."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(store)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath() for s in fs.listStatus(root)] if fs.exists(root) else []
    for path in sorted(found, key=lambda p: p.getName(), reverse=True):
        if fs.exists(path.suffix("/_SUCCESS")):
            return path.toString()
    return None


def newest(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """The newest complete result; an empty table before the first one."""
    path = newest_path(spark, store)
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
