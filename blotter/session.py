"""Session construction and the shared folder that jobs write into."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI mode stays on (all parsing uses try_*),
# dates are compared in UTC, and adaptive execution re-plans joins, coalesces
# small shuffle partitions and splits skewed ones at run time.  Generated
# methods above the JVM's 8000-byte JIT limit would run interpreted, so
# whole-stage code generation falls back to split per-expression code beyond
# it (the quality rules produce such methods).
DEFAULT_CONF = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "blotter", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults layered under ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, stream progress and lineage checkpoints below it.
    When the setting is absent (a bare local session, as in unit tests) a fresh
    local folder is created and registered; on a cluster the setting must be
    given, since a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="blotter-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, below the shared root."""
    return f"{shared_root(spark)}/blotter/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str, kind: str = "parquet") -> str:
    """Location of a named table inside a data folder."""
    return os.path.join(data_dir, f"{name}.{kind}")


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by the Python workers, once per application.

    Jobs that run pandas functions on workers need ``blotter`` there.  When it
    is not installed on the cluster, the package is zipped in memory, saved in
    the shared folder and registered with ``addPyFile``, from where Spark
    distributes it to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{new_output_dir(spark, 'pyfiles')}/blotter.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    stream = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def sizing_conf(input_bytes: int, total_cores: int,
                partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Scan and shuffle settings for jobs over ``input_bytes`` of extracts.

    Scan splits of ``partition_bytes`` keep each task to a few row groups.
    The shuffle starts with enough partitions that the largest shuffles
    (latest versions and repeated keys move whole rows) give each task about
    one split's worth, never fewer than two waves of cores; adaptive
    execution then merges small partitions and splits skewed ones, using the
    same size as its target.  Streaming state is kept in RocksDB, off the
    JVM heap, since the new-restaurant stream holds a row per restaurant (it
    costs a few seconds per small stream, so local defaults leave it out).
    """
    shuffle = max(2 * total_cores, min(200_000, -(-input_bytes // partition_bytes)))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(partition_bytes // 8),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
