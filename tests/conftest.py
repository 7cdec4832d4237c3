"""Shared fixtures: a local session and DuckDB views over the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["complaints", "inspections", "property_sales", "nta_vertices",
          "area_members", "weather_days", "slice_lines"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="blotter-test-")
    session = (SparkSession.builder.master("local[4]")
               .appName("blotter-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def normalized_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, con, sql):
    got = normalized_rows(tuple(r) for r in spark_df.collect())
    want = normalized_rows(con.execute(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:5]
