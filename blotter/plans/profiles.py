"""A profile of the complaint columns that grows with every batch.

A batch is read once and leaves a summary of a few kilobytes per column: how
many values are filled, a sketch of which values there are, and, for
coordinates, a sketch of their distribution.  The profile of everything that has
arrived is merged from the summaries alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.functions.parsing import plain_decimal
from blotter.sources.store import complete_folders
from blotter.sources.tables import COMPLAINT_COLUMNS

COORDINATES = ["x_coord_cd", "y_coord_cd", "latitude", "longitude"]
QUANTILES = {"q05": 0.05, "q50": 0.5, "q95": 0.95}
# 2 ** 14 registers: the distinct count is off by 0.8 % (one standard deviation).
DISTINCT_BITS = 14
# Items kept per level of the quantile sketch: ranks are off by about 0.2 % of the values.
QUANTILE_ITEMS = 1600


def batch_summary(batch: DataFrame) -> DataFrame:
    """One row per column of ``batch``, from one pass over it."""
    totals = []
    for c in COMPLAINT_COLUMNS:
        value = F.when(F.col(c) != "", F.col(c))
        numbers = (F.kll_sketch_agg_double(plain_decimal(c), QUANTILE_ITEMS) if c in COORDINATES
                   else F.lit(None).cast("binary"))
        totals.append(F.struct(F.lit(c).alias("column_name"), F.count(value).alias("n_filled"),
                               F.hll_sketch_agg(value, DISTINCT_BITS).alias("values"), numbers.alias("numbers")).alias(c))
    return batch.agg(*totals).select(F.inline(F.array(*COMPLAINT_COLUMNS)))


def add_to_profile(batch: DataFrame, store: str, name: str) -> None:
    """Keep the summary of ``batch`` under ``name``; a batch that is already kept is not read again."""
    if name not in (folder.rpartition("-")[0] for folder in complete_folders(batch.sparkSession, store)):
        batch_summary(batch).write.parquet(f"{store}/{name}-{uuid.uuid4().hex}")


def profile(spark: SparkSession, store: str) -> DataFrame:
    """Filled values, distinct values and coordinate quantiles over all batches in ``store``."""
    folders = [f"{store}/{folder}" for folder in complete_folders(spark, store)]
    merged = spark.read.parquet(*folders).groupBy("column_name").agg(
        F.sum("n_filled").alias("n_filled"), F.hll_union_agg("values").alias("values"),
        F.kll_merge_agg_double("numbers").alias("numbers"))
    some = F.when(F.kll_sketch_get_n_double("numbers") > 0, F.col("numbers"))
    return merged.select(
        "column_name", "n_filled", F.hll_sketch_estimate("values").cast("double").alias("n_distinct"),
        *[F.when(F.col("column_name").isin(COORDINATES), F.kll_sketch_get_quantile_double(some, F.lit(q))).alias(name)
          for name, q in QUANTILES.items()])
