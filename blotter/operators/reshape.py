"""Reshaping count tables for display: level pivots, folded hours, stacks, season order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from blotter.functions.calendar import LEVELS, SEASONS


def pivot_levels(counts: DataFrame, keys: list[str], value: str = "n") -> DataFrame:
    """One row per key with a column per level, 0 where a level lacks the key.

    Levels are given explicitly, so the pivot needs no extra pass to find them.
    """
    wide = counts.groupBy(*keys).pivot("level", LEVELS).agg(F.sum(value))
    return wide.select(*keys, *[F.coalesce(F.col(lv), F.lit(0)).cast("bigint").alias(lv.lower())
                                for lv in LEVELS])


def label_missing(df: DataFrame, column: str, label: str) -> DataFrame:
    """Show an empty key as ``label`` (such as MISSING BOROUGH)."""
    return df.withColumn(column, F.when(F.col(column) == "", label).otherwise(F.col(column)))


def drop_missing(df: DataFrame, column: str) -> DataFrame:
    """Leave out rows whose key is empty or NULL."""
    return df.where(F.coalesce(F.col(column), F.lit("")) != "")


def fold_midnight(hour_counts: DataFrame) -> DataFrame:
    """Drop unknown hours and hours outside 0-24; add hour 24 into hour 0."""
    kept = hour_counts.where(F.col("hour").between(0, 24))
    folded = kept.withColumn("hour", F.when(F.col("hour") == 24, 0).otherwise(F.col("hour")))
    return folded.groupBy("level", "hour").agg(F.sum("n").alias("n"))


def stack_levels(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``offset``: the sum of earlier levels' counts for the same key.

    The window is partitioned by the report keys, so each partition holds at
    most three rows (one per level).
    """
    order = F.array_position(F.array(*[F.lit(lv) for lv in LEVELS]), F.col("level"))
    w = (Window.partitionBy(*keys).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, -1))
    return counts.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0)).cast("bigint"))


def order_seasons(season_counts: DataFrame) -> DataFrame:
    """Capitalized season names with their calendar rank, ordered by level then rank."""
    rank = F.array_position(F.array(*[F.lit(s) for s in SEASONS]), F.col("season")).cast("int")
    level_rank = F.array_position(F.array(*[F.lit(lv) for lv in LEVELS]), F.col("level"))
    return (drop_missing(season_counts, "season")
            .select("level", F.initcap("season").alias("season"), rank.alias("season_rank"), "n",
                    level_rank.alias("_level_rank"))
            .orderBy("_level_rank", "season_rank").drop("_level_rank"))
