"""Daily series and the days that stand out from their year."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from blotter.functions.calendar import event_date


def with_event_date(raw: DataFrame) -> DataFrame:
    """Add the first usable of start, end and report date (1900-2015)."""
    return raw.withColumn("date", event_date("cmplnt_fr_dt", "cmplnt_to_dt", "rpt_dt"))


def daily_counts(raw: DataFrame, by: list = ()) -> DataFrame:
    """Complaints per event date (and ``by`` keys); days with none are absent."""
    dated = with_event_date(raw).where(F.col("date").isNotNull())
    return dated.groupBy(*by, "date").agg(F.count(F.lit(1)).alias("n"))


def yearly_moments(daily: DataFrame, by: list = ()) -> DataFrame:
    """Per ``by`` and year: days present, their sum and sum of squares, mean and population sd."""
    return (daily.groupBy(*by, F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.sum("n").alias("s"),
                 F.sum(F.col("n").cast("decimal(19,0)") * F.col("n").cast("decimal(19,0)")).alias("q"),
                 F.avg(F.col("n").cast("double")).alias("mean"),
                 F.stddev_pop(F.col("n").cast("double")).alias("sd")))


def spikes(daily: DataFrame, k: int = 3, by: list = ()) -> DataFrame:
    """Days with |n - mean| > k * sd of their year, decided in exact integers.

    With N days, sum S and sum of squares Q, the test is
    ``(N*n - S)^2 > k^2 * (N*Q - S^2)``; the doubles are for display only.
    The per-year moments are a small aggregate joined back on the year
    (and ``by`` keys), not a window that would pull a whole year into one task.
    """
    moments = yearly_moments(daily, by)
    keyed = daily.withColumn("year", F.year("date"))
    joined = keyed.join(moments, [*by, "year"])
    days, n, s, q = (F.col(c).cast("decimal(38,0)") for c in ("days", "n", "s", "q"))
    dev = days * n - s
    spread = days * q - s * s
    return (joined.where(dev * dev > F.lit(k * k) * spread)
            .select(*by, "date", "year", "n", "mean", "sd",
                    F.when(dev > 0, "high")
                    .otherwise("low").alias("kind")))
