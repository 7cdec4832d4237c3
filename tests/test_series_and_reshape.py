"""Spike thresholds, level pivots, folded hours, stacks and season order."""

from __future__ import annotations

import datetime

from blotter.operators.reshape import fold_midnight, order_seasons, pivot_levels, stack_levels
from blotter.operators.series import spikes


def daily(spark, counts):
    start = datetime.date(2012, 1, 1)
    rows = [(start + datetime.timedelta(days=i), n) for i, n in enumerate(counts)]
    return spark.createDataFrame(rows, "date date, n long")


def test_spike_threshold_is_strict_and_exact(spark):
    assert spikes(daily(spark, [7] * 30)).count() == 0
    # nine 10s and one 20 sit exactly three deviations above the mean
    assert spikes(daily(spark, [10] * 9 + [20])).count() == 0
    found = spikes(daily(spark, [10] * 10 + [20])).collect()
    assert [(r.n, r.kind) for r in found] == [(20, "high")]
    low = spikes(daily(spark, [20] * 10 + [10])).collect()
    assert [(r.n, r.kind) for r in low] == [(10, "low")]


def test_spikes_are_decided_per_year(spark):
    rows = [(datetime.date(2012, 1, d), 10) for d in range(1, 11)] + [
        (datetime.date(2012, 2, 1), 20)] + [
        (datetime.date(2013, 1, d), 20) for d in range(1, 11)]
    found = spikes(spark.createDataFrame(rows, "date date, n long")).collect()
    assert [(r.date, r.year) for r in found] == [(datetime.date(2012, 2, 1), 2012)]


def test_pivot_fills_missing_levels_with_zero(spark):
    counts = spark.createDataFrame(
        [("FELONY", "A", 3), ("MISDEMEANOR", "B", 4), ("VIOLATION", "A", 5)],
        "level string, k string, n long")
    got = {tuple(r) for r in pivot_levels(counts, ["k"]).collect()}
    assert got == {("A", 3, 0, 5), ("B", 0, 4, 0)}


def test_fold_midnight(spark):
    counts = spark.createDataFrame(
        [("FELONY", 0, 2), ("FELONY", 24, 3), ("FELONY", None, 9), ("FELONY", 25, 1),
         ("FELONY", 5, 1)], "level string, hour int, n long")
    assert {tuple(r) for r in fold_midnight(counts).collect()} == {("FELONY", 0, 5),
                                                                   ("FELONY", 5, 1)}


def test_stack_offsets_follow_level_order(spark):
    counts = spark.createDataFrame(
        [("VIOLATION", 2010, 1), ("FELONY", 2010, 5), ("MISDEMEANOR", 2010, 7),
         ("VIOLATION", 2011, 2)], "level string, year int, n long")
    got = {(r.level, r.year): r.offset for r in stack_levels(counts, ["year"]).collect()}
    assert got == {("FELONY", 2010): 0, ("MISDEMEANOR", 2010): 5, ("VIOLATION", 2010): 12,
                   ("VIOLATION", 2011): 0}


def test_season_order(spark):
    counts = spark.createDataFrame(
        [("VIOLATION", "winter", 1), ("FELONY", "fall", 2), ("FELONY", "spring", 3),
         ("FELONY", None, 4)], "level string, season string, n long")
    got = [tuple(r) for r in order_seasons(counts).collect()]
    assert got == [("FELONY", "Spring", 1, 3), ("FELONY", "Fall", 3, 2),
                   ("VIOLATION", "Winter", 4, 1)]
