"""Profiles merged from summaries, and map windows that skip most of a saved table."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from blotter.functions.parsing import plain_decimal
from blotter.plans import profiles
from blotter.sources.sinks import write_for_maps
from blotter.sources.tables import COMPLAINT_COLUMNS, COMPLAINT_SCHEMA, complaints
from tests.conftest import data_dir


def test_profile_is_within_its_bounds(spark, tmp_path):
    table = complaints(spark, data_dir("odd"))
    for part in (0, 1, 2, 1):                               # the last batch comes twice
        batch = table.where(F.pmod(F.xxhash64("cmplnt_num"), F.lit(7)).between(3 * part, 3 * part + 2))
        profiles.add_to_profile(batch, str(tmp_path), f"part {part}")
    got = {r.column_name: r for r in profiles.profile(spark, str(tmp_path)).collect()}
    assert set(got) == set(COMPLAINT_COLUMNS)
    exact = table.agg(*[F.count(F.when(F.col(c) != "", 1)).alias(f"n_{c}") for c in COMPLAINT_COLUMNS],
                      *[F.countDistinct(F.when(F.col(c) != "", F.col(c))).alias(f"d_{c}") for c in COMPLAINT_COLUMNS]).first()
    for c, r in got.items():
        assert r.n_filled == exact[f"n_{c}"] and abs(r.n_distinct - exact[f"d_{c}"]) <= 0.05 * exact[f"d_{c}"]
        values = sorted(v[0] for v in table.select(plain_decimal(c)).collect() if v[0] is not None)
        for name, q in profiles.QUANTILES.items():
            if c not in profiles.COORDINATES:
                assert r[name] is None
                continue
            rank, low, high = q * len(values), bisect.bisect_left(values, r[name]), bisect.bisect_right(values, r[name])
            assert high > low and low - 0.01 * len(values) <= rank <= high + 0.01 * len(values)


def test_profile_without_values(spark, tmp_path):
    row = tuple("1" if c == "cmplnt_num" else "nan" if c == "latitude" else None for c in COMPLAINT_COLUMNS)
    profiles.add_to_profile(spark.createDataFrame([row], COMPLAINT_SCHEMA), str(tmp_path), "a")
    got = {r.column_name: r for r in profiles.profile(spark, str(tmp_path)).collect()}
    assert (got["latitude"].n_filled, got["latitude"].q50, got["x_coord_cd"].q50, got["boro_nm"].n_distinct) == (1, None, None, 0)


def test_a_window_skips_most_of_the_map(spark, tmp_path):
    points = spark.range(200_000).select(
        "id", (F.pmod(F.xxhash64("id"), F.lit(100_000)) + 900_000.0).alias("x"),
        (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(100_000)) + 100_000.0).alias("y"))
    odd = spark.createDataFrame([(-1, -5.0, 1e12), (-2, 950_000.0, 150_000.0)], "id bigint, x double, y double")
    rows = points.unionByName(odd)
    saved = write_for_maps(rows, str(tmp_path / "map"), block_bytes=64 * 1024)
    inside = F.col("x").between(950_000, 955_000) & F.col("y").between(150_000, 155_000)
    window = saved.where(inside)
    assert sorted(r.id for r in window.collect()) == sorted(r.id for r in rows.where(inside).collect())
    window.write.format("noop").mode("overwrite").save()
    plan = window._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    read = plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    assert 0 < read < 0.25 * 200_000
    assert saved.count() == 200_002
