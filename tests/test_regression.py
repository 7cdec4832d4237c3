"""Regressions from summed moments against a fit that holds all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.operators.regression import least_squares
from blotter.operators.statistics import COEFFICIENT_SCHEMA, ols_coefficients, per_group
from blotter.plans import weather
from blotter.plans.restaurants import restaurant_crime_panel
from tests.conftest import data_dir


def test_same_coefficients_as_a_fit_over_rows(spark):
    panel = restaurant_crime_panel(spark, data_dir("sf0.01")).repartition(5)
    want = {(r.level, r.term): r for r in per_group(panel, "level", ols_coefficients, COEFFICIENT_SCHEMA).collect()}
    got = least_squares(panel, "crimes", ["restaurants_centered"], ["borough", "year"], "level").where(
        "term = 'restaurants_centered'").collect()
    assert len(got) == 3
    for r in got:
        other = want[r.level, "restaurants"]
        for name in ("estimate", "std_error", "t_value", "p_value", "ci_low", "ci_high"):
            assert r[name] == pytest.approx(other[name], rel=1e-7)


def test_weather_effects_against_a_direct_fit(spark):
    panel = weather.borough_weather_panel(spark, data_dir("odd")).cache()
    got = {(r.level, r.measure): r for r in weather.daily_weather_regression(spark, data_dir("odd")).collect()}
    assert len(got) == 9
    rows = panel.where("level = 'FELONY'").toPandas()
    assert len(rows) == 5 * rows["date"].nunique() == got["FELONY", "temperature"].n_obs
    marks = [(rows[f] == v).to_numpy(float) for f in ("borough", "year", "month", "weekday") for v in sorted(rows[f].unique())[1:]]
    table = np.column_stack([rows[weather.MEASURES].to_numpy(float), np.ones(len(rows)), *marks])
    beta, rss, rank, _ = np.linalg.lstsq(table, rows["n"].to_numpy(float), rcond=None)
    error = np.sqrt(rss[0] / (len(rows) - rank) * np.diag(np.linalg.inv(table.T @ table)))
    for i, measure in enumerate(weather.MEASURES):
        r = got["FELONY", measure]
        assert (r.estimate, r.std_error) == (pytest.approx(beta[i], rel=1e-6), pytest.approx(error[i], rel=1e-6))


def test_no_fit_without_full_rank_or_counts(spark):
    rows = spark.range(40).selectExpr("'a' AS g", "id % 7 AS y", "id * 1.0D AS x", "id * 2.0D AS z", "id % 2 AS f")
    assert least_squares(rows, "y", ["x", "z"], ["f"], "g").count() == 0
    assert least_squares(rows.withColumn("y", F.lit(0)), "y", ["x"], ["f"], "g").count() == 0
    assert least_squares(rows, "y", ["x"], ["f"], "g").count() == 3
