"""Correlations, p-values and panel regressions against independent NumPy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from blotter.functions.distributions import (
    betainc, chi2_2_upper_tail, f_upper_tail, t_quantile, t_two_sided_p,
)
from blotter.operators.statistics import (
    correlation_p_value, ols_coefficients, ols_diagnostics, ols_fit_summary, pairs, pearson,
)


def test_distribution_tails_match_closed_forms():
    # t with one degree of freedom is Cauchy: P(|T| > t) = 1 - 2 atan(t) / pi
    for t in [0.1, 1.0, 3.7]:
        assert t_two_sided_p(t, 1) == pytest.approx(1 - 2 * math.atan(t) / math.pi, rel=1e-10)
    # t with two degrees of freedom: P(|T| > t) = 1 - t / sqrt(2 + t^2)
    for t in [0.5, 2.0, 9.0]:
        assert t_two_sided_p(t, 2) == pytest.approx(1 - t / math.sqrt(2 + t * t), rel=1e-10)
    assert t_quantile(0.975, 2) == pytest.approx(4.302652729749464, rel=1e-9)
    # F(2, d2) upper tail is (1 + 2f/d2)^(-d2/2)
    assert f_upper_tail(3.0, 2, 10) == pytest.approx((1 + 0.6) ** -5, rel=1e-10)
    assert chi2_2_upper_tail(2.0) == pytest.approx(math.exp(-1))
    assert betainc(2.0, 3.0, 0.4) == pytest.approx(0.5248, rel=1e-10)


def test_pearson_guards(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 2.0), ("a", 2.0, 4.0), ("a", 3.0, 7.0), ("b", 1.0, 5.0), ("b", 2.0, 5.0),
         ("c", 1.0, 1.0), ("d", 1.0, None), ("d", 2.0, 3.0)], "g string, x double, y double")
    got = {r.g: (r.n, r.r) for r in df.groupBy("g").agg(pairs("x", "y").alias("n"),
                                                     pearson("x", "y").alias("r")).collect()}
    want = np.corrcoef([1, 2, 3], [2, 4, 7])[0, 1]
    assert got["a"][0] == 3 and got["a"][1] == pytest.approx(want)
    assert got["b"] == (2, None) and got["c"] == (1, None) and got["d"] == (1, None)


def test_correlation_p_value(spark):
    df = spark.createDataFrame([(0.5, 4), (0.3, 6), (0.9, 2), (None, 10), (1.0, 5)],
                               "r double, n long")
    got = [r[0] for r in df.select(correlation_p_value("r", "n")).collect()]
    assert got[0] == pytest.approx(0.5) and got[2] is None and got[3] is None
    assert got[1] == pytest.approx(t_two_sided_p(0.3 * math.sqrt(4 / 0.91), 4))
    assert got[4] == 0.0


def panel(unbalanced=True, seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for b in ["BRONX", "BROOKLYN", "MANHATTAN", "QUEENS"]:
        for y in range(2010, 2016):
            if unbalanced and b == "QUEENS" and y in (2011, 2014):
                continue
            r = float(rng.integers(2, 40))
            rows.append(("FELONY", b, y, float(100 + 3 * r + rng.normal(0, 5)), r))
    pdf = pd.DataFrame(rows, columns=["level", "borough", "year", "crimes", "restaurants"])
    pdf["restaurants_centered"] = pdf["restaurants"] - pdf["restaurants"].mean()
    return pdf


def independent_design(pdf):
    pdf = pdf.sort_values(["year", "borough"])
    b = pd.get_dummies(pdf["borough"], drop_first=True, dtype=float)
    y = pd.get_dummies(pdf["year"], drop_first=True, dtype=float)
    X = np.column_stack([np.ones(len(pdf)), b.to_numpy(), y.to_numpy(),
                         pdf["restaurants_centered"].to_numpy()])
    return X, pdf["crimes"].to_numpy()


def test_ols_matches_least_squares_on_an_unbalanced_panel():
    pdf = panel()
    X, yv = independent_design(pdf)
    beta, *_ = np.linalg.lstsq(X, yv, rcond=None)
    coef = ols_coefficients(pdf)
    assert list(coef["term"])[:2] == ["Intercept", "borough[T.BROOKLYN]"]
    assert list(coef["term"])[-1] == "restaurants"
    assert np.allclose(coef["estimate"].to_numpy(), beta)
    resid = yv - X @ beta
    n, p = X.shape
    cov = resid @ resid / (n - p) * np.linalg.pinv(X.T @ X)
    assert np.allclose(coef["std_error"].to_numpy(), np.sqrt(np.diag(cov)))
    fit = ols_fit_summary(pdf).iloc[0]
    tss = ((yv - yv.mean()) ** 2).sum()
    assert fit["r2"] == pytest.approx(1 - resid @ resid / tss)
    assert fit["df_resid"] == n - p and fit["df_model"] == p - 1
    diag = ols_diagnostics(pdf).iloc[0]
    assert diag["durbin_watson"] == pytest.approx(np.sum(np.diff(resid) ** 2) / np.sum(resid ** 2))
    eig = np.linalg.eigvals(X.T @ X).real
    assert diag["condition_number"] == pytest.approx(math.sqrt(eig.max() / eig.min()))


def test_rank_deficient_or_small_designs_give_no_rows():
    pdf = panel(unbalanced=False)
    pdf["restaurants_centered"] = 1.0
    assert ols_coefficients(pdf).empty and ols_fit_summary(pdf).empty
    tiny = panel().head(4)
    assert ols_diagnostics(tiny).empty


def test_ols_runs_per_group_in_spark(spark):
    from blotter.operators.statistics import COEFFICIENT_SCHEMA, per_group
    pdf = panel()
    two = pd.concat([pdf, pdf.assign(level="VIOLATION", crimes=pdf["crimes"] * 2)])
    out = per_group(spark.createDataFrame(two), "level", ols_coefficients, COEFFICIENT_SCHEMA)
    got = {(r.level, r.term): r.estimate for r in out.collect()}
    assert got[("VIOLATION", "restaurants")] == pytest.approx(2 * got[("FELONY", "restaurants")])
