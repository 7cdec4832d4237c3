"""Correlation and least-squares fits over grouped data.

Correlations are aggregates (one pass, partial sums per task) and their
p-values are JVM expressions (``functions.significance``).  The panel
regressions run in pandas on already-aggregated groups: a level's panel has
one row per borough and year, so its size is fixed by the calendar and the
city, not by the number of complaints.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from blotter.functions.distributions import (
    chi2_2_upper_tail, f_upper_tail, kurtosis_z, skew_z, t_quantile, t_two_sided_p,
)
from blotter.functions.parsing import col_of
from blotter.functions.significance import correlation_p_value
from blotter.session import ship_library

__all__ = ["correlation_p_value", "pearson", "pairs", "ols_coefficients", "ols_fit_summary",
           "ols_diagnostics", "per_group"]


def pearson(x, y) -> Column:
    """Pearson r over rows where both are non-NULL; NULL for under two pairs or a constant side."""
    x, y = col_of(x).cast("double"), col_of(y).cast("double")
    # Rounding can leave a constant side a tiny variance, so its extremes decide.
    px, py = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    varies = (F.min(px) < F.max(px)) & (F.min(py) < F.max(py))
    return F.when(varies, F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))))


def pairs(x, y) -> Column:
    return F.regr_count(col_of(y).cast("double"), col_of(x).cast("double"))


# --- fixed-effects least squares ------------------------------------------

COEFFICIENT_SCHEMA = ("level string, term string, estimate double, std_error double, "
                      "t_value double, p_value double, ci_low double, ci_high double")
FIT_SCHEMA = ("level string, n_obs bigint, df_model bigint, df_resid bigint, r2 double, "
              "adj_r2 double, f_stat double, f_pvalue double, log_likelihood double, "
              "aic double, bic double")
DIAGNOSTIC_SCHEMA = ("level string, skew double, kurtosis double, jarque_bera double, "
                     "jb_pvalue double, omnibus double, omnibus_pvalue double, "
                     "durbin_watson double, condition_number double")


def _design(pdf: pd.DataFrame, y: str, x: str, factors: list[str]):
    """Intercept, treatment indicators of each factor (first level dropped), then ``x``."""
    pdf = pdf.sort_values(["year", "borough"]).reset_index(drop=True)
    cols, names = [np.ones(len(pdf))], ["Intercept"]
    for f in factors:
        levels = sorted(pdf[f].unique())
        for lv in levels[1:]:
            cols.append((pdf[f] == lv).to_numpy(dtype=float))
            names.append(f"{f}[T.{lv}]")
    cols.append(pdf[x].to_numpy(dtype=float))
    names.append(x.split("_")[0])
    return pdf, np.column_stack(cols), pdf[y].to_numpy(dtype=float), names


def _fit(pdf: pd.DataFrame, y: str, x: str, factors: list[str]):
    pdf, X, yv, names = _design(pdf, y, x, factors)
    n, p = X.shape
    if n <= p or np.linalg.matrix_rank(X) < p:
        return None
    xtx = X.T @ X
    beta = np.linalg.solve(xtx, X.T @ yv)
    resid = yv - X @ beta
    rss = float(resid @ resid)
    return dict(pdf=pdf, X=X, y=yv, names=names, n=n, p=p, xtx=xtx, beta=beta,
                resid=resid, rss=rss)


def ols_coefficients(pdf: pd.DataFrame, y="crimes", x="restaurants_centered",
                     factors=("borough", "year")) -> pd.DataFrame:
    level = pdf["level"].iloc[0]
    fit = _fit(pdf, y, x, list(factors))
    cols = ["level", "term", "estimate", "std_error", "t_value", "p_value", "ci_low", "ci_high"]
    if fit is None:
        return pd.DataFrame(columns=cols)
    df_resid = fit["n"] - fit["p"]
    sigma2 = fit["rss"] / df_resid
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(fit["xtx"])))
    crit = t_quantile(0.975, df_resid)
    rows = []
    for name, b, s in zip(fit["names"], fit["beta"], se):
        t = b / s if s > 0 else float("nan")
        rows.append((level, name, float(b), float(s), float(t),
                     t_two_sided_p(t, df_resid), float(b - crit * s), float(b + crit * s)))
    return pd.DataFrame(rows, columns=cols)


def ols_fit_summary(pdf: pd.DataFrame, y="crimes", x="restaurants_centered",
                    factors=("borough", "year")) -> pd.DataFrame:
    level = pdf["level"].iloc[0]
    fit = _fit(pdf, y, x, list(factors))
    cols = ["level", "n_obs", "df_model", "df_resid", "r2", "adj_r2", "f_stat", "f_pvalue",
            "log_likelihood", "aic", "bic"]
    if fit is None:
        return pd.DataFrame(columns=cols)
    n, p, rss = fit["n"], fit["p"], fit["rss"]
    yv = fit["y"]
    tss = float(((yv - yv.mean()) ** 2).sum())
    r2 = 1.0 - rss / tss if tss > 0 else float("nan")
    adj = 1.0 - (1.0 - r2) * (n - 1) / (n - p)
    f_stat = ((tss - rss) / (p - 1)) / (rss / (n - p)) if rss > 0 else float("inf")
    ll = -n / 2.0 * (math.log(2 * math.pi) + math.log(rss / n) + 1.0) if rss > 0 else float("inf")
    return pd.DataFrame([(level, n, p - 1, n - p, r2, adj, f_stat,
                          f_upper_tail(f_stat, p - 1, n - p), ll, -2 * ll + 2 * p,
                          -2 * ll + p * math.log(n))], columns=cols)


def ols_diagnostics(pdf: pd.DataFrame, y="crimes", x="restaurants_centered",
                    factors=("borough", "year")) -> pd.DataFrame:
    level = pdf["level"].iloc[0]
    fit = _fit(pdf, y, x, list(factors))
    cols = ["level", "skew", "kurtosis", "jarque_bera", "jb_pvalue", "omnibus",
            "omnibus_pvalue", "durbin_watson", "condition_number"]
    if fit is None:
        return pd.DataFrame(columns=cols)
    e, n = fit["resid"], fit["n"]
    c = e - e.mean()
    m2, m3, m4 = (c ** 2).mean(), (c ** 3).mean(), (c ** 4).mean()
    skew = m3 / m2 ** 1.5 if m2 > 0 else float("nan")
    kurt = m4 / m2 ** 2 if m2 > 0 else float("nan")
    jb = n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0)
    try:
        omnibus = skew_z(skew, n) ** 2 + kurtosis_z(kurt, n) ** 2
    except (ValueError, ZeroDivisionError):
        omnibus = float("nan")
    dw = float((np.diff(e) ** 2).sum() / (e ** 2).sum()) if (e ** 2).sum() > 0 else float("nan")
    eig = np.linalg.eigvalsh(fit["xtx"])
    cond = math.sqrt(eig.max() / eig.min()) if eig.min() > 0 else float("inf")
    return pd.DataFrame([(level, skew, kurt, jb, chi2_2_upper_tail(jb), omnibus,
                          chi2_2_upper_tail(omnibus), dw, cond)], columns=cols)


def per_group(df: DataFrame, key: str, fn, schema: str) -> DataFrame:
    """Run a pandas fit once per ``key`` group of an aggregated panel."""
    ship_library(df.sparkSession)
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf)

    return df.groupBy(key).applyInPandas(run, schema=schema)
