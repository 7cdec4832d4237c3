"""Significance of a Pearson correlation as a Column expression.

The two-sided p-value of the t test of r = 0 with ``n - 2`` degrees of
freedom has a finite series for integer degrees of freedom (Abramowitz and
Stegun 26.7.3-4).  With theta = asin(|r|), so that cos^2 theta = 1 - r^2:

- one degree of freedom: p = 1 - 2 theta / pi;
- even df: p = 1 - sin theta (1 + sum_{k=1}^{df/2-1} a_k cos^2k theta),
  a_k = a_{k-1} (2k-1) / (2k), a_0 = 1;
- odd df: p = 1 - 2/pi (theta + sin theta cos theta
  (1 + sum_{k=1}^{(df-3)/2} b_k cos^2k theta)), b_k = b_{k-1} 2k / (2k+1).

The sums are built with ``aggregate`` over ``sequence``, so the p-value is
computed in the JVM next to the correlation, with no Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F

from blotter.functions.parsing import col_of


def _series(terms: Column, c2: Column, odd: bool) -> Column:
    """sum_{k=1}^{terms} coefficient_k * c2^k, coefficients built by their ratio."""
    ks = F.when(terms >= 1, F.sequence(F.lit(1), terms.cast("int"))).otherwise(
        F.array().cast("array<int>"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"))

    def step(acc, k):
        k2 = k.cast("double") * 2
        ratio = k2 / (k2 + 1) if odd else (k2 - 1) / k2
        term = acc["term"] * ratio * c2
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    return F.aggregate(ks, start, step)["total"]


def _small_tail(x: Column, df: Column) -> Column:
    """p for large |r|, from x = 1 - r^2 directly, so that small values stay exact.

    p = I_x(df/2, 1/2) = x^(df/2) / B(df/2, 1/2) * sum_k c_k x^k / (df/2 + k),
    c_k = c_{k-1} (k - 1/2) / k; forty terms are enough for x below 0.4.
    """
    a, half = df / 2, F.lit(0.5)
    sums = F.aggregate(
        F.sequence(F.lit(1), F.lit(40)), F.struct(F.lit(1.0).alias("c"), (1 / a).alias("total")),
        lambda acc, k: F.struct((acc["c"] * (k - half) / k * x).alias("c"),
                                (acc["total"] + acc["c"] * (k - half) / k * x / (a + k)).alias("total")))["total"]
    # 1 / B(df/2, 1/2) as a finite product, for even and odd degrees of freedom.
    steps = F.floor((df - 1) / 2).cast("int")
    ks = F.when(steps >= 1, F.sequence(F.lit(1), steps)).otherwise(F.array().cast("array<int>"))
    even = F.aggregate(ks, F.lit(0.5), lambda acc, k: acc * (k + half) / k)
    odd = F.aggregate(ks, F.lit(1 / math.pi), lambda acc, k: acc * k / (k - half))
    return F.pow(x, a) * sums * F.when(df % 2 == 0, even).otherwise(odd)


def correlation_p_value(r, n) -> Column:
    """Two-sided p of the t test of r = 0 over ``n`` pairs; NULL below three pairs."""
    r, n = col_of(r).cast("double"), col_of(n).cast("long")
    df = n - 2
    theta = F.asin(F.abs(r))
    c2 = F.lit(1.0) - r * r
    even = F.sin(theta) * (1 + _series(F.floor(df / 2) - 1, c2, odd=False))
    odd = (F.lit(2 / math.pi)
           * (theta + F.sin(theta) * F.cos(theta) * (1 + _series(F.floor((df - 3) / 2), c2,
                                                                   odd=True))))
    inside = (F.when(df == 1, 1 - 2 * theta / math.pi)
              .when(df % 2 == 0, 1 - even)
              .otherwise(1 - odd))
    return (F.when(r.isNull() | n.isNull() | (n < 3), F.lit(None).cast("double"))
            .when(F.abs(r) >= 1, F.lit(0.0))
            .when(c2 < 0.4, _small_tail((1 - F.abs(r)) * (1 + F.abs(r)), df.cast("double")))
            .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), inside))))
