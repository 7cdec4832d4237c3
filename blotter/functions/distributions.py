"""Tail probabilities of the t, F and chi-square distributions.

Used on aggregated statistics only (one value per group), inside pandas
functions that Spark runs per group.
"""

from __future__ import annotations

import math

import numpy as np


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b), by its power series.

    I_x(a, b) = x^a (1 - x)^b / (a B(a, b)) * sum_n (a+b)_n / (a+1)_n x^n.
    All terms are positive, so small tails keep their relative accuracy; past
    the mean the complement I_x(a, b) = 1 - I_{1-x}(b, a) converges faster.
    """
    if not (x == x) or a <= 0 or b <= 0:
        return float("nan")
    if x <= 0.0 or x >= 1.0:
        return float(x >= 1.0)
    if x > (a + 1) / (a + b + 1):
        return 1.0 - betainc(b, a, 1.0 - x)
    terms = [1.0]
    while terms[-1] > 1e-17 * terms[0] or len(terms) < b:
        n = len(terms) - 1
        terms.append(terms[-1] * x * (a + b + n) / (a + 1 + n))
    scale = math.lgamma(a + b) - math.lgamma(a + 1) - math.lgamma(b)
    return math.exp(scale + a * math.log(x) + b * math.log1p(-x)) * math.fsum(terms)


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or not (t == t) or df <= 0:
        return float("nan")
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_quantile(prob: float, df: float) -> float:
    """The t value with upper tail ``1 - prob`` (bisection on the tail)."""
    target = 2.0 * (1.0 - prob)
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, df) > target:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_two_sided_p(mid, df) > target:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def f_upper_tail(f: float, d1: float, d2: float) -> float:
    if not (f == f) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_2_upper_tail(x: float) -> float:
    """Upper tail of chi-square with two degrees of freedom."""
    return float(math.exp(-x / 2.0)) if x == x else float("nan")


def skew_z(skew: float, n: int) -> float:
    """Standard normal score of a sample skewness (D'Agostino 1970).

    The skewness of normal samples follows a Johnson S_U curve, fitted by its
    variance and its kurtosis.
    """
    variance = 6 * (n - 2) / ((n + 1) * (n + 3))
    kurtosis = 3 * (n ** 2 + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    omega2 = math.sqrt(2 * kurtosis - 2) - 1
    return math.asinh(skew / math.sqrt(variance) * math.sqrt((omega2 - 1) / 2)) / math.sqrt(math.log(omega2) / 2)


def kurtosis_z(kurt: float, n: int) -> float:
    """Standard normal score of a sample kurtosis (Anscombe and Glynn 1983).

    The kurtosis of normal samples, standardized, is matched to a reciprocal
    chi-square by its skewness; the cube root of that is close to normal.
    """
    mean = 3 * (n - 1) / (n + 1)
    sd = math.sqrt(24 * n * (n - 2) * (n - 3) / ((n + 3) * (n + 5))) / (n + 1)
    third = 6 * (n ** 2 - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    freedom = 6 + 8 / third * (2 / third + math.hypot(1, 2 / third))
    spread = 2 / (9 * freedom)
    ratio = (1 - 2 / freedom) / (1 + (kurt - mean) / sd * math.sqrt(2 / (freedom - 4)))
    return float((1 - spread - np.cbrt(ratio)) / math.sqrt(spread))
