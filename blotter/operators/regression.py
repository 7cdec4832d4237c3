"""Least squares over panels of any size.

A regression needs its rows only for the sums of products of all pairs of columns.
Every task adds up these sums over its own rows, Spark adds the tasks' sums, and
only one small matrix per regression is solved.  No task holds a whole panel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from blotter.functions.distributions import t_quantile, t_two_sided_p
from blotter.session import ship_library

TERMS = ("term string, n_obs bigint, estimate double, std_error double, t_value double, p_value double, "
         "ci_low double, ci_high double")


def factor_values(panel: DataFrame, factors: list[str]) -> dict[str, list]:
    """The sorted values of each factor: one row of small sets."""
    sets = panel.agg(*[F.sort_array(F.collect_set(f)).alias(f) for f in factors]).first()
    return {f: list(sets[f]) for f in factors}


def moment_sums(panel: DataFrame, y: str, xs: list[str], values: dict[str, list], by: str) -> DataFrame:
    """Sum of the product of columns ``i`` and ``j`` per ``by`` group; the last column is ``y``.

    The others are an intercept, ``xs``, and an indicator for all but the first value of each factor.
    """
    def columns(rows: pd.DataFrame) -> np.ndarray:
        marks = [(rows[f] == v).to_numpy(float) for f, found in values.items() for v in found[1:]]
        return np.column_stack([np.ones(len(rows)), *[rows[x].to_numpy(float) for x in xs], *marks, rows[y].to_numpy(float)])

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict = {}
        for batch in batches:
            for group, rows in batch.groupby(by):
                table = columns(rows)
                sums[group] = sums.get(group, 0) + table.T @ table
        for group, matrix in sums.items():
            i, j = np.triu_indices(len(matrix))
            yield pd.DataFrame({by: group, "i": i, "j": j, "total": matrix[i, j]})

    kind = panel.schema[by].dataType.simpleString()
    return (panel.select(by, y, *xs, *values).mapInPandas(add_up, f"`{by}` {kind}, i int, j int, total double")
            .groupBy(by, "i", "j").agg(F.sum("total").alias("total")))


def solve(sums: pd.DataFrame, names: list[str]) -> list[tuple]:
    """Coefficients of one regression; none where ``y`` is 0 throughout or columns depend on each other."""
    size = len(names) + 1
    matrix = np.zeros((size, size))
    matrix[sums["i"], sums["j"]] = matrix[sums["j"], sums["i"]] = sums["total"]
    xx, xy, yy, n = matrix[:-1, :-1], matrix[:-1, -1], matrix[-1, -1], int(matrix[0, 0])
    scale = np.sqrt(np.diag(xx))
    free = n - len(names)
    if yy == 0 or free <= 0 or not scale.all() or np.linalg.matrix_rank(xx / np.outer(scale, scale), tol=1e-10) < len(names):
        return []
    inverse = np.linalg.inv(xx / np.outer(scale, scale)) / np.outer(scale, scale)
    beta = inverse @ xy
    error = np.sqrt(max(yy - beta @ xy, 0.0) / free * np.diag(inverse))
    reach = t_quantile(0.975, free)
    out = []
    for name, b, s in zip(names, beta.tolist(), error.tolist()):
        t = b / s if s > 0 else float("nan")
        out.append((name, n, b, s, t, t_two_sided_p(t, free), b - reach * s, b + reach * s))
    return out


def least_squares(panel: DataFrame, y: str, xs: list[str], factors: list[str], by: str) -> DataFrame:
    """One regression per ``by`` value: each term's estimate, standard error, t test and 95% interval.

    Factor levels are those found in the panel; the first of each is left out.
    """
    ship_library(panel.sparkSession)
    values = factor_values(panel, factors)
    names = ["Intercept", *xs, *[f"{f}={v}" for f, found in values.items() for v in found[1:]]]
    kind = panel.schema[by].dataType.simpleString()
    fields = [part.split()[0] for part in TERMS.split(", ")]

    def fit(sums: pd.DataFrame) -> pd.DataFrame:
        rows = [(sums[by].iloc[0], *row) for row in solve(sums, names)]
        return pd.DataFrame(rows, columns=[by, *fields], dtype=object)

    return moment_sums(panel, y, xs, values, by).groupBy(by).applyInPandas(fit, f"`{by}` {kind}, {TERMS}")
