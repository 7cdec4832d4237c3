"""Exact top-k search by inner product over norm-sorted vectors.

Candidates are dealt into bands of descending length.  The longest are searched
first, for every query; the k-th score found there tells how long a vector must
be to reach a query's result, so each query then visits only the bands that are
long enough.  Bounded blocks of queries meet bounded parts of a band, so no task
holds all queries or a whole band, even where very many vectors are equal.

Inside a part, vectors stand by descending length and are rotated so that the first
dimensions carry most of the energy (singular vectors of a sample).  A block
is skipped for a query when length times length cannot reach the query's
current k-th score, and so are vectors whose partial product over the first
dimensions plus the product of the remaining lengths cannot (both are
Cauchy-Schwarz bounds).  Only survivors are scored, in integers.

Defined results: vectors that are null, empty, or that hold null or non-finite
components take no part.  A shorter vector counts as if zeros followed.  Ties go to the smaller key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from blotter.llm.tables import saved

PART_ROWS = 16_384             # candidates searched together, about
QUERY_ROWS = 4_096             # queries searched together, about
BANDS = 64                     # bands of length
BLOCK = 1_024
SLACK = 1e-6                   # relative room for rounding in the rotated bounds


def whole_numbers(vectors: DataFrame, key: str, vector: str, factor: float) -> DataFrame:
    """(key, v): every usable vector, scaled and rounded down to integers."""
    usable = F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(usable & (F.size(vector) > 0)).select(
        F.col(key).cast("bigint").alias("key"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * factor)).alias("v"))


def rotation(sample: np.ndarray) -> np.ndarray:
    """Orthogonal axes of the sample, strongest first."""
    return np.linalg.svd(sample.T @ sample)[0]


def search(queries: np.ndarray, query_keys: np.ndarray, rows: np.ndarray, keys: np.ndarray,
           axes: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of each query within one part: query positions, keys, scores.

    ``floor`` is a score that k other rows are known to reach; rows below it are of no use.
    """
    lengths = np.sqrt((rows * rows).sum(1))
    order = np.lexsort((keys, -lengths))
    rows, keys, lengths = rows[order], keys[order], lengths[order]
    head = max(1, rows.shape[1] // 4)
    turned, q_turned = rows @ axes, queries @ axes
    tails = np.sqrt((turned[:, head:] ** 2).sum(1))
    q_tails = np.sqrt((q_turned[:, head:] ** 2).sum(1))
    q_lengths = np.sqrt((queries * queries).sum(1))
    best = np.full((len(queries), k), -np.inf)
    owner = np.full((len(queries), k), np.iinfo(np.int64).max)
    for at in range(0, len(rows), BLOCK):
        part = slice(at, at + BLOCK)
        room = SLACK * (1 + q_lengths * lengths[at])
        least = np.maximum(best[:, -1], floor)
        live = np.flatnonzero(q_lengths * lengths[at] + room >= least)
        if not len(live):
            break               # later rows are shorter still for every query
        bound = (q_turned[live, :head] @ turned[part, :head].T
                 + np.outer(q_tails[live], tails[part]) + room[live, None])
        open_rows = (bound >= least[live, None]) & (query_keys[live, None] != keys[part])
        columns = np.flatnonzero(open_rows.any(0))
        if not len(columns):
            continue
        scores = np.where(open_rows[:, columns], queries[live] @ rows[part][columns].T, -np.inf)
        names = np.broadcast_to(keys[part][columns], scores.shape)
        merged, owners = np.hstack([best[live], scores]), np.hstack([owner[live], names])
        # A row enters when it beats the k-th best; only those rows are ordered by score and key.
        entry = -np.partition(-merged, k - 1, axis=1)[:, k - 1:k]
        line, column = np.nonzero((merged >= entry) & (merged > -np.inf))
        value, name = merged[line, column], owners[line, column]
        turn = np.lexsort((name, -value, line))
        line, value, name = line[turn], value[turn], name[turn]
        place = np.arange(len(line)) - np.searchsorted(line, line)
        first = place < k
        best[live], owner[live] = -np.inf, np.iinfo(np.int64).max
        best[live[line[first]], place[first]] = value[first]
        owner[live[line[first]], place[first]] = name[first]
    at, place = np.nonzero((best > -np.inf) & (best >= floor[:, None]))
    return at, owner[at, place], best[at, place]


def _at(values: list[int], i: Column) -> Column:
    return F.element_at(F.lit(values), i + 1)


def _best(found: DataFrame, k: int) -> DataFrame:
    """(query_id, best): the k best hits of each query, best first."""
    return found.groupBy("query_id").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("less"), "other"))), 1, k).alias("best"))


def top_products(vectors: DataFrame, is_query, key: str = "vec_id", vector: str = "embedding",
                 k: int = 20, factor: float = 64.0, sample_rows: int = 5_000) -> DataFrame:
    """For each vector whose key meets ``is_query``: its k best others.

    Returns query_id, rank (from 1), the other vector's key and the score.
    """
    numbers = whole_numbers(vectors, key, vector, factor)
    numbers = saved(numbers.withColumn("length", F.sqrt(F.aggregate(
        "v", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))), "whole_vectors")
    steps = [i / BANDS for i in range(1, BANDS)]
    count, width, cuts = numbers.agg(F.count("*"), F.max(F.size("v")), F.percentile_approx("length", steps)).first()
    width, cuts = width or 1, sorted(set(cuts or []), reverse=True)

    def matrix(lists) -> np.ndarray:
        table = np.zeros((len(lists), width))
        for line, v in zip(table, lists):
            line[:len(v)] = v
        return table

    share = min(1.0, sample_rows / max(count, 1))
    sample = (numbers.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(share * 1_000_000))
              .select("v").limit(2 * sample_rows).toPandas()["v"])
    axes = rotation(matrix(sample)) if len(sample) else np.eye(width)

    # Band 0 holds the longest vectors; a band has as many parts as its rows need.
    band = F.size(F.filter(F.lit(cuts).cast("array<double>"), lambda cut: cut > F.col("length")))
    rows = numbers.withColumn("band", band)
    sizes = {r.band: r for r in rows.groupBy("band").agg(F.count("*").alias("n"), F.max("length").alias("longest")).collect()}
    parts = [-(-sizes[b].n // PART_ROWS) if b in sizes else 0 for b in range(len(cuts) + 1)]
    before = [sum(parts[:b]) for b in range(len(parts) + 1)]     # parts of longer bands
    longest = [sizes[b].longest if b in sizes else -1.0 for b in range(len(parts))]
    rows = rows.withColumn("part", (_at(before, F.col("band")) + F.pmod(
        F.xxhash64("key"), F.greatest(_at(parts, F.col("band")), F.lit(1)))).cast("int"))

    def within(part: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        names = {"query_id": "int64", "other": "int64", "score": "int64"}
        if part.empty or asked.empty:
            return pd.DataFrame({n: pd.Series(dtype=t) for n, t in names.items()})
        q_keys = asked["key"].to_numpy()
        at, other, score = search(matrix(asked["v"]), q_keys, matrix(part["v"]), part["key"].to_numpy(), axes, k,
                                  asked["floor"].to_numpy(float))
        return pd.DataFrame({"query_id": q_keys[at], "other": other, "score": score}).astype(names)

    def searched(candidates: DataFrame, queries: DataFrame) -> DataFrame:
        """Hits of every pair of a candidate part and a query pack."""
        return (candidates.select("part", "pack", "key", "v").groupBy("part", "pack")
                .cogroup(queries.select("part", "pack", "key", "v", "floor").groupBy("part", "pack"))
                .applyInPandas(within, "query_id bigint, other bigint, score bigint"))

    queries = numbers.where(is_query(F.col("key")))
    packs = -(-queries.count() // QUERY_ROWS) or 1
    first = saved(searched(
        rows.where("part = 0").withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1)))),
        queries.select("key", "v", F.lit(0).alias("part"), F.lit(float("-inf")).alias("floor"),
                       F.pmod(F.xxhash64("key", F.lit(1)), F.lit(packs)).cast("int").alias("pack"))), "longest_hits")
    floors = _best(first, k).where(F.size("best") == k).select(
        F.col("query_id").alias("key"), (-F.element_at("best", -1)["less"]).cast("double").alias("floor"))
    # A query visits the first ``reach`` bands: those long enough for its k-th score.
    near_enough = F.size(F.filter(F.lit(longest), lambda far: (
        far * F.col("length") + SLACK * (1 + far * F.col("length")) >= F.col("floor")) & (far >= 0)))
    last = F.lit(len(parts))
    queries = saved(queries.join(floors, "key", "left").select(
        "key", "v", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"),
        F.when(F.col("floor").isNull(), last).otherwise(near_enough).alias("reach")), "bounded_queries")
    # Packs hold queries of one reach, the furthest first, so a band meets the first packs only.
    asking = {r.reach: r["count"] for r in queries.groupBy("reach").count().collect()}
    packs = [-(-asking.get(reach, 0) // QUERY_ROWS) for reach in range(len(parts) + 1)]
    further = [sum(packs[reach + 1:]) for reach in range(len(packs))]
    queries = queries.where(_at(before, F.col("reach")) > 1).withColumn("pack", (_at(further, F.col("reach")) + F.pmod(
        F.xxhash64("key", F.lit(1)), _at(packs, F.col("reach")))).cast("int"))
    rest = searched(
        rows.where((F.col("part") > 0) & (_at(further, F.col("band")) > 0)).withColumn(
            "pack", F.explode(F.sequence(F.lit(0), _at(further, F.col("band")) - 1))),
        queries.withColumn("part", F.explode(F.sequence(F.lit(1), _at(before, F.col("reach")) - 1))))
    return _best(first.unionByName(rest), k).select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("hit.other").alias(key),
        (-F.col("hit.less")).alias("score"))
