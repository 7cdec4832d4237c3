"""A Merkle manifest of a table, and a proof for every row.

Every source is a tree: its rows, in key order, are the leaves, and each run of
16 neighbours is hashed into one node until one is left.  These subroots, in
the order of their sources, form a last tree whose root stands for the whole
table.  A row's proof is the list of digests that lead from it to the root.

Proofs are made for a stretch of neighbouring rows at once.  The stretch works
out which nodes it needs and cannot derive from its own rows, fetches each of
them once, derives what its rows share, and writes out the single proofs.

Digests are lower-case hexadecimal SHA-256 and are hashed as text.  Defined
results: a null value and an empty text have different digests; rows
with a missing key come first, and rows with equal keys follow their digests;
a null source is a source of its own and comes first; an empty table gives no
rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from blotter.llm.tables import saved

WIDTH = 16                     # neighbours hashed into one node
STRETCH = WIDTH ** 3           # rows whose proofs are made together
SOURCES = "*"                  # the tree over all subroots; others start with "=" or are empty


@dataclass(frozen=True)
class Manifest:
    """The saved parts of a manifest."""

    rows: DataFrame            # key, tree, place, size (rows of the tree), leaf, claim
    nodes: DataFrame           # tree, level, place, digest; level 0 holds the leaves
    trees: DataFrame           # tree, seat (its place among the subroots), seats


def row_digest(columns: list[str | Column]) -> Column:
    """Digest of the values in turn: ``-`` for null, else byte count, ``:`` and text."""
    texts = [(F.col(f"`{c}`") if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def in_order(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with their ``place`` (from 0) in their tree, and the tree's ``size``.

    Rows are dealt by ranges of tree and order, so a tree of any size is spread
    over many tasks; only the row count of each range is added up.
    """
    dealt = saved(rows.repartitionByRange("tree", *order).withColumn("_part", F.spark_partition_id()), name)
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("tree", "_part").agg(F.count("*").alias("_rows")).select(
        "tree", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
        F.sum("_rows").over(tree).alias("size"))
    inside = F.row_number().over(Window.partitionBy("tree", "_part").orderBy(*order))
    return (dealt.join(starts, ["tree", "_part"]).withColumn("place", F.col("_start") + inside - 1)
            .drop("_part", "_start"))


def hashed_up(leaves: DataFrame, name: str) -> DataFrame:
    """All nodes (tree, level, place, size, digest) above and with the given leaves.

    ``size`` is the number of nodes on the same level of the tree.
    """
    level = leaves.select("tree", F.lit(0).alias("level"), "place", "size", "digest")
    nodes = level
    run = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda x: x["digest"])
    while not (open_trees := level.where("size > 1")).isEmpty():
        level = saved(open_trees.groupBy("tree", "level", "size", F.expr(f"place div {WIDTH}").alias("place"))
                      .agg(F.sha2(F.array_join(run, ""), 256).alias("digest"))
                      .select("tree", (F.col("level") + 1).alias("level"), "place",
                              F.expr(f"(size + {WIDTH - 1}) div {WIDTH}").alias("size"), "digest"), name)
        nodes = nodes.unionByName(level)
    return nodes


def build(docs: DataFrame, columns: list[str], key: str = "doc_id", source: str = "source",
          claim: Column | None = None) -> Manifest:
    """The manifest of ``docs`` over the values of ``columns``.

    ``claim`` is the digest of each row as it is to be checked, for instance
    of a later copy of the row joined to ``docs``; without it, rows stand for themselves.
    """
    leaf = row_digest(columns)
    of = F.col(f"`{source}`").cast("string")
    hashed = saved(docs.select(
        F.col(f"`{key}`").alias("key"), F.coalesce(F.concat(F.lit("="), of), F.lit("")).alias("tree"),
        leaf.alias("leaf"), (leaf if claim is None else claim).alias("claim"),
        F.monotonically_increasing_id().alias("_row")), "manifest_digests")
    rows = saved(in_order(hashed, ["key", "leaf", "_row"], "manifest_ranges").drop("_row"), "manifest_rows")
    nodes = hashed_up(rows.withColumnRenamed("leaf", "digest"), "manifest_nodes")
    subroots = nodes.where("size = 1").select(F.lit(SOURCES).alias("tree"), F.col("tree").alias("of"), "digest")
    seats = saved(in_order(subroots, ["of"], "manifest_subroots"), "manifest_seats")
    nodes = nodes.unionByName(hashed_up(seats, "manifest_top"))
    return Manifest(rows, nodes.drop("size"), seats.select(
        F.col("of").alias("tree"), F.col("place").alias("seat"), F.col("size").alias("seats")))


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _steps(tree: str, size: int, seats: int) -> list[tuple[str, int, int]]:
    """(tree, level, nodes on it) for every level with neighbours between a row and the root."""
    steps = []
    for name, left in ((tree, size), (SOURCES, seats)):
        level = 0
        while left > 1:
            steps.append((name, level, left))
            left, level = -(-left // WIDTH), level + 1
    return steps


def _above(places: np.ndarray, step: int, steps: list[tuple[str, int, int]], seat: int) -> np.ndarray:
    """Places on the next step; the step into the tree of subroots starts at the seat."""
    enters = step + 1 < len(steps) and steps[step + 1][0] != steps[step][0]
    return np.full(len(places), seat) if enters else places // WIDTH


def _start(places: np.ndarray, tree: str, steps: list[tuple[str, int, int]], seat: int) -> np.ndarray:
    """Places on the first step; a source with one row starts among the subroots."""
    return places if steps and steps[0][0] == tree else np.full(len(places), seat)


def missing_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """The fewest nodes that the rows of one stretch need besides themselves."""
    tree, size, seat, seats = rows[["tree", "size", "seat", "seats"]].iloc[0]
    steps, found = _steps(tree, size, seats), []
    own = np.unique(_start(rows["place"].to_numpy(), tree, steps, seat))
    for i, (of, level, nodes) in enumerate(steps):
        runs = np.unique(own // WIDTH)
        members = (runs[:, None] * WIDTH + np.arange(WIDTH)).ravel()
        absent = np.setdiff1d(members[members < nodes], own)
        found += [(tree, rows["place"].iloc[0] // STRETCH, of, level, place) for place in absent]
        own = np.unique(_above(own, i, steps, seat))
    return pd.DataFrame(found, columns=["tree", "stretch", "of", "level", "place"], dtype=object)


def expanded_proofs(rows: pd.DataFrame, fetched: pd.DataFrame) -> Iterator[tuple]:
    """(subroot, root, proof, folded root) of each row of a stretch; a proof has one list per step."""
    tree, size, seat, seats = rows[["tree", "size", "seat", "seats"]].iloc[0]
    steps = _steps(tree, size, seats)
    layers: list[dict[int, str]] = [{} for _ in range(len(steps) + 1)]
    number = {(of, level): i for i, (of, level, _) in enumerate(steps)}
    for of, level, place, digest in zip(fetched["of"], fetched["level"], fetched["place"], fetched["digest"]):
        layers[number[of, level]][place] = digest
    starts = _start(rows["place"].to_numpy(), tree, steps, seat).tolist()
    layers[0].update(zip(starts, rows["leaf"]))

    def run(step: int, place: int) -> range:
        first = place - place % WIDTH
        return range(first, min(first + WIDTH, steps[step][2]))

    def above(step: int, place: int) -> int:
        return int(_above(np.array([place]), step, steps, seat)[0])

    own = sorted(set(starts))
    for i in range(len(steps)):                     # what the rows share is derived once
        parents = {place // WIDTH: place for place in own}
        own = []
        for place in parents.values():
            up = above(i, place)
            layers[i + 1][up] = _digest("".join(layers[i][p] for p in run(i, place)))
            own.append(up)
    root = next(iter(layers[-1].values()))
    inner = sum(of == tree for of, _, _ in steps)   # steps inside the source
    folded: dict[tuple[int, int, str], str] = {}

    def fold(step: int, place: int, value: str) -> str:
        if step == len(steps):
            return value
        if (step, place, value) not in folded:
            text = "".join(value if p == place else layers[step][p] for p in run(step, place))
            folded[step, place, value] = fold(step + 1, above(step, place), _digest(text))
        return folded[step, place, value]

    upper: dict[tuple[int, int], list[list[str]]] = {}

    def proof(step: int, place: int) -> list[list[str]]:
        if step == len(steps):
            return []
        siblings = [layers[step][p] for p in run(step, place) if p != place]
        up = (step + 1, above(step, place))
        if up not in upper:
            upper[up] = proof(*up)
        return [siblings, *upper[up]]

    for place, leaf, claim in zip(starts, rows["leaf"], rows["claim"]):
        at, value = place, leaf
        for i in range(inner):
            at = above(i, at)
            value = layers[i + 1][at]
        yield value, root, proof(0, place), fold(0, place, claim)


def proofs(manifest: Manifest, rows: DataFrame | None = None, keep_proofs: bool = True) -> DataFrame:
    """A proof for each of ``rows`` (some rows of the manifest; default: all).

    Returns key, leaf, subroot, root, ``proof`` (one list of digests per level; left
    out without ``keep_proofs``), ``proof_sha256`` (of all its digests in turn),
    ``folded_root`` (the root that the row's claim leads to) and ``verified``.
    """
    rows = manifest.rows if rows is None else rows
    key_type = rows.schema["key"].dataType
    placed = (rows.join(manifest.trees, "tree")
              .withColumn("stretch", F.expr(f"place div {STRETCH}")).withColumn("key", F.col("key").cast("string")))
    asked = placed.select("tree", "stretch", "place", "size", "seat", "seats").groupBy("tree", "stretch").applyInPandas(
        missing_nodes, "tree string, stretch bigint, of string, level int, place bigint")
    nodes = manifest.nodes.withColumnRenamed("tree", "of")
    fetched = asked.join(nodes, ["of", "level", "place"])
    schema = "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string"

    def expand(mine: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(mine):
            for key, leaf, (subroot, root, proof, back) in zip(mine["key"], mine["leaf"], expanded_proofs(mine, others)):
                row = (key, leaf, subroot, root, _digest("".join(map("".join, proof))), back)
                out.append((*row, proof) if keep_proofs else row)
        names = [part.split()[0] for part in schema.split(", ")]
        return pd.DataFrame(out, columns=[*names, "proof"] if keep_proofs else names)

    proven = placed.groupBy("tree", "stretch").cogroup(fetched.groupBy("tree", "stretch")).applyInPandas(
        expand, schema + ", proof array<array<string>>" * keep_proofs)
    return proven.withColumn("key", F.col("key").cast(key_type)).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
