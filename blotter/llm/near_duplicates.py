"""Near-duplicate documents by compressed min-hash registers and exact checks.

A document is the set of its distinct runs of ``words`` words.  Each of 240
registers keeps the smallest hash of the set under its own permutation, stored
as the position of the leading one bit plus ten mantissa bits.  Documents that
agree on all registers of a band meet in a bucket.  Agreement over all
registers, corrected for chance agreement of compressed values, estimates the
similarity; pairs that could reach the threshold are then decided on the full
sets.

Equal sets are merged first.  In a bucket every set is compared with the
smallest one, then, where the links found so far leave a bucket in several
components, with a few others drawn at random.  What is left are sets of
different components that still share a bucket.  Sets whose buckets overlap
fill blocks of bounded size together, and two blocks are compared at once, so
that a large group of almost similar sets never becomes a row per pair.  No
link that would join two components is skipped.

Defined results: texts without words (or null) have an empty set and stand
alone; with fewer words than a run, the whole text is the only run.  A pair at
the threshold misses every band with a probability of 5 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from blotter.llm.tables import saved

BANDS, ROWS = 40, 6
REGISTERS = BANDS * ROWS
MANTISSA = 10                  # bits kept below the leading one
DRAWN = 3                      # further sets that a split bucket is compared with
PART = 1_000                   # sets of a bucket that one task compares with those drawn
BLOCK = 25_000                 # word runs in a block of sets; a set counts for SET more
SET = 300
EVEN = 64                      # blocks of a group from which on they grow with it, up to LARGEST times BLOCK
LARGEST = 16
CHANCE = 0.169919487159739     # share of 2 ** -MANTISSA at which registers of disjoint, equally large sets agree
_ODD = np.random.default_rng(11).integers(0, 1 << 63, (2, REGISTERS), np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _BASE
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, words: int, known: dict[bytes, int] | None = None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word runs of a text; A-Z count as a-z."""
    import xxhash
    parts = (text or "").encode().lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    known = {} if known is None else known
    for w in set(parts).difference(known):
        known[w] = xxhash.xxh3_64_intdigest(w)
    single = np.fromiter(map(known.__getitem__, parts), np.uint64, len(parts))
    size = min(words, len(parts))
    value = np.full(len(parts) - size + 1, size, np.uint64)
    for k in range(size):
        value = _mixed(value * _BASE + single[k:len(parts) - size + 1 + k])
    return np.unique(value)


def registers(values: np.ndarray) -> np.ndarray:
    """Compressed minimum of a non-empty set under each permutation."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for at in range(0, len(values), 1024):
        turned = (values[at:at + 1024, None] ^ _ODD[0]) * _ODD[1]
        least = np.minimum(least, (turned ^ (turned >> np.uint64(31))).min(0))
    # A float holds the leading-one position as its exponent, followed by the mantissa.
    bits = np.maximum(least, 1).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA)
    return np.minimum(bits - np.uint64(1023 << MANTISSA), 65535).astype(np.uint16)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Similarity of pairs of register rows, less the agreement expected by chance."""
    chance = CHANCE * 2.0 ** -MANTISSA * 4 * size_a * size_b / (size_a + size_b) ** 2
    return np.maximum(((a == b).mean(1) - chance) / (1 - chance), 0)


def _sketched(docs: DataFrame, key: str, text: str, words: int) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, int] = {}
        for b in batches:
            known = {} if len(known) > 500_000 else known
            sets = [shingles(t, words, known) for t in b["text"]]
            yield pd.DataFrame({
                "id": b["id"], "n": [len(s) for s in sets],
                "low": [int(_mixed(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                "high": [int(_mixed(s ^ _MIX).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                "registers": [registers(s).tobytes() if len(s) else None for s in sets]})

    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInPandas(
        sketch, "id bigint, n bigint, low bigint, high bigint, registers binary")


def _bucketed(sets: DataFrame) -> DataFrame:
    """(bucket, id, n) for every band of every set."""
    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                rows = np.frombuffer(b"".join(b["registers"]), np.uint16).reshape(-1, BANDS, ROWS).astype(np.uint64)
                value = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
                for k in range(ROWS):
                    value = _mixed(value * _BASE + rows[:, :, k])
                yield pd.DataFrame({"bucket": value.reshape(-1).view(np.int64), "id": np.repeat(b["id"].to_numpy(), BANDS),
                                    "n": np.repeat(b["n"].to_numpy(), BANDS)})

    return sets.select("id", "n", "registers").mapInPandas(spread, "bucket bigint, id bigint, n bigint")


def _likely(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose estimate, with five standard deviations of room, reaches the threshold."""
    floor = threshold - 5 * (threshold * (1 - threshold) / REGISTERS) ** 0.5

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                a, c = (np.frombuffer(b"".join(b[x]), np.uint16).reshape(-1, REGISTERS) for x in ("ra", "rb"))
                near = estimate(a, c, b["na"].to_numpy(float), b["nb"].to_numpy(float)) >= floor
                yield b.loc[near, ["a", "b"]]

    one = sets.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("registers").alias("ra"))
    two = sets.select(F.col("id").alias("b"), F.col("n").alias("nb"), F.col("registers").alias("rb"))
    return pairs.join(one, "a").join(two, "b").mapInPandas(keep, "a bigint, b bigint")


def _linked(pairs: DataFrame, full: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose full sets reach the threshold, counted exactly."""
    one = full.select(F.col("id").alias("a"), F.col("values").alias("va"))
    two = full.select(F.col("id").alias("b"), F.col("values").alias("vb"))
    shared = F.size(F.array_intersect("va", "vb"))
    return (pairs.join(one, "a").join(two, "b")
            .select("a", "b", shared.alias("both"), (F.size("va") + F.size("vb")).alias("sum"))
            .where(100 * F.col("both") >= F.lit(round(100 * threshold)) * (F.col("sum") - F.col("both")))
            .select("a", "b"))


def _homes(members: DataFrame) -> DataFrame:
    """(id, home): the largest bucket within two steps from bucket to bucket over common sets.

    With only its own largest bucket as home, a set at the edge of a large group
    would have a block to itself, and the whole group would be copied to meet it.
    """
    rows = members.select("bucket", "id")
    homes = members.select("id", F.struct("size", "bucket").alias("home"))
    for _ in range(2):
        reached = rows.join(homes.groupBy("id").agg(F.max("home").alias("home")), "id").groupBy("bucket").agg(
            F.max("home").alias("home"))
        homes = rows.join(reached, "bucket").select("id", "home")
    return homes.groupBy("id").agg(F.max("home").getField("bucket").alias("home"))


def _placed(members: DataFrame) -> DataFrame:
    """(id, n, component, block): sets that meet in the same buckets, in blocks of bounded size.

    A component that fills a block at its home has blocks of its own, which need no comparison with each other.
    """
    weight = F.sum(F.col("n") + SET)
    homes = saved(members.select("id", "n", "component").distinct().join(_homes(members), "id"), "set_homes")
    large = homes.groupBy("home", "component").agg(weight.alias("weight")).where(F.col("weight") >= BLOCK)
    homes = homes.join(large, ["home", "component"], "left").select(
        "id", "n", "component", F.xxhash64("home", F.when(F.col("weight").isNotNull(), F.col("component"))).alias("group"))
    # Each set is copied once for every block that it meets, so a large group has larger blocks, not only more.
    full = weight / BLOCK
    parts = homes.groupBy("group").agg(F.ceil(F.greatest(F.least(full, F.sqrt(EVEN * full)), full / LARGEST)).alias("parts"))
    return homes.join(parts, "group").select(
        "id", "n", "component", F.xxhash64("group", F.pmod(F.xxhash64("id"), "parts")).alias("block"))


def _block_pairs(members: DataFrame, placed: DataFrame, threshold: float) -> DataFrame:
    """(a, b): blocks with sets of different components and fitting sizes in one bucket."""
    parts = saved(members.select("bucket", "id").join(placed, "id").groupBy("bucket", "block").agg(
        F.min("n").alias("least"), F.max("n").alias("most"),
        F.min("component").alias("low"), F.max("component").alias("high")), "bucket_blocks")
    one, two = (parts.select("bucket", *[F.col(c).alias(f"{c}_{side}") for c in parts.columns[1:]]) for side in "ab")
    apart = (F.least("low_a", "low_b") < F.greatest("high_a", "high_b"))
    fits = (F.col("most_a") >= threshold * F.col("least_b")) & (F.col("most_b") >= threshold * F.col("least_a"))
    return one.join(two, "bucket").where((F.col("block_a") <= F.col("block_b")) & apart & fits).select(
        F.col("block_a").alias("a"), F.col("block_b").alias("b")).distinct()


def _side_by_side(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of both blocks of every pair, one pair after the other."""
    return (pairs.withColumn("block", F.explode(F.array_distinct(F.array("a", "b")))).join(rows, "block")
            .repartition("a", "b").sortWithinPartitions("a", "b"))


def _each_pair(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, int, pd.DataFrame, pd.DataFrame]]:
    """(a, b, rows of a, rows of b) from rows that are sorted by pair."""
    def sides(rows: pd.DataFrame):
        a, b, block = rows["a"].iat[0], rows["b"].iat[0], rows["block"].to_numpy()
        return a, b, rows[block == a], rows[block == b]

    rest = None
    for rows in batches:
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        pair = rows[["a", "b"]].to_numpy()
        start = 0
        for end in np.flatnonzero((pair[1:] != pair[:-1]).any(1)) + 1:
            yield sides(rows.iloc[start:end])
            start = end
        rest = rows.iloc[start:]
    if rest is not None and len(rest):
        yield sides(rest)


def shared_counts(one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every set of ``one`` with every set of ``two``."""
    values = np.intersect1d(np.concatenate(one), np.concatenate(two))
    found = np.zeros((len(one), len(two)), np.float32)
    flat = [(np.repeat(np.arange(len(x)), [len(s) for s in x]), np.concatenate(x), len(x)) for x in (one, two)]
    for at in range(0, len(values), 4096):
        some, grids = values[at:at + 4096], []
        for row, value, rows in flat:
            place = np.minimum(np.searchsorted(some, value), len(some) - 1)
            hit = some[place] == value
            grid = np.zeros((rows, len(some)), np.float32)
            grid[row[hit], place[hit]] = 1
            grids.append(grid)
        found += grids[0] @ grids[1].T
    return found.astype(np.int64)


def _links_across(members: DataFrame, sets: DataFrame, full: DataFrame, threshold: float) -> DataFrame:
    """One link for each two components that sets in a common bucket join."""
    floor = threshold - 5 * (threshold * (1 - threshold) / REGISTERS) ** 0.5
    percent = round(100 * threshold)

    def likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for a, b, one, two in _each_pair(batches):
            left, right = (np.frombuffer(b"".join(x["registers"]), np.uint16).reshape(-1, REGISTERS) for x in (one, two))
            size, component = two["n"].to_numpy(float), two["component"].to_numpy()
            for row, n, own in zip(left, one["n"], one["component"]):
                if ((estimate(row, right, float(n), size) >= floor) & (component != own)).any():
                    yield pd.DataFrame({"a": [a], "b": [b]})
                    break

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, _, one, two in _each_pair(batches):
            both = shared_counts(list(one["values"]), list(two["values"]))
            either = one["n"].to_numpy()[:, None] + two["n"].to_numpy() - both
            ca, cb = one["component"].to_numpy(), two["component"].to_numpy()
            i, j = np.nonzero((100 * both >= percent * either) & (ca[:, None] != cb))
            if len(i):
                found = pd.DataFrame({"a": one["id"].to_numpy()[i], "b": two["id"].to_numpy()[j], "ca": ca[i], "cb": cb[j]})
                yield found.drop_duplicates(["ca", "cb"])[["a", "b"]]

    placed = saved(_placed(members), "set_blocks")
    pairs = _block_pairs(members, placed, threshold)
    near = saved(_side_by_side(pairs, placed.join(sets.select("id", "registers"), "id"))
                 .mapInPandas(likely, "a bigint, b bigint"), "near_blocks")
    return _side_by_side(near, placed.join(full, "id")).mapInPandas(linked, "a bigint, b bigint")


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable, for every id that has a link.

    Each turn ties the larger neighbours of a node, then the smaller ones, to
    its smallest neighbour, until every component is a star.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .where("u <> v").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                              F.col("m").alias("v")).where("u <> v").distinct()
        edges = saved(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                    threshold: float = 0.8) -> DataFrame:
    """One row per document: key, n_shingles, component_id and kept.

    ``component_id`` is the smallest key reachable over links; that document is kept.
    """
    sketches = saved(_sketched(docs, key, text, words), "sketches")
    sets = saved(sketches.where("n > 0").groupBy("low", "high", "n").agg(
        F.min("id").alias("id"), F.first("registers").alias("registers")), "distinct_sets")
    buckets = _bucketed(sets)
    frequent = saved(buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "shared_buckets")
    shared = saved(buckets.join(frequent, "bucket"), "bucket_members")

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"id": b["id"], "values": [shingles(t, words).view(np.int64) for t in b["text"]]})

    full = saved(docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
                 .join(shared.select("id").distinct(), "id", "left_semi")
                 .mapInPandas(expand, "id bigint, values array<bigint>"), "full_sets")
    members, found = shared.withColumn("component", F.col("id")), None

    def joined(new: DataFrame) -> DataFrame:
        """Components after ``new`` links; those known so far stand for all earlier links."""
        known = None if found is None else found.select(F.col("id").alias("a"), F.col("component").alias("b"))
        return components(new if known is None else known.unionByName(new))

    for turns in ([None], range(DRAWN)):
        # Sets of different size are never similar enough, whatever they share.
        fits = F.least("na", "nb") >= threshold * F.greatest("na", "nb")
        parts = F.ceil(F.col("size") / PART)
        one = members.select("bucket", "size", F.col("id").alias("a"), F.col("n").alias("na"), F.col("component").alias("ca"))
        two = members.select("bucket", F.pmod(F.xxhash64("id"), parts).alias("part"),
                             F.col("id").alias("b"), F.col("n").alias("nb"), F.col("component").alias("cb"))
        center = F.struct("a", "na", "ca")
        one = one.groupBy("bucket", "size").agg(F.array_distinct(F.array(*[
            F.min_by(center, F.col("a") if t is None else F.xxhash64("a", F.lit(t))) for t in turns])).alias("c"))
        # A large bucket is dealt over several tasks, and each gets the few sets to compare with.
        one = one.select("bucket", "c", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("part"))
        one = one.select("bucket", "part", F.explode("c").alias("c")).select("bucket", "part", "c.*")
        pairs = one.join(two, ["bucket", "part"]).where((F.col("ca") != F.col("cb")) & fits).select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        new = saved(_linked(saved(_likely(pairs, sets, threshold), "near_pairs"), full, threshold), "new_links")
        found = joined(new)
        members = saved(shared.join(found, "id", "left").withColumn("component", F.coalesce("component", "id")),
                        "bucket_components")
        split = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        members = saved(members.join(saved(split.where("low < high").select("bucket"), "split_buckets"), "bucket"),
                        "split_members")
    found = joined(_links_across(members, sets, full, threshold))
    classes = sets.join(found, "id", "left").select("low", "high", "n", F.coalesce("component", "id").alias("component_id"))
    out = sketches.drop("registers").join(classes, ["low", "high", "n"], "left").withColumn(
        "component_id", F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id",
                      (F.col("id") == F.col("component_id")).alias("kept"))
