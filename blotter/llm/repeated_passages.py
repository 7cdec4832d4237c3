"""Remove passages that already occurred, with a logarithmic family of suffix arrays.

A byte goes when it lies in a string of ``length`` bytes that also starts
earlier, in a document with a smaller key or further up in the same one.

Every such string holds an anchor: the block of ``BLOCK`` bytes with the
smallest hash in it, which depends on the string alone.  Neighbouring starts
with the same anchor form a segment, and equal strings always lie in segments
with equal anchors.  So only segments whose anchor occurs twice can repeat.
Copies of a whole segment are settled by its fingerprint.  What is left, the
edges of copied passages, goes through the index: documents arrive in batches
by key, each batch gets a suffix array of its segments, which is merge-scanned
against the arrays of the levels before it, and two levels of equal size merge
into one of twice the size.

Segments are dealt to index parts by anchor.  An anchor with very many
different surroundings needs no index: its strings are reduced to the first
place of each digest, and all later places are repeats.  So no part outgrows a
task, however many documents hold a passage.

Defined results: a null text counts as empty; shorter texts lose nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from blotter.llm.tables import saved

LENGTH = 100
BLOCK = 32                     # bytes of an anchor
BATCHES = 4
PART_STRINGS = 300_000         # strings of one index part, on average
SPREAD = 1_000                 # surroundings up to which an anchor goes through the index
_CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % (1 << 64), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def segments(buffer: np.ndarray, ends: np.ndarray, length: int, block: int,
             up: np.ndarray, down: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Segments of concatenated texts that end at ``ends``.

    Yields (anchor hash, fingerprint, first start, number of starts) arrays.
    """
    window = length - block + 1
    for low in range(0, len(buffer) - length + 1, _CHUNK - length + 1):
        part = buffer[low:low + _CHUNK]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:len(part)], out=total[1:])
        hashed = (total[block:] - total[:-block]) * down[:len(part) - block + 1]
        hashed ^= hashed >> np.uint64(32)
        hashed *= _MIX
        hashed ^= hashed >> np.uint64(29)
        # Low bits hold the place, so the minimum also tells where it is, leftmost first.
        least, span = hashed & ~np.uint64(_CHUNK - 1) | np.arange(len(hashed), dtype=np.uint64), 1
        while 2 * span <= window:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        if span < window:
            least = np.minimum(least[:span - window], least[window - span:])
        anchor = (least & np.uint64(_CHUNK - 1)).astype(np.int64)
        change = np.flatnonzero(np.diff(anchor)) + 1
        # A text end cuts segments: starts after end - length belong to no string.
        stops = ends[np.searchsorted(ends, low):np.searchsorted(ends, low + len(anchor) + length)] - low
        cuts = np.concatenate([[0], change, stops, stops - length + 1])
        first = np.unique(cuts[(cuts >= 0) & (cuts < len(anchor))])
        last = np.r_[first[1:], len(anchor)]
        end = ends[np.minimum(np.searchsorted(ends, low + first, "right"), len(ends) - 1)] - low
        whole = first + length <= end
        first, last = first[whole], last[whole]
        prints = (total[last + length - 1] - total[first]) * down[first]
        yield hashed[anchor[first]], prints, first + low, last - first


def _segment_table(docs: DataFrame, length: int, block: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        up, down = _powers(_BASE, _CHUNK + 1), _powers(pow(_BASE, -1, 1 << 64), _CHUNK + 1)
        for b in batches:
            texts = b.column(1).cast(pa.large_binary()).fill_null(b"")
            keys = b.column(0).to_numpy(zero_copy_only=False)
            bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            if not len(texts) or bounds[-1] == bounds[0]:
                continue
            buffer = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
            ends = bounds[1:] - bounds[0]
            for anchor, prints, start, count in segments(buffer, ends, length, block, up, down):
                row = np.searchsorted(ends, start, "right")
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchor.view(np.int64)), pa.array(prints.view(np.int64)), pa.array(keys[row]),
                    pa.array((start - bounds[row] + bounds[0]).astype(np.int32)), pa.array(count.astype(np.int32))],
                    ["anchor", "print", "id", "start", "n"])

    return docs.mapInArrow(cut, "anchor bigint, print bigint, id bigint, start int, n int")


def _strings(text: bytes, at: np.ndarray, length: int) -> np.ndarray:
    """The strings of ``length`` bytes that start at ``at``."""
    view = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), length)
    return np.ascontiguousarray(view[at]).view(f"S{length}")[:, 0]


def scan_batch(batch: pd.DataFrame, levels: pd.DataFrame, length: int) -> tuple[pd.DataFrame, bytes, np.ndarray]:
    """Repeated starts of a batch, and the suffix array of its new strings.

    ``batch`` holds (id, start, piece); ``levels`` holds (body, places), where
    places is the sorted suffix array over the text body.
    """
    batch = batch.sort_values(["id", "start"])
    body, sizes = b"".join(batch["piece"]), batch["piece"].map(len).to_numpy()
    counts, begins = sizes - length + 1, np.cumsum(sizes) - sizes
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(begins, counts) + offset
    strings = _strings(body, at, length)
    order = np.argsort(strings, kind="stable")
    ranked = strings[order]
    seen = np.r_[False, ranked[1:] == ranked[:-1]]
    for old, places in zip(levels["body"], levels["places"]):
        known = _strings(old, np.frombuffer(places, np.int32), length)
        spot = np.minimum(np.searchsorted(known, ranked), len(known) - 1)
        seen |= known[spot] == ranked
    fresh = at[order[~seen]].astype(np.int32)
    repeated = np.zeros(len(at), bool)
    repeated[order[seen]] = True
    # Runs of repeated starts inside one segment.
    edge = np.flatnonzero(repeated & ~(np.r_[False, repeated[:-1]] & (offset > 0)))
    stop = np.flatnonzero(repeated & ~(np.r_[repeated[1:], False] & (np.r_[offset[1:], 0] > 0)))
    owner = np.searchsorted(np.cumsum(counts), edge, "right")
    runs = pd.DataFrame({"id": batch["id"].to_numpy()[owner], "start": batch["start"].to_numpy()[owner] + offset[edge],
                         "n": stop - edge + 1})
    return runs, body, fresh


def merge_levels(levels: pd.DataFrame, length: int) -> tuple[bytes, bytes]:
    """One suffix array over the texts of several; their strings are distinct."""
    shift = np.cumsum([0, *levels["body"].map(len)])[:-1]
    places = np.concatenate([np.frombuffer(p, np.int32) + s for p, s in zip(levels["places"], shift)])
    body = b"".join(levels["body"])
    return body, places[np.argsort(_strings(body, places, length), kind="stable")].astype(np.int32).tobytes()


def _indexed(pieces: DataFrame, length: int, batches: int) -> DataFrame:
    """Repeated starts among ``pieces`` (part, id, start, piece), batch after batch."""
    schema = "id bigint, start int, n int, part int, body binary, places binary"
    cuts = pieces.agg(F.percentile_approx("id", [i / batches for i in range(1, batches)])).first()[0] or []

    def scan(batch: pd.DataFrame, levels: pd.DataFrame) -> pd.DataFrame:
        if batch.empty:
            return pd.DataFrame({c: [] for c in ("id", "start", "n", "part", "body", "places")})
        runs, body, fresh = scan_batch(batch, levels, length)
        level = pd.DataFrame({"part": [batch["part"].iloc[0]], "body": [body], "places": [fresh.tobytes()]})
        return pd.concat([runs, level[[bool(len(fresh))]]]).reindex(columns=["id", "start", "n", "part", "body", "places"])

    def merge(pair: pd.DataFrame) -> pd.DataFrame:
        body, places = merge_levels(pair, length)
        return pd.DataFrame({"part": [pair["part"].iloc[0]], "body": [body], "places": [places]})

    found, levels = None, []            # levels: (size in batches, table), largest first
    edges = [None, *sorted(set(cuts)), None]
    for low, high in zip(edges, edges[1:]):
        batch = pieces
        batch = batch if low is None else batch.where(F.col("id") > low)
        batch = batch if high is None else batch.where(F.col("id") <= high)
        before = batch.select(F.col("part"), F.lit(b"").alias("body"), F.lit(b"").alias("places")).limit(0)
        for _, table in levels:
            before = before.unionByName(table)
        out = saved(batch.groupBy("part").cogroup(before.groupBy("part")).applyInPandas(scan, schema), "suffix_scan")
        runs = out.where("id IS NOT NULL").select("id", "start", "n")
        found = runs if found is None else found.unionByName(runs)
        levels.append((1, out.where("id IS NULL").select("part", "body", "places")))
        while high is not None and len(levels) > 1 and levels[-1][0] == levels[-2][0]:
            (size, newer), (_, older) = levels.pop(), levels.pop()
            levels.append((2 * size, saved(older.unionByName(newer).groupBy("part").applyInPandas(
                merge, "part int, body binary, places binary"), "suffix_level")))
    return found


def repeated_starts(docs: DataFrame, length: int = LENGTH, block: int = BLOCK, batches: int = BATCHES) -> DataFrame:
    """(id, start, n): runs of byte places of (id, text) rows where an earlier string starts again."""
    table = _segment_table(docs, length, block)
    # Saved first, so that the join below may split a very frequent anchor over tasks.
    twice = saved(table.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated_anchors")
    table = saved(table.join(twice, "anchor", "left_semi"), "segments")
    kinds = saved(table.groupBy("anchor", "print", "n").agg(F.min(F.struct("id", "start")).alias("first")), "segment_kinds")
    copies = (table.join(kinds, ["anchor", "print", "n"])
              .where((F.col("id") != F.col("first.id")) | (F.col("start") != F.col("first.start")))
              .select("id", "start", "n"))
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_ = saved(kinds.join(several, "anchor").select("anchor", "kinds", "n", "first.*"), "open_segments")
    parts = int((open_.where(F.col("kinds") <= SPREAD).agg(F.sum("n")).first()[0] or 0) // PART_STRINGS) + 1

    def cut(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in rows:
            out = []
            for key, text, places in zip(b["id"], b["text"], b["places"]):
                text = text.encode()
                for p in places:
                    if p["kinds"] <= SPREAD:
                        out.append((p["anchor"] % parts, key, p["start"], text[p["start"]:p["start"] + p["n"] + length - 1]))
                        continue
                    for s in range(p["start"], p["start"] + p["n"]):
                        out.append((-1, key, s, hashlib.blake2b(text[s:s + length], digest_size=16).digest()))
            yield pd.DataFrame(out, columns=["part", "id", "start", "piece"])

    by_doc = open_.groupBy("id").agg(F.collect_list(F.struct("anchor", "kinds", "start", "n")).alias("places"))
    pieces = saved(docs.join(by_doc, "id").select("id", "text", "places")
                   .mapInPandas(cut, "part int, id bigint, start int, piece binary"), "suffix_pieces")
    # Equal strings have equal anchors, so digests and indexed strings never need comparing.
    digests = pieces.where("part < 0")
    firsts = saved(digests.groupBy("piece").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("places"))
                   .where("places > 1").select("piece", "first"), "first_strings")
    later = (digests.join(firsts, "piece").where(F.struct("id", "start") != F.col("first"))
             .select("id", "start", F.lit(1).alias("n")))
    return copies.unionByName(later).unionByName(_indexed(pieces.where("part >= 0"), length, batches))


def without_repeats(text: bytes, starts: list, length: int) -> tuple[bytes, int]:
    """The bytes outside all repeated strings, and the number of removed runs."""
    step = np.zeros(len(text) + 1, np.int64)
    for s in starts:
        step[s["start"]] += 1
        step[s["start"] + s["n"] + length - 1] -= 1
    gone = np.cumsum(step[:-1]) > 0
    runs = int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]]))
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), runs


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                   batches: int = BATCHES) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept): every text without its repeats, as bytes."""
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    starts = repeated_starts(rows, length, batches=batches).groupBy("id").agg(
        F.collect_list(F.struct("start", "n")).alias("starts"))

    def apply(batches_: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches_:
            out = []
            for i, t, s in zip(b["id"], b["text"], b["starts"]):
                whole = (t or "").encode()
                kept, runs = without_repeats(whole, s, length) if s is not None else (whole, 0)
                out.append((i, len(whole), len(whole) - len(kept), runs, kept))
            yield pd.DataFrame(out, columns=[key, "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.join(starts, "id", "left").select("id", "text", "starts").mapInPandas(
        apply, f"`{key}` bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
