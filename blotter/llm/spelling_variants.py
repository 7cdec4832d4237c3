"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  A word that is much rarer than its most frequent near word is
taken as a variant of it.

Near words have almost the same letters: the squared distance of their letter
counts is at most two, and their lengths differ by at most one.  Words are
therefore packed by length and by how many letters of each of a few letter
groups they hold, packs that can hold near words are laid side by side, and one
matrix product per pair of packs gives all distances between their words.  Only
pairs at a distance of at most two are compared letter by letter.

Packs have a bounded size, so a pair of packs is the largest unit of work,
whatever the vocabulary.  Defined results: a null or empty text has no words; a
word without near words has no form and is its own root.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from blotter.llm.tables import saved

LETTERS = "A-Za-zÀ-ÿ"
_WORD = re.compile(f"[{LETTERS}]+")
FLUSH = 150_000                # distinct words that a task holds before it passes their counts on
PACK = 2048                    # words in a pack, about
STRIP = 256                    # words of a pack whose distances are held at once
GROUPS = 5                     # letter groups: letters by code, in turn
# A pack's letters per group become one number: the sum of count times STEP ** group, modulo PRIME.
PRIME, STEP = 2_147_483_629, 65_537


def count_words(docs: DataFrame, text: str = "text", shortest: int = 6, least: int = 5) -> DataFrame:
    """``word`` and ``n`` of all runs of letters with enough characters and occurrences.

    Only A to Z are lower-cased.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch["text"]:
                if value:
                    seen.update(_WORD.findall(value.encode().lower().decode()))
                    if len(seen) > FLUSH:
                        yield table(seen)
                        seen.clear()
        yield table(seen)

    def table(seen: Counter[str]) -> pd.DataFrame:
        kept = [(word, n) for word, n in seen.items() if len(word) >= shortest]
        return pd.DataFrame(kept, columns=["word", "n"])

    return (docs.select(F.col(f"`{text}`").alias("text")).mapInPandas(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _block() -> Column:
    """Number of the letter counts per group."""
    total = F.lit(0).cast("bigint")
    for g in range(GROUPS):
        letters = "".join(chr(c) for c in [*range(97, 123), *range(0xC0, 0x100)] if c % GROUPS == g)
        count = (F.char_length("word") - F.char_length(F.translate("word", letters, ""))).cast("bigint")
        total = total + count * pow(STEP, g, PRIME) % PRIME
    return total % PRIME


def _moves() -> list[tuple[int, int]]:
    """(change of length, change of block number) to every block that can hold near words, each pair of blocks once."""
    one = [pow(STEP, g, PRIME) for g in range(GROUPS)]
    return ([(0, 0)] + [(0, (one[j] - one[i]) % PRIME) for i in range(GROUPS) for j in range(i + 1, GROUPS)]
            + [(1, step) for step in one])


def packed(words: DataFrame) -> DataFrame:
    """Packs of words with their counts: length, block, part and parts of the block."""
    keyed = words.select("word", "n", F.char_length("word").alias("length"), _block().alias("block"))
    sizes = keyed.groupBy("length", "block").agg(F.expr(f"(count(*) + {PACK - 1}) div {PACK}").alias("parts"))
    return (keyed.join(sizes, ["length", "block"])
            .groupBy("length", "block", "parts", F.pmod(F.xxhash64("word"), "parts").alias("part"))
            .agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("counts")))


def _letter_codes(words: list[str]) -> np.ndarray:
    """One row of character codes per word, 0 behind its end."""
    table = np.array(words, dtype=str)
    return table.view(np.uint32).reshape(len(words), -1)


def _letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each character below 256 stands in each word."""
    row = np.repeat(np.arange(len(codes)), codes.shape[1])
    cells = np.bincount(row * 256 + codes.ravel(), minlength=len(codes) * 256).reshape(-1, 256)
    return cells[:, 1:].astype(np.float64)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` becomes its row of ``b`` by exactly one edit; ``b`` is as long or one longer."""
    width = max(a.shape[1], b.shape[1]) + 1
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
    longer = (b > 0).sum(1) - (a > 0).sum(1)
    differs = a != b
    first = np.argmax(differs, 1)
    behind = np.arange(width - 1)[None, :] >= first[:, None]
    inserted = ~((a[:, :-1] != b[:, 1:]) & behind).any(1)
    return np.where(longer == 0, differs.sum(1) == 1, (longer == 1) & inserted)


def near_pairs(a: list[str], b: list[str], same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of near words in two packs; ``b`` holds words as long or one longer."""
    codes_a, codes_b = _letter_codes(a), _letter_codes(b)
    counts_a, counts_b = _letter_counts(codes_a), _letter_counts(codes_b)
    used = counts_a.any(0) | counts_b.any(0)
    counts_a, counts_b = counts_a[:, used], counts_b[:, used]
    close = []
    for at in range(0, len(a), STRIP):              # |x - y|^2 = |x|^2 + |y|^2 - 2 xy
        part = counts_a[at:at + STRIP]
        squares = (part ** 2).sum(1)[:, None] + (counts_b ** 2).sum(1)
        close.append(np.argwhere(squares - 2 * (part @ counts_b.T) <= 2) + [at, 0])
    i, j = np.concatenate(close).T
    if same:
        i, j = i[i < j], j[i < j]
    near = np.zeros(len(i), bool)
    for at in range(0, len(i), 1 << 16):
        part = slice(at, at + (1 << 16))
        near[part] = one_edit(codes_a[i[part]], codes_b[j[part]])
    return i[near], j[near]


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for both directions of every near pair."""
    packs = saved(packed(words), "word_packs")
    moves = F.explode(F.array(*[F.struct(F.lit(a).alias("longer"), F.lit(b).cast("bigint").alias("step"))
                                for a, b in _moves()]))
    asks = packs.select(F.struct("length", "block", "part").alias("from"), F.col("words").alias("a"),
                        F.col("counts").alias("a_n"), moves.alias("move")).select(
        "from", "a", "a_n", (F.col("from.length") + F.col("move.longer")).alias("length"),
        ((F.col("from.block") + F.col("move.step")) % PRIME).alias("block"),
        ((F.col("move.longer") == 0) & (F.col("move.step") == 0)).alias("own"))
    blocks = packs.select("length", "block", "parts").distinct()
    first = F.when(F.col("own"), F.col("from.part")).otherwise(0)
    pairs = (asks.join(blocks, ["length", "block"])
             .select("from", "a", "a_n", "own", "length", "block",
                     F.explode(F.sequence(first, F.col("parts") - 1)).alias("part"))
             .join(packs.drop("parts"), ["length", "block", "part"]))
    same = F.col("own") & (F.col("from.part") == F.col("part"))

    def compare(pair: pa.Table) -> pa.Table:
        row = pair.to_pylist()[0]
        i, j = near_pairs(row["a"], row["words"], row["same"])
        a, b = (np.array(row[c], dtype=object) for c in ("a", "words"))
        a_n, b_n = (np.array(row[c], dtype=np.int64) for c in ("a_n", "counts"))
        return pa.table({"word": pa.array(np.r_[a[i], b[j]], pa.string()), "near": pa.array(np.r_[b[j], a[i]], pa.string()),
                         "near_n": pa.array(np.r_[b_n[j], a_n[i]], pa.int64())})

    return (pairs.withColumn("same", same).groupBy("length", "block", "part", "from")
            .applyInArrow(compare, "word string, near string, near_n bigint"))


def variants(words: DataFrame, factor: int = 5) -> DataFrame:
    """Each of ``words`` (``word``, ``n``) with its ``form``, ``root``, ``n_near`` and ``form_n``.

    The form is the most frequent near word (ties: the smallest) if it is at
    least ``factor`` times as frequent; the root is where following forms ends.
    """
    words = saved(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left")
    is_form = -F.col("best.rank") >= factor * F.col("n")
    out = saved(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                             F.when(is_form, F.col("best.near")).alias("form"),
                             F.when(is_form, -F.col("best.rank")).alias("form_n")), "word_forms")
    # Each turn doubles how far a word's pointer reaches; forms grow by ``factor``, so chains are short.
    steps = out.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(steps.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return (out.join(steps, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
