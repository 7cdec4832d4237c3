"""Identify the language of texts from their character n-grams.

Runs of one to three characters are counted in a fixed number of hashed
features and weighted by how rare they are among the documents.  A sparse
multinomial logistic regression on them is trained by
follow-the-regularised-leader: every weight keeps its summed gradient and its
own learning rate, an L1 penalty leaves the weights of useless features at
zero, and an L2 penalty keeps the others small.  A temperature fitted on texts that
training did not see turns the outputs into honest probabilities.

Feature frequencies count every document; the regression itself is trained on a
bounded sample (``sample_rows``) that gives each language an equal share.

Defined results: a text that is null or has no letter is ``und`` with score 0,
and so is every text where no language could be learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

BITS = 14
FEATURES = 1 << BITS
LONGEST = 3                    # characters in an n-gram
CHARACTERS = 200_000           # characters counted at once, unless one text is longer
SAMPLE_ROWS = 6000
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _groups(texts: list[str]) -> Iterator[slice]:
    """Neighbouring texts that are counted together."""
    first = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHARACTERS:
            yield slice(first, i)
            first, size = i, 0
        size += len(text)
    if texts:
        yield slice(first, len(texts))


def ngram_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature counts of each text, and whether it has a letter.

    Letters are lower-cased; every run of other characters is one blank.
    """
    rows = [(" " + t.lower() + "  ").encode("utf-32-le", "surrogatepass") for t in texts]
    codes = np.frombuffer(b"".join(rows), np.uint32)
    text = np.repeat(np.arange(len(rows)), [len(r) // 4 for r in rows])
    letter = _letters()[codes]
    keep = letter | np.r_[True, letter[:-1]] | np.r_[True, text[1:] != text[:-1]]
    codes, text = np.where(letter, codes, 32)[keep].astype(np.uint64), text[keep]
    cells = np.zeros(len(texts) * FEATURES)
    value = np.zeros(len(codes), np.uint64)
    for size in range(1, LONGEST + 1):
        whole = len(codes) - size + 1
        value = value[:whole] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1:] + np.uint64(size)
        feature = ((value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - BITS)).astype(np.int64)
        inside = text[:whole] == text[size - 1:]
        cells += np.bincount((text[:whole] * FEATURES + feature)[inside], minlength=len(cells))
    return cells.reshape(-1, FEATURES), np.bincount(text, np.where(codes == 32, 0, 1), len(texts)) > 0


def weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length one."""
    table = np.log1p(counts) * rarity
    return table / np.maximum(np.sqrt((table ** 2).sum(1, keepdims=True)), 1e-12)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def follow_the_leader(table: np.ndarray, labels: np.ndarray, classes: int, l1: float = 2e-4, l2: float = 1e-3,
                      rate: float = 2.0, passes: int = 4, batch: int = 16) -> np.ndarray:
    """Weights (features x classes) of the regression, learned in small batches."""
    summed, squared = np.zeros((2, table.shape[1], classes))
    weights, order = np.zeros((table.shape[1], classes)), np.random.default_rng(1)
    seen = 0
    for _ in range(passes):
        for chosen in np.array_split(order.permutation(len(table)), -(-len(table) // batch)):
            rows = table[chosen]
            used = np.flatnonzero(rows.any(0))
            error = _softmax(rows[:, used] @ weights[used])
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            gradient = rows[:, used].T @ error
            seen += len(chosen)
            step = (np.sqrt(squared[used] + gradient ** 2) - np.sqrt(squared[used])) / rate
            summed[used] += gradient - step * weights[used]
            squared[used] += gradient ** 2
            slope = (1 + np.sqrt(squared[used])) / rate + l2 * seen
            excess = np.maximum(np.abs(summed[used]) - l1 * seen, 0)
            weights[used] = -np.sign(summed[used]) * excess / slope
    return weights


def fitted_temperature(outputs: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are likeliest."""
    choices = np.geomspace(0.02, 5, 60)
    if not len(labels):
        return 1.0
    loss = [-np.log(_softmax(outputs / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


@dataclass(frozen=True)
class Identifier:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray        # features x languages, divided by the temperature

    def identify(self, texts: list[str | None]) -> pd.DataFrame:
        """``lang_pred`` and ``score`` of each text."""
        found, texts = [], [t or "" for t in texts]
        for part in _groups(texts):
            counts, readable = ngram_counts(texts[part])
            if not self.languages:
                readable[:] = False
            chance = _softmax(weighted(counts, self.rarity) @ self.weights) if self.languages else np.zeros((len(counts), 1))
            best = chance.argmax(1)
            found.append(pd.DataFrame({
                "lang_pred": [self.languages[b] if r else UNKNOWN for b, r in zip(best, readable)],
                "score": np.where(readable, chance.max(1), 0.0)}))
        return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"lang_pred": [], "score": []})


def feature_rarity(docs: DataFrame) -> np.ndarray:
    """How rare each feature is among all texts of ``docs``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = np.zeros(FEATURES), 0
        for batch in batches:
            texts = [t for t in batch["text"] if t]
            for part in _groups(texts):
                held += (ngram_counts(texts[part])[0] > 0).sum(0)
            rows += len(texts)
        yield pd.DataFrame({"feature": np.r_[-1, np.arange(FEATURES)], "n": np.r_[rows, held].astype(np.int64)})

    table = docs.select("text").mapInPandas(count, "feature int, n bigint").groupBy("feature").agg(F.sum("n").alias("n"))
    counts = np.zeros(FEATURES + 1)
    for feature, n in table.collect():              # one row per feature
        counts[feature] = n
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1


def train(docs: DataFrame, text: str = "text", lang: str = "lang", sample_rows: int = SAMPLE_ROWS) -> Identifier:
    """Learn from the documents of ``docs`` whose language is known.

    A fifth of the sample is kept from training to fit the temperature.
    """
    known = docs.where(F.col(f"`{lang}`").isNotNull()).select(
        F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").cast("string").alias("lang"))
    sizes = {r["lang"]: r["count"] for r in known.where("text != ''").groupBy("lang").count().collect()}
    languages, rarity = sorted(sizes), feature_rarity(known)
    if not languages:
        return Identifier([], rarity, np.zeros((FEATURES, 0)))
    draw, each, share = 1_000_000_000, sample_rows / len(languages), F.lit(0)
    for name in languages:
        share = F.when(F.col("lang") == name, int(draw * min(1.0, each / sizes[name]))).otherwise(share)
    sample = known.where("text != ''").where(F.pmod(F.xxhash64("text"), F.lit(draw)) < share)

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, names = batch["text"].tolist(), batch["lang"].tolist()
            for part in _groups(texts):
                table = weighted(ngram_counts(texts[part])[0], rarity).astype(np.float32)
                yield pd.DataFrame({"lang": names[part], "features": [np.flatnonzero(r).astype(np.int32) for r in table],
                                    "values": [r[r != 0] for r in table]})

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((len(rows), FEATURES), np.float32)
        for i, (features, values) in enumerate(zip(rows["features"], rows["values"])):
            table[i, features] = values
        labels = np.array([languages.index(name) for name in rows["lang"]])
        held = np.random.default_rng(0).random(len(rows)) < 0.2
        weights = follow_the_leader(table[~held], labels[~held], len(languages))
        weights /= fitted_temperature(table[held] @ weights, labels[held])
        return pd.DataFrame({"weights": list(weights.T), "place": range(len(languages))})

    learned = (sample.mapInPandas(featured, "lang string, features array<int>, values array<float>")
               .groupBy(F.lit("all")).applyInPandas(learn, "weights array<double>, place int").orderBy("place").collect())
    weights = np.array([r["weights"] for r in learned]).T if learned else np.zeros((FEATURES, len(languages)))
    return Identifier(languages, rarity, weights)


def identify(docs: DataFrame, identifier: Identifier, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` of every document."""
    rows = docs.select(F.col(f"`{key}`").cast("string").alias("key"), F.col(f"`{text}`").alias("text"))

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield identifier.identify(batch["text"].tolist()).assign(key=batch["key"].to_numpy())

    return (rows.mapInPandas(apply, "key string, lang_pred string, score double")
            .select(F.col("key").cast(docs.schema[key].dataType).alias(key), "lang_pred", "score"))
