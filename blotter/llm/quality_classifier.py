"""Quality classifier trained from trusted positives and unlabelled text.

Texts known to be good are the positives; all other text is unlabelled and
holds both kinds.  A linear scorer over text statistics minimises the
non-negative unbiased risk: the loss of positives, plus the loss of calling
unlabelled text positive less the share that the positives in it explain,
where that difference may not fall below zero.  The share of good text (the
class prior) is estimated first from the same two samples.

Training runs on a sample of about ``SAMPLE_ROWS`` texts and, drawn apart from
it, about ``POSITIVE_ROWS`` positives, so a fixed set of positives stays whole
however large the corpus grows; every text is scored.  Defined results: a null or empty text scores like any other by its
(zero) statistics; without known positives every score is 0.5.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

SAMPLE_ROWS = 60_000
POSITIVE_ROWS = 30_000
FEATURES = 11
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def text_statistics(text: str | None) -> list[float]:
    """Rates that describe a whole text, each roughly between 0 and 1."""
    text = text or ""
    words = text.split()
    n = max(len(words), 1)
    byte = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    total = max(int(byte.sum()), 1)
    lines = [x for x in text.split("\n") if x.strip()]
    repeats = sum(map(operator.eq, words, words[1:]))
    pairs = set(zip(words, words[1:], words[2:]))
    return [
        min(byte[[35, 36, 37, 38, 42, 60, 62]].sum() / n, 3.0),     # # $ % & * < >
        min(byte[33] / n, 1.0),                                     # exclamation marks
        min(byte[124] / n, 1.0),                                    # column bars
        byte[65:91].sum() / total,
        byte[48:58].sum() / total,
        1 - byte[_LETTERS].sum() / max(total - byte[32] - byte[10], 1),
        repeats / n,
        1 - len(pairs) / max(len(words) - 2, 1) if len(words) > 2 else 0.0,
        1 - len(set(lines)) / max(len(lines), 1) if lines else 0.0,
        min(len(text) / n / 20, 2.0),
        min(len(words), 10) / 10,
    ]


def _table(texts: pd.Series) -> np.ndarray:
    return np.array([text_statistics(t) for t in texts], dtype=float).reshape(-1, FEATURES)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class Scorer:
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, stats: np.ndarray) -> np.ndarray:
        return _sigmoid((stats - self.center) / self.scale @ self.weights + self.bias)


def _descend(gradient, size: int, steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Adam on a full-batch gradient."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return w


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among the unlabelled, from scores of both samples.

    Whatever part of the unlabelled lies in a score range that positives avoid
    must be negative; the range with the largest such part gives the estimate.
    Only ranges with at most a twentieth of the positives count, since the
    difference of two large shares is mostly noise in a small sample.
    """
    cuts = np.quantile(unlabelled, np.linspace(0.01, 0.99, 99))
    below_u = np.searchsorted(np.sort(unlabelled), cuts, "right") / len(unlabelled)
    below_p = np.searchsorted(np.sort(positive), cuts, "right") / len(positive)
    negative = np.max(np.where(below_p <= 0.05, (below_u - below_p) / np.maximum(1 - below_p, 0.05), 0))
    return float(np.clip(1 - negative, 0.05, 0.99))


def fit(positive: np.ndarray, unlabelled: np.ndarray, decay: float = 1e-3) -> Scorer:
    """Minimise the non-negative unbiased risk over two samples of statistics."""
    everything = np.vstack([positive, unlabelled]) if len(unlabelled) else positive
    center = everything.mean(0) if len(everything) else np.zeros(FEATURES)
    scale = np.maximum(everything.std(0), 1e-3) if len(everything) else np.ones(FEATURES)
    if not len(positive) or not len(unlabelled):
        return Scorer(center, scale, np.zeros(FEATURES), 0.0, 0.5)
    p = np.c_[(positive - center) / scale, np.ones(len(positive))]
    u = np.c_[(unlabelled - center) / scale, np.ones(len(unlabelled))]

    def apart(w: np.ndarray) -> np.ndarray:
        # plain logistic loss of positives against unlabelled, for the prior only
        return (-p.T @ _sigmoid(-p @ w) / len(p) + u.T @ _sigmoid(u @ w) / len(u)) / 2 + decay * w

    first = _descend(apart, FEATURES + 1)
    prior = estimate_prior(p @ first, u @ first)

    def risk(w: np.ndarray) -> np.ndarray:
        sp, su = p @ w, u @ w
        as_negative = np.logaddexp(0, su).mean() - prior * np.logaddexp(0, sp).mean()
        pull = u.T @ _sigmoid(su) / len(u) - prior * p.T @ _sigmoid(sp) / len(p)
        if as_negative < 0:
            return -pull        # the negative part was overfitted: step back
        return -prior * p.T @ _sigmoid(-sp) / len(p) + pull + decay * w

    w = _descend(risk, FEATURES + 1)
    return Scorer(center, scale, w[:-1], float(w[-1]), prior)


def train(docs: DataFrame, positives: DataFrame, key: str = "doc_id", text: str = "text",
          sample_rows: int = SAMPLE_ROWS, positive_rows: int = POSITIVE_ROWS) -> Scorer:
    """Fit on a sample of ``docs``; ``positives`` holds the keys of trusted texts."""
    def chosen(rows: int, table: DataFrame) -> Column:
        share = min(1.0, 0.95 * rows / max(table.count(), 1))
        return F.pmod(F.xxhash64(key), F.lit(1_000_000_000)) < int(share * 1_000_000_000)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"stats": list(_table(b["text"])), "good": b["good"], "drawn": b["drawn"]})

    known = positives.select(key).distinct()
    marked = known.where(chosen(positive_rows, known)).withColumn("good", F.lit(True))
    rows = (docs.select(key, F.col(text).alias("text"), chosen(sample_rows, docs).alias("drawn"))
            .join(F.broadcast(marked), key, "left").where("drawn OR good")
            .select("text", F.coalesce("good", F.lit(False)).alias("good"), "drawn")
            .mapInPandas(measure, "stats array<double>, good boolean, drawn boolean")
            .limit(sample_rows + positive_rows).toPandas())
    table = np.array(rows["stats"].tolist(), dtype=float).reshape(-1, FEATURES)
    return fit(table[rows["good"].to_numpy(bool)], table[rows["drawn"].to_numpy(bool)])


def score_texts(docs: DataFrame, scorer: Scorer, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``score`` (0 to 1, higher is better)."""
    kept = [f for f in docs.schema.fields if f.name != text]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "score double"])

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b.drop(columns=text).assign(score=scorer.score(_table(b[text])))

    return docs.mapInPandas(apply, schema)
