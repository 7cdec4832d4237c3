"""Words without blanks of any length: lossless, and pieces cross every part."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from blotter.llm import sampled_pieces
from blotter.llm.sampled_pieces import decode, encode_batch, load_vocabulary


def vocabulary():
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def boundaries(vocab, text, seeds=40):
    """How often a piece starts at each character, over many seeds."""
    ids, ends = encode_batch(vocab, [text] * seeds, np.arange(seeds, dtype=np.uint64) * np.uint64(77777))
    starts = np.zeros(len(text) + 1)
    for i in range(seeds):
        mine = ids[ends[i]:ends[i + 1]].tolist()
        assert decode(vocab, mine) == text
        starts[np.cumsum([len(vocab.pieces[p]) for p in mine[:-1]]) - 1] += 1
    return starts / seeds


def test_pieces_cross_the_middle_of_long_words(monkeypatch):
    vocab, text = vocabulary(), "international" * 20
    whole = boundaries(vocab, text, 400)
    assert whole[13 * 4:13 * 16].max() < 1                   # no place where every segmentation is cut
    monkeypatch.setattr(sampled_pieces, "LONGEST", 50)
    parts = boundaries(vocab, text, 400)
    assert np.abs(whole - parts).max() < 0.15 and parts[13 * 4:13 * 16].max() < 1


def test_a_word_of_many_thousand_characters():
    vocab = vocabulary()
    for text in ("abc" * 20_000, "中" * 5000, "x" * 1536, "y" * 1537):
        ids, _ = encode_batch(vocab, [text], np.ones(1, np.uint64))
        assert decode(vocab, ids.tolist()) == text


def test_copies_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "internationally minded people " * 5, "old")] * 2, "doc_id bigint, text string, pieces string")
    alike = sampled_pieces.encode_texts(docs, vocabulary()).select("pieces").distinct().count()
    apart = sampled_pieces.encode_texts(docs, vocabulary(), copy=F.monotonically_increasing_id()).select("pieces").distinct().count()
    assert (alike, apart) == (1, 2)
