"""Held-out accuracy on made-up languages, and texts without a language."""

from __future__ import annotations

import random

from blotter.llm import language_id

# Syllables of three invented languages.
SYLLABLES = {"aa": "the ing ou er an sh", "bb": "ein ich ung ä ß sch", "cc": "eau que é oi le ai"}


def text(lang: str, pick: random.Random, words: int) -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(pick.choice(parts) for _ in range(pick.randint(1, 3))) for _ in range(words))


def test_held_out_texts_are_identified(spark):
    pick = random.Random(5)
    rows = [(i, text(lang, pick, pick.choice([4, 30, 300])), lang) for i, lang in enumerate(["aa", "bb", "cc", "aa"] * 75)]
    rows += [(900, None, "aa"), (901, "", "bb"), (902, "12 !?", None), (903, text("bb", pick, 30_000), None), (None, "the", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(4)
    identifier = language_id.train(docs.where("doc_id % 3 > 0"))
    found = {r["doc_id"]: r for r in language_id.identify(docs, identifier).collect()}
    held = [(lang, found[i]) for i, _, lang in rows[:300] if i % 3 == 0]
    assert sum(lang == r["lang_pred"] for lang, r in held) >= 0.98 * len(held)
    assert sum(r["score"] for _, r in held) / len(held) > 0.9
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (900, 901, 902))
    assert found[903]["lang_pred"] == "bb" and None in found


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id bigint, text string, lang string")
    identifier = language_id.train(docs)
    assert language_id.identify(docs, identifier).first()["lang_pred"] == "und"
    assert language_id.identify(docs.limit(0), identifier).count() == 0
