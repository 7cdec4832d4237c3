"""Near words and forms against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

from blotter.llm import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def plain_variants(counts: dict[str, int], factor: int = 5):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= factor * counts[word] else None
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, counts[word], len(near[word]), counts.get(form[word])


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "PACK", 16)      # several packs per block
    pick = random.Random(3)
    letters = "abcdeéÿ"
    words = {"".join(pick.choice(letters) for _ in range(pick.randint(6, 8))) for _ in range(250)}
    for word in list(words):
        at = pick.randrange(len(word))
        words |= {word[:at] + pick.choice(letters) + word[at + 1:], word[:at] + pick.choice(letters) + word[at:]}
    words |= {"x" * 5000, "x" * 4999, "aabbccdd", "ddccbbaa"}
    counts = {w: 5 * 6 ** pick.randint(0, 5) for w in sorted(words)}
    got = spelling_variants.variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
    assert sorted(map(tuple, got)) == sorted(plain_variants(counts))
    assert sum(r["form"] is not None for r in got) > 50 and any(r["root"] != (r["form"] or r["word"]) for r in got)


def test_words_are_counted_over_whole_texts(spark, documents, texts):
    got = {r["word"]: r["n"] for r in spelling_variants.count_words(documents, shortest=3, least=2).collect()}
    runs = (re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    assert got == {w: n for w, n in Counter(runs).items() if n >= 2 and len(w) >= 3}


def test_no_words(spark):
    none = spark.createDataFrame([(None,), ("",), ("12 34",)], "text string")
    assert spelling_variants.variants(spelling_variants.count_words(none)).count() == 0
