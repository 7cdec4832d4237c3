"""Small corpora with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeioubcdfgklmnprst") for _ in range(pick.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Plain, copied, nearly copied, repetitive, empty, missing and very long texts."""
    base = [prose(i, 60) for i in range(12)]
    near = [" ".join(base[0].split()[:-k]) for k in (1, 2, 3)]
    shared = [prose(50 + i, 20) + "\n" + base[1] + "\n" + prose(80 + i, 20) for i in range(4)]
    odd = [None, "", " \n\t", "one", "Ünïcödé ▁   \x00 text", "ha " * 300, prose(99, 20_000)]
    return base + [base[2]] * 5 + near + shared + odd


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, n bigint").repartition(3)
