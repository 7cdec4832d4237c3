"""Manifests and proofs against a plain computation over all rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from blotter.llm import merkle_manifest

COLUMNS = ["doc_id", "source", "n", "text"]


def digest(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    texts = [None if row[c] is None else str(row[c]) for c in COLUMNS]
    return digest("-" if t is None else f"{len(t.encode())}:{t}" for t in texts)


def path(nodes: list[str], place: int):
    """(siblings, root) of one node, level by level."""
    siblings = []
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        siblings.append([d for i, d in enumerate(runs[place // 16]) if i != place % 16])
        nodes, place = [digest(r) for r in runs], place // 16
    return siblings, nodes[0]


def plain_proofs(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r["source"] is not None, (r["source"] or "").encode(),
                                           r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r))):
        trees.setdefault(row["source"], []).append(row)
    leaves = {source: [leaf_of(r) for r in tree] for source, tree in trees.items()}
    subroots = [path(tree, 0)[1] for tree in leaves.values()]
    for seat, (source, tree) in enumerate(trees.items()):
        upper, root = path(subroots, seat)
        for place, row in enumerate(tree):
            lower, subroot = path(leaves[source], place)
            yield row["doc_id"], leaves[source][place], subroot, root, lower + upper


@pytest.fixture(scope="module")
def rows(spark):
    made = [(i, None if i % 9 == 0 else f"s{i % 7}" if i % 3 else "big", i % 5 or None, f"Text {i}" * (i % 4))
            for i in range(700)]
    made += [(1000 + i, f"single {i}", 1, "") for i in range(20)]
    odd = [(None, "big", 1, "a"), (None, "big", 1, "b"), (3, "s1", 1, None), (3, "s1", 1, None), (5000, "é", None, "Ü" * 9)]
    return spark.createDataFrame(made + odd, "doc_id bigint, source string, n bigint, text string").repartition(5)


def test_proofs_equal_the_plain_ones(spark, rows):
    got = merkle_manifest.proofs(merkle_manifest.build(rows, COLUMNS)).collect()
    want = sorted(plain_proofs(rows.collect()), key=repr)
    assert sorted(((r["key"], r["leaf"], r["subroot"], r["root"], [list(p) for p in r["proof"]]) for r in got), key=repr) == want
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in got)
    assert all(r["proof_sha256"] == digest("".join(p) for p in r["proof"]) for r in got)


def test_changed_rows_do_not_verify(spark, rows):
    now = F.when(F.col("doc_id") % 10 == 4, F.upper("text")).otherwise(F.col("text"))
    claim = merkle_manifest.row_digest([now if c == "text" else c for c in COLUMNS])
    got = merkle_manifest.proofs(merkle_manifest.build(rows, COLUMNS, claim=claim), keep_proofs=False)
    wrong = {r["key"] for r in got.where("NOT verified").collect()}
    assert wrong == {r["doc_id"] for r in rows.collect() if r["doc_id"] and r["doc_id"] % 10 == 4 and r["text"].upper() != r["text"]}


def test_proofs_of_a_few_rows(spark, rows):
    manifest = merkle_manifest.build(rows, COLUMNS)
    every = {r["key"]: r["proof"] for r in merkle_manifest.proofs(manifest).where("key % 97 = 1").collect()}
    some = merkle_manifest.proofs(manifest, manifest.rows.where("key % 97 = 1")).collect()
    assert {r["key"]: r["proof"] for r in some} == every and all(r["verified"] for r in some)


def test_empty_and_single_row_tables(spark, rows):
    assert merkle_manifest.proofs(merkle_manifest.build(rows.limit(0), COLUMNS)).count() == 0
    one = merkle_manifest.proofs(merkle_manifest.build(rows.where("doc_id = 7"), COLUMNS)).first()
    assert one["leaf"] == one["root"] == one["folded_root"] and one["proof"] == []
