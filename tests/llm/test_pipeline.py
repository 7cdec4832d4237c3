"""The stages in a row keep their columns, and each one's decisions take effect."""

from __future__ import annotations

import corpus_pipeline
from blotter.llm.tables import corpus_table, saved
from tests.conftest import data_dir


def test_mixed_documents_stay_whole(spark, documents, texts):
    mixed = corpus_pipeline.mix_sources(spark, documents, "").collect()
    assert mixed and all(r.text == texts[r.doc_id] for r in mixed)


def test_missing_and_repeated_keys(spark, texts):
    keys = [None, None, 7, 7, 3, 2]
    rows = [(k, t, "s", len(t)) for k, t in zip(keys, [*texts[:5], texts[4]])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, n_chars bigint")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, docs.where("doc_id IS NULL OR doc_id <> 3").collect()))
    mixed = corpus_pipeline.mix_sources(spark, kept, "")      # one source, so every document comes once
    assert sorted(map(repr, mixed.collect())) == sorted(map(repr, kept.collect()))


def test_stages_in_a_row(spark):
    folder = data_dir("sf0.001")
    docs = corpus_table(spark, folder, "documents")
    columns, rows = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = saved(stage(spark, docs, folder), name)
        rows[name] = docs.count()
        assert docs.columns[:len(columns)] == columns
    assert 200 > rows["quality_rules"] >= rows["near_duplicates"] == rows["personal_data"]
    assert rows["source_mixing"] == rows["subword_pieces"] == docs.where("size(pieces) = n_pieces").count()
    assert docs.select("doc_id").distinct().count() < rows["near_duplicates"]
