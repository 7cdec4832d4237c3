"""From raw documents to token sequences: the stages of a training corpus.

Each stage takes (spark, docs, data_dir) and returns a table; ``run`` saves it
as Parquet and hands the saved rows to the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.llm import mixing, near_duplicates, quality_rules, sampled_pieces, surrogates
from blotter.llm.queries import SURROGATE_KEY
from blotter.llm.tables import corpus_table, numbered, saved
from blotter.session import ship_library


def reject_poor_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base checks and the learned decision list."""
    judged = quality_rules.judge(docs, corpus_table(spark, data_dir, "labels"), keep_rows=True)
    return judged.where("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near-duplicates.

    Rows with a missing or repeated ``doc_id`` are documents of their own, and only their text decides.
    """
    ship_library(spark)
    rows = numbered(docs, "numbered_documents")
    groups = near_duplicates.near_duplicates(rows, key="_row").select("_row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row"))
    kept = (rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("first"))
            .select("first._row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Personal data replaced by surrogates; ``n_chars`` follows the new text."""
    ship_library(spark)
    hidden = surrogates.replace_personal_data(docs, SURROGATE_KEY)
    return hidden.withColumn("n_chars", F.when(F.col("n_replaced") > 0, F.char_length("text").cast("bigint"))
                             .otherwise(F.col("n_chars"))).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Whole documents repeated or left out so that sources come near their target weights."""
    return mixing.mixed_documents(docs, whole=True)


def sample_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Subword pieces of every document; copies that the mix added are cut differently."""
    ship_library(spark)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sampled_pieces.encode_texts(docs, sampled_pieces.load_vocabulary(model), copy=F.monotonically_increasing_id())


STAGES = [
    ("quality_rules", reject_poor_text),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("source_mixing", mix_sources),
    ("subword_pieces", sample_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
