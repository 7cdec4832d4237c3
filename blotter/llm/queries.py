"""The operators applied to the corpus tables, one job each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from blotter.llm import (
    language_id, mixing, near_duplicates, quality_classifier, quality_rules, repeated_passages, sampled_pieces,
    surrogates, top_products, warc_archives,
)
from blotter.llm.tables import corpus_table
from blotter.session import ship_library

# Replace this by a secret of your own where surrogates must not be guessed.
SURROGATE_KEY = "surrogates"


def judge_text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base checks and the learned decision list for every document."""
    judged = quality_rules.judge(corpus_table(spark, data_dir, "documents"),
                                 corpus_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "rule")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the source mix takes of every document."""
    return mixing.mixture(corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def score_text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier score of every document; a third of the keys is held out of training."""
    ship_library(spark)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    good = corpus_table(spark, data_dir, "labels").where(~held_out & (F.col("quality") == 1))
    scorer = quality_classifier.train(docs.where(~held_out), good)
    return quality_classifier.score_texts(docs, scorer).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    ship_library(spark)
    return top_products.top_products(corpus_table(spark, data_dir, "embeddings"), lambda key: key % 20 == 0)


def sample_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled subword pieces of every document, decoded again and compared."""
    ship_library(spark)
    vocab = sampled_pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return sampled_pieces.encode_texts(docs, vocab).drop("text")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to packaged WARC records and read them back."""
    ship_library(spark)
    packages = warc_archives.archive(corpus_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return warc_archives.read_packages(packages, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def hide_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data replaced by surrogates."""
    ship_library(spark)
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, SURROGATE_KEY)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share four fifths of their word pairs."""
    ship_library(spark)
    return near_duplicates.near_duplicates(corpus_table(spark, data_dir, "documents"), words=2)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occurred before."""
    ship_library(spark)
    left = repeated_passages.remove_repeats(corpus_table(spark, data_dir, "documents"))
    return left.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the keys is held out of training."""
    ship_library(spark)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = corpus_table(spark, data_dir, "documents")
    identifier = language_id.train(docs.where(~F.coalesce(held_out, F.lit(False))).select("text", "lang"))
    return language_id.identify(docs, identifier).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
