"""One job per corpus operator: ``job(spark, data_dir) -> DataFrame`` over a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (bpe, decontaminate, html, langid, passages, perplexity, search, simhash, tokencount,
                            toxicity, versions)

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_BPE_FILE = "piece_bpe_32k.model"


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, distance=3)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return bpe.round_trip(_table(spark, data_dir, "documents"), tokenizer_path(BYTE_BPE_FILE))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with the ones held out from training marked."""
    return langid.identify_languages(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the passage's place."""
    return decontaminate.benchmark_passages(_table(spark, data_dir, "documents"),
                                            _table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that documents share, with the copy that stays."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and token count of every document, and whether it passes a context of 4,096 tokens."""
    return tokencount.token_counts(_table(spark, data_dir, "documents"), tokenizer_path(PIECE_BPE_FILE), limit=4096)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is usual."""
    return perplexity.rate_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and an edited version, and how alike they are."""
    return versions.version_likeness(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html.extract_main_text(_table(spark, data_dir, "pages"))


def _held_out() -> Column:
    """A fifth of the documents, by their id, from which no toxicity label is learned."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the ones held out from training marked."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").filter(~_held_out()).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.score_texts(docs, toxicity.train(docs, labels)).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def best_documents_of_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), keep=10)
