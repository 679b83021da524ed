"""Prepare a text corpus for language-model training, one Spark stage after the other.

Each stage takes the documents its predecessor kept and returns documents
with the same columns; the last one returns their token ids, and a digest
of the text that these decode to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import bpe, decontaminate, langid, passages, simhash
from ledgerlens.llm.jobs import BYTE_BPE_FILE, tokenizer_path
from ledgerlens.session import shared_dir
from ledgerlens.sources.sinks import fresh_folder


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognizable language."""
    return langid.keep_identified(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_first_of_each(docs, shingle_words=3, distance=3)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has."""
    return passages.remove_repeated_passages(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents that are left, and decode them again to show that nothing is lost."""
    return bpe.encode_and_decode(docs, tokenizer_path(BYTE_BPE_FILE))


STAGES = [
    ("language_id", identified),
    ("simhash_near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmarks),
    ("bpe_encoding", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_folder(shared_dir(spark, "corpus_pipeline"))
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
