"""Every operator and pipeline stage takes nulls, blanks, long texts, repeats, clashing columns and no rows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
from llm.awkward import SCHEMA, documents

import corpus_pipeline
from ledgerlens.llm import decontaminate, passages

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, int(i < 30), 0) for i in range(40)] + [(None, None, None), (3, 1, 0)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_searches_take_awkward_rows(spark, docs):
    items = spark.createDataFrame([(1, documents()[5][1]), (2, None), (3, ""), (4, "two words")],
                                  "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_passages(docs, items).collect()} == {(5, 1)}
    assert decontaminate.benchmark_passages(docs.limit(0), items.limit(0)).count() == 0
    found = {r["doc_id"] for r in passages.repeated_passages(docs).collect()}
    assert found == {1, 108}
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_pipeline_stages(spark, docs, tmp_path):
    spark.createDataFrame([(1, documents()[5][1])], "item_id long, text string") \
        .write.parquet(f"{tmp_path}/benchmark.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
        left = stage(spark, left, str(tmp_path))
        if name != corpus_pipeline.STAGES[-1][0]:
            assert left.columns == docs.columns
            left = left.checkpoint()
    ids = Counter(r["doc_id"] for r in left.collect())
    # Without language: 100 to 103; copies: 108; from the benchmark: 5.
    assert not ids.keys() & {5, 100, 101, 102, 103, 108}
    assert ids.keys() >= set(range(40)) - {5} | {104, 105, 106, 107, 109, None}


def test_last_stage_decodes_what_it_encoded(spark, docs, tmp_path):
    found = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    expected = Counter((r["doc_id"], hashlib.sha256((r["text"] or "").encode()).hexdigest()) for r in docs.collect())
    assert Counter((r["doc_id"], r["decoded_sha256"]) for r in found) == expected
