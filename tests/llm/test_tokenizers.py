"""Token ids and counts against the libraries that define them."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import bpe, tokencount

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = tokenizers.Tokenizer.from_file(BYTE_BPE)
PARTS = st.sampled_from(["<|endoftext|>", "'s", "'ll", " the", "  ", "\n", "　", "\xa0", "½", "日本", "é", "hello"])
TEXTS = st.lists(st.lists(PARTS | st.text(max_size=8), max_size=8).map("".join) | st.none(), min_size=1, max_size=6)


@settings(max_examples=150, deadline=None)
@given(TEXTS)
def test_ids_and_decoded_text_match_the_library(texts):
    codec = bpe.codec(BYTE_BPE)
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        expected = LIBRARY.encode(text or "", add_special_tokens=False).ids
        assert ids[start:end].tolist() == expected
        assert codec.decode(ids[start:end]).decode() == LIBRARY.decode(expected, skip_special_tokens=False)


def test_long_word_and_broken_characters():
    codec, text = bpe.codec(BYTE_BPE), "abcde" * 4000
    assert codec.encode(pa.array([text]))[0].tolist() == LIBRARY.encode(text).ids
    half = codec.encode(pa.array(["🎉"]))[0][:1]
    assert codec.decode(half).decode() == LIBRARY.decode(half.tolist(), skip_special_tokens=False)


def test_encoded_frame_decodes_to_the_same_text(spark):
    texts = ["One  two\n", "", "naïve <|endoftext|> 🎉"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    decoded = bpe.decode_texts(bpe.encode_texts(docs, BYTE_BPE), BYTE_BPE)
    assert {r["doc_id"]: r["text"] for r in decoded.collect()} == dict(enumerate(texts))


def test_counts_match_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rng = np.random.default_rng(3)
    texts = ["", " ", "   ", "a▁ b", "\n", " x ", "word " * 5000, "<s> </s>"]
    texts += ["".join(rng.choice(list("ab  \n\t▁é<s>0."), rng.integers(0, 40))) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = tokencount.token_counts(docs, PIECES, limit=100).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in found} == {i: len(library.encode(t)) for i, t in enumerate(texts)}
    assert {r["doc_id"] for r in found if r["over_limit"]} == {6}


def test_rare_pre_tokens_are_joined(spark):
    # With room for one common entry, all others go through the join.
    docs = spark.createDataFrame([(1, "aa bb aa cc"), (1, "aa bb aa cc"), (2, "dd")], "doc_id long, text string")
    table = tokencount._counted(tokencount.distinct_pre_tokens(docs), PIECES)
    found = tokencount.sum_by_text(docs, table, tokencount._keys, common=1).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    assert sorted((r["doc_id"], r["total"]) for r in found) == [
        (1, len(library.encode("aa bb aa cc")))] * 2 + [(2, len(library.encode("dd")))]
