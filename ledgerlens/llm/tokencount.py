"""Count a document's tokens without encoding it.

A sentencepiece BPE vocabulary in which no piece has a space after another
character never merges across the start of a run of spaces. Texts fall apart
there into pre-tokens; each distinct one is encoded once, and a document's
count is the sum over its own pre-tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.lookups import sum_by_text
from ledgerlens.llm.text import flat_text, span_hashes, text_slices
from ledgerlens.session import ensure_checkpoint_dir

# The character that stands for a space in the vocabulary, and in texts counts as one.
SPACE_PIECE = "\u2581"
HELD_PIECES = 1_000_000


@lru_cache(maxsize=2)
def processor(path: str) -> sentencepiece.SentencePieceProcessor:
    """The library's encoder, read once in each Python process."""
    found = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (found.id_to_piece(i) for i in range(found.get_piece_size()))
    if any(SPACE_PIECE in piece.lstrip(SPACE_PIECE) for piece in pieces):
        raise ValueError("the vocabulary has pieces that span words, so words can't be counted alone")
    return found


def pre_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts, where each pre-token starts in them, and the row of each.

    Texts get the space in front that the vocabulary expects.
    """
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE_PIECE, " ")
    front = pc.if_else(pc.equal(texts, ""), pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
    data, offsets = flat_text(pc.binary_join_element_wise(front, texts, pa.scalar("", pa.large_string())))
    starts = data == 32
    starts[1:] &= data[:-1] != 32
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(starts)
    return data, starts, np.searchsorted(offsets, starts, "right") - 1


def _keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, starts, row = pre_tokens(texts)
    key = span_hashes(data, starts, np.append(starts, len(data))[1:])
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
    new = np.flatnonzero(new)
    return row[new], key[new], np.diff(new, append=len(row))


def distinct_pre_tokens(docs: DataFrame) -> DataFrame:
    """Columns ``piece`` and ``uses``: every pre-token of the texts and how often it occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def merged() -> pa.Table:
            return pa.concat_tables(held).group_by("piece").aggregate([("uses", "sum")]) \
                .rename_columns(["piece", "uses"])

        for part in text_slices(batches, "text"):
            data, starts, _ = pre_tokens(part.column("text"))
            pieces = pa.LargeStringArray.from_buffers(
                len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
            counts = pieces.value_counts()
            held.append(pa.table({"piece": counts.field(0).cast(pa.string()), "uses": counts.field(1)}))
            if sum(map(len, held)) > 2 * HELD_PIECES:
                held = [merged()]
                if len(held[0]) > HELD_PIECES:
                    yield from held.pop().to_batches()
        if held:
            yield from merged().to_batches()

    return docs.select("text").mapInArrow(run, "piece string, uses long") \
        .groupBy("piece").agg(F.sum("uses").alias("uses"))


def _counted(pieces: DataFrame, vocabulary: str) -> DataFrame:
    """Columns ``key``, ``value`` and ``uses``: the number of tokens in each pre-token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_text(batch.column("piece"))
            # The encoder puts the first space in front itself; a lone space is one token.
            texts = [x[1:] for x in batch.column("piece").to_pylist()]
            counts = [len(ids) if text else 1
                      for text, ids in zip(texts, processor(vocabulary).encode(texts, num_threads=1))]
            yield pa.record_batch([pa.array(span_hashes(data, offsets[:-1], offsets[1:]).view(np.int64)),
                                   pa.array(counts, pa.int64()), batch.column("uses")], ["key", "value", "uses"])

    return pieces.mapInArrow(run, "key long, value long, uses long")


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 4096) -> DataFrame:
    """Columns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    Counts equal those of the sentencepiece library without begin and end
    tokens. Pre-tokens are looked up by a 64-bit hash. Null and empty texts
    have no tokens; repeated rows are each counted, other columns are ignored.
    ``vocabulary`` is the path of the model file on every machine.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    table = _counted(distinct_pre_tokens(docs), vocabulary).checkpoint()
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return sum_by_text(sized, table, _keys).select(
        "doc_id", "n_bytes", F.col("total").cast("long").alias("n_tokens"), (F.col("total") > limit).alias("over_limit"))
