"""Rank a whole corpus for each of a set of queries, with one pass over the documents.

Ordinary search keeps an index of the documents. Here the queries are few
and the documents many, so the roles are reversed: the index lists the queries
that hold each term, every task gets it, and the documents stream through. A
task keeps only the best documents of every query it has seen so far; these
short lists are merged at the end.

Queries are taken in blocks with a bounded number of terms, so that the index
that is sent to the tasks is bounded too, whatever their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text import terms_of, text_slices

# Bytes of query text in a block; a query is never cut.
BLOCK_BYTES = 4 << 20
# Scores held at once by a task.
HELD_SCORES = 1 << 21
# How far a document's length lowers the worth of its terms, in hundredths.
LENGTH_SHARE = 75


@dataclass
class QueryIndex:
    """For each term, sorted by hash, the queries that hold it and how often."""

    terms: np.ndarray
    offsets: np.ndarray
    query: np.ndarray
    repeats: np.ndarray
    queries: int

    @classmethod
    def of(cls, texts: pa.Array) -> QueryIndex:
        words = terms_of(texts)
        pairs = np.stack([words.hashes(), words.row.astype(np.uint64)])
        pairs, repeats = np.unique(pairs, axis=1, return_counts=True)
        terms, starts = np.unique(pairs[0], return_index=True)
        return cls(terms, np.append(starts, len(repeats)), pairs[1].astype(np.int64), repeats, len(texts))

    def counts_in(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, term number and count of every query term in the texts, and each row's number of terms."""
        words = terms_of(texts)
        sizes = np.bincount(words.row, minlength=len(texts))
        if not len(self.terms):
            return *[np.zeros(0, np.int64)] * 3, sizes
        hashes = words.hashes()
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[at] == hashes
        pair, count = np.unique(words.row[known] * len(self.terms) + at[known], return_counts=True)
        return pair // len(self.terms), pair % len(self.terms), count, sizes


@dataclass
class CorpusStatistics:
    """Documents with a term, all their terms, and for each query term the documents that hold it."""

    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        """What an occurrence of each term is worth: more if few documents hold it."""
        rarity = [math.log((2 * self.documents + 2) / (2 * int(df) + 1)) for df in self.holding]
        return np.array([math.floor(1000 * x) for x in rarity], np.int64)


def corpus_statistics(docs: DataFrame, index: QueryIndex) -> CorpusStatistics:
    """Count over all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(shared.value.terms)
        # After the terms: the documents that have any, and their terms.
        total = np.zeros(size + 2, np.int64)
        for part in text_slices(batches, "text"):
            _, term, _, sizes = shared.value.counts_in(part.column("text"))
            total[:size] += np.bincount(term, minlength=size)
            total[size:] += (sizes > 0).sum(), sizes.sum()
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["at", "n"])

    counted = docs.select("text").mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(index.terms) + 2, np.int64)
    total[counted.column("at").to_numpy()] = counted.column("n").to_numpy()
    return CorpusStatistics(int(total[-2]), int(total[-1]), total[:-2])


class BestDocuments:
    """The best ``keep`` documents of each query so far: highest score, then lowest number."""

    def __init__(self, keep: int):
        self.keep = keep
        self.rows = np.zeros((3, 0), np.int64)
        self.least: np.ndarray | None = None

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each query."""
        if self.least is None:
            self.least = np.ones(scores.shape[1], np.int64)
        document, query = np.nonzero(scores >= self.least)
        new = np.stack([query, -scores[document, query], doc_ids[document]])
        rows = np.concatenate([self.rows, new], axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.keep]
        last = rows[:, place == self.keep - 1]
        self.least[last[0]] = -last[1]


def _best_of_block(docs: DataFrame, queries: pa.Table, keep: int) -> DataFrame:
    """Columns ``query``, its number in the block, ``doc_id`` and ``score``: each task's best documents."""
    index = QueryIndex.of(queries.column("text").combine_chunks())
    statistics = corpus_statistics(docs, index)
    weights = statistics.weights()
    shared = docs.sparkSession.sparkContext.broadcast((index, weights))
    documents, all_terms = statistics.documents, max(statistics.terms, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, worth = shared.value
        best = BestDocuments(keep)
        rows_at_once = max(1, HELD_SCORES // max(known.queries, 1))
        for part in text_slices(batches, "text"):
            for start in range(0, part.num_rows, rows_at_once):
                rows = part.slice(start, rows_at_once)
                row, term, count, sizes = known.counts_in(rows.column("text"))
                length = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes * documents // all_terms
                gain = worth[term] * (1_000_000_000 * count // (1000 * count + 8 * length[row]))
                # Every query that holds the term gets its worth.
                holders = known.offsets[term + 1] - known.offsets[term]
                ends = np.cumsum(holders)
                entry = np.arange(ends[-1] if len(ends) else 0) + np.repeat(known.offsets[term] - ends + holders, holders)
                scores = np.zeros((rows.num_rows, known.queries), np.int64)
                np.add.at(scores.reshape(-1), np.repeat(row, holders) * known.queries + known.query[entry],
                          np.repeat(gain, holders) * known.repeats[entry])
                best.add(scores, rows.column("doc_id").to_numpy())
        query, score, doc_id = best.rows
        yield pa.record_batch([pa.array(query), pa.array(doc_id), pa.array(-score)], ["query", "doc_id", "score"])

    return docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text") \
        .mapInArrow(run, "query long, doc_id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, keep: int = 10) -> DataFrame:
    """The ``keep`` documents that match each query best, ranked by the rarity and frequency of its terms.

    ``queries`` has ``item_id`` and ``text``. Returns ``item_id``, ``rank``
    from 1, ``doc_id`` and ``score``; equal scores rank by ``doc_id``. Only
    documents that share a term with the query are ranked, so a query with a
    null or blank text has no rows. A query that is repeated as it is counts once;
    different texts under one ``item_id`` are ranked each on their own.
    Documents without a ``doc_id`` count in the statistics but are not ranked;
    repeated ones are ranked each. Other columns are ignored.
    """
    queries = queries.select("item_id", "text").distinct().dropna(subset=["text"])
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    found = []
    for block in range(blocks):
        own = queries.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        names = own.select(["item_id"]).append_column("query", pa.array(np.arange(own.num_rows)))
        named = docs.sparkSession.createDataFrame(names, f"item_id {queries.schema['item_id'].dataType.simpleString()}, query long")
        first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        found.append(_best_of_block(docs, own, keep).withColumn("rank", F.row_number().over(first))
                     .filter(F.col("rank") <= keep).join(named, "query")
                     .select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionAll, found)
