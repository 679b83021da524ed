"""Score texts for toxicity without holding it against anyone to be mentioned.

A linear classifier learns from labelled texts which words, and which word
beginnings, are toxic. Labelled data often mention some groups of people mostly
in toxic texts, so a plain classifier learns to distrust the mention itself.
Against this, the terms for groups in each training text are swapped for others
of their kind, and the fit is penalised for every change of score that the swap
causes. What remains must come from the rest of the text.

The classifier is fitted on a bounded sample of the labelled texts; every text is scored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import span_hashes, terms_of, text_slices
from ledgerlens.session import ensure_checkpoint_dir

# Terms for groups of people, by kind; each may be swapped for the next of its line.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "français"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "españoles"),
)
# Bytes of the word beginnings that count beside whole words: inflected forms share them.
STEM_BYTES = (4, 5, 6)
# Texts of each label that the classifier is fitted on, at most.
TRAINING_TEXTS = 2500
# Features used: the most telling ones, found in some texts and this many standard errors from even odds.
FEATURES = 10_000
LEAST_TEXTS = 3
LEAST_ERRORS = 2.0
# How much a score change by swapped identity terms weighs against an error.
FAIRNESS = 10.0
STEPS = 200


def features_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word and word beginning; one that is repeated may come again."""
    words = terms_of(texts)
    rows, keys = [words.row], [words.hashes()]
    for size in STEM_BYTES:
        longer = words.ends - words.starts > size
        starts = words.starts[longer]
        rows.append(words.row[longer])
        keys.append(span_hashes(words.data, starts, starts + size) + np.uint64(size))
    return np.concatenate(rows), np.concatenate(keys)


def known_features(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and number of the ``known`` features (sorted hashes) in the texts, each once a row."""
    row, key = features_of(texts)
    if not len(known):
        return row[:0], row[:0]
    at = np.minimum(np.searchsorted(known, key), len(known) - 1)
    found = known[at] == key
    pair = np.unique(row[found] * len(known) + at[found])
    return pair // len(known), pair % len(known)


@dataclass
class Classifier:
    """Weights of known features; ``score`` is the chance of the positive label."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        row, feature = known_features(texts, self.features)
        total = np.bincount(row, self.weights[feature], len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


@dataclass
class Sparse:
    """A matrix of ones and minus ones by row and column."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column] * self.value, self.rows)

    def transposed_times(self, values: np.ndarray, columns: int) -> np.ndarray:
        return np.bincount(self.column, values[self.row] * self.value, columns)


def fit(present: Sparse, labels: np.ndarray, swapped: Sparse, features: int, fairness: float,
        decay: float = 1e-3, steps: int = STEPS) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model in which both labels count the same.

    ``swapped`` has, for each text with an identity term, the features that
    come (1) or go (-1) with the swap. ``fairness`` weighs the mean squared
    change of the score that they cause.
    """
    share = np.where(labels == 1, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    weights, bias = np.zeros(features), 0.0
    # Adam: steps of like size for common and rare features.
    mean, spread = np.zeros(features + 1), np.zeros(features + 1)
    for step in range(1, steps + 1):
        chance = 1 / (1 + np.exp(-np.clip(present.times(weights) + bias, -500, 500)))
        error = (chance - labels) * share
        slope = present.transposed_times(error, features) + decay * weights
        if swapped.rows:
            slope += 2 * fairness / swapped.rows * swapped.transposed_times(swapped.times(weights), features)
        slope = np.append(slope, error.sum())
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        move = 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, float(bias)


class TermSwap:
    """Replaces each identity term by the next one of its kind."""

    def __init__(self, terms: Sequence[Sequence[str]]):
        self.next = {a: b for kind in terms for a, b in zip(kind, [*kind[1:], kind[0]])}
        self.pattern = re.compile(r"\b(" + "|".join(map(re.escape, self.next)) + r")\b", re.IGNORECASE)

    def __call__(self, text: str) -> str:
        return self.pattern.sub(lambda m: self.next.get(m[0].lower(), m[0]), text) if self.next else text


def _sample(docs: DataFrame, labels: DataFrame, texts: int) -> DataFrame:
    """``text`` and ``label`` of at most ``texts`` documents of each label, picked by a hash of the id."""
    labels = labels.select("doc_id", F.col("label").cast("int")).dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    picked = [labels.filter(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts) for label in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id") \
        .select("text", "label").checkpoint()


def telling_features(sample: DataFrame, limit: int = FEATURES) -> np.ndarray:
    """Sorted hashes of the features that occur far more often with one label than with the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            row, key = features_of(part.column("text"))
            key, which = np.unique(key, return_inverse=True)
            pair = np.unique(which * part.num_rows + row)
            label = part.column("label").to_numpy()[pair % part.num_rows]
            counts = [np.bincount(pair // part.num_rows, label == x, len(key)).astype(np.int64) for x in (1, 0)]
            yield pa.record_batch([pa.array(key.view(np.int64)), *map(pa.array, counts)], ["key", "yes", "no"])

    texts = sample.agg(F.sum("label"), F.count("label")).first()
    yes, no = texts[0] or 0, texts[1] - (texts[0] or 0)
    counts = sample.mapInArrow(run, "key long, yes long, no long").groupBy("key") \
        .agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")).filter(F.col("yes") + F.col("no") >= LEAST_TEXTS)
    odds = F.log((F.col("yes") + 0.5) / (yes + 1)) - F.log((F.col("no") + 0.5) / (no + 1))
    errors = F.abs(odds) / F.sqrt(1 / (F.col("yes") + 0.5) + 1 / (F.col("no") + 0.5))
    found = counts.select("key", errors.alias("errors")).filter(F.col("errors") >= LEAST_ERRORS) \
        .orderBy(F.desc("errors"), "key").limit(limit).toArrow()
    return np.sort(found.column("key").to_numpy().view(np.uint64))


def train(docs: DataFrame, labels: DataFrame, terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
          fairness: float = FAIRNESS, texts: int = TRAINING_TEXTS) -> Classifier:
    """Fit a classifier on labelled documents: ``labels`` has ``doc_id`` and ``label``, 0 or 1.

    At most ``texts`` documents of each label are used. A document with both labels
    counts as 1; missing labels are ignored. Without texts of both labels
    nothing can be learned, and every text scores 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sample = _sample(docs, labels, texts)
    features, swap = telling_features(sample), TermSwap(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            texts = part.column("text")
            others = pa.array([None if x is None else swap(x) for x in texts.to_pylist()], pa.string())
            columns = [part.column("label")]
            for column in (texts, others):
                row, feature = known_features(column, features)
                offsets = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(feature.astype(np.int32))))
            yield pa.record_batch(columns, ["label", "own", "swapped"])

    found = sample.mapInArrow(run, "label int, own array<int>, swapped array<int>").toArrow()
    labels = found.column("label").to_numpy()
    if not 0 < labels.sum() < len(labels):
        return Classifier(features[:0], np.zeros(0), -500.0)
    sides = []
    for name in ("own", "swapped"):
        lists = found.column(name).combine_chunks()
        sides.append(np.repeat(np.arange(len(labels)), lists.value_lengths()) * len(features) + lists.flatten().to_numpy())
    own, swapped = sides
    come, gone = np.setdiff1d(swapped, own), np.setdiff1d(own, swapped)
    changes = np.concatenate([come, gone])
    changed, row = np.unique(changes // max(len(features), 1), return_inverse=True)
    weights, bias = fit(
        Sparse(own // max(len(features), 1), own % max(len(features), 1), np.ones(len(own)), len(labels)), labels,
        Sparse(row, changes % max(len(features), 1), np.repeat([1, -1], [len(come), len(gone)]), len(changed)),
        len(features), fairness)
    return Classifier(features, weights, bias)


def score_texts(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """The columns of ``docs`` but ``text``, with ``score``, from 0 to 1, instead of any they had.

    Every row is scored, repeated ones too; a null or blank text has the
    score of a text without any telling word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)
    rows = docs.select(F.struct(*[c for c in docs.columns if c.lower() not in ("text", "score")]).alias("document"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            yield pa.record_batch([part.column("document"), pa.array(shared.value.score(part.column("text")))],
                                  ["document", "score"])

    kind = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(run, f"document {kind}, score double").select("document.*", "score")
