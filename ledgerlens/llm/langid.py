"""Language identification with one Bloom filter per language, stored bit-sliced.

Slot ``s`` of the filter holds one bit per language, so a probe for an n-gram
answers for all languages at once: the bitwise and of its slots has a bit set
for each language whose filter contains it. A text's language is the one that
contains most of its n-grams, after taking off the hits expected by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text import flat_text, mix, text_slices

GRAM_BYTES = 4
UNKNOWN = "und"
# An n-gram belongs to a language if it makes up at least this share of the
# language's n-grams: at most 100,000 n-grams a language can.
LEAST_SHARE = 1e-5
# ... and is not far rarer there than in another language, as n-grams of
# quoted foreign text are.
LEAST_OF_BEST = 0.25
PROBES = 2
SLOTS_PER_GRAM = 16
# Distinct n-grams a task holds before it passes its counts on.
HELD_GRAMS = 1_000_000
BLANK = 0x20202020
# A text in a known language scores at least this share of what nearly all labelled texts reach.
LEAST_OF_USUAL = 0.5
UNUSUAL = 0.01
# Fewer characters than this can miss all n-grams of their own language.
TELLING_CHARS = 10


@dataclass(frozen=True)
class LanguageFilters:
    """The learned languages, most text first, and their filters.

    ``planes`` has a row for every 64 languages, a column for every slot and
    a bit for every language; ``chance`` is each language's rate of false hits.
    """

    languages: list[str]
    planes: np.ndarray
    chance: np.ndarray


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All byte n-grams of the texts with letters only, and where each text's n-grams start and end."""
    before, after, between = (pa.scalar(x, pa.large_string()) for x in (" ", "   ", ""))
    padded = pc.binary_join_element_wise(before, pc.fill_null(column.cast(pa.large_string()), ""), after, between)
    data, offsets = flat_text(padded)
    lower = data | np.uint8(32)
    letter = ((lower >= 97) & (lower <= 122)) | (data >= 128)
    data = np.where(letter, np.where(data < 128, lower, data), np.uint8(32)).astype(np.uint32)
    grams = np.full(len(data) + 1, BLANK, np.uint32)
    if len(data) >= GRAM_BYTES:
        size = len(data) - GRAM_BYTES + 1
        grams[:size] = data[:size]
        for k in range(1, GRAM_BYTES):
            grams[:size] |= data[k:k + size] << np.uint32(8 * k)
    return grams, offsets[:-1], offsets[1:] - (GRAM_BYTES - 1)


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, where = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(where, np.concatenate(counts)).astype(np.int64)


def gram_counts(docs: DataFrame) -> DataFrame:
    """Columns ``lang``, ``gram`` and ``n``: n-gram counts over all texts with a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[str, int] = {}
        keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]

        def told() -> pa.RecordBatch:
            names = np.array(list(codes), object)
            return pa.record_batch([
                pa.array(names[(keys[0] >> np.uint64(32)).astype(np.int64)] if len(keys[0]) else [], pa.string()),
                pa.array((keys[0] & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(counts[0])],
                ["lang", "gram", "n"])

        for part in text_slices(batches, "text"):
            own = np.array([codes.setdefault(x, len(codes)) for x in part.column("lang").to_pylist()], np.uint64)
            grams, _, _ = _grams(part.column("text"))
            sizes = pc.fill_null(pc.binary_length(part.column("text")), 0).to_numpy(zero_copy_only=False) + 4
            rows = np.repeat(own << np.uint64(32), sizes)
            seen, n = np.unique((rows | grams[:-1])[grams[:-1] != BLANK], return_counts=True)
            keys.append(seen)
            counts.append(n)
            if sum(map(len, keys)) > 2 * HELD_GRAMS:
                keys[:], counts[:] = [[x] for x in _merged(keys, counts)]
                if len(keys[0]) > HELD_GRAMS:
                    yield told()
                    keys[:], counts[:] = [keys[0][:0]], [counts[0][:0]]
        keys[:], counts[:] = [[x] for x in _merged(keys, counts)]
        yield told()

    return docs.select("text", F.col("lang").cast("string").alias("lang")).dropna() \
        .mapInArrow(run, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _slots(grams: np.ndarray, size: int) -> list[np.ndarray]:
    hashed = mix(grams.astype(np.uint64) + np.uint64(1))
    return [((hashed >> np.uint64(32 * k)) & np.uint64(size - 1)).astype(np.int32) for k in range(PROBES)]


def learn_languages(docs: DataFrame) -> LanguageFilters:
    """Fit the filters to ``text`` and ``lang`` of all rows that have both."""
    counts = gram_counts(docs)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    share = F.col("n") / F.col("total")
    best = F.max("share").over(Window.partitionBy("gram"))
    chosen = counts.join(totals, "lang").select("lang", "gram", "total", share.alias("share")) \
        .filter(F.col("share") >= LEAST_SHARE).withColumn("best", best) \
        .filter(F.col("share") >= LEAST_OF_BEST * F.col("best")) \
        .select("lang", "gram", "total").toPandas()
    order = chosen.drop_duplicates("lang").sort_values(["total", "lang"], ascending=[False, True])
    languages = order["lang"].tolist()
    size = 1 << max(10, (SLOTS_PER_GRAM * max(map(len, [g for _, g in chosen.groupby("lang")]), default=1)).bit_length())
    bits = next(b for b in (8, 16, 32, 64) if len(languages) <= b or b == 64)
    planes = np.zeros((-(-len(languages) // 64), size), f"uint{bits}")
    chance = np.zeros(len(languages))
    for i, language in enumerate(languages):
        own = np.zeros(size, bool)
        for slots in _slots(chosen["gram"][chosen["lang"] == language].to_numpy(), size):
            own[slots] = True
        planes[i // 64] |= own.astype(planes.dtype) << planes.dtype.type(i % 64)
        chance[i] = own.mean() ** PROBES
    return LanguageFilters(languages, planes, chance)


def _summed(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of each span of a 0/1 array; the array has one entry after the last span."""
    if not len(starts):
        return np.zeros(0, np.int64)
    return np.add.reduceat(values, np.column_stack([starts, ends]).ravel(), dtype=np.int64)[::2]


def predict_languages(docs: DataFrame, filters: LanguageFilters, *kept: Column) -> DataFrame:
    """Columns ``doc_id``, any ``kept`` ones, ``lang_pred`` and ``score``.

    ``score`` is the share of the text's n-grams, 0 to 1, that the predicted
    language contains beyond chance. A text that is null or has no letter is
    ``und`` with score 0, and so is every text when no language was learned. A
    text whose n-grams no language contains gets the language with most
    training text, with score 0; ties go the same way. Only ``text`` is used.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    columns = docs.select("doc_id", *kept, F.col("text").alias("text"))
    passed = columns.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in text_slices(batches, "text"):
            grams, starts, ends = _grams(part.column("text"))
            known = (grams != BLANK).view(np.uint8)
            total = _summed(known, starts, ends)
            slots = _slots(grams, model.planes.shape[1])
            hits = np.zeros((len(model.languages), part.num_rows))
            for p, plane in enumerate(model.planes):
                masks = plane[slots[0]]
                for more in slots[1:]:
                    masks &= plane[more]
                masks[known == 0] = 0
                for i in range(64 * p, min(64 * p + 64, len(model.languages))):
                    has = ((masks >> masks.dtype.type(i % 64)) & masks.dtype.type(1)).astype(np.uint8)
                    hits[i] = _summed(has, starts, ends)
            chance = model.chance[:, None]
            likely = np.clip((hits - total * chance) / (1 - chance) / np.maximum(total, 1), 0, 1)
            lettered = pc.fill_null(pc.match_substring_regex(part.column("text"), r"\pL"), False)
            lettered = lettered.to_numpy(zero_copy_only=False) & bool(model.languages)
            best = likely.argmax(axis=0) if model.languages else np.zeros(part.num_rows, int)
            score = np.where(lettered, likely.max(axis=0, initial=0), 0.0)
            names = np.array([*model.languages, UNKNOWN], object)
            yield pa.record_batch(
                [*(part.column(c) for c in passed),
                 pa.array(names[np.where(lettered, best, -1)], pa.string()), pa.array(score)],
                [*passed, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema.fields[:-1])
    return columns.mapInArrow(run, f"{schema}, lang_pred string, score double")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, by id, that training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def learn_from_training_part(docs: DataFrame) -> LanguageFilters:
    """The filters learned from labelled documents that are not held out."""
    return learn_languages(docs.filter(~F.coalesce(is_held_out(), F.lit(False))))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out, then predict every document."""
    return predict_languages(docs, learn_from_training_part(docs),
                             F.coalesce(is_held_out(), F.lit(False)).alias("held_out"))


def least_known_score(docs: DataFrame, filters: LanguageFilters) -> float:
    """The score up to which a text is in no learned language, from the labelled documents' scores."""
    scores = predict_languages(docs.filter("lang is not null"), filters).filter(F.col("lang_pred") != UNKNOWN)
    usual = scores.agg(F.percentile_approx("score", UNUSUAL, 10_000)).first()[0]
    return LEAST_OF_USUAL * (usual or 0.0)


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language is recognized.

    Those predicted ``und`` go, and those whose score is far below that of
    texts in the learned languages, unless a text is too short to tell. The filters are learned from the
    documents' own ``lang`` column. Without any label no language is known, so
    nothing can be rejected.
    """
    filters = learn_from_training_part(docs)
    if not filters.languages:
        return docs
    least = least_known_score(docs, filters)
    predicted = predict_languages(docs, filters, F.struct(*docs.columns).alias("document"))
    known = (F.col("score") > least) | (F.length("document.text") < TELLING_CHARS)
    return predicted.filter((F.col("lang_pred") != UNKNOWN) & known).select("document.*")
