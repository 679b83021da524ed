"""Find stretches of text that repeat themselves, such as a phrase said over and over.

A run is a stretch of words with a period: every word equals the one ``period``
words on. Most of a text can be ruled out by counting. In a run each word
occurs at least twice, so a word that occurs once in a segment is in no run
there and splits the segment. The parts are counted again, and split again,
until nothing changes. What survives is scanned lag by lag: of any run, two
words that are one period apart stand at neighbouring multiples of the period,
so only those are compared, and the run is measured from them in both directions
with hashes of 1, 2, 4, 8, ... words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlens.llm.text import Words, mix, text_slices, words_of

# A run has at least this many words, and two periods.
LEAST_WORDS = 12


@dataclass
class Runs:
    """Runs in a slice of texts, by place: first word, number of words and period."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def surviving_segments(hashes: np.ndarray, row: np.ndarray, least: int = LEAST_WORDS
                       ) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of the stretches whose words all occur again in the same stretch."""
    at, segment = np.arange(len(hashes)), row.astype(np.int64)
    word = np.unique(hashes, return_inverse=True)[1].astype(np.int64)
    kinds = int(word.max(initial=0)) + 1
    while True:
        _, which, count = np.unique(segment * kinds + word[at], return_inverse=True, return_counts=True)
        again = count[which] > 1
        at, segment = at[again], segment[again]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) > 1) | (np.diff(segment) > 0)
        segment = np.cumsum(new) - 1
        long = np.bincount(segment, minlength=1)[segment] >= least
        at, segment = at[long], segment[long]
        if again.all() and long.all():
            starts = np.flatnonzero(np.diff(segment, prepend=-1))
            return at[starts], np.diff(starts, append=len(at))


def _matches(blocks: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``a`` and from ``b`` (or before them) are equal."""
    total = np.zeros(len(a), np.int64)
    for level in range(len(blocks) - 1, -1, -1):
        size, known = 1 << level, blocks[level]
        x, y = (a - total - size, b - total - size) if back else (a + total, b + total)
        inside = (x >= 0) & (y < len(known))
        total += size * (inside & (known[np.where(inside, x, 0)] == known[np.where(inside, y, 0)]))
    return total


def runs_of(hashes: np.ndarray, row: np.ndarray, least: int = LEAST_WORDS) -> Runs:
    """All runs of at least ``least`` words and two periods, by start and period.

    ``period`` is the smallest one, and no word next to a run continues it.
    """
    starts, lengths = surviving_segments(hashes, row, least)
    none = np.zeros(0, np.int64)
    if not len(starts):
        return Runs(none, none, none)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    # The segments, longest first, each with a mark after it that equals nothing else.
    ends = np.cumsum(lengths + 1)
    place = np.arange(ends[-1]) - np.repeat(ends - lengths - 1, lengths + 1) + np.repeat(starts, lengths + 1)
    words = hashes[np.minimum(place, len(hashes) - 1)].copy()
    words[ends - 1] = mix(np.arange(len(ends), dtype=np.uint64) + np.uint64(1 << 40))
    pairs = []
    for lag in range(1, int(lengths[0]) // 2 + 1):
        # Only segments of two periods or more can hold a run.
        scanned = ends[np.searchsorted(-lengths, -2 * lag, "right") - 1]
        first = words[:scanned:lag]
        same = np.flatnonzero(first[1:] == first[:-1])
        if len(same):
            pairs.append((same * lag, np.full(len(same), lag)))
    if not pairs:
        return Runs(none, none, none)
    a, lag = (np.concatenate(x) for x in zip(*pairs))
    blocks = [words]
    while 2 << len(blocks) - 1 <= lengths[0]:
        half, size = blocks[-1], 1 << len(blocks) - 1
        blocks.append(mix(half[:-size] * np.uint64(3) + half[size:]))
    before = _matches(blocks, a, a + lag, back=True)
    length = before + _matches(blocks, a, a + lag, back=False) + lag
    found = np.flatnonzero(length >= np.maximum(least, 2 * lag))
    start, length, lag = (a - before)[found], length[found], lag[found]
    # A multiple of the smallest period gives the same stretch again.
    order = np.lexsort((lag, length, start))
    start, length, lag = start[order], length[order], lag[order]
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(start) > 0) | (np.diff(length) != 0)
    start, length, lag = place[start[new]], length[new], lag[new]
    order = np.lexsort((lag, start))
    return Runs(start[order], length[order], lag[order])


def without_repeats(words: Words, runs: Runs) -> pa.Array:
    """The texts' words, one space between them, with only the first period of every run."""
    change = np.zeros(len(words.row) + 1, np.int64)
    np.add.at(change, runs.start + runs.period, 1)
    np.add.at(change, runs.start + runs.length, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.starts[kept]] += 1
    inside[words.ends[kept]] -= 1
    shown = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    # A kept word is followed by a space, unless it is the last one of its text.
    gaps = words.ends[kept[:-1][words.row[kept[1:]] == words.row[kept[:-1]]]]
    data = words.data.copy()
    data[gaps], shown[gaps] = 32, True
    offsets = np.concatenate([[0], np.cumsum(shown)])[words.offsets]
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[shown])).cast(pa.string())


def repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The runs of every document, and its text without their repetitions.

    Returns ``doc_id``, ``runs`` and ``collapsed`` for every row, repeated
    ones included. ``runs`` has ``start``, ``length`` and ``period`` of each
    run in words, numbered from 0, by start and period; a run has at least
    ``least_words`` words and two periods. ``collapsed`` has the words outside
    runs and the first period of each run, with one space between words. Words
    are split at ASCII white space and compared exactly. Null and blank texts
    have no runs and an empty ``collapsed``. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = words_of(part.column("text"), lower_case=False)
            found, first = runs_of(words.hashes(), words.row, least_words), words.first
            row = words.row[found.start]
            offsets = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
            fields = {"start": found.start - first[row], "length": found.length, "period": found.period}
            runs = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
                [pa.array(x, pa.int64()) for x in fields.values()], list(fields)))
            yield pa.record_batch([part.column("doc_id"), runs, without_repeats(words, found)],
                                  ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
