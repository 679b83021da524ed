"""Work on whole columns of text as flat byte arrays, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Text bytes worked on at once; a single longer text is still taken whole.
SLICE_BYTES = 2 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until the frame has no such column."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and each row's offset in them (nulls are empty)."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    """``base`` to the powers 0, 1, ..., wrapped to 64 bits; kept for the next slice."""
    table = _powers.get(int(base))
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= SLICE_BYTES + 1:
            _powers[int(base)] = table
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits of the input."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal bytes have equal hashes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data)), out=sums[1:])
    moved = (sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data) + 1)[starts]
    return mix(moved)


@dataclass
class Words:
    """The words of a slice of texts, in order: byte spans in ``data`` and the row of each."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """Per row, the index of its first word; one more entry closes the last row."""
        return np.searchsorted(self.row, np.arange(len(self.offsets)))

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def _spans(data: np.ndarray, offsets: np.ndarray, solid: np.ndarray) -> Words:
    """The longest runs of ``solid`` bytes that lie in one row."""
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    starts = solid.copy()
    starts[1:] &= ~solid[:-1] | breaks[1:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | breaks[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(offsets, starts, "right") - 1)


def _lower_case(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; other letters stay."""
    return data + (((data >= 65) & (data <= 90)).view(np.uint8) << 5)


def words_of(column: pa.Array, lower_case: bool = True) -> Words:
    """Split texts at ASCII white space, with A-Z in lower case unless the words must stay as they are."""
    data, offsets = flat_text(column)
    if lower_case:
        data = _lower_case(data)
    return _spans(data, offsets, (data != 32) & ((data < 9) | (data > 13)))


def terms_of(column: pa.Array) -> Words:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z in lower case."""
    data, offsets = flat_text(column)
    data = _lower_case(data)
    return _spans(data, offsets, (data >= 128) | (data >= 97) & (data <= 122) | (data >= 48) & (data <= 57))


def shingle_hashes(words: Words, size: int, word_hashes: np.ndarray | None = None
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a row, and the index of its first word.

    A row of fewer words gives one shingle, its whole sequence; a row without
    words gives none.
    """
    hashes = words.hashes() if word_hashes is None else word_hashes
    count = len(hashes)
    left = words.first[words.row + 1] - np.arange(count) if count else np.zeros(0, np.int64)
    is_first = np.ones(count, bool)
    is_first[1:] = words.row[1:] != words.row[:-1]
    at = np.flatnonzero((left >= size) | is_first)
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        there = left[at] > k
        part = hashes[np.minimum(at + k, count - 1)] * np.uint64(2 * k + 3)
        total = mix(total + np.where(there, part, np.uint64(k + 1)))
    return total, at
