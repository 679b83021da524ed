"""Find passages of benchmark items inside documents.

A document is read through windows as long as each item. A window and an item
are compared when their SimHash fingerprints are at most ``RADIUS`` bits
apart: the fingerprint is cut into blocks, at least one of which then differs
in ``BLOCK_DISTANCE`` bits or fewer, and the index lists every item under all
such block values, so none within the radius is missed. Candidates are
verified on the shingles themselves, weighted by how often each occurs.

A window that shares no shingle with any item of its length has similarity
zero, so fingerprints are made only for the windows around shared shingles.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import shingle_hashes, text_slices, words_of

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
BLOCKS = [(0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10)]
BLOCK_DISTANCE = 2
RADIUS = len(BLOCKS) * (BLOCK_DISTANCE + 1) - 1
# Words of benchmark text sent to the executors at once; a larger benchmark takes several passes.
WORDS_PER_PASS = 2_000_000
TABLE_BITS = 22


def _majority(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Fingerprints of windows, from how many of their hashes have each bit set."""
    return np.packbits(counts * 2 > sizes[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


class ItemsOfOneLength:
    """Benchmark items with the same number of shingles, found by fingerprint."""

    def __init__(self, ids: list, shingles: list[np.ndarray]):
        self.ids, self.size = ids, len(shingles[0])
        self.counts = [Counter(x.tolist()) for x in shingles]
        self.hashes = np.unique(np.concatenate(shingles))
        self.prints = _majority(np.array([_bits(x).sum(axis=0) for x in shingles]), np.full(len(ids), self.size))
        self.blocks = []
        for shift, width in BLOCKS:
            flips = np.array([sum(1 << b for b in flip) for r in range(BLOCK_DISTANCE + 1)
                              for flip in combinations(range(width), r)])
            own = (self.prints >> np.uint64(shift)).astype(np.int64) & ((1 << width) - 1)
            values = (own[:, None] ^ flips).ravel()
            order = np.argsort(values, kind="stable")
            self.blocks.append((np.searchsorted(values[order], np.arange((1 << width) + 1)),
                                order // len(flips)))

    def near(self, prints: np.ndarray) -> np.ndarray:
        """All pairs (window, item) of fingerprints at most ``RADIUS`` bits apart."""
        pairs = []
        for (shift, width), (offsets, items) in zip(BLOCKS, self.blocks):
            value = (prints >> np.uint64(shift)).astype(np.int64) & ((1 << width) - 1)
            count = offsets[value + 1] - offsets[value]
            window = np.repeat(np.arange(len(prints)), count)
            place = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)
            pairs.append(window * len(self.ids) + items[np.repeat(offsets[value], count) + place])
        window, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.ids))
        close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
        return np.column_stack([window[close], item[close]])


def build_index(ids: list, texts: list[str]) -> tuple[np.ndarray, list[ItemsOfOneLength]]:
    """A table of which hash values may be shingles of items, and the items by length."""
    words = words_of(pa.array(texts, pa.string()))
    hashes, at = shingle_hashes(words, SHINGLE_WORDS)
    rows = words.row[at]
    long_enough = np.diff(words.first, append=len(words.row))[:len(texts)] >= SHINGLE_WORDS
    by_size: dict[int, tuple[list, list]] = {}
    for i in np.flatnonzero(long_enough):
        own = hashes[np.searchsorted(rows, i):np.searchsorted(rows, i, "right")]
        group = by_size.setdefault(len(own), ([], []))
        group[0].append(ids[i])
        group[1].append(own)
    table = np.zeros(1 << TABLE_BITS, bool)
    groups = [ItemsOfOneLength(*by_size[size]) for size in sorted(by_size)]
    for group in groups:
        table[group.hashes & np.uint64(len(table) - 1)] = True
    return table, groups


def _windows(shared: np.ndarray, size: int, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the windows of ``size`` shingles that hold a shared one.

    ``first`` and ``last`` bound the document of each shared shingle; a
    document shorter than the window is one window.
    """
    starts = np.clip(shared[:, None] - np.arange(size), first[:, None],
                     np.maximum(last - size, first)[:, None]).ravel()
    ends = np.minimum(starts + size, np.repeat(last, size))
    starts, where = np.unique(starts, return_index=True)
    return starts, ends[where]


def _fingerprints(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    # Only the shingles under some window are unpacked; those of one window stay adjacent.
    edges = np.zeros(len(hashes) + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    needed = np.flatnonzero(np.cumsum(edges)[:-1])
    sums = np.zeros((len(needed) + 1, 64), np.int32)
    np.cumsum(_bits(hashes[needed]), axis=0, dtype=np.int32, out=sums[1:])
    at = np.searchsorted(needed, starts)
    return _majority(sums[at + ends - starts] - sums[at], ends - starts)


def _find(index: tuple[np.ndarray, list[ItemsOfOneLength]], texts: pa.Array) -> Iterator[tuple]:
    """(row, item id, similarity, start, length) of the best window for each row and item found."""
    table, groups = index
    words = words_of(texts)
    hashes, at = shingle_hashes(words, SHINGLE_WORDS)
    row = words.row[at]
    maybe = np.flatnonzero(table[hashes & np.uint64(len(table) - 1)])
    first, last = np.searchsorted(row, row[maybe]), np.searchsorted(row, row[maybe], "right")
    for group in groups:
        own = np.isin(hashes[maybe], group.hashes)
        if not own.any():
            continue
        starts, ends = _windows(maybe[own], group.size, first[own], last[own])
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for window, item in group.near(_fingerprints(hashes, starts, ends)):
            start, end = starts[window], ends[window]
            common = (Counter(hashes[start:end].tolist()) & group.counts[item]).total()
            similarity = common / (group.size + end - start - common)
            key = int(row[start]), int(item)
            if similarity >= LEAST_SIMILARITY and similarity > best.get(key, (0,))[0]:
                best[key] = similarity, start, end
        for (document, item), (similarity, start, end) in best.items():
            begin = words.starts[at[start]]
            finish = words.ends[min(at[end - 1] + SHINGLE_WORDS, words.first[document + 1]) - 1]
            before = words.data[words.offsets[document]:begin].tobytes().decode()
            passage = words.data[begin:finish].tobytes().decode()
            yield document, group.ids[item], float(similarity), len(before), len(passage)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents repeat benchmark items, exactly or nearly.

    Returns one row for each document and item with a window of the item's
    length whose weighted 5-word shingles are at least 0.8 similar to the
    item's: ``doc_id``, ``item_id``, ``similarity``, and ``start`` and
    ``length`` of the best such passage in characters. Words are split at white
    space and compared in lower case. Null and blank texts match nothing, nor
    do items of fewer than five words. Repeated documents are each reported;
    an item that is repeated counts as several. Other columns are ignored.
    """
    kinds = {name: frame.schema[name].dataType.simpleString()
             for name, frame in (("doc_id", docs), ("item_id", benchmark))}
    items = benchmark.select("item_id", "text").dropna(subset=["text"])
    size = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    passes = 1 + size // WORDS_PER_PASS
    schema = f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, similarity double, start long, length long"

    def one_pass(number: int) -> DataFrame:
        # Bounded by WORDS_PER_PASS, whatever the size of the benchmark.
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(build_index(*own.to_pydict().values()))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches, "text"):
                found = list(_find(index.value, part.column("text")))
                columns = list(zip(*found)) or [()] * 5
                yield pa.record_batch(
                    [part.column("doc_id").take(pa.array(columns[0], pa.int64())),
                     *(pa.array(c, t) for c, t in zip(columns[1:], out_types))],
                    ["doc_id", "item_id", "similarity", "start", "length"])

        out_types = [own.schema.field("item_id").type, pa.float64(), pa.int64(), pa.int64()]
        return docs.select("doc_id", "text").mapInArrow(run, schema)

    return reduce(DataFrame.union, map(one_pass, range(passes)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark passage is found; rows without a ``doc_id`` stay."""
    found = benchmark_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
