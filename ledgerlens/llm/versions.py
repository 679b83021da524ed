"""Compare versions of a document through invertible Bloom lookup sketches.

A sketch adds the digest of every paragraph into a few cells. Subtracting two
sketches leaves only what differs; a cell left with a single digest gives it
away, taking that digest out may free further cells, and so the differing
digests are recovered one after the other. When that gets stuck, the sketches
were too small for the difference, and larger ones are tried.

A digest carries the length of its paragraph, so the recovered digests say
how much text differs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.passages import Paragraphs
from ledgerlens.llm.text import mix, text_slices
from ledgerlens.session import ensure_checkpoint_dir

HASHES = 3
# Cells of the sketch that serves as fingerprint, and by how much each retry grows it.
FIRST_CELLS = 12
GROWTH = 4
LENGTH_BITS = 16
# Text is cut at every punctuation and about every eighth other word.
PIECE_DISTANCE, PIECE_STRETCH = 1, 8


@dataclass
class Digests:
    """Paragraph digests of a column of texts, with the row of each."""

    row: np.ndarray
    value: np.ndarray
    rows: int

    @property
    def weight(self) -> np.ndarray:
        """Per row, the length of all paragraphs."""
        return np.bincount(self.row, _length(self.value), self.rows)


def _length(digests: np.ndarray) -> np.ndarray:
    return (digests & np.uint64((1 << LENGTH_BITS) - 1)).astype(np.int64)


def digests_of(texts: pa.Array) -> Digests:
    """Digest every paragraph; copies within a text get digests of their own."""
    found = Paragraphs(texts, PIECE_DISTANCE, PIECE_STRETCH)
    ids = found.ids.view(np.uint64)
    order = np.lexsort((ids, found.row))
    new = np.ones(len(order), bool)
    new[1:] = (ids[order][1:] != ids[order][:-1]) | (found.row[order][1:] != found.row[order][:-1])
    first = np.flatnonzero(new)
    copy = np.zeros(len(order), np.uint64)
    copy[order] = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
    length = found.words.ends[found.ends - 1] - found.words.starts[found.starts]
    value = mix(ids + copy) << np.uint64(LENGTH_BITS) | np.minimum(length, (1 << LENGTH_BITS) - 1).astype(np.uint64)
    # Equal digests in one row could never be told apart.
    order = np.lexsort((value, found.row))
    new[1:] = (value[order][1:] != value[order][:-1]) | (found.row[order][1:] != found.row[order][:-1])
    return Digests(found.row[order][new], value[order][new], len(texts))


def _joined(found: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    nothing = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(nothing, *found))


class Sketches:
    """One sketch of ``cells`` cells for each row; digests can be added and taken out."""

    def __init__(self, rows: int, cells: int):
        self.cells = cells
        self.count = np.zeros(rows * cells, np.int64)
        self.total = np.zeros(rows * cells, np.uint64)
        self.check = np.zeros(rows * cells, np.uint64)

    def add(self, row: np.ndarray, value: np.ndarray, sign: np.ndarray | int = 1) -> None:
        signs = np.broadcast_to(np.asarray(sign, np.int64), len(row))
        part = self.cells // HASHES
        for k in range(HASHES):
            at = row * self.cells + k * part + (mix(value + np.uint64(k + 1)) % np.uint64(part)).astype(np.int64)
            np.add.at(self.count, at, signs)
            np.add.at(self.total, at, value * signs.view(np.uint64))
            np.add.at(self.check, at, mix(value) * signs.view(np.uint64))

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Recover what is in the sketches: rows, digests, and 1 or -1 for added or subtracted."""
        found = []
        while True:
            at = np.flatnonzero(np.abs(self.count) == 1)
            sign = self.count[at]
            value = self.total[at] * sign.view(np.uint64)
            pure = mix(value) == self.check[at] * sign.view(np.uint64)
            if not pure.any():
                break
            row, value, sign = at[pure] // self.cells, value[pure], sign[pure]
            _, once = np.unique(np.stack([row.astype(np.uint64), value]), axis=1, return_index=True)
            found.append((row[once], value[once], sign[once]))
            self.add(row[once], value[once], -sign[once])
        return _joined(found)

    def empty(self) -> np.ndarray:
        """Per row, whether nothing is left."""
        return ~((self.count != 0) | (self.total != 0)).reshape(-1, self.cells).any(axis=1)

    def text(self) -> list[str]:
        """Each sketch in hexadecimal digits: all counts, then all totals."""
        counts = self.count.astype(">u4").reshape(-1, self.cells)
        totals = self.total.astype(">u8").reshape(-1, self.cells)
        return [a.tobytes().hex() + b.tobytes().hex() for a, b in zip(counts, totals)]


def differing(old: Digests, new: Digests) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, digests and 1 for only in ``old`` or -1 for only in ``new``, for texts row by row."""
    left, cells, found = np.arange(old.rows), FIRST_CELLS, []
    while len(left):
        place = np.full(old.rows, -1)
        place[left] = np.arange(len(left))
        sketches = Sketches(len(left), cells)
        for digests, sign in ((old, 1), (new, -1)):
            own = place[digests.row] >= 0
            sketches.add(place[digests.row[own]], digests.value[own], sign)
        row, value, sign = sketches.peel()
        done = sketches.empty()
        found.append((left[row[done[row]]], value[done[row]], sign[done[row]]))
        left, cells = left[~done], cells * GROWTH
    return _joined(found)


def likeness(old: Digests, new: Digests) -> np.ndarray:
    """Per row, the share of both texts' paragraphs, by length, that they have in common."""
    row, value, _ = differing(old, new)
    apart = np.bincount(row, _length(value), old.rows)
    both = old.weight + new.weight
    return np.where(both > 0, (both - apart) / np.maximum(both + apart, 1), 1.0)


def fingerprints(digests: Digests) -> list[str]:
    sketches = Sketches(digests.rows, FIRST_CELLS)
    sketches.add(digests.row, digests.value)
    return sketches.text()


def _compared(ids: pa.Array, texts: list[str], following: list[str]) -> pa.RecordBatch:
    """Compare each text with the one after it, and with itself once its last quarter is replaced."""
    edited = [a[:len(a) - len(a) // 4] + b[:len(a) // 4] for a, b in zip(texts, following)]
    own, changed, after = (digests_of(pa.array(x, pa.large_string())) for x in (texts, edited, following))
    return pa.record_batch({
        "doc_id": ids, "n_chars": pa.array([len(x) for x in texts], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
        "fingerprint": pa.array(fingerprints(own), pa.string()),
        "edited_fingerprint": pa.array(fingerprints(changed), pa.string()),
        "near_edited": likeness(own, changed), "near_next": likeness(own, after)})


def version_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare the two.

    The edited version has its last quarter, in characters, replaced by the
    start of the next document by ``doc_id``; after the last comes the first.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness, 0 to 1, of the text to its edited
    version (``near_edited``) and to the next document (``near_next``). Two
    texts without words are alike. A null text is taken as empty; rows of equal
    ``doc_id`` follow each other in any order that puts equal texts together,
    null ids first; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    order = ["doc_id", F.xxhash64("text")]
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part_id = None, None
        empty = _compared(pa.array([], id_type), [], [])

        def edge(row: pa.RecordBatch, is_last: bool) -> pa.RecordBatch:
            # A partition's ends wait for their neighbours in other partitions.
            nulls = {name: pa.nulls(1, empty.schema.field(name).type) for name in empty.schema.names[1:]}
            return pa.record_batch({"doc_id": row.column("doc_id"), **nulls, "text": row.column("text"),
                                    "part": part_id, "is_last": pa.array([is_last])})

        for batch in text_slices(batches, "text"):
            part_id = batch.column("part")[:1]
            if held is None:
                yield edge(batch.slice(0, 1), False)
            else:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            held = batch.slice(batch.num_rows - 1)
            texts = batch.column("text").to_pylist()
            done = _compared(batch.column("doc_id")[:-1], texts[:-1], texts[1:])
            count = done.num_rows
            yield pa.record_batch({**dict(zip(done.schema.names, done.columns)), "text": pa.nulls(count, pa.string()),
                                   "part": pa.nulls(count, pa.int32()), "is_last": pa.nulls(count, pa.bool_())})
        if held is not None:
            yield edge(held, True)

    id_type = docs.select("doc_id").limit(0).toArrow().schema.field(0).type
    rows = placed.mapInArrow(run, f"{schema}, text string, part int, is_last boolean").checkpoint()
    # Two rows for each partition.
    every = Window.orderBy("part", "is_last")
    ends = rows.filter("part is not null").select(
        "doc_id", "text", "is_last", F.coalesce(
            F.lead("text").over(every), F.first("text").over(every.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing))).alias("following")).filter("is_last")

    def run_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield _compared(batch.column("doc_id"), batch.column("text").to_pylist(),
                            batch.column("following").to_pylist())

    return rows.filter("part is null").drop("text", "part", "is_last").union(ends.mapInArrow(run_ends, schema))
