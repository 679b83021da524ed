"""Remove passages that repeat across documents.

Texts are cut into paragraphs: at line ends, at sentence ends, and in long
unpunctuated stretches at words chosen by their hash. A cut is dropped when a
better one is near, and whether it is depends only on the words around it, so
a passage pasted into the middle of another text is cut the same way there.
Whole lines are looked up too. What agrees in a MinHash band is compared
exactly, linked stretches are grouped into components, and every group keeps
its first copy.

One changed word makes a short paragraph another. Such a paragraph is left as a
gap between two that have their first copies in the same other document, as far
apart. The shingles of the gap are then compared on both sides, and if
the passage around it stays a near copy, the gap belongs to it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.buckets import group_bounds, linked_roots, meeting_blocks, whole_groups
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.text import Words, mix, shingle_hashes, text_slices, unused_name, words_of
from ledgerlens.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
LEAST_RECALL = 0.98
# Among smaller sets, two that differ by one shingle are not similar enough, so only equal ones match.
LEAST_SHINGLES = math.ceil(round(LEAST_SIMILARITY / (1 - LEAST_SIMILARITY), 6))
BAND_ROWS = 2
# Of two cuts fewer words apart than this, the better one stays.
CUT_DISTANCE = 6
CUT_STRETCH = 16
# Repeated paragraphs count once a run of them has this many words.
LEAST_WORDS = 25
# Changed paragraphs in a row that a passage may hold.
GAP_PARAGRAPHS = 2
# Least similarity of what surrounds a gap and the gap itself. Both ends of a passage lie in
# paragraphs that are cut outside it and do not count, so a whole passage is more similar than this.
GAP_SIMILARITY = 0.7
# A passage may have very many later copies: what they are compared with is spread over this many join keys.
SALTS = 8
SIEVE_BITS = 1 << 26
HELD_HASHES = 1 << 19


def band_count(similarity: float, rows: int, recall: float) -> int:
    """The fewest bands of ``rows`` MinHash values that find pairs this similar this often."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


BANDS = band_count(LEAST_SIMILARITY, BAND_ROWS, LEAST_RECALL)


def line_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word, whether a line ends after it, and whether its text does."""
    lines = np.concatenate([[0], np.cumsum(words.data == 10)])
    line, last = np.zeros(len(words.row), bool), np.ones(len(words.row), bool)
    line[:-1] = lines[words.starts[1:]] > lines[words.ends[:-1]]
    last[:-1] = words.row[1:] != words.row[:-1]
    return line, last


def paragraph_ends(words: Words, hashes: np.ndarray, distance: int, stretch: int) -> np.ndarray:
    """Index after the last word of each paragraph.

    ``stretch`` is how many words apart cuts without punctuation are on average.
    """
    if not len(hashes):
        return np.zeros(0, np.int64)
    stops = np.concatenate([[0], np.cumsum(np.isin(words.data, np.frombuffer(b".!?", np.uint8)))])
    sentence = stops[words.ends] > stops[words.starts]
    line, last = line_ends(words)
    at = np.flatnonzero(sentence | line | last | (hashes % np.uint64(stretch) == 0))
    # The lowest value is the best cut: the text's end, line ends, sentence ends, other words.
    rank = np.where(last[at], 0, np.where(line[at], 1, np.where(sentence[at], 2, 3))).astype(np.uint64)
    value = rank << np.uint64(62) | mix(hashes[at] + hashes[np.maximum(at - 1, 0)] * np.uint64(3)) >> np.uint64(2)
    kept = np.ones(len(at), bool)
    for lag in range(1, distance):
        near = (at[lag:] - at[:-lag] < distance) & (words.row[at[lag:]] == words.row[at[:-lag]])
        later = value[lag:] < value[:-lag]
        kept[:-lag] &= ~(near & later)
        kept[lag:] &= ~(near & ~later)
    return at[kept | last[at]] + 1


class Paragraphs:
    """The paragraphs of a slice of texts: word ranges, the row of each, and a hash of its words."""

    def __init__(self, texts: pa.Array, distance: int = CUT_DISTANCE, stretch: int = CUT_STRETCH):
        self.words = words_of(texts)
        self.hashes = self.words.hashes()
        self._cut(paragraph_ends(self.words, self.hashes, distance, stretch))

    def _cut(self, ends: np.ndarray) -> None:
        self.ends = ends
        self.starts = np.concatenate([[0], self.ends[:-1]]) if len(self.ends) else self.ends
        self.lengths = self.ends - self.starts
        self.row = self.words.row[self.starts]
        self.owner = np.repeat(np.arange(len(self.ends)), self.lengths)
        place = (np.arange(len(self.hashes)) - self.starts[self.owner]).astype(np.uint64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.hashes + mix(place)))])
        self.ids = mix(sums[self.ends] - sums[self.starts]).view(np.int64)

    def whole_lines(self) -> Paragraphs:
        """The same texts, cut at line ends only."""
        found = copy(self)
        found._cut(np.flatnonzero(np.logical_or(*line_ends(self.words))) + 1)
        return found


class Stretches:
    """What may have near copies in a slice of texts: paragraphs and whole lines.

    ``spans`` has the first word, the end and the hash of each that is long enough to have a near copy.
    """

    def __init__(self, texts: pa.Array):
        self.paragraphs = Paragraphs(texts)
        words, hashes = self.paragraphs.words, self.paragraphs.hashes
        cuts = [self.paragraphs, self.paragraphs.whole_lines()]
        starts, ends, ids = (np.concatenate([getattr(x, name) for x in cuts]) for name in ("starts", "ends", "ids"))
        own = np.flatnonzero(ends - starts - SHINGLE_WORDS + 1 >= LEAST_SHINGLES)
        own = own[np.unique(ids[own], return_index=True)[1]]
        # In order of place, so that the minima of neighbours below read each shingle a few times only.
        own = own[np.argsort(starts[own], kind="stable")]
        self.spans = starts[own], ends[own], ids[own]
        self.shingles = _shingle_from_each_word(words, hashes)

    def bands(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each MinHash band, its values and the hashes of the stretches that have them."""
        starts, ends, ids = self.spans
        if not len(ids):
            return
        bounds = np.column_stack([starts, ends - SHINGLE_WORDS + 1]).ravel()
        for band in range(BANDS):
            key = np.full(len(ids), band, np.uint64)
            for k in range(BAND_ROWS):
                order = mix(self.shingles ^ np.uint64(0x51ED27 * (BAND_ROWS * band + k + 1)))
                key = mix(key + np.minimum.reduceat(order, bounds)[::2])
            yield key.view(np.int64), ids


def _shingle_from_each_word(words: Words, hashes: np.ndarray) -> np.ndarray:
    """The hash of the shingle that starts at each word; 0 where it would pass the text's end."""
    shingles = np.zeros(len(hashes), np.uint64)
    found, at = shingle_hashes(words, SHINGLE_WORDS, hashes)
    shingles[at] = found
    return shingles


def _lists(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Offsets of one list for each range, and the index in ``flat`` of every item."""
    sizes = np.maximum(ends - starts, 0)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.array(offsets, pa.int32()), np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


class Unseen:
    """Picks the hashes that a task has not met before, as far as it remembers: copies need not be told twice."""

    def __init__(self):
        self.seen = np.zeros(0, np.int64)

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.seen, ids), max(len(self.seen) - 1, 0))
        new = self.seen[at] != ids if len(self.seen) else np.ones(len(ids), bool)
        if len(self.seen) < HELD_HASHES:
            self.seen = np.union1d(self.seen, ids[new])
        return new


def _bands(docs: DataFrame) -> DataFrame:
    """Columns ``band`` and ``paragraph``: the MinHash bands of every distinct stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unseen = Unseen()
        for part in text_slices(batches, "text"):
            found = Stretches(part.column("text"))
            new = unseen(found.spans[2])
            found.spans = tuple(x[new] for x in found.spans)
            for keys, ids in found.bands():
                yield pa.record_batch([pa.array(keys), pa.array(ids)], ["band", "paragraph"])

    return docs.select("text").mapInArrow(run, "band long, paragraph long")


def _sieve(rows: DataFrame, name: str) -> np.ndarray:
    """A bit for every value of the low bits of a column of hashes: lets all of them pass, and few others."""
    slot = f"{name} & {SIEVE_BITS - 1}"
    found = rows.groupBy(F.expr(f"shiftright({slot}, 6)").alias("at")) \
        .agg(F.expr(f"bit_or(shiftleft(1L, cast({name} & 63 as int)))").alias("bits")).toArrow()
    sieve = np.zeros(SIEVE_BITS // 64, np.int64)
    sieve[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return sieve.view(np.uint64)


def _passes(sieve: np.ndarray, ids: np.ndarray) -> np.ndarray:
    slot = ids.view(np.uint64) & np.uint64(SIEVE_BITS - 1)
    return (sieve[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _colliding(bands: DataFrame) -> DataFrame:
    """The rows of bands that hold two or more different paragraphs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "band"):
            band, paragraph = group.column("band").to_numpy(), group.column("paragraph").to_numpy()
            new = np.ones(len(band), bool)
            new[1:] = (band[1:] != band[:-1]) | (paragraph[1:] != paragraph[:-1])
            band, paragraph = band[new], paragraph[new]
            again = band[1:] == band[:-1]
            shared = np.concatenate([again, [False]]) | np.concatenate([[False], again])
            yield pa.record_batch([pa.array(band[shared]), pa.array(paragraph[shared])], ["band", "paragraph"])

    return bands.repartition("band").sortWithinPartitions("band", "paragraph") \
        .mapInArrow(run, "band long, paragraph long")


def _short(hashes: np.ndarray) -> pa.Array:
    return pa.array((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32))


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Columns ``paragraph`` and ``shingles``: the shingle hashes of every wanted stretch."""
    shared = docs.sparkSession.sparkContext.broadcast(_sieve(wanted, "paragraph"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unseen = Unseen()
        for part in text_slices(batches, "text"):
            found = Stretches(part.column("text"))
            starts, ends, ids = found.spans
            own = np.flatnonzero(_passes(shared.value, ids))
            own = own[unseen(ids[own])]
            offsets, at = _lists(found.shingles, starts[own], ends[own] - SHINGLE_WORDS + 1)
            yield pa.record_batch([pa.array(ids[own]), pa.ListArray.from_arrays(offsets, _short(found.shingles[at]))],
                                  ["paragraph", "shingles"])

    return docs.select("text").mapInArrow(run, "paragraph long, shingles array<int>") \
        .join(wanted, "paragraph", "left_semi").dropDuplicates(["paragraph"])


def _similar_to(flat: np.ndarray, offsets: np.ndarray):
    """For ``linked_roots``: which other shingle sets have a Jaccard similarity of ``LEAST_SIMILARITY``.

    Sets this similar share most shingles, so they share one of the few rarest of each too.
    Only sets that do are compared: many lines may be alike in their common words alone.
    """
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    _, shingle, uses = np.unique(flat, return_inverse=True, return_counts=True)
    order = np.lexsort((shingle, uses[shingle], owner))
    shingle, owner = shingle[order], owner[order]
    new = np.ones(len(flat), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])
    shingle, owner = shingle[new], owner[new]
    sizes = np.bincount(owner, minlength=len(offsets) - 1)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    rarest = sizes - np.ceil(LEAST_SIMILARITY * sizes - 1e-9).astype(np.int64) + 1
    rare = np.flatnonzero(np.arange(len(shingle)) - starts[owner] < rarest[owner])
    rare = rare[np.argsort(shingle[rare], kind="stable")]
    holders, first = owner[rare], np.searchsorted(shingle[rare], np.arange(len(uses) + 1))
    is_own = np.zeros(len(uses), bool)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        own = shingle[starts[i]:starts[i + 1]]
        likely = np.zeros(len(sizes), bool)
        for x in own[:rarest[i]]:
            likely[holders[first[x]:first[x + 1]]] = True
        found = likely[others]
        compared = others[found]
        ends, at = _lists(shingle, starts[compared], starts[compared + 1])
        is_own[own] = True
        common = np.diff(np.concatenate([[0], np.cumsum(is_own[shingle[at]])])[ends.to_numpy()])
        is_own[own] = False
        found[found] = common >= LEAST_SIMILARITY * (sizes[i] + sizes[compared] - common) - 1e-9
        return found

    return near


def _pairs_alike(flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For shingle sets 0 and 1, 2 and 3, and so on, whether the two have a similarity of ``LEAST_SIMILARITY``."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((flat, owner))
    flat, owner = flat[order], owner[order]
    new = np.ones(len(flat), bool)
    new[1:] = (flat[1:] != flat[:-1]) | (owner[1:] != owner[:-1])
    flat, owner = flat[new], owner[new]
    distinct = np.bincount(owner, minlength=len(sizes))
    order = np.lexsort((flat, owner // 2))
    flat, pair = flat[order], owner[order] // 2
    shared = pair[1:][(flat[1:] == flat[:-1]) & (pair[1:] == pair[:-1])]
    common = np.bincount(shared, minlength=len(sizes) // 2)
    return common >= LEAST_SIMILARITY * (distinct[::2] + distinct[1::2] - common) - 1e-9


def similar_paragraphs(docs: DataFrame) -> DataFrame:
    """Columns ``a`` and ``b``: edges that tie together different stretches that are near copies."""
    ensure_checkpoint_dir(docs.sparkSession)
    colliding = _colliding(_bands(docs)).checkpoint()
    sets = _shingle_sets(docs, colliding.select("paragraph").distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "block"):
            ids, lists = group.column("paragraph").to_numpy(), group.column("shingles").combine_chunks()
            flat, offsets = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths())])
            roots = ids.copy()
            bounds = np.array(group_bounds(group.column("block").to_numpy()))
            sizes = np.diff(bounds)
            # Most blocks hold two; these are compared together.
            first = bounds[:-1][sizes == 2]
            both, lengths = np.column_stack([first, first + 1]).ravel(), np.diff(offsets)
            at = _lists(flat, offsets[both], offsets[both + 1])[1]
            alike = first[_pairs_alike(flat[at], lengths[both])]
            roots[alike + 1] = ids[alike]
            for start, end in zip(bounds[:-1][sizes > 2].tolist(), bounds[1:][sizes > 2].tolist()):
                own = offsets[start:end + 1]
                near = _similar_to(flat[own[0]:own[-1]], own - own[0])
                roots[start:end] = ids[start:end][linked_roots(end - start, near)]
            linked = roots != ids
            yield pa.record_batch([pa.array(ids[linked]), pa.array(roots[linked])], ["a", "b"])

    blocks = meeting_blocks(colliding, "band", "paragraph").join(sets, "paragraph")
    return blocks.select("block", "paragraph", "shingles").repartition("block") \
        .sortWithinPartitions("block").mapInArrow(run, "a long, b long")


def _placed(found: Paragraphs) -> dict[str, np.ndarray]:
    """Each paragraph's number in its text, words, and characters from ``start``."""
    words = found.words
    # Characters before a byte: all bytes that don't continue a character.
    chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    start = chars[words.starts[found.starts]]
    length = chars[words.ends[found.ends - 1]] - start
    first = np.searchsorted(found.row, found.row)
    return {"number": np.arange(len(first)) - first, "words": found.lengths,
            "start": start - chars[words.offsets[found.row]], "length": length}


def _places(docs: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Every paragraph of every document: its hash, number, words, and characters from ``start``.

    With ``wanted``, most that are not among its ``paragraph`` are left out.
    """
    shared = None if wanted is None else docs.sparkSession.sparkContext.broadcast(_sieve(wanted, "paragraph"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = Paragraphs(part.column("text"))
            columns = {"doc_id": part.column("doc_id").take(pa.array(found.row)), "paragraph": found.ids,
                       **_placed(found)}
            batch = pa.record_batch([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns.values()],
                                    list(columns))
            yield batch if shared is None else batch.filter(pa.array(_passes(shared.value, found.ids)))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, paragraph long, number long, words long, start long, length long")


def _near_lines(docs: DataFrame, roots: DataFrame) -> DataFrame:
    """The paragraphs inside lines that have a near copy in another document.

    ``first_doc_id`` is the document with the first copy, ``passage_id`` the group,
    and ``stretch`` the number of words in the line.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_sieve(roots, "paragraph"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            own = Paragraphs(part.column("text"))
            lines = own.whole_lines()
            line = np.flatnonzero(_passes(shared.value, lines.ids))
            first, end = np.searchsorted(own.starts, lines.starts[line]), np.searchsorted(own.ends, lines.ends[line], "right")
            yield pa.record_batch(
                [part.column("doc_id").take(pa.array(lines.row[line])), pa.array(lines.ids[line]),
                 pa.array(lines.lengths[line]), _inside(own, first, end)], ["doc_id", "paragraph", "stretch", "inside"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, paragraph long, stretch long, {INSIDE}").join(roots, "paragraph").checkpoint()
    groups = found.groupBy("root").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_id")) \
        .filter("first_doc_id < last_id").drop("last_id")
    return found.join(groups, "root").groupBy("doc_id", "inside", (F.col("first_doc_id") < F.col("doc_id")).alias("later")) \
        .agg(F.max("stretch").alias("stretch"), F.min(F.struct("first_doc_id", "root")).alias("group")) \
        .select("doc_id", F.inline("inside"), "later", "stretch", "group.first_doc_id", F.col("group.root").alias("passage_id"))


INSIDE = "inside array<struct<number:bigint,words:bigint,start:bigint,length:bigint>>"


def _inside(found: Paragraphs, first: np.ndarray, end: np.ndarray) -> pa.Array:
    """For each range of paragraphs, what ``_placed`` says of them."""
    offsets, at = _lists(found.ends, first, end)
    columns = {name: pa.array(x).take(pa.array(at)) for name, x in _placed(found).items()}
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(list(columns.values()), list(columns)))


def _gap_contents(docs: DataFrame, gaps: DataFrame) -> DataFrame:
    """The distinct shingles that touch each gap (``doc_id``, and the paragraphs ``low`` and ``high`` around it), and what is inside."""
    ranges = gaps.groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("gaps")).checkpoint()
    shared = docs.sparkSession.sparkContext.broadcast(_sieve(ranges.select(F.xxhash64("doc_id").alias("id")), "id"))

    def with_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_passes(shared.value, batch.column("id").to_numpy()))).drop_columns(["id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            own = Paragraphs(part.column("text"))
            shingles = _shingle_from_each_word(own.words, own.hashes)
            lists = part.column("gaps")
            row = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
            low, high = (lists.flatten().field(name).to_numpy() for name in ("low", "high"))
            first = np.searchsorted(own.row, row)
            # Rows that share a doc_id may have other texts, without these paragraphs.
            there = first + high < np.searchsorted(own.row, row, "right")
            row, low, high, first = row[there], low[there], high[there], first[there]
            offsets, at = _lists(shingles, np.maximum(own.ends[first + low] - SHINGLE_WORDS + 1, own.starts[first + low]),
                                 own.starts[first + high])
            yield pa.record_batch(
                [part.column("doc_id").take(pa.array(row)), pa.array(low), pa.array(high),
                 pa.ListArray.from_arrays(offsets, _short(shingles[at])), _inside(own, first + low + 1, first + high)],
                ["doc_id", "low", "high", "shingles", "inside"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    likely = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("id")).mapInArrow(with_gaps, f"doc_id {kind}, text string")
    return likely.join(ranges, "doc_id").mapInArrow(
        run, f"doc_id {kind}, low long, high long, shingles array<int>, {INSIDE}") \
        .withColumn("shingles", F.array_distinct("shingles")).dropDuplicates(["doc_id", "low", "high"])


def _gaps(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Changed paragraphs inside later copies of a passage.

    ``found`` has the repeated paragraphs, with ``first``, the place of the first copy of each.
    """
    later = found.filter(F.struct("doc_id", "number") > F.col("first")).dropDuplicates(["doc_id", "number"])
    order = Window.partitionBy("doc_id").orderBy("number")
    after = _with_run_words(later, "run_words", "doc_id").withColumns({
        f"next_{name}": F.lead(name).over(order) for name in ("number", "first", "run_words")})
    same = F.col("first.doc_id") == F.col("next_first.doc_id")
    width, first_width = F.col("next_number") - F.col("number"), F.col("next_first.number") - F.col("first.number")
    gaps = after.filter(same & width.between(2, GAP_PARAGRAPHS + 1) & first_width.between(1, GAP_PARAGRAPHS + 2)).select(
        "doc_id", F.col("number").alias("low"), F.col("next_number").alias("high"), F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.number").alias("first_low"), F.col("next_first.number").alias("first_high"), "passage_id",
        (F.col("run_words") + F.col("next_run_words")).alias("around")).checkpoint()
    sides = gaps.select("doc_id", "low", "high").union(gaps.select("first_doc_id", "first_low", "first_high")).distinct()
    contents = _gap_contents(docs, sides).checkpoint()
    firsts = contents.select(F.col("doc_id").alias("first_doc_id"), F.col("low").alias("first_low"),
                             F.col("high").alias("first_high"), F.col("shingles").alias("first_shingles"),
                             F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    pairs = gaps.join(contents, ["doc_id", "low", "high"]).withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")) \
        .join(firsts, ["first_doc_id", "first_low", "first_high", "salt"])
    common = F.size(F.array_intersect("shingles", "first_shingles"))
    flanks = F.col("around") - 2 * (SHINGLE_WORDS - 1)
    alike = (flanks + common) >= GAP_SIMILARITY * (flanks + F.size("shingles") + F.size("first_shingles") - common)
    return pairs.filter(alike).select("doc_id", F.inline("inside"), F.lit(True).alias("later"), F.lit(0).cast("long").alias("stretch"),
                                      "first_doc_id", "passage_id")


def _with_run_words(found: DataFrame, name: str, *keys: str) -> DataFrame:
    """Add the number of words in the unbroken run of paragraphs, among those with equal keys, around each."""
    order = Window.partitionBy(*keys).orderBy("number")
    return found.withColumn("run", F.col("number") - F.dense_rank().over(order)) \
        .withColumn(name, F.sum("words").over(Window.partitionBy(*keys, "run")))


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Paragraphs that occur, exactly or nearly, in more than one document.

    Returns a row for each such paragraph in a run of repeated ones of at
    least ``least_words`` words: ``doc_id``, ``start`` and ``length`` in
    characters, ``passage_id`` (equal for copies), ``first_doc_id``, the
    document that has its first copy, and ``removed``, true for later copies in
    a run of as many words: single common words or lines stay everywhere.
    Near copies are paragraphs or whole lines whose 5-word shingles have a
    Jaccard similarity of 0.8 or more, with every paragraph inside such a line,
    and paragraphs with changed words in the midst of a later copy.
    The copy that stays is the first by ``doc_id`` and place. Null and blank
    texts have no paragraphs, and texts without a ``doc_id`` are not compared.
    Rows that repeat a ``doc_id`` are taken as the same document, so they keep
    the same paragraphs. Other columns are ignored.
    """
    edges = connected_components(similar_paragraphs(docs), "a", "b")
    roots = edges.select(F.col("node").alias("paragraph"), "root") \
        .union(edges.select("root", "root").distinct())
    roots = roots.checkpoint()
    docs = docs.dropna(subset=["doc_id"])
    places = _places(docs)
    here = F.struct("doc_id", "number")
    repeated = places.groupBy("paragraph").agg(F.min(here).alias("first"), F.max("doc_id").alias("last_id")) \
        .join(roots, "paragraph", "left").filter("first.doc_id < last_id or root is not null") \
        .select("paragraph", F.coalesce("root", "paragraph").alias("passage_id"), "first", "last_id").checkpoint()
    firsts = repeated.groupBy("passage_id").agg(F.min("first").alias("first"), F.max("last_id").alias("last_id")) \
        .filter("first.doc_id < last_id").drop("last_id")
    found = _places(docs, repeated).join(repeated.select("paragraph", "passage_id").join(firsts, "passage_id"), "paragraph").checkpoint()
    keys = ["doc_id", "number", "words", "start", "length"]
    columns = [*keys, "later", "stretch", "first_doc_id", "passage_id", "near"]
    near = _near_lines(docs, roots).union(_gaps(docs, found)).withColumn("near", F.lit(True))
    found = found.withColumns({"later": ~here.eqNullSafe(F.col("first")), "stretch": F.lit(0).cast("long"),
                               "first_doc_id": F.col("first.doc_id"), "near": F.lit(False)})
    # A later copy in any way is one; of two ways, the paragraph's own copies come first.
    best = F.min(F.struct((~F.col("later")).alias("stays"), "near", "first_doc_id", "passage_id"))
    found = found.select(columns).union(near.select(columns)).groupBy(*keys) \
        .agg(best.alias("best"), F.max("stretch").alias("stretch"),
             F.max(F.when(F.col("later"), F.col("stretch"))).alias("later_stretch")) \
        .select("*", "best.*", (~F.col("best.stays")).alias("later"))
    # The line around a paragraph is a run too.
    found = _with_run_words(found, "run_words", "doc_id") \
        .filter(F.greatest("run_words", "stretch") >= least_words)
    return _with_run_words(found, "later_words", "doc_id", "later").select(
        "doc_id", "start", "length", "passage_id", "first_doc_id",
        (F.col("later") & (F.greatest("later_words", "later_stretch") >= least_words)).alias("removed"))


def remove_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents without passages that an earlier document, or place, already has.

    ``n_chars``, if there is such a column, is set anew where text was cut. A
    document of which nothing but white space is left is dropped; one that
    was blank or null before stays as it was.
    """
    cuts_name, id_name = unused_name(docs, "cuts"), unused_name(docs, "cut_id")
    removed = repeated_passages(docs, least_words).filter("removed") \
        .groupBy(F.col("doc_id").alias(id_name)).agg(F.collect_set(F.struct("start", "length")).alias(cuts_name))
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = []
            all_cuts = batch.column(cuts_name)
            for text, cuts in zip(batch.column("text").to_pylist(), all_cuts.to_pylist()):
                at, kept = 0, []
                for cut in sorted(cuts or [], key=lambda x: x["start"]):
                    kept.append(text[at:cut["start"]])
                    at = cut["start"] + cut["length"]
                texts.append("".join([*kept, text[at:]]) if cuts else text)
            left = [not cuts or bool(text.strip()) for text, cuts in zip(texts, all_cuts.to_pylist())]
            columns = {name: batch.column(name) for name in names}
            columns["text"] = pa.array(texts, columns["text"].type)
            if "n_chars" in columns:
                sizes = pa.array([None if x is None else len(x) for x in texts], columns["n_chars"].type)
                columns["n_chars"] = pc.if_else(all_cuts.is_valid(), sizes, columns["n_chars"])
            yield pa.RecordBatch.from_pydict(columns).filter(pa.array(left, pa.bool_()))

    return docs.join(removed, docs["doc_id"] == removed[id_name], "left").drop(id_name) \
        .mapInArrow(run, docs.schema)
