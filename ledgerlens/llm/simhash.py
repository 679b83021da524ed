"""Near-duplicate documents by SimHash fingerprints a few bits apart.

The search is exact. By the general pigeonhole principle, two fingerprints at
most ``distance`` bits apart are at most ``t[i]`` bits apart in some part
``i`` of the 64 bits whenever the thresholds plus one sum to ``distance`` + 1.
Correlated bits go into the same part, which leaves the other parts selective,
and the thresholds are the split that yields the fewest candidate pairs,
counted from how often each value of each part occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlens.llm.buckets import group_bounds, linked_roots, meeting_blocks, whole_groups
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.text import text_slices
from ledgerlens.session import ensure_checkpoint_dir

BITS = 64
PARTS = 4
PART_BITS = BITS // PARTS
HASH_SEED = 42
_LANES = np.uint64(0x0101010101010101)


def _bit_majority(hashes: np.ndarray) -> int:
    """The 64-bit value whose bits are set in over half of the hashes."""
    counts = np.zeros(BITS, np.int64)
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[:len(hashes)] = hashes
    for bit in range(8):
        # Eight counters, one a byte, each of at most 255 rows.
        lanes = ((padded >> np.uint64(bit)) & _LANES).reshape(-1, 255).sum(axis=1, dtype=np.uint64)
        counts[bit::8] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxh64_intdigest(b" ".join(words), HASH_SEED)
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    shingles = [joined[a:b] for a, b in zip(starts, ends[shingle_words - 1:].tolist())]
    return _bit_majority(np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)),
                                     np.uint64, len(shingles)))


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Columns ``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = [text_fingerprint(x.as_py(), shingle_words) for x in part.column("text")]
            yield pa.record_batch([part.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))],
                                  ["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, bits long")


def _set_together(distinct: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j both set, for all i and j."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            ones = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones = ones.astype(np.float32)
            total += ones.T @ ones
        yield pa.record_batch([pa.array(np.arange(BITS * BITS)), pa.array(total.ravel())], ["cell", "n"])

    # 4,096 rows, whatever the number of fingerprints.
    cells = distinct.select("bits").mapInArrow(run, "cell long, n double") \
        .groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    together = np.zeros(BITS * BITS)
    together[cells["cell"]] = cells["n"]
    return together.reshape(BITS, BITS)


def correlated_parts(together: np.ndarray, count: int) -> list[list[int]]:
    """Split the bits into equal parts, each gathering the bits that vary most alike."""
    share = np.diag(together) / max(count, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    alike = np.abs(together / max(count, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(alike, 0)
    left, parts = list(range(BITS)), []
    while left:
        part = [max(left, key=lambda b: alike[b, left].max())]
        left.remove(part[0])
        while len(part) < PART_BITS:
            part.append(max(left, key=lambda b: alike[b, part].sum()))
            left.remove(part[-1])
        parts.append(sorted(part))
    return parts


def within(counts: np.ndarray, radius: int) -> np.ndarray:
    """Per value of a part, how many fingerprints have a value at most ``radius`` bits away."""
    layers = [counts.astype(float)] + [np.zeros(len(counts)) for _ in range(radius)]
    values = np.arange(len(counts))
    for bit in range(PART_BITS):
        for d in range(radius, 0, -1):
            layers[d] = layers[d] + layers[d - 1][values ^ (1 << bit)]
    return sum(layers)


def probe_radius(threshold: int) -> int:
    """Two values ``threshold`` bits apart meet when each is sent to all values this near."""
    return -(-threshold // 2)


def allocate_thresholds(histograms: list[np.ndarray], distance: int) -> list[int]:
    """Thresholds, -1 for an unused part, with the fewest rows to send and pairs to verify."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for counts in histograms:
        costs = [0.0]
        for threshold in range(distance + 1):
            met = within(counts, probe_radius(threshold))
            # A row sent costs about as much as a hundred pairs compared.
            costs.append(float((met * met).sum() / 2 + 100 * met.sum()))
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for more in range(distance + 2 - used):
                option = (cost + costs[more], [*chosen, more - 1])
                if used + more not in step or option < step[used + more]:
                    step[used + more] = option
        best = step
    return best[distance + 1][1]


def _part_value(bits: list[int]) -> F.Column:
    taken = [F.shiftleft(F.shiftrightunsigned("bits", bit).bitwiseAND(1), k) for k, bit in enumerate(bits)]
    value = taken[0]
    for more in taken[1:]:
        value = value.bitwiseOR(more)
    return value.cast("long")


def fingerprint_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Columns ``a`` and ``b``: fingerprints that tie together all those within ``distance``.

    ``distinct`` has one row per fingerprint, in column ``bits``.
    """
    parts = correlated_parts(_set_together(distinct), distinct.count())
    values = distinct.select("bits", F.posexplode(F.array(*[_part_value(p) for p in parts])).alias("part", "value"))
    # At most 2^16 values for each of the four parts.
    seen = values.groupBy("part", "value").count().toPandas()
    histograms = []
    for i in range(PARTS):
        counts = np.zeros(1 << PART_BITS, np.int64)
        own = seen[seen["part"] == i]
        counts[own["value"]] = own["count"]
        histograms.append(counts)
    thresholds = allocate_thresholds(histograms, distance)
    masks = []
    for threshold in thresholds:
        radius = probe_radius(threshold) if threshold >= 0 else -1
        masks.append([sum(1 << b for b in flip) for r in range(radius + 1)
                      for flip in combinations(range(PART_BITS), r)])
    lists = F.array(*[F.array(*[F.lit(m).cast("long") for m in own]).cast("array<long>") for own in masks])
    sent = values.select("bits", "part", "value", F.explode(lists[F.col("part")]).alias("mask")) \
        .select("bits", (F.col("part") * (1 << PART_BITS) + F.col("value").bitwiseXOR(F.col("mask"))).alias("probe"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "block"):
            bits = group.column("bits").to_numpy()
            roots = bits.copy()
            bounds = group_bounds(group.column("block").to_numpy())
            for start, end in zip(bounds, bounds[1:]):
                own = bits[start:end]
                roots[start:end] = own[linked_roots(
                    end - start, lambda i, others: np.bitwise_count((own[others] ^ own[i]).view(np.uint64)) <= distance)]
            linked = roots != bits
            yield pa.record_batch([pa.array(bits[linked]), pa.array(roots[linked])], ["a", "b"])

    blocks = meeting_blocks(sent, "probe", "bits")
    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked at ``distance`` bits or fewer.

    Returns ``doc_id``, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links, itself
    included. A null or blank text has fingerprint zero and links like any
    other. Rows with a null ``doc_id`` keep their fingerprint; their component
    is the smallest known id of the group, or null. Repeated rows stay
    repeated, other columns are ignored, and an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(distinct, distance), "a", "b")
    grouped = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left") \
        .select("bits", "first_id", F.coalesce("root", "bits").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(smallest, "root").select("bits", "component_id")
    return marked.join(labels, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_each(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Drop every document that is not the first, by ``doc_id``, of its near-duplicate group.

    Rows without a ``doc_id`` can't be told apart and stay.
    """
    groups = near_duplicates(docs, shingle_words, distance)
    dropped = groups.filter("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
