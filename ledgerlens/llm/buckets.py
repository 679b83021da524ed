"""Find links inside buckets of rows, however large a bucket is.

A bucket is never gathered whole: one with more members than ``limit`` is cut
into blocks, and each pair of blocks is compared in a task of its own, so
every pair of members still meets. Only the edges that tie a block's linked
members together come out, never all their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096


def meeting_blocks(rows: DataFrame, key: str, item: str, limit: int = BLOCK_ROWS) -> DataFrame:
    """Rows of buckets with two or more members, with the ``block`` pairs each must join."""
    sizes = rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / limit).alias("_blocks"),
                                  F.count(F.lit(1)).alias("_members")).filter("_members > 1")
    own = F.pmod(F.xxhash64(F.lit(7), item), F.col("_blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    return (rows.join(sizes, key)
            .select("*", own.alias("_own"), other.alias("_other"))
            .filter("_own != _other or _blocks = 1")
            .withColumn("block", F.xxhash64(key, F.least("_own", "_other"),
                                            F.greatest("_own", "_other")))
            .drop("_blocks", "_members", "_own", "_other", key))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no run of equal keys is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            starts = np.concatenate([[0], starts])
        if len(starts):
            yield pa.Table.from_batches([*held, batch.slice(0, starts[-1])]).combine_chunks()
            held = []
            batch = batch.slice(starts[-1])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def group_bounds(keys: np.ndarray) -> list[int]:
    """Start of each run of equal keys, and the end of the last."""
    return [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]


def linked_roots(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Per member of a block, the first member it is linked to, directly or through others.

    ``near(i, others)`` says which of ``others`` link to member ``i``. Each
    member is compared only with those not yet reached, so a dense group costs
    little more than its size.
    """
    root, rest = np.arange(count), np.arange(count)
    while len(rest) > 1:
        seed, rest = rest[0], rest[1:]
        waiting = [seed]
        while waiting and len(rest):
            hit = near(waiting.pop(), rest)
            if hit.any():
                root[rest[hit]] = seed
                waiting.extend(rest[hit].tolist())
                rest = rest[~hit]
    return root
