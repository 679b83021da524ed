"""Exact ranking over a whole table without a single-task window.

``rank() OVER (ORDER BY x)`` with no ``PARTITION BY`` (or one over only a
handful of segments) makes Spark move every row into one task. This module
computes the same numbers in parallel:

1. A random sample of the sort keys, a few for each bucket, is collected and sorted; evenly
   spaced sample rows become cut points, held as literals so a row's bucket
   is a pure function of its key and stays the same if a task is re-run.
2. Each row's bucket is found by a binary search over the cut points, built
   from ordinary comparison expressions (whole-stage code generation keeps
   it in the JVM).
3. Rows are numbered inside their bucket with a native window partitioned by
   the bucket; a small per-bucket count table, joined back (broadcast when
   its size is bounded), supplies each bucket's offset.

``row_number`` and ``ntile`` cut on the sort key, which must be unique up
to identical rows. ``rank`` and ``dense_rank`` cut on the sort key plus a
hash of the whole row, so even one value shared by a third of all rows is
spread over many buckets; a tie group that spans buckets is then corrected
from the per-bucket table (first and last value, size of the last group),
so ranks stay exact. The number of buckets follows the number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

KINDS = ("row_number", "rank", "dense_rank", "ntile")
ROWS_PER_BUCKET = 50_000
SAMPLES_PER_BUCKET = 64
# Cut points are literals in the plan; this keeps the plan small. Larger
# inputs have larger buckets.
MAX_BUCKETS = 1024


@dataclass(frozen=True)
class SortKey:
    """One sort key; nulls default to Spark's placement (first ascending, last descending)."""

    name: str
    descending: bool = False
    nulls_first: bool | None = None

    @property
    def nulls_go_first(self) -> bool:
        return (not self.descending) if self.nulls_first is None else self.nulls_first

    def sort_column(self) -> Column:
        c = F.col(self.name)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_go_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_go_first else c.asc_nulls_last()


def asc(name: str, nulls_first: bool | None = None) -> SortKey:
    return SortKey(name, False, nulls_first)


def desc(name: str, nulls_first: bool | None = None) -> SortKey:
    return SortKey(name, True, nulls_first)


def _sql_literal(value, dtype) -> str:
    """A typed SQL literal; text goes through its UTF-8 bytes so nothing needs escaping."""
    if isinstance(value, str):
        return f"CAST(X'{value.encode('utf-8').hex()}' AS STRING)"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    return f"CAST('{value}' AS {dtype.simpleString()})"


def _key_after(key: SortKey, cut, dtype) -> tuple[str, str]:
    """SQL for (row sorts strictly after the cut value, row equals the cut value) on one key."""
    x = f"`{key.name}`"
    if cut is None:
        after = f"({x} IS NOT NULL)" if key.nulls_go_first else "FALSE"
        return after, f"({x} IS NULL)"
    value = _sql_literal(cut, dtype)
    beyond = f"({x} < {value})" if key.descending else f"({x} > {value})"
    after = (f"({x} IS NOT NULL AND {beyond})" if key.nulls_go_first
             else f"({x} IS NULL OR {beyond})")
    return after, f"({x} = {value})"


def _row_after(keys: Sequence[SortKey], cut: Sequence, dtypes) -> str:
    """SQL: the row's full key sorts strictly after ``cut`` (lexicographic)."""
    result = None
    for key, value in reversed(list(zip(keys, cut))):
        after, equal = _key_after(key, value, dtypes[key.name])
        result = after if result is None else f"({after} OR ({equal} AND {result}))"
    return result


def _bucket_expr(keys: Sequence[SortKey], cuts: Sequence[Sequence], dtypes) -> Column:
    """Number of cut points that sort strictly before the row, by binary search."""

    def search(lo: int, hi: int) -> str:
        # Answer lies in [lo, hi]: cuts[lo-1] is before the row, cuts[hi] is not.
        if lo == hi:
            return str(lo)
        mid = (lo + hi + 1) // 2
        return (f"CASE WHEN {_row_after(keys, cuts[mid - 1], dtypes)} "
                f"THEN {search(mid, hi)} ELSE {search(lo, mid - 1)} END")

    return F.expr(search(0, len(cuts)))


def _conf_int(df: DataFrame, key: str, default: int) -> int:
    value = df.sparkSession.conf.get(key, None)
    return int(value) if value else default


def _ntile_from_position(pos: Column, n: Column, tiles: int) -> Column:
    """Tile of 1-based position ``pos`` among ``n`` rows, as SQL ``NTILE`` assigns it."""
    q = F.floor(n / tiles)
    r = n - q * tiles
    big = r * (q + 1)
    return F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1) \
        .otherwise(r + F.floor(F.try_divide(pos - 1 - big, q)) + 1).cast("int")


class _Descending:
    """Sort wrapper that reverses the order of a value."""

    __slots__ = ("value",)

    def __init__(self, value):
        self.value = value

    def __lt__(self, other):
        return other.value < self.value

    def __eq__(self, other):
        return self.value == other.value


def _python_sort_key(keys: Sequence[SortKey]):
    """Sort key for collected rows matching Spark's order (binary text order)."""

    def key(row):
        parts = []
        for k in keys:
            value = row[k.name]
            if value is None:
                parts.append((0 if k.nulls_go_first else 2, 0))
            else:
                parts.append((1, _Descending(value) if k.descending else value))
        return parts

    return key


@dataclass(frozen=True)
class RankSpec:
    """One ranking column: window function ``kind`` over ``partition_by`` ordered by ``order``."""

    out: str
    order: tuple
    kind: str = "row_number"
    partition_by: tuple = ()
    tiles: int | None = None

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown ranking kind {self.kind!r}")
        if self.kind == "ntile" and not self.tiles:
            raise ValueError("ntile needs a tile count")

    def native(self) -> Column:
        w = Window.partitionBy(*self.partition_by).orderBy(*[k.sort_column() for k in self.order])
        if self.kind == "ntile":
            return F.ntile(self.tiles).over(w)
        fn = {"row_number": F.row_number(), "rank": F.rank(), "dense_rank": F.dense_rank()}
        return fn[self.kind].over(w)


def _cut_points(sample: list, keys: Sequence[SortKey], buckets: int) -> list[tuple]:
    ordered = sorted(sample, key=_python_sort_key(keys))
    if not ordered:
        return []
    step = len(ordered) / buckets
    cuts = []
    for i in range(1, buckets):
        row = ordered[min(len(ordered) - 1, int(i * step))]
        cut = tuple(row[k.name] for k in keys)
        if not cuts or cut != cuts[-1]:
            cuts.append(cut)
    return cuts


def _bucket_offsets(base: DataFrame, spec: RankSpec, bucket: Column) -> DataFrame:
    """Per (bucket, partition): the rows (or distinct keys) before it and the partition total."""
    parts = list(spec.partition_by)
    size = (F.count_distinct(F.struct(*[k.name for k in spec.order])) if spec.kind == "dense_rank"
            else F.count(F.lit(1)))
    stats = base.groupBy(bucket.alias("_bucket"), *parts).agg(
        F.count(F.lit(1)).alias("_rows"), size.alias("_size"))
    before = Window.partitionBy(*parts).orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return stats.select(
        "_bucket", *[F.col(p).alias(f"_part_{i}") for i, p in enumerate(parts)],
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy(*parts)).alias("_total"))


TIE = "_tie"


def _tie_aware_offsets(numbered: DataFrame, spec: RankSpec) -> DataFrame:
    """Per (bucket, partition): where its ranks start, allowing tie groups across buckets."""
    parts = list(spec.partition_by)
    value = F.struct(*[k.name for k in spec.order])
    stats = numbered.groupBy("_bucket", *parts).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max("_local").alias("_top"),
        F.count_if(F.col("_local") == F.col("_bucket_top")).alias("_last_n"),
        F.min_by(value, F.col("_local")).alias("_first_v"),
        F.max_by(value, F.col("_local")).alias("_last_v"))
    order = Window.partitionBy(*parts).orderBy("_bucket")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The bucket's first value continues the previous bucket's last group.
    linked = F.coalesce(F.lag("_last_v").over(order).eqNullSafe(F.col("_first_v")), F.lit(False))
    prev_whole = F.coalesce(F.lag("_first_v").over(order).eqNullSafe(F.lag("_last_v").over(order)),
                            F.lit(False))
    flagged = stats.select(
        "*", linked.alias("_linked"), prev_whole.alias("_prev_whole"),
        F.lag("_rows").over(order).alias("_prev_rows"),
        F.lag("_last_n").over(order).alias("_prev_last_n"))
    # Rows of the shared value in earlier buckets: the previous bucket's last
    # group, and the whole of any run of earlier buckets holding only it.
    term = F.when(F.col("_linked"), F.when(F.col("_prev_whole"), F.col("_prev_rows"))
                  .otherwise(F.col("_prev_last_n"))).otherwise(F.lit(0))
    cont = F.col("_linked") & F.col("_prev_whole")
    grouped = flagged.select("*", term.alias("_term"),
                             F.sum(F.when(cont, 0).otherwise(1)).over(upto).alias("_run"))
    run = Window.partitionBy(*parts, "_run").orderBy("_bucket") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    overlap = F.col("_linked").cast("int")
    return grouped.select(
        "_bucket", *[F.col(p).alias(f"_part_{i}") for i, p in enumerate(parts)],
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_term").over(run).alias("_carry"),
        F.coalesce(F.sum(F.col("_top") - overlap).over(before), F.lit(0)).alias("_distinct_before"),
        F.col("_linked"),
        F.sum("_rows").over(Window.partitionBy(*parts)).alias("_total"))


def add_ranks(df: DataFrame, specs: Sequence[RankSpec], buckets: int | None = None,
              sample_rows: int | None = None, seed: int = 17) -> DataFrame:
    """Add one column per spec, each equal to its native window function.

    The input is checkpointed once; one sampling job serves every spec, and
    the per-bucket count tables are aggregated from the checkpoint, so the
    plan grows linearly with the number of specs. ``partition_by`` is meant for few partitions
    (segments, categories); many small partitions are better served by a
    native partitioned window.
    """
    specs = list(specs)
    needed = []
    for spec in specs:
        for name in list(spec.partition_by) + [k.name for k in spec.order]:
            if name not in needed:
                needed.append(name)
    # The input is read by the sample, by each spec's bucket counts and by the
    # numbering: a checkpoint in the shared checkpoint folder computes it once
    # and cuts the lineage.
    ensure_checkpoint_dir(df.sparkSession)
    tied = any(spec.kind in ("rank", "dense_rank") for spec in specs)
    base = (df.withColumn(TIE, F.xxhash64(*[F.col(c) for c in df.columns])) if tied else df) \
        .checkpoint(eager=True)
    if tied:
        needed.append(TIE)
    rows = base.count()
    if buckets is None:
        buckets = _conf_int(df, "ledgerlens.ranking.buckets", 1 + rows // ROWS_PER_BUCKET)
    buckets = min(max(1, buckets), MAX_BUCKETS)
    if sample_rows is None:
        sample_rows = SAMPLES_PER_BUCKET * buckets
    # Every row is drawn by itself, so the sample does not grow with the
    # number of partitions.
    sample = [] if buckets == 1 else \
        base.sample(min(1.0, sample_rows / max(rows, 1)), seed).select(*needed).collect()

    dtypes = {f.name: f.dataType for f in base.schema.fields}
    out = base
    for spec in specs:
        tie_aware = spec.kind in ("rank", "dense_rank")
        keys = [asc(p, True) for p in spec.partition_by] + list(spec.order) + \
            ([asc(TIE)] if tie_aware else [])
        bucket = _bucket_expr(keys, _cut_points(sample, keys, buckets), dtypes)
        if tie_aware:
            out = _add_tie_aware_rank(out, spec, bucket)
            continue
        # One row per bucket: at most MAX_BUCKETS rows, so it is broadcast.
        # With partitions it also grows with the partition values, which the
        # data does not bound; adaptive execution then broadcasts it only
        # when its measured size allows.
        offsets = _bucket_offsets(base, spec, bucket)
        if not spec.partition_by:
            offsets = F.broadcast(offsets)
        parts = list(spec.partition_by)
        local_fn = {"rank": F.rank(), "dense_rank": F.dense_rank()}.get(spec.kind, F.row_number())
        local = Window.partitionBy("_bucket", *parts).orderBy(*[k.sort_column() for k in spec.order])
        numbered = out.withColumn("_bucket", bucket).withColumn("_local", local_fn.over(local))
        cond = [numbered["_bucket"] == offsets["_bucket"]] + \
            [numbered[p].eqNullSafe(offsets[f"_part_{i}"]) for i, p in enumerate(parts)]
        joined = numbered.join(offsets, cond, "inner")
        position = F.col("_offset") + F.col("_local")
        value = (_ntile_from_position(position, F.col("_total"), spec.tiles)
                 if spec.kind == "ntile" else position.cast("int"))
        out = joined.withColumn(spec.out, value).drop(
            "_local", "_offset", "_total", *[f"_part_{i}" for i in range(len(parts))]) \
            .drop(numbered["_bucket"]).drop(offsets["_bucket"])
    return out.drop(TIE)


def _add_tie_aware_rank(out: DataFrame, spec: RankSpec, bucket: Column) -> DataFrame:
    parts = list(spec.partition_by)
    fn = F.rank() if spec.kind == "rank" else F.dense_rank()
    local = Window.partitionBy("_bucket", *parts).orderBy(*[k.sort_column() for k in spec.order])
    numbered = (out.withColumn("_bucket", bucket)
                .withColumn("_local", fn.over(local))
                .withColumn("_bucket_top", F.max("_local").over(Window.partitionBy("_bucket", *parts))))
    offsets = _tie_aware_offsets(numbered, spec)
    if not parts:
        # One row per bucket: at most MAX_BUCKETS rows.
        offsets = F.broadcast(offsets)
    cond = [numbered["_bucket"] == offsets["_bucket"]] + \
        [numbered[p].eqNullSafe(offsets[f"_part_{i}"]) for i, p in enumerate(parts)]
    joined = numbered.join(offsets, cond, "inner")
    if spec.kind == "rank":
        value = (F.col("_rows_before") + F.col("_local")
                 - F.when(F.col("_local") == 1, F.col("_carry")).otherwise(F.lit(0)))
    else:
        value = F.col("_distinct_before") - F.col("_linked").cast("int") + F.col("_local")
    return joined.withColumn(spec.out, value.cast("int")).drop(
        "_local", "_bucket_top", "_rows_before", "_carry", "_distinct_before", "_linked", "_total",
        *[f"_part_{i}" for i in range(len(parts))]) \
        .drop(numbered["_bucket"]).drop(offsets["_bucket"])


def add_rank(df: DataFrame, order: Sequence[SortKey], out: str, kind: str = "row_number",
             partition_by: Sequence[str] = (), tiles: int | None = None,
             buckets: int | None = None, sample_rows: int | None = None,
             seed: int = 17) -> DataFrame:
    """Add ``out``: the window function ``kind`` over ``partition_by`` ordered by ``order``."""
    spec = RankSpec(out, tuple(order), kind, tuple(partition_by), tiles)
    return add_ranks(df, [spec], buckets=buckets, sample_rows=sample_rows, seed=seed)


def add_positions(df: DataFrame, order: Sequence[SortKey], out: str,
                  rows_per_partition: int = 2_000_000) -> DataFrame:
    """Add ``out``: 1-based position of each row in the global sort order.

    For whole fact tables. Spark's range partitioning sorts the rows across
    as many partitions as the data needs; the sorted rows, with their
    partition index and a row id that counts up inside each partition, are
    checkpointed so both stay fixed. A table of per-partition counts (one
    row per partition) then gives each partition its offset. Rows equal on
    the whole sort key may take any order among themselves.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    rows = df.count()
    partitions = max(_conf_int(df, "spark.sql.shuffle.partitions", 200),
                     -(-rows // rows_per_partition), 1)
    sort_cols = [k.sort_column() for k in order]
    placed = (df.repartitionByRange(partitions, *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row_id", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"),
                                         F.min("_row_id").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, broadcast back to every task.
    offsets = counts.select("_part", "_first",
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(out, F.col("_offset") + F.col("_row_id") - F.col("_first") + 1)
            .drop("_part", "_row_id", "_first", "_offset"))
