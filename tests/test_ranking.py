"""The bucketed ranking operator equals Spark's native window functions."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import add_rank, asc, desc


@pytest.fixture(scope="module")
def sample_frame(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        value = None if i % 97 == 0 else Decimal(rnd.choice([5, 10, 10, 10, 25, rnd.randint(0, 500)]))
        group = None if i % 211 == 0 else rnd.choice(["a", "b", "b", "c"])
        name = None if i % 53 == 0 else f"n{rnd.randint(0, 40)}"
        rows.append((f"id{i:05d}", name, group, value))
    # Identical rows, which may take any order among themselves.
    rows += rows[:25]
    return spark.createDataFrame(rows, "id string, name string, grp string, value decimal(12,4)") \
        .repartition(7)


def _native(df, kind, order, parts=(), tiles=None):
    w = Window.partitionBy(*parts).orderBy(*[k.sort_column() for k in order])
    fn = {"rank": F.rank(), "dense_rank": F.dense_rank(), "row_number": F.row_number()}.get(kind)
    if kind == "ntile":
        fn = F.ntile(tiles)
    return df.withColumn("want", fn.over(w))


CASES = [
    ("rank", [desc("value")], ()),
    ("dense_rank", [desc("value")], ("grp",)),
    ("rank", [asc("value", False)], ("grp",)),
    ("row_number", [desc("value"), asc("id"), asc("name")], ("grp",)),
    ("row_number", [asc("name", True), desc("id")], ()),
    ("ntile", [asc("value", True), asc("id")], ()),
    ("ntile", [desc("value"), asc("id"), asc("name")], ("grp",)),
]


@pytest.mark.parametrize("kind,order,parts", CASES)
@pytest.mark.parametrize("sample_rows", [40, 100000])
def test_matches_native_window(spark, sample_frame, kind, order, parts, sample_rows):
    tiles = 5 if kind == "ntile" else None
    got = add_rank(sample_frame, order, "got", kind=kind, partition_by=parts, tiles=tiles,
                   buckets=9, sample_rows=sample_rows)
    want = _native(sample_frame, kind, order, parts, tiles)
    key = ["id", "name", "grp", "value"]
    a = sorted((tuple(r[:4]), r[4]) for r in got.select(*key, "got").collect())
    b = sorted((tuple(r[:4]), r[4]) for r in want.select(*key, "want").collect())
    assert len(a) == len(b) == 3025
    assert a == b


def test_ntile_sizes_differ_by_at_most_one(spark, sample_frame):
    got = add_rank(sample_frame, [asc("id"), asc("name")], "tile", kind="ntile", tiles=7,
                   buckets=5, sample_rows=30)
    sizes = [r["count"] for r in got.groupBy("tile").count().orderBy("tile").collect()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)


def test_empty_input(spark):
    empty = spark.createDataFrame([], "id string, value int")
    assert add_rank(empty, [desc("value")], "r", kind="rank", sample_rows=10).count() == 0


def test_positions_follow_the_sort(spark, sample_frame):
    from ledgerlens.operators.ranking import add_positions
    got = add_positions(sample_frame, [desc("value"), asc("id"), asc("name")], "pos",
                        rows_per_partition=100)
    rows = got.select("pos", "value", "id", "name").collect()
    assert sorted(r["pos"] for r in rows) == list(range(1, len(rows) + 1))
    want = _native(sample_frame, "row_number", [desc("value"), asc("id"), asc("name")])
    a = sorted((r["id"], r["name"], r["value"], r["pos"]) for r in rows)
    b = sorted((r["id"], r["name"], r["value"], r["want"]) for r in want.collect())
    assert a == b


def test_one_value_held_by_a_third_of_rows(spark):
    """Ranks stay exact when a single value spans many buckets."""
    rows = [(f"c{i:05d}", "s" if i % 2 else None,
             Decimal(0) if i % 3 == 0 else (None if i % 11 == 0 else Decimal(i % 40)))
            for i in range(3000)]
    frame = spark.createDataFrame(rows, "id string, seg string, value decimal(12,4)")
    for kind, parts in (("rank", ()), ("dense_rank", ()), ("rank", ("seg",)),
                        ("dense_rank", ("seg",))):
        order = [desc("value")]
        got = add_rank(frame, order, "got", kind=kind, partition_by=parts, buckets=16,
                       sample_rows=50)
        want = _native(frame, kind, order, parts)
        a = sorted((r["id"], r["got"]) for r in got.collect())
        b = sorted((r["id"], r["want"]) for r in want.collect())
        assert a == b, (kind, parts)
