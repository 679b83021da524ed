"""Connected components of a graph given as edges, by alternating stars.

Each round points every node at its smallest neighbour, first through the
larger neighbours and then through the smaller ones, until the edges form
stars around the smallest node of each component. Rounds are checkpointed, so
a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

# A node with very many neighbours is spread over this many join keys.
SALTS = 8


def _with_smallest(edges: DataFrame, node: str, other: str) -> DataFrame:
    """Add ``least``, the smallest ``other`` of the edge's ``node``."""
    salt = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")
    least = edges.groupBy(node).agg(F.min(other).alias("least")).select("*", salt)
    return edges.withColumn("_salt", F.pmod(F.xxhash64(other), F.lit(SALTS)).cast("int")) \
        .join(least, [node, "_salt"])


def _edges(rows: DataFrame, a: Column, b: Column) -> DataFrame:
    return rows.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")) \
        .filter("node != root").distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Columns ``node`` and ``root``: each linked node and the smallest node it reaches.

    Nodes that are the smallest of their component, or in no edge between two
    different nodes, have no row. Edges with a null end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    found = _edges(edges.dropna(subset=[a, b]), F.col(a), F.col(b)).checkpoint()
    before = None
    while True:
        state = found.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return found
        before = state
        both = found.select("node", "root").union(found.select("root", "node"))
        large = _with_smallest(both, "node", "root").filter("root > node")
        large = _edges(large, F.col("root"), F.least("least", "node"))
        small = _with_smallest(large, "node", "root")
        small = small.select(F.explode(F.array(
            F.struct(F.col("root").alias("x"), F.col("least").alias("y")),
            F.struct(F.col("node").alias("x"), F.col("least").alias("y")))).alias("e"))
        found = _edges(small, F.col("e.x"), F.col("e.y")).checkpoint()
