"""Split hot join keys so that no single task joins a key's whole share of rows.

A key held by a large share of the rows (a guest account, say) makes one
task of a join handle that share. ``join_splitting_hot_keys`` finds the keys
whose share of the left side reaches ``share``: there are at most
``1 / share`` of them, a bound that holds for any data. Their rows are dealt
over several tasks by a salt, and the right side's few matching rows are
copied to each of these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.01
SALTS = 32


def hot_keys(df: DataFrame, key: str, share: float) -> list:
    """Keys held by at least ``share`` of the rows (at most ``1 / share`` keys)."""
    # Counting a stored table reads no rows, only the files' footers.
    least = share * df.count()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return [r[0] for r in counts.where(F.col("n") >= least).select(key).collect()]


def is_broadcast(df: DataFrame, times: int = 1) -> bool:
    """Whether Spark estimates the table small enough, or at most ``times`` as large, to send whole to every task of a join."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size <= times * df._jdf.sparkSession().sessionState().conf().autoBroadcastJoinThreshold()


def sent_whole(df: DataFrame) -> DataFrame:
    """``df``, to be sent whole to every task of a join even if it is up to twice as large as what Spark sends on its own.

    For a table that describes rows of a much larger one: these are then not shuffled with all their columns.
    """
    return F.broadcast(df) if is_broadcast(df, 2) else df


def join_splitting_hot_keys(left: DataFrame, right: DataFrame, key: str, share: float = HOT_SHARE,
                            salts: int = SALTS) -> DataFrame:
    """Inner equi-join on ``key``, with the rows of hot keys spread over ``salts`` join keys.

    Same rows as ``left.join(right, key)``, which is what runs where Spark
    broadcasts ``right``: no rows are gathered by key then, so no key is hot.
    """
    if is_broadcast(right):
        return left.join(right, key)
    hot = hot_keys(left, key, share)
    if not hot:
        return left.join(right, key)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    dealt = F.pmod(F.xxhash64(*left.columns), F.lit(salts)).cast("int")
    salted = left.withColumn("_salt", F.when(is_hot, dealt).otherwise(0))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    return salted.join(right.withColumn("_salt", F.explode(copies)), [key, "_salt"]).drop("_salt")
