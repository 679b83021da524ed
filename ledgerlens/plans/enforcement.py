"""Make stored tables satisfy the schema: keep what its rules allow, set the rest aside with the reason."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schema
from ledgerlens.plans.quality import row_rules
from ledgerlens.sources import sinks
from ledgerlens.sources.tables import Warehouse, load_warehouse, table_path


def split_by_rules(table: DataFrame, rules: list, references: list[tuple[str, DataFrame, str]]
                   ) -> tuple[DataFrame, DataFrame]:
    """The rows to keep, one for each key, and the rejected ones with ``outcome`` and ``rows``.

    A row is ``invalid`` if it breaks one of ``rules``. Of the others with the same
    key, the first column, the first in order of all columns stands, and the rest
    are ``duplicate``. A row that stands is an ``orphan`` if one of ``references``
    (column, kept parent table, its key) has no such parent.
    """
    columns = table.columns
    key, row = columns[0], F.struct(*columns)
    # Equal rows are counted first, so a row repeated very often is one from here on.
    rows = table.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
    breaks = reduce(lambda a, b: a | b, [F.coalesce(condition, F.lit(False)) for _, _, condition in rules], F.lit(False))
    valid = rows.where(~breaks)
    standing = valid.groupBy(key).agg(F.min(row).alias("standing")).select("standing.*")
    own = valid.join(standing.select(F.col(key).alias("_key"), F.struct(*columns).alias("_standing")), F.col(key) == F.col("_key"))
    duplicates = own.withColumn("rows", F.col("rows") - row.eqNullSafe(F.col("_standing")).cast("int")).where("rows > 0")
    kept = standing
    for column, parent, parent_key in references:
        kept = kept.join(parent.select(F.col(parent_key).alias(column)).distinct(), column, "left_semi")
    kept = kept.select(columns)
    orphans = standing.join(kept.select(key), key, "left_anti").withColumn("rows", F.lit(1).cast("bigint"))
    rejected = [part.select(*columns, F.lit(outcome).alias("outcome"), "rows")
                for part, outcome in ((rows.where(breaks), "invalid"), (duplicates, "duplicate"), (orphans, "orphan"))]
    return kept, reduce(DataFrame.union, rejected)


def enforce_warehouse_rules(spark: SparkSession, wh: Warehouse, target: str) -> DataFrame:
    """Write the rows that the schema allows, and the rejected ones, into the new folder ``target``.

    Parents are settled before their children, so a rejected customer takes
    along its orders, and these their lines. Returns the rejected rows counted by
    table, key and outcome. The kept tables, under ``target/tables``, pass every rule.
    """
    rules, counts = row_rules(wh), []
    for name in sinks.PARENT_FIRST:
        kept_so_far = {parent: spark.read.parquet(table_path(f"{target}/tables", parent))
                       for child, _, parent, _ in schema.FOREIGN_KEYS if child == name}
        references = [(column, kept_so_far[parent], key) for child, column, parent, key in schema.FOREIGN_KEYS if child == name]
        kept, rejected = split_by_rules(wh.table(name), rules[name], references)
        sinks.write_parquet(kept, table_path(f"{target}/tables", name))
        sinks.write_parquet(rejected, f"{target}/rejected/{name}")
        counts.append(spark.read.schema(rejected.schema).parquet(f"{target}/rejected/{name}")
                      .groupBy(F.col(rejected.columns[0]).cast("string").alias("row_key"), "outcome")
                      .agg(F.sum("rows").alias("rows")).select(F.lit(name).alias("table_name"), "row_key", "outcome", "rows"))
    sinks.mark_complete(spark, target)
    return reduce(DataFrame.union, counts)


def enforced_warehouse(spark: SparkSession, target: str) -> Warehouse:
    """The kept tables of a run."""
    return load_warehouse(spark, f"{target}/tables")
