"""Writers: warehouse tables, KPI snapshots, SQL insert scripts, JDBC and flat files.

Every writer is a Spark write from the executors; no table passes through
the driver. Row counts are read back from the written files, whose Parquet
footers carry them.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import add_positions, asc

# Load order: parents before children.
PARENT_FIRST = ("regions", "customers", "products", "order_headers", "order_items")


def run_stamp() -> str:
    """A sortable, unique name part: UTC time and a random suffix."""
    return f"{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def fresh_folder(base: str, prefix: str = "run") -> str:
    """A new, unused folder name under ``base`` for one run's output.

    Writers only create: a rerun writes a new folder instead of deleting
    the last one, and a stopped run leaves earlier output untouched.
    """
    return f"{base.rstrip('/')}/{prefix}={run_stamp()}"


def write_parquet(df: DataFrame, path: str) -> int:
    """Write ``df`` to the new folder ``path`` and return the rows written."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def kept(df: DataFrame, path: str) -> DataFrame:
    """``df`` as stored in the new folder ``path``, for use in several queries.

    Unlike a checkpoint, which has whole uncompressed rows, each of them reads only the columns that it needs.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_tables(tables: Mapping[str, DataFrame], target: str,
                 order=PARENT_FIRST) -> dict[str, int]:
    """Write each table to ``target/<name>.parquet``, parents before children."""
    counts = {}
    for name in order:
        if name in tables:
            counts[name] = write_parquet(tables[name], f"{target.rstrip('/')}/{name}.parquet")
    return counts


def write_orders_by_month(orders: DataFrame, path: str, gather: bool = True) -> None:
    """Store order headers in a folder for each month, in order of date within its files.

    ``sources.tables.orders_between`` then reads only the months of a date
    range, and of their files only the parts that hold its dates. Without
    ``gather``, the orders are not shuffled, and a month has a file from each task that holds some of it.
    """
    dated = orders.withColumn("month", F.trunc("order_date", "MM"))
    (dated.repartition("month") if gather else dated) \
        .sortWithinPartitions("month", "order_date").write.mode("errorifexists").partitionBy("month").parquet(path)


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]],
                 names=("table_name", "row_count")) -> DataFrame:
    return spark.createDataFrame(counts, f"{names[0]} string, {names[1]} bigint")


# ------------------------------------------------------------- versioned sets

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, root = _fs(spark, path)
    return fs.exists(root)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files under a folder."""
    fs, root = _fs(spark, path)
    return fs.getContentSummary(root).getLength()


COMPLETE = "_COMPLETE"


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Make a run's folder, once everything in it is written, the current one of its kind."""
    fs, root = _fs(spark, folder)
    fs.create(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, COMPLETE), False).close()


def current_run(spark: SparkSession, base: str) -> str | None:
    """The newest complete ``run=`` folder under ``base``; a stopped run never counts."""
    fs, root = _fs(spark, base)
    path_cls = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    names = [s.getPath().getName() for s in fs.listStatus(root)
             if s.getPath().getName().startswith("run=") and fs.exists(path_cls(s.getPath(), COMPLETE))] \
        if fs.exists(root) else []
    return f"{base.rstrip('/')}/{max(names)}" if names else None


# --------------------------------------------------------------- SQL scripts

def sql_literal(column: str, kind: str):
    """SQL text of one value: NULL, bare numbers, quoted dates and escaped text."""
    c = F.col(column)
    if kind == "integer":
        text = c.cast("string")
    elif kind == "decimal":
        text = c.cast("decimal(12,4)").cast("string")
    elif kind == "date":
        text = F.concat(F.lit("'"), F.date_format(c, "yyyy-MM-dd"), F.lit("'"))
    else:
        escaped = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''"))
        text = F.concat(F.lit("'"), escaped, F.lit("'"))
    return F.coalesce(text, F.lit("NULL"))


# Tables of the insert script: (statement table name, source table, key, column kinds).
SCRIPT_TABLES = (
    ("customers", "customers", "customer_id",
     (("customer_id", "text"), ("customer_name", "text"), ("segment", "text"))),
    ("products", "products", "product_id",
     (("product_id", "text"), ("product_name", "text"), ("category", "text"),
      ("sub_category", "text"))),
    ("orders", "order_headers", "order_id",
     (("order_id", "text"), ("customer_id", "text"), ("order_date", "date"),
      ("ship_date", "date"), ("ship_mode", "text"), ("country", "text"), ("city", "text"),
      ("state", "text"), ("postal_code", "text"), ("region_id", "integer"))),
    ("order_items", "order_items", "order_item_id",
     (("order_item_id", "integer"), ("order_id", "text"), ("product_id", "text"),
      ("sales", "decimal"))),
)


def insert_statements(df: DataFrame, table: str, key: str, columns, batch_size: int = 500
                      ) -> DataFrame:
    """One multi-row INSERT per batch of ``batch_size`` rows in ascending key order.

    Positions come from a distributed range sort, so the sort is never a
    single task; each statement gathers at most ``batch_size`` rows.
    """
    names = [c for c, _ in columns]
    tuple_text = F.concat(F.lit("("), F.concat_ws(", ", *[sql_literal(c, k) for c, k in columns]),
                          F.lit(")"))
    keyed = df.select(*names).withColumn("_tuple", tuple_text)
    ranked = add_positions(keyed, [asc(key)], "_pos")
    batched = ranked.withColumn("batch_no", (F.floor((F.col("_pos") - 1) / batch_size) + 1)
                                .cast("int"))
    header = "INSERT INTO `{}` ({}) VALUES\n    ".format(
        table, ", ".join(f"`{c}`" for c in names))
    grouped = batched.groupBy("batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("rows_in_batch"),
        F.array_sort(F.collect_list(F.struct("_pos", "_tuple"))).alias("_rows"))
    return grouped.select(
        F.lit(table).alias("table_name"), "batch_no", "rows_in_batch",
        F.concat(F.lit(header), F.array_join(F.transform("_rows", lambda r: r["_tuple"]),
                                             ",\n    "), F.lit(";\n")).alias("statement"))


def insert_script(tables: Mapping[str, DataFrame], batch_size: int = 500) -> DataFrame:
    frames = [insert_statements(tables[source], name, key, cols, batch_size)
              for name, source, key, cols in SCRIPT_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_insert_script(statements: DataFrame, target: str) -> list[str]:
    """Write each table's statements as text, customers, products, orders, then order_items."""
    paths = []
    for name, _, _, _ in SCRIPT_TABLES:
        path = f"{target.rstrip('/')}/{name}.sql"
        statements.where(F.col("table_name") == name).orderBy("batch_no") \
            .select(F.regexp_replace("statement", "\n$", "").alias("value")) \
            .write.mode("errorifexists").text(path)
        paths.append(path)
    return paths


# --------------------------------------------------------------------- JDBC

def jdbc_append(tables: Mapping[str, DataFrame], url: str, batch_size: int = 500,
                properties: Mapping[str, str] | None = None) -> list[tuple[str, int]]:
    """Append the built tables to a database, parents before children, in batches.

    Each executor task inserts its partition in batches of ``batch_size``
    rows. Tables load one after another, so a failure part way leaves the
    earlier tables written and raises.
    """
    written = []
    for name, source, _, _ in SCRIPT_TABLES:
        df = tables[source]
        rows = df.count()
        (df.write.mode("append").format("jdbc")
         .option("url", url).option("dbtable", name).option("batchsize", batch_size)
         .options(**dict(properties or {})).save())
        written.append((name, rows))
    return written


# ---------------------------------------------------------------- flat files

def write_flat_export(df: DataFrame, target: str) -> None:
    """Write flat export rows as a headed CSV file set."""
    # Spark trims spaces around CSV fields by default; names may end in a space.
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(target))
