"""Keep a line table and its monthly figures current while export files arrive.

Spark keeps the state. A streaming aggregation holds the latest copy of every
line id, whatever order the files come in, together with the months in which
any copy of the line ever stood; the checkpoint records which files were read. Every
micro-batch yields the lines that changed, and these are appended to plain
Parquet files under each of their months. So a month's folder always has the
latest copy of all lines that are or were in it, and one month can be
recomputed from its own folder alone, also when a correction has moved a line away.

Appending the same lines again changes nothing, because readers take the latest
copy. A batch that is repeated after a restart is therefore harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schema
from ledgerlens.functions.parsing import parse_dayfirst_date, parse_sales
from ledgerlens.sources.sinks import path_exists, run_stamp, stored_bytes

LINE_COLUMNS = ("order_item_id bigint, order_id string, customer_id string, product_id string, "
                "order_date date, sales decimal(12,4), extracted_at timestamp")
STORED_COLUMNS = f"{LINE_COLUMNS}, source_file string, order_month int"
MONTH_COLUMNS = ("order_year int, order_month int, monthly_revenue decimal(22,4), line_items bigint, "
                 "order_count bigint, active_customers bigint")
# A stream keeps the number of state partitions that it starts with: at least one for so many bytes of its first files.
STATE_BYTES = 16 << 20
# State per line outgrows the memory of the executors, so it is kept on their disks.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _names(columns: str) -> list[str]:
    return [c.split()[0] for c in columns.split(", ")]


def _month_of(order_date: Column) -> Column:
    """The month as a number such as 201907; 0 without a valid date."""
    return F.coalesce(F.year(order_date) * 100 + F.month(order_date), F.lit(0))


def line_rows(export: DataFrame) -> DataFrame:
    """Export rows in the line table's shape, with the file name that decides between copies."""
    return export.select(
        F.col("row_id").cast("bigint").alias("order_item_id"), "order_id", "customer_id", "product_id",
        parse_dayfirst_date(F.col("order_date")).alias("order_date"),
        parse_sales(F.col("sales")).alias("sales"), "extracted_at", "source_file")


def latest_lines(copies: DataFrame, *also_by: str) -> DataFrame:
    """One row per line id (and ``also_by``): the copy exported last, then from the greatest file name."""
    columns = [c for c in _names(STORED_COLUMNS)[1:-1]]
    first = ["extracted_at", "source_file"]
    latest = copies.groupBy(*also_by, "order_item_id").agg(
        F.max(F.struct(*first, *[c for c in columns if c not in first])).alias("line"))
    return latest.select(*also_by, "order_item_id", *[f"line.{c}" for c in columns])


def _changed_lines(export: DataFrame) -> DataFrame:
    """For each line id that a batch touches, its latest copy in every month it was ever in."""
    columns = [c for c in _names(STORED_COLUMNS)[1:-1]]
    state = line_rows(export).groupBy("order_item_id").agg(
        F.max_by(F.struct(*columns), F.struct("extracted_at", "source_file", *columns)).alias("line"),
        F.collect_set(_month_of(F.col("order_date"))).alias("months"))
    return state.select("order_item_id", "line.*", F.explode("months").alias("order_month"))


def _stored(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The Parquet files at ``path``; no rows before the first batch."""
    return spark.read.schema(columns).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], columns)


def read_line_table(spark: SparkSession, table_dir: str, months: list[int] | None = None) -> DataFrame:
    """The current lines; with ``months``, such as 201907, only those, read from their own folders."""
    stored = _stored(spark, f"{table_dir}/lines", STORED_COLUMNS)
    if months is not None:
        stored = stored.where(F.col("order_month").isin(months))
    return latest_lines(stored, "order_month").where(F.col("order_month") == _month_of(F.col("order_date"))) \
        .select(*_names(LINE_COLUMNS))


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Revenue, lines, orders and customers per month of lines that have a valid date."""
    return lines.where(F.col("order_date").isNotNull()) \
        .groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")).agg(
            F.sum("sales").cast("decimal(22,4)").alias("monthly_revenue"), F.count(F.lit(1)).alias("line_items"),
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("customer_id").alias("active_customers"))


def kpi_totals(lines: DataFrame) -> DataFrame:
    """One row of exact totals over the line table."""
    return lines.agg(
        F.sum("sales").cast("decimal(22,4)").alias("total_revenue"), F.count(F.lit(1)).alias("total_lines"),
        F.count_distinct("order_id").alias("total_orders"), F.count_distinct("customer_id").alias("total_customers"),
        F.count_distinct("product_id").alias("total_products"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))


def month_figures(spark: SparkSession, table_dir: str, months: list[int]) -> DataFrame:
    """The new figures of ``months``, in one partition; a month without lines left gets a row without figures."""
    touched = spark.createDataFrame([(m // 100, m % 100) for m in months], "order_year int, order_month int")
    totals = monthly_totals(read_line_table(spark, table_dir, months))
    # Not coalesce(1), with which a single task would sum up the lines of all months.
    return touched.join(totals, ["order_year", "order_month"], "left").repartition(1)


def refresh_months(spark: SparkSession, table_dir: str, months: list[int], batch_id: int) -> None:
    """Append the new figures of ``months``."""
    month_figures(spark, table_dir, months).withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
        .write.mode("append").parquet(f"{table_dir}/months")


def read_monthly_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest figures of each month that has lines."""
    names = _names(MONTH_COLUMNS)
    stored = _stored(spark, f"{table_dir}/months", f"{MONTH_COLUMNS}, batch_id bigint")
    return stored.groupBy(*names[:2]).agg(F.max_by(F.struct(*names[2:]), "batch_id").alias("month")) \
        .select(*names[:2], "month.*").where("line_items > 0")


def read_kpi_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Headline totals of the current lines. Distinct counts are never added up from batches."""
    return kpi_totals(read_line_table(spark, table_dir))


def _any_of(source: str) -> str:
    """A pattern that matches ``source`` only: the file source takes a single file by pattern, not by name."""
    source = source.rstrip("/")
    return f"{source[:-1]}[{source[-1]}]"


def state_folder(spark: SparkSession, base: str, source: str) -> str:
    """The folder for the stream over the files now at ``source``: table, checkpoint and all.

    A stream reads each file name once, so it would never notice that a file
    was replaced. The files are noted under ``base``, and when one that was
    read has changed or is gone, the stream starts over in a new folder.
    """
    file = ["path", "modificationTime", "length"]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(_any_of(source)).select(*file)
    noted = _stored(spark, f"{base}/sources", "state string, path string, modificationTime timestamp, length bigint")
    state = noted.agg(F.max("state")).first()[0]
    known = noted.where(F.col("state") == state).select(*file) if state else noted.select(*file)
    if not state or not known.join(files, file, "left_anti").isEmpty():
        state, known = f"state={run_stamp()}", known.limit(0)
    new = files.join(known, file, "left_anti")
    if not new.isEmpty():
        new.select(F.lit(state).alias("state"), *file).write.mode("append").parquet(f"{base}/sources")
    return f"{base}/{state}"


def start_export_stream(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingest of the file or landing folder ``source``; returns the ``StreamingQuery``.

    With ``available_now`` the stream takes every file present and stops;
    otherwise it waits for new ones.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "UTC")
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), stored_bytes(spark, source) // STATE_BYTES)
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    reader = session.readStream.schema(schema.EXPORT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.write.mode("append").partitionBy("order_month").parquet(f"{table_dir}/lines")
        # Calendar months, so a short list.
        months = [r[0] for r in batch.select("order_month").where("order_month > 0").distinct().collect()]
        refresh_months(batch.sparkSession, table_dir, months, batch_id)
        batch.unpersist()

    writer = _changed_lines(reader.parquet(_any_of(source))).writeStream.outputMode("update") \
        .foreachBatch(land).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_to_end(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, **options) -> None:
    """Take every export file present now, then stop."""
    start_export_stream(spark, source, table_dir, checkpoint_dir, **options).awaitTermination()
