"""Load the stored warehouse tables and the raw line-item export.

Tables are Parquet folders named after the table, so Catalyst prunes
columns and pushes filters into every scan.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlens import schema

# A noncharacter, which no text holds.
UNUSED_TEXT = "\uffff"
# The column for the text of CSV records that do not fit the header.
DAMAGED = "_damaged"

WAREHOUSE_TABLES = ("regions", "customers", "products", "order_headers", "order_items")


@dataclass(frozen=True)
class Warehouse:
    """The five warehouse tables as lazy DataFrames."""

    regions: DataFrame
    customers: DataFrame
    products: DataFrame
    order_headers: DataFrame
    order_items: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in WAREHOUSE_TABLES}

    def with_tables(self, **frames: DataFrame) -> "Warehouse":
        return replace(self, **frames)

    def register(self, prefix: str = "") -> None:
        """Expose each table to SQL as a temporary view."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(prefix + name)


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table; accepts a folder or a ``name.parquet`` file."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def conform(df: DataFrame, struct) -> DataFrame:
    """Select a table's columns by name and cast them to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in struct.fields])


def load_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Read the five stored tables with their declared column types."""
    frames = {
        name: conform(read_table(spark, data_dir, name), schema.WAREHOUSE_SCHEMAS[name])
        for name in WAREHOUSE_TABLES
    }
    return Warehouse(**frames)


def orders_between(spark: SparkSession, data_dir: str, first: date, last: date) -> DataFrame:
    """The order headers of a date range, both days included, from tables stored by month."""
    stored = read_table(spark, data_dir, "order_headers")
    return conform(stored.where(F.col("month").between(F.trunc(F.lit(first), "MM"), F.lit(last))
                                & F.col("order_date").between(first, last)), schema.ORDER_HEADERS)


def warehouse_from_frames(regions: DataFrame, customers: DataFrame, products: DataFrame,
                          order_headers: DataFrame, order_items: DataFrame) -> Warehouse:
    return Warehouse(regions=conform(regions, schema.REGIONS),
                     customers=conform(customers, schema.CUSTOMERS),
                     products=conform(products, schema.PRODUCTS),
                     order_headers=conform(order_headers, schema.ORDER_HEADERS),
                     order_items=conform(order_items, schema.ORDER_ITEMS))


def load_export(spark: SparkSession, data_dir: str, name: str = "order_export") -> DataFrame:
    """Read the flat export by column name with the declared types."""
    return conform(read_table(spark, data_dir, name), schema.EXPORT)


def read_export_csv(spark: SparkSession, path: str, null_tokens: tuple[str, ...] = (),
                    multi_line: bool = False, keep_empty: bool = False, skip_damaged: bool = False) -> DataFrame:
    """Read a headed, quoted CSV export; columns are found by header name.

    Every field is read as text (no inference) and renamed to the export's
    column names, so the column order of the file does not matter and extra
    columns are ignored. An empty field reads as missing (null); with
    ``keep_empty``, a quoted empty field (``""``, as Spark writes it) stays empty text.
    ``null_tokens`` lists further text that means missing. A record with too few
    or too many fields is read as far as it goes, or left out with ``skip_damaged``;
    :func:`damaged_records` lists these.
    """
    reader = (spark.read
              .option("header", True)
              .option("escape", '"')
              .option("multiLine", multi_line)
              .option("inferSchema", False)
              .option("nullValue", UNUSED_TEXT if keep_empty else ""))
    raw = reader.csv(path)
    if skip_damaged:
        raw = _with_damage(reader, path, raw.columns).where(F.col(DAMAGED).isNull())
    # Either the source system's headers ("Row ID") or the export's own column
    # names ("row_id"), as written by the flat export.
    names = schema.CSV_HEADERS if "Row ID" in raw.columns else {
        name: name for name in schema.CSV_HEADERS.values()}
    cols = []
    for header, name in names.items():
        c = F.col(f"`{header}`")
        if null_tokens:
            c = F.when(c.isin(*null_tokens), F.lit(None)).otherwise(c)
        cols.append(c.alias(name))
    df = raw.select(*cols)
    return df.select(
        F.col("row_id").cast("long").alias("row_id"),
        *[F.col(c) for c in schema.EXPORT_TEXT_COLUMNS if c != "source_file"],
        F.input_file_name().alias("source_file"),
        F.lit(None).cast("timestamp").alias("extracted_at"),
    )


def _with_damage(reader: DataFrameReader, path: str, columns: list[str]) -> DataFrame:
    """The CSV files with the text of each record that has another number of fields than the header."""
    fields = [StructField(name, StringType()) for name in (*columns, DAMAGED)]
    found = reader.options(columnNameOfCorruptRecord=DAMAGED, columnPruning=False).schema(StructType(fields)).csv(path)
    # Spark refuses to read this column alone, so another one is always read with it.
    return found.withColumn(DAMAGED, F.element_at(F.array(DAMAGED, f"`{columns[0]}`"), 1))


def damaged_records(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Records of a headed CSV export with another number of fields than the header, for quarantine.

    Returns ``source_file``, ``record`` (its text) and ``reason``, always ``wrong_field_count``.
    A quoted field that does not end swallows what follows, so its record is listed too.
    All files are expected to have the same header.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
    return _with_damage(reader, path, reader.csv(path).columns).where(F.col(DAMAGED).isNotNull()).select(
        F.input_file_name().alias("source_file"), F.col(DAMAGED).alias("record"), F.lit("wrong_field_count").alias("reason"))


def region_seed(spark: SparkSession, region_map=schema.REGION_MAP) -> DataFrame:
    """The fixed region lookup as an inline relation."""
    return spark.createDataFrame(list(region_map), schema.REGIONS)
