"""Clean the flat line-item export and split it into the warehouse tables.

"First recorded" means the row with the lowest ``row_id``. Every "first
row per key" and "commonest value per key" is an aggregate (``min_by``),
so Spark combines map-side before the shuffle and a key holding a large
share of all lines (the guest account) costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import schema
from ledgerlens.functions.parsing import (normalize_postal_code, parse_dayfirst_date,
                                          parse_sales, region_id_of)


def conform_types(export: DataFrame, region_map=schema.REGION_MAP) -> DataFrame:
    """Typed, warehouse-named columns for every export row; nothing dropped or merged."""
    return export.select(
        F.col("row_id").cast("bigint").alias("order_item_id"),
        "order_id",
        parse_dayfirst_date(F.col("order_date")).alias("order_date"),
        parse_dayfirst_date(F.col("ship_date")).alias("ship_date"),
        "ship_mode", "customer_id", "customer_name", "segment", "country", "city", "state",
        normalize_postal_code(F.col("postal_code")).alias("postal_code"),
        region_id_of(F.col("region"), region_map).alias("region_id"),
        "product_id", "category", "sub_category", "product_name",
        parse_sales(F.col("sales")).alias("sales"),
        "source_file", "extracted_at",
    )


def parse_dates(export: DataFrame) -> DataFrame:
    """Day-first order and ship dates per export row, with a flag for invalid text."""
    parsed = export.select(
        "row_id",
        parse_dayfirst_date(F.col("order_date")).alias("order_date"),
        parse_dayfirst_date(F.col("ship_date")).alias("ship_date"),
    )
    return parsed.withColumn("bad_date", F.col("order_date").isNull() | F.col("ship_date").isNull())


def postal_code_map(export: DataFrame) -> DataFrame:
    """Each distinct postal code text with its normalized form."""
    return export.select("postal_code").distinct() \
        .withColumn("postal_code_norm", normalize_postal_code(F.col("postal_code")))


def region_id_map(export: DataFrame, regions: DataFrame) -> DataFrame:
    """Each distinct region text with its lookup id (null when unknown) and line count."""
    counts = export.groupBy("region").agg(F.count(F.lit(1)).alias("lines"))
    # Spark broadcasts the lookup when its measured size allows.
    lookup = regions.select(F.col("region_name").alias("region"),
                            F.col("region_id").cast("smallint"))
    return counts.join(lookup, "region", "left").select("region", "region_id", "lines")


def latest_copy_per_line(export: DataFrame) -> DataFrame:
    """One row per ``row_id``: the copy exported last, then from the greatest file name.

    Of copies that still differ, the one that sorts last by its columns counts.
    """
    first = ["extracted_at", "source_file"]
    # The row is its own sort key, so that it is shuffled once.
    latest = export.groupBy("row_id").agg(
        F.max(F.struct(*first, *[c for c in export.columns if c not in ("row_id", *first)])).alias("_row"))
    return latest.select("row_id", *[F.col(f"_row.{c}").alias(c) for c in export.columns if c != "row_id"])


def rejection_reasons(export: DataFrame) -> Column:
    """Why the load sets a row aside: invalid dates or an unreadable amount."""
    checks = [
        ("bad_order_date", parse_dayfirst_date(F.col("order_date")).isNull()),
        ("bad_ship_date", parse_dayfirst_date(F.col("ship_date")).isNull()),
        ("bad_sales", F.col("sales").isNotNull() & parse_sales(F.col("sales")).isNull()),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]),
                    lambda x: x.isNotNull())


def split_kept_rejected(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows the load keeps, rows it sets aside with their reasons)."""
    flagged = export.withColumn("reasons", rejection_reasons(export))
    kept = flagged.where(F.size("reasons") == 0).drop("reasons")
    rejected = flagged.where(F.size("reasons") > 0)
    return kept, rejected


def _first_by_row_id(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    first = df.groupBy(key).agg(F.min_by(F.struct(*cols), F.col("row_id")).alias("_first"))
    return first.select(key, *[F.col(f"_first.{c}").alias(c) for c in cols])


def build_customers(kept: DataFrame) -> DataFrame:
    """One row per customer id: name and segment from its first recorded line."""
    return _first_by_row_id(kept, "customer_id", ["customer_name", "segment"])


def name_counts(export: DataFrame) -> DataFrame:
    """Per (product_id, non-null product_name): lines carrying it and its first row id."""
    return export.where(F.col("product_name").isNotNull()) \
        .groupBy("product_id", "product_name") \
        .agg(F.count(F.lit(1)).alias("lines"), F.min("row_id").alias("first_row_id"))


def choose_names(counts: DataFrame) -> DataFrame:
    """The winning spelling per product: most lines, then earliest first line, then smallest."""
    ranked = counts.groupBy("product_id").agg(
        F.min_by(F.struct("product_name", "lines"),
                 F.struct(-F.col("lines"), F.col("first_row_id"), F.col("product_name")))
        .alias("_win"),
        F.count(F.lit(1)).alias("spellings"))
    return ranked.select("product_id", F.col("_win.product_name").alias("product_name"),
                         F.col("_win.lines").alias("name_lines"), "spellings")


def product_name_mode(export: DataFrame) -> DataFrame:
    """Each product's canonical name with its line count and number of spellings."""
    products = export.select("product_id").distinct()
    chosen = choose_names(name_counts(export))
    return products.join(chosen, "product_id", "left").select(
        "product_id", "product_name",
        F.coalesce("name_lines", F.lit(0)).cast("bigint").alias("name_lines"),
        F.coalesce("spellings", F.lit(0)).cast("bigint").alias("spellings"))


def product_name_variants(export: DataFrame) -> DataFrame:
    """Products spelled more than one way: each spelling's use and which one wins."""
    counts = name_counts(export)
    chosen = choose_names(counts).where(F.col("spellings") >= 2) \
        .select("product_id", F.col("product_name").alias("_chosen"))
    return counts.join(chosen, "product_id").select(
        "product_id", "product_name", "lines", "first_row_id",
        (F.col("product_name") == F.col("_chosen")).alias("is_chosen"))


def build_products(kept: DataFrame) -> DataFrame:
    """One row per product id: first recorded category pair and the commonest name."""
    first = _first_by_row_id(kept, "product_id", ["category", "sub_category"])
    names = choose_names(name_counts(kept)).select("product_id", "product_name")
    return first.join(names, "product_id", "left") \
        .select("product_id", "product_name", "category", "sub_category")


def build_orders(kept: DataFrame, region_map=schema.REGION_MAP) -> DataFrame:
    """One row per order id: header and geography of its first recorded line.

    The first line is picked on the raw text; only the winning line of each
    order is then parsed, once per order instead of once per line.
    """
    raw = ["customer_id", "order_date", "ship_date", "ship_mode", "country", "city", "state",
           "postal_code", "region"]
    first = _first_by_row_id(kept, "order_id", raw)
    typed = first.select(
        "order_id", "customer_id",
        parse_dayfirst_date(F.col("order_date")).alias("order_date"),
        parse_dayfirst_date(F.col("ship_date")).alias("ship_date"),
        "ship_mode", "country", "city", "state",
        normalize_postal_code(F.col("postal_code")).alias("postal_code"),
        region_id_of(F.col("region"), region_map).alias("region_id"),
    )
    return typed.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.ORDER_HEADERS.fields])


def build_order_items(kept: DataFrame) -> DataFrame:
    """One row per kept export row (no deduplication) with its exact amount."""
    return kept.select(F.col("row_id").cast("bigint").alias("order_item_id"), "order_id",
                       "product_id", parse_sales(F.col("sales")).alias("sales"))


def build_warehouse_frames(export: DataFrame, region_map=schema.REGION_MAP) -> dict[str, DataFrame]:
    """The four built tables from the rows the load keeps (regions is the fixed seed)."""
    kept, _ = split_kept_rejected(export)
    return {
        "customers": build_customers(kept),
        "products": build_products(kept),
        "order_headers": build_orders(kept, region_map),
        "order_items": build_order_items(kept),
    }


def load_row_counts(export: DataFrame) -> DataFrame:
    """Rows the load would read, set aside and write per table, without writing.

    One aggregation pass: the kept rows' distinct customers, products and
    orders are the row counts of the tables built from them.
    """
    flagged = export.withColumn("_kept", F.size(rejection_reasons(export)) == 0)

    def kept_key(column: str) -> Column:
        return F.when(F.col("_kept"), F.col(column))

    counts = flagged.agg(
        F.count(F.lit(1)).alias("order_export"),
        F.count_if(~F.col("_kept")).alias("rejected"),
        F.count_distinct(kept_key("customer_id")).alias("customers"),
        F.count_distinct(kept_key("product_id")).alias("products"),
        F.count_distinct(kept_key("order_id")).alias("orders"),
        F.count_if(F.col("_kept")).alias("order_items"))
    names = ["order_export", "rejected", "customers", "products", "orders", "order_items"]
    entries = F.array(*[F.struct(F.lit(n).alias("table_name"), F.col(n).alias("row_count"))
                        for n in names])
    return counts.select(F.inline(entries))
