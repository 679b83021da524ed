"""End-to-end jobs: full-refresh load, KPI snapshot and publication, merge, flatten.

These jobs write; each returns a small DataFrame of what it wrote.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schema
from ledgerlens.operators.skew import is_broadcast
from ledgerlens.plans import load, quality, views
from ledgerlens.plans.totals import (MonthlyTotals, TableChange, kpi_views, line_count, lines_that_may_differ,
                                     monthly_revenue, monthly_totals, read_totals, refreshed_totals, row_changes,
                                     touched_months)
from ledgerlens.sources import sinks
from ledgerlens.sources.tables import (Warehouse, conform, load_warehouse, region_seed, table_path,
                                       warehouse_from_frames)

LOAD_REPORT_ORDER = ("order_export", "rejected", "regions", "customers", "products", "orders",
                     "order_items")


def export_to_warehouse(spark: SparkSession, export: DataFrame, target: str,
                        region_map=schema.REGION_MAP) -> DataFrame:
    """Clean the export, split it into the five tables, validate and write them.

    ``target`` is a new folder (see ``sinks.fresh_folder``): the full refresh
    writes a complete new table set rather than deleting the previous one.
    Rows with an invalid day-first date or an unreadable amount are set
    aside with their reasons under ``target/rejected``. The validation report
    of the built tables is written under ``target/validation``. Tables are
    written parents first under ``target/tables``; a rerun on the same input
    writes identical tables.
    """
    # Read and typed once; every table is built from these rows.
    export = sinks.kept(export, f"{target}/export")
    _, rejected = load.split_kept_rejected(export)
    frames = load.build_warehouse_frames(export, region_map)
    frames["regions"] = region_seed(spark, region_map)
    sinks.write_parquet(rejected, f"{target}/rejected")
    built = warehouse_from_frames(**frames)
    counts = sinks.write_tables(built.tables(), f"{target}/tables")
    # Checked on the written files, so the export is cleaned and split once.
    report = quality.validation_report(load_warehouse(spark, f"{target}/tables"))
    report.write.mode("errorifexists").parquet(f"{target}/validation")
    read = export.count()
    rejected_rows = spark.read.parquet(f"{target}/rejected").count()
    table_counts = {"orders" if k == "order_headers" else k: v for k, v in counts.items()}
    rows = [("order_export", read), ("rejected", rejected_rows)] + \
        [(name, table_counts[name]) for name in LOAD_REPORT_ORDER[2:]]
    sinks.mark_complete(spark, target)
    return sinks.counts_frame(spark, rows)


def current_warehouse(spark: SparkSession, base: str) -> Warehouse | None:
    """The tables of the newest complete load or merge under ``base``."""
    run = sinks.current_run(spark, base)
    return load_warehouse(spark, f"{run}/tables") if run else None


def kpi_snapshot(spark: SparkSession, wh: Warehouse, target: str, parallel: int = 4,
                 totals: MonthlyTotals | None = None) -> DataFrame:
    """Materialize the eight KPI views, each into its own folder under the new folder ``target``.

    All views are built from the same ``Warehouse`` frames, whose file
    listings were fixed when the tables were opened, so every view reads
    the same version of the tables. The lines are summed into monthly totals
    once, unless these are given, and the views that come from them are
    written as concurrent Spark jobs (``parallel`` at a time).
    """
    built = kpi_views(totals or monthly_totals(wh).checkpoint(), wh)

    def materialize(name):
        return name, sinks.write_parquet(built[name], f"{target}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(materialize, built))
    sinks.mark_complete(spark, target)
    return sinks.counts_frame(spark, rows, ("view_name", "row_count"))


def publish_kpi_views(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Register the eight views as temporary views and count each one's rows."""
    for name, view in kpi_views(monthly_totals(wh).checkpoint(), wh).items():
        view.createOrReplaceTempView(name)
    counts = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("view_name"), "row_count")
              for name in views.VIEW_BUILDERS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def export_to_kpi_snapshot(spark: SparkSession, export: DataFrame, target: str) -> DataFrame:
    """Load the export into warehouse tables, then snapshot the eight views from them."""
    export_to_warehouse(spark, export, f"{target}/warehouse")
    wh = load_warehouse(spark, f"{target}/warehouse/tables")
    return kpi_snapshot(spark, wh, f"{target}/kpi")


# ---------------------------------------------------------- incremental merge

MERGE_TABLES = (("customers", "customer_id"), ("products", "product_id"),
                ("order_headers", "order_id"), ("order_items", "order_item_id"))


def _matching(df: DataFrame, keys: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose key is (``left_semi``) or is not (``left_anti``) among ``keys``; a null equals a null."""
    return df.join(keys, df[key].eqNullSafe(keys[key]), how)


def _latest_lines(export: DataFrame, folder: str) -> DataFrame:
    """The export with the latest copy of each line.

    Most lines are exported once. Only those that came more than once are gathered
    and compared as whole rows; the others are read from the export as they are.
    """
    repeated = sinks.kept(export.groupBy("row_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("row_id"),
                          f"{folder}/repeated")
    if not is_broadcast(repeated):
        return sinks.kept(load.latest_copy_per_line(export), f"{folder}/lines")
    latest = sinks.kept(load.latest_copy_per_line(_matching(export, repeated, "row_id")), f"{folder}/lines")
    return _matching(export, repeated, "row_id", "left_anti").unionByName(latest)


def _write_merged(spark: SparkSession, export: DataFrame, stored: Warehouse,
                  target: str) -> tuple[list[tuple], dict[str, TableChange]]:
    """Write the merged tables; return the row counts of each, and the rows in which it may differ from the stored one."""
    built = load.build_warehouse_frames(_latest_lines(export, f"{target}/incoming"))
    rows, changes = [], {}
    for name, key in MERGE_TABLES:
        columns, path = schema.WAREHOUSE_SCHEMAS[name], table_path(f"{target}/tables", name)
        old, new = conform(stored.table(name), columns), conform(built[name], columns)
        # Incoming rows are written once, as a part of the merged table, and read from there.
        if name == "order_headers":
            sinks.write_orders_by_month(new, f"{path}/incoming=true", gather=False)
        else:
            new.write.mode("errorifexists").parquet(f"{path}/incoming=true")
        new = spark.read.schema(columns).parquet(f"{path}/incoming=true").select(*old.columns)
        # Keys alone are matched first: where few are known already, no whole row has to be shuffled.
        known = sinks.kept(_matching(new.select(key), old.select(key), key), f"{target}/incoming/known_{name}")
        others = _matching(old, known, key, "left_anti")
        if name == "order_headers":
            sinks.write_orders_by_month(others, f"{path}/incoming=false")
        else:
            others.write.mode("errorifexists").parquet(f"{path}/incoming=false")
        updated = known.count()
        rows.append((name, old.count(), new.count() - updated, updated, spark.read.parquet(path).count()))
        changes[name] = TableChange(_matching(old, known, key), _matching(new, known, key),
                                    _matching(new, known, key, "left_anti"))
    sinks.write_parquet(stored.regions, table_path(f"{target}/tables", "regions"))
    return rows, changes


def warehouse_incremental_merge(spark: SparkSession, export: DataFrame, stored: Warehouse,
                                target: str) -> DataFrame:
    """Upsert a newly landed export into the warehouse tables by key.

    Export copies of a line first collapse to the latest one. The merged
    tables are written to the new folder ``target/tables``, which becomes the
    current warehouse once all five are complete; a later merge starts from
    it (``current_warehouse``). Orders are stored by month (``orders_between``).
    """
    rows, _ = _write_merged(spark, export, stored, target)
    sinks.mark_complete(spark, target)
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, "
                                       "rows_inserted bigint, rows_updated bigint, "
                                       "rows_after bigint")


@dataclass(frozen=True)
class MergedVersion:
    """The merged tables, where they may differ from those before, and the monthly totals before and after the merge."""

    tables: Warehouse
    changes: dict[str, TableChange]
    before: MonthlyTotals
    after: MonthlyTotals


def merge_with_totals(spark: SparkSession, export: DataFrame, stored: Warehouse, target: str,
                      totals: MonthlyTotals | None = None) -> MergedVersion:
    """Write the merged tables, and their monthly totals, into the new folder ``target``.

    Only months that the merge touches are summed anew. ``totals`` are those of
    ``stored``; they are computed if the version before had none.
    """
    _, changes = _write_merged(spark, export, stored, target)
    merged = load_warehouse(spark, f"{target}/tables")
    before = totals or monthly_totals(stored).write(f"{target}/totals_before")
    months = sinks.kept(touched_months(stored, merged, changes), f"{target}/touched_months")
    return MergedVersion(merged, changes, before, refreshed_totals(before, merged, months).write(f"{target}/totals"))


def current_totals(spark: SparkSession, base: str) -> MonthlyTotals | None:
    """The monthly totals of the newest complete refresh under ``base``."""
    run = sinks.current_run(spark, base)
    return read_totals(spark, f"{run}/totals") if run and sinks.path_exists(spark, f"{run}/totals/total=customers") else None


def publish_snapshot(spark: SparkSession, folder: str, database: str = "ledgerlens") -> None:
    """Let every session that shares the catalog query the stored views as ``<database>.<view>``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in views.VIEW_BUILDERS:
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{folder}/{name}`")


def incremental_dashboard_refresh(spark: SparkSession, export: DataFrame, stored: Warehouse, target: str,
                                  totals: MonthlyTotals | None = None) -> DataFrame:
    """Merge the export into the warehouse, publish the result and compare the monthly figures.

    Tables, monthly totals and the eight KPI views are written under the new
    folder ``target``. Only then does it become the current version, and the
    published views are pointed at it: a run that stops before changes nothing
    for anyone. The next refresh continues from ``current_warehouse`` and ``current_totals``.
    """
    version = merge_with_totals(spark, export, stored, target, totals)
    kpi_snapshot(spark, version.tables, f"{target}/kpi", totals=version.after)
    sinks.mark_complete(spark, target)
    publish_snapshot(spark, f"{target}/kpi")

    def monthly(months: DataFrame, suffix: str) -> DataFrame:
        return months.select("order_year", "order_month", F.col("monthly_revenue").alias(f"revenue_{suffix}"),
                             F.col("order_count").alias(f"orders_{suffix}"))

    before = monthly(monthly_revenue(version.before, stored), "before")
    after = monthly(spark.read.parquet(f"{target}/kpi/v_monthly_revenue"), "after")
    nothing = F.lit(0)
    return before.join(after, ["order_year", "order_month"], "full").select(
        "order_year", "order_month", "revenue_before", "revenue_after",
        (F.coalesce("revenue_after", nothing) - F.coalesce("revenue_before", nothing)).cast("decimal(23,4)")
        .alias("revenue_change"),
        F.coalesce("orders_before", nothing).cast("bigint").alias("orders_before"),
        F.coalesce("orders_after", nothing).cast("bigint").alias("orders_after"))


def kpi_view_changes(spark: SparkSession, export: DataFrame, stored: Warehouse, target: str,
                     totals: MonthlyTotals | None = None) -> DataFrame:
    """Merge the export and write, for each KPI view, only the rows that the merge removes and adds.

    They are under ``target/changes/<view>``, in the folders
    ``change=removed`` and ``change=added``: a copy of the view is brought up to date by
    taking away the one and adding the other, repeated rows as often as they are there.
    Returns the number of rows of each view before and after, removed and added.
    """
    version = merge_with_totals(spark, export, stored, target, totals)
    before, after = kpi_views(version.before, stored), kpi_views(version.after, version.tables)
    # Of the lines, which are many, only those that the merge may change are joined and compared.
    ids = sinks.kept(lines_that_may_differ(stored, version.changes), f"{target}/compared/ids")
    before["v_order_revenue"], after["v_order_revenue"] = (
        views.order_revenue(wh.with_tables(order_items=sinks.kept(
            wh.order_items.join(ids, "order_item_id", "left_semi"), f"{target}/compared/{which}")))
        for which, wh in (("before", stored), ("after", version.tables)))
    # The export has the order of each of its lines.
    orders = conform(spark.read.parquet(f"{table_path(f'{target}/tables', 'order_headers')}/incoming=true"), schema.ORDER_HEADERS)
    new_lines = views.order_revenue(version.tables.with_tables(
        order_items=version.changes["order_items"].new, order_headers=orders))
    counts = []
    for name in before:
        if name != "v_order_revenue":
            before[name] = sinks.kept(before[name], f"{target}/before/{name}")
        changes = row_changes(before[name], after[name]).withColumn("change", F.when(F.col("n") > 0, "added").otherwise("removed")) \
            .withColumn("n", F.explode(F.array_repeat(F.lit(1), F.abs("n").cast("int")))).drop("n")
        if name == "v_order_revenue":
            changes = changes.unionByName(new_lines.withColumn("change", F.lit("added")))
        changes.write.mode("errorifexists").partitionBy("change").parquet(f"{target}/changes/{name}")
        schema_of_changes = before[name].withColumn("change", F.lit("")).schema
        stored_changes = spark.read.schema(schema_of_changes).parquet(f"{target}/changes/{name}")
        removed, added = stored_changes.agg(F.count_if(F.col("change") == "removed"), F.count_if(F.col("change") == "added")).first()
        rows = line_count(version.before, stored) if name == "v_order_revenue" else before[name].count()
        counts.append((name, rows, rows - removed + added, removed, added))
    sinks.mark_complete(spark, target)
    return spark.createDataFrame(counts, "view_name string, rows_before bigint, rows_after bigint, "
                                         "rows_removed bigint, rows_added bigint")


# ------------------------------------------------------------------- flatten

def warehouse_to_flat_export(wh: Warehouse) -> DataFrame:
    """The joined warehouse as line-item export rows (the inverse of the load)."""
    lines = (wh.order_items
             .join(views.enriched_orders(wh), "order_id")
             .join(wh.products, "product_id"))
    return lines.select(
        F.col("order_item_id").cast("bigint").alias("row_id"), "order_id",
        F.date_format("order_date", "dd/MM/yyyy").alias("order_date"),
        F.date_format("ship_date", "dd/MM/yyyy").alias("ship_date"),
        "ship_mode", "customer_id", "customer_name", "segment", "country", "city", "state",
        "postal_code", F.col("region_name").alias("region"), "product_id", "category",
        "sub_category", "product_name",
        F.col("sales").cast("decimal(12,4)").cast("string").alias("sales"))
