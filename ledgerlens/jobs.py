"""Runnable jobs: each takes a session and the folder holding the tables.

A job opens the tables it needs from ``data_dir`` (``<name>.parquet``) and
returns the result as a DataFrame. Jobs that write place their output
under :func:`ledgerlens.session.shared_dir`, in a subfolder keyed by the
input folder so runs over different inputs never mix.
"""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import slicing
from ledgerlens.plans import (discovery, enforcement, estimates, insights, load, movements, quality, refresh, sliced, trends,
                              views)
from ledgerlens.session import shared_dir
from ledgerlens.sources import sinks
from ledgerlens.sources.tables import load_export, load_warehouse, read_table, table_path
from ledgerlens.streaming import ingest

# Dashboard selections used when a job is given none (an empty one keeps all rows): two segments and
# two categories on the line view, and West/East orders of consumers for the
# cross-filtered tables.
DEFAULT_SLICERS = {"segment": ["Consumer", "Corporate"], "category": ["Technology", "Furniture"]}
DEFAULT_SELECTION = {"regions": {"region_name": ["West", "East"]},
                     "customers": {"segment": ["Consumer"]}}
DEFAULT_DATE_RANGE = {"order_date": (date(2017, 1, 1), date(2018, 12, 31))}


def output_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The job's folder for this input; each run writes a new subfolder in it."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return shared_dir(spark, f"{job}/{digest}")


def run_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    return sinks.fresh_folder(output_dir(spark, job, data_dir))


# ------------------------------------------------------------------ views

def v_order_revenue(spark, data_dir):
    return views.order_revenue(load_warehouse(spark, data_dir))


def v_monthly_revenue(spark, data_dir):
    return views.monthly_revenue(load_warehouse(spark, data_dir))


def v_top_customers(spark, data_dir):
    return views.top_customers(load_warehouse(spark, data_dir))


def v_category_performance(spark, data_dir):
    return views.category_performance(load_warehouse(spark, data_dir))


def v_regional_sales(spark, data_dir):
    return views.regional_sales(load_warehouse(spark, data_dir))


def v_customer_rfm(spark, data_dir):
    return views.customer_rfm(load_warehouse(spark, data_dir))


def v_top_products_per_category(spark, data_dir):
    return views.top_products_per_category(load_warehouse(spark, data_dir))


def v_kpi_summary(spark, data_dir):
    return views.kpi_summary(load_warehouse(spark, data_dir))


# ------------------------------------------------------------- analyses

def top_n_products_per_category(spark, data_dir, n: int = 10):
    return insights.top_n_products_per_category(load_warehouse(spark, data_dir), n)


def top_k_customers(spark, data_dir, k: int = 5):
    return insights.top_k_customers(load_warehouse(spark, data_dir), k)


def revenue_concentration(spark, data_dir, k: int = 5):
    return insights.revenue_concentration(load_warehouse(spark, data_dir), k)


def customer_360(spark, data_dir):
    return insights.customer_360(load_warehouse(spark, data_dir))


def at_risk_winback_list(spark, data_dir):
    return insights.at_risk_winback_list(load_warehouse(spark, data_dir))


def segment_comparison(spark, data_dir):
    return insights.segment_comparison(load_warehouse(spark, data_dir))


def rfm_segment_summary(spark, data_dir):
    return insights.rfm_segment_summary(load_warehouse(spark, data_dir))


def rfm_heatmap(spark, data_dir):
    return insights.rfm_heatmap(load_warehouse(spark, data_dir))


def region_revenue_share(spark, data_dir):
    return insights.region_revenue_share(load_warehouse(spark, data_dir))


def category_revenue_share(spark, data_dir):
    return insights.category_revenue_share(load_warehouse(spark, data_dir))


def quarterly_seasonality(spark, data_dir):
    return insights.quarterly_seasonality(load_warehouse(spark, data_dir))


def state_monthly_revenue(spark, data_dir):
    return insights.state_monthly_revenue(load_warehouse(spark, data_dir))


def region_yearly_growth(spark, data_dir):
    return insights.region_yearly_growth(load_warehouse(spark, data_dir))


def regional_sales_collated(spark, data_dir):
    return insights.regional_sales_collated(load_warehouse(spark, data_dir))


def customer_multi_state_report(spark, data_dir):
    return insights.customer_multi_state_report(load_warehouse(spark, data_dir))


def shipping_lag_by_mode(spark, data_dir):
    return insights.shipping_lag_by_mode(load_warehouse(spark, data_dir))


def revenue_reconciliation(spark, data_dir):
    return insights.revenue_reconciliation(load_warehouse(spark, data_dir))


def customer_cohort_revenue(spark, data_dir):
    return insights.customer_cohort_revenue(load_warehouse(spark, data_dir))


def repeat_purchase_rate(spark, data_dir, days: int = 90):
    return insights.repeat_purchase_rate(load_warehouse(spark, data_dir), days)


def sort_by_key(spark, data_dir):
    """Line items with positions in key order; also written in that order.

    Spark reads the files of a folder in any order, so readers sort by position.
    """
    target = run_dir(spark, "sort_by_key", data_dir)
    insights.sort_by_key(load_warehouse(spark, data_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).orderBy("position")


# --------------------------------------------------------------- movements

def basket_affinity(spark, data_dir):
    return movements.basket_affinity(load_warehouse(spark, data_dir))


def customer_lifetime_cohorts(spark, data_dir):
    return movements.customer_lifetime_cohorts(load_warehouse(spark, data_dir))


def region_growth_drivers(spark, data_dir):
    return movements.region_growth_drivers(load_warehouse(spark, data_dir))


def revenue_restatements(spark, data_dir):
    return movements.revenue_restatements(load_export(spark, data_dir))


def rfm_segment_migration(spark, data_dir):
    return movements.rfm_segment_migration(load_warehouse(spark, data_dir))


def repurchase_propensity(spark, data_dir):
    return movements.repurchase_propensity(load_warehouse(spark, data_dir))


# ------------------------------------------------------------------ trends

def slow_moving_products(spark, data_dir, months: int = 3):
    return trends.slow_moving_products(load_warehouse(spark, data_dir), months)


def seasonal_decomposition(spark, data_dir):
    return trends.seasonal_decomposition(load_warehouse(spark, data_dir))


# -------------------------------------------------------------- selections

def sliced_kpis(spark, data_dir, slicers=None):
    return sliced.sliced_kpis(load_warehouse(spark, data_dir), DEFAULT_SLICERS if slicers is None else slicers)


def sliced_monthly_revenue(spark, data_dir, slicers=None):
    return sliced.sliced_monthly_revenue(load_warehouse(spark, data_dir),
                                         DEFAULT_SLICERS if slicers is None else slicers)


def sliced_customers_global_rank(spark, data_dir, slicers=None):
    return sliced.sliced_customers_global_rank(load_warehouse(spark, data_dir),
                                               DEFAULT_DATE_RANGE if slicers is None else slicers)


def sliced_customer_rfm(spark, data_dir, selection=None):
    return sliced.sliced_customer_rfm(load_warehouse(spark, data_dir),
                                      DEFAULT_SELECTION if selection is None else selection)


def cross_filter(spark, data_dir, selection=None):
    return slicing.cross_filter(load_warehouse(spark, data_dir), DEFAULT_SELECTION if selection is None else selection)


# ---------------------------------------------------------- export cleaning

def conform_types(spark, data_dir):
    return load.conform_types(load_export(spark, data_dir))


def parse_dayfirst_dates(spark, data_dir):
    return load.parse_dates(load_export(spark, data_dir))


def normalize_postal_code(spark, data_dir):
    return load.postal_code_map(load_export(spark, data_dir))


def dedup_export_lines(spark, data_dir):
    return load.latest_copy_per_line(load_export(spark, data_dir))


def product_name_mode(spark, data_dir):
    return load.product_name_mode(load_export(spark, data_dir))


def product_name_variants(spark, data_dir):
    return load.product_name_variants(load_export(spark, data_dir))


def load_row_counts(spark, data_dir):
    return load.load_row_counts(load_export(spark, data_dir))


def map_region_id(spark, data_dir):
    return load.region_id_map(load_export(spark, data_dir), read_table(spark, data_dir, "regions"))


def _kept(spark, data_dir):
    return load.split_kept_rejected(load_export(spark, data_dir))[0]


def build_customers(spark, data_dir):
    return load.build_customers(_kept(spark, data_dir))


def build_products(spark, data_dir):
    return load.build_products(_kept(spark, data_dir))


def build_orders(spark, data_dir):
    return load.build_orders(_kept(spark, data_dir))


def build_order_items(spark, data_dir):
    return load.build_order_items(_kept(spark, data_dir))


# ------------------------------------------------------------------ quality

def check_unique_keys(spark, data_dir):
    return quality.check_unique_keys(load_warehouse(spark, data_dir))


def check_not_null(spark, data_dir):
    return quality.check_not_null(load_warehouse(spark, data_dir))


def check_foreign_keys(spark, data_dir):
    return quality.check_foreign_keys(load_warehouse(spark, data_dir))


def check_enum_domains(spark, data_dir):
    return quality.check_enum_domains(load_warehouse(spark, data_dir))


def check_type_bounds(spark, data_dir):
    return quality.check_type_bounds(load_warehouse(spark, data_dir))


def check_functional_dependencies(spark, data_dir):
    return quality.check_functional_dependencies(load_export(spark, data_dir))


def validate_warehouse(spark, data_dir):
    """The full rule report; offending rows of failed rules are written for inspection."""
    wh = load_warehouse(spark, data_dir)
    target = run_dir(spark, "validate_warehouse", data_dir)
    report = quality.validation_report(wh)
    report.write.mode("errorifexists").parquet(f"{target}/report")
    stored = spark.read.parquet(f"{target}/report")
    quality.write_offending_rows(wh, stored.where(~F.col("passed")).collect(),
                                 f"{target}/offending")
    return stored


def discover_dependencies(spark, data_dir, max_columns: int = 2, max_pct: float = 1):
    return discovery.discover_dependencies(load_export(spark, data_dir), max_columns, max_pct)


def export_quarantine(spark, data_dir):
    """Per-line verdicts; clean and quarantined lines are written to two folders."""
    export = load_export(spark, data_dir)
    target = run_dir(spark, "export_quarantine", data_dir)
    quality.split_quarantine(export, f"{target}/clean", f"{target}/quarantined")
    return quality.export_quarantine(export)


def enforce_warehouse_rules(spark, data_dir):
    """Rejected rows by table, key and outcome; kept and rejected rows are written."""
    return enforcement.enforce_warehouse_rules(spark, load_warehouse(spark, data_dir),
                                               run_dir(spark, "enforce_warehouse_rules", data_dir))


# --------------------------------------------------------- loads and sinks

def export_to_warehouse(spark, data_dir):
    target = run_dir(spark, "export_to_warehouse", data_dir)
    return refresh.export_to_warehouse(spark, load_export(spark, data_dir), target)


def kpi_snapshot(spark, data_dir):
    target = run_dir(spark, "kpi_snapshot", data_dir)
    return refresh.kpi_snapshot(spark, load_warehouse(spark, data_dir), target)


def publish_kpi_views(spark, data_dir):
    return refresh.publish_kpi_views(spark, load_warehouse(spark, data_dir))


def export_to_kpi_snapshot(spark, data_dir):
    target = run_dir(spark, "export_to_kpi_snapshot", data_dir)
    return refresh.export_to_kpi_snapshot(spark, load_export(spark, data_dir), target)


def export_to_insert_script(spark, data_dir, batch_size: int = 500):
    """Insert statements for the tables built from the export, also written as text files."""
    frames = load.build_warehouse_frames(load_export(spark, data_dir))
    statements = sinks.insert_script(frames, batch_size)
    target = run_dir(spark, "export_to_insert_script", data_dir)
    statements.write.mode("errorifexists").parquet(f"{target}/statements")
    stored = spark.read.parquet(f"{target}/statements")
    sinks.write_insert_script(stored, f"{target}/script")
    return stored


def warehouse_to_flat_export(spark, data_dir):
    flat = refresh.warehouse_to_flat_export(load_warehouse(spark, data_dir))
    target = run_dir(spark, "warehouse_to_flat_export", data_dir)
    sinks.write_flat_export(flat, target)
    return flat


def warehouse_incremental_merge(spark, data_dir):
    target = run_dir(spark, "warehouse_incremental_merge", data_dir)
    return refresh.warehouse_incremental_merge(spark, load_export(spark, data_dir),
                                               load_warehouse(spark, data_dir), target)


def incremental_dashboard_refresh(spark, data_dir, continued: bool = False):
    """Merge the export, make the result the current warehouse and report each month's change.

    The stored tables are the warehouse before the run; with ``continued``,
    the current version from the last refresh is, if there is one.
    """
    base, stored, totals = output_dir(spark, "incremental_dashboard_refresh", data_dir), None, None
    if continued:
        stored, totals = refresh.current_warehouse(spark, base), refresh.current_totals(spark, base)
    return refresh.incremental_dashboard_refresh(
        spark, load_export(spark, data_dir), stored or load_warehouse(spark, data_dir), sinks.fresh_folder(base), totals)


def kpi_view_changes(spark, data_dir):
    """The rows that merging the export removes from and adds to each KPI view; also written."""
    return refresh.kpi_view_changes(spark, load_export(spark, data_dir), load_warehouse(spark, data_dir),
                                    run_dir(spark, "kpi_view_changes", data_dir))


def warehouse_db_load(spark, data_dir, url: str, batch_size: int = 500, properties=None):
    """Append the tables built from the export to the database at ``url``."""
    frames = load.build_warehouse_frames(load_export(spark, data_dir))
    rows = sinks.jdbc_append(frames, url, batch_size, properties)
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


# ---------------------------------------------------------------- streaming

def _stream_to_end(spark, data_dir) -> str:
    source = table_path(data_dir, "order_export")
    state = ingest.state_folder(spark, output_dir(spark, "export_stream", data_dir), source)
    ingest.run_to_end(spark, source, f"{state}/table", f"{state}/checkpoint")
    return f"{state}/table"


def stream_export_ingest(spark, data_dir):
    return ingest.read_line_table(spark, _stream_to_end(spark, data_dir))


def stream_kpi_summary(spark, data_dir):
    return ingest.read_kpi_summary(spark, _stream_to_end(spark, data_dir))


def stream_monthly_revenue(spark, data_dir):
    return ingest.read_monthly_table(spark, _stream_to_end(spark, data_dir))


# ---------------------------------------------------------------- estimates

def approx_kpi_summary(spark, data_dir):
    return estimates.approx_kpi_summary(load_warehouse(spark, data_dir))


def approx_monthly_active_customers(spark, data_dir):
    return estimates.approx_monthly_active_customers(load_warehouse(spark, data_dir))


def approx_order_value_quantiles(spark, data_dir):
    return estimates.approx_order_value_quantiles(load_warehouse(spark, data_dir))


def rfm_kmeans_segments(spark, data_dir):
    return estimates.rfm_kmeans_segments(load_warehouse(spark, data_dir))


def monthly_revenue_forecast(spark, data_dir):
    return estimates.monthly_revenue_forecast(load_warehouse(spark, data_dir))


