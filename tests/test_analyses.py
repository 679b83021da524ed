"""Dashboard analyses, selections and reconciliation against DuckDB SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from ledgerlens import jobs
from ledgerlens.plans import estimates, insights_sql, views
from ledgerlens.sources.tables import Warehouse, load_warehouse

CASES = {
    "region_revenue_share": insights_sql.REGION_REVENUE_SHARE_SQL,
    "category_revenue_share": insights_sql.CATEGORY_REVENUE_SHARE_SQL,
    "quarterly_seasonality": insights_sql.QUARTERLY_SEASONALITY_SQL,
    "segment_comparison": insights_sql.SEGMENT_COMPARISON_SQL,
    "rfm_segment_summary": insights_sql.RFM_SEGMENT_SUMMARY_SQL,
    "rfm_heatmap": insights_sql.RFM_HEATMAP_SQL,
    "shipping_lag_by_mode": insights_sql.SHIPPING_LAG_BY_MODE_SQL,
    "region_yearly_growth": insights_sql.REGION_YEARLY_GROWTH_SQL,
    "state_monthly_revenue": insights_sql.STATE_MONTHLY_REVENUE_SQL,
    "top_k_customers": insights_sql.TOP_K_CUSTOMERS_SQL,
    "top_n_products_per_category": insights_sql.TOP_N_PRODUCTS_PER_CATEGORY_SQL,
    "revenue_concentration": insights_sql.REVENUE_CONCENTRATION_SQL,
    "customer_360": insights_sql.CUSTOMER_360_SQL,
    "at_risk_winback_list": insights_sql.AT_RISK_WINBACK_LIST_SQL,
    "regional_sales_collated": insights_sql.REGIONAL_SALES_COLLATED_SQL,
    "revenue_reconciliation": insights_sql.REVENUE_RECONCILIATION_SQL,
    "sort_by_key": insights_sql.SORT_BY_KEY_SQL,
    "sliced_kpis": insights_sql.SLICED_KPIS_SQL,
    "sliced_monthly_revenue": insights_sql.SLICED_MONTHLY_REVENUE_SQL,
    "sliced_customers_global_rank": insights_sql.SLICED_CUSTOMERS_GLOBAL_RANK_SQL,
    "cross_filter": insights_sql.CROSS_FILTER_SQL,
    "sliced_customer_rfm": insights_sql.SLICED_CUSTOMER_RFM_SQL,
    "customer_cohort_revenue": insights_sql.CUSTOMER_COHORT_REVENUE_SQL,
    "repeat_purchase_rate": insights_sql.REPEAT_PURCHASE_RATE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = rows_of_spark(getattr(jobs, name)(spark, data_dir))
    want = rows_of_sql(duck(data_dir), CASES[name])
    assert_same_rows(got, want, f"{name} on {folder}")


BUCKETED = ["v_top_customers", "v_customer_rfm", "v_top_products_per_category", "customer_360",
            "at_risk_winback_list", "sort_by_key"]


@pytest.mark.parametrize("name", BUCKETED)
def test_bucketed_ranking_matches_sql(spark, data_root, name):
    """Force the distributed ranking path with a tiny sample and compare with SQL."""
    from ledgerlens.plans import views_sql
    sql = {**views_sql.VIEW_SQL, **CASES}[name]
    data_dir = f"{data_root}/odd"
    spark.conf.set("ledgerlens.ranking.sampleRows", "40")
    spark.conf.set("ledgerlens.ranking.buckets", "7")
    try:
        got = rows_of_spark(getattr(jobs, name)(spark, data_dir))
    finally:
        spark.conf.unset("ledgerlens.ranking.sampleRows")
        spark.conf.unset("ledgerlens.ranking.buckets")
    assert_same_rows(got, rows_of_sql(duck(data_dir), sql), f"{name} bucketed")


def test_empty_selection_keeps_everything(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    wh = load_warehouse(spark, data_dir)
    assert jobs.sliced_kpis(spark, data_dir, {}).first()["total_orders"] == \
        views.kpi_from_lines(views.order_revenue(wh)).first()["total_orders"]
    assert jobs.sliced_monthly_revenue(spark, data_dir, {}).count() == views.monthly_revenue(wh).count()
    assert jobs.sliced_customers_global_rank(spark, data_dir, {}).count() > \
        jobs.sliced_customers_global_rank(spark, data_dir, {"segment": ["Consumer"]}).count()
    assert jobs.sliced_customer_rfm(spark, data_dir, {}).count() > jobs.sliced_customer_rfm(spark, data_dir).count()
    kept = jobs.cross_filter(spark, data_dir, {}).where("table_name = 'order_items'").agg(F.sum("copies")).first()[0]
    assert kept > jobs.cross_filter(spark, data_dir).where("table_name = 'order_items'").agg(F.sum("copies")).first()[0]


def test_ranking_sample_does_not_grow_with_partitions(spark):
    """Many partitions of a large input send no more sort keys to Spark's driver than few."""
    from ledgerlens.operators.ranking import add_rank, asc
    rows = spark.range(0, 24 * 60_000, 1, 24).selectExpr("id", "hash(id) AS value")
    ranked = add_rank(rows, [asc("value"), asc("id")], "position")
    assert ranked.agg(F.count_distinct("position"), F.max("position")).first()[:] == (1_440_000, 1_440_000)


def test_forecast_of_eighteen_months(spark):
    """The trend compares the same six months of both years: 25% more, not a year with half a year."""
    from decimal import Decimal
    lines = [(i, f"o{i}", "p", Decimal(125 if i >= 12 else 100)) for i in range(18)]
    orders = [(f"o{i}", "c", dt.date(2017 + i // 12, 1 + i % 12, 5), 1) for i in range(18)]
    wh = Warehouse(
        regions=spark.createDataFrame([(1, "East")], "region_id int, region_name string"),
        customers=spark.createDataFrame([("c", "C", "Consumer")], "customer_id string, customer_name string, segment string"),
        products=spark.createDataFrame([("p", "P", "x", "y")], "product_id string, product_name string, category string, sub_category string"),
        order_headers=spark.createDataFrame(orders, "order_id string, customer_id string, order_date date, region_id int")
        .selectExpr("*", "order_date AS ship_date", "'' AS ship_mode", "'' AS state", "'' AS city"),
        order_items=spark.createDataFrame(lines, "order_item_id long, order_id string, product_id string, sales decimal(12,4)"))
    found = estimates.monthly_revenue_forecast(wh, horizon=8).orderBy("step").collect()
    assert [r["trend_pct"] for r in found] == [25] * 8
    assert [r["forecast_revenue"] for r in found] == [125.0] * 6 + [156.25] * 2
