"""Physical plans: every read-only job stays in the JVM, with no Python in the hot path."""

from __future__ import annotations

import re

import pytest

from ledgerlens import jobs

READ_ONLY = [
    "v_order_revenue", "v_monthly_revenue", "v_top_customers", "v_category_performance",
    "v_regional_sales", "v_customer_rfm", "v_top_products_per_category", "v_kpi_summary",
    "top_n_products_per_category", "top_k_customers", "revenue_concentration", "customer_360",
    "at_risk_winback_list", "segment_comparison", "rfm_segment_summary", "rfm_heatmap",
    "region_revenue_share", "category_revenue_share", "quarterly_seasonality",
    "state_monthly_revenue", "region_yearly_growth", "regional_sales_collated",
    "customer_multi_state_report", "shipping_lag_by_mode", "revenue_reconciliation",
    "customer_cohort_revenue", "sliced_kpis", "sliced_monthly_revenue",
    "sliced_customers_global_rank", "sliced_customer_rfm", "cross_filter", "conform_types",
    "parse_dayfirst_dates", "normalize_postal_code", "dedup_export_lines", "product_name_mode",
    "product_name_variants", "map_region_id", "build_customers", "build_products",
    "build_orders", "build_order_items", "load_row_counts", "check_unique_keys",
    "check_not_null", "check_foreign_keys", "check_enum_domains", "check_type_bounds",
    "check_functional_dependencies", "approx_kpi_summary", "approx_monthly_active_customers",
    "approx_order_value_quantiles", "monthly_revenue_forecast",
]

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                    "MapInPandas", "PythonUDF", "FlatMapCoGroupsInPandas")


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_in_plan(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(op in plan for op in PYTHON_OPERATORS), name


def test_slicers_reach_the_scans(spark, data_root):
    df = jobs.sliced_kpis(spark, f"{data_root}/sf0.001",
                          {"segment": ["Consumer"], "category": ["Technology"]})
    plan = df._jdf.queryExecution().executedPlan().toString()
    for column, value in (("segment", "Consumer"), ("category", "Technology")):
        assert re.search(rf"PushedFilters: \[[^\]]*(EqualTo\({column},{value}\)|In\({column})",
                         plan), column


def test_export_copies_are_shuffled_once(spark, data_root):
    plan = jobs.dedup_export_lines(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "max_by" not in plan
