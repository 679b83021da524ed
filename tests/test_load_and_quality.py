"""Export cleaning, table building and quality checks against DuckDB SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from ledgerlens import jobs
from ledgerlens.plans import load_sql, quality_sql

CASES = {
    "parse_dayfirst_dates": load_sql.PARSE_DAYFIRST_DATES_SQL,
    "normalize_postal_code": load_sql.NORMALIZE_POSTAL_CODE_SQL,
    "map_region_id": load_sql.MAP_REGION_ID_SQL,
    "conform_types": load_sql.CONFORM_TYPES_SQL,
    "dedup_export_lines": load_sql.DEDUP_EXPORT_LINES_SQL,
    "product_name_mode": load_sql.PRODUCT_NAME_MODE_SQL,
    "product_name_variants": load_sql.PRODUCT_NAME_VARIANTS_SQL,
    "build_customers": load_sql.BUILD_CUSTOMERS_SQL,
    "build_products": load_sql.BUILD_PRODUCTS_SQL,
    "build_orders": load_sql.BUILD_ORDERS_SQL,
    "build_order_items": load_sql.BUILD_ORDER_ITEMS_SQL,
    "check_unique_keys": quality_sql.CHECK_UNIQUE_KEYS_SQL,
    "check_not_null": quality_sql.CHECK_NOT_NULL_SQL,
    "check_foreign_keys": quality_sql.CHECK_FOREIGN_KEYS_SQL,
    "check_enum_domains": quality_sql.CHECK_ENUM_DOMAINS_SQL,
    "check_type_bounds": quality_sql.CHECK_TYPE_BOUNDS_SQL,
    "check_functional_dependencies": quality_sql.CHECK_FUNCTIONAL_DEPENDENCIES_SQL,
    "validate_warehouse": quality_sql.VALIDATE_WAREHOUSE_SQL,
    "export_quarantine": quality_sql.EXPORT_QUARANTINE_SQL,
    "customer_multi_state_report": quality_sql.CUSTOMER_MULTI_STATE_REPORT_SQL,
}


# "First row per key" picks where copies may tie on the deciding column and
# still differ; any tied copy is a valid answer.
TIE_CASES = {"dedup_export_lines": 0, "build_customers": 0, "build_products": 0,
             "build_orders": 0}


def _assert_valid_picks(got, candidates, key_index, label):
    got_keys = sorted(r[key_index] for r in got)
    cand_keys = sorted({r[key_index] for r in candidates})
    assert got_keys == cand_keys, f"{label}: keys differ or repeat"
    allowed = set(candidates)
    bad = [r for r in got if r not in allowed]
    assert not bad, f"{label}: rows not among the tied copies: {bad[:3]}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(CASES))
def test_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = rows_of_spark(getattr(jobs, name)(spark, data_dir))
    if name in TIE_CASES:
        candidates = rows_of_sql(duck(data_dir), CASES[name].replace("row_number()", "rank()"))
        _assert_valid_picks(got, candidates, TIE_CASES[name], f"{name} on {folder}")
        if folder == "sf0.01":
            assert_same_rows(got, rows_of_sql(duck(data_dir), CASES[name]), name)
        return
    want = rows_of_sql(duck(data_dir), CASES[name])
    assert_same_rows(got, want, f"{name} on {folder}")


def test_not_null_covers_every_required_column(spark, data_root):
    assert jobs.check_not_null(spark, f"{data_root}/sf0.001").count() == 22


def test_validation_report_has_every_rule(spark, data_root):
    report = jobs.validate_warehouse(spark, f"{data_root}/sf0.001")
    assert report.count() == 6 + 22 + 4 + 3 + 14 + 3
