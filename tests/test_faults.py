"""Planted faults in the twelve-line fixture: each check must find its own.

The fixture and every change below are made up for the test.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import insights, load, quality, views
from ledgerlens.sources.tables import damaged_records, read_export_csv, region_seed, warehouse_from_frames
from test_golden import GOLDEN_CSV

HEADER, *LINES = GOLDEN_CSV.strip("\n").split("\n")


def _warehouse(spark, tmp_path, lines, extra_orders=()):
    path = os.path.join(str(tmp_path), "export.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join([HEADER] + list(lines)) + "\n")
    export = read_export_csv(spark, path)
    frames = load.build_warehouse_frames(export)
    wh = warehouse_from_frames(regions=region_seed(spark), **frames)
    if extra_orders:
        extra = spark.createDataFrame(list(extra_orders), wh.order_headers.schema)
        wh = wh.with_tables(order_headers=wh.order_headers.unionByName(extra))
    return wh, export


def _replace(line_no, old, new):
    lines = list(LINES)
    assert old in lines[line_no - 1]
    lines[line_no - 1] = lines[line_no - 1].replace(old, new, 1)
    return lines


def test_repeated_row_id_is_a_duplicate_key(spark, tmp_path):
    lines = list(LINES) + [LINES[0]]
    wh, _ = _warehouse(spark, tmp_path, lines)
    found = quality.check_unique_keys(wh).collect()
    assert [(r["table_name"], r["key_value"], r["occurrences"], r["identical"]) for r in found] == \
        [("order_items", "1", 2, True)]


def test_unknown_region_gives_a_null_id(spark, tmp_path):
    wh, _ = _warehouse(spark, tmp_path, _replace(3, ",East,", ",North,"))
    nulls = {(r["table_name"], r["column_name"]): r["null_rows"]
             for r in quality.check_not_null(wh).collect()}
    assert nulls[("order_headers", "region_id")] == 1


def test_missing_product_is_an_orphan(spark, tmp_path):
    wh, _ = _warehouse(spark, tmp_path, LINES)
    wh = wh.with_tables(products=wh.products.where(F.col("product_id") != "P2"))
    orphans = quality.check_foreign_keys(wh).collect()
    assert [(r["child"], r["value"], r["child_rows"]) for r in orphans] == \
        [("order_items.product_id", "P2", 1)]
    assert views.order_revenue(wh).count() == 11
    assert str(views.kpi_summary(wh).first()["total_revenue"]) == "815.13"
    c2 = [r for r in views.top_customers(wh).collect() if r["customer_id"] == "C2"]
    assert c2 and str(c2[0]["lifetime_value"]) == "200.0000"


def test_segment_outside_the_domain(spark, tmp_path):
    wh, _ = _warehouse(spark, tmp_path, _replace(3, "Corporate", "Wholesale"))
    found = quality.check_enum_domains(wh).collect()
    assert [(r["column_name"], r["value"], r["rows"]) for r in found] == [("segment", "Wholesale", 1)]


def test_overlong_customer_id(spark, tmp_path):
    lines = [line.replace(",C1,", ",C1234567890,") for line in LINES]
    wh, _ = _warehouse(spark, tmp_path, lines)
    found = quality.check_type_bounds(wh).collect()
    assert {(r["table_name"], r["column_name"], r["worst"]) for r in found} == {
        ("customers", "customer_id", "11"), ("order_headers", "customer_id", "11")}


def test_order_geography_that_varies(spark, tmp_path):
    wh, export = _warehouse(spark, tmp_path, _replace(2, ",Oregon,", ",Idaho,"))
    found = quality.check_functional_dependencies(export).collect()
    assert [(r["rule"], r["key_value"], r["variants"]) for r in found] == [("order", "O-01", 2)]
    states = {r["order_id"]: r["state"] for r in wh.order_headers.collect()}
    assert states["O-01"] == "Oregon"


def test_impossible_date_is_rejected(spark, tmp_path):
    wh, export = _warehouse(spark, tmp_path, _replace(7, "01/02/2022", "31/02/2022"))
    kept, rejected = load.split_kept_rejected(export)
    assert [r["row_id"] for r in rejected.collect()] == [7]
    assert wh.order_items.count() == 11


def test_postal_code_forms(spark, tmp_path):
    lines = _replace(3, ",1852,", ",1852.0,")
    lines[0] = lines[0].replace(",97301,", ",123456,")
    wh, _ = _warehouse(spark, tmp_path, lines)
    postal = {r["order_id"]: r["postal_code"] for r in wh.order_headers.collect()}
    assert postal["O-01"] == "123456" and postal["O-02"] == "01852"


def test_order_without_lines_moves_recency_only(spark, tmp_path):
    import datetime as dt
    wh, _ = _warehouse(spark, tmp_path, LINES)
    before = {r["customer_id"]: r["recency_days"] for r in views.customer_rfm(wh).collect()}
    kpis = views.kpi_summary(wh).first()
    late = ("O-99", "C1", dt.date(2022, 5, 10), dt.date(2022, 5, 12), "Standard Class",
            "United States", "Salem", "Oregon", "97301", 4)
    wh2, _ = _warehouse(spark, tmp_path, LINES, extra_orders=[late])
    after = {r["customer_id"]: r["recency_days"] for r in views.customer_rfm(wh2).collect()}
    assert all(after[c] == before[c] + 10 for c in before)
    assert views.kpi_summary(wh2).first() == kpis


def test_state_spelled_in_capitals(spark, tmp_path):
    wh, _ = _warehouse(spark, tmp_path, _replace(12, ",Oregon,", ",OREGON,"))
    binary = {(r["region_name"], r["state"]) for r in views.regional_sales(wh).collect()}
    collated = {(r["region_name"], r["state"]) for r in insights.regional_sales_collated(wh).collect()}
    assert ("West", "Oregon") in binary and ("West", "OREGON") in binary
    assert ("West", "OREGON") in collated and ("West", "Oregon") not in collated


def test_records_with_missing_or_extra_fields_are_set_apart(spark, tmp_path):
    short, long = LINES[1].rsplit(",", 2)[0], LINES[2] + ",,"
    unclosed = LINES[3].rsplit(",", 3)[0] + ',"half a name,1.5'
    path = os.path.join(str(tmp_path), "export.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join([HEADER, LINES[0], short, long, unclosed, *LINES[4:]]) + "\n")
    found = damaged_records(spark, path).collect()
    assert sorted(r["record"] for r in found) == sorted([short, long, unclosed])
    assert {r["reason"] for r in found} == {"wrong_field_count"}
    kept = read_export_csv(spark, path, skip_damaged=True)
    assert kept.count() == len(LINES) - 3
    whole = {r["row_id"]: r for r in read_export_csv(spark, path).collect()}
    assert all(whole[r["row_id"]] == r for r in kept.collect())
