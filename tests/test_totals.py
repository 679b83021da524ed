"""Views built from monthly totals equal those built from the lines, before and after merges."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import rows_of_spark
from ledgerlens.plans import refresh, totals, views
from ledgerlens.sources import sinks
from ledgerlens.sources.tables import load_export, load_warehouse, orders_between


def _rows(df):
    return Counter(rows_of_spark(df))


def _assert_same_views(found, wh):
    for name, build in views.VIEW_BUILDERS.items():
        full = build(wh)
        assert found[name].dtypes == full.dtypes and _rows(found[name]) == _rows(full), name


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_views_from_totals(spark, data_root, tables):
    wh = load_warehouse(spark, f"{data_root}/{tables}")
    _assert_same_views(totals.kpi_views(totals.monthly_totals(wh), wh), wh)
    assert totals.line_count(totals.monthly_totals(wh), wh) == views.order_revenue(wh).count()


def test_no_lines_give_one_row_of_headline_totals(spark, data_root):
    wh = load_warehouse(spark, f"{data_root}/sf0.001")
    empty = wh.with_tables(order_items=wh.order_items.limit(0))
    _assert_same_views(totals.kpi_views(totals.monthly_totals(empty), empty), empty)


def test_only_touched_months_are_summed_anew(spark, data_root, scratch_dir):
    wh = load_warehouse(spark, f"{data_root}/sf0.001")
    dated = wh.order_items.join(wh.order_headers.select("order_id", "order_date"), "order_id")
    line = dated.where("order_date between '2017-03-01' and '2017-03-31'").first()
    moved = wh.order_headers.where("order_date between '2016-05-01' and '2016-05-31'").first()["order_id"]
    changed = wh.with_tables(
        order_items=wh.order_items.withColumn("sales", F.when(F.col("order_item_id") == line["order_item_id"], F.lit(7))
                                              .otherwise(F.col("sales")).cast("decimal(12,4)")),
        order_headers=wh.order_headers.withColumn("order_date", F.when(F.col("order_id") == moved, F.lit(dt.date(2018, 2, 1)))
                                                  .otherwise(F.col("order_date"))),
        customers=wh.customers.withColumn("customer_name", F.upper("customer_name")))
    months = totals.touched_months(wh, changed).checkpoint()
    assert {r["month"] for r in months.collect()} == {totals.NO_MONTH, 201703, 201605, 201802}
    # Marked totals show which months were taken over and which are new.
    before = totals.monthly_totals(wh).checkpoint()
    marked = totals.MonthlyTotals(before.customers.withColumn("state", F.lit("old")), before.products, before.categories)
    kept = totals.refreshed_totals(marked, changed, months).customers
    assert {r["month"] for r in kept.where("state != 'old'").select("month").distinct().collect()} == {201703, 201802, 201605}
    after = totals.refreshed_totals(before, changed, months).write(f"{scratch_dir}/totals")
    _assert_same_views(totals.kpi_views(after, changed), changed)


def test_totals_shuffle_the_lines_once(spark, data_root):
    together = totals.monthly_totals(load_warehouse(spark, f"{data_root}/sf0.001")).together()
    together.collect()
    plan = together._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    lines = [x for x in plan.splitlines() if "ReusedExchange [order_id" in x and ", product_id" in x]
    assert len(lines) == 2


def test_the_line_view_is_not_shuffled_by_product(spark, data_root):
    wh = load_warehouse(spark, f"{data_root}/sf0.01")
    size = wh.products._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # The catalogue is somewhat larger than what Spark sends whole to every task on its own.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(int(size / 1.5)))
    try:
        plan = views.order_revenue(wh)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange hashpartitioning(order_id" in plan and "Exchange hashpartitioning(product_id" not in plan


def test_lines_with_new_ids_are_not_compared(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.001"
    export, stored = load_export(spark, data), load_warehouse(spark, data)
    refresh.kpi_view_changes(spark, export, stored, f"{scratch_dir}/a")
    known = {r[0] for r in stored.order_items.select("order_item_id").collect()}
    compared = {r[0] for r in spark.read.parquet(f"{scratch_dir}/a/compared/after").select("order_item_id").collect()}
    assert compared <= known


def test_changes_bring_a_copy_of_each_view_up_to_date(spark, data_root, scratch_dir):
    export, stored = load_export(spark, f"{data_root}/odd"), load_warehouse(spark, f"{data_root}/odd")
    counts = {r["view_name"]: r for r in refresh.kpi_view_changes(spark, export, stored, f"{scratch_dir}/a").collect()}
    merged = load_warehouse(spark, f"{scratch_dir}/a/tables")
    for name, build in views.VIEW_BUILDERS.items():
        before, after = _rows(build(stored)), _rows(build(merged))
        changes = spark.read.schema(build(stored).withColumn("change", F.lit("")).schema) \
            .parquet(f"{scratch_dir}/a/changes/{name}")
        removed, added = (_rows(changes.where(F.col("change") == x).drop("change")) for x in ("removed", "added"))
        assert removed == before - after and added == after - before, name
        assert tuple(counts[name])[1:] == (before.total(), after.total(), removed.total(), added.total())
    again = refresh.kpi_view_changes(spark, export, merged, f"{scratch_dir}/b",
                                     totals.read_totals(spark, f"{scratch_dir}/a/totals")).collect()
    assert len(again) == 8 and not any(r["rows_removed"] or r["rows_added"] for r in again)


def test_a_refresh_that_stops_before_its_views_changes_nothing(spark, data_root, scratch_dir, monkeypatch):
    data = f"{data_root}/sf0.001"
    args = spark, load_export(spark, data), load_warehouse(spark, data)
    refresh.incremental_dashboard_refresh(*args, f"{scratch_dir}/run=1")
    published = _rows(spark.table("ledgerlens.v_monthly_revenue"))
    with monkeypatch.context() as patch:
        def fail(*args, **more):
            raise RuntimeError("made up for the test")

        patch.setattr(refresh, "kpi_snapshot", fail)
        with pytest.raises(RuntimeError):
            refresh.incremental_dashboard_refresh(args[0], args[1].limit(10), args[2], f"{scratch_dir}/run=2")
    assert sinks.current_run(spark, scratch_dir) == f"{scratch_dir}/run=1"
    assert _rows(spark.table("ledgerlens.v_monthly_revenue")) == published
    assert spark.newSession().table("ledgerlens.v_kpi_summary").count() == 1


def test_a_date_selection_reads_only_its_months(spark, data_root, scratch_dir):
    orders = load_warehouse(spark, f"{data_root}/odd").order_headers
    sinks.write_orders_by_month(orders, f"{scratch_dir}/order_headers.parquet")
    first, last = dt.date(2016, 2, 10), dt.date(2016, 3, 5)
    found = orders_between(spark, scratch_dir, first, last)
    assert _rows(found) == _rows(orders.where(F.col("order_date").between(first, last)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "GreaterThanOrEqual(order_date,2016-02-10)" in plan
