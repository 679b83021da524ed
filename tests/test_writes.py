"""Jobs that write: loads, snapshots, scripts, merges and flat files.

These have no single SQL restatement, so each is checked by a law: a rerun
gives the same output, what is written reads back unchanged, or a round trip
rebuilds its input.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import duck, rows_of_spark, rows_of_sql
from ledgerlens import jobs
from ledgerlens.plans import estimates, load, load_sql, refresh, views
from ledgerlens.sources import sinks
from ledgerlens.sources.tables import (load_export, load_warehouse, read_export_csv, region_seed,
                                       warehouse_from_frames)
from test_golden import GOLDEN_CSV


def _multiset(df):
    return Counter(rows_of_spark(df))


def test_export_to_warehouse_counts_and_rerun(spark, data_root, scratch_dir):
    # The clean table set: no tied copies, so two builds pick the same rows.
    export = load_export(spark, f"{data_root}/sf0.01")
    target = f"{scratch_dir}/wh"
    first = dict(refresh.export_to_warehouse(spark, export, target).collect())
    tables = load_warehouse(spark, f"{target}/tables")
    snapshot = {name: _multiset(df) for name, df in tables.tables().items()}
    items_before = tables.order_items.count()
    assert first["order_export"] == export.count()
    assert first["order_items"] + first["rejected"] == first["order_export"]
    assert first["regions"] == 4
    frames = load.build_warehouse_frames(export)
    assert _multiset(tables.customers) == _multiset(frames["customers"].select(*tables.customers.columns))
    second = dict(refresh.export_to_warehouse(spark, export, f"{scratch_dir}/wh2").collect())
    assert first == second
    again = load_warehouse(spark, f"{scratch_dir}/wh2/tables")
    for name, df in again.tables().items():
        if name in ("customers", "products", "order_headers"):
            # Keys are unique after the load, so a rerun rebuilds the same rows.
            assert _multiset(df) == snapshot[name], name
    assert again.order_items.count() == items_before


def test_kpi_snapshot_reads_back(spark, data_root, scratch_dir):
    wh = load_warehouse(spark, f"{data_root}/sf0.001")
    counts = dict(refresh.kpi_snapshot(spark, wh, f"{scratch_dir}/kpi").collect())
    for name, build in views.VIEW_BUILDERS.items():
        stored = spark.read.parquet(f"{scratch_dir}/kpi/{name}")
        view = build(wh)
        assert [(f.name, f.dataType) for f in stored.schema] == \
            [(f.name, f.dataType) for f in view.schema], name
        assert counts[name] == stored.count()
        assert _multiset(stored) == _multiset(view), name


def test_publish_kpi_views(spark, data_root):
    wh = load_warehouse(spark, f"{data_root}/sf0.001")
    counts = dict(refresh.publish_kpi_views(spark, wh).collect())
    assert set(counts) == set(views.VIEW_BUILDERS)
    assert spark.sql("SELECT count(*) FROM v_monthly_revenue").first()[0] == \
        counts["v_monthly_revenue"]


def _golden_warehouse(spark, tmp_path, csv_text=GOLDEN_CSV):
    path = os.path.join(tmp_path, "export.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(csv_text)
    frames = load.build_warehouse_frames(read_export_csv(spark, path))
    return warehouse_from_frames(regions=region_seed(spark), **frames)


def test_insert_script_format(spark, tmp_path):
    wh = _golden_warehouse(spark, str(tmp_path))
    script = sinks.insert_script(wh.tables(), batch_size=5)
    rows = {(r["table_name"], r["batch_no"]): r for r in script.collect()}
    assert sorted(k for k in rows if k[0] == "order_items") == [
        ("order_items", 1), ("order_items", 2), ("order_items", 3)]
    assert [rows[("order_items", b)]["rows_in_batch"] for b in (1, 2, 3)] == [5, 5, 2]
    first = rows[("customers", 1)]["statement"]
    assert first.startswith(
        "INSERT INTO `customers` (`customer_id`, `customer_name`, `segment`) VALUES\n"
        "    ('C1', 'Ada Reed', 'Consumer'),\n    ('C2', 'Bo O''Neil', 'Corporate'),\n")
    assert first.endswith(";\n")
    orders = rows[("orders", 1)]["statement"]
    assert "('O-04', 'C3', '2021-12-15', '2021-12-18', 'Second Class', 'United States', " \
           "'Barre', 'Vermont', NULL, 2)" in orders
    products = "".join(r["statement"] for k, r in rows.items() if k[0] == "products")
    assert "('P4', 'Cable A\\\\B', 'Technology', 'Phones')" in products
    items = rows[("order_items", 1)]["statement"]
    assert "(2, 'O-01', 'P3', 50.0050)" in items


def test_export_to_insert_script_batches(spark, data_root):
    statements = jobs.export_to_insert_script(spark, f"{data_root}/sf0.001")
    sizes = statements.groupBy("table_name").agg(F.sum("rows_in_batch").alias("rows"),
                                                 F.max("rows_in_batch").alias("largest"),
                                                 F.count("*").alias("batches")).collect()
    frames = load.build_warehouse_frames(load_export(spark, f"{data_root}/sf0.001"))
    expected = {"customers": frames["customers"].count(), "products": frames["products"].count(),
                "orders": frames["order_headers"].count(),
                "order_items": frames["order_items"].count()}
    for row in sizes:
        assert row["rows"] == expected[row["table_name"]]
        assert row["largest"] <= 500
        assert row["batches"] == -(-row["rows"] // 500)


def test_flatten_then_load_round_trip(spark, tmp_path):
    # One spelling per product, so the round trip law applies.
    text = GOLDEN_CSV.replace('"Desk, 48"" oak"', "Oak desk").replace("Handset A", "Handset Z")
    wh = _golden_warehouse(spark, str(tmp_path), text)
    flat_dir = os.path.join(str(tmp_path), "flat")
    sinks.write_flat_export(refresh.warehouse_to_flat_export(wh), flat_dir)
    frames = load.build_warehouse_frames(read_export_csv(spark, flat_dir))
    for name in ("customers", "products", "order_headers", "order_items"):
        cols = wh.table(name).columns
        assert _multiset(frames[name].select(*cols)) == _multiset(wh.table(name)), name


def test_incremental_merge_counts_and_idempotence(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    export = load_export(spark, data_dir)
    stored = load_warehouse(spark, data_dir)
    report = {r["table_name"]: r for r in
              refresh.warehouse_incremental_merge(spark, export, stored, f"{scratch_dir}/m1").collect()}
    merged = {name: spark.read.parquet(f"{scratch_dir}/m1/tables/{name}.parquet")
              for name, _ in refresh.MERGE_TABLES}
    for name, key in refresh.MERGE_TABLES:
        row = report[name]
        assert merged[name].count() == row["rows_after"]
        assert row["rows_before"] == stored.table(name).count()
    again = stored.with_tables(**merged)
    report2 = {r["table_name"]: r for r in
               refresh.warehouse_incremental_merge(spark, export, again, f"{scratch_dir}/m2").collect()}
    for name, _ in refresh.MERGE_TABLES:
        second = spark.read.parquet(f"{scratch_dir}/m2/tables/{name}.parquet")
        assert _multiset(second) == _multiset(merged[name]), name
        assert report2[name]["rows_inserted"] == 0


def test_sketch_estimates_within_bounds(spark, data_root):
    wh = load_warehouse(spark, f"{data_root}/sf0.1")
    exact = views.kpi_summary(wh).first()
    est = estimates.approx_kpi_summary(wh).first()
    for e, x in (("est_orders", "total_orders"), ("est_customers", "total_customers"),
                 ("est_products", "total_products")):
        assert abs(est[e] - exact[x]) <= 0.03 * exact[x]
    assert est["total_revenue"] == exact["total_revenue"]
    monthly = {(r["order_year"], r["order_month"]): r["active_customers"]
               for r in views.monthly_revenue(wh).collect()}
    for r in estimates.approx_monthly_active_customers(wh).collect():
        exact_n = monthly[(r["order_year"], r["order_month"])]
        assert abs(r["est_active_customers"] - exact_n) <= 0.03 * exact_n


def test_quantiles_rank_error(spark, data_root):
    wh = load_warehouse(spark, f"{data_root}/sf0.01")
    orders = views.order_revenue(wh).groupBy("order_id", "segment") \
        .agg(F.sum("sales").alias("v")).where("v IS NOT NULL").collect()
    values = {}
    for r in orders:
        values.setdefault(r["segment"], []).append(float(r["v"]))
    for r in estimates.approx_order_value_quantiles(wh).collect():
        seg = values[r["segment"]]
        at_or_below = sum(1 for v in seg if v <= r["value_at_p"])
        assert r["orders"] == len(seg)
        assert abs(at_or_below - r["p"] * len(seg)) <= 0.01 * len(seg) + 1


def test_kmeans_assigns_every_customer_once(spark, data_root):
    wh = load_warehouse(spark, f"{data_root}/sf0.01")
    first = estimates.rfm_kmeans_segments(wh)
    customers = views.top_customers(wh).count()
    assert first.count() == customers
    assert first.select("customer_id", "customer_name", "segment").distinct().count() == customers
    clusters = sorted(r[0] for r in first.select("cluster").distinct().collect())
    assert clusters == [1, 2, 3, 4, 5]
    second = estimates.rfm_kmeans_segments(wh)
    assert _multiset(first.select("customer_id", "cluster")) == \
        _multiset(second.select("customer_id", "cluster"))


def test_forecast_uses_last_years_month(spark, data_root):
    wh = load_warehouse(spark, f"{data_root}/sf0.01")
    forecast = estimates.monthly_revenue_forecast(wh, horizon=6).collect()
    regions = {r["region_name"] for r in views.regional_sales(wh).collect()}
    assert {r["region_name"] for r in forecast} == regions
    assert len(forecast) == 6 * len(regions)
    history = {(r["region_name"], r["order_year"], r["order_month"]): r["revenue"]
               for r in views.order_revenue(wh).groupBy("region_name", "order_year", "order_month")
               .agg(F.sum("sales").alias("revenue")).collect()}
    for r in forecast:
        assert r["base_revenue"] == history.get((r["region_name"], r["order_year"] - 1,
                                                  r["order_month"]))


def test_quarantine_and_validation_write_their_rows(spark, data_root, scratch_dir):
    from ledgerlens.plans import quality
    data_dir = f"{data_root}/odd"
    export = load_export(spark, data_dir)
    quality.split_quarantine(export, f"{scratch_dir}/clean", f"{scratch_dir}/quarantined")
    verdicts = quality.export_quarantine(export)
    assert spark.read.parquet(f"{scratch_dir}/clean").count() == verdicts.where("is_clean").count()
    assert spark.read.parquet(f"{scratch_dir}/quarantined").count() == \
        verdicts.where("NOT is_clean").count()
    wh = load_warehouse(spark, data_dir)
    failed = quality.validation_report(wh).where("NOT passed").collect()
    quality.write_offending_rows(wh, failed, f"{scratch_dir}/offending")
    for row in failed:
        rows = quality.read_offending_rows(spark, f"{scratch_dir}/offending", row["check"],
                                           row["table_name"], row["column_name"])
        assert rows.count() == row["violations"]


def test_dedup_matches_sql_on_sf001(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = rows_of_spark(jobs.dedup_export_lines(spark, data_dir))
    assert Counter(got) == Counter(rows_of_sql(duck(data_dir), load_sql.DEDUP_EXPORT_LINES_SQL))


def test_writers_never_replace_existing_output(spark, data_root, scratch_dir):
    wh = load_warehouse(spark, f"{data_root}/sf0.001")
    refresh.kpi_snapshot(spark, wh, f"{scratch_dir}/k")
    with pytest.raises(Exception):
        refresh.kpi_snapshot(spark, wh, f"{scratch_dir}/k")
    assert sinks.fresh_folder(scratch_dir) != sinks.fresh_folder(scratch_dir)


def test_load_row_counts_match_the_written_load(spark, data_root, scratch_dir):
    export = load_export(spark, f"{data_root}/odd")
    written = dict(refresh.export_to_warehouse(spark, export, f"{scratch_dir}/w").collect())
    counted = dict(load.load_row_counts(export).collect())
    assert counted == {k: v for k, v in written.items() if k != "regions"}


def test_dashboard_refresh_changes_nothing_the_second_time(spark, data_root, scratch_dir):
    export, stored = load_export(spark, f"{data_root}/odd"), load_warehouse(spark, f"{data_root}/odd")
    first = refresh.incremental_dashboard_refresh(spark, export, stored, f"{scratch_dir}/run=1").collect()
    assert any(r["revenue_change"] for r in first)
    assert sinks.current_run(spark, scratch_dir) == f"{scratch_dir}/run=1"
    current = refresh.current_warehouse(spark, scratch_dir)
    # A replaced line has the amount that the export gives it.
    line = load.build_order_items(load.split_kept_rejected(load.latest_copy_per_line(export))[0]).first()
    assert current.order_items.where(F.col("order_item_id") == line["order_item_id"]).first()["sales"] == line["sales"]
    counts = refresh.warehouse_incremental_merge(spark, export, current, f"{scratch_dir}/merge").collect()
    assert all(r["rows_inserted"] == 0 for r in counts)
    second = refresh.incremental_dashboard_refresh(spark, export, current, f"{scratch_dir}/run=2").collect()
    assert not any(r["revenue_change"] for r in second)
    assert spark.table("ledgerlens.v_kpi_summary").count() == 1


def test_a_stopped_run_is_never_current(spark, scratch_dir):
    assert sinks.current_run(spark, scratch_dir) is None
    for run in ("run=1", "run=2"):
        spark.range(3).write.parquet(f"{scratch_dir}/{run}/tables/x.parquet")
    sinks.mark_complete(spark, f"{scratch_dir}/run=1")
    assert sinks.current_run(spark, scratch_dir) == f"{scratch_dir}/run=1"


def test_csv_keeps_empty_text_apart_from_missing(spark, data_root, tmp_path):
    export = load_export(spark, f"{data_root}/sf0.001").limit(2) \
        .withColumn("city", F.lit("")).withColumn("state", F.lit(None).cast("string"))
    export.drop("extracted_at").write.option("header", True).csv(f"{tmp_path}/flat")
    for keep, city in ((True, ""), (False, None)):
        row = read_export_csv(spark, f"{tmp_path}/flat", keep_empty=keep).first()
        assert (row["city"], row["state"]) == (city, None)


def test_sorted_lines_read_back_in_order_from_many_files(spark, data_root):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lines = jobs.sort_by_key(spark, f"{data_root}/sf0.001")
        assert len(lines.inputFiles()) >= 8
        rows = [(r["position"], r["order_item_id"]) for r in lines.collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert [p for p, _ in rows] == list(range(1, len(rows) + 1))
    assert [i for _, i in rows] == sorted(i for _, i in rows)


@pytest.mark.parametrize("job", ["warehouse_incremental_merge", "export_to_warehouse"])
def test_lines_are_kept_by_column(spark, data_root, monkeypatch, job):
    def fail(*args):
        raise AssertionError("a checkpoint holds whole rows, and every table would read all columns of them")

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", fail)
    assert getattr(jobs, job)(spark, f"{data_root}/sf0.001").count()


def test_only_repeated_lines_are_gathered_whole(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.01"
    export = load_export(spark, data)
    refresh.warehouse_incremental_merge(spark, export, load_warehouse(spark, data), scratch_dir + "/merge")
    repeated = export.groupBy("row_id").count().where("count > 1").count()
    assert 0 < repeated == spark.read.parquet(f"{scratch_dir}/merge/incoming/lines").count()


def test_incoming_rows_are_written_once(spark, data_root, scratch_dir):
    data = f"{data_root}/sf0.001"
    export = load_export(spark, data)
    refresh.warehouse_incremental_merge(spark, export, load_warehouse(spark, data), scratch_dir + "/merge")
    assert not sinks.path_exists(spark, f"{scratch_dir}/merge/incoming/order_items")
    incoming = spark.read.parquet(f"{scratch_dir}/merge/tables/order_items.parquet").where("incoming = 'true'")
    assert incoming.count() == load.split_kept_rejected(load.latest_copy_per_line(export))[0].count()
