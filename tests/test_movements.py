"""Analyses of movements against SQL, recomputation and their own definitions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from ledgerlens.plans import load, movements, views
from ledgerlens.plans.movements_sql import MOVEMENTS_SQL
from ledgerlens.sources.tables import load_export, load_warehouse


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", MOVEMENTS_SQL)
def test_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = getattr(movements, name)(load_warehouse(spark, data_dir))
    con = duck(data_dir)
    assert got.columns == [d[0] for d in con.execute(MOVEMENTS_SQL[name]).description]
    assert_same_rows(rows_of_spark(got), rows_of_sql(con, MOVEMENTS_SQL[name]), f"{name} on {folder}")


def test_restatements_match_a_reading_at_each_month_end(spark, data_root):
    export = load_export(spark, f"{data_root}/sf0.001")
    found = {(r["order_month"], r["known_month"]): (r["line_items"], r["revenue"], r["revenue_change"])
             for r in movements.revenue_restatements(export).collect()}
    ends = sorted({k for _, k in found})
    expected, before = {}, {}
    for month in ends:
        known = load.conform_types(load.latest_copy_per_line(
            export.where(F.trunc(F.col("extracted_at").cast("date"), "month") <= F.lit(month)))).dropna(subset=["order_date"])
        now = {r[0]: (r[1], r[2]) for r in known.groupBy(F.trunc("order_date", "month")).agg(
            F.count(F.lit(1)), F.coalesce(F.sum("sales"), F.lit(0))).collect()}
        expected |= {(m, month): (n, s, s - before.get(m, (0, 0))[1]) for m, (n, s) in now.items()}
        before = now
    assert len(ends) > 1 and found == expected


def test_segment_migration_ends_at_the_current_view(spark, data_root):
    wh = load_warehouse(spark, f"{data_root}/odd")
    rows = movements.rfm_segment_migration(wh).collect()
    last = max(r["order_year"] for r in rows)
    current = {r[0]: r[1] for r in views.customer_rfm(wh).groupBy("rfm_segment").count().collect()}
    found: dict[str, int] = {}
    for r in rows:
        if r["order_year"] == last:
            found[r["current_label"]] = found.get(r["current_label"], 0) + r["customers"]
    assert found == current
    first = min(r["order_year"] for r in rows)
    assert all(r["previous_label"] is None for r in rows if r["order_year"] == first)


def test_repurchase_estimates_rank_buyers_first(spark, data_root):
    rows = movements.repurchase_propensity(load_warehouse(spark, f"{data_root}/sf0.01")).collect()
    tested = [r for r in rows if r["backtest_probability"] is not None]
    assert all(0 <= r["next_probability"] <= 1 for r in rows) and len({r["customer_id"] for r in rows}) == len(rows)
    assert all((r["bought_again"] is None) == (r["backtest_probability"] is None) for r in rows)
    bought = [r["backtest_probability"] for r in tested if r["bought_again"]]
    others = [r["backtest_probability"] for r in tested if not r["bought_again"]]
    wins = sum((a > b) + (a == b) / 2 for a in bought for b in others)
    assert wins / (len(bought) * len(others)) > 0.55
    mean = sum(r["backtest_probability"] for r in tested) / len(tested)
    assert abs(mean - len(bought) / len(tested)) < 0.15


def test_repurchase_of_a_single_order(spark, data_root):
    wh = load_warehouse(spark, f"{data_root}/sf0.001")
    one = wh.order_headers.limit(1).withColumn("order_date", F.lit(dt.date(2018, 1, 1)))
    assert movements.repurchase_propensity(wh.with_tables(order_headers=one)).count() == 1


def test_restated_months_do_not_depend_on_the_time_zone(spark, data_root):
    found = {}
    for zone in ("America/Los_Angeles", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found[zone] = sorted(map(tuple, movements.revenue_restatements(load_export(spark, f"{data_root}/sf0.001")).collect()))
    assert found["UTC"] == found["America/Los_Angeles"]
