"""Slow products and seasons against plain Python; enforced tables pass every rule."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from statistics import fmean

import pytest

from ledgerlens.plans import enforcement, quality, trends, views
from ledgerlens.sources.tables import load_warehouse


def _monthly(wh, *keys):
    """Revenue by group and month number, and the last month, from the line view."""
    found = defaultdict(lambda: defaultdict(Decimal))
    for r in views.order_revenue(wh).select(*keys, "order_date", "sales").collect():
        found[tuple(r[k] for k in keys)][r["order_date"].year * 12 + r["order_date"].month - 1] += r["sales"] or 0
    return found, max(m for months in found.values() for m in months), min(m for months in found.values() for m in months)


def _sales(spark, months):
    """A warehouse, made up for the test, in which each product sells these amounts in months counted from January 2020."""
    wh = {"regions": [(1, "Central")], "customers": [("C1", "Ada", "Consumer")], "products": [], "order_headers": [], "order_items": []}
    for product, amounts in months.items():
        wh["products"].append((product, product, "Furniture", "Tables"))
        for month, amount in amounts.items():
            order = f"{product}-{month}"
            day = dt.date(2020 + month // 12, month % 12 + 1, 5)
            wh["order_headers"].append((order, "C1", day, day, "Same Day", "United States", "Salem", "Oregon", None, 1))
            wh["order_items"].append((len(wh["order_items"]), order, product, None if amount is None else Decimal(amount)))
    from ledgerlens import schema
    from ledgerlens.sources.tables import Warehouse
    return Warehouse(**{name: spark.createDataFrame(rows, schema.WAREHOUSE_SCHEMAS[name]) for name, rows in wh.items()})


def test_gaps_ties_and_months_without_sales(spark):
    wh = _sales(spark, {
        "falling": {0: 9, 8: 50, 9: 40, 10: 30, 11: 20}, "level": {8: 50, 9: 40, 10: 40, 11: 20}, "stopped": {2: 5},
        "gap": {3: 8, 9: 6, 11: 7}, "priceless": {7: None}, "refunded": {8: 4, 9: -3}, "new": {11: 1}, "short": {9: 3, 10: 2, 11: 1}})
    found = {r["product_id"]: r for r in trends.slow_moving_products(wh).collect()}
    assert {k: (r["slow_months"], r["revenue_before"], r["revenue_last_month"], r["last_sold_month"]) for k, r in found.items()} == {
        "falling": (3, 50, 20, dt.date(2020, 12, 1)), "stopped": (9, 5, 0, dt.date(2020, 3, 1)),
        "priceless": (4, 0, 0, dt.date(2020, 8, 1))}
    assert {r["product_id"] for r in trends.slow_moving_products(wh, 2).collect()} == {*found, "short"}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_slow_products_match_a_plain_count(spark, data_root, tables):
    wh = load_warehouse(spark, f"{data_root}/{tables}")
    keys = ["category", "sub_category", "product_id", "product_name"]
    found, last, _ = _monthly(wh, *keys)
    expected = {}
    for product, revenue in found.items():
        run, first = 0, min(revenue)
        while last - run > first:
            now, before = revenue.get(last - run, 0), revenue.get(last - run - 1, 0)
            if not (now < before or now == before == 0):
                break
            run += 1
        if run >= 2:
            expected[product] = (run, revenue.get(last - run, 0), revenue.get(last, 0), max(revenue))
    got = {tuple(r[k] for k in keys): (r["slow_months"], r["revenue_before"], r["revenue_last_month"],
                                      r["last_sold_month"].year * 12 + r["last_sold_month"].month - 1)
           for r in trends.slow_moving_products(wh, 2).collect()}
    assert got == expected and expected


def test_parts_of_a_made_up_series_are_recovered(spark):
    season = [12 * (k == 11) - 12 * (k == 0) for k in range(12)]
    wh = _sales(spark, {"desk": {m: 1000 + 5 * m + season[m % 12] for m in range(48)}})
    rows = trends.seasonal_decomposition(wh).orderBy("month").collect()
    assert len(rows) == 48 and [r["trend"] is None for r in rows] == [m < 6 or m > 41 for m in range(48)]
    for m, r in enumerate(rows):
        assert r["seasonal"] == pytest.approx(season[m % 12])
        if r["trend"] is not None:
            assert r["trend"] == pytest.approx(1000 + 5 * m) and r["remainder"] == pytest.approx(0, abs=1e-9)


def test_seasons_match_plain_means(spark, data_root):
    wh = load_warehouse(spark, f"{data_root}/odd")
    found, last, first = _monthly(wh, "category", "sub_category")
    rows = {(r["category"], r["sub_category"], r["month"].year * 12 + r["month"].month - 1): r
            for r in trends.seasonal_decomposition(wh).collect()}
    assert len(rows) == len(found) * (last - first + 1)
    for series, revenue in found.items():
        trend = {m: float(sum(revenue.get(m + k, 0) for k in range(-5, 6)) * 2 + revenue.get(m - 6, 0) + revenue.get(m + 6, 0)) / 24
                 for m in range(first + 6, last - 5)}
        effects = [fmean(float(revenue.get(m, 0)) - t for m, t in trend.items() if m % 12 == k) for k in range(12)]
        for m in range(first, last + 1):
            row = rows[(*series, m)]
            assert row["trend"] == (pytest.approx(trend[m]) if m in trend else None)
            assert row["seasonal"] == pytest.approx(effects[m % 12] - fmean(effects), abs=1e-6)


def test_enforced_tables_pass_every_rule(spark, data_root, scratch_dir):
    wh = load_warehouse(spark, f"{data_root}/odd")
    found = enforcement.enforce_warehouse_rules(spark, wh, f"{scratch_dir}/a").collect()
    kept = enforcement.enforced_warehouse(spark, f"{scratch_dir}/a")
    assert {r["outcome"] for r in found} == {"invalid", "duplicate", "orphan"}
    assert quality.validation_report(kept).where("not passed").isEmpty()
    rejected = Counter()
    for r in found:
        rejected[r["table_name"]] += r["rows"]
    for name, table in wh.tables().items():
        assert kept.table(name).count() + rejected[name] == table.count(), name
        assert kept.table(name).join(table, table.columns[0], "left_anti").isEmpty()
    assert enforcement.enforce_warehouse_rules(spark, kept, f"{scratch_dir}/b").isEmpty()
