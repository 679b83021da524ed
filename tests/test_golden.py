"""A twelve-line export, read as CSV, loaded and run through every view.

The rows are made up for this test. They cover what the shared tables do
not: a missing month, a month with zero revenue, revenue ties, a product
spelled two ways, quoting with commas and doubled quotes, a backslash, an
accented name, an unpadded and a missing postal code. The expected values
were worked out by hand from the view definitions.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from ledgerlens.plans import load, views
from ledgerlens.sources.tables import read_export_csv, region_seed, warehouse_from_frames

# Made-up export lines for the test.
GOLDEN_CSV = '''Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales
1,O-01,03/11/2021,07/11/2021,Standard Class,C1,Ada Reed,Consumer,United States,Salem,Oregon,97301,West,P1,Furniture,Tables,"Desk, 48"" oak",100.0000
2,O-01,03/11/2021,07/11/2021,Standard Class,C1,Ada Reed,Consumer,United States,Salem,Oregon,97301,West,P3,Technology,Phones,Handset Z,50.0050
3,O-02,9/11/2021,9/11/2021,Same Day,C2,Bo O'Neil,Corporate,United States,Lowell,Massachusetts,1852,East,P2,Furniture,Chairs,Stool,200.0000
4,O-03,30/12/2021,02/01/2022,First Class,C1,Ada Reed,Consumer,United States,Austin,Texas,73301,Central,P1,Furniture,Tables,Oak desk,60.0000
5,O-03,30/12/2021,02/01/2022,First Class,C1,Ada Reed,Consumer,United States,Austin,Texas,73301,Central,P1,Furniture,Tables,Oak desk,40.0000
6,O-04,15/12/2021,18/12/2021,Second Class,C3,Cy Núñez,Corporate,United States,Barre,Vermont,,East,P4,Technology,Phones,Cable A\\B,200.0000
7,O-05,01/02/2022,05/02/2022,Standard Class,C4,Di Park,Home Office,United States,Tampa,Florida,33601,South,P5,Office Supplies,Paper,Notepad,0.0000
8,O-06,10/03/2022,14/03/2022,Standard Class,C5,Ed Voss,Corporate,United States,Albany,New York,12201,East,P3,Technology,Phones,Handset A,30.0000
9,O-07,12/03/2022,16/03/2022,Standard Class,C6,Flo Wu,Consumer,United States,Salem,Oregon,97301,West,P6,Office Supplies,Art,Marker,10.1250
10,O-08,20/04/2022,22/04/2022,Second Class,C7,Gil Roy,Home Office,United States,Reno,Nevada,89501,West,P4,Technology,Phones,Cable A\\B,150.0000
11,O-09,25/04/2022,29/04/2022,Standard Class,C7,Gil Roy,Home Office,United States,Reno,Nevada,89501,West,P4,Technology,Phones,Cable A\\B,150.0000
12,O-10,30/04/2022,04/05/2022,Standard Class,C7,Gil Roy,Home Office,United States,Salem,Oregon,97301,West,P5,Office Supplies,Paper,Notepad,25.0000
'''


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    path = os.path.join(folder, "export.csv")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(GOLDEN_CSV)
    export = read_export_csv(spark, path)
    frames = load.build_warehouse_frames(export)
    return warehouse_from_frames(regions=region_seed(spark), **frames)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_normalization(golden):
    assert golden.customers.count() == 7
    assert golden.order_headers.count() == 10
    assert golden.order_items.count() == 12
    names = dict(_rows(golden.products, "product_id", "product_name"))
    assert names["P1"] == "Oak desk" and names["P3"] == "Handset Z" and names["P4"] == "Cable A\\B"
    postal = dict(_rows(golden.order_headers, "order_id", "postal_code"))
    assert postal["O-02"] == "01852" and postal["O-04"] is None
    customers = dict(_rows(golden.customers, "customer_id", "customer_name"))
    assert customers["C2"] == "Bo O'Neil" and customers["C3"] == "Cy Núñez"


def test_order_revenue(golden):
    wide = views.order_revenue(golden)
    assert wide.count() == 12
    lags = dict(_rows(wide, "order_id", "days_to_ship"))
    assert lags["O-02"] == 0 and lags["O-03"] == 3


def test_kpi_summary(golden):
    row = views.kpi_summary(golden).first()
    assert tuple(row) == (D("1015.13"), 10, 7, 6, D("101.51"), dt.date(2021, 11, 3),
                          dt.date(2022, 4, 30))


def test_monthly_revenue(golden):
    got = _rows(views.monthly_revenue(golden), "month_start", "monthly_revenue", "order_count",
                "active_customers", "avg_order_value", "prev_month_revenue", "mom_growth_pct")
    assert got == [
        ("2021-11-01", D("350.0050"), 2, 2, D("175.00250000"), None, None),
        ("2021-12-01", D("300.0000"), 2, 2, D("150.00000000"), D("350.0050"), D("-14.29")),
        ("2022-02-01", D("0.0000"), 1, 1, D("0E-8"), D("300.0000"), D("-100.00")),
        ("2022-03-01", D("40.1250"), 2, 2, D("20.06250000"), D("0.0000"), None),
        ("2022-04-01", D("325.0000"), 3, 1, D("108.33333333"), D("40.1250"), D("709.97")),
    ]


def test_top_customers_and_rfm(golden):
    top = {r["customer_id"]: r for r in views.top_customers(golden).collect()}
    rfm = {r["customer_id"]: r for r in views.customer_rfm(golden).collect()}
    expected = {
        "C1": (2, "250.0050", "62.50", "125.00", 2, 1, 121, "250.01", "244", "Potential"),
        "C2": (1, "200.0000", "200.00", "200.00", 3, 1, 172, "200.00", "112", "Hibernating"),
        "C3": (1, "200.0000", "200.00", "200.00", 3, 1, 136, "200.00", "113", "At Risk"),
        "C4": (1, "0.0000", "0.00", "0.00", 7, 2, 88, "0.00", "221", "At Risk"),
        "C5": (1, "30.0000", "30.00", "30.00", 5, 2, 51, "30.00", "322", "At Risk"),
        "C6": (1, "10.1250", "10.13", "10.13", 6, 2, 49, "10.13", "431", "Potential"),
        "C7": (3, "325.0000", "108.33", "108.33", 1, 1, 0, "325.00", "555", "Champions"),
    }
    for cid, want in expected.items():
        t, r = top[cid], rfm[cid]
        got = (t["total_orders"], str(t["lifetime_value"]), str(t["avg_line_value"]),
               str(t["avg_order_value"]), t["overall_rank"], t["rank_within_segment"],
               r["recency_days"], str(r["monetary"]), r["rfm_cell"], r["rfm_segment"])
        assert got == want, cid


def test_category_performance(golden):
    got = _rows(views.category_performance(golden), "category", "sub_category",
                "orders_containing", "line_items_sold", "revenue", "avg_line_value",
                "running_revenue_in_category", "pct_of_category")
    assert got == [
        ("Furniture", "Chairs", 1, 1, D("200.0000"), D("200.00"), D("200.0000"), D("50.00")),
        ("Furniture", "Tables", 2, 3, D("200.0000"), D("66.67"), D("400.0000"), D("50.00")),
        ("Office Supplies", "Art", 1, 1, D("10.1250"), D("10.13"), D("35.1250"), D("28.83")),
        ("Office Supplies", "Paper", 2, 2, D("25.0000"), D("12.50"), D("25.0000"), D("71.17")),
        ("Technology", "Phones", 5, 5, D("580.0050"), D("116.00"), D("580.0050"), D("100.00")),
    ]


def test_regional_sales(golden):
    got = _rows(views.regional_sales(golden), "region_name", "state", "order_count",
                "unique_customers", "revenue", "avg_order_value", "state_rank_in_region",
                "pct_of_national_revenue")
    assert got == [
        ("Central", "Texas", 1, 1, D("100.0000"), D("100.00"), 1, D("9.851")),
        ("East", "Massachusetts", 1, 1, D("200.0000"), D("200.00"), 1, D("19.702")),
        ("East", "New York", 1, 1, D("30.0000"), D("30.00"), 3, D("2.955")),
        ("East", "Vermont", 1, 1, D("200.0000"), D("200.00"), 1, D("19.702")),
        ("South", "Florida", 1, 1, D("0.0000"), D("0.00"), 1, D("0.000")),
        ("West", "Nevada", 2, 1, D("300.0000"), D("150.00"), 1, D("29.553")),
        ("West", "Oregon", 3, 3, D("185.1300"), D("61.71"), 2, D("18.237")),
    ]


def test_top_products(golden):
    got = _rows(views.top_products_per_category(golden), "category", "product_id",
                "line_items_sold", "revenue", "rank_in_category")
    assert got == [
        ("Furniture", "P1", 3, D("200.0000"), 1),
        ("Furniture", "P2", 1, D("200.0000"), 2),
        ("Office Supplies", "P5", 2, D("25.0000"), 1),
        ("Office Supplies", "P6", 1, D("10.1250"), 2),
        ("Technology", "P3", 2, D("80.0050"), 2),
        ("Technology", "P4", 3, D("500.0000"), 1),
    ]


def test_empty_tables_give_one_kpi_row(golden):
    empty = golden.with_tables(order_items=golden.order_items.limit(0))
    row = views.kpi_summary(empty).first()
    assert (row["total_orders"], row["total_customers"], row["total_products"]) == (0, 0, 0)
    assert row["total_revenue"] is None and row["first_order_date"] is None
    assert views.monthly_revenue(empty).count() == 0
