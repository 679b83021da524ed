"""The eight KPI views over the warehouse tables.

Each view is ``(Warehouse) -> DataFrame`` with fixed output columns and
types. Joins are inner equi-joins along the foreign keys: a line without a
matching parent drops out, and a key repeated in a parent repeats the line.

Views at customer or product grain aggregate the fact rows *before* joining
the dimension. The dimension join then sees one row per key, so a hot key
(such as a guest account holding a tenth of all lines) cannot skew it, and
duplicated dimension rows are honoured exactly by a multiplicity count.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import growth_percent, percent, ratio
from ledgerlens.operators.ranking import RankSpec, add_rank, add_ranks, asc, desc
from ledgerlens.operators.skew import join_splitting_hot_keys, sent_whole
from ledgerlens.sources.tables import Warehouse

# RFM labels by the sum of the three quintile scores (3..15), best first.
RFM_BANDS = ((14, "Champions"), (11, "Loyal"), (8, "Potential"), (5, "At Risk"), (3, "Hibernating"))


def _typed(df: DataFrame, spec: str) -> DataFrame:
    """Select and cast to ``"name type, name type, ..."`` in that order."""
    cols = []
    for part in re.split(r",(?![^()]*\))", spec):
        name, dtype = part.strip().split(" ", 1)
        cols.append(F.col(name).cast(dtype).alias(name))
    return df.select(*cols)


# ---------------------------------------------------------------- line level

ORDER_REVENUE_COLUMNS = (
    "order_item_id bigint, order_id string, order_date date, order_year int, order_month int, "
    "order_month_start string, customer_id string, customer_name string, segment string, "
    "product_id string, product_name string, category string, sub_category string, "
    "region_name string, state string, city string, ship_mode string, days_to_ship int, "
    "sales decimal(12,4)")


def enriched_orders(wh: Warehouse) -> DataFrame:
    """Order headers joined to their customer and region.

    Joining the dimensions at order grain keeps a hot customer (such as a
    guest account) in a shuffle the size of the order table, where its rows
    are spread over several tasks; the line-level join that follows is on
    ``order_id``, which has no hot key.
    """
    return join_splitting_hot_keys(wh.order_headers, wh.customers, "customer_id") \
        .join(wh.regions, "region_id")


def order_revenue(wh: Warehouse) -> DataFrame:
    """Wide line table: every joined line with its order, customer, product and region."""
    lines = (wh.order_items
             .join(enriched_orders(wh), "order_id")
             .join(sent_whole(wh.products), "product_id"))
    wide = lines.select(
        "order_item_id", "order_id", "order_date",
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        F.date_format("order_date", "yyyy-MM-01").alias("order_month_start"),
        "customer_id", "customer_name", "segment",
        "product_id", "product_name", "category", "sub_category",
        "region_name", "state", "city", "ship_mode",
        F.datediff("ship_date", "order_date").alias("days_to_ship"),
        "sales",
    )
    return _typed(wide, ORDER_REVENUE_COLUMNS)


# ------------------------------------------------------------- monthly trend

MONTHLY_REVENUE_COLUMNS = (
    "order_year int, order_month int, month_start string, monthly_revenue decimal(22,4), "
    "order_count bigint, active_customers bigint, avg_order_value decimal(38,8), "
    "prev_month_revenue decimal(22,4), mom_growth_pct decimal(38,2)")


def monthly_from_lines(lines: DataFrame) -> DataFrame:
    """Monthly revenue, orders, customers and growth over v_order_revenue rows."""
    # An order's header fixes its month and buyer, so summing to order grain
    # first turns the distinct order count into a plain row count and shrinks
    # the shuffle before the monthly totals.
    per_order = lines.groupBy("order_year", "order_month", "order_id", "customer_id") \
        .agg(F.sum("sales").alias("order_sales"))
    months = per_order.groupBy("order_year", "order_month").agg(
        F.sum("order_sales").alias("monthly_revenue"),
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("customer_id").alias("active_customers"),
    )
    return monthly_trend(months)


def monthly_trend(months: DataFrame) -> DataFrame:
    """Average order value and growth over one row per month."""
    # One row per calendar month: the unpartitioned window is bounded.
    trend = Window.orderBy("order_year", "order_month")
    prev = F.lag("monthly_revenue").over(trend)
    out = months.select(
        "order_year", "order_month",
        F.format_string("%04d-%02d-01", "order_year", "order_month").alias("month_start"),
        "monthly_revenue", "order_count", "active_customers",
        ratio(F.col("monthly_revenue"), F.col("order_count"), 8).alias("avg_order_value"),
        prev.alias("prev_month_revenue"),
        growth_percent(F.col("monthly_revenue"), prev, 2).alias("mom_growth_pct"),
    )
    return _typed(out, MONTHLY_REVENUE_COLUMNS)


def monthly_revenue(wh: Warehouse) -> DataFrame:
    return monthly_from_lines(order_revenue(wh))


# ------------------------------------------------------------ customer grain

def customer_totals(items: DataFrame, headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (customer_id, customer_name, segment): the sums behind v_top_customers and v_customer_rfm.

    Lines join their order headers (repeated header rows repeat lines), are
    summed per order and then per customer id, and only then meet the
    customers table; a customer row repeated ``m`` times repeats every line
    ``m`` times, so sums and line counts scale by ``m`` while distinct order
    counts and dates do not.
    """
    per_order = (items.select("order_id", "sales")
                 .join(headers.select("order_id", "customer_id", "order_date"), "order_id")
                 .groupBy("customer_id", "order_id")
                 .agg(F.sum("sales").alias("o_sales"),
                      F.count("sales").alias("o_priced_lines"),
                      F.min("order_date").alias("o_first"),
                      F.max("order_date").alias("o_last")))
    per_customer = per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("o_sales").alias("c_sales"),
        F.sum("o_priced_lines").alias("c_priced_lines"),
        F.min("o_first").alias("first_order_date"),
        F.max("o_last").alias("last_order_date"),
    )
    return with_customers(per_customer, customers)


def with_customers(per_customer: DataFrame, customers: DataFrame) -> DataFrame:
    """Totals per customer id with name and segment, times the copies of the customer row."""
    groups = customers.groupBy("customer_id", "customer_name", "segment") \
        .agg(F.count(F.lit(1)).alias("copies"))
    joined = groups.join(per_customer, "customer_id")
    return joined.select(
        "customer_id", "customer_name", "segment", "total_orders",
        (F.col("c_sales") * F.col("copies")).cast("decimal(22,4)").alias("lifetime_value"),
        (F.col("c_priced_lines") * F.col("copies")).alias("priced_lines"),
        "first_order_date", "last_order_date",
    )


TOP_CUSTOMERS_COLUMNS = (
    "customer_id string, customer_name string, segment string, total_orders bigint, "
    "lifetime_value decimal(22,4), avg_line_value decimal(20,2), avg_order_value decimal(38,2), "
    "first_order_date date, last_order_date date, overall_rank int, rank_within_segment int")


LIFETIME_RANKS = (
    RankSpec("overall_rank", (desc("lifetime_value"),), "rank"),
    RankSpec("rank_within_segment", (desc("lifetime_value"),), "dense_rank", ("segment",)),
)


def top_customers_from_totals(totals: DataFrame) -> DataFrame:
    ranked = add_ranks(totals, LIFETIME_RANKS)
    out = ranked.select(
        "customer_id", "customer_name", "segment", "total_orders", "lifetime_value",
        ratio(F.col("lifetime_value"), F.col("priced_lines"), 2).alias("avg_line_value"),
        ratio(F.col("lifetime_value"), F.col("total_orders"), 2).alias("avg_order_value"),
        "first_order_date", "last_order_date", "overall_rank", "rank_within_segment",
    )
    return _typed(out, TOP_CUSTOMERS_COLUMNS)


def top_customers(wh: Warehouse) -> DataFrame:
    """Customer lifetime value with overall rank and dense rank within segment."""
    return top_customers_from_totals(customer_totals(wh.order_items, wh.order_headers, wh.customers))


CUSTOMER_RFM_COLUMNS = (
    "customer_id string, customer_name string, segment string, recency_days int, "
    "frequency bigint, monetary decimal(22,2), r_score int, f_score int, m_score int, "
    "rfm_cell string, rfm_segment string")

_CUSTOMER_TIE_BREAK = (asc("customer_id"), asc("customer_name"), asc("segment"))

# Quintiles: 5 is best, so recency sorts descending, frequency and spend ascending.
RFM_TILES = (
    RankSpec("r_score", (desc("recency_days"),) + _CUSTOMER_TIE_BREAK, "ntile", tiles=5),
    RankSpec("f_score", (asc("frequency"),) + _CUSTOMER_TIE_BREAK, "ntile", tiles=5),
    RankSpec("m_score", (asc("monetary_raw", True),) + _CUSTOMER_TIE_BREAK, "ntile", tiles=5),
)


def rfm_label(total_score):
    label = None
    for low, name in RFM_BANDS:
        cond = total_score >= low
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label


def customer_rfm_from_totals(totals: DataFrame, anchor_date) -> DataFrame:
    """RFM quintiles over customer totals; recency counts back from ``anchor_date``."""
    base = totals.select(
        "customer_id", "customer_name", "segment",
        F.datediff(anchor_date, F.col("last_order_date")).alias("recency_days"),
        F.col("total_orders").alias("frequency"),
        F.col("lifetime_value").alias("monetary_raw"),
    )
    scored = add_ranks(base, RFM_TILES)
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    out = scored.select(
        "customer_id", "customer_name", "segment", "recency_days", "frequency",
        F.round("monetary_raw", 2).alias("monetary"),
        "r_score", "f_score", "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("rfm_cell"),
        rfm_label(total).alias("rfm_segment"),
    )
    return _typed(out, CUSTOMER_RFM_COLUMNS)


def latest_order_date(headers: DataFrame):
    """The latest order date of all order headers, lines or not, as a scalar subquery."""
    return headers.agg(F.max("order_date")).scalar()


def customer_rfm(wh: Warehouse) -> DataFrame:
    """Recency, frequency and monetary quintiles per customer with cell and label."""
    totals = customer_totals(wh.order_items, wh.order_headers, wh.customers)
    return customer_rfm_from_totals(totals, latest_order_date(wh.order_headers))


# -------------------------------------------------------- category / product

CATEGORY_PERFORMANCE_COLUMNS = (
    "category string, sub_category string, orders_containing bigint, line_items_sold bigint, "
    "revenue decimal(22,4), avg_line_value decimal(20,2), "
    "running_revenue_in_category decimal(32,4), pct_of_category decimal(38,2)")


def category_performance(wh: Warehouse) -> DataFrame:
    """Sub-category revenue, running total within category and share of category."""
    lines = wh.order_items.join(wh.products, "product_id")
    subs = lines.groupBy("category", "sub_category").agg(
        F.count_distinct("order_id").alias("orders_containing"),
        F.count(F.lit(1)).alias("line_items_sold"),
        F.sum("sales").alias("revenue"),
        F.count("sales").alias("priced_lines"),
    )
    return shares_in_category(subs)


def shares_in_category(subs: DataFrame) -> DataFrame:
    """Average line value, running total and share over one row per sub-category."""
    # A few dozen sub-category rows: per-category windows are tiny.
    running = Window.partitionBy("category") \
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("sub_category").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("category")
    out = subs.select(
        "category", "sub_category", "orders_containing", "line_items_sold", "revenue",
        ratio(F.col("revenue"), F.col("priced_lines"), 2).alias("avg_line_value"),
        F.sum("revenue").over(running).alias("running_revenue_in_category"),
        percent(F.col("revenue"), F.sum("revenue").over(whole), 2).alias("pct_of_category"),
    )
    return _typed(out, CATEGORY_PERFORMANCE_COLUMNS)


TOP_PRODUCTS_COLUMNS = (
    "category string, sub_category string, product_id string, product_name string, "
    "line_items_sold bigint, revenue decimal(22,4), rank_in_category int")


def product_totals(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product row group: lines and revenue, summed per product id before the join."""
    per_product = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("p_lines"), F.sum("sales").alias("p_sales"))
    return with_products(per_product, products)


def with_products(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """Totals per product id with name and categories, times the copies of the product row."""
    groups = products.groupBy("category", "sub_category", "product_id", "product_name") \
        .agg(F.count(F.lit(1)).alias("copies"))
    return groups.join(per_product, "product_id").select(
        "category", "sub_category", "product_id", "product_name",
        (F.col("p_lines") * F.col("copies")).alias("line_items_sold"),
        (F.col("p_sales") * F.col("copies")).cast("decimal(22,4)").alias("revenue"),
    )


PRODUCT_ORDER = [desc("revenue"), asc("product_id", True), asc("product_name", True),
                 asc("sub_category", True)]


def top_products_per_category(wh: Warehouse) -> DataFrame:
    """Every sold product numbered by revenue within its category."""
    return ranked_products(product_totals(wh.order_items, wh.products))


def ranked_products(totals: DataFrame) -> DataFrame:
    ranked = add_rank(totals, PRODUCT_ORDER, "rank_in_category", kind="row_number",
                      partition_by=["category"])
    return _typed(ranked, TOP_PRODUCTS_COLUMNS)


# ------------------------------------------------------------------- regional

REGIONAL_SALES_COLUMNS = (
    "region_name string, state string, order_count bigint, unique_customers bigint, "
    "revenue decimal(22,4), avg_order_value decimal(38,2), state_rank_in_region int, "
    "pct_of_national_revenue decimal(38,3)")


def regional_order_totals(items: DataFrame, headers: DataFrame, regions: DataFrame) -> DataFrame:
    """Lines summed to order grain with the order's region name, state and buyer."""
    per_order = (items.select("order_id", "sales")
                 .join(headers.select("order_id", "region_id", "state", "customer_id"), "order_id")
                 .groupBy("order_id", "region_id", "state", "customer_id")
                 .agg(F.sum("sales").alias("order_sales")))
    return per_order.join(regions, "region_id")


def regional_from_orders(per_order: DataFrame) -> DataFrame:
    states = per_order.groupBy("region_name", "state").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("order_sales").alias("revenue"),
    )
    return ranked_states(states)


def ranked_states(states: DataFrame) -> DataFrame:
    """Average order value, rank and share over one row per region and state."""
    # One row per state: the national window is bounded by the number of states.
    in_region = Window.partitionBy("region_name").orderBy(F.col("revenue").desc_nulls_last())
    national = Window.partitionBy()
    out = states.select(
        "region_name", "state", "order_count", "unique_customers", "revenue",
        ratio(F.col("revenue"), F.col("order_count"), 2).alias("avg_order_value"),
        F.rank().over(in_region).alias("state_rank_in_region"),
        percent(F.col("revenue"), F.sum("revenue").over(national), 3).alias("pct_of_national_revenue"),
    )
    return _typed(out, REGIONAL_SALES_COLUMNS)


def regional_sales(wh: Warehouse) -> DataFrame:
    """State revenue with rank in region and share of national revenue."""
    return regional_from_orders(regional_order_totals(wh.order_items, wh.order_headers, wh.regions))


# -------------------------------------------------------------------- summary

KPI_SUMMARY_COLUMNS = (
    "total_revenue decimal(22,2), total_orders bigint, total_customers bigint, "
    "total_products bigint, avg_order_value decimal(38,2), first_order_date date, "
    "last_order_date date")


def kpi_lines(wh: Warehouse) -> DataFrame:
    """Lines joined to orders, customers and products (regions are not consulted)."""
    orders = join_splitting_hot_keys(wh.order_headers.select("order_id", "customer_id", "order_date"),
                                     wh.customers.select("customer_id"), "customer_id")
    return (wh.order_items
            .join(orders, "order_id")
            .join(wh.products.select("product_id"), "product_id")
            .select("order_id", "customer_id", "product_id", "order_date", "sales"))


def kpi_from_lines(lines: DataFrame) -> DataFrame:
    """One row of headline totals over joined lines; counts are 0 on empty input.

    Orders and customers are counted as groups of ever coarser totals, and
    products on their own, so no line is multiplied for a distinct count.
    """
    per_customer = lines.groupBy("order_id", "customer_id").agg(
        F.sum("sales").alias("revenue"), F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date")) \
        .groupBy("customer_id").agg(
            F.sum("revenue").alias("revenue"), F.count("order_id").alias("orders"),
            F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    totals = per_customer.agg(
        F.sum("revenue").alias("revenue"), F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"),
        F.count("customer_id").alias("total_customers"), F.min("first_date").alias("first_order_date"),
        F.max("last_date").alias("last_order_date"))
    products = lines.groupBy("product_id").agg(F.count(F.lit(1))).agg(F.count("product_id").alias("total_products"))
    # Two single rows.
    return headline_figures(totals.crossJoin(products))


def headline_figures(totals: DataFrame) -> DataFrame:
    """Rounded revenue and average order value beside the counts."""
    out = totals.select(
        F.round("revenue", 2).alias("total_revenue"),
        "total_orders", "total_customers", "total_products",
        ratio(F.col("revenue"), F.col("total_orders"), 2).alias("avg_order_value"),
        "first_order_date", "last_order_date",
    )
    return _typed(out, KPI_SUMMARY_COLUMNS)


def kpi_summary(wh: Warehouse) -> DataFrame:
    """One row of headline totals."""
    return kpi_from_lines(kpi_lines(wh))


VIEW_BUILDERS = {
    "v_order_revenue": order_revenue,
    "v_monthly_revenue": monthly_revenue,
    "v_top_customers": top_customers,
    "v_category_performance": category_performance,
    "v_regional_sales": regional_sales,
    "v_customer_rfm": customer_rfm,
    "v_top_products_per_category": top_products_per_category,
    "v_kpi_summary": kpi_summary,
}
