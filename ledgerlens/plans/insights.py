"""Dashboard analyses built on the KPI views and their shared aggregates.

Each analysis starts from the smallest aggregate that carries its answer
(order, customer or product grain) instead of re-reading line-level rows,
and any window without a partition runs over a bounded set: months,
quarters, regions, states or the k rows of a top-k cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import growth_percent, percent, ratio
from ledgerlens.operators.ranking import RankSpec, add_positions, add_rank, add_ranks, asc, desc
from ledgerlens.plans import views
from ledgerlens.plans.views import _typed
from ledgerlens.sources.tables import Warehouse

CUSTOMER_KEY = ["customer_id", "customer_name", "segment"]
CUSTOMER_ORDER = [desc("lifetime_value"), asc("customer_id", True), asc("customer_name", True),
                  asc("segment", True)]


def _exact_mean(total, count, places: int = 2):
    """Mean of integers as an exact decimal, rounded half away from zero."""
    return ratio(total.cast("decimal(38,0)"), count, places)


# ------------------------------------------------------------- customer page

def customer_profiles(wh: Warehouse) -> DataFrame:
    """Customer totals with lifetime-value ranks and RFM scores on one frame.

    Both views derive from the same customer totals, so the ranks and tiles
    are added column by column instead of joining two customer-sized tables.
    """
    totals = views.customer_totals(wh.order_items, wh.order_headers, wh.customers)
    anchor = views.latest_order_date(wh.order_headers)
    base = totals.withColumns({
        "recency_days": F.datediff(anchor, F.col("last_order_date")),
        "frequency": F.col("total_orders"),
    })
    tiles = [RankSpec(spec.out, tuple(asc("lifetime_value", True) if k.name == "monetary_raw"
                                      else k for k in spec.order), spec.kind, tiles=spec.tiles)
             for spec in views.RFM_TILES]
    ranked = add_ranks(base, list(views.LIFETIME_RANKS) + tiles)
    score = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return ranked.withColumns({
        "avg_line_value": ratio(F.col("lifetime_value"), F.col("priced_lines"), 2),
        "avg_order_value": ratio(F.col("lifetime_value"), F.col("total_orders"), 2),
        "monetary": F.round("lifetime_value", 2),
        "rfm_cell": F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                             F.col("m_score").cast("string")),
        "rfm_segment": views.rfm_label(score),
    })


CUSTOMER_360_COLUMNS = (
    "customer_id string, customer_name string, segment string, total_orders bigint, "
    "lifetime_value decimal(22,4), avg_order_value decimal(38,2), first_order_date date, "
    "last_order_date date, overall_rank int, rank_within_segment int, recency_days int, "
    "monetary decimal(22,2), r_score int, f_score int, m_score int, rfm_cell string, "
    "rfm_segment string")


def customer_360(wh: Warehouse) -> DataFrame:
    """One profile row per buying customer: lifetime value, ranks and RFM scores."""
    return _typed(customer_profiles(wh), CUSTOMER_360_COLUMNS)


def at_risk_winback_list(wh: Warehouse, label: str = "At Risk") -> DataFrame:
    """Customers with the given RFM label, highest lifetime value first."""
    risky = customer_360(wh).where(F.col("rfm_segment") == label)
    ranked = add_rank(risky, CUSTOMER_ORDER, "position", kind="row_number")
    return _typed(ranked, "position int, customer_id string, customer_name string, "
                          "segment string, lifetime_value decimal(22,4), last_order_date date, "
                          "recency_days int, rfm_cell string")


def top_k_customers(wh: Warehouse, k: int = 5) -> DataFrame:
    """The k customers with the highest lifetime value, with their overall rank.

    Everything ranked above one of the top k rows is itself among them, so a
    rank computed over the k rows alone equals the rank over all customers.
    """
    totals = views.customer_totals(wh.order_items, wh.order_headers, wh.customers)
    top = totals.orderBy(*[key.sort_column() for key in CUSTOMER_ORDER]).limit(k)
    order = Window.orderBy(*[key.sort_column() for key in CUSTOMER_ORDER])
    out = top.select(
        F.row_number().over(order).alias("position"), *CUSTOMER_KEY, "lifetime_value",
        F.rank().over(Window.orderBy(F.col("lifetime_value").desc_nulls_last()))
        .alias("overall_rank"))
    return _typed(out, "position int, customer_id string, customer_name string, segment string, "
                       "lifetime_value decimal(22,4), overall_rank int")


def revenue_concentration(wh: Warehouse, k: int = 5) -> DataFrame:
    """Share of revenue and of customers held by the top k customers."""
    totals = views.customer_totals(wh.order_items, wh.order_headers, wh.customers)
    top = totals.orderBy(*[key.sort_column() for key in CUSTOMER_ORDER]).limit(k) \
        .select(*CUSTOMER_KEY, F.lit(True).alias("is_top"))
    # At most k rows: a bounded broadcast that marks the top customers.
    cond = [totals[c].eqNullSafe(top[c]) for c in CUSTOMER_KEY]
    marked = totals.join(F.broadcast(top), cond, "left")
    agg = marked.agg(
        F.sum(F.when(F.col("is_top"), F.col("lifetime_value"))).alias("top_revenue"),
        F.sum("lifetime_value").alias("total_revenue"),
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.coalesce(F.col("is_top"), F.lit(False))).alias("top_rows"),
    )
    out = agg.select(
        F.lit(k).alias("k"), "top_revenue", "total_revenue",
        percent(F.col("top_revenue"), F.col("total_revenue"), 2).alias("pct_of_revenue"),
        "customers",
        percent(F.col("top_rows").cast("decimal(20,0)"), F.col("customers"), 2)
        .alias("pct_of_customers"))
    return _typed(out, "k int, top_revenue decimal(32,4), total_revenue decimal(32,4), "
                       "pct_of_revenue decimal(38,2), customers bigint, "
                       "pct_of_customers decimal(38,2)")


def segment_comparison(wh: Warehouse) -> DataFrame:
    """Customers, orders, revenue and average lifetime value per segment."""
    totals = views.customer_totals(wh.order_items, wh.order_headers, wh.customers)
    seg = totals.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_orders").alias("orders"),
        F.sum("lifetime_value").alias("revenue"))
    out = seg.withColumn("avg_lifetime_value", ratio(F.col("revenue"), F.col("customers"), 2))
    return _typed(out, "segment string, customers bigint, orders bigint, revenue decimal(32,4), "
                       "avg_lifetime_value decimal(38,2)")


def rfm_segment_summary(wh: Warehouse) -> DataFrame:
    """Size and value of each RFM label."""
    rfm = views.customer_rfm(wh)
    out = rfm.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("revenue"),
        _exact_mean(F.sum("recency_days"), F.count("recency_days")).alias("avg_recency"),
        _exact_mean(F.sum("frequency"), F.count("frequency")).alias("avg_frequency"))
    return _typed(out, "rfm_segment string, customers bigint, revenue decimal(32,2), "
                       "avg_recency decimal(38,2), avg_frequency decimal(38,2)")


def rfm_heatmap(wh: Warehouse) -> DataFrame:
    """Customers and average spend per (recency score, frequency score) pair."""
    rfm = views.customer_rfm(wh)
    out = rfm.groupBy("r_score", "f_score").agg(
        F.count(F.lit(1)).alias("customers"),
        ratio(F.sum("monetary"), F.count("monetary"), 2).alias("avg_monetary"))
    return _typed(out, "r_score int, f_score int, customers bigint, avg_monetary decimal(38,2)")


# ---------------------------------------------------------- geography / time

def region_revenue_share(wh: Warehouse) -> DataFrame:
    """Revenue per region with share of total, rank and strongest/weakest flags."""
    states = views.regional_sales(wh)
    regions = states.groupBy("region_name").agg(F.sum("revenue").alias("revenue"))
    everything = Window.partitionBy()
    rank = F.rank().over(Window.orderBy(F.col("revenue").desc_nulls_last()))
    out = regions.select(
        "region_name", "revenue",
        percent(F.col("revenue"), F.sum("revenue").over(everything), 2).alias("pct_of_total"),
        rank.alias("revenue_rank"),
        (rank == 1).alias("is_top"),
        F.coalesce(F.col("revenue") == F.min("revenue").over(everything), F.lit(False))
        .alias("is_bottom"))
    return _typed(out, "region_name string, revenue decimal(32,4), pct_of_total decimal(38,2), "
                       "revenue_rank int, is_top boolean, is_bottom boolean")


def category_revenue_share(wh: Warehouse) -> DataFrame:
    """Revenue per category, its share, and the spread between largest and smallest share."""
    subs = views.category_performance(wh)
    cats = subs.groupBy("category").agg(F.sum("revenue").alias("revenue"))
    everything = Window.partitionBy()
    total = F.sum("revenue").over(everything)
    # The largest share minus the smallest is 100 * (max - min) / |total|:
    # one exact division, rounded once.
    spread = percent(F.max("revenue").over(everything) - F.min("revenue").over(everything),
                     F.abs(total), 2)
    out = cats.select("category", "revenue", percent(F.col("revenue"), total, 2).alias("pct_of_total"),
                      spread.alias("spread_pct"))
    return _typed(out, "category string, revenue decimal(32,4), pct_of_total decimal(38,2), "
                       "spread_pct decimal(38,2)")


def quarterly_seasonality(wh: Warehouse) -> DataFrame:
    """Revenue per calendar quarter with share of its year and rank within the year."""
    months = views.monthly_revenue(wh)
    quarters = months.groupBy(
        "order_year", F.floor((F.col("order_month") - 1) / 3).cast("int").alias("q0")) \
        .agg(F.sum("monthly_revenue").alias("revenue"))
    year = Window.partitionBy("order_year")
    rank = F.rank().over(year.orderBy(F.col("revenue").desc_nulls_last()))
    out = quarters.select(
        "order_year", (F.col("q0") + 1).alias("quarter"), "revenue",
        percent(F.col("revenue"), F.sum("revenue").over(year), 2).alias("pct_of_year"),
        rank.alias("rank_in_year"), (rank == 1).alias("is_peak"))
    return _typed(out, "order_year int, quarter int, revenue decimal(32,4), "
                       "pct_of_year decimal(38,2), rank_in_year int, is_peak boolean")


def state_monthly_revenue(wh: Warehouse) -> DataFrame:
    """Revenue, orders and customers per region, state and month, with share of the month."""
    lines = views.order_revenue(wh)
    per_order = lines.groupBy("region_name", "state", "order_year", "order_month", "order_id",
                              "customer_id").agg(F.sum("sales").alias("order_sales"))
    cells = per_order.groupBy("region_name", "state", "order_year", "order_month").agg(
        F.sum("order_sales").alias("revenue"),
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("unique_customers"))
    month = Window.partitionBy("order_year", "order_month")
    out = cells.withColumn(
        "pct_of_month", percent(F.col("revenue"), F.sum("revenue").over(month), 3))
    return _typed(out, "region_name string, state string, order_year int, order_month int, "
                       "revenue decimal(22,4), order_count bigint, unique_customers bigint, "
                       "pct_of_month decimal(38,3)")


def region_yearly_growth(wh: Warehouse) -> DataFrame:
    """Year-over-year revenue growth and share of the year per region."""
    lines = views.order_revenue(wh)
    years = lines.groupBy("region_name", "order_year").agg(F.sum("sales").alias("revenue"))
    by_region = Window.partitionBy("region_name").orderBy("order_year")
    prev_year = F.lag("order_year").over(by_region)
    prev = F.when(prev_year == F.col("order_year") - 1, F.lag("revenue").over(by_region))
    out = years.withColumn("prev_year_revenue", prev).select(
        "region_name", "order_year", "revenue", "prev_year_revenue",
        growth_percent(F.col("revenue"), F.col("prev_year_revenue"), 2).alias("yoy_growth_pct"),
        percent(F.col("revenue"), F.sum("revenue").over(Window.partitionBy("order_year")), 2)
        .alias("share_of_year_pct"))
    return _typed(out, "region_name string, order_year int, revenue decimal(22,4), "
                       "prev_year_revenue decimal(22,4), yoy_growth_pct decimal(38,2), "
                       "share_of_year_pct decimal(38,2)")


def regional_sales_collated(wh: Warehouse, collation: str = "UNICODE_CI_AI_RTRIM") -> DataFrame:
    """Regional sales with region and state names compared as the database compares text.

    Names equal under the collation (case, accents and trailing spaces
    ignored) form one group, shown by its smallest binary spelling; every
    measure is computed over the merged group's orders.
    """
    per_order = views.regional_order_totals(wh.order_items, wh.order_headers, wh.regions)
    keyed = per_order.withColumns({
        "_rk": F.collate(F.col("region_name"), collation),
        "_sk": F.collate(F.col("state"), collation),
    })
    groups = keyed.groupBy("_rk", "_sk").agg(
        F.min("region_name").alias("region_name"), F.min("state").alias("state"),
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("order_sales").alias("revenue"))
    in_region = Window.partitionBy("_rk").orderBy(F.col("revenue").desc_nulls_last())
    out = groups.select(
        "region_name", "state", "order_count", "unique_customers", "revenue",
        ratio(F.col("revenue"), F.col("order_count"), 2).alias("avg_order_value"),
        F.rank().over(in_region).alias("state_rank_in_region"),
        percent(F.col("revenue"), F.sum("revenue").over(Window.partitionBy()), 3)
        .alias("pct_of_national_revenue"))
    return _typed(out, views.REGIONAL_SALES_COLUMNS)


def customer_multi_state_report(wh: Warehouse) -> DataFrame:
    """Customers whose orders ship to two or more states."""
    out = (wh.order_headers.where(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.count_distinct("state").alias("states"),
                F.count_distinct("order_id").alias("orders"),
                F.min("order_date").alias("first_order_date"),
                F.max("order_date").alias("last_order_date"))
           .where(F.col("states") >= 2))
    return _typed(out, "customer_id string, states bigint, orders bigint, "
                       "first_order_date date, last_order_date date")


def shipping_lag_by_mode(wh: Warehouse) -> DataFrame:
    """Days to ship per region and ship mode, and orders shipped before they were placed."""
    orders = wh.order_headers.distinct().join(wh.regions, "region_id")
    lagged = orders.withColumn("lag", F.datediff("ship_date", "order_date"))
    out = lagged.groupBy("region_name", "ship_mode").agg(
        F.count_distinct("order_id").alias("orders"),
        _exact_mean(F.sum("lag"), F.count("lag")).alias("avg_days"),
        F.min("lag").alias("min_days"), F.max("lag").alias("max_days"),
        F.count_distinct(F.when(F.col("lag") < 0, F.col("order_id"))).alias("negative_lag_orders"))
    return _typed(out, "region_name string, ship_mode string, orders bigint, "
                       "avg_days decimal(38,2), min_days int, max_days int, "
                       "negative_lag_orders bigint")


def revenue_reconciliation(wh: Warehouse) -> DataFrame:
    """Revenue total of each KPI view against the sum over all line items."""
    def total(df: DataFrame, column: str, name: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,4)").alias("revenue")) \
            .select(F.lit(name).alias("view_name"), "revenue")

    wide = views.order_revenue(wh)
    parts = [
        total(wide, "sales", "v_order_revenue"),
        total(views.monthly_revenue(wh), "monthly_revenue", "v_monthly_revenue"),
        total(views.customer_totals(wh.order_items, wh.order_headers, wh.customers),
              "lifetime_value", "v_top_customers"),
        total(views.category_performance(wh), "revenue", "v_category_performance"),
        total(views.regional_sales(wh), "revenue", "v_regional_sales"),
        total(views.product_totals(wh.order_items, wh.products), "revenue",
              "v_top_products_per_category"),
        total(views.kpi_lines(wh), "sales", "v_kpi_summary"),
    ]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part)
    items = wh.order_items.agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(38,4)")).scalar()
    out = combined.select("view_name", "revenue", items.alias("items_revenue")) \
        .withColumn("difference", F.col("revenue") - F.col("items_revenue")) \
        .withColumn("agrees", F.col("difference") == 0)
    return _typed(out, "view_name string, revenue decimal(38,4), items_revenue decimal(38,4), "
                       "difference decimal(38,4), agrees boolean")


def top_n_products_per_category(wh: Warehouse, n: int = 10) -> DataFrame:
    """The n highest-revenue products of each category.

    A native ``row_number`` filter: Spark plans it as a window group limit
    that keeps only n rows per category in each task before the shuffle.
    """
    totals = views.product_totals(wh.order_items, wh.products)
    w = Window.partitionBy("category").orderBy(*[k.sort_column() for k in views.PRODUCT_ORDER])
    ranked = totals.withColumn("rank_in_category", F.row_number().over(w)) \
        .where(F.col("rank_in_category") <= n)
    return _typed(ranked, views.TOP_PRODUCTS_COLUMNS)


def sort_by_key(wh: Warehouse) -> DataFrame:
    """Line items in ascending key order with their 1-based positions."""
    order = [asc("order_item_id"), asc("order_id"), asc("product_id"), asc("sales", True)]
    ranked = add_positions(wh.order_items, order, "position")
    return _typed(ranked, "position bigint, order_item_id bigint, order_id string, "
                          "product_id string, sales decimal(12,4)")


def customer_cohort_revenue(wh: Warehouse) -> DataFrame:
    """Revenue and active customers by first-order cohort and months since the first order.

    Lines are summed per (customer, month) before anything else, so a
    customer holding a large share of all lines becomes one row per month;
    the first month per customer is a second aggregate of those rows.
    """
    monthly = (wh.order_items.select("order_id", "sales")
               .join(wh.order_headers.select("order_id", "customer_id", "order_date"), "order_id")
               .withColumn("month", F.year("order_date") * 12 + F.month("order_date") - 1)
               .groupBy("customer_id", "month")
               .agg(F.sum("sales").alias("revenue"),
                    F.count_distinct("order_id").alias("orders"))
               .join(wh.customers.select("customer_id").distinct(), "customer_id", "left_semi"))
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    cells = monthly.join(first, "customer_id").groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"))
    size = Window.partitionBy("cohort")
    out = cells.select(
        F.format_string("%04d-%02d-01", F.floor(F.col("cohort") / 12).cast("int"),
                        (F.col("cohort") % 12 + 1).cast("int")).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_since_first"),
        "active_customers", "orders", "revenue",
        percent(F.col("active_customers").cast("decimal(20,0)"),
                F.max(F.when(F.col("month") == F.col("cohort"), F.col("active_customers")))
                .over(size), 2).alias("retention_pct"))
    return _typed(out, "cohort_month string, months_since_first int, active_customers bigint, "
                       "orders bigint, revenue decimal(32,4), retention_pct decimal(38,2)")


def repeat_purchase_rate(wh: Warehouse, days: int = 90) -> DataFrame:
    """Share of each segment's buying customers who order again within ``days`` of their first order.

    Orders are reduced to distinct (customer, order date) pairs first, so a
    customer with a very large share of all orders contributes at most one
    row per calendar day to the later joins.
    """
    buying = wh.order_headers.join(wh.order_items.select("order_id").distinct(), "order_id",
                                   "left_semi")
    dates = buying.select("customer_id", "order_date").where(F.col("customer_id").isNotNull()) \
        .distinct()
    first = dates.groupBy("customer_id").agg(F.min("order_date").alias("first_date"))
    second = dates.join(first, "customer_id").where(F.col("order_date") > F.col("first_date")) \
        .groupBy("customer_id").agg(F.min("order_date").alias("second_date"))
    per_customer = first.join(second, "customer_id", "left").withColumn(
        "repeat", F.coalesce(F.datediff("second_date", "first_date") <= days, F.lit(False)))
    segments = wh.customers.select("customer_id", "segment").distinct()
    by_segment = per_customer.join(segments, "customer_id").groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("repeat").alias("repeat_customers"))
    out = by_segment.select(
        "segment", F.lit(days).alias("window_days"), "customers", "repeat_customers",
        percent(F.col("repeat_customers").cast("decimal(20,0)"), F.col("customers"), 2)
        .alias("repeat_rate_pct"))
    return _typed(out, "segment string, window_days int, customers bigint, "
                       "repeat_customers bigint, repeat_rate_pct decimal(38,2)")
