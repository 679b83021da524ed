"""Monthly totals: the shared groundwork of the KPI views, kept up to date month by month.

Seven of the eight views are sums and counts over lines, joined to orders,
customers, products and regions in different ways. They can all be built from
three small tables, which the lines are summed into once:

* ``customers``: per buyer, region, state and month,
* ``products``: per product and month,
* ``categories``: per sub-category and month, with its distinct orders.

An order belongs to one month and one buyer, so orders, buyers and products
are counted by counting rows or groups, without a distinct count over lines. And
because every total belongs to a month, a merge only has to recompute
the months that it touches; the other months' totals are taken over.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.skew import sent_whole
from ledgerlens.plans import views
from ledgerlens.session import ensure_checkpoint_dir
from ledgerlens.sources.tables import UNUSED_TEXT, Warehouse

# Lines without an order have no month; their totals are kept under this one.
NO_MONTH = 0
# So many order ids with their months, some 50 MB, are sent whole to every task.
FEW_ORDERS = 500_000


@dataclass(frozen=True)
class MonthlyTotals:
    """The three tables; each has a ``month`` such as 201907."""

    customers: DataFrame
    products: DataFrame
    categories: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"customers": self.customers, "products": self.products, "categories": self.categories}

    def checkpoint(self) -> MonthlyTotals:
        ensure_checkpoint_dir(self.customers.sparkSession)
        return MonthlyTotals(**{name: table.checkpoint() for name, table in self.tables().items()})

    def together(self) -> DataFrame:
        """The rows of all three tables, named in ``total``.

        Read by one query, the lines and orders that they are summed from are shuffled once for all three.
        """
        named = [table.withColumn("total", F.lit(name)) for name, table in self.tables().items()]
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)

    def write(self, folder: str) -> MonthlyTotals:
        """Write the tables into the new folder and return them as stored."""
        self.together().write.mode("errorifexists").partitionBy("total").parquet(folder)
        return read_totals(self.customers.sparkSession, folder)


TOTALS_COLUMNS = {
    "customers": ("customer_id", "region_id", "state", "month", "orders", "sales", "priced_lines", "first_date", "last_date",
                  "sold_orders", "sold_sales", "sold_lines", "first_sold_date", "last_sold_date"),
    "products": ("product_id", "month", "lines", "sales", "bought_lines"),
    "categories": ("category", "sub_category", "month", "orders", "lines", "sales", "priced_lines"),
}


def read_totals(spark: SparkSession, folder: str) -> MonthlyTotals:
    stored = spark.read.parquet(folder)
    return MonthlyTotals(**{name: stored.where(F.col("total") == name).select(*columns)
                            for name, columns in TOTALS_COLUMNS.items()})


def _month(order_date):
    return F.coalesce(F.year(order_date) * 100 + F.month(order_date), F.lit(NO_MONTH))


def _headers(wh: Warehouse) -> DataFrame:
    """Orders with their month and the number of times that each is stored, gathered by order as the lines are."""
    columns = ["order_id", "customer_id", "order_date", "region_id", "state"]
    return wh.order_headers.select(columns).repartition("order_id").groupBy(columns) \
        .agg(F.count(F.lit(1)).alias("order_copies")).withColumn("month", _month(F.col("order_date")))


def _copies(table: DataFrame, key: str, name: str) -> DataFrame:
    return table.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def monthly_totals(wh: Warehouse, months: DataFrame | None = None) -> MonthlyTotals:
    """Sum the lines; with ``months`` (a column ``month``), only those of these months."""
    headers = _headers(wh)
    # All three tables read the same lines by order, so that Spark shuffles these once. Missing ids get a text that
    # matches nothing: else each table would leave out other lines first.
    items = wh.order_items.select(*[F.coalesce(c, F.lit(UNUSED_TEXT)).alias(c) for c in ("order_id", "product_id")], "sales") \
        .repartition("order_id") \
        .join(headers.select("order_id", "month").distinct(), "order_id", "left") \
        .withColumn("month", F.coalesce("month", F.lit(NO_MONTH)))
    if months is not None:
        headers, items = headers.join(months, "month", "left_semi"), items.join(months, "month", "left_semi")
    sold = items.join(_copies(wh.products, "product_id", "copies"), "product_id", "left")
    per_order = sold.groupBy("order_id").agg(
        F.sum("sales").alias("sales"), F.count("sales").alias("priced_lines"),
        F.sum(F.col("sales") * F.col("copies")).alias("sold_sales"),
        F.coalesce(F.sum("copies"), F.lit(0)).alias("sold_lines"))
    orders = headers.join(per_order, "order_id")
    copies, is_sold = F.col("order_copies"), F.col("sold_lines") > 0
    customers = orders.groupBy("customer_id", "region_id", "state", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("sales") * copies).cast("decimal(28,4)").alias("sales"),
        F.sum(F.col("priced_lines") * copies).alias("priced_lines"),
        F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"),
        F.count_if(is_sold).alias("sold_orders"),
        F.sum(F.col("sold_sales") * copies).cast("decimal(28,4)").alias("sold_sales"),
        F.sum(F.col("sold_lines") * copies).alias("sold_lines"),
        F.min(F.when(is_sold, F.col("order_date"))).alias("first_sold_date"),
        F.max(F.when(is_sold, F.col("order_date"))).alias("last_sold_date"))
    # Only the two ids are shuffled to find the orders of known buyers.
    bought = wh.order_headers.select("order_id", "customer_id")\
        .join(sent_whole(wh.customers.select("customer_id")), "customer_id", "left_semi") \
        .select("order_id").distinct().withColumn("bought", F.lit(True))
    products = items.join(bought, "order_id", "left").groupBy("product_id", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").cast("decimal(28,4)").alias("sales"),
        F.count("bought").alias("bought_lines"))
    # An order may hold several products of a sub-category but counts once.
    in_order = items.join(wh.products.select("product_id", "category", "sub_category"), "product_id") \
        .groupBy("category", "sub_category", "month", "order_id").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"), F.count("sales").alias("priced_lines"))
    categories = in_order.groupBy("category", "sub_category", "month").agg(
        F.count_if(F.col("order_id") != UNUSED_TEXT).alias("orders"), F.sum("lines").alias("lines"),
        F.sum("sales").cast("decimal(28,4)").alias("sales"), F.sum("priced_lines").alias("priced_lines"))
    return MonthlyTotals(customers, products, categories)


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows that are not the same, or not as many, in both tables, with ``n``: how many came (or, below 0, went)."""
    rows = before.withColumn("n", F.lit(-1)).union(after.select(before.columns).withColumn("n", F.lit(1)))
    return rows.groupBy(before.columns).agg(F.sum("n").alias("n")).where("n != 0")


@dataclass(frozen=True)
class TableChange:
    """The rows in which two versions of a table may differ.

    ``new`` are rows whose key only the later version has. They need no comparison,
    unlike those of ``before`` and ``after``.
    """

    before: DataFrame
    after: DataFrame
    new: DataFrame

    def rows(self, *columns: str) -> DataFrame:
        """The rows that differ in these columns, of either version."""
        return row_changes(self.before.select(*columns), self.after.select(*columns)).select(*columns) \
            .union(self.new.select(*columns))


def _whole_tables(before: Warehouse, after: Warehouse) -> dict[str, TableChange]:
    return {name: TableChange(table, after.table(name), after.table(name).where(F.lit(False)))
            for name, table in before.tables().items()}


def _months(rows: DataFrame) -> set[int]:
    """The different months of the rows: a few hundred at most, as they are calendar months."""
    return {r[0] for r in rows.distinct().collect()}


def touched_months(before: Warehouse, after: Warehouse, changes: dict[str, TableChange] | None = None) -> DataFrame:
    """The months, of either version, whose totals may differ between two versions of the warehouse.

    Names and segments are no part of the totals, so a customer that only
    got another name touches no month. Without ``changes``, the tables are compared whole.
    """
    changes = changes or _whole_tables(before, after)
    month = _month(F.col("order_date")).alias("month")
    orders = changes["order_headers"].rows("order_id", "customer_id", "order_date", "region_id", "state")
    products = changes["products"].rows("product_id", "category", "sub_category").select("product_id")
    customers = changes["customers"]
    old, new = (_copies(table, "customer_id", "n").select("customer_id") for table in (customers.before, customers.after))
    buyers = old.join(new, "customer_id", "left_anti").union(new.join(old, "customer_id", "left_anti")) \
        .union(customers.new.select("customer_id"))
    # Lines of an order that has come or gone move from or to no month.
    found = {NO_MONTH} | _months(orders.select(month).union(
        after.order_headers.join(buyers, "customer_id", "left_semi").select(month)))
    # Lines are many, so they are only read for the months that are not known to be touched yet.
    # An order that changed itself is in ``orders`` with both its months; any other has the same month in both versions.
    others = after.order_headers.select("order_id", month).where(~F.col("month").isin(found))
    count = others.count()
    if count:
        others = F.broadcast(others) if count <= FEW_ORDERS else others
        lines = changes["order_items"].rows("order_item_id", "order_id", "product_id", "sales")
        found |= _months(lines.join(others, "order_id").select("month").union(
            # No semi-join: Spark would do that first, with all lines.
            after.order_items.join(others, "order_id").join(products, "product_id").select("month")))
    return before.regions.sparkSession.createDataFrame([(m,) for m in sorted(found)], "month int")


def refreshed_totals(totals: MonthlyTotals, after: Warehouse, months: DataFrame) -> MonthlyTotals:
    """``totals`` with ``months`` computed anew from the tables ``after``."""
    new = monthly_totals(after, months).tables()
    return MonthlyTotals(**{name: old.join(months, "month", "left_anti").unionByName(new[name])
                            for name, old in totals.tables().items()})


def lines_that_may_differ(before: Warehouse, changes: dict[str, TableChange]) -> DataFrame:
    """The ids of lines, other than new ones, whose row in the line view may not be the same after the changes."""
    orders, products, customers = (
        changes[name].rows(*before.table(name).columns).select(key)
        for name, key in (("order_headers", "order_id"), ("products", "product_id"), ("customers", "customer_id")))
    changed = changes["order_items"]
    lines = row_changes(changed.before, changed.after).select("order_item_id")
    orders = orders.union(before.order_headers.join(customers, "customer_id", "left_semi").select("order_id")).distinct()
    items = before.order_items
    return lines.union(items.select("order_item_id", "order_id").join(orders, "order_id", "left_semi").select("order_item_id")) \
        .union(items.join(products, "product_id", "left_semi").select("order_item_id")).distinct()


# ------------------------------------------------------------ views from totals

def _known_buyers(totals: MonthlyTotals, wh: Warehouse) -> DataFrame:
    """Customer totals of lines whose buyer and product are known; a repeated customer repeats them."""
    known = totals.customers.where("sold_lines > 0").join(_copies(wh.customers, "customer_id", "copies"), "customer_id")
    return known.withColumn("revenue", F.col("sold_sales") * F.col("copies"))


def line_count(totals: MonthlyTotals, wh: Warehouse) -> int:
    """Rows of the line view."""
    known = _known_buyers(totals, wh).join(_copies(wh.regions, "region_id", "regions"), "region_id")
    return known.agg(F.sum(F.col("sold_lines") * F.col("copies") * F.col("regions")).cast("bigint")).first()[0] or 0


def monthly_revenue(totals: MonthlyTotals, wh: Warehouse) -> DataFrame:
    known = _known_buyers(totals, wh).join(_copies(wh.regions, "region_id", "regions"), "region_id") \
        .groupBy("month", "customer_id") \
        .agg(F.sum(F.col("revenue") * F.col("regions")).alias("revenue"), F.sum("sold_orders").alias("orders"))
    months = known.groupBy("month").agg(F.sum("revenue").alias("monthly_revenue"), F.sum("orders").alias("order_count"),
                                        F.count(F.lit(1)).alias("active_customers"))
    return views.monthly_trend(months.select(F.floor(F.col("month") / 100).alias("order_year"),
                                             (F.col("month") % 100).alias("order_month"),
                                             "monthly_revenue", "order_count", "active_customers"))


def customer_totals(totals: MonthlyTotals, wh: Warehouse) -> DataFrame:
    per_customer = totals.customers.groupBy("customer_id").agg(
        F.sum("orders").alias("total_orders"), F.sum("sales").alias("c_sales"),
        F.sum("priced_lines").alias("c_priced_lines"), F.min("first_date").alias("first_order_date"),
        F.max("last_date").alias("last_order_date"))
    return views.with_customers(per_customer, wh.customers)


def regional_sales(totals: MonthlyTotals, wh: Warehouse) -> DataFrame:
    per_customer = totals.customers.join(wh.regions, "region_id").groupBy("region_name", "state", "customer_id") \
        .agg(F.sum("orders").alias("orders"), F.sum("sales").alias("sales"))
    return views.ranked_states(per_customer.groupBy("region_name", "state").agg(
        F.sum("orders").alias("order_count"), F.count("customer_id").alias("unique_customers"),
        F.sum("sales").alias("revenue")))


def category_performance(totals: MonthlyTotals) -> DataFrame:
    return views.shares_in_category(totals.categories.groupBy("category", "sub_category").agg(
        F.sum("orders").alias("orders_containing"), F.sum("lines").alias("line_items_sold"),
        F.sum("sales").alias("revenue"), F.sum("priced_lines").alias("priced_lines")))


def top_products_per_category(totals: MonthlyTotals, wh: Warehouse) -> DataFrame:
    per_product = totals.products.groupBy("product_id").agg(F.sum("lines").alias("p_lines"), F.sum("sales").alias("p_sales"))
    return views.ranked_products(views.with_products(per_product, wh.products))


def kpi_summary(totals: MonthlyTotals, wh: Warehouse) -> DataFrame:
    # Summed up before the join, so that one row per customer is shuffled.
    per_customer = totals.customers.where("sold_lines > 0").groupBy("customer_id").agg(
        F.sum("sold_sales").cast("decimal(28,4)").alias("sales"), F.sum("sold_orders").alias("orders"),
        F.min("first_sold_date").alias("first_date"), F.max("last_sold_date").alias("last_date")) \
        .join(_copies(wh.customers, "customer_id", "copies"), "customer_id") \
        .withColumn("revenue", F.col("sales") * F.col("copies"))
    products = totals.products.where("bought_lines > 0").join(wh.products, "product_id", "left_semi") \
        .select("product_id").distinct().agg(F.count(F.lit(1)).alias("total_products"))
    found = per_customer.agg(
        F.sum("revenue").alias("revenue"), F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"),
        F.count(F.lit(1)).alias("total_customers"), F.min("first_date").alias("first_order_date"),
        F.max("last_date").alias("last_order_date"))
    # Two single rows.
    return views.headline_figures(found.crossJoin(products))


def kpi_views(totals: MonthlyTotals, wh: Warehouse) -> dict[str, DataFrame]:
    """The eight KPI views by name; all but the view of single lines come from the totals."""
    ensure_checkpoint_dir(wh.customers.sparkSession)
    # Two views rank the customers several times over.
    per_customer = customer_totals(totals, wh).checkpoint()
    return {
        "v_order_revenue": views.order_revenue(wh),
        "v_monthly_revenue": monthly_revenue(totals, wh),
        "v_top_customers": views.top_customers_from_totals(per_customer),
        "v_category_performance": category_performance(totals),
        "v_regional_sales": regional_sales(totals, wh),
        "v_customer_rfm": views.customer_rfm_from_totals(per_customer, views.latest_order_date(wh.order_headers)),
        "v_top_products_per_category": top_products_per_category(totals, wh),
        "v_kpi_summary": kpi_summary(totals, wh),
    }
