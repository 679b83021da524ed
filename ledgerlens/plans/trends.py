"""Month-by-month movements: products that sell less and less, and the yearly cycle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.plans.views import _typed, order_revenue
from ledgerlens.sources.tables import Warehouse

SLOW_MOVING_COLUMNS = (
    "category string, sub_category string, product_id string, product_name string, slow_months int, "
    "revenue_before decimal(22,4), revenue_last_month decimal(22,4), last_sold_month date")
SEASONAL_COLUMNS = ("category string, sub_category string, month date, revenue decimal(22,4), trend double, "
                    "seasonal double, remainder double")


def _month_number() -> Column:
    """Months since year 0, so that neighbouring months differ by 1."""
    return F.year("order_date") * 12 + F.month("order_date") - 1


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def slow_moving_products(wh: Warehouse, months: int = 3) -> DataFrame:
    """Products whose revenue fell, or stayed at nothing, in each of the last ``months`` months or more.

    A month without sales has revenue 0. Only months in or right after one with
    sales can end a run of slow months, so no others are looked at: a
    product costs as many rows as it has months with sales, twice at most.
    """
    product = ["category", "sub_category", "product_id", "product_name"]
    sold = order_revenue(wh).groupBy(*product, _month_number().alias("month")) \
        .agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("revenue"))
    last = sold.agg(F.max("month")).scalar()
    rows = sold.select(*product, F.inline(F.array(
        F.struct("month", "revenue", F.lit(True).alias("is_sold")),
        F.struct((F.col("month") + 1).alias("month"), F.lit(0).cast("decimal(22,4)").alias("revenue"),
                 F.lit(False).alias("is_sold")))))
    rows = rows.groupBy(*product, "month").agg(F.sum("revenue").alias("revenue"), F.max("is_sold").alias("is_sold"))
    before = Window.partitionBy(*product).orderBy("month")
    # The month before has a row too if it had sales.
    previous = F.when(F.lag("month").over(before) == F.col("month") - 1, F.lag("revenue").over(before)).otherwise(0)
    is_slow = (F.col("revenue") < F.col("previous")) | ((F.col("revenue") == 0) & (F.col("previous") == 0))
    is_first = F.lag("month").over(before).isNull()
    ends_run = F.col("is_first") | ~is_slow
    found = rows.withColumns({"previous": previous, "is_first": is_first}).where(F.col("month") <= last).groupBy(*product).agg(
        F.max(F.when(ends_run, F.struct("month", "revenue"))).alias("stop"),
        F.coalesce(F.max(F.when(F.col("month") == last, F.col("revenue"))), F.lit(0)).alias("revenue_last_month"),
        F.max(F.when(F.col("is_sold"), F.col("month"))).alias("last_sold"))
    listed = found.withColumn("slow_months", last - F.col("stop.month")).where(F.col("slow_months") >= months)
    return _typed(listed.select(*product, "slow_months", F.col("stop.revenue").alias("revenue_before"), "revenue_last_month",
                                _first_day(F.col("last_sold")).alias("last_sold_month")), SLOW_MOVING_COLUMNS)


def seasonal_decomposition(wh: Warehouse) -> DataFrame:
    """Each sub-category's monthly revenue as trend, season and remainder, which add up to it.

    The trend is the mean of the year around a month. The season is how far
    a calendar month usually lies from the trend, against the other eleven.
    """
    series = ["category", "sub_category"]
    sold = order_revenue(wh).groupBy(*series, _month_number().alias("month")).agg(F.sum("sales").alias("revenue"))
    span = sold.agg(F.min("month").alias("first"), F.max("month").alias("last")).dropna()
    # A few dozen sub-categories times the months of the data.
    grid = sold.select(*series).distinct().crossJoin(span.select(F.explode(F.sequence("first", "last")).alias("month")))
    full = grid.withColumn("revenue", F.lit(0)).union(sold).groupBy(*series, "month").agg(F.sum("revenue").alias("revenue"))
    whole = Window.partitionBy(*series)
    order = whole.orderBy("month")
    year = F.sum("revenue").over(order.rowsBetween(-5, 5)) * 2 + F.lag("revenue", 6).over(order) + F.lead("revenue", 6).over(order)
    # A window near either end has fewer months, but no sixth month before or after.
    found = full.withColumns({"trend": year.cast("double") / 24, "place": F.row_number().over(order)})
    distance = F.col("revenue").cast("double") - F.col("trend")
    found = found.withColumn("effect", F.avg(distance).over(Window.partitionBy(*series, F.col("month") % 12)))
    # The first twelve rows of a series have the effect of each calendar month once.
    once = F.when(F.col("place") <= 12, F.col("effect"))
    found = found.withColumn("seasonal", F.when(F.count(once).over(whole) == 12, F.col("effect") - F.avg(once).over(whole)))
    return _typed(found.select(*series, _first_day(F.col("month")).alias("month"), "revenue", "trend", "seasonal",
                               (distance - F.col("seasonal")).alias("remainder")), SEASONAL_COLUMNS)
