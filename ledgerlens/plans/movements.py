"""How customers, baskets and reported figures move over time.

Every analysis first reduces the lines to customers, orders or months; what
follows works on those few rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import ratio
from ledgerlens.functions.parsing import parse_dayfirst_date, parse_sales
from ledgerlens.plans import views
from ledgerlens.plans.views import _typed
from ledgerlens.session import ensure_checkpoint_dir
from ledgerlens.sources.tables import Warehouse


def basket_affinity(wh: Warehouse) -> DataFrame:
    """Sub-category pairs bought in the same order, with support and lift."""
    kinds = wh.products.select("product_id", "sub_category").dropna(subset=["sub_category"]).distinct()
    baskets = wh.order_items.select("order_id", "product_id").join(kinds, "product_id") \
        .groupBy("order_id").agg(F.sort_array(F.collect_set("sub_category")).alias("kinds"))
    # A sub-category paired with itself counts its orders, and the pair of
    # nulls counts all orders, so one pass counts everything.
    every = F.array(F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b")))
    pairs = F.flatten(F.transform("kinds", lambda a: F.transform(
        F.filter("kinds", lambda b: b >= a), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    counts = baskets.select(F.explode(F.concat(every, pairs)).alias("pair")).groupBy("pair.a", "pair.b") \
        .agg(F.count(F.lit(1)).alias("n"))
    # From here on there are as many rows as pairs of sub-categories.
    whole = Window.partitionBy()
    counts = counts.withColumn("total_orders", F.max(F.when(F.col("a").isNull(), F.col("n"))).over(whole)).dropna()
    for side in ("a", "b"):
        alone = F.max(F.when(F.col("a") == F.col("b"), F.col("n"))).over(Window.partitionBy(side))
        counts = counts.withColumn(f"orders_{side}", alone)
    n, total = F.col("n").cast("double"), F.col("total_orders")
    out = counts.where("a < b").select(
        F.col("a").alias("sub_category_a"), F.col("b").alias("sub_category_b"), "orders_a", "orders_b",
        F.col("n").alias("orders_both"), "total_orders", (n / total).alias("support"),
        (n * total / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))
    return _typed(out, "sub_category_a string, sub_category_b string, orders_a bigint, orders_b bigint, "
                       "orders_both bigint, total_orders bigint, support double, lift double")


def customer_lifetime_cohorts(wh: Warehouse) -> DataFrame:
    """Cumulative value of the customers who first ordered in a month, for every month since."""
    month = F.trunc("order_date", "month")
    copies = wh.customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("copies"))
    months = wh.order_items.select("order_id", "sales") \
        .join(wh.order_headers.select("order_id", "customer_id", month.alias("month")), "order_id") \
        .groupBy("customer_id", "month").agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("sales")) \
        .join(copies, "customer_id")
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = months.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.sum(F.col("sales") * F.col("copies")).alias("revenue"),
        F.count_if(F.col("month") == F.col("cohort_month")).alias("joined"))
    # A cohort has at most as many rows as the history has months.
    last = wh.order_headers.agg(F.max(month)).scalar()
    steps = F.explode(F.sequence(F.lit(0), F.months_between(last, "cohort_month").cast("int")))
    grid = cohorts.where("month = cohort_month").select(
        "cohort_month", F.col("joined").alias("cohort_customers"), steps.alias("months_since_first"))
    known = cohorts.select("cohort_month", "revenue",
                           F.months_between("month", "cohort_month").cast("int").alias("months_since_first"))
    so_far = Window.partitionBy("cohort_month").orderBy("months_since_first") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = grid.join(known, ["cohort_month", "months_since_first"], "left") \
        .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(22,4)")) \
        .withColumn("cumulative_revenue", F.sum("revenue").over(so_far)) \
        .withColumn("cumulative_value_per_customer", ratio(F.col("cumulative_revenue"), F.col("cohort_customers"), 2))
    return _typed(out, "cohort_month date, months_since_first int, cohort_customers bigint, revenue decimal(22,4), "
                       "cumulative_revenue decimal(32,4), cumulative_value_per_customer decimal(38,2)")


def region_growth_drivers(wh: Warehouse) -> DataFrame:
    """Each region's yearly revenue change, split by what its customers did."""
    active = views.order_revenue(wh).groupBy("region_name", "customer_id", "order_year") \
        .agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("revenue"))
    years = Window.partitionBy("region_name", "customer_id").orderBy("order_year")
    before, year = F.lag("order_year").over(years), F.col("order_year")
    seen = active.select("*", before.alias("before"), F.lag("revenue").over(years).alias("earlier"),
                         F.lead("order_year").over(years).alias("after"))
    both = F.col("before") == year - 1
    movement = F.when(F.col("before").isNull(), "new").when(~both, "returned") \
        .when(F.col("revenue") >= F.col("earlier"), "grew").otherwise("shrank")
    change = F.col("revenue") - F.when(both, F.col("earlier")).otherwise(0)
    stayed = F.struct(year.alias("order_year"), movement.alias("movement"), change.cast("decimal(32,4)").alias("change"))
    lost = F.struct((year + 1).alias("order_year"), F.lit("lost").alias("movement"),
                    (-F.col("revenue")).cast("decimal(32,4)").alias("change"))
    left = F.coalesce(F.col("after") != year + 1, F.lit(True))
    moves = seen.select("region_name", F.inline(F.when(left, F.array(stayed, lost)).otherwise(F.array(stayed)))) \
        .groupBy("region_name", "order_year", "movement") \
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("change").alias("revenue_change"))
    # A handful of rows for each region and year. The first year has nothing
    # to compare with, and after the last one nobody is lost yet.
    ordered = F.when(F.col("movement") != "lost", F.col("order_year"))
    whole = Window.partitionBy()
    out = moves.select("*", F.min(ordered).over(whole).alias("first_year"), F.max(ordered).over(whole).alias("last_year")) \
        .where("order_year > first_year and order_year <= last_year")
    return _typed(out, "region_name string, order_year int, movement string, customers bigint, "
                       "revenue_change decimal(32,4)")


def revenue_restatements(export: DataFrame) -> DataFrame:
    """Each order month's revenue as it was known at the end of every export month.

    A line counts from the month it was first exported; when a later month
    exports it again, the old copy is taken back and the new one added. The
    running sum of these changes is what was known.
    """
    # The day in UTC, whatever the session's time zone is.
    known_day = F.date_from_unix_date(F.floor(F.unix_seconds("extracted_at") / 86400).cast("int"))
    known_month = F.trunc(known_day, "month")
    latest = F.max_by(F.struct("order_date", "sales"), F.struct("extracted_at", "source_file", *export.columns))
    copies = export.groupBy("row_id", known_month.alias("known_month")).agg(latest.alias("copy")).select(
        "row_id", "known_month", F.trunc(parse_dayfirst_date(F.col("copy.order_date")), "month").alias("order_month"),
        F.coalesce(parse_sales(F.col("copy.sales")), F.lit(0)).cast("decimal(22,4)").alias("sales"))
    order = Window.partitionBy("row_id").orderBy("known_month")
    replaced = copies.select("*", F.lag("order_month").over(order).alias("old_month"),
                             F.lag("sales").over(order).alias("old_sales"))

    def change(month: str, lines: int, sales) -> F.Column:
        return F.struct(F.col(month).alias("order_month"), F.lit(lines).alias("lines"), sales.alias("sales"))

    changes = replaced.select("known_month", F.inline(F.array(
        change("order_month", 1, F.col("sales")), change("old_month", -1, -F.col("old_sales"))))) \
        .groupBy("order_month", "known_month").agg(F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))
    # Months by months: a few thousand rows at most. Months without a valid
    # date only say which export months there are.
    ensure_checkpoint_dir(export.sparkSession)
    changes = changes.checkpoint()
    grid = changes.select("known_month").distinct().join(
        changes.dropna().groupBy("order_month").agg(F.min("known_month").alias("first_known")),
        F.col("known_month") >= F.col("first_known"))
    so_far = Window.partitionBy("order_month").orderBy("known_month")
    running = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = grid.join(changes, ["order_month", "known_month"], "left").select(
        "order_month", "known_month", F.sum(F.coalesce("lines", F.lit(0))).over(running).alias("line_items"),
        F.sum(F.coalesce("sales", F.lit(0))).over(running).alias("revenue"))
    out = known.withColumn("revenue_change", F.col("revenue") - F.coalesce(F.lag("revenue").over(so_far), F.lit(0))) \
        .where("line_items > 0")
    return _typed(out, "order_month date, known_month date, line_items bigint, revenue decimal(22,4), "
                       "revenue_change decimal(23,4)")


def rfm_segment_migration(wh: Warehouse) -> DataFrame:
    """Customers by their RFM label at one year's end and at the next."""
    lines = wh.order_headers.join(wh.order_items.select("order_id").distinct(), "order_id", "left_semi") \
        .join(wh.customers.select("customer_id").distinct(), "customer_id", "left_semi")
    # Calendar years: a short list.
    years = sorted(r[0] for r in lines.select(F.year("order_date")).dropna().distinct().collect())
    ensure_checkpoint_dir(wh.order_items.sparkSession)
    labels: dict[int, DataFrame] = {}

    def at_end_of(year: int) -> DataFrame:
        if year not in labels:
            until = wh.with_tables(order_headers=wh.order_headers.where(F.year("order_date") <= year))
            labels[year] = views.customer_rfm(until) \
                .select("customer_id", "customer_name", "segment", "rfm_segment", "monetary").checkpoint()
        return labels[year]

    def moves(year: int) -> DataFrame:
        now = at_end_of(year)
        before = at_end_of(year - 1).select(
            F.struct("customer_id", "customer_name", "segment").alias("who"), F.col("rfm_segment").alias("previous_label"))
        who = F.struct("customer_id", "customer_name", "segment")
        return now.withColumn("now", who).join(before, F.col("now").eqNullSafe(F.col("who")), "left") \
            .groupBy("previous_label", F.col("rfm_segment").alias("current_label")) \
            .agg(F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("monetary"), F.lit(0)).alias("monetary")) \
            .withColumn("order_year", F.lit(year))

    spec = "order_year int, previous_label string, current_label string, customers bigint, monetary decimal(32,2)"
    if not years:
        return wh.order_items.sparkSession.createDataFrame([], spec)
    return _typed(reduce(DataFrame.unionByName, map(moves, years)), spec)


DAYS = 90


def _habits(orders: DataFrame, until) -> DataFrame:
    """What each customer's orders up to a date say about the next one."""
    since_last, since_first = (F.datediff(until, f("order_date")) for f in (F.max, F.min))
    count = F.count(F.lit(1)).cast("double")
    recent = F.count_if(F.datediff(until, F.col("order_date")) < 365).cast("double")
    return orders.where(F.col("order_date") <= until).groupBy("customer_id").agg(
        F.log1p(count).alias("orders"), F.log1p(recent).alias("recent_orders"),
        F.log1p(since_last.cast("double")).alias("since_last"), F.log1p(since_first.cast("double")).alias("since_first"))


def _learned_chance(past: DataFrame, now: DataFrame) -> DataFrame:
    """Fit on ``past`` habits with column ``again``, and give each customer of ``now`` a ``chance``."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    outcomes = past.agg(F.avg("again"), F.count(F.lit(1))).first()
    if not outcomes[1] or outcomes[0] in (0.0, 1.0):
        # With one outcome only there is nothing to tell apart.
        return now.select("customer_id", F.lit(outcomes[0] or 0.0).alias("chance"))
    features = VectorAssembler(inputCols=["orders", "recent_orders", "since_last", "since_first"], outputCol="features")
    model = Pipeline(stages=[features, LogisticRegression(labelCol="again", regParam=0.001)]).fit(past)
    return model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("chance"))


def repurchase_propensity(wh: Warehouse, days: int = DAYS) -> DataFrame:
    """Each customer's chance to order again within ``days``, and the same estimate made ``days`` earlier.

    A logistic regression on how often, how recently and how long a customer
    has ordered. It learns from what happened in the ``days`` before the date
    it estimates from, so the backtest never sees what it is tested on.
    """
    ensure_checkpoint_dir(wh.order_headers.sparkSession)
    orders = wh.order_headers.select("order_id", "customer_id", "order_date").dropna().distinct().checkpoint()
    latest = orders.agg(F.max("order_date")).first()[0]

    def chances(back: int) -> DataFrame:
        until, earlier = (F.date_sub(F.lit(latest), days * k) for k in (back, back + 1))
        again = orders.where((F.col("order_date") > earlier) & (F.col("order_date") <= until)) \
            .select("customer_id").distinct().withColumn("again", F.lit(1.0))
        past = _habits(orders, earlier).join(again, "customer_id", "left").fillna(0.0, ["again"])
        return _learned_chance(past, _habits(orders, until))

    cut = F.date_sub(F.lit(latest), days)
    customers = orders.groupBy("customer_id").agg((F.max("order_date") > cut).alias("bought"),
                                                  (F.min("order_date") <= cut).alias("known"))
    out = customers.join(chances(0).withColumnRenamed("chance", "next_probability"), "customer_id", "left") \
        .join(chances(1).withColumnRenamed("chance", "backtest_probability"), "customer_id", "left") \
        .withColumn("bought_again", F.when(F.col("known"), F.col("bought")))
    return _typed(out, "customer_id string, next_probability double, backtest_probability double, bought_again boolean")
