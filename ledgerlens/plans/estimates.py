"""Estimates for very large line tables, behavioural clusters and revenue forecasts.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``),
which merge map-side and never shuffle the distinct values themselves.
Quantiles use Spark's mergeable percentile sketch. Clustering uses Spark
MLlib k-means, whose iterations are distributed jobs over the customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import growth_percent
from ledgerlens.plans import views
from ledgerlens.plans.views import _typed
from ledgerlens.sources.tables import Warehouse

# Relative standard deviation of the distinct-count sketches: 0.5%, so a
# 3% error bound is six standard deviations away.
SKETCH_RSD = 0.005
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_kpi_summary(wh: Warehouse, rsd: float = SKETCH_RSD) -> DataFrame:
    """Headline totals with sketched distinct counts of orders, customers and products."""
    lines = views.kpi_lines(wh)
    out = lines.agg(
        F.round(F.sum("sales"), 2).alias("total_revenue"),
        F.approx_count_distinct("order_id", rsd).alias("est_orders"),
        F.approx_count_distinct("customer_id", rsd).alias("est_customers"),
        F.approx_count_distinct("product_id", rsd).alias("est_products"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    return _typed(out, "total_revenue decimal(22,2), est_orders double, est_customers double, "
                       "est_products double, first_order_date date, last_order_date date")


def approx_monthly_active_customers(wh: Warehouse, rsd: float = SKETCH_RSD) -> DataFrame:
    """Monthly revenue (exact) with a sketched count of active customers."""
    out = views.order_revenue(wh).groupBy("order_year", "order_month").agg(
        F.sum("sales").alias("monthly_revenue"),
        F.approx_count_distinct("customer_id", rsd).alias("est_active_customers"))
    return _typed(out, "order_year int, order_month int, monthly_revenue decimal(22,4), "
                       "est_active_customers double")


def approx_order_value_quantiles(wh: Warehouse, quantiles=QUANTILES,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of order value per customer segment.

    ``accuracy`` bounds the rank error of each answer by ``n / accuracy``.
    """
    orders = views.order_revenue(wh).groupBy("order_id", "segment") \
        .agg(F.sum("sales").alias("value")).where(F.col("value").isNotNull())
    sketches = orders.groupBy("segment").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(F.col("value").cast("double"), list(quantiles), accuracy)
        .alias("_values"))
    probs = F.array(*[F.lit(float(p)) for p in quantiles])
    out = sketches.select("segment", "orders",
                          F.inline(F.arrays_zip(probs.alias("p"), F.col("_values").alias("value_at_p"))))
    return _typed(out, "segment string, p double, orders bigint, value_at_p double")


def rfm_kmeans_segments(wh: Warehouse, k: int = 5, seed: int = 42, max_iter: int = 30) -> DataFrame:
    """Cluster customers on standardized recency, frequency and log-monetary values.

    Clusters are renumbered 1..k by descending mean monetary value, so the
    numbering is stable across runs; the output lists each customer with
    its cluster and the cluster's centroid in the original units.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    totals = views.customer_totals(wh.order_items, wh.order_headers, wh.customers)
    anchor = views.latest_order_date(wh.order_headers)
    feats = totals.select(
        "customer_id", "customer_name", "segment",
        F.datediff(anchor, F.col("last_order_date")).alias("recency_days"),
        F.col("total_orders").alias("frequency"),
        F.col("lifetime_value").alias("monetary"),
    ).withColumn("_log_monetary", F.log1p(F.greatest(F.coalesce(F.col("monetary").cast("double"),
                                                                  F.lit(0.0)), F.lit(0.0))))
    assembler = VectorAssembler(inputCols=["recency_days", "frequency", "_log_monetary"],
                                outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features",
                    predictionCol="_cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(feats)
    assigned = model.transform(feats)
    # k rows: one per cluster, renumbered by spend.
    centers = assigned.groupBy("_cluster").agg(
        F.avg("recency_days").alias("center_recency_days"),
        F.avg("frequency").alias("center_frequency"),
        F.avg(F.col("monetary").cast("double")).alias("center_monetary"),
        F.count(F.lit(1)).alias("cluster_size"))
    centers = centers.withColumn(
        "cluster", F.row_number().over(Window.orderBy(F.col("center_monetary").desc_nulls_last(),
                                                      "_cluster")))
    out = assigned.join(F.broadcast(centers), "_cluster")
    return _typed(out, "customer_id string, customer_name string, segment string, "
                       "recency_days int, frequency bigint, monetary decimal(22,4), cluster int, "
                       "cluster_size bigint, center_recency_days double, "
                       "center_frequency double, center_monetary double")


def monthly_revenue_forecast(wh: Warehouse, horizon: int = 6) -> DataFrame:
    """Forecast each region's revenue for the months after its history ends.

    Seasonal naive with trend: the forecast for a month is the same month's
    revenue a year earlier, scaled by the region's growth: the months of its
    last year that have the same month a year earlier, against those. Without
    any such pair there is no trend. All steps are small joins over (region,
    month) rows.
    """
    months = views.order_revenue(wh).groupBy("region_name", "order_year", "order_month") \
        .agg(F.sum("sales").alias("revenue")) \
        .withColumn("_m", F.col("order_year") * 12 + F.col("order_month") - 1)
    last = months.groupBy("region_name").agg(F.max("_m").alias("_last"))
    earlier = months.select("region_name", (F.col("_m") + 12).alias("_m"), F.col("revenue").alias("_earlier"))
    pairs = months.join(earlier, ["region_name", "_m"]).withColumnRenamed("_m", "_pair_m")
    trend = last.join(pairs, "region_name", "left").groupBy("region_name", "_last").agg(
        F.sum(F.when(F.col("_pair_m") > F.col("_last") - 12, F.col("revenue"))).alias("_recent"),
        F.sum(F.when(F.col("_pair_m") > F.col("_last") - 12, F.col("_earlier"))).alias("_prior"))
    steps = F.sequence(F.lit(1), F.lit(horizon))
    future = trend.select("region_name", "_recent", "_prior", "_last",
                          F.explode(steps).alias("step")) \
        .withColumn("_m", F.col("_last") + F.col("step"))
    # Same month one year back; for horizons past 12 months, step back whole years.
    future = future.withColumn("_base_m", F.col("_m") - 12 * F.ceil(F.col("step") / 12))
    base = months.select("region_name", F.col("_m").alias("_base_m"),
                         F.col("revenue").alias("base_revenue"))
    ratio = F.coalesce(F.try_divide(F.col("_recent").cast("double"), F.col("_prior").cast("double")),
                       F.lit(1.0))
    out = future.join(base, ["region_name", "_base_m"], "left").select(
        "region_name",
        F.floor(F.col("_m") / 12).cast("int").alias("order_year"),
        (F.col("_m") % 12 + 1).cast("int").alias("order_month"),
        "step", "base_revenue",
        growth_percent(F.col("_recent"), F.col("_prior"), 2).alias("trend_pct"),
        F.round(F.col("base_revenue").cast("double") * ratio, 2).alias("forecast_revenue"))
    return _typed(out, "region_name string, order_year int, order_month int, step int, "
                       "base_revenue decimal(22,4), trend_pct decimal(38,2), "
                       "forecast_revenue double")
