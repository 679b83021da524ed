"""The eight KPI views against independent DuckDB SQL, on clean and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from ledgerlens.plans import views
from ledgerlens.plans.views_sql import VIEW_SQL
from ledgerlens.sources.tables import load_warehouse


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", list(views.VIEW_BUILDERS))
def test_view_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = rows_of_spark(views.VIEW_BUILDERS[name](load_warehouse(spark, data_dir)))
    want = rows_of_sql(duck(data_dir), VIEW_SQL[name])
    assert_same_rows(got, want, f"{name} on {folder}")


def test_view_column_names(spark, data_root):
    wh = load_warehouse(spark, f"{data_root}/sf0.001")
    for name, build in views.VIEW_BUILDERS.items():
        sql_cols = [d[0] for d in duck(f"{data_root}/sf0.001").execute(VIEW_SQL[name]).description]
        assert build(wh).columns == sql_cols, name


def test_hot_customer_is_spread_over_tasks(spark):
    """A customer with a third of all orders gives the same rows without one task taking them all."""
    from ledgerlens.operators.skew import join_splitting_hot_keys
    orders = spark.range(3000).selectExpr("id AS order_id", "IF(id % 3 = 0, 'guest', concat('c', id)) AS customer_id")
    customers = orders.select("customer_id").distinct().selectExpr("customer_id", "upper(customer_id) AS customer_name")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        split = join_splitting_hot_keys(orders, customers, "customer_id")
        plain = orders.join(customers, "customer_id").select(split.columns)
        assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))
        by_task = split.where("customer_id = 'guest'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sum(r["count"] for r in by_task) == 1000 and max(r["count"] for r in by_task) < 500


def test_hot_keys_are_bounded(spark):
    from ledgerlens.operators.skew import hot_keys, join_splitting_hot_keys
    # One planted key holds a third of the rows; the others hold one row each.
    rows = [("hot", i) for i in range(300)] + [(f"k{i}", i) for i in range(600)] + [(None, 0)]
    left = spark.createDataFrame(rows, "key string, v int")
    assert hot_keys(left, "key", 0.05) == ["hot"]
    right = spark.createDataFrame([("hot", "H"), ("k1", "one"), ("k1", "uno")], "key string, w string")
    split = join_splitting_hot_keys(left, right, "key", 0.05).collect()
    plain = left.join(right, "key").collect()
    assert sorted(map(tuple, split)) == sorted(map(tuple, plain))
