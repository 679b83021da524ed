"""Order-insensitive comparison of a Spark result with independent DuckDB SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("order_export", "regions", "customers", "products", "order_headers", "order_items")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of_spark(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_sql(con, sql: str):
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, sql_rows, label=""):
    a, b = Counter(spark_rows), Counter(sql_rows)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_sql = list((b - a).elements())[:5]
        raise AssertionError(
            f"{label}: {len(spark_rows)} Spark rows vs {len(sql_rows)} SQL rows\n"
            f"only in Spark: {only_spark}\nonly in SQL: {only_sql}")
