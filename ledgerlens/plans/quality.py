"""Data-quality checks for the warehouse tables and the raw export.

The stored Parquet tables enforce no key, not-null or reference rule, so
each rule is a DataFrame job that reports its violations. Comparisons are
exact (binary): case, accents and spaces matter. Every check is one
aggregation per table or an anti-join against pre-aggregated keys, so the
work stays distributed and the shuffles stay small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens import schema
from ledgerlens.functions.parsing import parse_dayfirst_date, parse_sales
from ledgerlens.sources.tables import WAREHOUSE_TABLES, Warehouse


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ----------------------------------------------------------------- unique keys

def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values held by two or more rows, and whether those rows are all identical.

    Repeated keys are found from the key column alone; only their rows
    are then compared column by column, so the wide comparison touches a
    small share of the table.
    """
    repeated = (df.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1))
    versions = (df.join(repeated.select(key), key, "left_semi").groupBy(key)
                .agg(F.count_distinct(F.struct(*df.columns)).alias("_versions")))
    return repeated.join(versions, key).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
        F.col(key).cast("string").alias("key_value"), "occurrences",
        (F.col("_versions") == 1).alias("identical"))


def check_unique_keys(wh: Warehouse) -> DataFrame:
    return _union([duplicate_keys(wh.table(t), t, k) for t, k in schema.KEY_RULES])


# -------------------------------------------------------------------- not null

def required_columns(wh: Warehouse) -> list[tuple[str, str]]:
    return [(t, c) for t in WAREHOUSE_TABLES for c in wh.table(t).columns
            if (t, c) not in schema.NULLABLE_COLUMNS]


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One pass over a table: rows and null count per column, as one row per column."""
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(columns)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("null_rows"))
                        for i, c in enumerate(columns)])
    return agg.select(F.lit(table).alias("table_name"), F.inline(entries), "total_rows") \
        .select("table_name", "column_name", "null_rows", "total_rows")


def check_not_null(wh: Warehouse) -> DataFrame:
    required = required_columns(wh)
    return _union([null_counts(wh.table(t), t, [c for tt, c in required if tt == t])
                   for t in WAREHOUSE_TABLES])


# ------------------------------------------------------------------ references

def missing_references(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                       label_child: str, label_parent: str) -> DataFrame:
    """Child values with no exactly equal parent key, with the child rows holding each."""
    used = child.where(F.col(child_col).isNotNull()) \
        .groupBy(F.col(child_col).alias("_v")).agg(F.count(F.lit(1)).alias("child_rows"))
    keys = parent.select(F.col(parent_col).alias("_v")).distinct()
    return used.join(keys, "_v", "left_anti").select(
        F.lit(label_child).alias("child"), F.lit(label_parent).alias("parent"),
        F.col("_v").cast("string").alias("value"), "child_rows")


def check_foreign_keys(wh: Warehouse) -> DataFrame:
    return _union([
        missing_references(wh.table(ct), cc, wh.table(pt), pc, f"{ct}.{cc}", f"{pt}.{pc}")
        for ct, cc, pt, pc in schema.FOREIGN_KEYS])


# --------------------------------------------------------------------- domains

def out_of_domain(df: DataFrame, table: str, column: str, allowed) -> DataFrame:
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    "value", "rows"))


def check_enum_domains(wh: Warehouse, rules=schema.ENUM_RULES) -> DataFrame:
    return _union([out_of_domain(wh.table(t), t, c, allowed) for t, c, allowed in rules])


# ---------------------------------------------------------------- type bounds

def _length_violations(df: DataFrame, table: str, column: str, limit: int) -> DataFrame:
    length = F.char_length(F.col(column))
    return (df.where(length > limit)
            .agg(F.count(F.lit(1)).alias("violating_rows"), F.max(length).alias("_worst"))
            .where(F.col("violating_rows") > 0)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.lit(f"max_length {limit}").alias("rule"), "violating_rows",
                    F.col("_worst").cast("string").alias("worst")))


def _range_violations(df: DataFrame, table: str, column: str, upper: int) -> DataFrame:
    value = F.col(column).cast("decimal(38,0)")
    distance = F.when(value < 0, -value).otherwise(value - F.lit(upper))
    return (df.where((value < 0) | (value > upper))
            .agg(F.count(F.lit(1)).alias("violating_rows"),
                 F.max_by(value, F.struct(distance, value)).alias("_worst"))
            .where(F.col("violating_rows") > 0)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.lit(f"range 0..{upper}").alias("rule"), "violating_rows",
                    F.col("_worst").cast("string").alias("worst")))


def check_type_bounds(wh: Warehouse) -> DataFrame:
    frames = [_length_violations(wh.table(t), t, c, n) for t, c, n in schema.MAX_LENGTHS]
    frames += [_range_violations(wh.table(t), t, c, n) for t, c, n in schema.RANGES]
    return _union(frames)


# --------------------------------------------------------- combined report

def rule_violations(wh: Warehouse) -> list[tuple[str, str, str, DataFrame]]:
    """Every rule instance as (check, table, column, offending rows)."""
    rules = []
    for table, key in schema.KEY_RULES:
        df = wh.table(table)
        dup = df.where(F.col(key).isNotNull()).groupBy(key).count() \
            .where(F.col("count") > 1).select(key)
        rules.append(("check_unique_keys", table, key, df.join(dup, key, "left_semi")))
    for table, column in required_columns(wh):
        rules.append(("check_not_null", table, column,
                      wh.table(table).where(F.col(column).isNull())))
    for ct, cc, pt, pc in schema.FOREIGN_KEYS:
        child = wh.table(ct)
        keys = wh.table(pt).select(F.col(pc).alias(cc)).distinct()
        rules.append(("check_foreign_keys", ct, cc,
                      child.where(F.col(cc).isNotNull()).join(keys, cc, "left_anti")))
    for table, column, allowed in schema.ENUM_RULES:
        rules.append(("check_enum_domains", table, column, wh.table(table).where(
            F.col(column).isNotNull() & ~F.col(column).isin(*allowed))))
    for table, column, limit in schema.MAX_LENGTHS:
        rules.append(("check_type_bounds", table, column,
                      wh.table(table).where(F.char_length(F.col(column)) > limit)))
    for table, column, upper in schema.RANGES:
        value = F.col(column).cast("decimal(38,0)")
        rules.append(("check_type_bounds", table, column,
                      wh.table(table).where((value < 0) | (value > upper))))
    return rules


def row_rules(wh: Warehouse) -> dict[str, list[tuple[str, str, Column]]]:
    """Per table: (check, column, violating-row predicate) for every row-local rule."""
    rules: dict[str, list] = {t: [] for t in WAREHOUSE_TABLES}
    for table, column in required_columns(wh):
        rules[table].append(("check_not_null", column, F.col(column).isNull()))
    for table, column, allowed in schema.ENUM_RULES:
        rules[table].append(("check_enum_domains", column,
                             F.col(column).isNotNull() & ~F.col(column).isin(*allowed)))
    for table, column, limit in schema.MAX_LENGTHS:
        rules[table].append(("check_type_bounds", column, F.char_length(F.col(column)) > limit))
    for table, column, upper in schema.RANGES:
        value = F.col(column).cast("decimal(38,0)")
        rules[table].append(("check_type_bounds", column, (value < 0) | (value > upper)))
    return rules


def validation_report(wh: Warehouse) -> DataFrame:
    """One row per rule instance with its violation count; passed means none.

    Row-local rules (not-null, domain, length, range) are counted in one
    aggregation pass per table; keys and references need a grouping or an
    anti-join each.
    """
    frames = []
    for table, key in schema.KEY_RULES:
        df = wh.table(table)
        frames.append(df.where(F.col(key).isNotNull()).groupBy(key)
                      .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                      .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
                      .select(F.lit("check_unique_keys").alias("check"),
                              F.lit(table).alias("table_name"), F.lit(key).alias("column_name"),
                              "violations"))
    for table, rules in row_rules(wh).items():
        if not rules:
            continue
        counts = wh.table(table).agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}")
                                       for i, (_, _, cond) in enumerate(rules)])
        entries = F.array(*[F.struct(F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                                     F.lit(column).alias("column_name"),
                                     F.col(f"r{i}").alias("violations"))
                            for i, (check, column, _) in enumerate(rules)])
        frames.append(counts.select(F.inline(entries)))
    for ct, cc, pt, pc in schema.FOREIGN_KEYS:
        missing = missing_references(wh.table(ct), cc, wh.table(pt), pc, ct, pt)
        frames.append(missing.agg(F.coalesce(F.sum("child_rows"), F.lit(0)).alias("violations"))
                      .select(F.lit("check_foreign_keys").alias("check"),
                              F.lit(ct).alias("table_name"), F.lit(cc).alias("column_name"),
                              "violations"))
    return _union(frames).withColumn("violations", F.col("violations").cast("bigint")) \
        .withColumn("passed", F.col("violations") == 0)


def write_offending_rows(wh: Warehouse, report_rows, target: str) -> list[str]:
    """Write the offending rows of each failed rule under the new folder ``target``.

    Row-local rules are written in one pass per table: each offending row
    once per rule it breaks, partitioned by ``rule`` (``check.column``) under
    ``target/<table>``. Key and reference rules are written to
    ``target/<table>/rule=<check>.<column>`` from their own grouping or
    anti-join. Returns the folders written.
    """
    failed = {(r["check"], r["table_name"], r["column_name"]) for r in report_rows
              if not r["passed"]}
    written = []
    for table, rules in row_rules(wh).items():
        chosen = [(f"{check}.{column}", cond) for check, column, cond in rules
                  if (check, table, column) in failed]
        if not chosen:
            continue
        df = wh.table(table)
        tags = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(label))
                                  for label, cond in chosen]), lambda x: x.isNotNull())
        path = f"{target}/{table}/row_rules"
        (df.withColumn("rule", F.explode(tags))
         .write.mode("errorifexists").partitionBy("rule").parquet(path))
        written.append(path)
    for check, table, column, rows in rule_violations(wh):
        if (check, table, column) in failed and check in ("check_unique_keys",
                                                          "check_foreign_keys"):
            path = f"{target}/{table}/key_rules/rule={check}.{column}"
            rows.write.mode("errorifexists").parquet(path)
            written.append(path)
    return written


def read_offending_rows(spark, target: str, check: str, table: str, column: str) -> DataFrame:
    """The rows written for one failed rule by :func:`write_offending_rows`."""
    folder = "key_rules" if check in ("check_unique_keys", "check_foreign_keys") else "row_rules"
    return spark.read.parquet(f"{target}/{table}/{folder}/rule={check}.{column}")


# ----------------------------------------------------------- export-side rules

FD_RULES = (
    ("customer", "customer_id", ("customer_name", "segment")),
    ("product", "product_id", ("category", "sub_category")),
    ("order", "order_id", ("customer_id", "order_date", "ship_date", "ship_mode", "country",
                           "city", "state", "postal_code", "region")),
)


def check_functional_dependencies(export: DataFrame) -> DataFrame:
    """Export keys whose supposedly fixed attributes take two or more combinations."""
    frames = []
    for rule, key, attrs in FD_RULES:
        frames.append(
            export.groupBy(key)
            .agg(F.count_distinct(F.struct(*attrs)).alias("variants"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("variants") >= 2)
            .select(F.lit(rule).alias("rule"), F.col(key).alias("key_value"), "variants", "rows"))
    return _union(frames)


def _too_long() -> Column:
    limits = (("customer_id", 10), ("order_id", 20), ("product_id", 20),
              ("customer_name", 100), ("city", 100), ("product_name", 255))
    return reduce(lambda a, b: a | b,
                  [F.coalesce(F.char_length(F.col(c)) > n, F.lit(False)) for c, n in limits])


def quarantine_reasons() -> Column:
    """Every failed rule of an export line, in a fixed order."""
    od = parse_dayfirst_date(F.col("order_date"))
    sd = parse_dayfirst_date(F.col("ship_date"))
    missing_sales = F.col("sales").isNull() | (F.col("sales") == "")
    checks = [
        ("bad_order_date", od.isNull()),
        ("bad_ship_date", sd.isNull()),
        ("ship_before_order", od.isNotNull() & sd.isNotNull() & (sd < od)),
        ("missing_sales", missing_sales),
        ("bad_sales", ~missing_sales & parse_sales(F.col("sales")).isNull()),
        ("unknown_region", ~F.coalesce(F.col("region").isin(*[n for _, n in schema.REGION_MAP]),
                                       F.lit(False))),
        ("bad_segment", ~F.coalesce(F.col("segment").isin(*schema.SEGMENTS), F.lit(False))),
        ("bad_category", ~F.coalesce(F.col("category").isin(*schema.CATEGORIES), F.lit(False))),
        ("bad_ship_mode", ~F.coalesce(F.col("ship_mode").isin(*schema.SHIP_MODES), F.lit(False))),
        ("too_long", _too_long()),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]),
                    lambda x: x.isNotNull())


def export_quarantine(export: DataFrame) -> DataFrame:
    """Each export line with the reasons it fails, if any."""
    return export.select("row_id", "source_file", "extracted_at",
                         quarantine_reasons().alias("reasons")) \
        .withColumn("is_clean", F.size("reasons") == 0)


def split_quarantine(export: DataFrame, clean_dir: str, quarantine_dir: str) -> None:
    """Write clean lines to one folder and failed lines, with reasons, to another."""
    flagged = export.withColumn("reasons", quarantine_reasons())
    flagged.where(F.size("reasons") == 0).drop("reasons") \
        .write.mode("errorifexists").parquet(clean_dir)
    flagged.where(F.size("reasons") > 0).write.mode("errorifexists").parquet(quarantine_dir)
