"""Independent SQL for the data-quality checks, written for DuckDB.

The statements are generated from the same rule lists the checks use
(``ledgerlens.schema``), one SELECT per rule, so tests compare each check
with a plain SQL restatement over the same tables.
"""

from __future__ import annotations

from ledgerlens import schema
from ledgerlens.plans.load_sql import dayfirst_date, sales_value

TABLE_COLUMNS = {name: [f.name for f in struct.fields]
                 for name, struct in schema.WAREHOUSE_SCHEMAS.items()}


def _row_struct(table: str) -> str:
    return "{" + ", ".join(f"'{c}': {c}" for c in TABLE_COLUMNS[table]) + "}"


def _in_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, CAST({k} AS VARCHAR) AS key_value, "
    f"count(*) AS occurrences, count(DISTINCT {_row_struct(t)}) = 1 AS identical "
    f"FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
    for t, k in schema.KEY_RULES)

_REQUIRED = [(t, c) for t in TABLE_COLUMNS for c in TABLE_COLUMNS[t]
             if (t, c) not in schema.NULLABLE_COLUMNS]

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows, count(*) AS total_rows FROM {t}"
    for t, c in _REQUIRED)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{ct}.{cc}' AS child, '{pt}.{pc}' AS parent, CAST(x.{cc} AS VARCHAR) AS value, "
    f"count(*) AS child_rows FROM {ct} x WHERE x.{cc} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {pt} p WHERE p.{pc} = x.{cc}) GROUP BY x.{cc}"
    for ct, cc, pt, pc in schema.FOREIGN_KEYS)

CHECK_ENUM_DOMAINS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({_in_list(allowed)}) GROUP BY {c}"
    for t, c, allowed in schema.ENUM_RULES)

_LENGTH_CHECKS = [
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'max_length {n}' AS rule, "
    f"count(*) AS violating_rows, CAST(max(length({c})) AS VARCHAR) AS worst "
    f"FROM {t} WHERE length({c}) > {n} HAVING count(*) > 0"
    for t, c, n in schema.MAX_LENGTHS]
_RANGE_CHECKS = [
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'range 0..{n}' AS rule, "
    f"count(*) AS violating_rows, "
    f"CAST(arg_max({c}, CASE WHEN {c} < 0 THEN -CAST({c} AS HUGEINT) "
    f"ELSE CAST({c} AS HUGEINT) - {n} END) AS VARCHAR) AS worst "
    f"FROM {t} WHERE {c} < 0 OR {c} > {n} HAVING count(*) > 0"
    for t, c, n in schema.RANGES]
CHECK_TYPE_BOUNDS_SQL = "\nUNION ALL\n".join(_LENGTH_CHECKS + _RANGE_CHECKS)


def _violation_count(check: str, table: str, column: str, condition: str) -> str:
    return (f"SELECT '{check}' AS \"check\", '{table}' AS table_name, '{column}' AS column_name, "
            f"count(*) AS violations, count(*) = 0 AS passed FROM {table} x WHERE {condition}")


_REPORT = (
    [_violation_count("check_unique_keys", t, k,
                      f"{k} IN (SELECT {k} FROM {t} WHERE {k} IS NOT NULL "
                      f"GROUP BY {k} HAVING count(*) > 1)")
     for t, k in schema.KEY_RULES]
    + [_violation_count("check_not_null", t, c, f"{c} IS NULL") for t, c in _REQUIRED]
    + [_violation_count("check_foreign_keys", ct, cc,
                        f"x.{cc} IS NOT NULL AND NOT EXISTS "
                        f"(SELECT 1 FROM {pt} p WHERE p.{pc} = x.{cc})")
       for ct, cc, pt, pc in schema.FOREIGN_KEYS]
    + [_violation_count("check_enum_domains", t, c,
                        f"{c} IS NOT NULL AND {c} NOT IN ({_in_list(allowed)})")
       for t, c, allowed in schema.ENUM_RULES]
    + [_violation_count("check_type_bounds", t, c, f"length({c}) > {n}")
       for t, c, n in schema.MAX_LENGTHS]
    + [_violation_count("check_type_bounds", t, c, f"{c} < 0 OR {c} > {n}")
       for t, c, n in schema.RANGES]
)
VALIDATE_WAREHOUSE_SQL = "\nUNION ALL\n".join(_REPORT)

_FD = (
    ("customer", "customer_id", ("customer_name", "segment")),
    ("product", "product_id", ("category", "sub_category")),
    ("order", "order_id", ("customer_id", "order_date", "ship_date", "ship_mode", "country",
                           "city", "state", "postal_code", "region")),
)
CHECK_FUNCTIONAL_DEPENDENCIES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule, {key} AS key_value, "
    f"count(DISTINCT {{{', '.join(repr(a) + ': ' + a for a in attrs)}}}) AS variants, "
    f"count(*) AS rows FROM order_export GROUP BY {key} "
    f"HAVING count(DISTINCT {{{', '.join(repr(a) + ': ' + a for a in attrs)}}}) >= 2"
    for rule, key, attrs in _FD)


def _code(name: str, condition: str) -> str:
    return f"CASE WHEN {condition} THEN '{name}' END"


_OD, _SD = dayfirst_date("order_date"), dayfirst_date("ship_date")
_MISSING = "(sales IS NULL OR sales = '')"
_REASONS = ", ".join([
    _code("bad_order_date", f"{_OD} IS NULL"),
    _code("bad_ship_date", f"{_SD} IS NULL"),
    _code("ship_before_order", f"{_OD} IS NOT NULL AND {_SD} IS NOT NULL AND {_SD} < {_OD}"),
    _code("missing_sales", _MISSING),
    _code("bad_sales", f"NOT {_MISSING} AND {sales_value('sales')} IS NULL"),
    _code("unknown_region", f"coalesce(region IN ('Central', 'East', 'South', 'West'), false) = false"),
    _code("bad_segment", f"coalesce(segment IN ({_in_list(schema.SEGMENTS)}), false) = false"),
    _code("bad_category", f"coalesce(category IN ({_in_list(schema.CATEGORIES)}), false) = false"),
    _code("bad_ship_mode", f"coalesce(ship_mode IN ({_in_list(schema.SHIP_MODES)}), false) = false"),
    _code("too_long", "coalesce(length(customer_id) > 10, false) OR coalesce(length(order_id) > 20, false) "
                      "OR coalesce(length(product_id) > 20, false) OR coalesce(length(customer_name) > 100, false) "
                      "OR coalesce(length(city) > 100, false) OR coalesce(length(product_name) > 255, false)"),
])
EXPORT_QUARANTINE_SQL = f"""
SELECT row_id, source_file, timezone('UTC', extracted_at) AS extracted_at, reasons,
       len(reasons) = 0 AS is_clean
FROM (SELECT row_id, source_file, extracted_at,
             list_filter([{_REASONS}], lambda r: r IS NOT NULL) AS reasons
      FROM order_export)
"""

CUSTOMER_MULTI_STATE_REPORT_SQL = """
SELECT customer_id, count(DISTINCT state) AS states, count(DISTINCT order_id) AS orders,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM order_headers WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT state) >= 2
"""
