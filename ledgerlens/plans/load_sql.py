"""Independent SQL for the export-cleaning and load queries, written for DuckDB.

Tests run these statements over the same tables as the DataFrame jobs and
compare the results row for row. They restate each rule directly in SQL.
"""

from __future__ import annotations


def dayfirst_date(text: str) -> str:
    """SQL for a strict ``D/M/YYYY`` date; anything else is null."""
    return (f"(CASE WHEN regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({text}, '%d/%m/%Y') AS DATE) END)")


def postal_norm(text: str) -> str:
    digits = f"CAST(CAST(trunc(TRY_CAST({text} AS DECIMAL(38,9))) AS DECIMAL(38,0)) AS VARCHAR)"
    return f"lpad({digits}, CAST(greatest(length({digits}), 5) AS INTEGER), '0')"


def sales_value(text: str) -> str:
    return f"TRY_CAST({text} AS DECIMAL(12,4))"


REGION_ID = ("CAST(CASE region WHEN 'Central' THEN 1 WHEN 'East' THEN 2 WHEN 'South' THEN 3 "
             "WHEN 'West' THEN 4 END AS SMALLINT)")

KEPT_ROWS = f"""
SELECT * FROM order_export
WHERE {dayfirst_date('order_date')} IS NOT NULL AND {dayfirst_date('ship_date')} IS NOT NULL
  AND (sales IS NULL OR {sales_value('sales')} IS NOT NULL)
"""

PARSE_DAYFIRST_DATES_SQL = f"""
SELECT row_id, {dayfirst_date('order_date')} AS order_date, {dayfirst_date('ship_date')} AS ship_date,
       ({dayfirst_date('order_date')} IS NULL OR {dayfirst_date('ship_date')} IS NULL) AS bad_date
FROM order_export
"""

NORMALIZE_POSTAL_CODE_SQL = f"""
SELECT postal_code, {postal_norm('postal_code')} AS postal_code_norm
FROM (SELECT DISTINCT postal_code FROM order_export)
"""

MAP_REGION_ID_SQL = """
SELECT e.region, CAST(r.region_id AS SMALLINT) AS region_id, count(*) AS lines
FROM order_export e LEFT JOIN regions r ON e.region = r.region_name
GROUP BY e.region, r.region_id
"""

CONFORM_TYPES_SQL = f"""
SELECT row_id AS order_item_id, order_id, {dayfirst_date('order_date')} AS order_date,
       {dayfirst_date('ship_date')} AS ship_date, ship_mode, customer_id, customer_name, segment,
       country, city, state, {postal_norm('postal_code')} AS postal_code, {REGION_ID} AS region_id,
       product_id, category, sub_category, product_name, {sales_value('sales')} AS sales,
       source_file, timezone('UTC', extracted_at) AS extracted_at
FROM order_export
"""

DEDUP_EXPORT_LINES_SQL = """
SELECT * EXCLUDE (rn, extracted_at), timezone('UTC', extracted_at) AS extracted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY extracted_at DESC, source_file DESC) AS rn
  FROM order_export)
WHERE rn = 1
"""


def _name_choice(source: str) -> str:
    return f"""
n AS (
  SELECT product_id, product_name, count(*) AS lines, min(row_id) AS first_row_id
  FROM ({source}) WHERE product_name IS NOT NULL GROUP BY product_id, product_name),
w AS (
  SELECT *, row_number() OVER (PARTITION BY product_id
                               ORDER BY lines DESC, first_row_id ASC, product_name ASC) AS rn,
         count(*) OVER (PARTITION BY product_id) AS spellings
  FROM n)"""


PRODUCT_NAME_MODE_SQL = f"""
WITH {_name_choice('SELECT * FROM order_export')},
p AS (SELECT DISTINCT product_id FROM order_export)
SELECT p.product_id, w.product_name, CAST(coalesce(w.lines, 0) AS BIGINT) AS name_lines,
       CAST(coalesce(w.spellings, 0) AS BIGINT) AS spellings
FROM p LEFT JOIN w ON p.product_id = w.product_id AND w.rn = 1
"""

PRODUCT_NAME_VARIANTS_SQL = f"""
WITH {_name_choice('SELECT * FROM order_export')}
SELECT product_id, product_name, CAST(lines AS BIGINT) AS lines, first_row_id, rn = 1 AS is_chosen
FROM w WHERE spellings >= 2
"""


def _first_per(key: str, cols: str) -> str:
    return f"""
SELECT {key}, {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY row_id) AS rn FROM ({KEPT_ROWS}))
WHERE rn = 1
"""


BUILD_CUSTOMERS_SQL = _first_per("customer_id", "customer_name, segment")

BUILD_PRODUCTS_SQL = f"""
WITH f AS ({_first_per('product_id', 'category, sub_category')}),
{_name_choice(KEPT_ROWS)}
SELECT f.product_id, w.product_name, f.category, f.sub_category
FROM f LEFT JOIN w ON f.product_id = w.product_id AND w.rn = 1
"""

BUILD_ORDERS_SQL = _first_per(
    "order_id",
    f"customer_id, {dayfirst_date('order_date')} AS order_date, "
    f"{dayfirst_date('ship_date')} AS ship_date, ship_mode, country, city, state, "
    f"{postal_norm('postal_code')} AS postal_code, {REGION_ID} AS region_id")

BUILD_ORDER_ITEMS_SQL = f"""
SELECT CAST(row_id AS BIGINT) AS order_item_id, order_id, product_id,
       {sales_value('sales')} AS sales
FROM ({KEPT_ROWS})
"""
