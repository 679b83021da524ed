"""Independent SQL for the KPI views, written for DuckDB over the same tables.

The tests run these statements on DuckDB against the tables the Spark views
read and compare the results row for row. The SQL is written straight from
each view's definition, independently of the DataFrame code.

DuckDB turns decimal division into a double, which can round 1.005 down.
``round_half_away`` therefore rounds a quotient with scaled integers: both
operands carry at most four decimals, so ``x * 10000`` is an exact integer.
"""

from __future__ import annotations


def round_half_away(num: str, den: str, places: int) -> str:
    """SQL for ``num / den`` rounded half away from zero; null when ``den`` is 0 or null."""
    a = f"CAST(({num}) * 10000 AS HUGEINT)"
    b = f"CAST(({den}) * 10000 AS HUGEINT)"
    scale = "0." + "0" * (places - 1) + "1"
    quotient = f"((2 * abs({a}) * {10 ** places} + abs({b})) // (2 * abs({b})))"
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
            f"ELSE CAST(sign({a}) * sign({b}) * {quotient} AS DECIMAL(38,0)) * {scale} END)")


def rounded(value: str, places: int) -> str:
    return round_half_away(value, "1", places)


ORDER_REVENUE_SQL = """
SELECT CAST(oi.order_item_id AS BIGINT) AS order_item_id, o.order_id, o.order_date,
       CAST(year(o.order_date) AS INTEGER) AS order_year,
       CAST(month(o.order_date) AS INTEGER) AS order_month,
       strftime(o.order_date, '%Y-%m-01') AS order_month_start,
       c.customer_id, c.customer_name, c.segment,
       p.product_id, p.product_name, p.category, p.sub_category,
       r.region_name, o.state, o.city, o.ship_mode,
       CAST(o.ship_date - o.order_date AS INTEGER) AS days_to_ship,
       CAST(oi.sales AS DECIMAL(12,4)) AS sales
FROM order_items oi
JOIN order_headers o ON oi.order_id = o.order_id
JOIN customers c ON o.customer_id = c.customer_id
JOIN products p ON oi.product_id = p.product_id
JOIN regions r ON o.region_id = r.region_id
"""

MONTHLY_REVENUE_SQL = f"""
WITH v AS ({ORDER_REVENUE_SQL}),
m AS (
  SELECT order_year, order_month, sum(sales) AS rev,
         count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
  FROM v GROUP BY order_year, order_month),
w AS (SELECT *, lag(rev) OVER (ORDER BY order_year, order_month) AS prev FROM m)
SELECT order_year, order_month, printf('%04d-%02d-01', order_year, order_month) AS month_start,
       CAST(rev AS DECIMAL(22,4)) AS monthly_revenue,
       CAST(orders AS BIGINT) AS order_count, CAST(customers AS BIGINT) AS active_customers,
       CAST({round_half_away('rev', 'orders', 8)} AS DECIMAL(38,8)) AS avg_order_value,
       CAST(prev AS DECIMAL(22,4)) AS prev_month_revenue,
       CAST({round_half_away('100 * (rev - prev)', 'prev', 2)} AS DECIMAL(38,2)) AS mom_growth_pct
FROM w
"""


def customer_lines(customers: str = "customers", headers: str = "order_headers",
                   items: str = "order_items") -> str:
    return f"""
SELECT c.customer_id, c.customer_name, c.segment, o.order_id, o.order_date, oi.sales
FROM {customers} c
JOIN {headers} o ON c.customer_id = o.customer_id
JOIN {items} oi ON o.order_id = oi.order_id
"""


_CUSTOMER_LINES = customer_lines()

TOP_CUSTOMERS_SQL = f"""
WITH l AS ({_CUSTOMER_LINES}),
g AS (
  SELECT customer_id, customer_name, segment, count(DISTINCT order_id) AS orders,
         sum(sales) AS ltv, count(sales) AS priced, min(order_date) AS first_d,
         max(order_date) AS last_d
  FROM l GROUP BY customer_id, customer_name, segment)
SELECT customer_id, customer_name, segment, CAST(orders AS BIGINT) AS total_orders,
       CAST(ltv AS DECIMAL(22,4)) AS lifetime_value,
       CAST({round_half_away('ltv', 'priced', 2)} AS DECIMAL(20,2)) AS avg_line_value,
       CAST({round_half_away('ltv', 'orders', 2)} AS DECIMAL(38,2)) AS avg_order_value,
       first_d AS first_order_date, last_d AS last_order_date,
       CAST(rank() OVER (ORDER BY ltv DESC NULLS LAST) AS INTEGER) AS overall_rank,
       CAST(dense_rank() OVER (PARTITION BY segment ORDER BY ltv DESC NULLS LAST) AS INTEGER)
         AS rank_within_segment
FROM g
"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH l AS (
  SELECT p.category, p.sub_category, oi.order_id, oi.sales
  FROM order_items oi JOIN products p ON oi.product_id = p.product_id),
g AS (
  SELECT category, sub_category, count(DISTINCT order_id) AS orders, count(*) AS lines,
         sum(sales) AS rev, count(sales) AS priced
  FROM l GROUP BY category, sub_category)
SELECT category, sub_category, CAST(orders AS BIGINT) AS orders_containing,
       CAST(lines AS BIGINT) AS line_items_sold, CAST(rev AS DECIMAL(22,4)) AS revenue,
       CAST({round_half_away('rev', 'priced', 2)} AS DECIMAL(20,2)) AS avg_line_value,
       CAST(sum(rev) OVER (PARTITION BY category ORDER BY rev DESC NULLS LAST,
                           sub_category ASC NULLS LAST
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(32,4)) AS running_revenue_in_category,
       CAST({round_half_away('100 * rev', 'sum(rev) OVER (PARTITION BY category)', 2)}
            AS DECIMAL(38,2)) AS pct_of_category
FROM g
"""

REGIONAL_SALES_SQL = f"""
WITH l AS (
  SELECT r.region_name, o.state, o.order_id, o.customer_id, oi.sales
  FROM order_items oi
  JOIN order_headers o ON oi.order_id = o.order_id
  JOIN regions r ON o.region_id = r.region_id),
g AS (
  SELECT region_name, state, count(DISTINCT order_id) AS orders,
         count(DISTINCT customer_id) AS customers, sum(sales) AS rev
  FROM l GROUP BY region_name, state)
SELECT region_name, state, CAST(orders AS BIGINT) AS order_count,
       CAST(customers AS BIGINT) AS unique_customers, CAST(rev AS DECIMAL(22,4)) AS revenue,
       CAST({round_half_away('rev', 'orders', 2)} AS DECIMAL(38,2)) AS avg_order_value,
       CAST(rank() OVER (PARTITION BY region_name ORDER BY rev DESC NULLS LAST) AS INTEGER)
         AS state_rank_in_region,
       CAST({round_half_away('100 * rev', 'sum(rev) OVER ()', 3)} AS DECIMAL(38,3))
         AS pct_of_national_revenue
FROM g
"""

_TIE = "customer_id ASC NULLS FIRST, customer_name ASC NULLS FIRST, segment ASC NULLS FIRST"


def customer_rfm_sql(customers: str = "customers", headers: str = "order_headers",
                     items: str = "order_items") -> str:
    """RFM scores over the given tables; recency counts back from their latest order date."""
    return f"""
WITH l AS ({customer_lines(customers, headers, items)}),
g AS (
  SELECT customer_id, customer_name, segment, max(order_date) AS last_d,
         count(DISTINCT order_id) AS freq, sum(sales) AS mon
  FROM l GROUP BY customer_id, customer_name, segment),
s AS (
  SELECT g.*, CAST((SELECT max(order_date) FROM {headers}) - last_d AS INTEGER) AS recency
  FROM g),
t AS (
  SELECT *,
    CAST(ntile(5) OVER (ORDER BY recency DESC, {_TIE}) AS INTEGER) AS r,
    CAST(ntile(5) OVER (ORDER BY freq ASC, {_TIE}) AS INTEGER) AS f,
    CAST(ntile(5) OVER (ORDER BY mon ASC NULLS FIRST, {_TIE}) AS INTEGER) AS m
  FROM s)
SELECT customer_id, customer_name, segment, recency AS recency_days,
       CAST(freq AS BIGINT) AS frequency,
       CAST({rounded('mon', 2)} AS DECIMAL(22,2)) AS monetary,
       r AS r_score, f AS f_score, m AS m_score,
       CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m AS VARCHAR) AS rfm_cell,
       CASE WHEN r + f + m >= 14 THEN 'Champions' WHEN r + f + m >= 11 THEN 'Loyal'
            WHEN r + f + m >= 8 THEN 'Potential' WHEN r + f + m >= 5 THEN 'At Risk'
            ELSE 'Hibernating' END AS rfm_segment
FROM t
"""


CUSTOMER_RFM_SQL = customer_rfm_sql()

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH g AS (
  SELECT p.category, p.sub_category, p.product_id, p.product_name,
         count(*) AS lines, sum(oi.sales) AS rev
  FROM order_items oi JOIN products p ON oi.product_id = p.product_id
  GROUP BY p.category, p.sub_category, p.product_id, p.product_name)
SELECT category, sub_category, product_id, product_name, CAST(lines AS BIGINT) AS line_items_sold,
       CAST(rev AS DECIMAL(22,4)) AS revenue,
       CAST(row_number() OVER (PARTITION BY category ORDER BY rev DESC NULLS LAST,
            product_id ASC NULLS FIRST, product_name ASC NULLS FIRST,
            sub_category ASC NULLS FIRST) AS INTEGER) AS rank_in_category
FROM g
"""

KPI_SUMMARY_SQL = f"""
WITH l AS (
  SELECT o.order_id, c.customer_id, p.product_id, o.order_date, oi.sales
  FROM order_items oi
  JOIN order_headers o ON oi.order_id = o.order_id
  JOIN customers c ON o.customer_id = c.customer_id
  JOIN products p ON oi.product_id = p.product_id)
SELECT CAST({rounded('sum(sales)', 2)} AS DECIMAL(22,2)) AS total_revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers,
       CAST(count(DISTINCT product_id) AS BIGINT) AS total_products,
       CAST({round_half_away('sum(sales)', 'count(DISTINCT order_id)', 2)} AS DECIMAL(38,2))
         AS avg_order_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM l
"""

VIEW_SQL = {
    "v_order_revenue": ORDER_REVENUE_SQL,
    "v_monthly_revenue": MONTHLY_REVENUE_SQL,
    "v_top_customers": TOP_CUSTOMERS_SQL,
    "v_category_performance": CATEGORY_PERFORMANCE_SQL,
    "v_regional_sales": REGIONAL_SALES_SQL,
    "v_customer_rfm": CUSTOMER_RFM_SQL,
    "v_top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
    "v_kpi_summary": KPI_SUMMARY_SQL,
}
