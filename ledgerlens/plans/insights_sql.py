"""Independent SQL for the dashboard analyses and selections, written for DuckDB.

Each statement restates an analysis over the view SQL of ``views_sql``.
Selections use the same defaults as the runnable jobs in ``ledgerlens.jobs``.
"""

from __future__ import annotations

from ledgerlens.plans.views_sql import (CATEGORY_PERFORMANCE_SQL, KPI_SUMMARY_SQL,
                                        MONTHLY_REVENUE_SQL, ORDER_REVENUE_SQL,
                                        REGIONAL_SALES_SQL, TOP_CUSTOMERS_SQL,
                                        TOP_PRODUCTS_PER_CATEGORY_SQL, customer_rfm_sql,
                                        round_half_away)

_NULLS_FIRST_KEY = "customer_id ASC NULLS FIRST, customer_name ASC NULLS FIRST, segment ASC NULLS FIRST"

REGION_REVENUE_SHARE_SQL = f"""
WITH v AS ({REGIONAL_SALES_SQL}),
r AS (SELECT region_name, sum(revenue) AS rev FROM v GROUP BY region_name)
SELECT region_name, CAST(rev AS DECIMAL(32,4)) AS revenue,
       CAST({round_half_away('100 * rev', 'sum(rev) OVER ()', 2)} AS DECIMAL(38,2)) AS pct_of_total,
       CAST(rank() OVER (ORDER BY rev DESC NULLS LAST) AS INTEGER) AS revenue_rank,
       rank() OVER (ORDER BY rev DESC NULLS LAST) = 1 AS is_top,
       coalesce(rev = min(rev) OVER (), false) AS is_bottom
FROM r
"""

CATEGORY_REVENUE_SHARE_SQL = f"""
WITH v AS ({CATEGORY_PERFORMANCE_SQL}),
c AS (SELECT category, sum(revenue) AS rev FROM v GROUP BY category)
SELECT category, CAST(rev AS DECIMAL(32,4)) AS revenue,
       CAST({round_half_away('100 * rev', 'sum(rev) OVER ()', 2)} AS DECIMAL(38,2)) AS pct_of_total,
       CAST({round_half_away('100 * (max(rev) OVER () - min(rev) OVER ())', 'abs(sum(rev) OVER ())', 2)}
            AS DECIMAL(38,2)) AS spread_pct
FROM c
"""

QUARTERLY_SEASONALITY_SQL = f"""
WITH v AS ({MONTHLY_REVENUE_SQL}),
q AS (SELECT order_year, CAST((order_month - 1) // 3 + 1 AS INTEGER) AS quarter,
             sum(monthly_revenue) AS rev
      FROM v GROUP BY order_year, quarter)
SELECT order_year, quarter, CAST(rev AS DECIMAL(32,4)) AS revenue,
       CAST({round_half_away('100 * rev', 'sum(rev) OVER (PARTITION BY order_year)', 2)}
            AS DECIMAL(38,2)) AS pct_of_year,
       CAST(rank() OVER (PARTITION BY order_year ORDER BY rev DESC NULLS LAST) AS INTEGER)
         AS rank_in_year,
       rank() OVER (PARTITION BY order_year ORDER BY rev DESC NULLS LAST) = 1 AS is_peak
FROM q
"""

SEGMENT_COMPARISON_SQL = f"""
WITH v AS ({TOP_CUSTOMERS_SQL})
SELECT segment, count(*) AS customers, CAST(sum(total_orders) AS BIGINT) AS orders,
       CAST(sum(lifetime_value) AS DECIMAL(32,4)) AS revenue,
       CAST({round_half_away('sum(lifetime_value)', 'count(*)', 2)} AS DECIMAL(38,2))
         AS avg_lifetime_value
FROM v GROUP BY segment
"""

RFM_SEGMENT_SUMMARY_SQL = f"""
WITH v AS ({customer_rfm_sql()})
SELECT rfm_segment, count(*) AS customers, CAST(sum(monetary) AS DECIMAL(32,2)) AS revenue,
       CAST({round_half_away('sum(recency_days)', 'count(recency_days)', 2)} AS DECIMAL(38,2))
         AS avg_recency,
       CAST({round_half_away('sum(frequency)', 'count(frequency)', 2)} AS DECIMAL(38,2))
         AS avg_frequency
FROM v GROUP BY rfm_segment
"""

RFM_HEATMAP_SQL = f"""
WITH v AS ({customer_rfm_sql()})
SELECT r_score, f_score, count(*) AS customers,
       CAST({round_half_away('sum(monetary)', 'count(monetary)', 2)} AS DECIMAL(38,2))
         AS avg_monetary
FROM v GROUP BY r_score, f_score
"""

SHIPPING_LAG_BY_MODE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM order_headers),
j AS (SELECT r.region_name, d.ship_mode, d.order_id,
             CAST(d.ship_date - d.order_date AS INTEGER) AS lag
      FROM d JOIN regions r ON d.region_id = r.region_id)
SELECT region_name, ship_mode, count(DISTINCT order_id) AS orders,
       CAST({round_half_away('sum(lag)', 'count(lag)', 2)} AS DECIMAL(38,2)) AS avg_days,
       min(lag) AS min_days, max(lag) AS max_days,
       count(DISTINCT CASE WHEN lag < 0 THEN order_id END) AS negative_lag_orders
FROM j GROUP BY region_name, ship_mode
"""

REGION_YEARLY_GROWTH_SQL = f"""
WITH v AS ({ORDER_REVENUE_SQL}),
y AS (SELECT region_name, order_year, sum(sales) AS rev FROM v GROUP BY region_name, order_year),
p AS (SELECT a.*, b.rev AS prev FROM y a
      LEFT JOIN y b ON a.region_name = b.region_name AND b.order_year = a.order_year - 1)
SELECT region_name, order_year, CAST(rev AS DECIMAL(22,4)) AS revenue,
       CAST(prev AS DECIMAL(22,4)) AS prev_year_revenue,
       CAST({round_half_away('100 * (rev - prev)', 'prev', 2)} AS DECIMAL(38,2)) AS yoy_growth_pct,
       CAST({round_half_away('100 * rev', 'sum(rev) OVER (PARTITION BY order_year)', 2)}
            AS DECIMAL(38,2)) AS share_of_year_pct
FROM p
"""

STATE_MONTHLY_REVENUE_SQL = f"""
WITH v AS ({ORDER_REVENUE_SQL}),
s AS (SELECT region_name, state, order_year, order_month, sum(sales) AS rev,
             count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
      FROM v GROUP BY region_name, state, order_year, order_month)
SELECT region_name, state, order_year, order_month, CAST(rev AS DECIMAL(22,4)) AS revenue,
       orders AS order_count, customers AS unique_customers,
       CAST({round_half_away('100 * rev', 'sum(rev) OVER (PARTITION BY order_year, order_month)', 3)}
            AS DECIMAL(38,3)) AS pct_of_month
FROM s
"""

TOP_K_CUSTOMERS_SQL = f"""
WITH v AS ({TOP_CUSTOMERS_SQL})
SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC NULLS LAST, {_NULLS_FIRST_KEY})
            AS INTEGER) AS position,
       customer_id, customer_name, segment, lifetime_value, overall_rank
FROM v ORDER BY lifetime_value DESC NULLS LAST, {_NULLS_FIRST_KEY} LIMIT 5
"""

TOP_N_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT * FROM ({TOP_PRODUCTS_PER_CATEGORY_SQL}) WHERE rank_in_category <= 10
"""

REVENUE_CONCENTRATION_SQL = f"""
WITH v AS ({TOP_CUSTOMERS_SQL}),
t AS (SELECT lifetime_value FROM v
      ORDER BY lifetime_value DESC NULLS LAST, {_NULLS_FIRST_KEY} LIMIT 5),
a AS (SELECT (SELECT sum(lifetime_value) FROM t) AS top_rev,
             (SELECT count(*) FROM t) AS top_rows,
             sum(lifetime_value) AS total_rev, count(*) AS customers FROM v)
SELECT 5 AS k, CAST(top_rev AS DECIMAL(32,4)) AS top_revenue,
       CAST(total_rev AS DECIMAL(32,4)) AS total_revenue,
       CAST({round_half_away('100 * top_rev', 'total_rev', 2)} AS DECIMAL(38,2)) AS pct_of_revenue,
       customers,
       CAST({round_half_away('100 * top_rows', 'customers', 2)} AS DECIMAL(38,2)) AS pct_of_customers
FROM a
"""

CUSTOMER_360_SQL = f"""
WITH t AS ({TOP_CUSTOMERS_SQL}), r AS ({customer_rfm_sql()})
SELECT t.customer_id, t.customer_name, t.segment, t.total_orders, t.lifetime_value,
       t.avg_order_value, t.first_order_date, t.last_order_date, t.overall_rank,
       t.rank_within_segment, r.recency_days, r.monetary, r.r_score, r.f_score, r.m_score,
       r.rfm_cell, r.rfm_segment
FROM t JOIN r ON t.customer_id IS NOT DISTINCT FROM r.customer_id
             AND t.customer_name IS NOT DISTINCT FROM r.customer_name
             AND t.segment IS NOT DISTINCT FROM r.segment
"""

AT_RISK_WINBACK_LIST_SQL = f"""
WITH c AS ({CUSTOMER_360_SQL})
SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC NULLS LAST, {_NULLS_FIRST_KEY})
            AS INTEGER) AS position,
       customer_id, customer_name, segment, lifetime_value, last_order_date, recency_days, rfm_cell
FROM c WHERE rfm_segment = 'At Risk'
"""


def _fold(text: str) -> str:
    return f"lower(strip_accents(rtrim({text})))"


REGIONAL_SALES_COLLATED_SQL = f"""
WITH l AS (
  SELECT r.region_name, o.state, o.order_id, o.customer_id, oi.sales,
         {_fold('r.region_name')} AS rk, {_fold('o.state')} AS sk
  FROM order_items oi
  JOIN order_headers o ON oi.order_id = o.order_id
  JOIN regions r ON o.region_id = r.region_id),
g AS (
  SELECT rk, sk, min(region_name) AS region_name, min(state) AS state,
         count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
         sum(sales) AS rev
  FROM l GROUP BY rk, sk)
SELECT region_name, state, CAST(orders AS BIGINT) AS order_count,
       CAST(customers AS BIGINT) AS unique_customers, CAST(rev AS DECIMAL(22,4)) AS revenue,
       CAST({round_half_away('rev', 'orders', 2)} AS DECIMAL(38,2)) AS avg_order_value,
       CAST(rank() OVER (PARTITION BY rk ORDER BY rev DESC NULLS LAST) AS INTEGER)
         AS state_rank_in_region,
       CAST({round_half_away('100 * rev', 'sum(rev) OVER ()', 3)} AS DECIMAL(38,3))
         AS pct_of_national_revenue
FROM g
"""


def _total(name: str, source: str, column: str) -> str:
    return (f"SELECT '{name}' AS view_name, "
            f"CAST(coalesce(sum({column}), 0) AS DECIMAL(38,4)) AS revenue FROM ({source})")


_KPI_LINES = """
SELECT oi.sales FROM order_items oi
JOIN order_headers o ON oi.order_id = o.order_id
JOIN customers c ON o.customer_id = c.customer_id
JOIN products p ON oi.product_id = p.product_id
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH t AS (
  {_total('v_order_revenue', ORDER_REVENUE_SQL, 'sales')}
  UNION ALL {_total('v_monthly_revenue', MONTHLY_REVENUE_SQL, 'monthly_revenue')}
  UNION ALL {_total('v_top_customers', TOP_CUSTOMERS_SQL, 'lifetime_value')}
  UNION ALL {_total('v_category_performance', CATEGORY_PERFORMANCE_SQL, 'revenue')}
  UNION ALL {_total('v_regional_sales', REGIONAL_SALES_SQL, 'revenue')}
  UNION ALL {_total('v_top_products_per_category', TOP_PRODUCTS_PER_CATEGORY_SQL, 'revenue')}
  UNION ALL {_total('v_kpi_summary', _KPI_LINES, 'sales')}),
i AS (SELECT CAST(coalesce(sum(sales), 0) AS DECIMAL(38,4)) AS items FROM order_items)
SELECT view_name, revenue, items AS items_revenue,
       CAST(revenue - items AS DECIMAL(38,4)) AS difference, revenue - items = 0 AS agrees
FROM t, i
"""

SORT_BY_KEY_SQL = """
SELECT row_number() OVER (ORDER BY order_item_id ASC NULLS FIRST, order_id ASC NULLS FIRST,
                                   product_id ASC NULLS FIRST, sales ASC NULLS FIRST) AS position,
       order_item_id, order_id, product_id, sales
FROM order_items
"""

# The default selections of the runnable jobs.
_SLICED_LINES = f"""
SELECT * FROM ({ORDER_REVENUE_SQL})
WHERE segment IN ('Consumer', 'Corporate') AND category IN ('Technology', 'Furniture')
"""

SLICED_KPIS_SQL = KPI_SUMMARY_SQL.replace(
    """  SELECT o.order_id, c.customer_id, p.product_id, o.order_date, oi.sales
  FROM order_items oi
  JOIN order_headers o ON oi.order_id = o.order_id
  JOIN customers c ON o.customer_id = c.customer_id
  JOIN products p ON oi.product_id = p.product_id)""",
    f"""  SELECT order_id, customer_id, product_id, order_date, sales FROM ({_SLICED_LINES}))""")

SLICED_MONTHLY_REVENUE_SQL = MONTHLY_REVENUE_SQL.replace(
    f"WITH v AS ({ORDER_REVENUE_SQL})", f"WITH v AS ({_SLICED_LINES})")

SLICED_CUSTOMERS_GLOBAL_RANK_SQL = f"""
WITH t AS ({TOP_CUSTOMERS_SQL}),
p AS (SELECT * FROM ({ORDER_REVENUE_SQL})
      WHERE order_date >= DATE '2017-01-01' AND order_date <= DATE '2018-12-31'),
s AS (SELECT customer_id, customer_name, segment, sum(sales) AS sliced FROM p
      GROUP BY customer_id, customer_name, segment)
SELECT t.*, CAST(s.sliced AS DECIMAL(22,4)) AS sliced_revenue
FROM t LEFT JOIN s ON t.customer_id IS NOT DISTINCT FROM s.customer_id
                  AND t.customer_name IS NOT DISTINCT FROM s.customer_name
                  AND t.segment IS NOT DISTINCT FROM s.segment
WHERE t.customer_id IN (SELECT customer_id FROM p)
"""

_NARROWED = """
WITH cust_s AS (SELECT * FROM customers WHERE segment IN ('Consumer')),
reg_s AS (SELECT * FROM regions WHERE region_name IN ('West', 'East')),
head_ok AS (SELECT * FROM order_headers
            WHERE customer_id IN (SELECT customer_id FROM cust_s)
              AND region_id IN (SELECT region_id FROM reg_s)),
items_k AS (SELECT * FROM order_items
            WHERE order_id IN (SELECT order_id FROM head_ok)
              AND product_id IN (SELECT product_id FROM products)),
headers_k AS (SELECT * FROM order_headers WHERE order_id IN (SELECT order_id FROM items_k)),
customers_k AS (SELECT * FROM cust_s WHERE customer_id IN (SELECT customer_id FROM headers_k)),
regions_k AS (SELECT * FROM reg_s WHERE region_id IN (SELECT region_id FROM headers_k)),
products_k AS (SELECT * FROM products WHERE product_id IN (SELECT product_id FROM items_k))
"""

CROSS_FILTER_SQL = _NARROWED + """
SELECT 'order_items' AS table_name, CAST(order_item_id AS VARCHAR) AS row_key, count(*) AS copies
FROM items_k GROUP BY order_item_id, order_id, product_id, sales
UNION ALL SELECT 'order_headers', order_id, count(*) FROM headers_k
  GROUP BY order_id, customer_id, order_date, ship_date, ship_mode, country, city, state,
           postal_code, region_id
UNION ALL SELECT 'customers', customer_id, count(*) FROM customers_k
  GROUP BY customer_id, customer_name, segment
UNION ALL SELECT 'products', product_id, count(*) FROM products_k
  GROUP BY product_id, product_name, category, sub_category
UNION ALL SELECT 'regions', CAST(region_id AS VARCHAR), count(*) FROM regions_k
  GROUP BY region_id, region_name
"""

SLICED_CUSTOMER_RFM_SQL = _NARROWED.rstrip() + ",\nrfm AS (" + customer_rfm_sql(
    "customers_k", "headers_k", "items_k") + ")\nSELECT * FROM rfm"

CUSTOMER_COHORT_REVENUE_SQL = f"""
WITH m AS (
  SELECT o.customer_id, year(o.order_date) * 12 + month(o.order_date) - 1 AS month,
         sum(oi.sales) AS rev, count(DISTINCT oi.order_id) AS orders
  FROM order_items oi JOIN order_headers o ON oi.order_id = o.order_id
  WHERE o.customer_id IN (SELECT customer_id FROM customers)
  GROUP BY o.customer_id, month),
f AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY customer_id),
c AS (SELECT cohort, month, count(*) AS active, sum(orders) AS orders, sum(rev) AS rev
      FROM m JOIN f USING (customer_id) GROUP BY cohort, month)
SELECT printf('%04d-%02d-01', cohort // 12, cohort % 12 + 1) AS cohort_month,
       CAST(month - cohort AS INTEGER) AS months_since_first, active AS active_customers,
       CAST(orders AS BIGINT) AS orders, CAST(rev AS DECIMAL(32,4)) AS revenue,
       CAST({round_half_away('100 * active',
                             'max(CASE WHEN month = cohort THEN active END) OVER (PARTITION BY cohort)',
                             2)} AS DECIMAL(38,2)) AS retention_pct
FROM c
"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH d AS (
  SELECT DISTINCT customer_id, order_date FROM order_headers
  WHERE customer_id IS NOT NULL AND order_id IN (SELECT order_id FROM order_items)),
f AS (SELECT customer_id, min(order_date) AS first_date FROM d GROUP BY customer_id),
s AS (SELECT d.customer_id, min(d.order_date) AS second_date FROM d JOIN f USING (customer_id)
      WHERE d.order_date > f.first_date GROUP BY d.customer_id),
c AS (SELECT f.customer_id,
             coalesce(s.second_date - f.first_date <= 90, false) AS is_repeat
      FROM f LEFT JOIN s USING (customer_id)),
g AS (SELECT seg.segment, count(*) AS customers, count(*) FILTER (WHERE is_repeat) AS repeats
      FROM c JOIN (SELECT DISTINCT customer_id, segment FROM customers) seg USING (customer_id)
      GROUP BY seg.segment)
SELECT segment, 90 AS window_days, customers, repeats AS repeat_customers,
       CAST({round_half_away('100 * repeats', 'customers', 2)} AS DECIMAL(38,2)) AS repeat_rate_pct
FROM g
"""
