"""Independent SQL for the analyses of movements, over the same tables."""

BASKET_AFFINITY_SQL = """
WITH baskets AS (
  SELECT DISTINCT i.order_id, p.sub_category AS kind
  FROM order_items i JOIN products p ON i.product_id = p.product_id WHERE p.sub_category IS NOT NULL),
alone AS (SELECT kind, count(*) AS n FROM baskets GROUP BY kind),
total AS (SELECT count(DISTINCT order_id) AS n FROM baskets)
SELECT a.kind AS sub_category_a, b.kind AS sub_category_b, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       count(*) AS orders_both, any_value(total.n) AS total_orders,
       count(*) / any_value(total.n)::DOUBLE AS support,
       count(*)::DOUBLE * any_value(total.n) / (any_value(x.n) * any_value(y.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.kind < b.kind
JOIN alone x ON x.kind = a.kind JOIN alone y ON y.kind = b.kind CROSS JOIN total
GROUP BY a.kind, b.kind
"""

CUSTOMER_LIFETIME_COHORTS_SQL = """
WITH lines AS (
  SELECT c.customer_id, date_trunc('month', h.order_date)::DATE AS month, i.sales
  FROM order_items i JOIN order_headers h ON i.order_id = h.order_id JOIN customers c ON h.customer_id = c.customer_id),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM lines GROUP BY customer_id),
cohorts AS (SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY cohort_month),
grid AS (
  SELECT cohort_month, cohort_customers, unnest(range(0, 1 + date_diff('month', cohort_month,
         (SELECT max(order_date) FROM order_headers)))) AS months_since_first FROM cohorts),
money AS (
  SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since_first, sum(sales) AS revenue
  FROM lines JOIN firsts USING (customer_id) GROUP BY ALL),
summed AS (
  SELECT cohort_month, months_since_first, cohort_customers, coalesce(revenue, 0) AS revenue,
         sum(coalesce(revenue, 0)) OVER (PARTITION BY cohort_month ORDER BY months_since_first) AS cumulative_revenue
  FROM grid LEFT JOIN money USING (cohort_month, months_since_first))
SELECT cohort_month, months_since_first::INT AS months_since_first, cohort_customers,
       revenue::DECIMAL(22,4) AS revenue, cumulative_revenue::DECIMAL(32,4) AS cumulative_revenue,
       (sign(cumulative_revenue) * ((abs(cumulative_revenue) * 10000)::HUGEINT * 2 + cohort_customers * 100)
        // (cohort_customers * 200) / 100)::DECIMAL(38,2) AS cumulative_value_per_customer
FROM summed
"""

REGION_GROWTH_DRIVERS_SQL = """
WITH active AS (
  SELECT r.region_name, h.customer_id, year(h.order_date) AS y, coalesce(sum(i.sales), 0) AS revenue
  FROM order_items i JOIN order_headers h ON i.order_id = h.order_id JOIN customers c ON h.customer_id = c.customer_id
  JOIN regions r ON h.region_id = r.region_id JOIN products p ON i.product_id = p.product_id GROUP BY ALL),
years AS (SELECT DISTINCT y FROM active WHERE y > (SELECT min(y) FROM active)),
span AS (SELECT unnest(range((SELECT min(y) FROM years), 1 + (SELECT max(y) FROM years))) AS y),
who AS (SELECT DISTINCT region_name, customer_id FROM active),
compared AS (
  SELECT who.region_name, span.y, now.revenue AS now, before.revenue AS before,
         EXISTS (SELECT 1 FROM active e WHERE e.region_name = who.region_name AND e.customer_id = who.customer_id
                 AND e.y < span.y - 1) AS earlier
  FROM who CROSS JOIN span
  LEFT JOIN active now ON (now.region_name, now.customer_id, now.y) = (who.region_name, who.customer_id, span.y)
  LEFT JOIN active before ON (before.region_name, before.customer_id, before.y) = (who.region_name, who.customer_id, span.y - 1)
  WHERE now.y IS NOT NULL OR before.y IS NOT NULL)
SELECT region_name, y::INT AS order_year,
       CASE WHEN now IS NULL THEN 'lost' WHEN before IS NULL AND earlier THEN 'returned' WHEN before IS NULL THEN 'new'
            WHEN now >= before THEN 'grew' ELSE 'shrank' END AS movement,
       count(*) AS customers, sum(coalesce(now, 0) - coalesce(before, 0))::DECIMAL(32,4) AS revenue_change
FROM compared GROUP BY ALL
"""

MOVEMENTS_SQL = {
    "basket_affinity": BASKET_AFFINITY_SQL,
    "customer_lifetime_cohorts": CUSTOMER_LIFETIME_COHORTS_SQL,
    "region_growth_drivers": REGION_GROWTH_DRIVERS_SQL,
}
