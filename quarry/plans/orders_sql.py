"""DuckDB SQL stating the results of the order-header jobs; see ``order_lines_sql``."""

from quarry.plans.order_lines_sql import VALID_ORDER_LINES

CURRENT_ORDERS_CTE = """
current_orders AS (
  SELECT order_number, order_date, required_date, shipped_date, status, comments,
         customer_number, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_number ORDER BY updated_at DESC) AS rn
        FROM order_headers)
  WHERE rn = 1
)
"""

JOINED_LINES_CTE = f"""
{VALID_ORDER_LINES},
{CURRENT_ORDERS_CTE},
joined AS (
  SELECT a.order_number, a.product_code, a.quantity, a.amount, o.customer_number, o.order_date,
         o.status
  FROM amounts a JOIN current_orders o USING (order_number)
)
"""

CURRENT_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
versions AS (SELECT order_number, COUNT(DISTINCT updated_at) AS versions FROM order_headers GROUP BY 1)
SELECT c.*, v.versions FROM current_orders c JOIN versions v USING (order_number)
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT customer_number, COUNT(*) AS orders, COUNT(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       MIN(order_date) AS first_order, MAX(order_date) AS last_order
FROM current_orders GROUP BY customer_number
"""

CUSTOMER_REVENUE_SQL = f"""
WITH {JOINED_LINES_CTE}
SELECT customer_number, CAST(SUM(amount) AS DOUBLE) AS revenue, COUNT(*) AS lines,
       COUNT(DISTINCT order_number) AS orders
FROM joined GROUP BY customer_number
"""

CUSTOMER_RFM_SQL = f"""
WITH {JOINED_LINES_CTE},
rev AS (SELECT customer_number, SUM(amount) AS money, COUNT(DISTINCT order_number) AS frequency
        FROM joined GROUP BY customer_number),
last AS (SELECT customer_number, MAX(order_date) AS last_order FROM current_orders GROUP BY 1),
ref AS (SELECT MAX(order_date) + INTERVAL 1 DAY AS d FROM current_orders),
base AS (SELECT r.customer_number, CAST(date_diff('day', l.last_order, CAST(ref.d AS DATE)) AS INTEGER) AS recency_days,
                r.frequency, r.money
         FROM rev r JOIN last l USING (customer_number), ref)
SELECT customer_number, recency_days, frequency, CAST(money AS DOUBLE) AS monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_number) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_number) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY money, customer_number) AS INTEGER) AS m_score
FROM base
"""

CREDIT_EXPOSURE_SQL = f"""
WITH {JOINED_LINES_CTE},
open AS (SELECT customer_number, SUM(amount) AS open_value FROM joined
         WHERE status IN ('In Process', 'On Hold', 'Disputed') GROUP BY 1),
cust AS (SELECT customer_number, any_value(credit_limit) AS credit_limit FROM customer_records GROUP BY 1)
SELECT customer_number, CAST(open_value AS DOUBLE) AS open_value, credit_limit,
       CAST(open_value - credit_limit AS DOUBLE) AS excess
FROM open JOIN cust USING (customer_number)
WHERE credit_limit > 0 AND open_value > credit_limit
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
active AS (SELECT DISTINCT customer_number, date_trunc('month', order_date) AS month
           FROM current_orders WHERE status <> 'Cancelled'),
cohort AS (SELECT customer_number, MIN(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_after,
       COUNT(*) AS active, s.cohort_size, COUNT(*) / s.cohort_size AS retention
FROM active a JOIN cohort c USING (customer_number) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2, s.cohort_size
"""

MONTHLY_REVENUE_SQL = f"""
WITH {JOINED_LINES_CTE},
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, SUM(amount) AS revenue,
             COUNT(DISTINCT order_number) AS orders FROM joined GROUP BY 1)
SELECT month, CAST(revenue AS DOUBLE) AS revenue, orders,
       CAST(SUM(revenue) OVER (ORDER BY month) AS DOUBLE) AS running_revenue
FROM m
"""

REVENUE_YOY_GROWTH_SQL = f"""
WITH {JOINED_LINES_CTE},
y AS (SELECT p.product_line, CAST(year(j.order_date) AS INTEGER) AS year, SUM(j.amount) AS revenue
      FROM joined j JOIN product_catalog p USING (product_code) GROUP BY 1, 2 HAVING SUM(j.amount) > 0)
SELECT a.product_line, a.year, CAST(a.revenue AS DOUBLE) AS revenue, CAST(b.revenue AS DOUBLE) AS prev_revenue,
       CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 AS growth
FROM y a LEFT JOIN y b ON a.product_line = b.product_line AND b.year = a.year - 1
"""

LATE_SHIPMENTS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
as_of_day AS (SELECT MAX(order_date) AS d FROM current_orders)
SELECT order_number, customer_number, required_date, shipped_date,
       CAST(CASE WHEN shipped_date IS NOT NULL THEN date_diff('day', required_date, shipped_date)
                 ELSE date_diff('day', required_date, as_of_day.d) END AS INTEGER) AS days_late,
       shipped_date IS NOT NULL AS shipped
FROM current_orders, as_of_day
WHERE shipped_date > required_date
   OR (shipped_date IS NULL AND status <> 'Cancelled' AND required_date < as_of_day.d)
"""

SHIPPING_DELAY_STATS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
d AS (SELECT CAST(year(order_date) AS INTEGER) AS year, date_diff('day', order_date, shipped_date) AS delay
      FROM current_orders WHERE shipped_date IS NOT NULL)
SELECT year, COUNT(*) FILTER (WHERE delay >= 0) AS shipped,
       AVG(delay) FILTER (WHERE delay >= 0) AS avg_delay,
       CAST(MIN(delay) FILTER (WHERE delay >= 0) AS INTEGER) AS min_delay,
       CAST(MAX(delay) FILTER (WHERE delay >= 0) AS INTEGER) AS max_delay,
       CAST(quantile_disc(delay, 0.5) FILTER (WHERE delay >= 0) AS INTEGER) AS median_delay,
       COUNT(*) FILTER (WHERE delay < 0) AS invalid
FROM d GROUP BY year
"""

ORDER_STATUS_BY_MONTH_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, status, COUNT(*) AS orders
FROM current_orders GROUP BY 1, 2
"""

LATEST_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT CAST(row_number() OVER (ORDER BY order_date DESC, order_number DESC) AS INTEGER) AS rank,
       order_number, order_date, customer_number, status
FROM current_orders ORDER BY order_date DESC, order_number DESC LIMIT 20
"""

ORDERS_BY_USER_PREDICATE_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_number, order_date, status FROM current_orders WHERE order_number % 2 = 0
"""

ORPHAN_ORDER_LINES_SQL = f"""
WITH {VALID_ORDER_LINES}
SELECT file_name, line_number, order_number, product_code,
       order_number NOT IN (SELECT order_number FROM order_headers) AS missing_order,
       product_code NOT IN (SELECT product_code FROM product_catalog) AS missing_product
FROM valid
WHERE order_number NOT IN (SELECT order_number FROM order_headers)
   OR product_code NOT IN (SELECT product_code FROM product_catalog)
"""

STOCK_COVER_DAYS_SQL = f"""
WITH {JOINED_LINES_CTE},
e AS (SELECT MAX(order_date) AS d FROM current_orders),
recent AS (SELECT product_code, SUM(quantity) AS units FROM joined, e
           WHERE order_date BETWEEN e.d - INTERVAL 89 DAY AND e.d GROUP BY 1)
SELECT p.product_code, p.quantity_in_stock, coalesce(r.units, 0) / 90.0 AS daily_rate,
       CASE WHEN coalesce(r.units, 0) > 0 THEN p.quantity_in_stock / (r.units / 90.0) END AS cover_days
FROM product_catalog p LEFT JOIN recent r USING (product_code)
"""

ORDER_NUMBER_GAPS_SQL = f"""
WITH {VALID_ORDER_LINES},
b AS (SELECT MIN(order_number) AS lo, MAX(order_number) AS hi FROM order_headers),
cand AS (SELECT unnest(range(lo, hi + 1)) AS order_number FROM b),
missing AS (SELECT order_number FROM cand WHERE order_number NOT IN (SELECT order_number FROM order_headers)),
refs AS (SELECT order_number, COUNT(*) AS n FROM valid GROUP BY 1)
SELECT m.order_number, coalesce(r.n, 0) AS referencing_lines FROM missing m LEFT JOIN refs r USING (order_number)
"""

REVENUE_BY_COUNTRY_SQL = f"""
WITH {JOINED_LINES_CTE},
rev AS (SELECT customer_number, SUM(amount) AS revenue, COUNT(DISTINCT order_number) AS orders
        FROM joined GROUP BY 1),
cust AS (SELECT customer_number, regexp_replace(any_value(country), ' +$', '') AS country
         FROM customer_records GROUP BY 1)
SELECT c.country, COUNT(*) AS customers, CAST(SUM(r.revenue) AS DOUBLE) AS revenue,
       CAST(SUM(r.orders) AS BIGINT) AS orders
FROM rev r LEFT JOIN cust c USING (customer_number) GROUP BY 1
"""
