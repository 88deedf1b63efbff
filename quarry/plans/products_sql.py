"""DuckDB SQL stating the results of the product catalog jobs."""

from quarry.plans.order_lines_sql import VALID_ORDER_LINES

_CHOSEN_UPDATES = """
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY changed_at DESC,
             product_name DESC NULLS LAST, product_line DESC NULLS LAST, product_scale DESC NULLS LAST,
             product_vendor DESC NULLS LAST, product_description DESC NULLS LAST,
             quantity_in_stock DESC NULLS LAST, buy_price DESC NULLS LAST, msrp DESC NULLS LAST) AS rn
    FROM product_updates) WHERE rn = 1
)
"""

PRODUCT_CATALOG_UPSERT_SQL = f"""
WITH {_CHOSEN_UPDATES}
SELECT product_code,
       coalesce(u.product_name, c.product_name) AS product_name,
       coalesce(u.product_line, c.product_line) AS product_line,
       regexp_replace(coalesce(u.product_scale, c.product_scale), '^0+([0-9]+:)', '\\1') AS product_scale,
       coalesce(u.product_vendor, c.product_vendor) AS product_vendor,
       coalesce(u.product_description, c.product_description) AS product_description,
       coalesce(u.quantity_in_stock, c.quantity_in_stock) AS quantity_in_stock,
       coalesce(u.buy_price, c.buy_price) AS buy_price,
       coalesce(u.msrp, c.msrp) AS msrp,
       u.changed_at AS last_changed_at
FROM product_catalog c FULL JOIN chosen u USING (product_code)
"""

PRODUCT_PRICE_HISTORY_SQL = """
WITH per_time AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_code, changed_at ORDER BY
             product_name DESC NULLS LAST, product_line DESC NULLS LAST, product_scale DESC NULLS LAST,
             product_vendor DESC NULLS LAST, product_description DESC NULLS LAST,
             quantity_in_stock DESC NULLS LAST, buy_price DESC NULLS LAST, msrp DESC NULLS LAST) AS rn
    FROM product_updates) WHERE rn = 1
),
versions AS (
  SELECT product_code, CAST(NULL AS TIMESTAMP) AS valid_from, buy_price, msrp, 0 AS src FROM product_catalog
  UNION ALL
  SELECT product_code, changed_at, buy_price, msrp, 1 FROM per_time
)
SELECT product_code, valid_from,
       lead(valid_from) OVER w AS valid_to,
       last_value(buy_price IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS buy_price,
       last_value(msrp IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS msrp,
       lead(src) OVER w IS NULL AS is_current
FROM versions
WINDOW w AS (PARTITION BY product_code ORDER BY src, valid_from NULLS FIRST)
"""

REVENUE_BY_PRODUCT_LINE_SQL = f"""
WITH {VALID_ORDER_LINES}
SELECT p.product_line, CAST(SUM(a.amount) AS DOUBLE) AS revenue, CAST(SUM(a.quantity) AS BIGINT) AS quantity,
       COUNT(DISTINCT a.product_code) AS products
FROM amounts a LEFT JOIN product_catalog p USING (product_code) GROUP BY 1
"""

TOP_PRODUCTS_PER_LINE_SQL = f"""
WITH {VALID_ORDER_LINES},
rev AS (SELECT product_code, CAST(floor(SUM(amount) * 100 + 0.5) / 100 AS DOUBLE) AS revenue FROM amounts GROUP BY 1),
r AS (SELECT p.product_line, CAST(row_number() OVER (PARTITION BY p.product_line ORDER BY rev.revenue DESC, rev.product_code) AS INTEGER) AS rank,
             rev.product_code, rev.revenue
      FROM rev JOIN product_catalog p USING (product_code))
SELECT * FROM r WHERE rank <= 3
"""

PRODUCTS_NEVER_ORDERED_SQL = f"""
WITH {VALID_ORDER_LINES}
SELECT product_code, product_name, product_line, quantity_in_stock FROM product_catalog
WHERE product_code NOT IN (SELECT product_code FROM valid)
"""

PRICE_BELOW_COST_LINES_SQL = f"""
WITH {VALID_ORDER_LINES}
SELECT v.file_name, v.line_number, v.product_code, v.price_each, p.buy_price,
       CAST((p.buy_price - v.price_each) * v.quantity AS DECIMAL(18,2)) AS loss
FROM valid v JOIN product_catalog p USING (product_code) WHERE v.price_each < p.buy_price
"""

PRODUCT_MARGIN_SQL = f"""
WITH {VALID_ORDER_LINES},
t AS (SELECT product_code, SUM(amount) AS revenue, SUM(quantity) AS units FROM amounts GROUP BY 1)
SELECT p.product_code, CAST(p.msrp - p.buy_price AS DECIMAL(18,2)) AS list_margin,
       CAST(coalesce(t.units, 0) AS BIGINT) AS units,
       CASE WHEN coalesce(t.units, 0) > 0 THEN CAST(t.revenue AS DOUBLE) / t.units END AS avg_price,
       CASE WHEN coalesce(t.units, 0) > 0 THEN CAST(t.revenue AS DOUBLE) / t.units - CAST(p.buy_price AS DOUBLE) END
         AS realised_margin
FROM product_catalog p LEFT JOIN t USING (product_code)
"""

PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL = f"""
WITH {VALID_ORDER_LINES},
b AS (SELECT DISTINCT order_number, product_code FROM valid),
n AS (SELECT COUNT(DISTINCT order_number) AS baskets FROM b),
single AS (SELECT product_code, COUNT(*) AS c FROM b GROUP BY 1),
pairs AS (SELECT x.product_code AS product_a, y.product_code AS product_b, COUNT(*) AS orders
          FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_code < y.product_code
          GROUP BY 1, 2 HAVING COUNT(*) >= 5)
SELECT product_a, product_b, orders, orders / n.baskets AS support,
       orders / sa.c AS confidence_ab, orders / sb.c AS confidence_ba
FROM pairs, n, single sa, single sb
WHERE sa.product_code = product_a AND sb.product_code = product_b
"""
