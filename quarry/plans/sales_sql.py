"""DuckDB SQL stating the sales table, the revenue report and the recommendations."""

from quarry.plans.customers_sql import CLEAN_CUSTOMERS_CTE
from quarry.plans.orders_sql import CURRENT_ORDERS_CTE, JOINED_LINES_CTE
from quarry.plans.order_lines_sql import VALID_ORDER_LINES
from quarry.plans.products_sql import PRODUCT_CATALOG_UPSERT_SQL, PRODUCT_PRICE_HISTORY_SQL

_SALES = f"""
{VALID_ORDER_LINES}, {CURRENT_ORDERS_CTE}, {CLEAN_CUSTOMERS_CTE},
merged AS ({PRODUCT_CATALOG_UPSERT_SQL}),
prices AS ({PRODUCT_PRICE_HISTORY_SQL}),
sales AS (
  SELECT d.file_name, d.line_number, d.order_number, o.order_date, o.status, o.customer_number,
         c.customer_name, c.country, s.office_code,
         CASE WHEN f.territory NOT IN ('null', 'NULL') THEN f.territory END AS territory,
         d.product_code, m.product_line, d.quantity, d.amount AS gross,
         d.amount * (1 - coalesce(CAST(d.discount_exact AS DECIMAL(7,6)), 0)) AS net,
         p.buy_price AS unit_cost
  FROM discounted d
  JOIN current_orders o USING (order_number)
  LEFT JOIN clean c ON c.customer_number = o.customer_number
  LEFT JOIN staff s ON s.employee_number = c.sales_rep_employee_number
  LEFT JOIN offices f ON f.office_code = s.office_code
  LEFT JOIN merged m ON m.product_code = d.product_code
  LEFT JOIN prices p ON p.product_code = d.product_code
    AND (p.valid_from IS NULL OR p.valid_from <= o.order_date)
    AND (p.valid_to IS NULL OR p.valid_to > o.order_date)
)
"""

SALES_FACT_SQL = f"""
WITH {_SALES}
SELECT * REPLACE (CAST(gross AS DOUBLE) AS gross, CAST(net AS DOUBLE) AS net) FROM sales
"""

SALES_CUBE_SQL = f"""
WITH {_SALES}
SELECT product_line, territory, year(order_date) AS year, grouping(product_line) = 1 AS all_lines,
       grouping(territory) = 1 AS all_territories, grouping(year(order_date)) = 1 AS all_years,
       CAST(sum(gross) AS DOUBLE) AS revenue, count(DISTINCT order_number) AS orders,
       count(DISTINCT customer_number) AS customers
FROM sales GROUP BY CUBE (product_line, territory, year(order_date))
"""

PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH {JOINED_LINES_CTE},
bought AS (SELECT DISTINCT customer_number, product_code FROM joined
           WHERE customer_number IS NOT NULL AND product_code IS NOT NULL),
buyers AS (SELECT product_code, count(*) AS n FROM bought GROUP BY 1),
pairs AS (SELECT a.product_code AS a, b.product_code AS b, count(*) AS n
          FROM bought a JOIN bought b USING (customer_number)
          WHERE a.product_code <> b.product_code GROUP BY 1, 2),
alike AS (SELECT a, b, p.n / sqrt(x.n * y.n) AS similarity
            FROM pairs p JOIN buyers x ON x.product_code = a JOIN buyers y ON y.product_code = b),
scores AS (SELECT customer_number, b AS product_code, sum(similarity) AS score
           FROM bought JOIN alike ON a = product_code GROUP BY 1, 2),
ranked AS (SELECT customer_number, product_code, score,
                  row_number() OVER (PARTITION BY customer_number
                                     ORDER BY round(score, 6) DESC, product_code) AS rank
           FROM scores ANTI JOIN bought USING (customer_number, product_code))
SELECT customer_number, CAST(rank AS INTEGER) AS rank, product_code, score FROM ranked WHERE rank <= 10
"""
