"""DuckDB SQL for the order-line jobs, used by the tests as an independent statement
of each result over the same tables registered as views.

``VALID_ORDER_LINES`` states the validity rule once; each query builds on it.
"""

# Java-style white space: ASCII controls \t \n \v \f \r and \x1c-\x1f, space, and the
# Unicode space, line and paragraph separators except the no-break spaces.
JAVA_WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}]"
)

VALID_ORDER_LINES = rf"""
classified AS (
  SELECT file_name, line_number, value, string_split(value, ',') AS f
  FROM order_detail_lines
),
valid AS (
  SELECT file_name, line_number, value,
         TRY_CAST(trim(f[1]) AS BIGINT) AS order_number,
         f[2] AS product_code,
         TRY_CAST(trim(f[3]) AS INTEGER) AS quantity,
         TRY_CAST(trim(f[4]) AS DECIMAL(18,2)) AS price_each,
         TRY_CAST(trim(f[4]) AS DECIMAL(22,6)) AS price_exact,
         TRY_CAST(trim(f[5]) AS INTEGER) AS order_line_number,
         f[6] AS discount_text
  FROM classified
  WHERE value NOT IN ('orderNumber,productCode,quantityOrdered,priceEach,orderLineNumber',
                      'orderNumber,productCode,quantityOrdered,priceEach,orderLineNumber,discount')
    AND NOT regexp_full_match(value, '{JAVA_WHITESPACE_CLASS}*')
    AND len(f) >= 5
    AND regexp_full_match(f[1], ' *[+-]?[0-9]+ *')
    AND regexp_full_match(f[3], ' *[+-]?[0-9]+ *')
    AND regexp_full_match(f[4], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')
    AND regexp_full_match(f[5], ' *[+-]?[0-9]+ *')
    AND TRY_CAST(trim(f[1]) AS BIGINT) IS NOT NULL
    AND TRY_CAST(trim(f[3]) AS INTEGER) IS NOT NULL
    AND TRY_CAST(trim(f[5]) AS INTEGER) IS NOT NULL
),
amounts AS (
  SELECT *, quantity * price_exact AS amount FROM valid
),
layouts AS (
  SELECT file_name,
         arg_min(value, line_number) = 'orderNumber,productCode,quantityOrdered,priceEach,orderLineNumber,discount'
           AS has_discount
  FROM order_detail_lines GROUP BY file_name
),
discounted AS (
  SELECT a.*,
         CASE WHEN l.has_discount AND regexp_full_match(a.discount_text, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')
              THEN TRY_CAST(trim(a.discount_text) AS DECIMAL(12,6)) END AS discount_exact
  FROM amounts a LEFT JOIN layouts l USING (file_name)
)
"""

PRODUCT_REVENUE_SQL = f"""
WITH {VALID_ORDER_LINES}
SELECT product_code AS product,
       CAST(floor(SUM(amount) * 100 + 0.5) / 100 AS DOUBLE) AS revenue
FROM amounts GROUP BY product_code
"""

TOP_PRODUCTS_SQL = f"""
WITH {VALID_ORDER_LINES},
revenue AS (
  SELECT product_code AS product, CAST(floor(SUM(amount) * 100 + 0.5) / 100 AS DOUBLE) AS revenue
  FROM amounts GROUP BY product_code
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product) AS INTEGER) AS rank, product, revenue
FROM revenue ORDER BY revenue DESC, product LIMIT 10
"""

ORDER_LINES_WITHOUT_HEADERS_SQL = """
SELECT file_name, line_number, value FROM order_detail_lines
WHERE value NOT IN ('orderNumber,productCode,quantityOrdered,priceEach,orderLineNumber',
                    'orderNumber,productCode,quantityOrdered,priceEach,orderLineNumber,discount')
"""

PARSED_ORDER_LINES_SQL = f"""
WITH {VALID_ORDER_LINES}
SELECT file_name, line_number, order_number, product_code, quantity, price_each,
       order_line_number, CAST(discount_exact AS DOUBLE) AS discount
FROM discounted
"""

ORDER_LINE_AMOUNTS_SQL = f"""
WITH {VALID_ORDER_LINES}
SELECT file_name, line_number, product_code AS product, amount FROM amounts
"""

PRODUCT_AMOUNT_LISTS_SQL = f"""
WITH {VALID_ORDER_LINES}
SELECT product_code AS product,
       list_sort(list(CAST(amount AS DOUBLE))) AS amounts,
       CAST(floor(SUM(amount) * 100 + 0.5) / 100 AS DOUBLE) AS total
FROM amounts GROUP BY product_code
"""

PRODUCT_AMOUNT_STATS_SQL = f"""
WITH {VALID_ORDER_LINES}
SELECT product_code AS product, COUNT(*) AS line_count,
       CAST(floor(SUM(amount) * 100 + 0.5) / 100 AS DOUBLE) AS total,
       CAST(MIN(amount) AS DOUBLE) AS min_amount, CAST(MAX(amount) AS DOUBLE) AS max_amount
FROM amounts GROUP BY product_code
"""

DISCOUNTED_PRODUCT_REVENUE_SQL = f"""
WITH {VALID_ORDER_LINES}
SELECT product_code AS product,
       CAST(floor(SUM(amount) * 100 + 0.5) / 100 AS DOUBLE) AS gross,
       CAST(floor(SUM(amount * (1 - coalesce(discount_exact, 0))) * 100 + 0.5) / 100 AS DOUBLE) AS net,
       COUNT(*) FILTER (WHERE discount_exact > 0) AS discounted_lines
FROM discounted GROUP BY product_code
"""

LARGEST_LINE_AMOUNT_SQL = f"""
WITH {VALID_ORDER_LINES}
SELECT MAX(amount) AS max_amount, COUNT(*) AS lines FROM amounts
"""

DUPLICATE_ORDER_LINES_SQL = f"""
WITH {VALID_ORDER_LINES}
SELECT file_name, value, COUNT(*) AS copies, MIN(line_number) AS first_line
FROM valid GROUP BY file_name, value HAVING COUNT(*) >= 2
"""

ORDER_TOTALS_SQL = f"""
WITH {VALID_ORDER_LINES}
SELECT order_number, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS quantity,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS gross,
       CAST(floor(SUM(amount * (1 - coalesce(discount_exact, 0))) * 100 + 0.5) / 100 AS DECIMAL(18,2)) AS net
FROM discounted GROUP BY order_number
"""

INCREMENTAL_PRODUCT_REVENUE_SQL = f"""
WITH {VALID_ORDER_LINES}
SELECT product_code AS product,
       CAST(floor(SUM(amount) * 100 + 0.5) / 100 AS DOUBLE) AS revenue,
       COUNT(DISTINCT file_name) AS files_seen
FROM amounts GROUP BY product_code
"""

STREAMING_PRODUCT_REVENUE_SQL = f"""
WITH {VALID_ORDER_LINES}
SELECT product_code AS product,
       CAST(floor(SUM(amount) * 100 + 0.5) / 100 AS DOUBLE) AS revenue,
       COUNT(*) AS lines
FROM amounts GROUP BY product_code
"""

REVENUE_ROUTES_SQL = f"""
WITH {VALID_ORDER_LINES}
SELECT product_code AS product,
       CAST(floor(SUM(amount) * 100 + 0.5) / 100 AS DOUBLE) AS by_sum,
       CAST(floor(SUM(amount) * 100 + 0.5) / 100 AS DOUBLE) AS by_lists,
       CAST(floor(SUM(amount) * 100 + 0.5) / 100 AS DOUBLE) AS by_fold,
       true AS agree
FROM amounts GROUP BY product_code
"""

ORDER_LINE_REJECTS_SQL = rf"""
WITH {VALID_ORDER_LINES},
bad AS (
  SELECT file_name, line_number, string_split(value, ',') AS f FROM order_detail_lines
  WHERE value NOT IN ('orderNumber,productCode,quantityOrdered,priceEach,orderLineNumber',
                      'orderNumber,productCode,quantityOrdered,priceEach,orderLineNumber,discount')
    AND NOT regexp_full_match(value, '{JAVA_WHITESPACE_CLASS}*')
    AND (file_name, line_number) NOT IN (SELECT (file_name, line_number) FROM valid)
)
SELECT file_name,
       CASE WHEN len(f) < 5 THEN 'too_few_fields'
            WHEN NOT regexp_full_match(f[1], ' *[+-]?[0-9]+ *') OR TRY_CAST(trim(f[1]) AS BIGINT) IS NULL
              THEN 'bad_order_number'
            WHEN NOT regexp_full_match(f[3], ' *[+-]?[0-9]+ *') OR TRY_CAST(trim(f[3]) AS INTEGER) IS NULL
              THEN 'bad_quantity'
            WHEN NOT regexp_full_match(f[4], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *') THEN 'bad_price'
            WHEN NOT regexp_full_match(f[5], ' *[+-]?[0-9]+ *') OR TRY_CAST(trim(f[5]) AS INTEGER) IS NULL
              THEN 'bad_line_number'
       END AS reason,
       COUNT(*) AS lines, MIN(line_number) AS first_line
FROM bad GROUP BY 1, 2
"""
