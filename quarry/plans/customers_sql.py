"""DuckDB SQL stating the results of the customer sheet jobs."""



def _clean(c: str) -> str:
    trimmed = f"replace(regexp_replace({c}, '^ +| +$', '', 'g'), '\\''', '''')"
    return f"CASE WHEN {trimmed} = 'null' THEN NULL ELSE {trimmed} END"


CLEAN_CUSTOMERS_CTE = f"""
dedup AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_number) AS rn
                         FROM customer_records) WHERE rn = 1),
clean AS (
  SELECT customer_number,
         {_clean('customer_name')} AS customer_name,
         {_clean('contact_last_name')} AS contact_last_name,
         {_clean('contact_first_name')} AS contact_first_name,
         {_clean('phone')} AS phone,
         {_clean('address_line1')} AS address_line1,
         {_clean('address_line2')} AS address_line2,
         {_clean('city')} AS city,
         {_clean('state')} AS state,
         {_clean('postal_code')} AS postal_code,
         {_clean('country')} AS country,
         CASE WHEN regexp_full_match({_clean('sales_rep_employee_number')}, ' *[+-]?[0-9]+ *')
              THEN TRY_CAST(trim({_clean('sales_rep_employee_number')}) AS BIGINT) END
           AS sales_rep_employee_number,
         credit_limit
  FROM dedup
),
clean_known AS (
  SELECT c.*, CASE WHEN c.sales_rep_employee_number IS NULL THEN NULL
                   ELSE c.sales_rep_employee_number IN (SELECT employee_number FROM staff) END AS rep_known
  FROM clean c
)
"""

CUSTOMER_NAMES_BY_USER_FUNCTION_SQL = """
SELECT customer_number, replace(upper(customer_name), 'ẞ', 'SS') AS name_upper FROM customer_records
"""

CUSTOMERS_FIRST_NAME_PREFIX_SQL = """
SELECT customer_number, customer_name, contact_first_name, contact_last_name, country
FROM customer_records WHERE starts_with(contact_first_name, 'S')
"""

CUSTOMER_CSV_ROUNDTRIP_SQL = """
SELECT customer_number, customer_name, contact_last_name, contact_first_name, phone, address_line1,
       address_line2, city, state, postal_code, country, sales_rep_employee_number, credit_limit
FROM customer_records
"""

CLEAN_CUSTOMER_RECORDS_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE}
SELECT * FROM clean_known
"""

CUSTOMERS_BY_COUNTRY_SQL = """
WITH dedup AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_number) AS rn
                              FROM customer_records) WHERE rn = 1)
SELECT regexp_replace(country, ' +$', '') AS country, COUNT(DISTINCT customer_number) AS customers,
       CAST(SUM(credit_limit) AS BIGINT) AS total_credit, COUNT(*) FILTER (WHERE credit_limit = 0) AS without_credit
FROM dedup GROUP BY 1
"""

CUSTOMERS_WITHOUT_REP_SQL = f"""
WITH {CLEAN_CUSTOMERS_CTE}
SELECT customer_number, customer_name,
       CASE WHEN sales_rep_employee_number IS NULL THEN 'missing' ELSE 'unknown' END AS reason
FROM clean_known WHERE sales_rep_employee_number IS NULL OR NOT rep_known
"""


def _element(c: str) -> str:
    """A text as it comes back from XML: missing values and empty texts are NULL."""
    kept = rf"regexp_replace({c}, '[^\t\n\r\x{{20}}-\x{{D7FF}}\x{{E000}}-\x{{FFFD}}\x{{10000}}-\x{{10FFFF}}]', '', 'g')"
    return f"CASE WHEN trim({c}, ' ') <> 'null' THEN nullif(trim({kept}, ' ' || chr(9) || chr(10) || chr(13)), '') END"


CUSTOMER_ADDRESS_XML_SQL = f"""
WITH dedup AS (SELECT DISTINCT ON (customer_number) * FROM customer_records),
addresses AS (
  SELECT *, 1 AS address_no, address_line1 AS street FROM dedup
  UNION ALL
  SELECT *, 2, address_line2 FROM dedup WHERE trim(address_line2, ' ') NOT IN ('', 'null')
)
SELECT customer_number AS id, {_element('contact_first_name')} AS firstname,
       {_element('contact_last_name')} AS lastname, CAST(address_no AS INTEGER) AS address_no,
       {_element('street')} AS street, {_element('city')} AS city, {_element('state')} AS state
FROM addresses
"""
