"""DuckDB SQL stating the results of the staff and office jobs."""

from quarry.plans.customers_sql import CLEAN_CUSTOMERS_CTE
from quarry.plans.orders_sql import JOINED_LINES_CTE

_OFFICE_NULL = "CASE WHEN {c} IN ('null', 'NULL') THEN NULL ELSE {c} END"

STAFF_DIRECTORY_SQL = f"""
SELECT s.employee_number, s.first_name, s.last_name, s.job_title, s.office_code,
       {_OFFICE_NULL.format(c='o.city')} AS office_city, {_OFFICE_NULL.format(c='o.country')} AS office_country,
       {_OFFICE_NULL.format(c='o.state')} AS office_state, {_OFFICE_NULL.format(c='o.territory')} AS territory,
       m.first_name || ' ' || m.last_name AS manager_name
FROM staff s LEFT JOIN offices o USING (office_code) LEFT JOIN staff m ON s.reports_to = m.employee_number
"""

REPORTING_LEVELS_SQL = """
WITH RECURSIVE walk(employee_number, cur, chain, done, broken) AS (
  SELECT employee_number, employee_number, CAST([] AS BIGINT[]), false, false FROM staff
  UNION ALL
  SELECT w.employee_number,
         CASE WHEN s.reports_to IS NULL OR m.employee_number IS NULL
                   OR list_contains(w.chain, s.reports_to) OR s.reports_to = w.employee_number
              THEN w.cur ELSE s.reports_to END,
         CASE WHEN s.reports_to IS NULL OR m.employee_number IS NULL
                   OR list_contains(w.chain, s.reports_to) OR s.reports_to = w.employee_number
              THEN w.chain ELSE list_append(w.chain, s.reports_to) END,
         s.reports_to IS NULL OR m.employee_number IS NULL
           OR list_contains(w.chain, s.reports_to) OR s.reports_to = w.employee_number,
         coalesce((s.reports_to IS NOT NULL AND m.employee_number IS NULL)
           OR list_contains(w.chain, s.reports_to) OR s.reports_to = w.employee_number, false)
  FROM walk w JOIN staff s ON s.employee_number = w.cur
  LEFT JOIN staff m ON m.employee_number = s.reports_to
  WHERE NOT w.done
)
SELECT employee_number, CAST(len(chain) AS INTEGER) AS level, chain, cur AS top, broken
FROM walk WHERE done
"""

MANAGEMENT_SPAN_SQL = f"""
WITH levels AS ({REPORTING_LEVELS_SQL}),
links AS (SELECT unnest(chain) AS manager, generate_subscripts(chain, 1) AS pos FROM levels),
agg AS (SELECT manager, COUNT(*) FILTER (WHERE pos = 1) AS direct, COUNT(*) AS total,
               CAST(MAX(pos) AS INTEGER) AS depth FROM links GROUP BY 1)
SELECT s.employee_number, coalesce(a.direct, 0) AS direct, coalesce(a.total, 0) AS total,
       coalesce(a.depth, 0) AS depth
FROM staff s LEFT JOIN agg a ON a.manager = s.employee_number
"""

REP_REVENUE_CTE = f"""
{JOINED_LINES_CTE},
{CLEAN_CUSTOMERS_CTE.replace('dedup AS', 'cdedup AS').replace('FROM dedup', 'FROM cdedup')},
rev AS (SELECT customer_number, SUM(amount) AS revenue FROM joined GROUP BY 1),
rep AS (SELECT c.sales_rep_employee_number AS employee_number, COUNT(*) AS customers,
               coalesce(SUM(r.revenue), 0) AS revenue
        FROM clean c JOIN staff s ON s.employee_number = c.sales_rep_employee_number
        LEFT JOIN rev r USING (customer_number) GROUP BY 1)
"""

SALES_REP_REVENUE_SQL = f"""
WITH {REP_REVENUE_CTE}
SELECT employee_number, customers, CAST(revenue AS DOUBLE) AS revenue FROM rep
"""

OFFICE_REVENUE_SQL = f"""
WITH {REP_REVENUE_CTE},
reps AS (SELECT office_code, COUNT(*) AS reps FROM staff GROUP BY 1),
orev AS (SELECT s.office_code, SUM(r.revenue) AS revenue FROM rep r JOIN staff s USING (employee_number) GROUP BY 1)
SELECT o.office_code, {_OFFICE_NULL.format(c='o.territory')} AS territory, coalesce(reps.reps, 0) AS reps,
       coalesce(CAST(orev.revenue AS DOUBLE), 0.0) AS revenue
FROM offices o LEFT JOIN reps USING (office_code) LEFT JOIN orev USING (office_code)
"""


def _field(c: str, width: int) -> str:
    return f"nullif(trim(substr(translate({c}, chr(13) || chr(10), '  '), 1, {width}), ' '), '') AS {c}"


FIXED_WIDTH_STAFF_SQL = f"""
SELECT employee_number, {_field('last_name', 10)}, {_field('first_name', 14)}, {_field('email', 32)},
       {_field('job_title', 20)}
FROM staff WHERE length(CAST(employee_number AS VARCHAR)) <= 8
"""
