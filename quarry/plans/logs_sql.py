"""DuckDB SQL stating the results of the application log jobs."""

from quarry.plans.order_lines_sql import JAVA_WHITESPACE_CLASS

_ENTRY = r"^\[(.{5})\] (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}) \[([^\]]*)\] (.*?) - (.*)$"

ENTRIES_CTE = rf"""
dedup AS (
  SELECT log_file, line_number, MIN(received_at) AS received_at, arg_min(value, received_at) AS value
  FROM app_log_lines GROUP BY 1, 2
),
parsed AS (
  SELECT *, regexp_matches(value, '{_ENTRY}')
              AND try_strptime(regexp_extract(value, '{_ENTRY}', 2), '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL AS is_entry,
         regexp_full_match(value, '{JAVA_WHITESPACE_CLASS}*') AS is_blank
  FROM dedup
),
owned AS (
  SELECT *, last_value(CASE WHEN is_entry THEN line_number END IGNORE NULLS)
              OVER (PARTITION BY log_file ORDER BY line_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS owner
  FROM parsed
),
extra AS (
  SELECT log_file, owner AS line_number, CAST(COUNT(*) AS INTEGER) AS extra_lines,
         string_agg(value, chr(10) ORDER BY line_number) AS detail
  FROM owned WHERE NOT is_entry AND NOT is_blank AND owner IS NOT NULL GROUP BY 1, 2
),
entries AS (
  SELECT p.log_file, p.line_number, rtrim(regexp_extract(p.value, '{_ENTRY}', 1)) AS level,
         CAST(strptime(regexp_extract(p.value, '{_ENTRY}', 2), '%Y-%m-%d %H:%M:%S.%g') AS TIMESTAMP) AS event_time,
         regexp_extract(p.value, '{_ENTRY}', 3) AS thread,
         regexp_extract(p.value, '{_ENTRY}', 4) AS logger,
         regexp_extract(p.value, '{_ENTRY}', 5) AS message,
         coalesce(e.extra_lines, 0) AS extra_lines, e.detail
  FROM parsed p LEFT JOIN extra e USING (log_file, line_number)
  WHERE p.is_entry
)
"""

LOG_LEVEL_UNION_SQL = """
SELECT 'DEBUG' AS source, log_file, line_number, received_at, value FROM app_log_lines WHERE contains(value, '[DEBUG]')
UNION ALL
SELECT 'ERROR', log_file, line_number, received_at, value FROM app_log_lines WHERE contains(value, '[ERROR]')
"""

LOG_UNION_TO_TEXT_SQL = """
SELECT value FROM app_log_lines WHERE contains(value, '[DEBUG]')
UNION ALL
SELECT value FROM app_log_lines WHERE contains(value, '[ERROR]')
"""

LOG_LINES_CONTAINING_SQL = """
SELECT log_file, line_number, received_at, value FROM app_log_lines WHERE contains(value, 'Exception')
"""

DEDUPLICATED_LOG_LINES_SQL = """
SELECT log_file, line_number, MIN(received_at) AS received_at, arg_min(value, received_at) AS value,
       COUNT(*) - 1 AS resent
FROM app_log_lines GROUP BY 1, 2
"""

LOG_LEVEL_COUNTS_SQL = r"""
SELECT level, COUNT(*) AS n FROM (
  SELECT DISTINCT log_file, line_number, rtrim(regexp_extract(value, '^\[(.{5})\]', 1)) AS level
  FROM app_log_lines WHERE regexp_matches(value, '^\[(.{5})\]'))
GROUP BY level
"""

PARSED_LOG_ENTRIES_SQL = f"""
WITH {ENTRIES_CTE}
SELECT * FROM entries
"""

ERROR_ROOT_CAUSES_SQL = f"""
WITH {ENTRIES_CTE},
errors AS (SELECT *, string_split(detail, chr(10)) AS parts FROM entries WHERE level = 'ERROR'),
causes AS (SELECT *, list_filter(parts, lambda x: starts_with(x, 'Caused by: ')) AS named FROM errors),
names AS (SELECT *, CASE WHEN len(named) > 0 THEN substr(named[-1], 12) ELSE parts[1] END AS line FROM causes)
SELECT regexp_replace(string_split(line, ':')[1], '^[ \\t]+|[ \\t]+$', '', 'g') AS exception,
       COUNT(*) AS errors, COUNT(DISTINCT log_file) AS log_files, MIN(event_time) AS first_seen,
       MAX(event_time) AS last_seen
FROM names GROUP BY 1
"""

ERROR_RATE_PER_MINUTE_SQL = f"""
WITH {ENTRIES_CTE}
SELECT log_file, date_trunc('minute', event_time) AS window_start,
       COUNT(*) FILTER (WHERE level = 'ERROR') AS errors, COUNT(*) AS entries,
       COUNT(*) FILTER (WHERE level = 'ERROR') / COUNT(*) AS error_share
FROM entries GROUP BY 1, 2
"""

ERROR_BURSTS_SQL = f"""
WITH {ENTRIES_CTE},
e AS (SELECT log_file, line_number, event_time,
             lag(event_time) OVER (PARTITION BY log_file ORDER BY event_time, line_number) AS prev
      FROM entries WHERE level = 'ERROR'),
s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
                 OVER (PARTITION BY log_file ORDER BY event_time, line_number) AS burst
      FROM e)
SELECT log_file, MIN(event_time) AS burst_start, MAX(event_time) AS burst_end, COUNT(*) AS errors,
       arg_min(line_number, (event_time, line_number)) AS first_line
FROM s GROUP BY log_file, burst
"""

TOP_ERROR_LOGGERS_SQL = f"""
WITH {ENTRIES_CTE}
SELECT CAST(row_number() OVER (ORDER BY COUNT(*) DESC, logger) AS INTEGER) AS rank, logger,
       COUNT(*) AS errors, COUNT(*) FILTER (WHERE extra_lines > 0) AS with_trace
FROM entries WHERE level = 'ERROR' GROUP BY logger ORDER BY errors DESC, logger LIMIT 10
"""

_LAGS = rf"""
lags AS (
  SELECT log_file, line_number, MIN(received_at) AS received_at,
         MIN(CAST(try_strptime(regexp_extract(value, '{_ENTRY}', 2), '%Y-%m-%d %H:%M:%S.%g') AS TIMESTAMP)) AS event_time
  FROM app_log_lines
  WHERE regexp_matches(value, '{_ENTRY}')
    AND try_strptime(regexp_extract(value, '{_ENTRY}', 2), '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL
  GROUP BY 1, 2
)
"""

LATE_LOG_LINES_SQL = f"""
WITH {_LAGS}
SELECT log_file, line_number, event_time, received_at,
       (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS lag_seconds
FROM lags WHERE (epoch_us(received_at) - epoch_us(event_time)) / 1e6 > 600
"""

ERROR_ALERT_DELIVERY_SQL = """
SELECT COUNT(*) AS selected, COUNT(DISTINCT (log_file, line_number)) AS distinct_lines
FROM app_log_lines WHERE contains(value, '[ERROR]')
"""

STREAMING_ERROR_COUNTS_SQL = r"""
WITH e AS (
  SELECT log_file, line_number, received_at,
         CAST(try_strptime(regexp_extract(value, '^\[ERROR\] (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3})', 1),
                           '%Y-%m-%d %H:%M:%S.%g') AS TIMESTAMP) AS event_time
  FROM app_log_lines WHERE starts_with(value, '[ERROR]')
),
entries AS (SELECT * FROM e WHERE event_time IS NOT NULL),
inst AS (SELECT received_at, MAX(event_time) AS m FROM entries GROUP BY 1),
wm AS (SELECT received_at, MAX(m) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
       FROM inst),
errs AS (SELECT log_file, line_number, MIN(received_at) AS received_at, arg_min(event_time, received_at) AS event_time
         FROM entries GROUP BY 1, 2),
c AS (SELECT errs.*, coalesce(event_time < before - INTERVAL 30 MINUTE, false) AS dropped
      FROM errs LEFT JOIN wm USING (received_at))
SELECT date_trunc('hour', event_time) AS window_start, COUNT(*) FILTER (WHERE NOT dropped) AS errors,
       COUNT(*) FILTER (WHERE dropped) AS dropped_late
FROM c GROUP BY 1 HAVING COUNT(*) FILTER (WHERE NOT dropped) > 0
"""
