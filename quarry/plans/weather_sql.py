"""DuckDB SQL stating the results of the weather-station jobs."""

_MEASURES = ["actual_mean_temp", "actual_min_temp", "actual_max_temp", "average_min_temp",
             "average_max_temp", "record_min_temp", "record_max_temp", "record_min_temp_year",
             "record_max_temp_year", "actual_precipitation", "average_precipitation",
             "record_precipitation"]
_OUT = [m for m in _MEASURES if not m.endswith("_year")]

READINGS_CTE = f"""
parsed AS (
  SELECT regexp_replace(source_file, '\\.csv$', '') AS station,
         CAST(try_strptime(obs_date, '%d-%m-%Y') AS DATE) AS obs_date, {", ".join(_MEASURES)}
  FROM weather_readings
),
grouped AS (
  SELECT station, obs_date,
         {", ".join(f"MIN({m}) AS {m}, COUNT(DISTINCT {m}) AS n_{m}" for m in _MEASURES)}
  FROM parsed WHERE obs_date IS NOT NULL GROUP BY 1, 2
),
readings AS (
  SELECT station, obs_date, {", ".join(_OUT)} FROM grouped
  WHERE {" AND ".join(f"n_{m} <= 1" for m in _MEASURES)}
    AND NOT coalesce(actual_min_temp > actual_max_temp, false)
)
"""

PARSED_WEATHER_READINGS_SQL = f"""
WITH {READINGS_CTE}
SELECT * FROM readings
"""

STATION_MONTHLY_SUMMARY_SQL = f"""
WITH {READINGS_CTE}
SELECT station, CAST(date_trunc('month', obs_date) AS DATE) AS month, COUNT(*) AS days,
       AVG(actual_mean_temp) AS mean_temp, MIN(actual_min_temp) AS min_temp, MAX(actual_max_temp) AS max_temp,
       SUM(actual_precipitation) AS precipitation,
       COUNT(*) FILTER (WHERE actual_precipitation > 0) AS wet_days
FROM readings GROUP BY 1, 2
"""

RECORD_BREAKING_DAYS_SQL = f"""
WITH {READINGS_CTE},
f AS (SELECT *, coalesce(actual_max_temp >= record_max_temp, false) AS hi,
             coalesce(actual_min_temp <= record_min_temp, false) AS lo FROM readings)
SELECT station, obs_date,
       CASE WHEN hi AND lo THEN 'both' WHEN hi THEN 'high' ELSE 'low' END AS kind,
       CASE WHEN hi THEN actual_max_temp - record_max_temp END AS margin_high,
       CASE WHEN lo THEN record_min_temp - actual_min_temp END AS margin_low
FROM f WHERE hi OR lo
"""

ROLLING_MEAN_TEMPERATURE_SQL = f"""
WITH {READINGS_CTE}
SELECT a.station, a.obs_date, AVG(b.actual_mean_temp) AS rolling_mean,
       CAST(COUNT(b.actual_mean_temp) AS INTEGER) AS days_in_window
FROM readings a JOIN readings b ON a.station = b.station
  AND b.obs_date BETWEEN a.obs_date - INTERVAL 6 DAY AND a.obs_date
GROUP BY 1, 2
"""

LONGEST_DRY_SPELL_SQL = f"""
WITH {READINGS_CTE},
dry AS (SELECT station, obs_date,
               date_diff('day', DATE '1970-01-01', obs_date) - row_number() OVER (PARTITION BY station ORDER BY obs_date) AS island
        FROM readings WHERE actual_precipitation = 0),
runs AS (SELECT station, MIN(obs_date) AS spell_start, MAX(obs_date) AS spell_end, CAST(COUNT(*) AS INTEGER) AS days
         FROM dry GROUP BY station, island),
r AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY days DESC, spell_start) AS rn FROM runs)
SELECT station, spell_start, spell_end, days FROM r WHERE rn = 1
"""

TEMPERATURE_ANOMALIES_SQL = f"""
WITH {READINGS_CTE}
SELECT station, obs_date, (average_min_temp + average_max_temp) / 2.0 AS normal,
       actual_mean_temp - (average_min_temp + average_max_temp) / 2.0 AS anomaly
FROM readings WHERE abs(actual_mean_temp - (average_min_temp + average_max_temp) / 2.0) > 10
"""

MISSING_STATION_DAYS_SQL = f"""
WITH {READINGS_CTE},
spans AS (SELECT station, MIN(obs_date) AS f, MAX(obs_date) AS l FROM readings GROUP BY 1),
cal AS (SELECT station, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS obs_date FROM spans)
SELECT station, obs_date FROM cal
WHERE (station, obs_date) NOT IN (SELECT (station, obs_date) FROM readings)
"""

STATION_PRECIPITATION_RANKING_SQL = f"""
WITH {READINGS_CTE},
t AS (SELECT station, coalesce(SUM(actual_precipitation), 0.0) AS total FROM readings GROUP BY 1)
SELECT station, total, CAST(row_number() OVER (ORDER BY total DESC, station) AS INTEGER) AS rank FROM t
"""

WEATHER_QUARANTINE_SQL = f"""
WITH p AS (
  SELECT regexp_replace(source_file, '\\.csv$', '') AS station, obs_date AS obs_text,
         CAST(try_strptime(obs_date, '%d-%m-%Y') AS DATE) AS d, {", ".join(_MEASURES)}
  FROM weather_readings
),
g AS (
  SELECT station, d, CASE WHEN d IS NULL THEN obs_text END AS bad_text, MIN(obs_text) AS obs_date,
         COUNT(*) AS rows, MIN(actual_min_temp) AS lo, MIN(actual_max_temp) AS hi,
         {" OR ".join(f"COUNT(DISTINCT {m}) > 1" for m in _MEASURES)} AS conflict
  FROM p GROUP BY 1, 2, 3
)
SELECT station, obs_date,
       CASE WHEN d IS NULL THEN 'bad_date' WHEN conflict THEN 'conflict' ELSE 'min_above_max' END AS reason,
       rows
FROM g WHERE d IS NULL OR conflict OR coalesce(lo > hi, false)
"""
