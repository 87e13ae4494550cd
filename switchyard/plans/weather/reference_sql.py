"""Plain-SQL statements of what the weather jobs return (DuckDB dialect)."""

VALID_READINGS_STEP = r"""
w AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM weather_readings
  WHERE temperature IS NOT NULL AND status IS NOT NULL
)"""

CURRENT_WEATHER_SQL = f"""WITH {VALID_READINGS_STEP},
latest AS (SELECT temperature, status FROM w ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC LIMIT 1)
SELECT coalesce((SELECT temperature FROM latest), CAST(70.0 AS FLOAT)) AS temperature,
       coalesce((SELECT status FROM latest), 'sunny') AS status"""

WEATHER_HOURLY_SQL = f"""WITH {VALID_READINGS_STEP},
h AS (SELECT epoch_ms(key_timestamp // 3600000 * 3600000) AS hour, temperature, status FROM w),
top AS (
  SELECT hour, status FROM (
    SELECT hour, status, row_number() OVER (PARTITION BY hour ORDER BY count(*) DESC, status) AS rn
    FROM h GROUP BY hour, status) WHERE rn = 1
)
SELECT h.hour, count(*) AS n, avg(temperature::DOUBLE) AS avg_temp, min(temperature) AS min_temp,
       max(temperature) AS max_temp, any_value(t.status) AS top_status
FROM h JOIN top t ON h.hour = t.hour GROUP BY h.hour"""
