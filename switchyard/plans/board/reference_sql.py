"""Plain-SQL statement of the status board (DuckDB dialect)."""

from switchyard.plans.stations.reference_sql import DECODED_STOPS_STEPS
from switchyard.plans.trains.reference_sql import MOVEMENTS_STEPS

STATUS_BOARD_SQL = f"""WITH {DECODED_STOPS_STEPS}, {MOVEMENTS_STEPS},
board_stations AS (
  SELECT line, station_id, station_name, "order" FROM (
    SELECT *, row_number() OVER (PARTITION BY line, station_id ORDER BY stop_id DESC, "offset" DESC,
                                 "partition" DESC) AS rn
    FROM decoded_stops WHERE line IN ('red', 'blue', 'green')) WHERE rn = 1
),
occupied AS (
  SELECT line, station_id, direction, train_id FROM (
    SELECT *, row_number() OVER (PARTITION BY line, station_id, direction
      ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC, phase DESC) AS rn
    FROM moves) WHERE rn = 1 AND phase = 1
),
totals AS (
  SELECT station_id, count(*) AS n
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") station_id FROM turnstile_entries) GROUP BY station_id
),
w AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM weather_readings
  WHERE temperature IS NOT NULL AND status IS NOT NULL
),
now AS (
  SELECT coalesce((SELECT temperature FROM w ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC LIMIT 1),
                  70.0) AS temperature,
         coalesce((SELECT status FROM w ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC LIMIT 1),
                  'sunny') AS status
)
SELECT b.line,
  CASE b.line WHEN 'blue' THEN '#1E90FF' WHEN 'red' THEN '#DC143C' WHEN 'green' THEN '#32CD32' END AS color_code,
  b."order", b.station_id, b.station_name,
  coalesce((SELECT o.train_id FROM occupied o WHERE o.line = b.line AND o.station_id = b.station_id
            AND o.direction = 'a'), '---') AS train_a,
  coalesce((SELECT o.train_id FROM occupied o WHERE o.line = b.line AND o.station_id = b.station_id
            AND o.direction = 'b'), '---') AS train_b,
  coalesce(t.n, 0) AS entries,
  CAST(trunc((SELECT temperature FROM now)) AS INTEGER) AS temperature,
  (SELECT array_to_string(list_transform(string_split(replace(status, '_', ' '), ' '),
            lambda x: upper(x[1]) || lower(x[2:])), ' ') FROM now) AS weather
FROM board_stations b LEFT JOIN totals t ON b.station_id = t.station_id"""
