"""Plain-SQL statements of what the ridership jobs return (DuckDB dialect)."""

# The week of five-minute steps the estimate covers, and each station's inputs.
# Stored order is the scan order of the single-file seed and curve tables.
ESTIMATE_STEPS = r"""
est_stations AS (
  SELECT DISTINCT line, station_id FROM (
    SELECT station_id, 'red' AS line FROM stops WHERE red
    UNION ALL SELECT station_id, 'blue' FROM stops WHERE blue
    UNION ALL SELECT station_id, 'green' FROM stops WHERE green)
),
seed_first AS (
  SELECT station_id, avg_weekday_rides, avg_saturday_rides, avg_sunday_holiday_rides FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY file_pos) AS rn
    FROM (SELECT *, row_number() OVER () AS file_pos FROM ridership_seed)
  ) WHERE rn = 1
),
curve_first AS (
  SELECT hour, ridership_ratio FROM (
    SELECT *, row_number() OVER (PARTITION BY hour ORDER BY file_pos) AS rn
    FROM (SELECT *, row_number() OVER () AS file_pos FROM ridership_curve)
    WHERE hour BETWEEN 0 AND 23
  ) WHERE rn = 1
),
steps AS (
  SELECT s.line, s.station_id, TIMESTAMP '2026-05-04 00:00:00' + k * INTERVAL 300 SECOND AS ts,
         f.avg_weekday_rides, f.avg_saturday_rides, f.avg_sunday_holiday_rides
  FROM est_stations s LEFT JOIN seed_first f ON s.station_id = f.station_id,
       range(0, 2016) AS r(k)
),
estimate AS (
  SELECT st.line, st.station_id, st.ts,
    CAST(CASE WHEN raw IS NOT NULL THEN greatest(0, raw) END AS BIGINT) AS entries
  FROM (
    SELECT st.*, floor(round_even(CASE dayofweek(st.ts) WHEN 6 THEN avg_saturday_rides
                                   WHEN 0 THEN avg_sunday_holiday_rides ELSE avg_weekday_rides END, 0)
                       * c.ridership_ratio / 12.0) AS raw
    FROM steps st LEFT JOIN curve_first c ON hour(st.ts) = c.hour
  ) st
)"""

RIDERSHIP_ESTIMATE_SQL = f"WITH {ESTIMATE_STEPS}\nSELECT line, station_id, ts, entries FROM estimate"

SEED_CONFLICTS_SQL = """
SELECT station_id, count(*) AS n_rows, count(DISTINCT avg_weekday_rides) AS n_distinct_weekday,
       min(avg_weekday_rides) AS min_weekday, max(avg_weekday_rides) AS max_weekday
FROM ridership_seed GROUP BY station_id HAVING count(*) > 1"""
