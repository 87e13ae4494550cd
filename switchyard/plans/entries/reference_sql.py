"""Plain-SQL statements of what the turnstile jobs return (DuckDB dialect)."""

from switchyard.plans.ridership.reference_sql import ESTIMATE_STEPS

ENTRIES_STEP = r"""
ent AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM turnstile_entries)"""

HOURLY_STEP = ENTRIES_STEP + r""",
hourly AS (
  SELECT station_id, epoch_ms(key_timestamp // 3600000 * 3600000) AS hour, count(*) AS entries
  FROM ent GROUP BY 1, 2
)"""

TURNSTILE_SUMMARY_SQL = f"""WITH {ENTRIES_STEP}
SELECT station_id AS STATION_ID, count(*) AS COUNT FROM ent GROUP BY station_id"""

TURNSTILE_TABLE_COUNT_SQL = f"""WITH {ENTRIES_STEP},
survivors AS (
  SELECT station_id FROM (
    SELECT *, row_number() OVER (PARTITION BY key_timestamp ORDER BY "timestamp" DESC, "partition" DESC,
                                 "offset" DESC) AS rn FROM ent) WHERE rn = 1
)
SELECT station_id AS STATION_ID, count(*) AS COUNT FROM survivors GROUP BY station_id"""

HOURLY_STATION_ENTRIES_SQL = f"WITH {HOURLY_STEP}\nSELECT * FROM hourly"

TURNSTILE_WINDOW_COUNTS_SQL = f"""WITH {ENTRIES_STEP}
SELECT station_id, epoch_ms(key_timestamp // 900000 * 900000) AS window_start,
       epoch_ms(key_timestamp // 900000 * 900000 + 900000) AS window_end, count(*) AS entries
FROM ent GROUP BY 1, 2, 3"""

BUSIEST_STATIONS_DAILY_SQL = f"""WITH {ENTRIES_STEP},
daily AS (SELECT CAST(epoch_ms(key_timestamp) AS DATE) AS day, station_id, count(*) AS entries FROM ent GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY entries DESC, station_id) AS rank FROM daily)
SELECT day, CAST(rank AS INTEGER) AS rank, station_id, entries FROM ranked WHERE rank <= 10"""

DAILY_ENTRIES_BY_LINE_SQL = f"""WITH {ENTRIES_STEP},
lines AS (
  SELECT DISTINCT line, station_id FROM (
    SELECT station_id, 'red' AS line FROM stops WHERE red
    UNION ALL SELECT station_id, 'blue' FROM stops WHERE blue
    UNION ALL SELECT station_id, 'green' FROM stops WHERE green)
)
SELECT l.line, CAST(epoch_ms(e.key_timestamp) AS DATE) AS day, count(*) AS entries
FROM ent e JOIN lines l ON e.station_id = l.station_id
GROUP BY 1, 2"""

STATION_NAME_MISMATCH_SQL = rf"""WITH {ENTRIES_STEP},
names AS (SELECT DISTINCT station_id, station_name FROM stops WHERE station_name IS NOT NULL),
reported AS (
  SELECT station_id, station_name AS reported_name, count(*) AS n_messages FROM ent
  WHERE station_id IN (SELECT station_id FROM stops WHERE station_id IS NOT NULL)
  GROUP BY 1, 2
)
SELECT r.station_id, r.reported_name, r.n_messages,
  EXISTS (SELECT 1 FROM names n WHERE n.station_id = r.station_id
          AND lower(regexp_replace(n.station_name, '^\s+|\s+$', '', 'g'))
            = lower(regexp_replace(r.reported_name, '^\s+|\s+$', '', 'g'))) AS normalized_match
FROM reported r
WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.station_id = r.station_id AND n.station_name = r.reported_name)"""

HOUR_CURVE_FIT_SQL = f"""WITH {ENTRIES_STEP},
per_hour AS (SELECT CAST((key_timestamp // 3600000) % 24 AS INTEGER) AS hour, count(*) AS entries FROM ent GROUP BY 1),
curve_first AS (
  SELECT hour, ridership_ratio FROM (
    SELECT *, row_number() OVER (PARTITION BY hour ORDER BY file_pos) AS rn
    FROM (SELECT *, row_number() OVER () AS file_pos FROM ridership_curve)
  ) WHERE rn = 1
)
SELECT p.hour, p.entries, p.entries / (SELECT sum(entries) FROM per_hour) AS observed_ratio,
       c.ridership_ratio AS curve_ratio
FROM per_hour p LEFT JOIN curve_first c ON p.hour = c.hour"""

STATION_DAY_TYPE_RIDERSHIP_SQL = f"""WITH {ENTRIES_STEP},
typed AS (
  SELECT station_id, CAST(epoch_ms(key_timestamp) AS DATE) AS day,
    CASE dayofweek(epoch_ms(key_timestamp)) WHEN 6 THEN 'saturday' WHEN 0 THEN 'sunday' ELSE 'weekday' END AS t
  FROM ent
),
d AS (SELECT t, count(DISTINCT day) AS n_days FROM typed GROUP BY t),
seed_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY file_pos) AS rn
    FROM (SELECT *, row_number() OVER () AS file_pos FROM ridership_seed)
  ) WHERE rn = 1
),
obs AS (
  SELECT station_id,
    count(*) FILTER (WHERE t = 'weekday') / (SELECT n_days FROM d WHERE t = 'weekday') AS obs_weekday,
    count(*) FILTER (WHERE t = 'saturday') / (SELECT n_days FROM d WHERE t = 'saturday') AS obs_saturday,
    count(*) FILTER (WHERE t = 'sunday') / (SELECT n_days FROM d WHERE t = 'sunday') AS obs_sunday
  FROM typed GROUP BY station_id
)
SELECT o.station_id, o.obs_weekday, o.obs_saturday, o.obs_sunday,
  s.avg_weekday_rides AS seed_weekday, s.avg_saturday_rides AS seed_saturday,
  s.avg_sunday_holiday_rides AS seed_sunday
FROM obs o LEFT JOIN seed_first s ON o.station_id = s.station_id"""

ENTRIES_VS_ESTIMATE_SQL = f"""WITH {HOURLY_STEP}, {ESTIMATE_STEPS},
expected AS (
  SELECT station_id, date_trunc('hour', ts) AS hour,
    CASE WHEN count(entries) = count(*) THEN sum(entries) END AS expected
  FROM estimate GROUP BY 1, 2
)
SELECT coalesce(h.station_id, e.station_id) AS station_id, coalesce(h.hour, e.hour) AS hour,
  coalesce(h.entries, 0) AS actual, CAST(e.expected AS BIGINT) AS expected,
  CASE WHEN e.expected IS NOT NULL AND e.expected <> 0 THEN coalesce(h.entries, 0) / e.expected END AS ratio
FROM hourly h FULL OUTER JOIN expected e ON h.station_id = e.station_id AND h.hour = e.hour"""

ENTRIES_BY_WEATHER_SQL = f"""WITH {ENTRIES_STEP},
w AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM weather_readings
  WHERE temperature IS NOT NULL AND status IS NOT NULL
),
labeled AS (
  SELECT e.key_timestamp,
    coalesce((SELECT w.status FROM w WHERE w.key_timestamp <= e.key_timestamp
              ORDER BY w.key_timestamp DESC, w."timestamp" DESC, w."partition" DESC, w."offset" DESC LIMIT 1),
             'sunny') AS status
  FROM ent e
)
SELECT CAST(epoch_ms(key_timestamp) AS DATE) AS day, status, count(*) AS entries FROM labeled GROUP BY 1, 2"""

TURNSTILE_TOTALS_CHANGELOG_SQL = """
WITH messages AS (SELECT DISTINCT topic, "partition" AS p, "offset" AS o, "timestamp" AS t, key_timestamp AS k, station_id AS s
                  FROM turnstile_entries),
spans AS (SELECT k, s, date_trunc('minute', t) AS since,
                 date_trunc('minute', lead(t) OVER (PARTITION BY k ORDER BY t, p, o)) AS until FROM messages),
moves AS (SELECT since AS minute, s, 1 AS change FROM spans WHERE until IS NULL OR until > since
          UNION ALL SELECT until, s, -1 FROM spans WHERE until > since),
changes AS (SELECT minute, s, sum(change) AS change FROM moves GROUP BY minute, s HAVING sum(change) <> 0)
SELECT minute, s AS STATION_ID, CAST(sum(change) OVER (PARTITION BY s ORDER BY minute) AS BIGINT) AS COUNT FROM changes"""
