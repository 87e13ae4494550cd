"""Plain-SQL statements of what the train arrival jobs return (DuckDB dialect)."""

from switchyard.plans.stations.reference_sql import ROUTE_NEXT_STOP_SQL

ARRIVALS_STEP = r"""
arr AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM arrivals)"""

MOVEMENTS_STEPS = ARRIVALS_STEP + r""",
moves AS (
  SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", 0 AS phase, line,
         prev_station_id AS station_id, CASE WHEN prev_direction = 'a' THEN 'a' ELSE 'b' END AS direction,
         CAST(NULL AS VARCHAR) AS train_id, CAST(NULL AS VARCHAR) AS train_status
  FROM arr WHERE prev_station_id IS NOT NULL AND prev_direction IS NOT NULL
  UNION ALL
  SELECT topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC', 1, line, station_id,
         CASE WHEN direction = 'a' THEN 'a' ELSE 'b' END, train_id, train_status
  FROM arr
)"""

LATEST_POSITION_STEPS = ARRIVALS_STEP + r""",
latest_pos AS (
  SELECT train_id, line, station_id, CASE WHEN direction = 'a' THEN 'a' ELSE 'b' END AS direction,
         train_status, epoch_ms(key_timestamp) AS seen_at
  FROM (SELECT *, row_number() OVER (PARTITION BY train_id ORDER BY key_timestamp DESC, "timestamp" DESC,
                                     topic DESC, "partition" DESC, "offset" DESC) AS rn FROM arr)
  WHERE rn = 1
)"""

ARRIVAL_MOVEMENTS_SQL = f"WITH {MOVEMENTS_STEPS}\nSELECT * FROM moves"

PLATFORM_OCCUPANCY_SQL = f"""WITH {MOVEMENTS_STEPS},
last_move AS (
  SELECT *, row_number() OVER (PARTITION BY line, station_id, direction
    ORDER BY "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC, phase DESC) AS rn
  FROM moves
)
SELECT line, station_id, direction, train_id, train_status FROM last_move WHERE rn = 1 AND phase = 1"""

PLATFORM_HEADWAYS_SQL = f"""WITH {ARRIVALS_STEP},
g AS (
  SELECT line, station_id, CASE WHEN direction = 'a' THEN 'a' ELSE 'b' END AS dir, key_timestamp,
         "timestamp", topic, "partition", "offset"
  FROM arr
),
h AS (
  SELECT line, station_id, dir,
    (key_timestamp - lag(key_timestamp) OVER (PARTITION BY line, station_id, dir
      ORDER BY key_timestamp, "timestamp", topic, "partition", "offset")) / 1000.0 AS headway
  FROM g
)
SELECT line, station_id, dir AS direction, count(*) AS n_arrivals, avg(headway) AS avg_headway_s,
       min(headway)::DOUBLE AS min_headway_s, max(headway)::DOUBLE AS max_headway_s
FROM h GROUP BY line, station_id, dir"""

SEGMENT_TRAVEL_TIMES_SQL = f"""WITH {ARRIVALS_STEP},
p AS (
  SELECT line, prev_station_id, station_id, key_timestamp,
    lag(station_id) OVER w AS before_station, lag(key_timestamp) OVER w AS before_ts
  FROM arr WINDOW w AS (PARTITION BY train_id ORDER BY key_timestamp, "timestamp", topic, "partition", "offset")
)
SELECT line, prev_station_id AS from_station_id, station_id AS to_station_id, count(*) AS n,
       avg((key_timestamp - before_ts) / 1000.0) AS avg_s, max((key_timestamp - before_ts) / 1000.0)::DOUBLE AS max_s
FROM p WHERE prev_station_id = before_station
GROUP BY 1, 2, 3"""

TRAIN_LATEST_POSITION_SQL = f"WITH {LATEST_POSITION_STEPS}\nSELECT * FROM latest_pos"

LINE_SERVICE_SUMMARY_SQL = f"""WITH {LATEST_POSITION_STEPS}
SELECT line, count(*) AS n_trains,
  count(*) FILTER (WHERE train_status = 'in_service') AS n_in_service,
  count(*) FILTER (WHERE train_status = 'out_of_service') AS n_out_of_service,
  count(*) FILTER (WHERE train_status = 'broken_down') AS n_broken_down
FROM latest_pos GROUP BY line"""

TRAIN_RUNS_SQL = f"""WITH {ARRIVALS_STEP},
g AS (
  SELECT train_id, station_id, key_timestamp,
    CASE WHEN key_timestamp - lag(key_timestamp) OVER w > 1800000 OR lag(key_timestamp) OVER w IS NULL
         THEN 1 ELSE 0 END AS new_run,
    "timestamp", topic, "partition", "offset"
  FROM arr WINDOW w AS (PARTITION BY train_id ORDER BY key_timestamp, "timestamp", topic, "partition", "offset")
),
r AS (
  SELECT *, sum(new_run) OVER (PARTITION BY train_id ORDER BY key_timestamp, "timestamp", topic, "partition",
                               "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM g
)
SELECT train_id, epoch_ms(min(key_timestamp)) AS run_start, epoch_ms(max(key_timestamp)) AS run_end,
       count(*) AS n_arrivals, count(DISTINCT station_id) AS n_stations
FROM r GROUP BY train_id, run"""

TRAIN_STATUS_INCIDENTS_SQL = f"""WITH {ARRIVALS_STEP},
m AS (
  SELECT train_id, station_id, key_timestamp, "timestamp", topic, "partition", "offset",
    coalesce(train_status = 'broken_down', false) AS broken,
    sum(CASE WHEN coalesce(train_status = 'broken_down', false) THEN 0 ELSE 1 END) OVER (
      PARTITION BY train_id ORDER BY key_timestamp, "timestamp", topic, "partition", "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM arr
),
b AS (
  SELECT *, row_number() OVER (PARTITION BY train_id, island
                               ORDER BY key_timestamp, "timestamp", topic, "partition", "offset") AS rn
  FROM m WHERE broken
)
SELECT train_id, epoch_ms(min(key_timestamp)) AS started_at, epoch_ms(max(key_timestamp)) AS ended_at,
       max(station_id) FILTER (WHERE rn = 1) AS station_id, count(*) AS n_arrivals
FROM b GROUP BY train_id, island"""

ARRIVALS_PER_TOPIC_SQL = f"""WITH {ARRIVALS_STEP}
SELECT topic, count(*) AS n_messages, count(DISTINCT station_id) AS n_stations,
       min("timestamp") AT TIME ZONE 'UTC' AS first_ts, max("timestamp") AT TIME ZONE 'UTC' AS last_ts
FROM arr WHERE regexp_matches(topic, '^transit\\.station\\.arrivals\\..+')
GROUP BY topic"""

ARRIVALS_LANDING_SQL = f"""WITH {ARRIVALS_STEP}
SELECT topic, "partition", "offset", epoch_ms(key_timestamp) AS event_time,
       CAST(epoch_ms(key_timestamp) AS DATE) AS event_date, station_id, train_id, direction, line, train_status,
       prev_station_id, prev_direction
FROM arr"""

NEXT_TRAIN_ARRIVALS_SQL = f"""
SELECT p.train_id, p.line, p.station_id, p.seen_at, replace(p.train_status, '_', ' ') AS status,
       n.next_station_id, n.next_direction, t.avg_s AS travel_s
FROM ({TRAIN_LATEST_POSITION_SQL}) p
LEFT JOIN ({ROUTE_NEXT_STOP_SQL}) n
  ON n.line = p.line AND n.station_id = p.station_id AND n.direction = p.direction
LEFT JOIN ({SEGMENT_TRAVEL_TIMES_SQL}) t
  ON t.line = p.line AND t.from_station_id = p.station_id AND t.to_station_id = n.next_station_id"""

RIDERS_PER_ARRIVAL_SQL = f"""WITH {ARRIVALS_STEP},
entered AS (SELECT DISTINCT ON (topic, "partition", "offset") station_id, key_timestamp FROM turnstile_entries),
spans AS (
  SELECT *, lag(key_timestamp) OVER (PARTITION BY station_id ORDER BY key_timestamp, "timestamp", topic, "partition",
                                     "offset") AS before
  FROM arr
)
SELECT s.topic, s."partition", s."offset", s.station_id, s.train_id, s.line, epoch_ms(s.key_timestamp) AS arrived_at,
       count(e.station_id) AS riders
FROM spans s LEFT JOIN entered e ON e.station_id = s.station_id AND e.key_timestamp <= s.key_timestamp
  AND e.key_timestamp > coalesce(s.before, -9223372036854775807)
GROUP BY ALL"""

BREAKDOWN_IMPACT_SQL = f"""WITH {ARRIVALS_STEP},
entered AS (SELECT DISTINCT ON (topic, "partition", "offset") station_id, key_timestamp FROM turnstile_entries),
reports AS (
  SELECT *, coalesce(train_status = 'broken_down', false) AS broken,
    lag(coalesce(train_status = 'broken_down', false), 1, false) OVER (
      PARTITION BY train_id ORDER BY key_timestamp, "timestamp", topic, "partition", "offset") AS was_broken
  FROM arr
),
starts AS (SELECT * FROM reports WHERE broken AND NOT was_broken),
waits AS (
  SELECT s.topic, s."partition", s."offset", s.train_id, s.station_id, s.line, s.key_timestamp AS t0, min(n.key_timestamp) AS t1
  FROM starts s LEFT JOIN arr n ON n.station_id = s.station_id AND n.line = s.line AND n.train_status = 'in_service'
    AND n.key_timestamp > s.key_timestamp
  GROUP BY ALL
)
SELECT w.topic, w."partition", w."offset", w.train_id, w.station_id, w.line, epoch_ms(t0) AS started_at, epoch_ms(t1) AS next_train_at,
       (t1 - t0) / 1000.0 AS wait_s, count(e.station_id) AS riders
FROM waits w LEFT JOIN entered e ON e.station_id = w.station_id AND e.key_timestamp > t0 AND (t1 IS NULL OR e.key_timestamp <= t1)
GROUP BY ALL"""
