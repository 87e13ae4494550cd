"""Plain-SQL statements of what the station database jobs return (DuckDB dialect)."""

# Stop rows of the stations topic, decoded; undecodable messages left out.
DECODED_STOPS_STEPS = r"""
smsg AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM stop_messages),
stxt AS (SELECT *, try(decode(value)) AS t FROM smsg),
sobj AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM stxt
),
stop_rows AS (
  SELECT "partition", "offset", "timestamp",
    CASE WHEN json_type(j, '$.stop_id') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.stop_id' AS BIGINT) END
      AS stop_id,
    j ->> '$.station_name' AS station_name,
    CASE WHEN json_type(j, '$.station_id') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.station_id' AS BIGINT) END
      AS station_id,
    CASE WHEN json_type(j, '$.order') IN ('BIGINT', 'UBIGINT') THEN CAST(j ->> '$.order' AS INTEGER) END
      AS "order",
    CASE WHEN json_type(j, '$.red') = 'BOOLEAN' THEN CAST(j ->> '$.red' AS BOOLEAN) END AS red,
    CASE WHEN json_type(j, '$.blue') = 'BOOLEAN' THEN CAST(j ->> '$.blue' AS BOOLEAN) END AS blue,
    CASE WHEN json_type(j, '$.green') = 'BOOLEAN' THEN CAST(j ->> '$.green' AS BOOLEAN) END AS green
  FROM sobj WHERE j IS NOT NULL
),
decoded_stops AS (
  SELECT *,
    CASE WHEN coalesce(red, false) THEN 'red' WHEN coalesce(blue, false) THEN 'blue'
         WHEN coalesce(green, false) THEN 'green' ELSE '' END AS line
  FROM stop_rows WHERE stop_id IS NOT NULL AND station_id IS NOT NULL
)"""

# One row per stop row and true line flag.
LINE_ROWS_STEP = r"""
line_rows AS (
  SELECT stop_id, station_id, "order", station_name, 'red' AS line FROM stops WHERE red
  UNION ALL SELECT stop_id, station_id, "order", station_name, 'blue' FROM stops WHERE blue
  UNION ALL SELECT stop_id, station_id, "order", station_name, 'green' FROM stops WHERE green
)"""

ROUTE_STEPS = LINE_ROWS_STEP + r""",
line_best AS (
  SELECT line, station_id, "order" FROM (
    SELECT *, row_number() OVER (PARTITION BY line, station_id ORDER BY stop_id DESC, "order" ASC NULLS LAST) AS rn
    FROM line_rows) WHERE rn = 1
),
positioned AS (
  SELECT line, station_id,
    row_number() OVER (PARTITION BY line ORDER BY "order" ASC NULLS LAST, station_id ASC NULLS LAST) - 1 AS position
  FROM line_best
),
route AS (
  SELECT line, CAST(position AS INTEGER) AS position, station_id,
    lag(station_id) OVER w AS neighbor_a, lead(station_id) OVER w AS neighbor_b
  FROM positioned WINDOW w AS (PARTITION BY line ORDER BY position)
)"""

STATION_TABLE_SQL = f"""WITH {DECODED_STOPS_STEPS}
SELECT station_id, station_name, "order", line FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY stop_id DESC, "offset" DESC, "partition" DESC) AS rn
  FROM decoded_stops) WHERE rn = 1"""

STOPS_CHECKED_LOAD_SQL = """
SELECT 'duplicate_key' AS rule,
  (SELECT count(*) FROM (SELECT stop_id FROM stops GROUP BY stop_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'missing_required', count(*) FILTER (WHERE stop_id IS NULL OR direction_id IS NULL OR stop_name IS NULL
  OR station_name IS NULL OR station_descriptive_name IS NULL OR station_id IS NULL OR red IS NULL
  OR blue IS NULL OR green IS NULL) FROM stops
UNION ALL
SELECT 'too_long', count(*) FILTER (WHERE length(stop_name) > 70 OR length(station_name) > 70
  OR length(station_descriptive_name) > 200) FROM stops"""

STOPS_INCREMENTAL_POLL_SQL = """
SELECT stop_id, direction_id, stop_name, station_name, station_descriptive_name, station_id, "order",
       red, blue, green
FROM stops"""

LINE_MEMBERSHIP_SQL = f"WITH {LINE_ROWS_STEP}\nSELECT DISTINCT stop_id, station_id, line FROM line_rows"

ROUTE_NEIGHBORS_SQL = f"WITH {ROUTE_STEPS}\nSELECT * FROM route"

ROUTE_NEXT_STOP_SQL = f"""WITH {ROUTE_STEPS},
sized AS (SELECT *, max(position) OVER (PARTITION BY line) AS last_pos FROM route)
SELECT line, station_id, 'b' AS direction, neighbor_b AS next_station_id,
       CASE WHEN position + 1 < last_pos THEN 'b' ELSE 'a' END AS next_direction
FROM sized WHERE position < last_pos
UNION ALL
SELECT line, station_id, 'a', neighbor_a, CASE WHEN position - 1 >= 1 THEN 'a' ELSE 'b' END
FROM sized WHERE position >= 1"""

TRANSFER_STATIONS_SQL = """
WITH f AS (
  SELECT station_id, bool_or(coalesce(red, false)) AS r, bool_or(coalesce(blue, false)) AS b,
         bool_or(coalesce(green, false)) AS g
  FROM stops GROUP BY station_id
),
l AS (
  SELECT station_id,
    list_filter(['red', 'blue', 'green'], lambda x, i: [r, b, g][i]) AS lines
  FROM f
)
SELECT station_id, lines, CAST(len(lines) AS INTEGER) AS n_lines FROM l WHERE len(lines) >= 2"""

STATION_TOPICS_SQL = r"""
WITH named AS (SELECT DISTINCT station_id, station_name FROM stops WHERE station_name IS NOT NULL),
t AS (
  SELECT station_id, station_name,
    'transit.station.arrivals.' ||
      replace(replace(replace(replace(lower(station_name), '/', '_and_'), ' ', '_'), '-', '_'), '''', '')
      AS topic
  FROM named
)
SELECT station_id, station_name, topic,
  min(station_id) OVER (PARTITION BY topic) <> max(station_id) OVER (PARTITION BY topic) AS shared
FROM t"""

ARRIVALS_BY_STATION_TOPIC_SQL = r"""
WITH a AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", station_id FROM arrivals),
best AS (
  SELECT station_id, station_name FROM (
    SELECT station_id, station_name,
      row_number() OVER (PARTITION BY station_id ORDER BY stop_id DESC, station_name ASC NULLS LAST) AS rn
    FROM stops) WHERE rn = 1
),
routes AS (
  SELECT station_id, 'transit.station.arrivals.' ||
      replace(replace(replace(replace(lower(station_name), '/', '_and_'), ' ', '_'), '-', '_'), '''', '')
      AS routed_topic
  FROM best
)
SELECT a.topic, a."partition", a."offset", a.station_id, r.routed_topic,
       coalesce(r.routed_topic = a.topic, false) AS matches
FROM a LEFT JOIN routes r ON a.station_id = r.station_id"""

UNKNOWN_STATION_EVENTS_SQL = """
WITH a AS (SELECT DISTINCT ON (topic, "partition", "offset") station_id FROM arrivals),
t AS (SELECT DISTINCT ON (topic, "partition", "offset") station_id FROM turnstile_entries)
SELECT 'arrivals' AS source, station_id, count(*) AS n_messages FROM a
WHERE station_id NOT IN (SELECT station_id FROM stops WHERE station_id IS NOT NULL) GROUP BY station_id
UNION ALL
SELECT 'turnstile_entries', station_id, count(*) FROM t
WHERE station_id NOT IN (SELECT station_id FROM stops WHERE station_id IS NOT NULL) GROUP BY station_id"""

# The table after every batch, worked out anew from all messages up to then.
STATION_CHANGES_STEPS = DECODED_STOPS_STEPS + r""",
batches AS (SELECT DISTINCT "offset" // 500 AS batch FROM decoded_stops),
station_states AS (
  SELECT b.batch, s.station_id, {'station_name': s.station_name, 'order': s."order", 'line': s.line} AS value
  FROM batches b JOIN decoded_stops s ON s."offset" // 500 <= b.batch
  QUALIFY row_number() OVER (PARTITION BY b.batch, s.station_id
                             ORDER BY s.stop_id DESC, s."offset" DESC, s."partition" DESC) = 1
),
station_changes AS (
  SELECT batch, station_id, value FROM station_states
  WINDOW w AS (PARTITION BY station_id ORDER BY batch)
  QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w
)"""

STATION_CHANGELOG_SQL = f"WITH {STATION_CHANGES_STEPS}\nSELECT batch, station_id, value FROM station_changes"

COMPACTED_STATION_CHANGELOG_SQL = f"""WITH {STATION_CHANGES_STEPS}
SELECT station_id, batch, value FROM station_changes
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY batch DESC) = 1"""
