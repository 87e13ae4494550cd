"""Plain-SQL statements of the network graph jobs (DuckDB dialect), by breadth-first search."""

from switchyard.plans.stations.reference_sql import ROUTE_STEPS

EDGES_STEP = ROUTE_STEPS + r""",
edges AS (
  SELECT station_id AS x, neighbor_b AS y FROM route WHERE station_id IS NOT NULL AND neighbor_b IS NOT NULL
  UNION SELECT neighbor_b, station_id FROM route WHERE station_id IS NOT NULL AND neighbor_b IS NOT NULL
),
nodes AS (SELECT DISTINCT station_id AS n FROM route WHERE station_id IS NOT NULL)"""

STATION_HOP_DISTANCE_SQL = f"""WITH RECURSIVE {EDGES_STEP},
bfs(src, dst, hops) USING KEY (src, dst) AS (
  SELECT n, n, 0 FROM nodes
  UNION
  SELECT b.src, e.y, b.hops + 1 FROM bfs b JOIN edges e ON b.dst = e.x
  WHERE NOT EXISTS (SELECT 1 FROM recurring.bfs r WHERE r.src = b.src AND r.dst = e.y)
)
SELECT src AS from_station_id, dst AS to_station_id, CAST(min(hops) AS INTEGER) AS hops
FROM bfs WHERE src <> dst GROUP BY 1, 2"""

NETWORK_COMPONENTS_SQL = f"""WITH RECURSIVE {EDGES_STEP},
reach(n, r) AS (
  SELECT n, n FROM nodes
  UNION
  SELECT reach.n, e.y FROM reach JOIN edges e ON reach.r = e.x
),
comp AS (SELECT n AS station_id, min(r) AS component_id FROM reach GROUP BY n)
SELECT station_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp"""

STATION_REACH_HOURLY_SQL = """WITH RECURSIVE
arr AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM arrivals),
paired AS (
  SELECT prev_station_id, station_id, key_timestamp, lag(station_id) OVER trip AS before_id, lag(key_timestamp) OVER trip AS before_at
  FROM arr WINDOW trip AS (PARTITION BY train_id ORDER BY key_timestamp, "timestamp", topic, "partition", "offset")
),
rides AS (
  SELECT before_id AS a, station_id AS b, before_at AS departure, key_timestamp AS arrival FROM paired
  WHERE prev_station_id = before_id AND before_id IN (SELECT station_id FROM stops) AND station_id IN (SELECT station_id FROM stops)
),
reach AS (
  SELECT DISTINCT h AS hour, a AS origin, a AS station, h AS t
  FROM (SELECT a, unnest([departure // 3600000 * 3600000, (departure - 1) // 3600000 * 3600000]) AS h FROM rides)
  UNION
  SELECT hour, origin, b, arrival FROM reach JOIN rides ON a = station AND departure >= t AND arrival <= hour + 3600000
)
SELECT origin AS station_id, epoch_ms(hour) AS hour, count(DISTINCT station) AS n_reachable
FROM reach WHERE station <> origin GROUP BY origin, hour"""
