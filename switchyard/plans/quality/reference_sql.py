"""Plain-SQL statements of what the data-quality jobs return (DuckDB dialect)."""

EVENT_CONTRACT_VIOLATIONS_SQL = """
WITH a AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM arrivals),
t AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM turnstile_entries),
w AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM weather_readings),
v AS (
  SELECT topic, "partition", "offset", list_filter([
    CASE WHEN key_timestamp IS NULL THEN 'key_timestamp' END, CASE WHEN station_id IS NULL THEN 'station_id' END,
    CASE WHEN train_id IS NULL THEN 'train_id' END, CASE WHEN direction IS NULL THEN 'direction' END,
    CASE WHEN line IS NULL THEN 'line' END, CASE WHEN train_status IS NULL THEN 'train_status' END],
    lambda x: x IS NOT NULL) AS violations FROM a
  UNION ALL
  SELECT topic, "partition", "offset", list_filter([
    CASE WHEN key_timestamp IS NULL THEN 'key_timestamp' END, CASE WHEN station_id IS NULL THEN 'station_id' END,
    CASE WHEN station_name IS NULL THEN 'station_name' END], lambda x: x IS NOT NULL) FROM t
  UNION ALL
  SELECT topic, "partition", "offset", list_filter([
    CASE WHEN key_timestamp IS NULL THEN 'key_timestamp' END, CASE WHEN temperature IS NULL THEN 'temperature' END,
    CASE WHEN status IS NULL THEN 'status' END], lambda x: x IS NOT NULL) FROM w
)
SELECT * FROM v WHERE len(violations) > 0"""


def _duplicates(table: str, content: str) -> str:
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS n_rows,
  count(*) AS n_messages, (SELECT count(*) FROM {table}) - count(*) AS n_copies,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT topic, "partition", {content}
                                   FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM {table}))) AS n_resent
FROM (SELECT DISTINCT topic, "partition", "offset" FROM {table})"""


DUPLICATE_MESSAGE_REPORT_SQL = "\nUNION ALL\n".join([
    _duplicates("stop_messages", "key, value"),
    _duplicates("arrivals", "key_timestamp, station_id, train_id, direction, line, train_status, prev_station_id, "
                            "prev_direction"),
    _duplicates("turnstile_entries", "key_timestamp, station_id, station_name, line"),
    _duplicates("weather_readings", "key_timestamp, temperature, status"),
    _duplicates("redis_changes", "key, value"),
    _duplicates("risk_events", "key, value"),
])


def _late(table: str) -> str:
    return f"""
SELECT topic, "partition", count(*) AS n_messages, count(*) FILTER (WHERE shortfall > 600000) AS n_late,
       max(shortfall) AS max_lateness_ms
FROM (
  SELECT topic, "partition",
    CAST(greatest(coalesce(max(key_timestamp) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - key_timestamp, 0), 0) AS BIGINT) AS shortfall
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM {table})
) GROUP BY topic, "partition\""""


LATE_MESSAGE_REPORT_SQL = "\nUNION ALL\n".join(_late(t) for t in ("arrivals", "turnstile_entries", "weather_readings"))
