"""Station database jobs: the station table, route order, topics and data checks.

The network tables grow with the number of stations, not with traffic, so
route windows partitioned by line stay small. Jobs over event topics first
aggregate per station and only then meet the station list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.functions.text import name_slug
from switchyard.functions.transit import LINES, flag
from switchyard.operators.decode import decode_stop_messages
from switchyard.operators.messages import distinct_messages, latest_by_key
from switchyard.sources.tables import ARRIVALS, STOP_MESSAGES, STOPS, TURNSTILE_ENTRIES, read_messages, read_table

ARRIVALS_TOPIC_PREFIX = "transit.station.arrivals."

STOP_COLUMNS = ["stop_id", "direction_id", "stop_name", "station_name", "station_descriptive_name",
                "station_id", "order", "red", "blue", "green"]
# Messages that one poll of the station database sends at most.
POLL_MESSAGES = 500
# Declared station table: required fields and maximum text lengths.
REQUIRED_STOP_FIELDS = ["stop_id", "direction_id", "stop_name", "station_name", "station_descriptive_name",
                        "station_id", "red", "blue", "green"]
MAX_LENGTHS = {"stop_name": 70, "station_name": 70, "station_descriptive_name": 200}


def stops(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, STOPS)


# ---------------------------------------------------------------- station table

def decoded_stops_of(stop_messages: DataFrame) -> DataFrame:
    """Decoded stop rows of the stations topic, undecodable messages skipped."""
    return decode_stop_messages(stop_messages).where(F.col("decoded")).drop("decoded")


def station_table_of(stop_messages: DataFrame) -> DataFrame:
    """Upsert table keyed by station_id: the stop with the greatest stop_id wins."""
    return station_table_from(decoded_stops_of(stop_messages))


def station_table_from(decoded: DataFrame) -> DataFrame:
    return latest_by_key(decoded, ["station_id"], ["stop_id", "offset", "partition"],
                         ["station_name", "order", "line"])


def station_table_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per station with its name, order and line color."""
    return station_table_from(decoded_stops(spark, base_dir, ["stop_id", "station_id", "station_name", "order",
                                                               "line"]))


def decoded_stops(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """Decoded stop messages, once per message id, undecodable ones skipped."""
    decoded = distinct_messages(decode_stop_messages(read_table(spark, base_dir, STOP_MESSAGES)),
                                [*columns, "decoded"])
    return decoded.where(F.col("decoded")).drop("decoded")


def station_table_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every change of the station table, by batches of ``POLL_MESSAGES`` offsets.

    A station's row after a batch comes from the greatest stop_id up to then; it is a
    change when it differs from the row after the batch before. Messages are
    reduced to one row per station and batch before the window over a
    station's batches, which therefore stays small.
    """
    decoded = decoded_stops(spark, base_dir, ["stop_id", "station_id", "station_name", "order", "line"])
    value = F.struct("station_name", "order", "line")
    latest = decoded.groupBy("station_id", F.floor(F.col("offset") / F.lit(POLL_MESSAGES)).alias("batch")).agg(
        F.max(F.struct("stop_id", "offset", "partition", value.alias("value"))).alias("best"))
    batches = Window.partitionBy("station_id").orderBy("batch")
    table = latest.select("station_id", "batch", F.max("best").over(batches)["value"].alias("value"))
    with_before = table.withColumn("before", F.lag("value").over(batches))
    return with_before.where(F.col("before").isNull() | ~F.col("value").eqNullSafe(F.col("before"))).select(
        "batch", "station_id", "value")


def station_changelog_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The station changelog reduced to each station's last change; it replays to the same table."""
    return latest_by_key(station_table_changelog(spark, base_dir), ["station_id"], ["batch"], ["batch", "value"])


# ---------------------------------------------------------------- checked load

def stop_rule_violations(rows: DataFrame) -> DataFrame:
    """Counts of broken rules of the declared station table, one row per rule."""
    missing = F.lit(False)
    for c in REQUIRED_STOP_FIELDS:
        missing = missing | F.col(c).isNull()
    too_long = F.lit(False)
    for c, n in MAX_LENGTHS.items():
        too_long = too_long | F.coalesce(F.char_length(c) > n, F.lit(False))
    row_rules = rows.agg(
        F.count_if(missing).alias("missing_required"),
        F.count_if(too_long).alias("too_long"),
    ).select(F.expr("stack(2, 'missing_required', missing_required, 'too_long', too_long) AS (rule, violations)"))
    duplicates = (rows.groupBy("stop_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                  .agg(F.count(F.lit(1)).alias("violations"))
                  .select(F.lit("duplicate_key").alias("rule"), "violations"))
    return duplicates.unionByName(row_rules)


def stops_checked_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule violations of the stop rows against the declared station table."""
    return stop_rule_violations(stops(spark, base_dir))


def stops_incremental_poll(spark: SparkSession, base_dir: str, after: int | None = None) -> DataFrame:
    """Stop rows above the last delivered ``stop_id`` (all rows before the first poll)."""
    rows = stops(spark, base_dir).select(*STOP_COLUMNS)
    return rows if after is None else rows.where(F.col("stop_id") > F.lit(after))


# ---------------------------------------------------------------- lines and routes

def line_pairs_of(stop_rows: DataFrame) -> DataFrame:
    """One row per stop row and true line flag: ``stop_id, station_id, line`` and the row."""
    return (stop_rows
            .withColumn("line", F.explode(F.array_compact(F.array(
                *[F.when(flag(name), F.lit(name)) for name in LINES]))))
            )


def line_membership_of(stop_rows: DataFrame) -> DataFrame:
    return line_pairs_of(stop_rows).select("stop_id", "station_id", "line").distinct()


def line_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the red, blue and green lines each stop serves."""
    return line_membership_of(stops(spark, base_dir))


def line_stations_of(stop_rows: DataFrame) -> DataFrame:
    """Distinct ``(line, station_id)`` with the order of the pair's greatest stop_id.

    When several rows share that stop_id, the smallest non-null order wins.
    """
    pairs = line_pairs_of(stop_rows)
    return latest_by_key(
        pairs, ["line", "station_id"],
        ["stop_id", F.when(F.col("order").isNull(), 0).otherwise(1), -F.col("order")],
        ["order"])


def route_neighbors_of(stop_rows: DataFrame) -> DataFrame:
    """Each line's stations in order, linked to the previous (a) and next (b) station."""
    stations = line_stations_of(stop_rows)
    along = Window.partitionBy("line").orderBy(F.col("order").asc_nulls_last(), F.col("station_id").asc_nulls_last())
    return stations.select(
        "line",
        (F.row_number().over(along) - 1).cast("int").alias("position"),
        "station_id",
        F.lag("station_id").over(along).alias("neighbor_a"),
        F.lead("station_id").over(along).alias("neighbor_b"),
    )


def route_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered route of every line with both neighbors of each station."""
    return route_neighbors_of(stops(spark, base_dir))


def route_next_stop_of(route: DataFrame) -> DataFrame:
    """Platform-to-platform moves; direction flips at each terminus.

    With positions 0..N a train runs (0,b) ... (N-1,b), (N,a) ... (1,a) and
    back to (0,b), so each line has 2N moves.
    """
    last = F.max("position").over(Window.partitionBy("line"))
    with_last = route.withColumn("_last", last)
    forward = with_last.where(F.col("position") < F.col("_last")).select(
        "line", "station_id", F.lit("b").alias("direction"),
        F.col("neighbor_b").alias("next_station_id"),
        F.when(F.col("position") + 1 < F.col("_last"), "b").otherwise("a").alias("next_direction"))
    backward = with_last.where(F.col("position") >= 1).select(
        "line", "station_id", F.lit("a").alias("direction"),
        F.col("neighbor_a").alias("next_station_id"),
        F.when(F.col("position") - 1 >= 1, "a").otherwise("b").alias("next_direction"))
    return forward.unionByName(backward)


def route_next_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train moves along each line, flipping direction at both ends."""
    return route_next_stop_of(route_neighbors(spark, base_dir))


def transfer_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations served by two or more of the red, blue and green lines."""
    per_station = stops(spark, base_dir).groupBy("station_id").agg(
        *[F.max(flag(name)).alias(name) for name in LINES])
    lines = F.array_compact(F.array(*[F.when(F.col(name), F.lit(name)) for name in LINES]))
    return (per_station.select("station_id", lines.alias("lines"))
            .withColumn("n_lines", F.size("lines").cast("int"))
            .where(F.col("n_lines") >= 2))


# ---------------------------------------------------------------- topics

def station_topics_of(stop_rows: DataFrame) -> DataFrame:
    named = stop_rows.where(F.col("station_name").isNotNull()).select("station_id", "station_name").distinct()
    with_topic = named.withColumn("topic", F.concat(F.lit(ARRIVALS_TOPIC_PREFIX), name_slug(F.col("station_name"))))
    same_topic = Window.partitionBy("topic")
    shared = F.min("station_id").over(same_topic) != F.max("station_id").over(same_topic)
    return with_topic.withColumn("shared", shared)


def station_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrivals topic of each station name, flagging topics several stations share."""
    return station_topics_of(stops(spark, base_dir))


def routed_topics_of(stop_rows: DataFrame) -> DataFrame:
    """``station_id, routed_topic`` from the name of the station's greatest stop_id."""
    # Greatest stop_id first; among rows sharing it, the smallest non-null name.
    rank = F.struct(-F.col("stop_id"), F.col("station_name").isNull(), F.col("station_name"))
    best = stop_rows.groupBy("station_id").agg(F.min_by("station_name", rank).alias("station_name"))
    return best.select("station_id", F.concat(F.lit(ARRIVALS_TOPIC_PREFIX),
                                              name_slug(F.col("station_name"))).alias("routed_topic"))


def arrivals_by_station_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each arrival with the topic its station routes to, and whether it came from there."""
    arrivals = read_messages(spark, base_dir, ARRIVALS, ["station_id"])
    routes = routed_topics_of(stops(spark, base_dir))
    joined = arrivals.join(routes, "station_id", "left")
    return joined.select("topic", "partition", "offset", "station_id", "routed_topic",
                         F.coalesce(F.col("routed_topic") == F.col("topic"), F.lit(False)).alias("matches"))


def unknown_station_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival and turnstile messages per station id that the station list lacks."""
    known = stops(spark, base_dir).select("station_id").distinct()
    parts = []
    for source in (ARRIVALS, TURNSTILE_ENTRIES):
        counts = (read_messages(spark, base_dir, source, ["station_id"])
                  .groupBy("station_id").agg(F.count(F.lit(1)).alias("n_messages")))
        parts.append(counts.join(known, "station_id", "left_anti")
                     .select(F.lit(source).alias("source"), "station_id", "n_messages"))
    return parts[0].unionByName(parts[1])
