"""The live transit status board.

One row per line and station with both platforms, the station's entry total
and the current weather. Each input is reduced to a small keyed table first
(station rows, platform occupancy, station totals, one weather row) and the
board is their left joins, so the board's cost grows with the network, not
with traffic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.functions.text import title_words
from switchyard.functions.transit import DEFAULT_STATUS, DEFAULT_TEMPERATURE, EMPTY_PLATFORM, LINES, color_code
from switchyard.operators.materialize import settle
from switchyard.operators.messages import LOG_ORDER, latest_by_key
from switchyard.plans.entries.queries import station_totals_of
from switchyard.plans.stations.queries import decoded_stops, decoded_stops_of
from switchyard.plans.trains.queries import MOVEMENT_INPUT, movements_of, occupancy_of
from switchyard.plans.weather.queries import current_weather_of, valid_readings
from switchyard.sources.tables import ARRIVALS, TURNSTILE_ENTRIES, read_messages

BOARD_COLUMNS = ["line", "color_code", "order", "station_id", "station_name", "train_a", "train_b", "entries",
                 "temperature", "weather"]


def board_stations_of(stop_messages: DataFrame) -> DataFrame:
    """``(line, station_id)`` rows from every decoded stop, keyed before the station dedup.

    Keying by line as well keeps a transfer station on each of its lines.
    """
    return board_stations_from(decoded_stops_of(stop_messages))


def board_stations_from(decoded: DataFrame) -> DataFrame:
    decoded = decoded.where(F.col("line").isin(*LINES))
    return latest_by_key(decoded, ["line", "station_id"], ["stop_id", "offset", "partition"],
                         ["station_name", "order"])


def board_of(stations: DataFrame, occupancy: DataFrame, totals: DataFrame, weather: DataFrame) -> DataFrame:
    """Assemble the board from its four keyed inputs."""
    platforms = occupancy.groupBy("line", "station_id").agg(
        F.max(F.when(F.col("direction") == "a", F.col("train_id"))).alias("train_a"),
        F.max(F.when(F.col("direction") == "b", F.col("train_id"))).alias("train_b"),
        F.max(F.when(F.col("direction") == "a", F.lit(True))).alias("_has_a"),
        F.max(F.when(F.col("direction") == "b", F.lit(True))).alias("_has_b"))
    counts = totals.select(F.col("STATION_ID").alias("station_id"), F.col("COUNT").alias("entries"))
    # The weather is a single row: read it as a scalar instead of joining.
    now = weather.select(F.struct("temperature", "status").alias("w")).scalar()
    # Attached once as a column, so the single-row subquery runs once.
    board = (stations.join(platforms, ["line", "station_id"], "left").join(counts, "station_id", "left")
             .withColumn("_now", now))
    return board.select(
        "line", color_code(F.col("line")).alias("color_code"), "order", "station_id", "station_name",
        F.when(F.col("_has_a"), F.col("train_a")).otherwise(F.lit(EMPTY_PLATFORM)).alias("train_a"),
        F.when(F.col("_has_b"), F.col("train_b")).otherwise(F.lit(EMPTY_PLATFORM)).alias("train_b"),
        F.coalesce(F.col("entries"), F.lit(0)).alias("entries"),
        F.col("_now.temperature").cast("int").alias("temperature"),
        title_words(F.col("_now.status")).alias("weather"),
    )


def status_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live board: trains at both platforms, entry totals and weather, by line and order."""
    stations = board_stations_from(decoded_stops(spark, base_dir, ["stop_id", "station_id", "station_name",
                                                                    "order", "line"]))
    occupancy = occupancy_of(movements_of(read_messages(spark, base_dir, ARRIVALS, MOVEMENT_INPUT)))
    totals = station_totals_of(read_messages(spark, base_dir, TURNSTILE_ENTRIES, ["station_id"]))
    readings = valid_readings(spark, base_dir)
    board = board_of(stations, occupancy, totals, current_weather_of(readings))
    return board.orderBy("line", "order", "station_id")


def next_refresh(timestamp: Column) -> Column:
    """The first full UTC hour after ``timestamp``, when the board first shows what arrived then."""
    return F.timestamp_seconds((F.floor(F.unix_micros(timestamp) / 3_600_000_000) + 1) * 3600)


def board_updates_of(stops: DataFrame, moves: DataFrame, entry_rows: DataFrame, readings: DataFrame) -> DataFrame:
    """The board rows that change at each hourly refresh.

    Each input is first reduced to what its last refresh hour holds, so
    traffic is aggregated before it moves. Every station then runs through the
    hours in order, which takes one short sequence for each line and station.
    """
    inputs = [rows.withColumn("refreshed_at", next_refresh(F.col("timestamp"))) for rows in (stops, moves, entry_rows, readings)]
    stops, moves, entry_rows, readings = inputs
    stations = stops.where(F.col("line").isin(*LINES)).groupBy("line", "station_id", "refreshed_at").agg(
        F.max(F.struct("stop_id", "offset", "partition", "station_name", "order")).alias("stop"))
    moves = moves.where(F.col("line").isin(*LINES) & F.col("direction").isin("a", "b"))
    last_move = latest_by_key(moves, ["line", "station_id", "direction", "refreshed_at"],
                              ["timestamp", "topic", "partition", "offset", "phase"], ["phase", "train_id"])
    shown = F.when(F.col("phase") == 1, F.col("train_id")).otherwise(F.lit(EMPTY_PLATFORM))
    platforms = last_move.groupBy("line", "station_id", "refreshed_at").agg(*[
        F.max(F.when(F.col("direction") == side, F.struct(shown.alias("train")))).alias(f"side_{side}") for side in "ab"])
    counts = entry_rows.groupBy("station_id", "refreshed_at").agg(F.count(F.lit(1)).alias("entered"))
    weather = readings.groupBy("refreshed_at").agg(
        F.max_by(F.struct("temperature", "status"), F.struct(*LOG_ORDER)).alias("reading"))
    settled = [settle(rows, F.min("refreshed_at"), F.max("refreshed_at")) for rows in (stations, platforms, counts, weather)]
    (stations, _), (platforms, _), (counts, _), (weather, _) = settled
    hours = [hour for _, bounds in settled for hour in bounds if hour is not None]
    if not hours:
        hours = [dt.datetime(1970, 1, 1)]
    every_hour = F.explode(F.sequence(F.lit(min(hours)), F.lit(max(hours)), F.expr("interval 1 hour")))
    grid = stations.select("line", "station_id").distinct().withColumn("refreshed_at", every_hour)
    same_station = grid["station_id"].eqNullSafe(counts["station_id"]) & (grid["refreshed_at"] == counts["refreshed_at"])
    keys = ["line", "station_id", "refreshed_at"]

    def same_row(rows: DataFrame) -> Column:
        return (grid["line"] == rows["line"]) & grid["station_id"].eqNullSafe(rows["station_id"]) & (grid["refreshed_at"] == rows["refreshed_at"])

    joined = (grid.join(stations, same_row(stations), "left").join(platforms, same_row(platforms), "left")
              .join(counts, same_station, "left").join(weather, grid["refreshed_at"] == weather["refreshed_at"], "left")
              .select(*[grid[c] for c in keys], "stop", "side_a", "side_b", "entered", "reading"))
    in_order = Window.partitionBy("line", "station_id").orderBy("refreshed_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    state = joined.select(*keys, F.max("stop").over(so_far).alias("stop"), F.sum("entered").over(so_far).alias("entered"), *[
        F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("side_a", "side_b", "reading")]).where("stop is not null")
    board = state.select(
        "refreshed_at", "line", color_code(F.col("line")).alias("color_code"), "stop.order", "station_id", "stop.station_name",
        *[F.when(F.col(f"side_{side}").isNull(), EMPTY_PLATFORM).otherwise(F.col(f"side_{side}.train")).alias(f"train_{side}") for side in "ab"],
        F.coalesce("entered", F.lit(0)).alias("entries"),
        F.coalesce("reading.temperature", F.lit(DEFAULT_TEMPERATURE)).cast("int").alias("temperature"),
        title_words(F.coalesce("reading.status", F.lit(DEFAULT_STATUS))).alias("weather"))
    row = F.struct(*BOARD_COLUMNS)
    return board.withColumn("before", F.lag(row).over(in_order)).where(~F.col("before").eqNullSafe(row)).drop("before")


def status_board_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """What displays have to change at each hourly refresh of the board."""
    return board_updates_of(
        decoded_stops(spark, base_dir, ["timestamp", "stop_id", "station_id", "station_name", "order", "line"]),
        movements_of(read_messages(spark, base_dir, ARRIVALS, MOVEMENT_INPUT)),
        read_messages(spark, base_dir, TURNSTILE_ENTRIES, ["timestamp", "station_id"]), valid_readings(spark, base_dir))


STATIONS_TOPIC = "transit.db.stations"
ARRIVALS_PREFIX = "transit.station.arrivals."
TOTALS_TOPIC = "transit.turnstile.summary"


def route_messages(records: DataFrame, stations_topic: str = STATIONS_TOPIC,
                   arrivals_prefix: str = ARRIVALS_PREFIX, totals_topic: str = TOTALS_TOPIC) -> DataFrame:
    """Tag each board input message as ``station``, ``arrival`` or ``count`` by its topic.

    Messages of other topics are dropped, and so are station and arrival rows
    that are not on the red, blue or green line; counts carry no line and
    apply to all three.
    """
    topic = F.col("topic")
    kind = (F.when(topic == stations_topic, "station")
            .when(topic.startswith(arrivals_prefix), "arrival")
            .when(topic == totals_topic, "count"))
    tagged = records.withColumn("kind", kind).where(F.col("kind").isNotNull())
    on_board = (F.col("kind") == "count") | F.col("line").isin(*LINES)
    return tagged.where(on_board)
