"""Structured Streaming jobs built from the same operators as the batch jobs.

Every ``start_*`` function takes streaming DataFrames of topic envelopes (from
``sources.topics``), a checkpoint folder under the shared checkpoint root,
and an optional trigger such as ``{"availableNow": True}``. It returns the
running ``StreamingQuery``; a restart with the same checkpoint resumes from
the saved offsets and state, so no message is lost or counted twice.

Stateful steps that Spark cannot chain in one query (an aggregate of a join,
several upsert tables feeding the board) are split in two: the first query
stores its output, the second reads what was stored.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from switchyard.functions.time import millis_to_timestamp
from switchyard.operators.decode import customer_rows, decode_risk_events, decode_stop_messages
from switchyard.operators.messages import LOG_ORDER, MESSAGE_ID, distinct_messages, latest_by_key
from switchyard.operators.seen import first_sightings, first_sightings_to_total
from switchyard.plans.board.queries import BOARD_COLUMNS, board_of, board_stations_from
from switchyard.plans.entries.queries import station_totals_of, window_counts_of
from switchyard.plans.risk.queries import (
    customer_birth_years_of,
    latest_profiles_from,
    profile_history_from,
    risk_scores_of,
    running_stats_of,
)
from switchyard.plans.trains.queries import MOVEMENT_INPUT, landing_rows_of, movements_of
from switchyard.plans.weather.queries import current_weather_of
from switchyard.sinks.tables import (
    BATCH_COLUMN,
    RUN_COLUMN,
    batch_folder,
    changelog_writer,
    has_rows,
    is_committed,
    latest_committed,
    merge_batches,
    replay_changelog,
    run_only,
)
from switchyard.sinks.topics import TopicSink, as_messages, publish_batch, publish_stream, with_origin

RAW = ["timestamp", "key", "value"]
# State partitions that one customer's scores spread over. A checkpoint is tied to it.
SCORE_PARTS = 16
# The one writer of a stored board.
BOARD_RUN = "000000-board"
ENRICHED_SCHEMA = "customer string, score float, email string, birthYear string"


def _start(writer, checkpoint: str, trigger: dict | None, name: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_changelog(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                    mode: str = "update", name: str | None = None, keys: Sequence[str] | None = None) -> StreamingQuery:
    """Keep a streaming aggregate as a changelog table under ``path``; with its ``keys``, older batches are merged."""
    return _start(df.writeStream.outputMode(mode).foreachBatch(changelog_writer(path, keys)), checkpoint, trigger, name)


def start_console(df: DataFrame, checkpoint: str, trigger: dict | None = None, rows: int = 20,
                  name: str | None = None) -> StreamingQuery:
    """Show every micro-batch on the console, at most ``rows`` rows each."""
    writer = df.writeStream.outputMode("append").format("console").option("numRows", rows).option("truncate", False)
    return _start(writer, checkpoint, trigger, name)


# ---------------------------------------------------------------- balance risk

def customer_birth_years_stream(changes: DataFrame) -> DataFrame:
    return customer_birth_years_of(distinct_messages(changes, RAW))


def risk_scores_stream(risk: DataFrame) -> DataFrame:
    return risk_scores_of(distinct_messages(risk, RAW))


def start_customer_birth_years_console(changes: DataFrame, checkpoint: str,
                                       trigger: dict | None = None) -> StreamingQuery:
    """Decoded customers of the change feed, shown per micro-batch."""
    return start_console(customer_birth_years_stream(changes), checkpoint, trigger, name="customer_birth_years")


def start_risk_scores_console(risk: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decoded risk scores, shown per micro-batch."""
    return start_console(risk_scores_stream(risk), checkpoint, trigger, name="risk_scores")


def start_risk_enrichment(changes: DataFrame, risk: DataFrame, sink: TopicSink, topic: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Flagship stream: join scores to profiles on email and publish JSON keyed by customer.

    A stream-stream inner join without time bounds, so either side may come
    first and every matching pair is published once. Streams get no adaptive
    split of uneven keys, so each customer's scores are dealt out over
    ``SCORE_PARTS`` parts, and each profile is kept in all of them. Copies of a
    message are dropped by the offsets seen, so only decoded rows stay in state.
    """
    risk, changes = (first_sightings(messages.select(*MESSAGE_ID, *RAW)) for messages in (risk, changes))
    scores = decode_risk_events(risk).select(
        "customer", "score", F.pmod(F.xxhash64("partition", "offset"), F.lit(SCORE_PARTS)).alias("part"))
    profiles = customer_birth_years_of(changes).withColumn(
        "in_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SCORE_PARTS - 1).cast("long"))))
    joined = scores.join(profiles, (scores["customer"] == profiles["email"]) & (scores["part"] == profiles["in_part"]))
    messages = as_messages(joined, "customer", "customer", "score", "email", "birthYear")
    return publish_stream(messages, sink, topic, checkpoint, trigger, "risk_enrichment")


def enriched_from_published(published: DataFrame) -> DataFrame:
    """Rows of the enriched topic, read back from its JSON values."""
    parsed = published.select(F.from_json(F.col("value").cast("string"), ENRICHED_SCHEMA).alias("r"))
    return parsed.select("r.*")


def start_risk_by_birth_year(published: DataFrame, path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Second stage over the stored enriched stream: the birth-year summary as a changelog."""
    rows = enriched_from_published(published)
    summary = rows.groupBy("birthYear").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("score").cast("double")).alias("avg_score"),
        F.min("score").alias("min_score"), F.max("score").alias("max_score"))
    return start_changelog(summary, path, checkpoint, trigger, name="risk_by_birth_year", keys=["birthYear"])


def start_latest_profiles(changes: DataFrame, path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Upsert table of the current profile per email, as a changelog."""
    rows = customer_rows(distinct_messages(changes, RAW))
    return start_changelog(latest_profiles_from(rows), path, checkpoint, trigger, name="latest_profiles", keys=["email"])


def start_risk_running_stats(risk: DataFrame, path: str, checkpoint: str, sink: TopicSink | None = None,
                             topic: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Per-customer running score statistics; each batch's changed totals are stored
    and, with a sink, published as JSON keyed by customer."""
    stats = running_stats_of(distinct_messages(risk, RAW))
    store = changelog_writer(path, ["customer"])

    def write(batch: DataFrame, batch_id: int) -> None:
        store(batch, batch_id)
        if sink is not None:
            publish_batch_once(batch.sparkSession, as_messages(batch, "customer", *batch.columns), sink, topic,
                               batch_id)
    return _start(stats.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger,
                  "risk_running_stats")


def start_profile_history(changes: DataFrame, landed: str, history: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep a type-2 history of profile changes.

    Customer rows are landed first; then the history of the emails the batch
    touched is rebuilt from their landed rows, so a late message lands in the
    right place. Only those emails are written; ``latest_history`` reads each
    email's rows from the latest batch that has any.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = customer_rows(batch.select("topic", "partition", "offset", *RAW).dropDuplicates(
            ["topic", "partition", "offset"]))
        rows_folder = batch_folder(spark, landed, batch_id)
        if not is_committed(spark, rows_folder):
            rows.write.mode("append").parquet(rows_folder)
        target = batch_folder(spark, history, batch_id)
        if is_committed(spark, target):
            return
        touched = spark.read.parquet(rows_folder).select("email").distinct()
        all_rows = spark.read.parquet(landed).drop(RUN_COLUMN, BATCH_COLUMN).dropDuplicates(["topic", "partition", "offset"])
        profile_history_from(all_rows.join(touched, "email", "left_semi")).write.mode("append").parquet(target)
    return _start(changes.writeStream.foreachBatch(merge), checkpoint, trigger, "profile_history")


def latest_history(spark: SparkSession, history: str) -> DataFrame:
    """The history as it stands: every email's rows from the latest batch that touched it."""
    log = spark.read.parquet(history).withColumn("written", F.struct(RUN_COLUMN, BATCH_COLUMN)).drop(
        RUN_COLUMN, BATCH_COLUMN)
    latest = log.groupBy("email").agg(F.max("written").alias("written"))
    return log.join(latest, ["email", "written"]).drop("written").distinct()  # a retried write may repeat rows


def publish_batch_once(spark: SparkSession, messages: DataFrame, sink: TopicSink, topic: str,
                       batch_id: int) -> None:
    """Publish one micro-batch's messages; with files, a committed batch is not written again.

    A broker may get a batch twice. Its headers let ``sinks.topics.read_once`` drop the repeats.
    """
    messages = with_origin(messages, spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id)
    if sink.kind == "files":
        folder = batch_folder(spark, os.path.join(sink.location, topic), batch_id)
        if is_committed(spark, folder):
            run_only(messages)
            return
        messages.withColumn("topic", F.lit(topic)).withColumn("timestamp", F.current_timestamp()) \
            .write.mode("append").parquet(folder)
        return
    publish_batch(messages, sink, topic)


# ---------------------------------------------------------------- stations and trains

def start_station_table(stop_messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                        board_path: str | None = None) -> StreamingQuery:
    """Upsert the station table keyed by station_id and publish its changelog.

    Undecodable messages are skipped and counted in the query's observed
    metrics (``stop_decoding``). With ``board_path``, the per-line station rows
    the board needs are kept as a second changelog from the same batches.
    """
    decoded = decode_stop_messages(distinct_messages(stop_messages, RAW)).observe(
        "stop_decoding", F.count(F.lit(1)).alias("messages"), F.count_if(~F.col("decoded")).alias("undecodable"))
    stops = decoded.where(F.col("decoded")).drop("decoded")
    table = latest_by_key(stops, ["station_id"], ["stop_id", "offset", "partition"], ["station_name", "order", "line"])
    query = start_changelog(table, path, checkpoint, trigger, name="station_table", keys=["station_id"])
    if board_path is None:
        return query
    start_changelog(board_stations_from(stops), board_path, checkpoint + "-board", trigger, name="board_stations", keys=["line", "station_id"])
    return query


def start_platform_occupancy(arrivals: DataFrame, path: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Last movement per platform, departures included, as a changelog.

    Keeping the departure in state is what stops an older, late arrival from
    bringing a train back to a cleared platform.
    """
    moves = movements_of(distinct_messages(arrivals, MOVEMENT_INPUT))
    last = latest_by_key(moves, ["line", "station_id", "direction"],
                         ["timestamp", "topic", "partition", "offset", "phase"], ["phase", "train_id", "train_status"])
    return start_changelog(last, path, checkpoint, trigger, name="platform_occupancy", keys=["line", "station_id", "direction"])


def occupancy_from_changelog(spark: SparkSession, path: str) -> DataFrame:
    table = replay_changelog(spark, path, ["line", "station_id", "direction"])
    return table.where(F.col("phase") == 1).select("line", "station_id", "direction", "train_id", "train_status")


def start_arrivals_landing(arrivals: DataFrame, table: str, checkpoint: str,
                           trigger: dict | None = None, run: int | None = None) -> StreamingQuery:
    """Land arrival messages once each in a table partitioned by event date.

    Copies are dropped on the message id, and the file sink's log commits
    each micro-batch exactly once, so a restart neither loses nor repeats rows.
    With ``run``, each row carries the number of the run that landed it.
    """
    rows = landing_rows_of(distinct_messages(arrivals, ["key_timestamp", "station_id", "train_id", "direction",
                                                        "line", "train_status", "prev_station_id",
                                                        "prev_direction"]))
    if run is not None:
        rows = rows.withColumn("run", F.lit(run))
    writer = rows.writeStream.outputMode("append").format("parquet").partitionBy("event_date")
    writer = writer.option("path", table)
    return _start(writer, checkpoint, trigger, "arrivals_landing")


# ---------------------------------------------------------------- turnstiles and weather

def start_turnstile_totals(entries: DataFrame, path: str, checkpoint: str, sink: TopicSink | None = None,
                           topic: str = "transit.turnstile.summary", trigger: dict | None = None) -> StreamingQuery:
    """Running entry count per station; each changed total is stored and published as JSON.

    The state holds the totals and the intervals of offsets seen, not every message.
    """
    totals = station_totals_of(first_sightings_to_total(entries, ["station_id"]))
    store = changelog_writer(path, ["STATION_ID"])

    def write(batch: DataFrame, batch_id: int) -> None:
        store(batch, batch_id)
        if sink is not None:
            publish_batch_once(batch.sparkSession, as_messages(batch, "STATION_ID", "STATION_ID", "COUNT"), sink,
                               topic, batch_id)
    return _start(totals.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger,
                  "turnstile_totals")


def start_turnstile_table_totals(entries: DataFrame, rows_path: str, path: str, checkpoint: str,
                                 sink: TopicSink | None = None, topic: str = "transit.turnstile.table",
                                 trigger: dict | None = None) -> StreamingQuery:
    """Entry totals of the topic read as a table: a later message takes the place of the one with its key.

    ``rows_path`` keeps the current message of each key with the station it
    replaced. The totals under ``path`` then change by one more for each new station and one less
    for each replaced one. Both are changelogs, written in this order, and a
    batch that breaks off in between goes on from what is stored.
    """
    order = ["timestamp", "partition", "offset"]
    store_rows, store_totals = changelog_writer(rows_path, ["key_timestamp"]), changelog_writer(path, ["STATION_ID"])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows_folder = batch_folder(spark, rows_path, batch_id)
        newest = latest_by_key(batch.select("key_timestamp", *order, "station_id"), ["key_timestamp"], LOG_ORDER)
        newest = newest.withColumn("replaced", F.lit(None).cast("struct<station_id: bigint>"))
        if not is_committed(spark, rows_folder) and has_rows(spark, rows_path):
            first, last = batch.agg(F.min("key_timestamp"), F.max("key_timestamp")).first()
            before = replay_changelog(spark, rows_path, ["key_timestamp"]).where(F.col("key_timestamp").between(first, last)).select(
                "key_timestamp", F.struct(*order).alias("place"), F.struct("station_id").alias("old"))
            newest = newest.join(before, "key_timestamp", "left").where(
                F.col("place").isNull() | (F.struct(*order) > F.col("place"))).withColumn("replaced", F.col("old")).drop("place", "old")
        store_rows(newest, batch_id)
        if is_committed(spark, batch_folder(spark, path, batch_id)):
            return
        moved = spark.read.parquet(rows_folder)
        changes = moved.select(F.col("station_id").alias("STATION_ID"), F.lit(1).alias("change")).union(
            moved.where("replaced is not null").select("replaced.station_id", F.lit(-1))).groupBy("STATION_ID").agg(
            F.sum("change").alias("change")).where("change != 0")
        if has_rows(spark, path):
            totals = replay_changelog(spark, path, ["STATION_ID"])
            changes = changes.join(totals, changes["STATION_ID"].eqNullSafe(totals["STATION_ID"]), "left").select(
                changes["STATION_ID"], (F.coalesce("COUNT", F.lit(0)) + F.col("change")).alias("COUNT"))
        else:
            changes = changes.withColumnRenamed("change", "COUNT")
        store_totals(changes, batch_id)
        if sink is not None:
            stored = spark.read.parquet(batch_folder(spark, path, batch_id))
            publish_batch_once(spark, as_messages(stored, "STATION_ID", "STATION_ID", "COUNT"), sink, topic, batch_id)
    return _start(entries.writeStream.foreachBatch(write), checkpoint, trigger, "turnstile_table_totals")


def start_window_counts(entries: DataFrame, path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Fifteen-minute entry counts per station, updated however late a message is."""
    counts = window_counts_of(distinct_messages(entries, ["key_timestamp", "station_id"]))
    return start_changelog(counts, path, checkpoint, trigger, name="window_counts")


def start_watermarked_window_counts(entries: DataFrame, table: str, checkpoint: str, delay: str = "10 minutes",
                                    trigger: dict | None = None) -> StreamingQuery:
    """Fifteen-minute counts with a watermark: windows are final once the watermark
    passes their end, rows for closed windows are dropped, and state stays bounded.

    Copies of a message are merged per window first, so a message that is late
    still counts as long as its window is open.
    """
    rows = entries.select("topic", "partition", "offset", "station_id",
                          millis_to_timestamp(F.col("key_timestamp")).alias("event_time")).withWatermark("event_time", delay)
    messages = rows.groupBy(F.window("event_time", "15 minutes"), "station_id", "topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"))
    counts = messages.groupBy(F.window("window", "15 minutes"), "station_id").agg(F.count(F.lit(1)).alias("entries"))
    shaped = counts.select("station_id", F.col("window.start").alias("window_start"),
                           F.col("window.end").alias("window_end"), "entries")
    writer = shaped.writeStream.outputMode("append").format("parquet").option("path", table)
    return _start(writer, checkpoint, trigger, "watermarked_window_counts")


def start_current_weather(readings: DataFrame, path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """The current weather as a one-row table, kept up to date."""
    valid = distinct_messages(readings, ["timestamp", "temperature", "status"]).where(
        F.col("temperature").isNotNull() & F.col("status").isNotNull())
    return start_changelog(current_weather_of(valid), path, checkpoint, trigger, mode="complete",
                           name="current_weather")


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the last complete batch: the whole table where each batch holds all of it."""
    run, batch_id = latest_committed(spark, path)
    return spark.read.parquet(os.path.join(path, f"{RUN_COLUMN}={run}", f"{BATCH_COLUMN}={batch_id}"))


def table_or_none_yet(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """A changelog's table, or an empty one of ``schema`` before its first batch."""
    return replay_changelog(spark, path, keys) if has_rows(spark, path) else spark.createDataFrame([], schema)


def status_board_from_changelogs(spark: SparkSession, board_stations: str, occupancy: str, totals: str,
                                 weather: str) -> DataFrame:
    """The board from the stored outputs of its four streams, by line and order.

    A stream that has stored nothing yet leaves the defaults: empty platforms, no entries, 70 degrees and sunny.
    """
    stations = table_or_none_yet(spark, board_stations, ["line", "station_id"],
                                 "line string, station_id long, station_name string, order int")
    platforms = table_or_none_yet(spark, occupancy, ["line", "station_id", "direction"],
                                  "line string, station_id long, direction string, phase int, train_id string, train_status string")
    counts = table_or_none_yet(spark, totals, ["STATION_ID"], "STATION_ID long, COUNT long")
    latest = latest_batch(spark, weather) if has_rows(spark, weather) else current_weather_of(
        spark.createDataFrame([], "temperature float, status string, timestamp timestamp, partition int, offset long"))
    return board_of(stations, platforms.where("phase = 1"), counts, latest).orderBy("line", "order", "station_id")


def refresh_board(board: DataFrame, path: str) -> DataFrame:
    """Bring the board stored under ``path`` up to date and return the rows that changed.

    Only these are written, as the next batch of a changelog, so displays that
    apply each batch show the whole board. Nothing is written where nothing changed.
    """
    spark = board.sparkSession
    if has_rows(spark, path):
        stored = replay_changelog(spark, path, ["line", "station_id"])
        board = board.select(BOARD_COLUMNS).exceptAll(stored.select(BOARD_COLUMNS))
        if board.isEmpty():
            return board
    last = latest_committed(spark, path)
    number = last[1] + 1 if last else 0
    folder = f"{path}/{RUN_COLUMN}={BOARD_RUN}/{BATCH_COLUMN}={number}"
    board.select(BOARD_COLUMNS).write.mode("append").parquet(folder)
    merge_batches(spark, path, f"{RUN_COLUMN}={BOARD_RUN}", number, ["line", "station_id"])
    return spark.read.parquet(folder)


def replay(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Rebuild any changelog table written by these jobs."""
    return replay_changelog(spark, path, keys)
