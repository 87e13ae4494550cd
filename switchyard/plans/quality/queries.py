"""Data-quality jobs over the landed topics: required fields, copies, re-sends
and late delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.time import millis_to_timestamp
from switchyard.operators.messages import distinct_messages
from switchyard.operators.sequences import prior_running_max
from switchyard.sources.tables import (
    ARRIVALS,
    EVENT_TABLES,
    MESSAGES_TOGETHER,
    REDIS_CHANGES,
    RISK_EVENTS,
    STOP_MESSAGES,
    TURNSTILE_ENTRIES,
    WEATHER_READINGS,
    read_messages,
    read_table,
)

# Required fields of each transit record, in table column order.
REQUIRED_FIELDS = {
    ARRIVALS: ["key_timestamp", "station_id", "train_id", "direction", "line", "train_status"],
    TURNSTILE_ENTRIES: ["key_timestamp", "station_id", "station_name"],
    WEATHER_READINGS: ["key_timestamp", "temperature", "status"],
}
# Tables whose messages carry raw key and value bytes.
RAW_TABLES = (STOP_MESSAGES, REDIS_CHANGES, RISK_EVENTS)
LATE_AFTER_MS = 600_000
OFFSET_BUCKET = 1_000_000


def fields_missing(columns: list[str], required: list[str]) -> Column:
    """The required fields among ``columns`` that are null, in column order."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns if c in required]))


def with_violations(df: DataFrame, required: list[str]) -> DataFrame:
    """Add ``violations``: the required fields that are null, in column order."""
    return df.withColumn("violations", fields_missing(df.columns, required))


def required_fields_checked(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Messages of ``table`` (copies included) with the required fields they lack."""
    rows = read_table(spark, base_dir, table)
    return with_violations(rows, REQUIRED_FIELDS[table]).select("topic", "partition", "offset", "violations")


def event_contract_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transit messages lacking a required field, with the fields they lack.

    Copies are equal, so their violations are equal too; the three topics are
    checked, unioned and deduplicated in one pass.
    """
    parts = [required_fields_checked(spark, base_dir, t).where(F.size("violations") > 0) for t in REQUIRED_FIELDS]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.distinct()


def content_columns(df: DataFrame, table: str) -> list[str]:
    if table in RAW_TABLES:
        return ["key", "value"]
    return df.columns[df.columns.index("key_timestamp"):]


def content_rows(df: DataFrame, table: str) -> DataFrame:
    """``table_no``, the place of ``table`` in ``EVENT_TABLES``, the offset, and a digest of topic, partition and content.

    ``to_json`` of a struct of one fixed schema is equal exactly when the
    values are equal (bytes as base64, nulls as absent fields), so tables with
    different content columns can share one pipeline. Topics and table names
    aren't kept beside the digest, as the rows are grouped in memory.
    """
    content = F.to_json(F.struct("topic", "partition", *content_columns(df, table)))
    return df.select(F.lit(EVENT_TABLES.index(table)).alias("table_no"), "offset", F.unhex(F.sha2(content, 256)).alias("content"))


def duplicate_report_of(rows: DataFrame) -> DataFrame:
    """Copies of one message, and distinct messages re-sent with equal content.

    Rows collapse to messages (copies are equal), messages to distinct
    contents per topic partition; every message but the first of a content
    counts as re-sent. Three aggregates, no join. Few rows are copies, so they are
    dealt into parts of bounded size before they are grouped, and not grouped by file split first.
    """
    message = ["table_no", "offset", "content"]
    parts = rows.count() // MESSAGES_TOGETHER
    if parts > 1:
        rows = rows.repartition(parts, *message)
    per_message = rows.groupBy(*message).agg(F.count(F.lit(1)).alias("_rows"))
    per_content = per_message.groupBy("table_no", "content").agg(
        F.count(F.lit(1)).alias("_k"), F.sum("_rows").alias("_rows"))
    totals = per_content.groupBy("table_no").agg(
        F.sum("_rows").alias("n_rows"), F.sum("_k").alias("n_messages"), F.sum(F.col("_k") - 1).alias("n_resent"))
    copies = (F.col("n_rows") - F.col("n_messages")).alias("n_copies")
    return totals.select("table_no", "n_rows", "n_messages", copies, "n_resent")


def duplicate_message_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row, message, copy and re-send counts of every landed topic."""
    parts = [content_rows(read_table(spark, base_dir, t), t) for t in EVENT_TABLES]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    names = spark.createDataFrame(list(enumerate(EVENT_TABLES)), "table_no int, table_name string")
    return names.join(duplicate_report_of(rows), "table_no", "left").drop("table_no").fillna(0)  # an empty topic has a row too


def shortfalls_of(df: DataFrame) -> DataFrame:
    """Add ``shortfall``: how far a message's key time lags the greatest earlier one.

    Earlier means a lower offset in the same topic partition. The running
    maximum is computed in offset buckets, so a single-partition topic of any
    size spreads over many tasks.
    """
    rows = distinct_messages(df, ["key_timestamp"])
    with_prior = prior_running_max(rows, ["topic", "partition"], "offset", "key_timestamp", OFFSET_BUCKET)
    lag = F.col("prior_max") - F.col("key_timestamp")
    return with_prior.withColumn("shortfall", F.when(lag > 0, lag).otherwise(F.lit(0)).cast("long"))


def late_message_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: messages, late messages and the worst lateness."""
    keyed = [read_table(spark, base_dir, t).select("topic", "partition", "offset", "key_timestamp")
             for t in (ARRIVALS, TURNSTILE_ENTRIES, WEATHER_READINGS)]
    rows = keyed[0]
    for k in keyed[1:]:
        rows = rows.unionByName(k)
    measured = shortfalls_of(rows)
    return measured.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("shortfall") > LATE_AFTER_MS).alias("n_late"),
        F.max("shortfall").alias("max_lateness_ms"))


def watermarked_window_counts(spark: SparkSession, base_dir: str, delay_ms: int = LATE_AFTER_MS,
                              window_ms: int = 15 * 60 * 1000) -> DataFrame:
    """Fifteen-minute entry counts per station that a ten-minute watermark keeps.

    A message is dropped when its window had already closed as it arrived:
    the window's end is at or before the greatest key time of the earlier
    messages of its topic partition, minus the delay. That is the result of a
    stream that advances its watermark after every message; coarser triggers
    drop a subset of these.
    """
    rows = read_messages(spark, base_dir, TURNSTILE_ENTRIES, ["station_id", "key_timestamp"])
    with_prior = prior_running_max(rows, ["topic", "partition"], "offset", "key_timestamp", OFFSET_BUCKET)
    start = F.floor(F.col("key_timestamp") / F.lit(window_ms)) * F.lit(window_ms)
    kept = with_prior.withColumn("_start", start).where(
        F.col("prior_max").isNull() | (F.col("_start") + window_ms > F.col("prior_max") - delay_ms))
    counts = kept.groupBy("station_id", "_start").agg(F.count(F.lit(1)).alias("entries"))
    return counts.select("station_id", millis_to_timestamp(F.col("_start")).alias("window_start"),
                         millis_to_timestamp(F.col("_start") + window_ms).alias("window_end"), "entries")


def turnstile_window_counts_watermarked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fifteen-minute entry counts with a ten-minute watermark, too-late rows dropped."""
    return watermarked_window_counts(spark, base_dir)

