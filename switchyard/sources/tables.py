"""Landed tables: one Parquet dataset per topic or reference table.

Topics land with the broker envelope ``topic, partition, offset, timestamp``
next to their payload. Reading them through the DataFrame reader keeps column
pruning and filter pushdown at the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from switchyard.operators.messages import MESSAGE_ID, distinct_messages

# Names of the landed tables.
STOPS = "stops"
STOP_MESSAGES = "stop_messages"
RIDERSHIP_SEED = "ridership_seed"
RIDERSHIP_CURVE = "ridership_curve"
ARRIVALS = "arrivals"
TURNSTILE_ENTRIES = "turnstile_entries"
WEATHER_READINGS = "weather_readings"
REDIS_CHANGES = "redis_changes"
RISK_EVENTS = "risk_events"
DOCUMENTS = "documents"

EVENT_TABLES = (STOP_MESSAGES, ARRIVALS, TURNSTILE_ENTRIES, WEATHER_READINGS, REDIS_CHANGES, RISK_EVENTS)

# Messages among which a task looks for copies, until there are as many parts as Spark shuffles without sorting.
MESSAGES_TOGETHER = 500_000
MOST_PARTS = 200


def table_path(base_dir: str, name: str) -> str:
    """Path of a landed table: ``<base_dir>/<name>.parquet`` (a file or a folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table as a batch DataFrame."""
    return spark.read.parquet(table_path(base_dir, name))


def read_messages(spark: SparkSession, base_dir: str, name: str, columns: list[str]) -> DataFrame:
    """One row per message of a landed topic, with its id and ``columns`` only.

    The messages of a large topic are dealt into parts by their id first. A task then
    looks for copies in one part, and its memory doesn't depend on how Spark splits the files.
    """
    messages = read_table(spark, base_dir, name)
    parts = min(messages.count() // MESSAGES_TOGETHER, MOST_PARTS)
    if parts > spark.sparkContext.defaultParallelism:
        messages = messages.repartition(parts, *MESSAGE_ID)
    return distinct_messages(messages, columns)
