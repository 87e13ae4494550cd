"""Jobs that write: messages split into clean and rejected ones, arrivals routed to
their station's topic, and the checked station table.

Each takes ``(spark, base_dir, target)``. Splits pass every landed row on as it
came, copies included, so they need no shuffle: clean rows go to
``kind=clean`` and the others, with the reason, to ``kind=quarantine``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.operators.decode import decode_change_feed, decode_risk_events
from switchyard.operators.messages import distinct_messages
from switchyard.plans.quality.queries import REQUIRED_FIELDS, with_violations
from switchyard.plans.stations.queries import routed_topics_of, stop_rule_violations, stops
from switchyard.sinks.tables import load_checked, write_by_column, write_split
from switchyard.sources.tables import ARRIVALS, REDIS_CHANGES, RISK_EVENTS, read_table

MESSAGE = ["topic", "partition", "offset", "timestamp", "key", "value"]


def _split_by_reason(decoded: DataFrame, target: str) -> None:
    rows = decoded.select(*MESSAGE, "reason", F.col("reason").isNull().alias("is_clean"))
    write_split(rows, target, "is_clean")


def split_risk_events(spark: SparkSession, base_dir: str, target: str) -> None:
    """Risk messages, those that do not decode cleanly apart."""
    _split_by_reason(decode_risk_events(read_table(spark, base_dir, RISK_EVENTS), carry=["key", "value"]), target)


def split_change_feed(spark: SparkSession, base_dir: str, target: str) -> None:
    """Cache changes, those that give no customer apart."""
    _split_by_reason(decode_change_feed(read_table(spark, base_dir, REDIS_CHANGES), carry=["key", "value"]), target)


def split_transit_events(spark: SparkSession, base_dir: str, target: str) -> None:
    """Transit messages of each topic table, those that lack required fields apart."""
    for table, required in REQUIRED_FIELDS.items():
        rows = with_violations(read_table(spark, base_dir, table), required)
        write_split(rows.withColumn("is_clean", F.size("violations") == 0), os.path.join(target, table), "is_clean")


def route_arrivals(spark: SparkSession, base_dir: str, target: str) -> None:
    """Whole arrival messages, once each, in a folder for the topic their station routes to."""
    routes = routed_topics_of(stops(spark, base_dir))
    arrivals = distinct_messages(read_table(spark, base_dir, ARRIVALS))
    write_by_column(arrivals.join(routes, "station_id", "left"), target, "routed_topic")


def load_stations(spark: SparkSession, base_dir: str, target: str) -> None:
    """Load the stop rows as catalog view ``target`` if they keep the declared table's rules."""
    rows = stops(spark, base_dir)
    load_checked(rows, target, stop_rule_violations(rows))
