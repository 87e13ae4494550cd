"""Topic sinks: publish rows as keyed messages, to the broker or as landed files.

Messages have the columns ``key string, value string`` (plus ``topic`` when
rows are routed to several topics). The broker path needs the Kafka package
on the cluster; the files path writes Parquet envelopes that the topic
sources read back, and Spark's file sink log makes a stream's output
exactly-once across restarts.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from switchyard.functions.json import json_encode


@dataclass(frozen=True)
class TopicSink:
    """Where messages go: ``kind`` is ``"kafka"`` (``location`` = bootstrap
    servers) or ``"files"`` (``location`` = a folder with one folder per topic)."""

    kind: str
    location: str
    options: dict[str, str] = field(default_factory=dict)


def as_messages(df: DataFrame, key: str | Column, *value_columns: str) -> DataFrame:
    """Rows as messages: a string key and the listed columns as a JSON object (nulls left out)."""
    key_col = F.col(key) if isinstance(key, str) else key
    return df.select(key_col.cast("string").alias("key"), json_encode(*value_columns).alias("value"))


def _topic_folder(sink: TopicSink, topic: str) -> str:
    return os.path.join(sink.location, topic)


def publish_stream(messages: DataFrame, sink: TopicSink, topic: str, checkpoint: str,
                   trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
    """Start a stream that appends ``messages`` to ``topic``."""
    if sink.kind == "files":
        messages = messages.withColumn("topic", F.lit(topic)).withColumn("timestamp", F.current_timestamp())
    writer = messages.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    if sink.kind == "kafka":
        writer = writer.format("kafka").option("kafka.bootstrap.servers", sink.location).option("topic", topic)
        for k, v in sink.options.items():
            writer = writer.option(k, v)
        return writer.start()
    if sink.kind == "files":
        return writer.format("parquet").start(_topic_folder(sink, topic))
    raise ValueError(f"unknown sink kind {sink.kind!r}")


def publish_batch(messages: DataFrame, sink: TopicSink, topic: str | None = None) -> None:
    """Append ``messages`` to ``topic``, or to each row's own ``topic`` column when ``topic`` is None."""
    if sink.kind == "kafka":
        writer = messages.write.format("kafka").option("kafka.bootstrap.servers", sink.location)
        if topic:
            writer = writer.option("topic", topic)
        for k, v in sink.options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    if sink.kind == "files":
        stamped = messages.withColumn("timestamp", F.current_timestamp())
        if topic:
            stamped.withColumn("topic", F.lit(topic)).write.mode("append").parquet(_topic_folder(sink, topic))
        else:
            stamped.write.mode("append").partitionBy("topic").parquet(sink.location)
        return
    raise ValueError(f"unknown sink kind {sink.kind!r}")


def read_published(spark, sink: TopicSink, topic: str) -> DataFrame:
    """Messages published to ``topic`` through the files backend."""
    return spark.read.parquet(_topic_folder(sink, topic))


def with_origin(messages: DataFrame, query: str, batch_id: int) -> DataFrame:
    """``messages`` with headers that name the query, the batch and the row they come from.

    A batch that is published again has the same headers, whatever order its
    rows have then: a row is named by its content and, among equal rows, a number.
    """
    nth = F.row_number().over(Window.partitionBy("key", "value").orderBy(F.lit(0)))
    row = F.concat_ws("-", F.sha2(F.to_json(F.struct("key", "value")), 256), nth)
    names = {"query": F.lit(query), "batch": F.lit(str(batch_id)), "row": row}
    return messages.withColumn("headers", F.array(*[
        F.struct(F.lit(name).alias("key"), value.cast("binary").alias("value")) for name, value in names.items()]))


def batch_of(messages: DataFrame) -> Column:
    """The number of the batch that a message's headers name."""
    return F.filter(messages["headers"], lambda header: header["key"] == "batch")[0]["value"].cast("string").cast("int")


def read_once(messages: DataFrame) -> DataFrame:
    """One of each message with equal headers, as a reader sees a topic to which batches were published again.

    Messages without headers all stay. On a stream, the headers seen are kept as state.
    """
    named = messages.where("headers is not null").withColumn("origin", F.to_json("headers")).dropDuplicates(["origin"]).drop("origin")
    return named.unionByName(messages.where("headers is null"))
