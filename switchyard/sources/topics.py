"""Topic sources: broker streams and their landed copies.

A topic is read either live from the broker (``kafka`` format, needs the
``spark-sql-kafka`` package on the cluster) or from landed Parquet files of
envelopes. Both give the same envelope columns, so every decoder and operator
downstream is shared between the live stream, a replay of landed files and a
batch read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE_COLUMNS = ("topic", "partition", "offset", "timestamp")


@dataclass(frozen=True)
class TopicSource:
    """Where a topic lives.

    ``kind`` is ``"kafka"`` for a broker, or ``"files"`` for a folder of landed
    Parquet envelopes. ``options`` are passed to the reader unchanged, which is
    where ``kafka.bootstrap.servers`` or ``failOnDataLoss`` belong.
    """

    kind: str
    location: str
    options: dict[str, str] = field(default_factory=dict)
    file_glob: str | None = None


def kafka_stream(
    spark: SparkSession,
    servers: str,
    *,
    topic: str | None = None,
    pattern: str | None = None,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read one topic, or every topic matching a pattern, from the broker.

    The result has the envelope ``key, value, topic, partition, offset,
    timestamp``; ``failOnDataLoss`` and other source options go in ``options``.
    """
    if (topic is None) == (pattern is None):
        raise ValueError("give exactly one of topic or pattern")
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("startingOffsets", starting_offsets)
    )
    reader = reader.option("subscribe", topic) if topic else reader.option("subscribePattern", pattern)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp")


def landed_stream(
    spark: SparkSession,
    folder: str,
    schema,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    recursive: bool = True,
) -> DataFrame:
    """Replay a folder of landed Parquet envelopes as a stream.

    A file stream needs a folder; files in its subfolders (one per landing
    batch or date) are found too unless ``recursive`` is off. ``file_glob``
    picks the files of one topic when several share a folder. Offsets come
    from the data, never from file order.
    """
    reader = spark.readStream.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def open_stream(spark: SparkSession, source: TopicSource, schema=None, *, topic: str | None = None,
                pattern: str | None = None) -> DataFrame:
    """Open a topic stream from either backend."""
    if source.kind == "kafka":
        return kafka_stream(spark, source.location, topic=topic, pattern=pattern, options=source.options)
    if source.kind == "files":
        if schema is None:
            reader = spark.read.option("recursiveFileLookup", "true")
            if source.file_glob:
                reader = reader.option("pathGlobFilter", source.file_glob)
            schema = reader.parquet(source.location).schema
        df = landed_stream(spark, source.location, schema, file_glob=source.file_glob)
        if pattern:
            df = df.where(topic_matches(pattern))
        elif topic:
            df = df.where(F.col("topic") == topic)
        return df
    raise ValueError(f"unknown topic source kind {source.kind!r}")


def topic_matches(pattern: str) -> Column:
    """Rows whose topic matches ``pattern`` as a whole, as a broker subscription does."""
    anchored = pattern if pattern.startswith("^") else "^(" + pattern + ")"
    anchored = anchored if anchored.endswith("$") else anchored + "$"
    return F.col("topic").rlike(anchored)


def cast_key_value(envelope: DataFrame) -> DataFrame:
    """Read the key and value bytes as text, keeping the envelope."""
    return envelope.withColumn("key", F.col("key").cast("string")).withColumn("value", F.col("value").cast("string"))
