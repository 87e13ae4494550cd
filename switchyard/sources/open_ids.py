"""Polls of a growing table that also find rows committed below an id already delivered.

A database hands out ids before it commits the rows, so a row can appear below
ids that a poll has sent. Each poll therefore saves not a mark but the ranges
of ids that no poll has delivered, the last of them without an end, and the
next poll reads those ranges only. What is saved grows with the gaps between
ids, not with the rows. All rows with one id must be committed together.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.operators.materialize import settle
from switchyard.operators.sequences import latest_at_or_before, next_in_order
from switchyard.sinks.tables import folders_in, is_committed
from switchyard.sinks.topics import TopicSink, as_messages, publish_batch, with_origin
from switchyard.sources.jdbc import read_where

# Ends of the ranges before anything is delivered; ids lie between them.
FIRST_ID, LAST_ID = -(2 ** 62), 2 ** 62
IDS_PER_BUCKET = 1_000_000
# Ranges in the condition of one database query, at most.
CONDITION_RANGES = 200

Ranges = list[tuple[int, int]]


def within(column: str, ranges: Ranges | None) -> str:
    """SQL condition for ids in any of ``ranges``; true for every row when there are none yet."""
    if ranges is None:
        return "1 = 1"
    return " OR ".join(f"{column} BETWEEN {first} AND {last}" for first, last in ranges) or "1 = 0"


def read_within(spark: SparkSession, url: str, table: str, column: str, ranges: Ranges | None, **options) -> DataFrame:
    """Rows of a database table with ids in ``ranges``; the condition is the database's to apply."""
    return read_where(spark, url, table, column, within(column, ranges), **options)


def covering(ranges: DataFrame, at_most: int = CONDITION_RANGES) -> Ranges:
    """Few ranges that together cover all of ``ranges``: neighbours are merged where there are too many."""
    place = F.when(F.col("first") == FIRST_ID, F.col("last")).otherwise(F.col("first"))
    placed = ranges.withColumn("place", place)
    low, high = placed.agg(F.min("place"), F.max("place")).first()
    if low is None:
        return []
    width = (high - low) // at_most + 1
    merged = placed.groupBy(F.expr(f"(place - {low}L) div {width}L")).agg(F.min("first"), F.max("last"))
    return sorted((row[1], row[2]) for row in merged.collect())


def rows_in(rows: DataFrame, ranges: DataFrame, column: str) -> DataFrame:
    """The rows whose id lies in one of ``ranges``, which don't overlap."""
    placed = latest_at_or_before(rows, column, ranges, "first", "last", ["first"], IDS_PER_BUCKET, out="_last")
    return placed.where(F.col(column) <= F.col("_last")).select(*rows.columns)


def without(ranges: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """What is left of ``ranges`` when the ids of ``rows``, all of them inside, are taken out.

    The ids cut the ranges: between one id or border and the next lies a range, unless it would be empty.
    """
    borders = ranges.select(F.inline(F.array(
        F.struct((F.col("first") - 1).alias("id"), F.lit(True).alias("opens")),
        F.struct((F.col("last") + 1).alias("id"), F.lit(False).alias("opens")))))
    ids = rows.where(F.col(column).isNotNull()).select(F.col(column).cast("long").alias("id"), F.lit(True).alias("opens"))
    cut = next_in_order(borders.union(ids.distinct()), [], ["id", "opens"], ["id"], F.floor(F.col("id") / F.lit(IDS_PER_BUCKET)))
    left = cut.where(F.col("opens") & (F.col("next_id") > F.col("id") + 1))
    return left.select((F.col("id") + 1).alias("first"), (F.col("next_id") - 1).alias("last"))


def last_poll(spark: SparkSession, progress: str) -> tuple[int, DataFrame | None]:
    """Number of the last poll whose progress is saved, and the ranges it left open; 0 and None before the first."""
    for name in sorted(folders_in(spark, progress, "poll-"), reverse=True):
        if is_committed(spark, f"{progress}/{name}"):
            return int(name.split("-")[1]), spark.read.parquet(f"{progress}/{name}")
    return 0, None


def poll_open_ids(spark: SparkSession, rows_within: Callable[[Ranges | None], DataFrame], progress: str, sink: TopicSink,
                  topic: str, column: str) -> int:
    """One poll: publish every row that no earlier poll has, as JSON, then save which ids are still open.

    ``rows_within(ranges)`` reads the rows with ids in the given ranges, or
    all rows before the first poll, which alone delivers rows without an id.
    What was read is kept until the poll is over, so rows committed meanwhile
    wait for the next. A poll that breaks off before its progress is saved
    is repeated with the same message headers, by which
    ``sinks.topics.read_once`` tells repeats. Returns the number of rows published.
    """
    number, ranges = last_poll(spark, progress)
    rows, _ = settle(rows_within(None if ranges is None else covering(ranges)))
    if ranges is None:
        ranges = spark.range(1).select(F.lit(FIRST_ID).alias("first"), F.lit(LAST_ID).alias("last"))
    else:
        rows = rows_in(rows, ranges, column)
    published = rows.count()
    if published:
        publish_batch(with_origin(as_messages(rows, column, *rows.columns), topic, number + 1), sink, topic)
        without(ranges, rows, column).write.parquet(f"{progress}/poll-{number + 1:09d}-{uuid.uuid4().hex}")
    return published
