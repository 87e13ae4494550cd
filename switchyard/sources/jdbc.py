"""Incremental pulls from a relational database over JDBC.

Each poll reads the rows whose increasing column is above the last value
delivered. The condition is pushed to the database, and the read is split
into parallel range partitions on the same column. The new mark is saved
only after the rows were published, so a failed publish is simply polled
again. Rows updated or deleted below the mark are not seen, as with any
incrementing-column poll.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.sinks.topics import TopicSink, as_messages, publish_batch


def read_above(spark: SparkSession, url: str, table: str, column: str, after: int | None,
               properties: dict[str, str] | None = None, num_partitions: int = 8,
               fetch_size: int = 500) -> DataFrame:
    """Rows of ``table`` with ``column`` above ``after`` (all rows when ``after`` is None)."""
    condition = "1 = 1" if after is None else f"{column} > {int(after)}"
    return read_where(spark, url, table, column, condition, properties, num_partitions, fetch_size)


def read_where(spark: SparkSession, url: str, table: str, column: str, condition: str,
               properties: dict[str, str] | None = None, num_partitions: int = 8, fetch_size: int = 500) -> DataFrame:
    """Rows of ``table`` that meet an SQL ``condition``, read in parallel by ranges of ``column``."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    new = f"(SELECT * FROM {table} WHERE {condition}) n"
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {new}) b",
                             properties=props).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, new, properties=props)
    return spark.read.jdbc(url, new, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=num_partitions, properties=props)


def last_mark(spark: SparkSession, marks: str) -> int | None:
    """The greatest mark saved under ``marks``, or None before the first poll."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(marks)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    return spark.read.parquet(marks).agg(F.max("mark")).first()[0]


def poll_to_topic(spark: SparkSession, rows_above, marks: str, sink: TopicSink, topic_prefix: str, table: str,
                  column: str) -> int:
    """One poll: publish new rows as JSON to ``prefix + table``, then save the new mark.

    ``rows_above(after)`` returns the rows above a mark. Returns the number of
    rows published. Marks are appended, never rewritten, so the saved history
    shows every poll.
    """
    after = last_mark(spark, marks)
    rows = rows_above(after)
    summary = rows.agg(F.count(F.lit(1)).alias("n"), F.max(column).alias("mark")).first()
    if not summary["n"]:
        return 0
    rows = rows.where(F.col(column) <= summary["mark"])  # rows inserted since then belong to the next poll
    publish_batch(as_messages(rows, column, *rows.columns), sink, topic_prefix + table)
    spark.createDataFrame([(int(summary["mark"]), int(summary["n"]))], "mark long, n_rows long") \
        .write.mode("append").parquet(marks)
    return int(summary["n"])
