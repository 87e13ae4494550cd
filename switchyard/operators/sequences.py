"""Order-dependent operators that stay distributed when one key holds most rows.

A window partitioned only by a topic partition, or a global time order, would
put a whole single-partition topic in one task. These operators cut the order
into buckets, do the exact work inside each bucket with a window, and pass
what crosses bucket edges through a per-bucket summary that is tiny next to
the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prior_running_max(df: DataFrame, keys: Sequence[str], order: str, value: str,
                      bucket_size: int, out: str = "prior_max") -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same keys with a lower ``order``.

    ``order`` must be unique within the keys (an offset within a topic
    partition). Null when no earlier row exists.
    """
    keys = list(keys)
    bucket = F.floor(F.col(order) / F.lit(bucket_size))
    rows = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.max(value).over(inside))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # The per-bucket maxima read the input a second time; for a narrow input
    # that costs less than writing it out to share one read.
    carry = (df.withColumn("_bucket", bucket).groupBy(*keys, "_bucket").agg(F.max(value).alias("_bmax"))
             .withColumn("_carry", F.max("_bmax").over(before)).drop("_bmax"))
    joined = rows.join(carry, [*keys, "_bucket"], "left")
    return joined.withColumn(out, F.greatest("_inside", "_carry")).drop("_bucket", "_inside", "_carry")


def latest_at_or_before(events: DataFrame, event_time: str, readings: DataFrame, reading_time: str,
                        value: str, reading_order: Sequence[str | Column], bucket_ms: int,
                        out: str = "as_of") -> DataFrame:
    """As-of lookup: each event gets ``value`` of the latest reading at or before it.

    Readings at the same time are ordered by ``reading_order``; the last wins.
    Events are matched inside fixed time buckets, and each bucket inherits the
    last reading of the buckets before it, so no task ever holds more than one
    bucket of rows and no pair of rows is ever formed. Both inputs are read
    twice; pass aggregated or materialized inputs.
    """
    last_per_time = (readings.groupBy(F.col(reading_time).alias("_t"))
                     .agg(F.max_by(F.col(value), F.struct(*reading_order)).alias("_v")))
    ev = events.withColumn("_t", F.col(event_time)).withColumn("_kind", F.lit(1))
    rd = last_per_time.withColumn("_kind", F.lit(0))
    both = ev.unionByName(rd, allowMissingColumns=True).withColumn(
        "_bucket", F.floor(F.col("_t") / F.lit(bucket_ms)))
    inside = (Window.partitionBy("_bucket").orderBy("_t", "_kind")
              .rowsBetween(Window.unboundedPreceding, 0))
    both = both.withColumn("_inside", F.last("_v", ignorenulls=True).over(inside))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket that holds any row, with its last reading if it has one.
    last_in_bucket = (rd.withColumn("_bucket", F.floor(F.col("_t") / F.lit(bucket_ms)))
                      .groupBy("_bucket").agg(F.max_by("_v", "_t").alias("_bv")))
    carry = (both.select("_bucket").distinct().join(last_in_bucket, "_bucket", "left")
             .withColumn("_carry", F.last("_bv", ignorenulls=True).over(before)).drop("_bv"))
    result = (both.where(F.col("_kind") == 1).join(carry, "_bucket", "left")
              .withColumn(out, F.coalesce("_inside", "_carry")))
    return result.drop("_t", "_kind", "_v", "_bucket", "_inside", "_carry")


def previous_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str],
                      bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>``: column ``c`` of the row just before, by ``order``, with the same keys.

    ``bucket`` must not decrease along ``order`` (a time bucket of the
    leading order column). Rows are ordered within each key and bucket; the
    first row of a bucket takes the last row of the key's previous non-empty
    bucket, from a per-bucket table. One key's rows are spread over as many
    tasks as it has buckets.
    """
    keys, order, columns = list(keys), list(order), list(columns)
    packed = F.struct(*[F.col(c) for c in columns])
    rows = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    rows = rows.withColumn("_prev", F.lag(packed).over(inside)).withColumn(
        "_first", F.row_number().over(inside) == 1)
    last = (df.withColumn("_bucket", bucket).groupBy(*keys, "_bucket")
            .agg(F.max_by(packed, F.struct(*order)).alias("_last")))
    carry = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket")))
    joined = rows.join(carry.drop("_last"), [*keys, "_bucket"], "left")
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    return joined.select(*df.columns, *[prev[c].alias(prefix + c) for c in columns])


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, bucket: Column,
                out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` over the rows up to and including this one, by ``order``.

    Bucketed like ``previous_in_order``: a window within each key and bucket,
    and the maximum of all earlier buckets carried in from a per-bucket table.
    Null values are skipped; ``value`` may be a struct.
    """
    keys, order = list(keys), list(order)
    rows = df.withColumn("_bucket", bucket).withColumn("_v", value)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_inside", F.max("_v").over(inside))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (df.withColumn("_bucket", bucket).withColumn("_v", value).groupBy(*keys, "_bucket")
             .agg(F.max("_v").alias("_bmax")).withColumn("_carry", F.max("_bmax").over(before)).drop("_bmax"))
    joined = rows.join(carry, [*keys, "_bucket"], "left")
    best = F.when(F.col("_carry").isNull(), F.col("_inside")).when(F.col("_inside").isNull(), F.col("_carry")) \
        .otherwise(F.greatest("_inside", "_carry"))
    return joined.select(*df.columns, best.alias(out))


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, bucket: Column,
                out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows up to and including this one, by ``order``.

    Bucketed like ``previous_in_order``: a running sum within each key and
    bucket plus the total of the key's earlier buckets.
    """
    keys, order = list(keys), list(order)
    rows = df.withColumn("_bucket", bucket).withColumn("_v", value)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = (rows.groupBy(*keys, "_bucket").agg(F.sum("_v").alias("_total"))
             .withColumn("_carry", F.coalesce(F.sum("_total").over(before), F.lit(0))).drop("_total"))
    joined = rows.withColumn("_inside", F.sum("_v").over(inside)).join(carry, [*keys, "_bucket"], "left")
    return joined.select(*df.columns, (F.col("_inside") + F.col("_carry")).alias(out))


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, out: str) -> DataFrame:
    """Add ``out``: the row's 1-based position by ``order`` among rows with the same keys."""
    return running_sum(df, keys, order, F.lit(1), bucket, out)


def next_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str],
                  bucket: Column, prefix: str = "next_") -> DataFrame:
    """Add ``next_<c>``: column ``c`` of the row just after, by ``order``, with the same keys.

    The mirror of ``previous_in_order``: the last row of a bucket takes the
    first row of the key's next non-empty bucket.
    """
    keys, order, columns = list(keys), list(order), list(columns)
    packed = F.struct(*[F.col(c) for c in columns])
    rows = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    last_first = Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(c).desc() for c in order])
    rows = rows.withColumn("_next", F.lead(packed).over(inside)).withColumn(
        "_last", F.row_number().over(last_first) == 1)
    first = (df.withColumn("_bucket", bucket).groupBy(*keys, "_bucket")
             .agg(F.min_by(packed, F.struct(*order)).alias("_first")))
    carry = first.withColumn("_carry", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_bucket")))
    joined = rows.join(carry.drop("_first"), [*keys, "_bucket"], "left")
    nxt = F.when(F.col("_last"), F.col("_carry")).otherwise(F.col("_next"))
    return joined.select(*df.columns, *[nxt[c].alias(prefix + c) for c in columns])


def last_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, n: int, bucket: Column,
                out: str) -> DataFrame:
    """Add ``out``: ``value`` of the last ``n`` rows up to and including this one, by ``order``, oldest first.

    Bucketed like ``previous_in_order``. The last ``n`` values before a bucket
    come from the key's last ``n`` buckets with rows, each of which passes on ``n`` values at most.
    ``value`` must not be null; wrap what may be null in a struct.
    """
    keys, order = list(keys), list(order)
    rows = df.withColumn("_bucket", bucket).withColumn("_v", value)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(1 - n, 0)
    rows = rows.withColumn("_inside", F.collect_list("_v").over(inside))
    backwards = Window.partitionBy(*keys, "_bucket").orderBy(*[F.col(c).desc() for c in order])
    ends = rows.withColumn("_end", F.row_number().over(backwards)).where(F.col("_end") == 1)
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(-n, -1)
    carry = ends.select(*keys, "_bucket", F.flatten(F.collect_list("_inside").over(before)).alias("_carry"))
    joined = rows.join(carry, [*keys, "_bucket"], "left")
    values = F.concat(F.coalesce("_carry", F.array().cast(rows.schema["_inside"].dataType)), "_inside")
    return joined.select(*df.columns, F.slice(values, F.greatest(F.size(values) - n, F.lit(0)) + 1, n).alias(out))
