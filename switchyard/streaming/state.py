"""What a stream has saved: its state, read from the checkpoint while it is stopped or runs.

    python -m switchyard.streaming.state /shared/checkpoints/turnstiles
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.session import build_session

# Spark's name for the operator that saves a streaming aggregate.
AGGREGATE = "stateStoreSave"


def operators(spark: SparkSession, checkpoint: str) -> dict[int, str]:
    """Name of each stateful operator by its number."""
    rows = spark.read.format("state-metadata").load(checkpoint).select("operatorId", "operatorName").distinct().collect()
    return {row["operatorId"]: row["operatorName"] for row in rows}


def saved_state(spark: SparkSession, checkpoint: str, operator: int) -> DataFrame:
    """Rows ``partition_id, key, value`` of one operator's state after the last finished batch."""
    return spark.read.format("statestore").option("operatorId", operator).load(checkpoint)


def state_by_partition(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Keys and bytes (as JSON text) that each partition of each operator's state holds.

    Operators whose state has several variables or join sides are left out.
    """
    sizes = None
    for number, name in operators(spark, checkpoint).items():
        if "join" in name.lower() or "transformWithState" in name:
            continue
        part = saved_state(spark, checkpoint, number).groupBy("partition_id").agg(
            F.count(F.lit(1)).alias("keys"), F.sum(F.octet_length(F.to_json(F.struct("key", "value")))).alias("bytes")).select(
            F.lit(number).alias("operator"), F.lit(name).alias("name"), "partition_id", "keys", "bytes")
        sizes = part if sizes is None else sizes.union(part)
    if sizes is None:
        raise ValueError(f"no readable state in {checkpoint}")
    return sizes


def saved_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The keys of a stream's running count and what it has counted, as columns of the key and ``count``."""
    number = next(number for number, name in operators(spark, checkpoint).items() if name == AGGREGATE)
    state = saved_state(spark, checkpoint, number)
    return state.select("key.*", F.col(f"value.{state.schema['value'].dataType.names[-1]}").alias("count"))


if __name__ == "__main__":
    sizes = state_by_partition(build_session("stream-state"), sys.argv[1]).orderBy("operator", "partition_id")
    sizes.show(sizes.count(), truncate=False)
