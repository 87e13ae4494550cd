"""Materializing intermediate results on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from switchyard.session import checkpoint_root


def settle(df: DataFrame, *metrics: Column) -> tuple[DataFrame, tuple]:
    """Write ``df`` as a table below the shared checkpoint folder and read it back.

    This cuts the plan (an iteration's rounds stop growing it) and lets a
    small aggregate be read twice without computing it twice. ``metrics`` are
    aggregated by ``observe`` during the same write, so they cost no extra job;
    their values come back in the order given. The table is removed when the
    application ends.
    """
    spark = df.sparkSession
    path = shared_folder(spark, "settled")
    observation = Observation()
    if metrics:
        df = df.observe(observation, *(metric.alias(f"metric_{i}") for i, metric in enumerate(metrics)))
    df.write.parquet(path)
    values = tuple(observation.get[f"metric_{i}"] for i in range(len(metrics))) if metrics else ()
    return spark.read.schema(df.schema).parquet(path), values


def shared_folder(spark: SparkSession, kind: str) -> str:
    """A new path below the shared checkpoint folder; what is written there is removed when the driver exits."""
    path = f"{checkpoint_root(spark)}/{kind}/{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    files.mkdirs(folder.getParent())
    files.deleteOnExit(folder)
    return path
