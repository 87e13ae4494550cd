"""Weather jobs: the current reading for the board and an hourly summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.time import hour_start_of_millis
from switchyard.functions.transit import DEFAULT_STATUS, DEFAULT_TEMPERATURE
from switchyard.operators.messages import LOG_ORDER, ordering
from switchyard.sources.tables import WEATHER_READINGS, read_messages


def valid_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with both a temperature and a status, once per message."""
    rows = read_messages(spark, base_dir, WEATHER_READINGS, ["timestamp", "key_timestamp", "temperature", "status"])
    return rows.where(F.col("temperature").isNotNull() & F.col("status").isNotNull())


def current_weather_of(readings: DataFrame) -> DataFrame:
    """One row: the latest valid reading by log order, or 70.0 and sunny before any.

    A global aggregate always yields exactly one row, so the default needs no
    second table.
    """
    latest = readings.agg(F.max_by(F.struct("temperature", "status"), ordering(*LOG_ORDER)).alias("_r"))
    return latest.select(
        F.coalesce(F.col("_r.temperature"), F.lit(DEFAULT_TEMPERATURE).cast("float")).alias("temperature"),
        F.coalesce(F.col("_r.status"), F.lit(DEFAULT_STATUS)).alias("status"),
    )


def current_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current weather for the board."""
    return current_weather_of(valid_readings(spark, base_dir))


def weather_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour: reading count, temperature range and mean, and the prevailing status.

    Status counts and temperature sums are gathered per (hour, status) first,
    then combined per hour, so one pass and one shuffle serve both.
    """
    rows = valid_readings(spark, base_dir).withColumn("hour", hour_start_of_millis(F.col("key_timestamp")))
    per_status = rows.groupBy("hour", "status").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("temperature").cast("double")).alias("_sum"),
        F.min("temperature").alias("_min"), F.max("temperature").alias("_max"))
    per_hour = per_status.groupBy("hour").agg(
        F.sum("_n").alias("n"), F.sum("_sum").alias("_sum"), F.min("_min").alias("min_temp"),
        F.max("_max").alias("max_temp"),
        # Most frequent status; ties go to the smallest text.
        F.min_by("status", F.struct(-F.col("_n"), F.col("status"))).alias("top_status"))
    return per_hour.select("hour", "n", (F.col("_sum") / F.col("n")).alias("avg_temp"), "min_temp", "max_temp",
                           "top_status")
