"""Ridership jobs: expected entries from monthly averages and the hourly curve,
seed checks, and a forecast learned from observed entries.

The estimate is one row per station and five-minute step; steps are generated
per station row with ``sequence``, so the work spreads with the stations and
needs no product of two tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.time import MS_PER_HOUR, utc_date, utc_date_of_millis, utc_day_type, utc_hour_of_day
from switchyard.functions.transit import LINES, daily_ridership, expected_entries, flag
from switchyard.operators.materialize import settle
from switchyard.operators.messages import with_file_order
from switchyard.sources.tables import (
    RIDERSHIP_CURVE,
    RIDERSHIP_SEED,
    STOPS,
    TURNSTILE_ENTRIES,
    read_messages,
    read_table,
)

WEEK_START = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
WEEK_END = dt.datetime(2026, 5, 11, tzinfo=dt.timezone.utc)
STEP_SECONDS = 300


def _first_by_file_order(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    ordered = with_file_order(df)
    picked = ordered.groupBy(key).agg(F.min_by(F.struct(*columns), "_file_pos").alias("_r"))
    return picked.select(key, "_r.*")


def line_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ``(line, station_id)`` over true line flags; two flags count for both lines."""
    rows = read_table(spark, base_dir, STOPS)
    pairs = rows.select("station_id", F.explode(F.array_compact(F.array(
        *[F.when(flag(name), F.lit(name)) for name in LINES]))).alias("line"))
    return pairs.distinct()


def hour_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """First curve row per hour of day in stored order; at most 24 rows."""
    curve = read_table(spark, base_dir, RIDERSHIP_CURVE).where(F.col("hour").between(0, 23))
    return _first_by_file_order(curve, "hour", ["ridership_ratio"])


def seed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """First seed row per station in stored order."""
    seed = read_table(spark, base_dir, RIDERSHIP_SEED)
    return _first_by_file_order(seed, "station_id",
                                ["avg_weekday_rides", "avg_saturday_rides", "avg_sunday_holiday_rides"])


def estimate_of(stations: DataFrame, seed: DataFrame, curve: DataFrame, start: dt.datetime, end: dt.datetime,
                step_seconds: int) -> DataFrame:
    """Expected entries per station and step in ``[start, end)``; null without seed or curve row."""
    n_steps = max(0, int(((end - start).total_seconds() + step_seconds - 1) // step_seconds))
    start_ms = int(start.timestamp() * 1000)
    with_seed = stations.join(seed, "station_id", "left")
    steps = with_seed.select(
        "line", "station_id", "avg_weekday_rides", "avg_saturday_rides", "avg_sunday_holiday_rides",
        F.explode(F.sequence(F.lit(0), F.lit(n_steps - 1))).alias("_k"),
    ) if n_steps > 0 else with_seed.limit(0).withColumn("_k", F.lit(0))
    timed = steps.withColumn("ts", F.timestamp_millis(F.lit(start_ms) + F.col("_k") * F.lit(step_seconds * 1000)))
    timed = timed.withColumn("hour", utc_hour_of_day(F.col("ts")))
    # The curve has one row per hour of day, so broadcasting it is bounded.
    rated = timed.join(F.broadcast(curve), "hour", "left")
    daily = daily_ridership(utc_date(F.col("ts")), F.col("avg_weekday_rides"), F.col("avg_saturday_rides"),
                            F.col("avg_sunday_holiday_rides"))
    return rated.select("line", "station_id", "ts",
                        expected_entries(daily, F.col("ridership_ratio"), step_seconds).alias("entries"))


def ridership_estimate(spark: SparkSession, base_dir: str, start: dt.datetime = WEEK_START,
                       end: dt.datetime = WEEK_END, step_seconds: int = STEP_SECONDS) -> DataFrame:
    """Expected turnstile entries for every line station and step of the week."""
    return estimate_of(line_stations(spark, base_dir), seed_rows(spark, base_dir), hour_curve(spark, base_dir),
                       start, end, step_seconds)


def seed_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations listed more than once in the seed, with the spread of their weekday averages."""
    seed = read_table(spark, base_dir, RIDERSHIP_SEED)
    grouped = seed.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("avg_weekday_rides").alias("n_distinct_weekday"),
        F.min("avg_weekday_rides").alias("min_weekday"),
        F.max("avg_weekday_rides").alias("max_weekday"),
    )
    return grouped.where(F.col("n_rows") > 1)


def ridership_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly entries per station for the week after the observed history.

    Each station's forecast for an hour is its observed mean for that day type
    and hour of day, where an observed day without entries in that hour counts
    as zero. For stations without any history, and day types that were not
    observed, the seed average for the day type times the curve ratio stands in.
    """
    rows = read_messages(spark, base_dir, TURNSTILE_ENTRIES, ["key_timestamp", "station_id"])
    # Hourly counts per station are small; written once, every later step reads them.
    hourly, _ = settle(rows.groupBy("station_id", F.floor(F.col("key_timestamp") / MS_PER_HOUR).alias("_h")).agg(
        F.count(F.lit(1)).alias("n")))
    dated = hourly.select("station_id", "n", (F.col("_h") * MS_PER_HOUR).alias("_ms"))
    dated = dated.withColumn("_day", utc_date_of_millis(F.col("_ms"))).withColumn(
        "_type", utc_day_type(F.col("_day"))).withColumn("_hod", F.pmod(F.col("_ms") / MS_PER_HOUR, 24).cast("int"))
    # Days of each type in the history, including days a station had no entries.
    days = dated.select("_day", "_type").distinct().groupBy("_type").agg(F.count(F.lit(1)).alias("_days"))
    profile = (dated.groupBy("station_id", "_type", "_hod").agg(F.sum("n").alias("_sum"))
               .join(F.broadcast(days), "_type")
               .select("station_id", "_type", "_hod", (F.col("_sum") / F.col("_days")).alias("observed")))
    last_day = dated.agg(F.max("_day")).scalar()
    stations = hourly.select("station_id").distinct().unionByName(
        seed_rows(spark, base_dir).select("station_id")).distinct()
    hours = stations.select("station_id", F.explode(F.sequence(F.lit(1), F.lit(7 * 24))).alias("_i"))
    hours = hours.select("station_id", F.timestamp_millis(
        (F.unix_date(last_day).cast("long") + 1) * 86_400_000 + (F.col("_i") - 1) * MS_PER_HOUR).alias("hour"))
    hours = hours.withColumn("_type", utc_day_type(utc_date(F.col("hour")))).withColumn(
        "_hod", utc_hour_of_day(F.col("hour")))
    seed = seed_rows(spark, base_dir)
    curve = hour_curve(spark, base_dir).withColumnRenamed("hour", "_hod")
    prior = (F.when(F.col("_type") == "saturday", F.col("avg_saturday_rides"))
             .when(F.col("_type") == "sunday", F.col("avg_sunday_holiday_rides"))
             .otherwise(F.col("avg_weekday_rides")) * F.col("ridership_ratio"))
    seen = hourly.select("station_id", F.lit(True).alias("_seen")).distinct()
    observed = F.when(F.col("_seen") & F.col("_observed_days").isNotNull(), F.coalesce("observed", F.lit(0.0)))
    joined = (hours.join(profile, ["station_id", "_type", "_hod"], "left").join(seen, "station_id", "left")
              .join(F.broadcast(days.withColumnRenamed("_days", "_observed_days")), "_type", "left")
              .join(seed, "station_id", "left").join(F.broadcast(curve), "_hod", "left"))
    return joined.select(
        "station_id", "hour",
        F.coalesce(observed, prior).alias("forecast_entries"),
        F.when(observed.isNotNull(), "history").when(prior.isNotNull(), "seed").alias("basis"),
    )
