"""Turnstile jobs: running totals, time windows, daily rankings and comparisons.

Turnstile traffic is the largest topic and one station carries a large share
of it. Every job counts per station (or per key time) with a partial
aggregate before any shuffle, so the hot station moves as one row per map
task, and only the small aggregates meet the station list, the seed or the
weather readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.functions.time import (
    MS_PER_HOUR,
    hour_start_of_millis,
    millis_to_timestamp,
    utc_date_of_millis,
    utc_day_type,
    utc_hour_of_day_millis,
)
from switchyard.functions.transit import DEFAULT_STATUS
from switchyard.operators.materialize import settle
from switchyard.operators.messages import LOG_ORDER, latest_by_key, with_file_order
from switchyard.operators.sequences import latest_at_or_before
from switchyard.plans.ridership.queries import ridership_estimate
from switchyard.plans.stations.queries import line_membership_of, stops
from switchyard.sources.tables import (
    RIDERSHIP_CURVE,
    RIDERSHIP_SEED,
    TURNSTILE_ENTRIES,
    WEATHER_READINGS,
    read_messages,
    read_table,
)

WINDOW_MS = 15 * 60 * 1000


def entries(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """Turnstile messages once each, with the envelope id and ``columns``."""
    return read_messages(spark, base_dir, TURNSTILE_ENTRIES, columns)


def station_totals_of(entry_rows: DataFrame) -> DataFrame:
    """All-time entry count per station, named as published (``STATION_ID, COUNT``)."""
    return entry_rows.groupBy(F.col("station_id").alias("STATION_ID")).agg(F.count(F.lit(1)).alias("COUNT"))


def turnstile_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running all-time entry count per station."""
    return station_totals_of(entries(spark, base_dir, ["station_id"]))


def table_count_of(entry_rows: DataFrame) -> DataFrame:
    """Counts with the topic read as a table keyed by message key: one survivor per key."""
    survivors = latest_by_key(entry_rows, ["key_timestamp"], LOG_ORDER, ["station_id"])
    return station_totals_of(survivors)


def turnstile_table_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries per station when only the latest message per millisecond key survives."""
    return table_count_of(entries(spark, base_dir, ["timestamp", "key_timestamp", "station_id"]))


def table_count_changes_of(entry_rows: DataFrame) -> DataFrame:
    """Each change of the table count, where the messages of each UTC minute arrive together.

    A key's message takes the place of the one before: its station gains an
    entry and the earlier message's station loses one. Only the last
    message of a key and minute matters, which is all that is shuffled.
    """
    minute = F.date_trunc("minute", "timestamp")
    last = latest_by_key(entry_rows.withColumn("minute", minute), ["key_timestamp", "minute"], LOG_ORDER, ["station_id"])
    by_key = Window.partitionBy("key_timestamp").orderBy("minute")
    rows = last.select("minute", "station_id", F.lag("station_id").over(by_key).alias("replaced"), F.row_number().over(by_key).alias("nth"))
    moves = rows.select("minute", F.inline(F.array(*[
        F.struct(F.col(station).alias("STATION_ID"), F.lit(change).alias("change"), (F.col("nth") > since).alias("counts"))
        for station, change, since in (("station_id", 1, 0), ("replaced", -1, 1))]))).where("counts")
    changes = moves.groupBy("minute", "STATION_ID").agg(F.sum("change").alias("change")).where("change != 0")
    so_far = Window.partitionBy("STATION_ID").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("minute", "STATION_ID", F.sum("change").over(so_far).alias("COUNT"))


def turnstile_totals_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's total whenever it changes, with replaced entries taken out again."""
    return table_count_changes_of(entries(spark, base_dir, ["timestamp", "key_timestamp", "station_id"]))


def hourly_station_entries_of(entry_rows: DataFrame) -> DataFrame:
    return entry_rows.groupBy("station_id", hour_start_of_millis(F.col("key_timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("entries"))


def hourly_station_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries per station and event-time hour."""
    return hourly_station_entries_of(entries(spark, base_dir, ["key_timestamp", "station_id"]))


def window_counts_of(entry_rows: DataFrame) -> DataFrame:
    start = F.floor(F.col("key_timestamp") / F.lit(WINDOW_MS)) * F.lit(WINDOW_MS)
    counts = entry_rows.groupBy("station_id", start.alias("_start")).agg(F.count(F.lit(1)).alias("entries"))
    return counts.select("station_id", millis_to_timestamp(F.col("_start")).alias("window_start"),
                         millis_to_timestamp(F.col("_start") + WINDOW_MS).alias("window_end"), "entries")


def turnstile_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries per station in fifteen-minute event-time windows, late messages included."""
    return window_counts_of(entries(spark, base_dir, ["key_timestamp", "station_id"]))


def busiest_stations_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten stations by entries for each day."""
    daily = entries(spark, base_dir, ["key_timestamp", "station_id"]).groupBy(
        utc_date_of_millis(F.col("key_timestamp")).alias("day"), "station_id").agg(
        F.count(F.lit(1)).alias("entries"))
    ranked = daily.withColumn("rank", F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("entries"), "station_id")).cast("int"))
    return ranked.where(F.col("rank") <= 10).select("day", "rank", "station_id", "entries")


def daily_entries_by_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily entries per line; a transfer station counts in full on each of its lines."""
    per_station = entries(spark, base_dir, ["key_timestamp", "station_id"]).groupBy(
        "station_id", utc_date_of_millis(F.col("key_timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("entries"))
    lines = line_membership_of(stops(spark, base_dir)).select("line", "station_id").distinct()
    joined = per_station.join(lines, "station_id")
    return joined.groupBy("line", "day").agg(F.sum("entries").alias("entries"))


def station_name_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported station names that differ from the station list, and whether only in case or spacing."""
    reported = (entries(spark, base_dir, ["station_id", "station_name"])
                .groupBy("station_id", F.col("station_name").alias("reported_name"))
                .agg(F.count(F.lit(1)).alias("n_messages")))
    stop_rows = stops(spark, base_dir)
    known = stop_rows.select("station_id").distinct()
    names = stop_rows.where(F.col("station_name").isNotNull()).select(
        "station_id", F.col("station_name").alias("reported_name")).distinct()
    normalized = names.select("station_id", _fold(F.col("reported_name")).alias("_norm")).distinct()
    differing = reported.join(known, "station_id", "left_semi").join(names, ["station_id", "reported_name"],
                                                                       "left_anti")
    flagged = differing.withColumn("_norm", _fold(F.col("reported_name"))).join(
        normalized.withColumn("_hit", F.lit(True)), ["station_id", "_norm"], "left")
    return flagged.select("station_id", "reported_name", "n_messages",
                          F.coalesce(F.col("_hit"), F.lit(False)).alias("normalized_match"))


def _fold(name):
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def hour_curve_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed share of entries by hour of day beside the curve the estimate uses."""
    per_hour = entries(spark, base_dir, ["key_timestamp"]).groupBy(
        utc_hour_of_day_millis(F.col("key_timestamp")).alias("hour")).agg(F.count(F.lit(1)).alias("entries"))
    curve = first_curve_rows(spark, base_dir)
    # At most 24 hours of day on each side: the total is a window over 24 rows and the join is tiny.
    total = F.sum("entries").over(Window.partitionBy())
    joined = per_hour.join(F.broadcast(curve), "hour", "left")
    return joined.select("hour", "entries", (F.col("entries") / total).alias("observed_ratio"),
                         F.col("ridership_ratio").alias("curve_ratio"))


def first_curve_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curve's first row per hour in stored order, hours 0 to 23 only."""
    curve = with_file_order(read_table(spark, base_dir, RIDERSHIP_CURVE))
    first = curve.where(F.col("hour").between(0, 23)).groupBy("hour").agg(
        F.min_by("ridership_ratio", "_file_pos").alias("ridership_ratio"))
    return first


def first_seed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's first ridership seed row in stored order."""
    seed = with_file_order(read_table(spark, base_dir, RIDERSHIP_SEED))
    picked = seed.groupBy("station_id").agg(F.min_by(
        F.struct("avg_weekday_rides", "avg_saturday_rides", "avg_sunday_holiday_rides"), "_file_pos").alias("_s"))
    return picked.select("station_id", "_s.*")


def station_day_type_ridership(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed average daily entries per station and day type, beside the seed averages.

    Entries are counted per station and day once and that small table is
    written to shared storage; both the per-station sums and the number of
    days of each type read it, so the topic is scanned once.
    """
    rows = entries(spark, base_dir, ["key_timestamp", "station_id"]).withColumn(
        "_day", utc_date_of_millis(F.col("key_timestamp")))
    per_day, _ = settle(rows.groupBy("station_id", "_day").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "_type", utc_day_type(F.col("_day"))))
    types = ("weekday", "saturday", "sunday")
    # Days of each type among all messages, as one struct from the same per-day aggregate.
    days = per_day.select("_day", "_type").distinct().agg(
        F.struct(*[F.count_if(F.col("_type") == t).alias(t) for t in types]).alias("d")).scalar()
    counts = per_day.groupBy("station_id").agg(
        *[F.sum(F.when(F.col("_type") == t, F.col("n")).otherwise(0)).alias(t) for t in types])
    observed = counts.select(
        "station_id",
        *[F.when(days[t] > 0, F.col(t) / days[t]).alias(f"obs_{t}") for t in types])
    seed = first_seed_rows(spark, base_dir)
    joined = observed.join(seed, "station_id", "left")
    return joined.select(
        "station_id", "obs_weekday", "obs_saturday", "obs_sunday",
        F.col("avg_weekday_rides").alias("seed_weekday"), F.col("avg_saturday_rides").alias("seed_saturday"),
        F.col("avg_sunday_holiday_rides").alias("seed_sunday"))


def entries_vs_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed hourly entries per station beside the estimate for the same hour."""
    actual = hourly_station_entries(spark, base_dir)
    estimate = ridership_estimate(spark, base_dir)
    hour = F.timestamp_millis(F.floor(F.unix_millis("ts") / F.lit(MS_PER_HOUR)) * F.lit(MS_PER_HOUR))
    expected = estimate.groupBy("station_id", hour.alias("hour")).agg(
        F.when(F.count("entries") == F.count(F.lit(1)), F.sum("entries")).alias("expected"))
    joined = actual.join(expected, ["station_id", "hour"], "full_outer")
    act = F.coalesce(F.col("entries"), F.lit(0))
    return joined.select(
        "station_id", "hour", act.alias("actual"), "expected",
        F.when(F.col("expected").isNotNull() & (F.col("expected") != 0),
               act / F.col("expected")).alias("ratio"))


def entries_by_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily entries split by the weather in force when each rider entered."""
    # Entries per key time and the last valid reading per key time are both
    # far smaller than their topics; each is written once and read by the lookup.
    per_key, _ = settle(entries(spark, base_dir, ["key_timestamp"]).groupBy("key_timestamp").agg(
        F.count(F.lit(1)).alias("n")))
    readings = (read_messages(spark, base_dir, WEATHER_READINGS,
                              ["timestamp", "key_timestamp", "temperature", "status"])
                .where(F.col("temperature").isNotNull() & F.col("status").isNotNull()))
    last_reading, _ = settle(readings.groupBy("key_timestamp").agg(
        F.max_by("status", F.struct(*LOG_ORDER)).alias("status")))
    matched = latest_at_or_before(per_key, "key_timestamp", last_reading, "key_timestamp", "status",
                                  ["key_timestamp"], MS_PER_HOUR, out="_status")
    labeled = matched.select(utc_date_of_millis(F.col("key_timestamp")).alias("day"),
                             F.coalesce(F.col("_status"), F.lit(DEFAULT_STATUS)).alias("status"), "n")
    return labeled.groupBy("day", "status").agg(F.sum("n").alias("entries"))


def approx_heavy_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty stations with the most entries.

    Counting per station is a partial aggregate whose output is one row per
    station, so the exact top twenty costs no more than a sketch would.
    """
    counts = entries(spark, base_dir, ["station_id"]).groupBy("station_id").agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.desc("_n"), "station_id").limit(20)
    return top.select("station_id", F.col("_n").cast("double").alias("approx_entries"))


def approx_hourly_entry_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of a station's hourly entries."""
    hourly = hourly_station_entries(spark, base_dir)
    summary = hourly.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_hours"), F.percentile_approx("entries", [0.5, 0.95], 10000).alias("_q"))
    return summary.select("station_id", "n_hours", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
