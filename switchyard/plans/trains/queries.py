"""Train arrival jobs: movements, platform occupancy, headways, runs and incidents.

Sequence jobs order each train's or platform's arrivals with a window. A train
is at one station at a time and a platform serves trains one after another,
so each window partition is bounded by time and service frequency, not by the
size of the topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.time import millis_to_timestamp, utc_date_of_millis
from switchyard.functions.transit import normalized_direction, status_label
from switchyard.operators.materialize import settle
from switchyard.operators.messages import latest_by_key, ordering
from switchyard.operators.sequences import previous_in_order, running_max, running_sum
from switchyard.plans.stations.queries import route_next_stop
from switchyard.sources.tables import ARRIVALS, TURNSTILE_ENTRIES, read_messages

ARRIVALS_PATTERN = r"^transit\.station\.arrivals\..+"
# Order of one train's or one platform's arrivals: key time, then log position.
ARRIVAL_ORDER = ("key_timestamp", "timestamp", "topic", "partition", "offset")
RUN_GAP_MS = 30 * 60 * 1000


ARRIVAL_COLUMNS = ["timestamp", "key_timestamp", "station_id", "train_id", "direction", "line", "train_status",
                   "prev_station_id", "prev_direction"]
MOVEMENT_INPUT = ["timestamp", "line", "station_id", "direction", "train_id", "train_status", "prev_station_id",
                  "prev_direction"]


def arrivals(spark: SparkSession, base_dir: str, columns: list[str] = ARRIVAL_COLUMNS) -> DataFrame:
    """Arrival messages once each, with the envelope id and ``columns``."""
    return read_messages(spark, base_dir, ARRIVALS, columns)


# ---------------------------------------------------------------- movements and platforms

def movements_of(arrival_rows: DataFrame) -> DataFrame:
    """Each arrival as a departure (phase 0) from its previous platform, when
    both ``prev_*`` fields are set, and an arrival (phase 1) at its new one."""
    departure = F.struct(
        F.lit(0).alias("phase"), F.col("line"), F.col("prev_station_id").alias("station_id"),
        normalized_direction(F.col("prev_direction")).alias("direction"),
        F.lit(None).cast("string").alias("train_id"), F.lit(None).cast("string").alias("train_status"),
        (F.col("prev_station_id").isNotNull() & F.col("prev_direction").isNotNull()).alias("_keep"))
    arrival = F.struct(
        F.lit(1).alias("phase"), F.col("line"), F.col("station_id"),
        normalized_direction(F.col("direction")).alias("direction"),
        F.col("train_id"), F.col("train_status"), F.lit(True).alias("_keep"))
    moves = arrival_rows.select("topic", "partition", "offset", "timestamp",
                                F.inline(F.array(departure, arrival)))
    return moves.where(F.col("_keep")).drop("_keep")


def arrival_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures and arrivals derived from every arrival message."""
    return movements_of(arrivals(spark, base_dir, MOVEMENT_INPUT))


def occupancy_of(moves: DataFrame) -> DataFrame:
    """The last movement per platform decides: a train stands there, or nobody.

    The departure row stays in the aggregate, so a late, older arrival can
    never bring a cleared platform's train back.
    """
    last = latest_by_key(moves, ["line", "station_id", "direction"],
                         ["timestamp", "topic", "partition", "offset", "phase"],
                         ["phase", "train_id", "train_status"])
    return last.where(F.col("phase") == 1).select("line", "station_id", "direction", "train_id", "train_status")


def platform_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which train stands at each platform."""
    return occupancy_of(movements_of(arrivals(spark, base_dir, MOVEMENT_INPUT)))


def platform_headways(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time between consecutive trains at each platform, in seconds."""
    rows = arrivals(spark, base_dir, ["timestamp", "key_timestamp", "line", "station_id", "direction"]).withColumn(
        "direction", normalized_direction(F.col("direction")))
    platform = ["line", "station_id", "direction"]
    paired = previous_in_order(rows, platform, ARRIVAL_ORDER, ["key_timestamp"], hour_bucket())
    gaps = paired.select(*platform, ((F.col("key_timestamp") - F.col("prev_key_timestamp")) / 1000.0)
                         .alias("headway_s"))
    return gaps.groupBy(*platform).agg(
        F.count(F.lit(1)).alias("n_arrivals"),
        F.avg("headway_s").alias("avg_headway_s"),
        F.min("headway_s").alias("min_headway_s"),
        F.max("headway_s").alias("max_headway_s"),
    )


def hour_bucket() -> Column:
    """Bucket of an arrival's key time; it never decreases along ``ARRIVAL_ORDER``."""
    return F.floor(F.col("key_timestamp") / F.lit(3_600_000))


# ---------------------------------------------------------------- trains

def segment_travel_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Travel time between consecutive stations, per line and segment."""
    return segment_times_of(arrivals(spark, base_dir, ["timestamp", "key_timestamp", "train_id", "line", "station_id",
                                                       "prev_station_id"]))


def segment_times_of(rows: DataFrame) -> DataFrame:
    paired = previous_in_order(rows, ["train_id"], ARRIVAL_ORDER, ["station_id", "key_timestamp"], hour_bucket(),
                               prefix="_before_")
    matched = paired.where(F.col("prev_station_id") == F.col("_before_station_id"))
    travel = matched.select(
        "line", F.col("prev_station_id").alias("from_station_id"), F.col("station_id").alias("to_station_id"),
        ((F.col("key_timestamp") - F.col("_before_key_timestamp")) / 1000.0).alias("travel_s"))
    return travel.groupBy("line", "from_station_id", "to_station_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("travel_s").alias("avg_s"), F.max("travel_s").alias("max_s"))


POSITION_INPUT = ["timestamp", "key_timestamp", "train_id", "line", "station_id", "direction", "train_status"]


def latest_positions_of(arrival_rows: DataFrame) -> DataFrame:
    last = arrival_rows.groupBy("train_id").agg(
        F.max_by(F.struct("line", "station_id", "direction", "train_status", "key_timestamp"),
                 ordering(*ARRIVAL_ORDER)).alias("_last"))
    return last.select(
        "train_id", "_last.line", "_last.station_id",
        normalized_direction(F.col("_last.direction")).alias("direction"),
        "_last.train_status", millis_to_timestamp(F.col("_last.key_timestamp")).alias("seen_at"))


def train_latest_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where and in what status each train was last seen."""
    return latest_positions_of(arrivals(spark, base_dir, POSITION_INPUT))


def next_train_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each train goes next, how long that usually takes, and its status as riders see it.

    The narrow arrival rows are written once and read for positions and for travel times.
    """
    rows, _ = settle(arrivals(spark, base_dir, [*POSITION_INPUT, "prev_station_id"]))
    moves = route_next_stop(spark, base_dir)
    times = segment_times_of(rows).select(
        "line", F.col("from_station_id").alias("station_id"), F.col("to_station_id").alias("next_station_id"),
        F.col("avg_s").alias("travel_s"))
    heading = latest_positions_of(rows).join(moves, ["line", "station_id", "direction"], "left")
    return heading.join(times, ["line", "station_id", "next_station_id"], "left").select(
        "train_id", "line", "station_id", "seen_at", status_label(F.col("train_status")).alias("status"),
        "next_station_id", "next_direction", "travel_s")


def riders_per_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Riders who entered a station since the train before, for every train arrival.

    Entries are counted per station and time, and meet the arrivals in one
    order, where a running sum gives the riders up to each arrival; the
    difference to the previous arrival's sum is its own. Both steps are bucketed by hour, so a busy
    station spreads over many tasks and no entry is paired with an arrival.
    """
    entries = read_messages(spark, base_dir, TURNSTILE_ENTRIES, ["station_id", "key_timestamp"])
    entered = entries.groupBy("station_id", "key_timestamp").agg(F.count(F.lit(1)).alias("entered"))
    trains = arrivals(spark, base_dir, ["timestamp", "key_timestamp", "station_id", "train_id", "line"])
    both, _ = settle(trains.withColumn("is_train", F.lit(True)).unionByName(entered, allowMissingColumns=True)
                     .fillna({"is_train": False, "entered": 0}))
    summed = running_sum(both, ["station_id"], ["key_timestamp", "is_train"], F.col("entered"), hour_bucket(), "so_far")
    arrived, _ = settle(summed.where("is_train"))
    paired = previous_in_order(arrived, ["station_id"], ARRIVAL_ORDER, ["so_far"], hour_bucket())
    return paired.select(
        "topic", "partition", "offset", "station_id", "train_id", "line",
        millis_to_timestamp(F.col("key_timestamp")).alias("arrived_at"),
        (F.col("so_far") - F.coalesce("prev_so_far", F.lit(0))).alias("riders"))


def line_service_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trains per line by the status of their latest report."""
    latest = latest_positions_of(arrivals(spark, base_dir, POSITION_INPUT))
    status = F.col("train_status")
    return latest.groupBy("line").agg(
        F.count(F.lit(1)).alias("n_trains"),
        F.count_if(status == "in_service").alias("n_in_service"),
        F.count_if(status == "out_of_service").alias("n_out_of_service"),
        F.count_if(status == "broken_down").alias("n_broken_down"),
    )


def train_runs_sessionized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each train's arrivals split into runs at gaps of more than thirty minutes.

    The narrow arrival rows are written once; a run starts where the gap to
    the train's previous arrival exceeds the limit, and every row belongs to
    the latest start at or before it. Both steps are bucketed by hour, so a
    busy train spreads over many tasks.
    """
    rows, _ = settle(arrivals(spark, base_dir, ["timestamp", "key_timestamp", "train_id", "station_id"]))
    paired = previous_in_order(rows, ["train_id"], ARRIVAL_ORDER, ["key_timestamp"], hour_bucket())
    gap = F.col("key_timestamp") - F.col("prev_key_timestamp")
    flagged = paired.withColumn("_start", F.when(F.col("prev_key_timestamp").isNull() | (gap > RUN_GAP_MS),
                                                 F.col("key_timestamp")))
    runs = running_max(flagged, ["train_id"], ARRIVAL_ORDER, F.col("_start"), hour_bucket(), "_run")
    summary = runs.groupBy("train_id", "_run").agg(
        F.min("key_timestamp").alias("_first"), F.max("key_timestamp").alias("_last"),
        F.count(F.lit(1)).alias("n_arrivals"), F.count_distinct("station_id").alias("n_stations"))
    return summary.select("train_id", millis_to_timestamp(F.col("_first")).alias("run_start"),
                          millis_to_timestamp(F.col("_last")).alias("run_end"), "n_arrivals", "n_stations")


def train_status_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each unbroken run of broken-down reports of a train.

    A broken-down report belongs to the incident that follows the train's
    last other report before it, found as a bucketed running maximum of that
    report's position in the order.
    """
    rows, _ = settle(arrivals(spark, base_dir, ["timestamp", "key_timestamp", "train_id", "station_id",
                                                "train_status"]))
    return incidents_of(rows, ["key_timestamp", "station_id"]).select(
        "train_id", millis_to_timestamp(F.col("first.key_timestamp")).alias("started_at"),
        millis_to_timestamp(F.col("last_key_timestamp")).alias("ended_at"),
        F.col("first.station_id").alias("station_id"), "n_arrivals")


def incidents_of(rows: DataFrame, first_columns: list[str]) -> DataFrame:
    """One row per incident, with ``first_columns`` of its first report as the struct ``first``."""
    broken = F.coalesce(F.col("train_status") == "broken_down", F.lit(False))
    position = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    marked = running_max(rows.withColumn("_broken", broken), ["train_id"], ARRIVAL_ORDER,
                         F.when(~broken, position), hour_bucket(), "_island")
    return marked.where("_broken").groupBy("train_id", "_island").agg(
        F.min_by(F.struct(*first_columns), ordering(*ARRIVAL_ORDER)).alias("first"),
        F.max_by("key_timestamp", ordering(*ARRIVAL_ORDER)).alias("last_key_timestamp"),
        F.count(F.lit(1)).alias("n_arrivals")).drop("_island")


# Later than any message, for riders who still wait.
END_OF_TIME_MS = 2 ** 53


def breakdown_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each breakdown cost riders: the wait for the next train in service, and who came meanwhile.

    Arrivals, incidents and entries are written once in narrow form. The
    next train is a running extreme backwards in time over a platform's trains
    and incidents; the riders are the difference of two running sums of the
    station's entries. Both are bucketed by hour, so a busy station spreads
    over tasks.
    """
    rows, _ = settle(arrivals(spark, base_dir, ["timestamp", "key_timestamp", "train_id", "station_id", "line",
                                                "train_status"]))
    incidents = incidents_of(rows, ["topic", "partition", "offset", "station_id", "line", "key_timestamp"]).select(
        "train_id", "first.*")
    waits, _ = settle(with_next_train(incidents, rows))
    entries = read_messages(spark, base_dir, TURNSTILE_ENTRIES, ["station_id", "key_timestamp"])
    riders = riders_between(waits, entries)
    started, next_train = F.col("key_timestamp"), F.col("next_key_timestamp")
    return waits.join(riders, ["topic", "partition", "offset"], "left").select(
        "topic", "partition", "offset", "train_id", "station_id", "line",
        millis_to_timestamp(started).alias("started_at"), millis_to_timestamp(next_train).alias("next_train_at"),
        ((next_train - started) / 1000.0).alias("wait_s"), F.coalesce("riders", F.lit(0)).alias("riders"))


def with_next_train(incidents: DataFrame, arrival_rows: DataFrame) -> DataFrame:
    """Add ``next_key_timestamp``: when the next train in service came to the incident's station on its line."""
    platform = ["station_id", "line"]
    trains = arrival_rows.where((F.col("train_status") == "in_service") & F.col("station_id").isNotNull()
                                & F.col("line").isNotNull()).select(*platform, "key_timestamp").distinct()
    both, _ = settle(incidents.withColumn("is_train", F.lit(False)).unionByName(
        trains.withColumn("is_train", F.lit(True)), allowMissingColumns=True).withColumn("until_end", -F.col("key_timestamp")))
    # Backwards in time; an incident comes before a train of the same moment, which therefore isn't its next.
    following = running_max(both, platform, ["until_end", "is_train"], F.when(F.col("is_train"), F.col("until_end")),
                            F.floor(F.col("until_end") / F.lit(3_600_000)), "next_until_end")
    return following.where(~F.col("is_train")).select(*incidents.columns, (-F.col("next_until_end")).alias("next_key_timestamp"))


def riders_between(waits: DataFrame, entries: DataFrame) -> DataFrame:
    """Riders who entered after each incident's start and up to its next train, by the incident's message id.

    Incidents without a station have no row.
    """
    entered = entries.where(F.col("station_id").isNotNull()).groupBy("station_id", "key_timestamp").agg(
        F.count(F.lit(1)).alias("entered"))
    ends = F.array("key_timestamp", F.coalesce("next_key_timestamp", F.lit(END_OF_TIME_MS)))
    marks = waits.where(F.col("station_id").isNotNull()).select(
        "topic", "partition", "offset", "station_id", F.explode(ends).alias("key_timestamp"), F.lit(True).alias("is_mark"))
    both, _ = settle(marks.unionByName(entered, allowMissingColumns=True).fillna({"is_mark": False, "entered": 0}))
    summed = running_sum(both, ["station_id"], ["key_timestamp", "is_mark"], F.col("entered"), hour_bucket(), "so_far")
    return summed.where("is_mark").groupBy("topic", "partition", "offset").agg(
        (F.max("so_far") - F.min("so_far")).alias("riders"))


# ---------------------------------------------------------------- topics

def arrivals_per_topic_of(arrival_rows: DataFrame) -> DataFrame:
    family = arrival_rows.where(F.col("topic").rlike(ARRIVALS_PATTERN))
    return family.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct("station_id").alias("n_stations"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def arrivals_per_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary of every topic of the station arrivals family."""
    return arrivals_per_topic_of(arrivals(spark, base_dir, ["timestamp", "station_id"]))


LANDING_COLUMNS = ["topic", "partition", "offset", "event_time", "event_date", "station_id", "train_id",
                   "direction", "line", "train_status", "prev_station_id", "prev_direction"]


def landing_rows_of(arrival_rows: DataFrame) -> DataFrame:
    """Arrival messages shaped for the date-partitioned landing table."""
    return arrival_rows.select(
        "topic", "partition", "offset",
        millis_to_timestamp(F.col("key_timestamp")).alias("event_time"),
        utc_date_of_millis(F.col("key_timestamp")).alias("event_date"),
        "station_id", "train_id", "direction", "line", "train_status", "prev_station_id", "prev_direction")


def arrivals_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival messages, once each, as they land in the date-partitioned table."""
    return landing_rows_of(arrivals(spark, base_dir))


def approx_distinct_trains_per_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct trains per station and day (HyperLogLog++, 1% standard error)."""
    rows = arrivals(spark, base_dir, ["key_timestamp", "station_id", "train_id"])
    return rows.groupBy("station_id", utc_date_of_millis(F.col("key_timestamp")).alias("day")).agg(
        F.approx_count_distinct("train_id", 0.01).cast("double").alias("approx_trains"))
