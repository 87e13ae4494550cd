"""Balance-risk jobs: decode the cache change feed and the risk scores, join
them on email, and summarize risk by customer birth year.

Every function named after a job takes ``(spark, base_dir)``, reads the landed
topics below ``base_dir`` and returns the job's result as a DataFrame. The
``*_of`` functions hold the logic on DataFrames, shared with the streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.time import utc_date
from switchyard.operators.decode import (
    customer_rows,
    decode_balance_tests,
    decode_change_feed,
    decode_risk_events,
)
from switchyard.operators.materialize import settle
from switchyard.operators.messages import LOG_ORDER, distinct_messages, first_per_key, latest_by_key, ordering
from switchyard.operators.sequences import last_values, next_in_order, previous_in_order, running_count, running_max
from switchyard.sources.tables import REDIS_CHANGES, RISK_EVENTS, read_table

MICROS_PER_DAY = 86_400_000_000.0


def decoded_changes(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """Decoded change messages, once per message id, with ``columns`` of the decoder."""
    return distinct_messages(decode_change_feed(read_table(spark, base_dir, REDIS_CHANGES)), columns)


def customers(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """Well-formed customer rows of the change feed, once per message."""
    rows = decoded_changes(spark, base_dir, [*columns, "reason"])
    return rows.where(F.col("reason").isNull()).drop("reason")


def decoded_risk(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """Decoded risk messages, once per message id, with ``columns`` of the decoder."""
    return distinct_messages(decode_risk_events(read_table(spark, base_dir, RISK_EVENTS)), columns)


# ---------------------------------------------------------------- decoding

def customer_birth_years_of(change_messages: DataFrame) -> DataFrame:
    """``email, birthYear`` for each well-formed customer change."""
    return customer_rows(change_messages).select("email", "birthYear")


def customer_birth_year_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer emails and birth years decoded from the change feed."""
    return customers(spark, base_dir, ["email", "birthYear"]).select("email", "birthYear")


def balance_test_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The step tests behind the risk scores, decoded from the change feed once per message."""
    tests = decode_balance_tests(read_table(spark, base_dir, REDIS_CHANGES))
    columns = ["token", "customer", "started_at", "test_time", "step_points"]
    return distinct_messages(tests, columns).select("partition", "offset", *columns)


def risk_scores_of(risk_events: DataFrame) -> DataFrame:
    """One ``customer, score`` row per risk message, bad ones included."""
    return decode_risk_events(risk_events).select("customer", "score")


def risk_score_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk messages decoded into customer and score, one row per message."""
    return decoded_risk(spark, base_dir, ["customer", "score"]).select("customer", "score")


def change_feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change messages that give no customer row, with the first failing check."""
    decoded = decoded_changes(spark, base_dir, ["reason"])
    return decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")


def risk_event_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk messages that do not decode cleanly, with the first failing check."""
    decoded = decoded_risk(spark, base_dir, ["reason"])
    return decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")


# ---------------------------------------------------------------- joins

def enrich_risk(scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner join of ``customer, score`` with ``email, birthYear`` on exact text.

    Every matching pair is a row, so a profile sent twice doubles its rows.
    Works on two streams (symmetric hash join) as well as on two tables.
    """
    joined = scores.join(profiles, scores["customer"] == profiles["email"], "inner")
    return joined.select("customer", "score", "email", "birthYear")


def risk_enrichment_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship: every risk score with the birth year of each matching profile."""
    return enrich_risk(risk_score_stream(spark, base_dir), customer_birth_year_stream(spark, base_dir))


def latest_profiles_of(change_messages: DataFrame) -> DataFrame:
    """Upsert table of customer profiles keyed by exact email; latest message wins."""
    return latest_profiles_from(customer_rows(change_messages))


PROFILE_FIELDS = ["timestamp", "customerName", "email", "phone", "birthDay", "birthYear"]


def latest_profiles_from(rows: DataFrame) -> DataFrame:
    """Upsert table keyed by exact email over customer rows; latest message wins."""
    rows = rows.withColumn("updated_at", F.col("timestamp"))
    latest = latest_by_key(rows, ["email"], LOG_ORDER,
                           ["customerName", "phone", "birthDay", "birthYear", "updated_at"])
    return latest.select("email", "customerName", "phone", "birthDay", "birthYear", "updated_at")


def latest_customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current profile per customer email."""
    return latest_profiles_from(customers(spark, base_dir, PROFILE_FIELDS))


def static_enrichment_from(decoded: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each decoded risk message joined once to the current profile table.

    Customers who are scored very often make for uneven joins, which adaptive
    execution splits when both sides were dealt out for the join alone; hence
    the profiles are a table of their own here, not the end of an aggregate.
    """
    profiles, _ = settle(profiles.select("email", "birthYear"))
    scored = decoded.where(F.col("customer").isNotNull())
    joined = scored.join(profiles, scored["customer"] == profiles["email"], "inner")
    return joined.drop("email")


def static_enrichment_of(risk_events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each risk message joined once to the current profile table."""
    return static_enrichment_from(decode_risk_events(risk_events), profiles).select(
        "partition", "offset", "timestamp", "customer", "score", "birthYear")


def risk_enrichment_static_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded-state enrichment: one row per risk message with a known email."""
    decoded = decoded_risk(spark, base_dir, ["customer", "score"])
    enriched = static_enrichment_from(decoded, latest_customer_profile(spark, base_dir))
    return enriched.select("partition", "offset", "customer", "score", "birthYear")


def customer_profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each profile with its validity interval (type-2 history)."""
    return profile_history_from(customers(spark, base_dir, PROFILE_FIELDS))


def profile_history_of(change_messages: DataFrame) -> DataFrame:
    return profile_history_from(customer_rows(change_messages))


def profile_history_from(rows: DataFrame) -> DataFrame:
    """Type-2 history over customer rows: a version starts where the profile changes.

    The customer rows are written once; each row is compared with the
    email's previous message, the starts are numbered and given the next
    start's time as ``valid_to``. All three steps are bucketed by day, so a
    customer with very many messages spreads over many tasks.
    """
    tracked = ["customerName", "phone", "birthDay"]
    day = F.floor(F.unix_millis(F.col("timestamp")) / F.lit(86_400_000))
    settled, _ = settle(rows.select("email", *LOG_ORDER, *tracked))
    paired = previous_in_order(settled, ["email"], LOG_ORDER, ["timestamp", *tracked], day)
    changed = F.col("prev_timestamp").isNull()
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.col("prev_" + c))
    starts, _ = settle(paired.where(changed).select("email", *LOG_ORDER, *tracked))
    numbered = running_count(starts, ["email"], LOG_ORDER, day, "version")
    closed = next_in_order(numbered, ["email"], LOG_ORDER, ["timestamp"], day)
    return closed.select(
        "email", F.col("version").cast("int").alias("version"), *tracked,
        F.col("timestamp").alias("valid_from"), F.col("next_timestamp").alias("valid_to"),
        F.col("next_timestamp").isNull().alias("is_current"))


# ---------------------------------------------------------------- summaries

def _score_stats(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Count, non-null count, sum, min and max of ``score`` per key."""
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("score").alias("n_scored"),
        F.sum(F.col("score").cast("double")).alias("sum_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def risk_by_birth_year_of(scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """Summary of the enriched stream by birth year, without materializing it.

    The join multiplies each customer's scores by the number of profile rows
    with that email and birth year. Aggregating both sides per email first
    gives the same counts, sums, minima and maxima, and no hot customer or
    repeated profile ever shuffles more than one row per map task.
    """
    per_customer = _score_stats(scores.where(F.col("customer").isNotNull()), ["customer"])
    per_profile = profiles.where(F.col("email").isNotNull()).groupBy("email", "birthYear").agg(
        F.count(F.lit(1)).alias("copies"))
    joined = per_customer.join(per_profile, per_customer["customer"] == per_profile["email"], "inner")
    summary = joined.groupBy("birthYear").agg(
        F.sum(F.col("n") * F.col("copies")).alias("n"),
        F.sum(F.col("n_scored") * F.col("copies")).alias("_n_scored"),
        F.sum(F.col("sum_score") * F.col("copies")).alias("_sum"),
        F.min("min_score").alias("min_score"),
        F.max("max_score").alias("max_score"),
    )
    return summary.select(
        "birthYear", "n",
        F.when(F.col("_n_scored") > 0, F.col("_sum") / F.col("_n_scored")).alias("avg_score"),
        "min_score", "max_score",
    )


def risk_by_birth_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of the enriched stream summarized by customer birth year."""
    return risk_by_birth_year_of(risk_score_stream(spark, base_dir), customer_birth_year_stream(spark, base_dir))


def latest_risk_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most recent score per customer, with message count and last time seen."""
    decoded = decoded_risk(spark, base_dir, ["timestamp", "customer", "score", "riskDate"]).where(
        F.col("customer").isNotNull())
    latest = decoded.groupBy("customer").agg(
        F.max_by(F.struct("score", "riskDate", "timestamp"), ordering(*LOG_ORDER)).alias("_last"),
        F.count(F.lit(1)).alias("n_messages"),
    )
    return latest.select("customer", "_last.score", "_last.riskDate", "n_messages",
                         F.col("_last.timestamp").alias("last_seen"))


def risk_score_running_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-customer score statistics over all risk messages."""
    return running_stats_from(decoded_risk(spark, base_dir, ["customer", "score"]))


def running_stats_of(risk_events: DataFrame) -> DataFrame:
    return running_stats_from(risk_scores_of(risk_events))


def running_stats_from(scores: DataFrame) -> DataFrame:
    """Message count and score statistics per non-null customer."""
    return scores.where(F.col("customer").isNotNull()).groupBy("customer").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count("score").alias("n_scored"),
        F.avg(F.col("score").cast("double")).alias("avg_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def customer_risk_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each customer's score rises or falls: first and last score, and the slope per day.

    The slope is that of the least-squares line through all scores over time,
    null when all have the same time.
    """
    scored = decoded_risk(spark, base_dir, ["timestamp", "customer", "score"]).where(
        F.col("customer").isNotNull() & F.col("score").isNotNull())
    time, score = F.unix_micros("timestamp").cast("double"), F.col("score").cast("double")
    trend = scored.groupBy("customer").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.min_by("score", ordering(*LOG_ORDER)).alias("first_score"),
        F.max_by("score", ordering(*LOG_ORDER)).alias("last_score"),
        F.covar_pop(score, time).alias("_together"), F.var_pop(time).alias("_spread"),
        (F.min("timestamp") < F.max("timestamp")).alias("_moves"))
    slope = F.when(F.col("_moves"), F.col("_together") / F.col("_spread") * F.lit(MICROS_PER_DAY))
    return trend.select("customer", "n_scored", "first_score", "last_score", slope.alias("slope_per_day"))


def risk_orphan_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with scores but no profile, so they never reach the join."""
    decoded = decoded_risk(spark, base_dir, ["timestamp", "customer"]).where(F.col("customer").isNotNull())
    per_customer = decoded.groupBy("customer").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    emails = customer_birth_year_stream(spark, base_dir).select("email").distinct()
    return per_customer.join(emails, per_customer["customer"] == emails["email"], "left_anti")


def customers_by_birth_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customer emails per birth year."""
    pairs = customer_birth_year_stream(spark, base_dir).select("birthYear", "email").distinct()
    return pairs.groupBy("birthYear").agg(F.count(F.lit(1)).alias("n_customers"))


def daily_risk_by_birth_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily average score per birth year over messages joined once to current profiles."""
    decoded = decoded_risk(spark, base_dir, ["timestamp", "customer", "score"]).where(
        F.col("customer").isNotNull())
    per_day = _score_stats(decoded.withColumn("day", utc_date(F.col("timestamp"))), ["day", "customer"])
    profiles = latest_customer_profile(spark, base_dir).select("email", "birthYear")
    joined = per_day.join(profiles, per_day["customer"] == profiles["email"], "inner")
    summary = joined.groupBy("day", "birthYear").agg(
        F.sum("n").alias("n"), F.sum("n_scored").alias("n_scored"), F.sum("sum_score").alias("_sum"))
    return summary.select(
        "day", "birthYear", "n", "n_scored",
        F.when(F.col("n_scored") > 0, F.col("_sum") / F.col("n_scored")).alias("avg_score"),
    )


def score_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per day and exact score value."""
    decoded = decoded_risk(spark, base_dir, ["timestamp", "score"]).where(F.col("score").isNotNull())
    return (decoded.groupBy(utc_date(F.col("timestamp")).alias("day"), "score")
            .agg(F.count(F.lit(1)).alias("n")))


def approx_distinct_customers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct customers scored per day (HyperLogLog++, 1% standard error)."""
    decoded = decoded_risk(spark, base_dir, ["timestamp", "customer"]).where(F.col("customer").isNotNull())
    return (decoded.groupBy(utc_date(F.col("timestamp")).alias("day"))
            .agg(F.approx_count_distinct("customer", 0.01).cast("double").alias("approx_customers")))


def approx_score_quantiles_by_birth_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of scores per birth year."""
    decoded = decoded_risk(spark, base_dir, ["customer", "score"])
    enriched = static_enrichment_from(decoded, latest_customer_profile(spark, base_dir))
    scored = enriched.where(F.col("score").isNotNull())
    summary = scored.groupBy("birthYear").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("score", [0.5, 0.9], 10000).alias("_q"),
    )
    return summary.select("birthYear", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def profiles_without_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with a profile who never received a risk score."""
    profiles = latest_customer_profile(spark, base_dir).select("email", "birthYear")
    scored = (risk_score_stream(spark, base_dir).where(F.col("customer").isNotNull())
              .select("customer").distinct())
    return profiles.join(scored, profiles["email"] == scored["customer"], "left_anti")


# Step tests that a balance-risk score rests on.
TESTS_PER_SCORE = 4


def risk_score_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The step tests that each risk score rests on: its customer's last four up to then.

    Every test first gets the list of the last four tests. Scores and tests
    then meet in one order per customer, where a score takes the list of the
    latest test before it. Both steps are bucketed by day, so a customer who
    tests very often spreads over tasks, and no score is paired with a test.
    """
    tests = distinct_messages(decode_balance_tests(read_table(spark, base_dir, REDIS_CHANGES)),
                              ["timestamp", "customer", "token", "test_time"])
    scores = decoded_risk(spark, base_dir, ["timestamp", "customer", "score"]).where("customer is not null and score is not null")
    return score_tests_of(scores, tests)


def score_tests_of(scores: DataFrame, tests: DataFrame) -> DataFrame:
    """``risk_score_tests`` over decoded scores and tests, one row per message; a test sent again counts once."""
    day = F.unix_date(utc_date(F.col("timestamp")))
    first_sent, _ = settle(first_per_key(tests, ["customer", "token"], LOG_ORDER, [*LOG_ORDER, "test_time"]))
    lists = last_values(first_sent, ["customer"], LOG_ORDER, F.struct("token", "test_time"), TESTS_PER_SCORE, day, "tests")
    both, _ = settle(scores.select("customer", *LOG_ORDER, "score", F.lit(True).alias("is_score")).unionByName(
        lists.select("customer", *LOG_ORDER, "tests", F.lit(False).alias("is_score")), allowMissingColumns=True))
    latest = running_max(both, ["customer"], ["timestamp", "is_score", "partition", "offset"],
                         F.when(~F.col("is_score"), F.struct(*LOG_ORDER, "tests")), day, "latest")
    times = F.filter(F.col("latest.tests.test_time"), lambda time: time.isNotNull())
    total = F.aggregate(times, F.lit(0.0), lambda so_far, time: so_far + time)
    return latest.where("is_score").select(
        "partition", "offset", "customer", "score",
        F.coalesce(F.size(F.col("latest.tests")), F.lit(0)).alias("n_tests"),
        F.coalesce(F.col("latest.tests.token"), F.array().cast("array<string>")).alias("tokens"),
        F.when(F.size(times) > 0, total / F.size(times)).alias("avg_test_time"))
