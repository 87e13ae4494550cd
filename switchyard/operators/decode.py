"""Decoders for the JSON topics: cache change feed, risk scores and stop rows.

Each decoder keeps the envelope (and the columns in ``carry``) and adds typed
columns plus a ``reason`` that is null when the message decoded cleanly. The clean rows and the quarantine
are two filters of one plan, so they can never disagree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.functions.json import (
    decode_base64,
    is_strict_base64,
    parse_object,
    utf8_text,
)
from switchyard.functions.text import birth_year
from switchyard.functions.time import millis_to_timestamp
from switchyard.functions.transit import line_color
from switchyard.operators.messages import fence

# Declared record schemas of the JSON topics.
CHANGE_SCHEMA = "key: string, zSetEntries: array<struct<element: string, score: double>>"
STEP_TEST_SCHEMA = "token: string, customer: string, startTime: long, testTime: long, stepPoints: array<long>"
PROFILE_SCHEMA = "customerName: string, email: string, phone: string, birthDay: string"
RISK_SCHEMA = "customer: string, score: float, riskDate: string"
STOP_SCHEMA = ("stop_id: long, direction_id: string, stop_name: string, station_name: string, "
               "station_descriptive_name: string, station_id: long, `order`: int, "
               "red: boolean, blue: boolean, green: boolean")

# Epoch milliseconds of the years 1 to 9999.
SHOWN_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)

ENVELOPE = ["topic", "partition", "offset", "timestamp"]


def _envelope(df: DataFrame, carry: Sequence[str] = ()) -> list[str]:
    return [c for c in ENVELOPE if c in df.columns] + list(carry)


def change_documents(changes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The envelope, whether the message is a JSON object (``_outer_ok``), and its first entry's
    ``_element`` with the bytes it decodes to.

    Only the first entry of ``zSetEntries`` is read (``zsetEntries`` is a different field).
    """
    env = _envelope(changes, carry)
    step1 = changes.select(*env, utf8_text(F.col("value")).alias("_text"))
    step2 = step1.select(*env, parse_object(F.col("_text"), CHANGE_SCHEMA).alias("_outer"))
    step3 = step2.select(*env, F.col("_outer").isNotNull().alias("_outer_ok"),
                         F.get(F.col("_outer.zSetEntries"), 0)["element"].alias("_element"))
    return step3.select(*env, "_outer_ok", "_element", decode_base64(F.col("_element")).alias("_doc_bytes"))


def decode_balance_tests(changes: DataFrame) -> DataFrame:
    """Step tests in the cache change feed: every document with a ``token`` and a ``customer``.

    ``startTime`` and ``testTime`` are null unless they are whole numbers, and
    ``stepPoints`` unless all its items are. A start outside the years 1 to
    9999 is null too. Other messages give no row.
    """
    env = _envelope(changes)
    documents = change_documents(changes).where(is_strict_base64(F.col("_element")))
    tests = fence(documents.select(*env, parse_object(utf8_text(F.col("_doc_bytes")), STEP_TEST_SCHEMA).alias("_test")))
    start, points = F.col("_test.startTime"), F.col("_test.stepPoints")
    return tests.where(F.col("_test.token").isNotNull() & F.col("_test.customer").isNotNull()).select(
        *env, F.col("_test.token").alias("token"), F.col("_test.customer").alias("customer"),
        F.when(start.between(*SHOWN_MILLIS), millis_to_timestamp(start)).alias("started_at"),
        F.col("_test.testTime").alias("test_time"),
        F.when(F.forall(points, lambda p: p.isNotNull()), points).alias("step_points"))


def decode_change_feed(changes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Decode cache change messages into customer profiles.

    The first entry's element is strict base64 of a JSON document; a document
    with ``email`` and ``birthDay`` is a customer, whatever the cache key says. ``reason`` names the first failing step.
    """
    env = _envelope(changes, carry)
    documents = change_documents(changes, carry).select(
        *env, "_outer_ok", "_element", F.col("_doc_bytes").isNotNull().alias("_decoded"),
        parse_object(utf8_text(F.col("_doc_bytes")), PROFILE_SCHEMA).alias("_doc"))
    reason = (
        F.when(~F.col("_outer_ok"), "bad_json")
        .when(F.col("_element").isNull(), "no_entries")
        .when(~F.coalesce(is_strict_base64(F.col("_element")), F.lit(False)) | ~F.col("_decoded"),
              "bad_base64")
        .when(F.col("_doc").isNull(), "bad_document")
        .when(F.col("_doc.email").isNull() | F.col("_doc.birthDay").isNull(), "not_customer")
    )
    return fence(documents.select(
        *env,
        F.col("_doc.customerName").alias("customerName"),
        F.col("_doc.email").alias("email"),
        F.col("_doc.phone").alias("phone"),
        F.col("_doc.birthDay").alias("birthDay"),
        birth_year(F.col("_doc.birthDay")).alias("birthYear"),
        reason.alias("reason"),
    ))


def customer_rows(changes: DataFrame) -> DataFrame:
    """Clean customer rows of the change feed, envelope kept."""
    return decode_change_feed(changes).where(F.col("reason").isNull()).drop("reason")


def decode_risk_events(events: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Decode risk messages into ``customer, score, riskDate`` without dropping any.

    Names match exactly, so ``Score`` is not ``score``; a quoted number is not
    a number. A value that is not JSON gives nulls. ``reason`` names the first
    failing check for the quarantine.
    """
    env = _envelope(events, carry)
    step1 = events.select(*env, utf8_text(F.col("value")).alias("_text"))
    step2 = step1.select(*env, "_text", parse_object(F.col("_text"), RISK_SCHEMA).alias("_risk"))
    reason = (
        F.when(F.col("_risk").isNull(), "bad_json")
        .when(F.col("_risk.customer").isNull(), "no_customer")
        .when(F.col("_risk.score").isNull(), "bad_score")
        .when(F.col("_risk.riskDate").isNull(), "no_risk_date")
    )
    return fence(step2.select(
        *env,
        F.col("_risk.customer").alias("customer"),
        F.col("_risk.score").alias("score"),
        F.col("_risk.riskDate").alias("riskDate"),
        reason.alias("reason"),
    ))


def decode_stop_messages(messages: DataFrame) -> DataFrame:
    """Decode polled stop rows; ``decoded`` is false for a value that is not a
    JSON object or lacks ``stop_id`` or ``station_id``."""
    env = _envelope(messages)
    step1 = messages.select(*env, utf8_text(F.col("value")).alias("_text"))
    step2 = step1.select(*env, "_text", parse_object(F.col("_text"), STOP_SCHEMA).alias("_stop"))
    ok = F.col("_stop.stop_id").isNotNull() & F.col("_stop.station_id").isNotNull()
    fields = [f.strip().split(":")[0].strip("`") for f in STOP_SCHEMA.split(",")]
    return fence(step2.select(
        *env,
        *[F.col("_stop")[f].alias(f) for f in fields],
        line_color(F.col("_stop.red"), F.col("_stop.blue"), F.col("_stop.green")).alias("line"),
        F.coalesce(ok, F.lit(False)).alias("decoded"),
    ))
