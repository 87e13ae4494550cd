"""Batch sinks: checked loads, incremental polls, split and routed writes."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from switchyard.operators.decode import decode_risk_events
from switchyard.plans import writes
from switchyard.plans.stations.queries import (
    STOP_COLUMNS,
    arrivals_by_station_topic,
    stop_rule_violations,
    stops_incremental_poll,
)
from switchyard.sinks.tables import load_checked, write_by_column, write_split
from switchyard.sinks.topics import TopicSink, batch_of, read_once, read_published
from switchyard.sources import open_ids
from switchyard.sources.jdbc import last_mark, poll_to_topic
from switchyard.sources.open_ids import poll_open_ids, within
from tests.support import normalized, spark_rows


def test_checked_load_replaces_only_clean_tables(spark, sf_small, odd_dir):
    clean = spark.read.parquet(os.path.join(sf_small, "stops.parquet")).dropDuplicates(["stop_id"]).where(
        F.col("direction_id").isNotNull() & F.col("station_name").isNotNull() & F.col("stop_name").isNotNull()
        & (F.char_length("stop_name") <= 70) & (F.char_length("station_name") <= 70)
        & (F.char_length("station_descriptive_name") <= 200))
    load_checked(clean, "stations_checked", stop_rule_violations(clean))
    assert spark.table("stations_checked").count() == clean.count()
    dirty = spark.read.parquet(os.path.join(odd_dir, "stops.parquet"))
    with pytest.raises(ValueError):
        load_checked(dirty, "stations_checked", stop_rule_violations(dirty))
    assert spark.table("stations_checked").count() == clean.count()


def test_incremental_poll_delivers_only_new_rows(spark, sf_small, tmp_path):
    source = str(tmp_path / "db")
    rows = spark.read.parquet(os.path.join(sf_small, "stops.parquet")).select(*STOP_COLUMNS)
    rows.write.parquet(f"{source}/stops.parquet")
    sink = TopicSink("files", str(tmp_path / "topics"))
    marks = str(tmp_path / "marks")

    def poll():
        return poll_to_topic(spark, lambda after: stops_incremental_poll(spark, source, after), marks, sink,
                             "connect-", "stations", "stop_id")

    assert poll() == rows.count()
    assert poll() == 0
    top = rows.agg(F.max("stop_id")).first()[0]
    # One new row above the mark, and a changed copy of an old row below it.
    rows.limit(1).withColumn("stop_id", F.lit(top + 1).cast("long")).write.mode("append").parquet(f"{source}/stops.parquet")
    rows.where(F.col("stop_id") == top).withColumn("stop_name", F.lit("changed")).write.mode("append").parquet(
        f"{source}/stops.parquet")
    assert poll() == 1
    assert read_published(spark, sink, "connect-stations").count() == rows.count() + 1
    assert last_mark(spark, marks) == top + 1


def test_quarantine_is_written_apart_in_one_pass(spark, odd_dir, tmp_path):
    decoded = decode_risk_events(spark.read.parquet(os.path.join(odd_dir, "risk_events.parquet")))
    write_split(decoded.withColumn("_clean", F.col("reason").isNull()), str(tmp_path / "out"), "_clean")
    out = spark.read.parquet(str(tmp_path / "out"))
    assert out.where(F.col("kind") == "quarantine").count() == decoded.where(F.col("reason").isNotNull()).count()
    assert out.count() == decoded.count()


def test_arrivals_written_under_their_routed_topic(spark, sf_small, tmp_path):
    routed = arrivals_by_station_topic(spark, sf_small)
    write_by_column(routed, str(tmp_path / "routed"), "routed_topic")
    folders = [p for p in os.listdir(tmp_path / "routed") if p.startswith("routed_topic=")]
    assert len(folders) == routed.select("routed_topic").distinct().count()


def test_split_jobs_pass_messages_on_unchanged(spark, odd_dir, tmp_path):
    jobs = [(writes.split_risk_events, "risk_events"), (writes.split_change_feed, "redis_changes")]
    for job, table in jobs:
        job(spark, odd_dir, str(tmp_path / table))
        out = spark.read.parquet(str(tmp_path / table))
        landed = spark.read.parquet(os.path.join(odd_dir, f"{table}.parquet")).select(*writes.MESSAGE)
        assert spark_rows(out.select(*writes.MESSAGE)) == spark_rows(landed)
        assert out.where((F.col("kind") == "clean") != F.col("reason").isNull()).count() == 0
        assert out.select("kind").distinct().count() == 2
    writes.split_transit_events(spark, odd_dir, str(tmp_path / "transit"))
    for table, required in writes.REQUIRED_FIELDS.items():
        out = spark.read.parquet(str(tmp_path / "transit" / table))
        landed = spark.read.parquet(os.path.join(odd_dir, f"{table}.parquet"))
        assert spark_rows(out.select(*landed.columns)) == spark_rows(landed)
        assert out.where("kind = 'clean'").count() == landed.dropna(subset=required).count()


def test_routed_arrivals_keep_their_whole_message(spark, odd_dir, tmp_path):
    writes.route_arrivals(spark, odd_dir, str(tmp_path / "routed"))
    out = spark.read.parquet(str(tmp_path / "routed"))
    landed = spark.read.parquet(os.path.join(odd_dir, "arrivals.parquet")).distinct()
    assert spark_rows(out.select(*landed.columns)) == spark_rows(landed)
    ids = ["topic", "partition", "offset", "routed_topic"]
    assert spark_rows(out.select(*ids)) == spark_rows(arrivals_by_station_topic(spark, odd_dir).select(*ids))


def test_station_load_refuses_broken_rows(spark, odd_dir):
    with pytest.raises(ValueError):
        writes.load_stations(spark, odd_dir, "stations_loaded")
    assert not spark.catalog.tableExists("stations_loaded")

def test_polls_deliver_rows_committed_late_exactly_once(spark, tmp_path):
    # Made up for the test: multiples of 11 are ids that were never used, and some ids have two rows.
    rng = random.Random(5)
    ids = [*range(-3, 60), *range(2_000_000, 2_000_040), 9_000_000_000]
    rows = [(i, rng.randrange(5), f"row {i}") for i in ids if i % 11 for _ in range(1 + (i % 5 == 0))]
    commits = {}
    rows = [(i, commits.setdefault(i, poll), text) for i, poll, text in rows] + [(None, 0, "no id")]
    table = spark.createDataFrame(rows, "id long, committed int, text string")
    sink, progress = TopicSink("files", str(tmp_path / "topics")), str(tmp_path / "progress")
    for poll in range(6):
        def rows_within(ranges):
            assert ranges is None or len(ranges) <= 201
            return table.where(F.col("committed") <= poll).where(within("id", ranges))
        due = sum(committed == poll for _, committed, _ in rows)
        assert poll_open_ids(spark, rows_within, progress, sink, "t", "id") == due
    messages = read_published(spark, sink, "t")
    sent = messages.select(F.from_json("value", table.schema).alias("r"), (batch_of(messages) - 1).alias("poll")).select("r.*", "poll")
    assert spark_rows(sent) == normalized([(*row, row[1]) for row in rows])


def test_poll_repeated_after_a_crash_is_read_once(spark, tmp_path, monkeypatch):
    table = spark.range(20)
    sink, progress = TopicSink("files", str(tmp_path / "topics")), str(tmp_path / "progress")

    def poll():
        return poll_open_ids(spark, lambda ranges: table.where(within("id", ranges)), progress, sink, "t", "id")

    def broken(*_):
        raise OSError("the made-up crash before progress is saved")

    with monkeypatch.context() as patch:
        patch.setattr(open_ids, "without", broken)
        with pytest.raises(OSError):
            poll()
    assert poll() == 20
    assert poll() == 0
    messages = read_published(spark, sink, "t")
    assert messages.count() == 40
    assert read_once(messages).count() == 20


def test_many_open_ranges_are_covered_by_few(spark):
    ranges = spark.range(5000).select((F.col("id") * 10).alias("first"), (F.col("id") * 10 + 3).alias("last")).union(
        spark.createDataFrame([(open_ids.FIRST_ID, -5), (60_000, open_ids.LAST_ID)], "first long, last long"))
    few = open_ids.covering(ranges, 50)
    assert len(few) <= 51
    assert few[0][0] == open_ids.FIRST_ID and few[-1][1] == open_ids.LAST_ID
    assert all(last < first for (_, last), (first, _) in zip(few, few[1:]))
    assert ranges.where(" OR ".join(f"(first >= {a} AND last <= {b})" for a, b in few)).count() == 5002
