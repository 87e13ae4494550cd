"""Streaming jobs: a stream stopped and resumed from its checkpoint ends equal to the batch job.

Each test lands a table as several files, runs the stream once over the first
files, adds the rest, and resumes from the same checkpoint. Copies of a
message that fall into different runs must still count once.
"""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from switchyard.plans.entries import queries as entries
from switchyard.plans.risk import queries as risk
from switchyard.plans.stations import queries as stations
from switchyard.plans.trains import queries as trains
from switchyard.plans.weather import queries as weather
from switchyard.operators.seen import OFFSETS_TOGETHER, first_sightings, with_offsets
from switchyard.sinks.tables import compact_changelog, landed_rows, merge_batches, replay_changelog, run_folders
from switchyard.sinks.topics import TopicSink, read_once, read_published, with_origin
from switchyard.streaming import jobs, landing, state
from tests.support import normalized, spark_rows

ONCE = {"availableNow": True}


class Landing:
    """A folder that receives a table in parts, as a broker landing would."""

    def __init__(self, spark, base_dir, table, folder, parts=2):
        self.df = spark.read.parquet(os.path.join(base_dir, f"{table}.parquet"))
        self.schema = self.df.schema
        self.folder = folder
        probabilities = [i / parts for i in range(1, parts)]
        bounds = self.df.approxQuantile("offset", probabilities, 0.0) if probabilities else []
        edges = [None, *bounds, None]
        self.parts = []
        for lo, hi in zip(edges[:-1], edges[1:]):
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.col("offset") >= lo)
            if hi is not None:
                cond = cond & (F.col("offset") < hi)
            self.parts.append(self.df.where(cond))
        self.landed = 0

    def land_next(self):
        self.parts[self.landed].write.parquet(os.path.join(self.folder, f"part-{self.landed}"))
        self.landed += 1


def _run(start):
    query = start()
    query.awaitTermination()
    assert query.exception() is None
    return query


def _stream(spark, landing):
    return spark.readStream.schema(landing.schema).option("recursiveFileLookup", "true").parquet(landing.folder)


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)


def test_flagship_stream_resumes_and_equals_batch(spark, sf_small, work):
    changes = Landing(spark, sf_small, "redis_changes", f"{work}/changes")
    scores = Landing(spark, sf_small, "risk_events", f"{work}/risk")
    sink = TopicSink("files", f"{work}/topics")
    os.makedirs(changes.folder)

    def run():
        _run(lambda: jobs.start_risk_enrichment(_stream(spark, changes), _stream(spark, scores), sink, "enriched",
                                                f"{work}/ck", ONCE))
    # Scores arrive before the profiles they match, then the rest of both.
    scores.land_next()
    run()
    changes.land_next()
    changes.land_next()
    run()
    scores.land_next()
    run()
    published = jobs.enriched_from_published(read_published(spark, sink, "enriched"))
    assert spark_rows(published) == spark_rows(risk.risk_enrichment_stream(spark, sf_small))
    keys = read_published(spark, sink, "enriched").select("key").distinct()
    assert keys.count() == published.select("customer").distinct().count()


def test_risk_by_birth_year_second_stage(spark, sf_small, work):
    changes = Landing(spark, sf_small, "redis_changes", f"{work}/changes", parts=1)
    scores = Landing(spark, sf_small, "risk_events", f"{work}/risk", parts=1)
    sink = TopicSink("files", f"{work}/topics")
    changes.land_next()
    scores.land_next()
    _run(lambda: jobs.start_risk_enrichment(_stream(spark, changes), _stream(spark, scores), sink, "enriched",
                                            f"{work}/ck1", ONCE))
    published = spark.readStream.schema(read_published(spark, sink, "enriched").schema).parquet(
        f"{work}/topics/enriched")
    _run(lambda: jobs.start_risk_by_birth_year(published, f"{work}/summary", f"{work}/ck2", ONCE))
    got = replay_changelog(spark, f"{work}/summary", ["birthYear"]).select(
        "birthYear", "n", "avg_score", "min_score", "max_score")
    assert spark_rows(got) == spark_rows(risk.risk_by_birth_year(spark, sf_small))


def test_turnstile_totals_changelog_and_messages(spark, sf_small, work):
    landing = Landing(spark, sf_small, "turnstile_entries", f"{work}/entries", parts=3)
    sink = TopicSink("files", f"{work}/topics")
    for _ in range(3):
        landing.land_next()
        _run(lambda: jobs.start_turnstile_totals(_stream(spark, landing), f"{work}/totals", f"{work}/ck", sink,
                                                 trigger=ONCE))
    want = spark_rows(entries.turnstile_summary(spark, sf_small))
    assert spark_rows(replay_changelog(spark, f"{work}/totals", ["STATION_ID"])
                      .select("STATION_ID", "COUNT")) == want
    published = spark.read.parquet(f"{work}/topics/transit.turnstile.summary")
    last = published.select(F.from_json(F.col("value"), "STATION_ID long, COUNT long").alias("m"), "batch_id")
    latest = last.groupBy("m.STATION_ID").agg(F.max_by("m.COUNT", "batch_id").alias("COUNT"))
    assert spark_rows(latest) == want


def test_station_table_counts_undecodable(spark, odd_dir, work):
    landing = Landing(spark, odd_dir, "stop_messages", f"{work}/stops", parts=2)
    landing.land_next()
    first = _run(lambda: jobs.start_station_table(_stream(spark, landing), f"{work}/table", f"{work}/ck", ONCE))
    landing.land_next()
    second = _run(lambda: jobs.start_station_table(_stream(spark, landing), f"{work}/table", f"{work}/ck", ONCE))
    table = replay_changelog(spark, f"{work}/table", ["station_id"]).select("station_id", "station_name", "order",
                                                                            "line")
    assert spark_rows(table) == spark_rows(stations.station_table_stream(spark, odd_dir))
    seen = [p.get("observedMetrics", {}).get("stop_decoding") for q in (first, second) for p in q.recentProgress]
    undecodable = sum(m["undecodable"] for m in seen if m)
    assert undecodable > 0


def test_platform_occupancy_stream(spark, odd_dir, work):
    landing = Landing(spark, odd_dir, "arrivals", f"{work}/arrivals", parts=3)
    for _ in range(3):
        landing.land_next()
        _run(lambda: jobs.start_platform_occupancy(_stream(spark, landing), f"{work}/occ", f"{work}/ck", ONCE))
    got = jobs.occupancy_from_changelog(spark, f"{work}/occ")
    assert spark_rows(got) == spark_rows(trains.platform_occupancy(spark, odd_dir))


def test_current_weather_stream(spark, odd_dir, work):
    landing = Landing(spark, odd_dir, "weather_readings", f"{work}/weather", parts=2)
    for _ in range(2):
        landing.land_next()
        _run(lambda: jobs.start_current_weather(_stream(spark, landing), f"{work}/now", f"{work}/ck", ONCE))
    assert spark_rows(jobs.latest_batch(spark, f"{work}/now")) == spark_rows(weather.current_weather(spark, odd_dir))


def test_arrivals_landing_exactly_once(spark, odd_dir, work):
    landing = Landing(spark, odd_dir, "arrivals", f"{work}/arrivals", parts=2)
    for _ in range(2):
        landing.land_next()
        _run(lambda: jobs.start_arrivals_landing(_stream(spark, landing), f"{work}/table", f"{work}/ck", ONCE))
    table = spark.read.parquet(f"{work}/table").select(*trains.LANDING_COLUMNS)
    assert spark_rows(table) == spark_rows(trains.arrivals_landing(spark, odd_dir))


def test_latest_profiles_and_history_streams(spark, odd_dir, work):
    landing = Landing(spark, odd_dir, "redis_changes", f"{work}/changes", parts=3)
    for _ in range(3):
        landing.land_next()
        _run(lambda: jobs.start_latest_profiles(_stream(spark, landing), f"{work}/latest", f"{work}/ck1", ONCE))
        _run(lambda: jobs.start_profile_history(_stream(spark, landing), f"{work}/landed", f"{work}/history",
                                                f"{work}/ck2", ONCE))
    latest = replay_changelog(spark, f"{work}/latest", ["email"]).drop("batch_id")
    assert spark_rows(latest.select(*risk.latest_customer_profile(spark, odd_dir).columns)) == \
        spark_rows(risk.latest_customer_profile(spark, odd_dir))
    history = jobs.latest_history(spark, f"{work}/history")
    assert spark_rows(history) == spark_rows(risk.customer_profile_history(spark, odd_dir))


def test_running_stats_and_window_counts(spark, sf_small, work):
    scores = Landing(spark, sf_small, "risk_events", f"{work}/risk", parts=2)
    landing = Landing(spark, sf_small, "turnstile_entries", f"{work}/entries", parts=2)
    for _ in range(2):
        scores.land_next()
        landing.land_next()
        _run(lambda: jobs.start_risk_running_stats(_stream(spark, scores), f"{work}/stats", f"{work}/ck1",
                                                   trigger=ONCE))
        _run(lambda: jobs.start_window_counts(_stream(spark, landing), f"{work}/windows", f"{work}/ck2", ONCE))
    stats = replay_changelog(spark, f"{work}/stats", ["customer"]).drop("batch_id")
    assert spark_rows(stats) == spark_rows(risk.risk_score_running_stats(spark, sf_small))
    windows = replay_changelog(spark, f"{work}/windows", ["station_id", "window_start"]).drop("batch_id")
    assert normalized(spark_rows(windows.select("station_id", "window_start", "window_end", "entries"))) == \
        spark_rows(entries.turnstile_window_counts(spark, sf_small))


def test_watermarked_counts_keep_late_rows_of_open_windows(spark, work):
    """Made-up entries: the watermark stands at 12:22 when the second file arrives."""
    minute = 60_000
    noon = 1_767_268_800_000  # 2026-01-01 12:00 UTC

    def land(name, rows):
        spark.createDataFrame([("t", 0, o, noon + m * minute, s) for o, m, s in rows],
                              "topic string, partition int, offset long, key_timestamp long, station_id long"
                              ).write.parquet(f"{work}/entries/{name}")
        stream = spark.readStream.schema("topic string, partition int, offset long, key_timestamp long, station_id long")
        _run(lambda: jobs.start_watermarked_window_counts(
            stream.option("recursiveFileLookup", "true").parquet(f"{work}/entries"), f"{work}/table", f"{work}/ck",
            trigger=ONCE))

    land("a", [(0, 1, 7), (1, 16, 7), (1, 16, 7), (2, 32, 7)])
    land("b", [(3, 17, 7), (4, 2, 7), (1, 16, 7)])  # late in an open window; too late; a copy
    land("c", [(5, 90, 7)])
    land("d", [(6, 91, 7)])
    got = {(r["window_start"], r["entries"]) for r in spark.read.parquet(f"{work}/table").select(
        ((F.unix_millis("window_start") - noon) / minute).cast("int").alias("window_start"), "entries").collect()}
    assert got == {(0, 1), (15, 2), (30, 1)}


def test_changelog_survives_new_checkpoint_and_compaction(spark, sf_small, work):
    landing = Landing(spark, sf_small, "turnstile_entries", f"{work}/entries", parts=2)

    def run(checkpoint):
        _run(lambda: jobs.start_turnstile_totals(_stream(spark, landing), f"{work}/totals", f"{work}/{checkpoint}",
                                                 trigger=ONCE))

    def table():
        return spark_rows(replay_changelog(spark, f"{work}/totals", ["STATION_ID"]).select("STATION_ID", "COUNT"))
    landing.land_next()
    run("first")
    before = table()
    compact_changelog(spark, f"{work}/totals", ["STATION_ID"])
    assert table() == before
    landing.land_next()
    run("second")
    want = spark_rows(entries.turnstile_summary(spark, sf_small))
    assert table() == want != before
    for _ in range(2):
        compact_changelog(spark, f"{work}/totals", ["STATION_ID"])
        assert table() == want


def test_status_board_from_four_streams(spark, odd_dir, work):
    from switchyard.plans.board.queries import status_board

    stops = Landing(spark, odd_dir, "stop_messages", f"{work}/stops", parts=2)
    arrivals = Landing(spark, odd_dir, "arrivals", f"{work}/arrivals", parts=2)
    entries_in = Landing(spark, odd_dir, "turnstile_entries", f"{work}/entries", parts=2)
    readings = Landing(spark, odd_dir, "weather_readings", f"{work}/weather", parts=2)
    for _ in range(2):
        for landing in (stops, arrivals, entries_in, readings):
            landing.land_next()
        _run(lambda: jobs.start_station_table(_stream(spark, stops), f"{work}/table", f"{work}/ck1", ONCE,
                                              board_path=f"{work}/board_stations"))
        for query in spark.streams.active:
            query.awaitTermination()
        _run(lambda: jobs.start_platform_occupancy(_stream(spark, arrivals), f"{work}/occ", f"{work}/ck2", ONCE))
        _run(lambda: jobs.start_turnstile_totals(_stream(spark, entries_in), f"{work}/totals", f"{work}/ck3",
                                                 trigger=ONCE))
        _run(lambda: jobs.start_current_weather(_stream(spark, readings), f"{work}/now", f"{work}/ck4", ONCE))
    board = jobs.status_board_from_changelogs(spark, f"{work}/board_stations", f"{work}/occ", f"{work}/totals",
                                              f"{work}/now")
    assert spark_rows(board) == spark_rows(status_board(spark, odd_dir))


def test_board_from_tables_kept_by_name(spark, odd_dir, work):
    from switchyard.plans.board.queries import status_board
    from switchyard.streaming.__main__ import board_from, start_table

    for topic in ("stop_messages", "arrivals", "turnstile_entries", "weather_readings"):
        Landing(spark, odd_dir, topic, f"{work}/landed/{topic}", parts=1).land_next()
    for job in ("station_table", "platform_occupancy", "turnstile_totals", "current_weather"):
        _run(lambda: start_table(spark, job, f"{work}/landed", f"{work}/tables", f"{work}/ck-{job}", ONCE))
        for query in spark.streams.active:
            query.awaitTermination()
    assert spark_rows(board_from(spark, f"{work}/tables")) == spark_rows(status_board(spark, odd_dir))


def test_topic_family_by_pattern(spark, sf_small, work):
    from switchyard.sources.topics import TopicSource, open_stream

    landing = Landing(spark, sf_small, "arrivals", f"{work}/landed", parts=1)
    landing.land_next()
    weather = Landing(spark, sf_small, "weather_readings", f"{work}/other", parts=1)
    weather.land_next()
    source = TopicSource("files", f"{work}/landed", file_glob="*.parquet")
    stream = open_stream(spark, source, landing.schema, pattern=r"transit\.station\.arrivals\..+")
    _run(lambda: stream.writeStream.format("parquet").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start())
    got = spark.read.parquet(f"{work}/out")
    assert got.count() == landing.df.count()
    assert got.where(~F.col("topic").startswith("transit.station.arrivals.")).count() == 0
    assert open_stream(spark, TopicSource("files", f"{work}/other", file_glob="*.parquet"), weather.schema,
                       pattern=r"transit\.station\.arrivals\..+").isStreaming


def test_table_totals_stream_equals_batch_and_publishes_once(spark, sf_small, work):
    landing = Landing(spark, sf_small, "turnstile_entries", f"{work}/entries", parts=3)
    sink = TopicSink("files", f"{work}/topics")
    for _ in range(3):
        landing.land_next()
        _run(lambda: jobs.start_turnstile_table_totals(_stream(spark, landing), f"{work}/rows", f"{work}/totals", f"{work}/ck", sink, trigger=ONCE))
        so_far = spark.read.option("recursiveFileLookup", "true").parquet(landing.folder)
        totals = replay_changelog(spark, f"{work}/totals", ["STATION_ID"]).where("COUNT > 0")
        assert spark_rows(totals.select("STATION_ID", "COUNT")) == spark_rows(entries.table_count_of(so_far.dropDuplicates(["topic", "partition", "offset"])))
    published = read_published(spark, sink, "transit.turnstile.table")
    assert read_once(published.union(published)).count() == published.count()


def test_equal_messages_of_one_batch_all_stay(spark):
    rows = spark.createDataFrame([("a", "1"), ("a", "1"), (None, "2")], "key string, value string")
    sent = [with_origin(rows.repartition(parts), "q", batch) for parts, batch in ((1, 0), (3, 0), (2, 1))]
    assert read_once(sent[0].union(sent[1])).count() == 3
    assert read_once(sent[0].union(sent[2])).count() == 6


def test_changelogs_merge_their_batches(spark, work):
    """Made-up totals of three keys over seventy batches, read from a few folders."""
    folder = f"{work}/log/run=000000-q"
    for batch in range(70):
        spark.createDataFrame([(f"k{batch % 3}", batch)], "k string, total long").coalesce(1).write.parquet(f"{folder}/batch_id={batch}")
        merge_batches(spark, f"{work}/log", "run=000000-q", batch, ["k"])
    assert len(run_folders(spark, f"{work}/log", "run=000000-q")) == 1 + 6
    assert spark_rows(replay_changelog(spark, f"{work}/log", ["k"])) == [("k0", 69), ("k1", 67), ("k2", 68)]
    compact_changelog(spark, f"{work}/log", ["k"])
    spark.createDataFrame([("k1", 70)], "k string, total long").write.parquet(f"{folder}/batch_id=70")
    assert spark_rows(replay_changelog(spark, f"{work}/log", ["k"])) == [("k0", 69), ("k1", 70), ("k2", 68)]


def test_offsets_seen_are_kept_as_intervals(spark, work):
    import numpy as np

    starts, ends = with_offsets(np.array([5, 20]), np.array([8, 21]), np.array([8, 4, 30, 19, 9]))
    assert (starts.tolist(), ends.tolist()) == ([4, 19, 30], [10, 21, 31])
    schema = "topic string, partition int, offset long"
    for part, offsets in enumerate([[0, 1, 1, 2, 5], [2, 3, 5, 4, 7], [6, 7, 0, 8]]):
        spark.createDataFrame([("t", 0, o) for o in offsets] + [("u", 0, part)], schema).write.parquet(f"{work}/in/{part}")
        stream = first_sightings(spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{work}/in"))
        _run(lambda: stream.writeStream.option("checkpointLocation", f"{work}/ck").trigger(**ONCE).format("parquet").start(f"{work}/out"))
    assert spark_rows(spark.read.parquet(f"{work}/out")) == [("t", 0, i) for i in range(9)] + [("u", 0, i) for i in range(3)]
    state = spark.read.format("statestore").option("stateVarName", "seen").load(f"{work}/ck").select("value.*").collect()
    assert sorted((row["starts"], row["ends"]) for row in state) == [([0], [3]), ([0], [9])]


def test_offsets_seen_of_a_busy_partition_are_dealt_out(spark, work):
    """Made-up messages of one topic partition, some of them twice."""
    offsets = [0, 1, 1, OFFSETS_TOGETHER - 1, OFFSETS_TOGETHER, OFFSETS_TOGETHER, 5 * OFFSETS_TOGETHER]
    spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset long").write.parquet(f"{work}/in")
    stream = first_sightings(spark.readStream.schema("topic string, partition int, offset long").parquet(f"{work}/in"))
    _run(lambda: stream.writeStream.option("checkpointLocation", f"{work}/ck").trigger(**ONCE).format("parquet").start(f"{work}/out"))
    assert sorted(spark_rows(spark.read.parquet(f"{work}/out"))) == [("t", 0, o) for o in sorted(set(offsets))]
    assert spark.read.format("statestore").option("stateVarName", "seen").load(f"{work}/ck").count() == 3


def test_board_shows_defaults_first_and_then_stores_changes_only(spark, work):
    """Made-up stations and one train."""
    tables = [f"{work}/{name}" for name in ("stations", "occupancy", "totals", "weather")]

    def store(table, batch, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{work}/{table}/run=000000-q/batch_id={batch}")

    assert jobs.status_board_from_changelogs(spark, *tables).count() == 0
    store("stations", 0, [("red", 1, "A", 1), ("blue", 2, "B", None)], "line string, station_id long, station_name string, order int")
    board = jobs.status_board_from_changelogs(spark, *tables)
    assert [(r["train_a"], r["entries"], r["temperature"], r["weather"]) for r in board.collect()] == [("---", 0, 70, "Sunny")] * 2
    assert jobs.refresh_board(board, f"{work}/board").count() == 2
    assert jobs.refresh_board(board, f"{work}/board").count() == 0
    store("occupancy", 0, [("red", 1, "a", 1, "RL1", "in_service")],
          "line string, station_id long, direction string, phase int, train_id string, train_status string")
    board = jobs.status_board_from_changelogs(spark, *tables)
    assert [r["train_a"] for r in jobs.refresh_board(board, f"{work}/board").collect()] == ["RL1"]
    assert spark_rows(replay_changelog(spark, f"{work}/board", ["line", "station_id"]).select(board.columns)) == spark_rows(board)


def test_saved_state_is_the_running_count(spark, sf_small, work):
    landing = Landing(spark, sf_small, "turnstile_entries", f"{work}/entries", parts=1)
    landing.land_next()
    _run(lambda: jobs.start_turnstile_totals(_stream(spark, landing), f"{work}/totals", f"{work}/ck", trigger=ONCE))
    assert spark_rows(state.saved_counts(spark, f"{work}/ck")) == spark_rows(entries.turnstile_summary(spark, sf_small))
    sizes = state.state_by_partition(spark, f"{work}/ck")
    assert sizes.where(F.col("name") == state.AGGREGATE).agg(F.sum("keys")).first()[0] == entries.turnstile_summary(spark, sf_small).count()


def test_running_totals_do_not_keep_every_message(spark, work):
    """Made-up entries, some of them landed again in the second run, and one station id that a double can't hold."""
    schema, large = "topic string, partition int, offset long, station_id long", 2 ** 53 + 1
    for part, offsets in enumerate([range(600), range(400, 1000)]):
        rows = [("t", 0, o, (1, None, large)[o % 3]) for o in offsets]
        spark.createDataFrame(rows + rows[:5], schema).write.parquet(f"{work}/in/{part}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{work}/in")
        _run(lambda: jobs.start_turnstile_totals(stream, f"{work}/totals", f"{work}/ck", trigger=ONCE))
    assert set(map(tuple, state.saved_counts(spark, f"{work}/ck").collect())) == {(1, 334), (None, 333), (large, 333)}
    sizes = state.state_by_partition(spark, f"{work}/ck")
    assert sizes.where(F.col("name") != state.AGGREGATE).agg(F.sum("keys")).first()[0] == 1


@pytest.mark.parametrize("done", range(5))
def test_checked_landing_recovers_wherever_it_breaks_off(spark, work, done):
    """Two made-up messages of each kind, one without a required field."""
    rows = {"weather_readings": ("temperature float, status string", [(50.0, "sunny"), (None, "sunny")]),
            "turnstile_entries": ("station_id long, station_name string", [(1, "A"), (1, None)]),
            "arrivals": ("station_id long, train_id string, direction string, line string, train_status string",
                         [(1, "RL1", "a", "red", "in_service"), (1, "RL1", "a", "red", None)])}
    topics = {}
    for kind, (fields, values) in rows.items():
        schema = f"topic string, partition int, offset long, key_timestamp long, {fields}"
        spark.createDataFrame([(kind, 0, i, i, *row) for i, row in enumerate(values)], schema).write.parquet(f"{work}/in/{kind}")
        topics[kind] = spark.readStream.schema(schema).parquet(f"{work}/in/{kind}")
    steps = landing.landing_steps(f"{work}/out", {kind: stream.columns for kind, stream in topics.items()})

    def break_off(batch, batch_id):
        raise RuntimeError("made-up crash")

    with pytest.raises(StreamingQueryException):
        landing.start_checked_landing(topics, f"{work}/out", f"{work}/ck", ONCE, [*steps[:done], break_off]).awaitTermination()
    _run(lambda: landing.start_checked_landing(topics, f"{work}/out", f"{work}/ck", ONCE))
    found = landing.landed_in({kind: landed_rows(spark, f"{work}/out/{kind}") for kind in topics}, landed_rows(spark, f"{work}/out/quarantine"))
    missing = {"weather_readings": "temperature", "turnstile_entries": "station_name", "arrivals": "train_status"}
    assert sorted((r["topic"], r["offset"], r["landed_in"], *r["violations"]) for r in found.collect()) == sorted(
        row for kind in topics for row in ((kind, 0, "clean"), (kind, 1, "quarantine", missing[kind])))
    again = spark.read.parquet(f"{work}/in/arrivals")
    again.union(again.withColumn("offset", F.col("offset") + 2)).write.mode("append").parquet(f"{work}/in/arrivals")
    _run(lambda: landing.start_checked_landing(topics, f"{work}/out", f"{work}/ck", ONCE))
    assert sorted(r["offset"] for r in landed_rows(spark, f"{work}/out/arrivals").collect()) == [0, 2]


def test_quarantine_takes_one_pass_over_a_batch(spark):
    """Made-up messages; fields of other kinds, null keys and unknown kinds are no violations."""
    columns = {"weather_readings": ["topic", "offset", "key_timestamp", "temperature", "status"],
               "turnstile_entries": ["topic", "offset", "key_timestamp", "station_id", "station_name"]}
    batch = spark.createDataFrame(
        [("weather_readings", "w", 0, 1, 50.0, "sunny", None, None), ("weather_readings", "w", 1, None, 50.0, None, None, None),
         ("turnstile_entries", None, 2, 1, None, None, 7, "A"), ("turnstile_entries", "t", 3, 1, None, None, None, None),
         ("other", "o", 4, None, None, None, None, None), (None, "o", 5, None, None, None, None, None)],
        "kind string, topic string, offset long, key_timestamp long, temperature float, status string, station_id long, station_name string")
    found = landing.rejected(batch, columns)
    assert {r["offset"]: r["violations"] for r in found.collect()} == {1: ["key_timestamp", "status"], 3: ["station_id", "station_name"]}
    assert found._jdf.queryExecution().executedPlan().toString().count("Scan") == 1


def test_console_shows_each_decoded_message_once(spark, odd_dir, work):
    risk_events = Landing(spark, odd_dir, "risk_events", os.path.join(work, "risk"), parts=1)
    risk_events.land_next()
    query = _run(lambda: jobs.start_risk_scores_console(_stream(spark, risk_events), os.path.join(work, "ck"), ONCE))
    shown = [progress for progress in query.recentProgress if progress["numInputRows"]]
    assert "Console" in shown[0]["sink"]["description"]
    assert sum(progress["sink"]["numOutputRows"] for progress in shown) == risk_events.df.select("topic", "partition", "offset").distinct().count()
