"""Edge cases on small rows built here, checked against results worked out by hand.

All names, emails and phone numbers below are made up for the tests.
"""

from __future__ import annotations

import base64
import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from switchyard.functions.text import birth_year, name_slug, title_words
from switchyard.functions.transit import daily_ridership, expected_entries, line_color
from switchyard.operators.decode import customer_rows, decode_change_feed, decode_risk_events
from switchyard.operators.messages import latest_by_key
from switchyard.plans.board.queries import board_of
from switchyard.plans.entries.queries import station_totals_of, table_count_of
from switchyard.plans.network.queries import inferred_successors, rank_to_end
from switchyard.plans.risk.queries import enrich_risk
from switchyard.plans.stations.queries import line_membership_of, route_neighbors_of, route_next_stop_of
from switchyard.plans.text.queries import word_count_of
from switchyard.plans.trains.queries import movements_of, occupancy_of
from switchyard.plans.weather.queries import current_weather_of

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
ENVELOPE = "topic string, partition int, offset long, timestamp timestamp"


def b64(doc) -> str:
    return base64.b64encode(json.dumps(doc).encode()).decode()


def change(entries=None, key="Q3VzdG9tZXI=", raw=None) -> bytes:
    if raw is not None:
        return raw.encode()
    body = {"key": key, "existType": "NONE", "Ch": False, "Incr": False}
    if entries is not None:
        body["zSetEntries"] = [{"element": e, "score": 1.0} for e in entries]
    return json.dumps(body).encode()


def messages(spark, values, topic="t"):
    rows = [(topic, 0, i, T0 + dt.timedelta(seconds=i), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"{ENVELOPE}, key binary, value binary")


ADA = {"customerName": "Ada Test", "email": "ada@example.test", "phone": "555-0100", "birthDay": "1961-04-09"}
BOB = {"customerName": "Bob Test", "email": "bob@example.test", "phone": "555-0101", "birthDay": "1970-01-01"}


def test_change_feed_reads_only_the_first_customer_and_drops_bad_messages(spark):
    values = [
        change([b64(ADA), b64(BOB)]),                      # two documents: only the first counts
        change([]),                                        # empty array
        change(None),                                      # no array at all
        change(["eyJlbWFpbCI6"]),                          # base64 of a cut document
        change([b64(ADA)[:-3]]),                           # truncated base64
        change(raw='{"key": "x", "zSetEntries": [{"elem'),  # truncated outer JSON
        change([b64({"email": "c@example.test"})]),        # no birthDay
        change([b64(BOB)], key="QmFsYW5jZVRlc3Q="),        # customer under another cache key
    ]
    decoded = decode_change_feed(messages(spark, [bytearray(v) for v in values]))
    got = {r["offset"]: (r["email"], r["reason"]) for r in decoded.collect()}
    assert got[0] == ("ada@example.test", None)
    assert got[1][1] == "no_entries" and got[2][1] == "no_entries"
    assert got[3][1] == "bad_document"
    assert got[4][1] == "bad_base64"
    assert got[5][1] == "bad_json"
    assert got[6][1] == "not_customer"
    assert got[7] == ("bob@example.test", None)
    assert customer_rows(messages(spark, [bytearray(v) for v in values])).count() == 2


def test_birth_year_is_text_before_first_dash(spark):
    df = spark.createDataFrame([("1961-04-09",), ("04/09/1961",), ("",)], "d string")
    assert [r[0] for r in df.select(birth_year(F.col("d"))).collect()] == ["1961", "04/09/1961", ""]


def test_risk_decoding_keeps_bad_messages_as_nulls(spark):
    values = ['{"customer": "ada@example.test", "score": 2.5, "riskDate": "2026-05-04T00:00:00.000Z"}',
              '{"customer": "ada@example.test", "score": "28.5", "riskDate": "x"}',
              '{"customer": "ada@example.test", "Score": 1.0, "riskDate": "x"}',
              '{"customer": "ada@exa']
    decoded = decode_risk_events(messages(spark, [bytearray(v.encode()) for v in values])).orderBy("offset")
    rows = [(r["customer"], r["score"], r["reason"]) for r in decoded.collect()]
    assert rows == [("ada@example.test", 2.5, None), ("ada@example.test", None, "bad_score"),
                    ("ada@example.test", None, "bad_score"), (None, None, "bad_json")]


def test_join_multiplies_repeated_profiles_and_matches_exact_text(spark):
    scores = spark.createDataFrame([("ada@example.test", 1.0), ("ada@example.test", 2.0),
                                    ("ada@example.test", 3.0), ("ADA@example.test", 4.0), (None, 5.0)],
                                   "customer string, score float")
    profiles = spark.createDataFrame([("ada@example.test", "1961"), ("ada@example.test", "1961"), (None, "1970")],
                                     "email string, birthYear string")
    assert enrich_risk(scores, profiles).count() == 6


def test_word_count_keeps_empty_tokens(spark):
    lines = spark.createDataFrame([("a  b a",), (None,), ("",)], "value string")
    got = {r["word"]: r["count"] for r in word_count_of(lines).collect()}
    assert got == {"a": 2, "b": 1, "": 2}


def test_line_color_and_membership(spark):
    stops = spark.createDataFrame([(1, 10, True, True, False), (2, 11, False, False, False), (3, 12, None, None, True)],
                                  "stop_id long, station_id long, red boolean, blue boolean, green boolean")
    colors = [r[0] for r in stops.orderBy("stop_id").select(line_color(F.col("red"), F.col("blue"),
                                                                         F.col("green"))).collect()]
    assert colors == ["red", "", "green"]
    lines = sorted((r["stop_id"], r["line"]) for r in line_membership_of(stops).collect())
    assert lines == [(1, "blue"), (1, "red"), (3, "green")]


def test_name_slug_and_title_words(spark):
    df = spark.createDataFrame([("King's Cross/North-End", "partly_cloudy")], "n string, s string")
    row = df.select(name_slug(F.col("n")), title_words(F.col("s"))).first()
    assert tuple(row) == ("kings_cross_and_north_end", "Partly Cloudy")


def test_latest_total_replaces_the_old_one(spark):
    df = spark.createDataFrame([(40000, 3, 1), (40000, 5, 2)], "station_id long, total long, seq long")
    assert latest_by_key(df, ["station_id"], ["seq"], ["total"]).first()["total"] == 5


def test_counting_every_message_and_one_per_key(spark):
    rows = [("t", 0, 0, T0, 100, 40000), ("t", 0, 1, T0, 100, 40000), ("t", 0, 2, T0, 101, 40000)]
    entries = spark.createDataFrame(rows, f"{ENVELOPE}, key_timestamp long, station_id long")
    assert station_totals_of(entries).first()["COUNT"] == 3
    assert table_count_of(entries).first()["COUNT"] == 2


def arrivals(spark, rows):
    schema = (f"{ENVELOPE}, line string, station_id long, direction string, train_id string, "
              "train_status string, prev_station_id long, prev_direction string")
    full = [("t", 0, i, T0 + dt.timedelta(minutes=i), *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, schema)


def test_departure_clears_a_platform_whichever_train_is_there(spark):
    df = arrivals(spark, [
        ("red", 1, "a", "X", "in_service", None, None),   # X arrives at P
        ("red", 1, "a", "Y", "in_service", None, None),   # Y arrives at P
        ("red", 2, "a", "X", "in_service", 1, "a"),       # X moves on to Q, leaving P
        ("red", 3, "b", "Z", "in_service", 3, "b"),       # arrival from the same platform
        ("red", 4, "a", "W", "in_service", 9, None),      # previous direction missing: no departure
    ])
    got = {(r["station_id"], r["direction"]): r["train_id"] for r in occupancy_of(movements_of(df)).collect()}
    assert got == {(2, "a"): "X", (3, "b"): "Z", (4, "a"): "W"}
    assert movements_of(df).where(F.col("phase") == 0).count() == 2


def test_weather_defaults_then_labels(spark):
    empty = spark.createDataFrame([], f"{ENVELOPE}, temperature float, status string")
    assert tuple(current_weather_of(empty).first()) == (70.0, "sunny")
    one = spark.createDataFrame([("w", 0, 0, T0, -3.7, "partly_cloudy")], f"{ENVELOPE}, temperature float, status string")
    now = current_weather_of(one)
    row = now.select(F.col("temperature").cast("int"), title_words(F.col("status"))).first()
    assert tuple(row) == (-3, "Partly Cloudy")


def test_board_shows_transfer_totals_on_both_lines(spark):
    stations = spark.createDataFrame([("red", 40000, "Meridian", 1), ("blue", 40000, "Meridian", 4),
                                      ("red", 40001, "Quiet", 2)],
                                     "line string, station_id long, station_name string, order int")
    occupancy = spark.createDataFrame([("red", 40000, "a", "RL001", "in_service")],
                                      "line string, station_id long, direction string, train_id string, "
                                      "train_status string")
    totals = spark.createDataFrame([(40000, 7)], "STATION_ID long, COUNT long")
    weather = spark.createDataFrame([(-3.7, "partly_cloudy")], "temperature float, status string")
    got = {(r["line"], r["station_id"]): (r["train_a"], r["train_b"], r["entries"], r["temperature"], r["weather"])
           for r in board_of(stations, occupancy, totals, weather).collect()}
    assert got[("red", 40000)] == ("RL001", "---", 7, -3, "Partly Cloudy")
    assert got[("blue", 40000)] == ("---", "---", 7, -3, "Partly Cloudy")
    assert got[("red", 40001)][2] == 0


def test_route_loop_flips_at_both_ends(spark):
    stops = spark.createDataFrame([(1, 100, 0, True), (2, 101, 1, True), (3, 102, 2, True)],
                                  "stop_id long, station_id long, order int, red boolean").withColumn(
        "blue", F.lit(False)).withColumn("green", F.lit(False))
    moves = {(r["station_id"], r["direction"]): (r["next_station_id"], r["next_direction"])
             for r in route_next_stop_of(route_neighbors_of(stops)).collect()}
    assert moves == {(100, "b"): (101, "b"), (101, "b"): (102, "a"), (102, "a"): (101, "a"),
                     (101, "a"): (100, "b")}


@pytest.mark.parametrize("day,avg,expected", [(dt.date(2026, 5, 4), 602.5, 602), (dt.date(2026, 5, 4), 791.5, 792),
                                              (dt.date(2026, 5, 9), 10.0, 20), (dt.date(2026, 5, 10), 10.0, 30)])
def test_daily_ridership_rounds_half_even_by_day_type(spark, day, avg, expected):
    df = spark.createDataFrame([(day, avg)], "d date, w double")
    saturday, sunday = F.lit(20.0), F.lit(30.0)
    assert df.select(daily_ridership(F.col("d"), F.col("w"), saturday, sunday)).first()[0] == expected


def test_expected_entries_per_step(spark):
    df = spark.createDataFrame([(12000.0, 0.125), (None, 0.5)], "r double, q double")
    assert [r[0] for r in df.select(expected_entries(F.col("r"), F.col("q"), 300)).collect()] == [125, None]


def test_route_order_is_recovered_from_train_moves(spark):
    # A made-up line of five stations, 7 -> 3 -> 9 -> 1 -> 5. A train keeps the direction it left in until it arrives.
    line = [7, 3, 9, 1, 5]
    onward = [("red", b, a, "b") for a, b in zip(line, line[1:])]
    back = [("red", b, a, "a") for a, b in zip(line[::-1], line[::-1][1:])]
    stray = [("red", 5, 3, "b")]
    df = spark.createDataFrame(2 * (onward + back) + stray,
                               "line string, station_id long, prev_station_id long, prev_direction string")
    ranked = rank_to_end(inferred_successors(df), rounds=4)
    to_end = {r["station_id"]: r["to_end"] for r in ranked.collect()}
    assert [to_end[s] for s in line] == [4, 3, 2, 1, 0]


def test_relational_building_blocks(spark):
    from switchyard.operators.relational import (
        filter_not_null,
        flatten_struct,
        known_stations_only,
        sql_over_views,
        unknown_stations_only,
    )

    df = spark.createDataFrame([(1, ("a", "")), (2, (None, "b"))], "id int, s struct<x: string, y: string>")
    flat = flatten_struct(df, "s")
    assert flat.columns == ["id", "x", "y"]
    assert [r["id"] for r in filter_not_null(flat, ["x", "y"]).collect()] == [1]
    joined = sql_over_views(spark, "SELECT l.id FROM l JOIN r ON l.id = r.id", l=flat, r=flat.where("id = 2"))
    assert [r[0] for r in joined.collect()] == [2]
    events = spark.createDataFrame([(1,), (5,)], "station_id long")
    stations = spark.createDataFrame([(1,), (1,)], "station_id long")
    assert [r[0] for r in known_stations_only(events, stations).collect()] == [1]
    assert [r[0] for r in unknown_stations_only(events, stations).collect()] == [5]


def test_csv_reader_handles_quotes_flags_and_spaces(spark, tmp_path):
    from switchyard.sources.files import STOPS_CSV_SCHEMA, read_csv

    path = tmp_path / "stops.csv"
    # A made-up stop row with a quoted comma, upper-case flags and spaces after commas.
    path.write_text('stop_id,direction_id,stop_name,station_name,station_descriptive_name,station_id,order,'
                    'red,blue,green\n'
                    '30001, E, "Lake (North, South)", Lake, "Lake (Red Line)", 40001, 3, TRUE, FALSE, false\n')
    row = read_csv(spark, str(path), STOPS_CSV_SCHEMA).first()
    assert (row["stop_id"], row["stop_name"], row["station_id"], row["red"], row["blue"]) == \
        (30001, "Lake (North, South)", 40001, True, False)


def test_board_router_tags_by_topic(spark):
    from switchyard.plans.board.queries import route_messages

    df = spark.createDataFrame([("transit.db.stations", "red"), ("transit.station.arrivals.lake", "orange"),
                                ("transit.station.arrivals.lake", "blue"), ("transit.turnstile.summary", None),
                                ("other", "red")], "topic string, line string")
    assert sorted((r["kind"], r["line"] or "") for r in route_messages(df).collect()) == \
        [("arrival", "blue"), ("count", ""), ("station", "red")]


def test_message_key_and_text_reading(spark, tmp_path):
    from switchyard.functions.time import epoch_millis_key
    from switchyard.sources.files import read_text
    from switchyard.sources.topics import cast_key_value

    ts = spark.createDataFrame([(dt.datetime(2026, 5, 4, 0, 0, 0, 1500, tzinfo=dt.timezone.utc),)], "t timestamp")
    assert ts.select(epoch_millis_key(F.col("t")).alias("k")).first()["k"]["timestamp"] == 1777852800002
    raw = spark.createDataFrame([(bytearray(b"k1"), bytearray(b'{"a": 1}'))], "key binary, value binary")
    assert tuple(cast_key_value(raw).first()) == ("k1", '{"a": 1}')
    (tmp_path / "lines.txt").write_text("a b\n\nc\n")
    assert [r[0] for r in read_text(spark, str(tmp_path / "lines.txt")).collect()] == ["a b", "", "c"]


def test_bucketed_sequence_operators_equal_plain_windows(spark):
    from pyspark.sql import Window

    from switchyard.operators.sequences import last_values, next_in_order, previous_in_order, running_count, running_max

    # Two keys; times spread over buckets of 10 with gaps, ties broken by seq.
    rows = [(k, t, s, (t * 7 + s) % 5) for k in ("x", "y") for s, t in enumerate([1, 3, 3, 12, 35, 36, 58, 90])]
    rows += [("z", 5, 0, None)]
    df = spark.createDataFrame(rows, "k string, t long, seq long, v long")
    bucket = F.floor(F.col("t") / 10)
    order = ["t", "seq"]
    w = Window.partitionBy("k").orderBy(*order)
    want = df.select("k", "t", "seq",
                     F.lag("v").over(w).alias("prev_v"), F.lead("t").over(w).alias("next_t"),
                     F.row_number().over(w).alias("n"),
                     F.max("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("m"),
                     F.collect_list("t").over(w.rowsBetween(-2, 0)).alias("last"))
    got = previous_in_order(df, ["k"], order, ["v"], bucket)
    got = next_in_order(got, ["k"], order, ["t"], bucket)
    got = running_count(got, ["k"], order, bucket, "n")
    got = running_max(got, ["k"], order, F.col("v"), bucket, "m")
    got = last_values(got, ["k"], order, F.col("t"), 3, bucket, "last")
    cols = ["k", "t", "seq", "prev_v", "next_t", "n", "m", "last"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))


# Made-up message values and what a strict decoder makes of them: customer, score, reason.
RISK_VALUES = [
    (b'{"customer":"a@x","score":1.5,"riskDate":"d"}', "a@x", 1.5, None),
    (b'{"customer":"a@x","score":1.5,"riskDate":"d"} and more', None, None, "bad_json"),
    (b'{"customer":"a@x","score":1.5,"riskDate":"d"}{"customer":"b@x"}', None, None, "bad_json"),
    (b'{"customer":"a@x","score":1.5,"riskDate":"d"},{"customer":"b@x"}', None, None, "bad_json"),
    (b'{"customer":"a@x","score":1.5,"riskDate":"d"}]} junk', None, None, "bad_json"),
    (b'{"customer":"a@x","score":1.5,"riskDate":"d"}],"x":[2', None, None, "bad_json"),
    (b"{'customer':'a@x','score':1.5,'riskDate':'d'}", None, None, "bad_json"),
    (b'{"customer":"a@x","score":NaN,"riskDate":"d"}', None, None, "bad_json"),
    (b'{"customer":"a@x","score":"NaN","riskDate":"d"}', "a@x", None, "bad_score"),
    (b'{"customer":"a@x","score":"1.5","riskDate":"d"}', "a@x", None, "bad_score"),
    (b'{"customer":"a@x","score":1.5,"riskDate":"\xff"}', None, None, "bad_json"),
    (b'[1]', None, None, "bad_json"),
    (b'', None, None, "bad_json"),
    (None, None, None, "bad_json"),
]


def test_risk_messages_must_be_one_standard_json_object(spark):
    from switchyard.operators.decode import decode_risk_events

    df = spark.createDataFrame([(i, v[0]) for i, v in enumerate(RISK_VALUES)], "offset long, value binary")
    got = {r["offset"]: (r["customer"], r["score"], r["reason"]) for r in decode_risk_events(df).collect()}
    assert got == {i: v[1:] for i, v in enumerate(RISK_VALUES)}


def test_change_documents_must_be_standard_json(spark):
    import base64
    import json

    from switchyard.operators.decode import decode_change_feed

    # Made-up profile documents.
    profile = b'{"email":"a@x","birthDay":"1950-01-02"}'
    documents = {profile: None, profile + b" tail": "bad_document", profile + b"]} junk": "bad_document",
                 profile + b'],"x":[2': "bad_document", profile.replace(b'"', b"'"): "bad_document",
                 b'{"email":"a@x","birthDay":"\xff"}': "bad_document", b"{}": "not_customer"}
    values = [json.dumps({"key": "Q", "zSetEntries": [{"element": base64.b64encode(d).decode(), "score": 0}]}).encode()
              for d in documents]
    tails = [b"]", b"]} junk", b'],"x":[2']
    df = spark.createDataFrame(list(enumerate([*values, *[values[0] + tail for tail in tails]])), "offset long, value binary")
    got = {r["offset"]: r["reason"] for r in decode_change_feed(df).collect()}
    assert got == dict(enumerate([*documents.values(), *["bad_json"] * len(tails)]))


def test_stop_messages_must_be_standard_json(spark):
    from switchyard.operators.decode import decode_stop_messages

    stop = b'{"stop_id":1,"station_id":2,"station_name":"A"}'
    values = [stop, stop + b"]} junk", stop + b'],"x":[2', stop[:-1]]
    df = spark.createDataFrame(list(enumerate(values)), "offset long, value binary")
    got = {r["offset"]: r["decoded"] for r in decode_stop_messages(df).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False}


def test_long_chains_of_lines_are_one_component(spark):
    from switchyard.plans.network.queries import components_of

    # Seventy made-up lines, each sharing a station with the next.
    route = [(f"l{i:02}", i + k, k) for i in range(70) for k in (0, 1)]
    got = components_of(spark.createDataFrame(route, "line string, station_id long, position int")).collect()
    assert {(r["component_id"], r["component_size"]) for r in got} == {(0, 71)}


def test_messages_of_a_large_topic_are_dealt_into_parts(spark, tmp_path, monkeypatch):
    """Made-up messages in one file, every tenth of them twice."""
    from switchyard.sources import tables

    monkeypatch.setattr(tables, "MESSAGES_TOGETHER", 100)
    ids = spark.range(2000).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), (F.col("id") % 7).alias("n"))
    ids.union(ids.where("offset % 10 = 0")).coalesce(1).write.parquet(f"{tmp_path}/made_up.parquet")
    rows = tables.read_messages(spark, str(tmp_path), "made_up", ["n"])
    parts = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == 2000 and max(parts) < 200
    assert sorted(map(tuple, rows.collect())) == [("t", 0, i, i % 7) for i in range(2000)]


def test_copies_and_resent_messages_are_counted_in_parts(spark, monkeypatch):
    """Made-up messages: equal contents in two partitions and under a null topic, copies, null keys and null values."""
    from switchyard.plans.quality import queries

    monkeypatch.setattr(queries, "MESSAGES_TOGETHER", 100)
    messages = [(topic, partition, i, None if i % 3 else b"k", None if i % 5 == 0 else bytes([i % 50]))
                for topic, partition in (("t", 0), ("t", 1), (None, 0)) for i in range(500)]
    made = spark.createDataFrame(messages + messages[::10], "topic string, partition int, offset long, key binary, value binary")
    report = queries.duplicate_report_of(queries.content_rows(made, "risk_events"))
    before_dealing = report._jdf.queryExecution().executedPlan().toString().partition("REPARTITION_BY_NUM")[2]
    assert before_dealing and "Aggregate" not in before_dealing
    contents = {(m[0], m[1], m[3], m[4]) for m in messages}
    assert [tuple(r)[1:] for r in report.collect()] == [(1650, 1500, 150, 1500 - len(contents))]
