"""Transit jobs against their plain-SQL statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from switchyard.operators.decode import decode_stop_messages
from switchyard.operators.materialize import settle
from switchyard.operators.messages import latest_by_key
from switchyard.plans.board import queries as board
from switchyard.plans.board import reference_sql as board_sql
from switchyard.plans.entries import queries as entries
from switchyard.plans.entries import reference_sql as entries_sql
from switchyard.plans.network import queries as network
from switchyard.plans.network import reference_sql as network_sql
from switchyard.plans.quality import queries as quality
from switchyard.plans.quality import reference_sql as quality_sql
from switchyard.plans.ridership import queries as ridership
from switchyard.plans.ridership import reference_sql as ridership_sql
from switchyard.plans.stations import queries as stations
from switchyard.plans.stations import reference_sql as stations_sql
from switchyard.plans.text import queries as text
from switchyard.plans.text import reference_sql as text_sql
from switchyard.plans.entries.queries import station_totals_of
from switchyard.plans.trains import queries as trains
from switchyard.plans.trains import reference_sql as trains_sql
from switchyard.plans.trains.queries import MOVEMENT_INPUT, movements_of, occupancy_of
from switchyard.plans.weather import queries as weather
from switchyard.plans.weather import reference_sql as weather_sql
from switchyard.plans.weather.queries import current_weather_of
from switchyard.sources.tables import read_messages
from tests.support import assert_same, spark_rows

CASES = [
    (stations.station_table_stream, stations_sql.STATION_TABLE_SQL),
    (stations.station_table_changelog, stations_sql.STATION_CHANGELOG_SQL),
    (stations.station_changelog_compaction, stations_sql.COMPACTED_STATION_CHANGELOG_SQL),
    (stations.stops_checked_load, stations_sql.STOPS_CHECKED_LOAD_SQL),
    (stations.stops_incremental_poll, stations_sql.STOPS_INCREMENTAL_POLL_SQL),
    (stations.line_membership, stations_sql.LINE_MEMBERSHIP_SQL),
    (stations.route_neighbors, stations_sql.ROUTE_NEIGHBORS_SQL),
    (stations.route_next_stop, stations_sql.ROUTE_NEXT_STOP_SQL),
    (stations.transfer_stations, stations_sql.TRANSFER_STATIONS_SQL),
    (stations.station_topics, stations_sql.STATION_TOPICS_SQL),
    (stations.arrivals_by_station_topic, stations_sql.ARRIVALS_BY_STATION_TOPIC_SQL),
    (stations.unknown_station_events, stations_sql.UNKNOWN_STATION_EVENTS_SQL),
    (trains.arrival_movements, trains_sql.ARRIVAL_MOVEMENTS_SQL),
    (trains.platform_occupancy, trains_sql.PLATFORM_OCCUPANCY_SQL),
    (trains.platform_headways, trains_sql.PLATFORM_HEADWAYS_SQL),
    (trains.segment_travel_times, trains_sql.SEGMENT_TRAVEL_TIMES_SQL),
    (trains.train_latest_position, trains_sql.TRAIN_LATEST_POSITION_SQL),
    (trains.next_train_arrivals, trains_sql.NEXT_TRAIN_ARRIVALS_SQL),
    (trains.riders_per_arrival, trains_sql.RIDERS_PER_ARRIVAL_SQL),
    (trains.line_service_summary, trains_sql.LINE_SERVICE_SUMMARY_SQL),
    (trains.train_runs_sessionized, trains_sql.TRAIN_RUNS_SQL),
    (trains.train_status_incidents, trains_sql.TRAIN_STATUS_INCIDENTS_SQL),
    (trains.breakdown_impact, trains_sql.BREAKDOWN_IMPACT_SQL),
    (trains.arrivals_per_topic, trains_sql.ARRIVALS_PER_TOPIC_SQL),
    (trains.arrivals_landing, trains_sql.ARRIVALS_LANDING_SQL),
    (entries.turnstile_summary, entries_sql.TURNSTILE_SUMMARY_SQL),
    (entries.turnstile_table_count, entries_sql.TURNSTILE_TABLE_COUNT_SQL),
    (entries.turnstile_totals_changelog, entries_sql.TURNSTILE_TOTALS_CHANGELOG_SQL),
    (entries.hourly_station_entries, entries_sql.HOURLY_STATION_ENTRIES_SQL),
    (entries.turnstile_window_counts, entries_sql.TURNSTILE_WINDOW_COUNTS_SQL),
    (entries.busiest_stations_daily, entries_sql.BUSIEST_STATIONS_DAILY_SQL),
    (entries.daily_entries_by_line, entries_sql.DAILY_ENTRIES_BY_LINE_SQL),
    (entries.station_name_mismatch, entries_sql.STATION_NAME_MISMATCH_SQL),
    (entries.hour_curve_fit, entries_sql.HOUR_CURVE_FIT_SQL),
    (entries.station_day_type_ridership, entries_sql.STATION_DAY_TYPE_RIDERSHIP_SQL),
    (entries.entries_vs_estimate, entries_sql.ENTRIES_VS_ESTIMATE_SQL),
    (entries.entries_by_weather, entries_sql.ENTRIES_BY_WEATHER_SQL),
    (ridership.ridership_estimate, ridership_sql.RIDERSHIP_ESTIMATE_SQL),
    (ridership.seed_conflicts, ridership_sql.SEED_CONFLICTS_SQL),
    (weather.current_weather, weather_sql.CURRENT_WEATHER_SQL),
    (weather.weather_hourly, weather_sql.WEATHER_HOURLY_SQL),
    (quality.event_contract_violations, quality_sql.EVENT_CONTRACT_VIOLATIONS_SQL),
    (quality.duplicate_message_report, quality_sql.DUPLICATE_MESSAGE_REPORT_SQL),
    (quality.late_message_report, quality_sql.LATE_MESSAGE_REPORT_SQL),
    (board.status_board, board_sql.STATUS_BOARD_SQL),
    (text.word_count, text_sql.WORD_COUNT_SQL),
    (network.station_hop_distance, network_sql.STATION_HOP_DISTANCE_SQL),
    (network.network_components, network_sql.NETWORK_COMPONENTS_SQL),
    (network.station_reach_hourly, network_sql.STATION_REACH_HOURLY_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, con_small, job, statement):
    assert_same(job(spark, sf_small), con_small, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, con_odd, job, statement):
    assert_same(job(spark, odd_dir), con_odd, statement)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_board_updates_add_up_to_the_board_at_any_hour(spark, folder, request):
    base_dir = request.getfixturevalue(folder)
    updates, _ = settle(board.status_board_updates(spark, base_dir))
    hours = sorted(row[0] for row in updates.select("refreshed_at").distinct().collect())
    assert len(hours) > 100
    for hour in (hours[0], hours[2], hours[60], hours[-1]):
        def until(table, columns):
            return read_messages(spark, base_dir, table, ["timestamp", *columns]).where(F.col("timestamp") < F.lit(hour))
        expected = board.board_of(
            board.board_stations_from(decode_stop_messages(until("stop_messages", ["value"])).where("decoded")),
            occupancy_of(movements_of(until("arrivals", MOVEMENT_INPUT))),
            station_totals_of(until("turnstile_entries", ["station_id"])),
            current_weather_of(until("weather_readings", ["temperature", "status"]).where("temperature is not null and status is not null")))
        shown = latest_by_key(updates.where(F.col("refreshed_at") <= F.lit(hour)), ["line", "station_id"], ["refreshed_at"])
        assert spark_rows(shown.select(*board.BOARD_COLUMNS)) == spark_rows(expected.select(*board.BOARD_COLUMNS))
