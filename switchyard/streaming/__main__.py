"""Start a streaming job from the shell.

    python -m switchyard.streaming --brokers host:9092 --checkpoint /shared/checkpoints/risk
    python -m switchyard.streaming --landed /data/landed --out /data/topics --checkpoint /shared/checkpoints/risk
    python -m switchyard.streaming platform_occupancy --landed /data/landed --out /data/tables --checkpoint /shared/checkpoints/trains
    python -m switchyard.streaming status_board --out /data/tables

The default job is ``risk_enrichment``. With ``--brokers`` it reads both topics from
the broker from the earliest offset and publishes the joined rows to
``--out-topic``. With ``--landed`` it replays the topics from folders of landed
Parquet files and publishes files under ``--out``.

The other jobs keep a table up to date from a folder of landed files and store
its changes in ``<out>/<job>``. ``status_board`` shows the board that four of
these tables make up, and ends.

The checkpoint makes a restart resume where the stream stopped.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from switchyard.session import build_session
from switchyard.sinks.topics import TopicSink
from switchyard.sources.topics import kafka_stream, landed_stream
from switchyard.streaming import jobs

# Each table's job and the folder of landed messages that it reads.
TABLE_JOBS = {
    "station_table": (jobs.start_station_table, "stop_messages"),
    "platform_occupancy": (jobs.start_platform_occupancy, "arrivals"),
    "turnstile_totals": (jobs.start_turnstile_totals, "turnstile_entries"),
    "window_counts": (jobs.start_window_counts, "turnstile_entries"),
    "current_weather": (jobs.start_current_weather, "weather_readings"),
    "latest_profiles": (jobs.start_latest_profiles, "redis_changes"),
    "risk_running_stats": (jobs.start_risk_running_stats, "risk_events"),
}
BOARD_STATIONS = "board_stations"


def landed_topic(spark: SparkSession, landed: str, name: str):
    folder = os.path.join(landed, name)
    schema = spark.read.option("recursiveFileLookup", "true").parquet(folder).schema
    return landed_stream(spark, folder, schema)


def start_table(spark: SparkSession, job: str, landed: str, out: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Keep the table of ``job`` in ``<out>/<job>``; the station table also keeps the stations the board needs."""
    start, topic = TABLE_JOBS[job]
    more = {"board_path": os.path.join(out, BOARD_STATIONS)} if job == "station_table" else {}
    return start(landed_topic(spark, landed, topic), os.path.join(out, job), checkpoint, trigger=trigger, **more)


def board_from(spark: SparkSession, out: str):
    """The status board, from the tables that the jobs keep below ``out``."""
    return jobs.status_board_from_changelogs(spark, *[os.path.join(out, name) for name in (
        BOARD_STATIONS, "platform_occupancy", "turnstile_totals", "current_weather")])


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", default="risk_enrichment", choices=["risk_enrichment", *TABLE_JOBS, "status_board"])
    parser.add_argument("--brokers")
    parser.add_argument("--landed", help="folder with a subfolder of Parquet files for each topic")
    parser.add_argument("--out", help="output folder when replaying landed files")
    parser.add_argument("--changes-topic", default="cache.changes")
    parser.add_argument("--risk-topic", default="balance.risk.scores")
    parser.add_argument("--out-topic", default="risk.enriched")
    parser.add_argument("--checkpoint", help="required by all jobs but status_board")
    parser.add_argument("--once", action="store_true", help="process what is available, then stop")
    parser.add_argument("--shuffle-partitions", type=int, default=None,
                        help="state partitions; fixed in the checkpoint by the first run")
    args = parser.parse_args()
    from_broker = args.job == "risk_enrichment" and args.brokers
    if not args.out and not from_broker:
        parser.error("give --out" + (" and --landed, or --brokers" if args.job == "risk_enrichment" else ""))
    if args.job != "status_board" and not (args.checkpoint and (args.landed or from_broker)):
        parser.error("give --checkpoint and --landed")

    spark = build_session(app_name=args.job.replace("_", "-"), shuffle_partitions=args.shuffle_partitions)
    trigger = {"availableNow": True} if args.once else None
    if args.job == "status_board":
        board = board_from(spark, args.out)
        board.show(board.count(), truncate=False)
        return
    if args.job in TABLE_JOBS:
        start_table(spark, args.job, args.landed, args.out, args.checkpoint, trigger)
    else:
        if from_broker:
            changes, risk = (kafka_stream(spark, args.brokers, topic=t) for t in (args.changes_topic, args.risk_topic))
            sink = TopicSink("kafka", args.brokers)
        else:
            changes, risk = (landed_topic(spark, args.landed, name) for name in ("redis_changes", "risk_events"))
            sink = TopicSink("files", args.out)
        jobs.start_risk_enrichment(changes, risk, sink, args.out_topic, args.checkpoint, trigger)
    spark.streams.awaitAnyTermination()  # a query that fails ends the job
    for query in spark.streams.active:
        query.awaitTermination()


if __name__ == "__main__":
    main()
