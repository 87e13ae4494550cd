"""Landing transit events from one stream: clean messages by kind, the others in a quarantine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from switchyard.operators.messages import MESSAGE_ID
from switchyard.operators.seen import first_sightings
from switchyard.plans.quality.queries import REQUIRED_FIELDS, fields_missing, with_violations
from switchyard.sinks.tables import changelog_writer

QUARANTINE = "quarantine"
KIND = "kind"


def one_stream(topics: dict[str, DataFrame]) -> DataFrame:
    """The streams of several kinds of events as one, each row with its kind and, where it has them, the columns of others null."""
    streams = [rows.withColumn(KIND, F.lit(kind)) for kind, rows in topics.items()]
    joined = streams[0]
    for stream in streams[1:]:
        joined = joined.unionByName(stream, allowMissingColumns=True)
    return joined


def landing_steps(path: str, columns: dict[str, list[str]]) -> list[Callable[[DataFrame, int], None]]:
    """What each batch does, in order: store the clean messages of each kind, then all others with their violations.

    Every step stores a batch once, whatever happened before. So when a batch
    breaks off between two steps and comes again after a restart, the steps
    done are skipped and the others catch up. The last step always runs the batch, which saves its state.
    """
    def clean(kind: str) -> Callable[[DataFrame, int], None]:
        store = changelog_writer(f"{path}/{kind}", rerun=False)
        return lambda batch, batch_id: store(_checked(batch, kind, columns[kind]).where("size(violations) = 0").drop("violations"), batch_id)

    def reject(batch: DataFrame, batch_id: int) -> None:
        changelog_writer(f"{path}/{QUARANTINE}")(rejected(batch, columns), batch_id)

    return [*map(clean, columns), reject]


def rejected(batch: DataFrame, columns: dict[str, list[str]]) -> DataFrame:
    """The messages of all kinds that lack a required field, with their ``violations``, in one pass over ``batch``."""
    violations = F.coalesce(*[F.when(F.col(KIND) == kind, fields_missing(names, REQUIRED_FIELDS[kind])) for kind, names in columns.items()])
    return batch.withColumn("violations", violations).where("size(violations) > 0")


def _checked(batch: DataFrame, kind: str, columns: list[str]) -> DataFrame:
    return with_violations(batch.where(F.col(KIND) == kind).select(columns), REQUIRED_FIELDS[kind])


def start_checked_landing(topics: dict[str, DataFrame], path: str, checkpoint: str, trigger: dict | None = None,
                          steps: list[Callable[[DataFrame, int], None]] | None = None) -> StreamingQuery:
    """Land every message of ``topics`` once: in ``<path>/<kind>`` if it has all required fields, else in ``<path>/quarantine``.

    ``topics`` has a stream for each kind of ``REQUIRED_FIELDS`` to be landed. Read the
    tables with ``sinks.tables.landed_rows``. ``steps`` are those of ``landing_steps`` unless given.
    """
    steps = steps or landing_steps(path, {kind: rows.columns for kind, rows in topics.items()})

    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for step in steps:
                step(batch, batch_id)
        finally:
            batch.unpersist()

    writer = first_sightings(one_stream(topics)).writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.queryName("checked_landing").start()


def landed_in(clean: dict[str, DataFrame], quarantine: DataFrame) -> DataFrame:
    """Where each landed message lies: ``topic, partition, offset, landed_in, violations``."""
    none = F.array().cast("array<string>")
    parts = [rows.select(*MESSAGE_ID, F.lit("clean").alias("landed_in"), none.alias("violations")) for rows in clean.values()]
    result = quarantine.select(*MESSAGE_ID, F.lit(QUARANTINE).alias("landed_in"), "violations")
    for part in parts:
        result = result.unionByName(part)
    return result
