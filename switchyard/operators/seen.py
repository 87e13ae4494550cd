"""Dropping copies of messages from endless streams, with state that doesn't grow with every message."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from switchyard.operators.messages import MESSAGE_ID

STATE = "starts array<bigint>, ends array<bigint>"
# Neighbouring offsets of a topic partition that one task handles together.
OFFSETS_TOGETHER = 100_000
STRETCH = "_stretch"


def with_offsets(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Intervals ``starts`` up to but without ``ends`` that also hold ``offsets``, as few as possible."""
    starts, ends = np.concatenate([starts, offsets]), np.concatenate([ends, offsets + 1])
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    apart = np.flatnonzero(starts[1:] > reach[:-1])
    return starts[np.append(0, apart + 1)], reach[np.append(apart, len(starts) - 1)]


def sift(seen: tuple[np.ndarray, np.ndarray], batch: pd.DataFrame) -> tuple[pd.DataFrame, tuple[np.ndarray, np.ndarray]]:
    """The rows of ``batch`` whose offset is new, once each, and the intervals ``seen`` with their offsets."""
    starts, ends = seen
    batch = batch.drop_duplicates("offset")
    offsets = batch["offset"].to_numpy()
    if not len(offsets):
        return batch, seen
    place = np.searchsorted(starts, offsets, "right") - 1
    known = (place >= 0) & (offsets < ends[place]) if len(ends) else np.zeros(len(offsets), bool)
    return batch[~known], with_offsets(starts, ends, offsets)


class SeenOffsets(StatefulProcessor):
    """Passes on the rows of a stretch of a topic partition whose offset is new."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", STATE)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        seen = tuple(np.array(x, np.int64) for x in (self.seen.get() if self.seen.exists() else ([], [])))
        for batch in rows:
            new, seen = sift(seen, batch)
            yield new
        self.seen.update(tuple(x.tolist() for x in seen))

    def close(self) -> None:
        pass


def first_sightings(messages: DataFrame) -> DataFrame:
    """A stream's messages without the copies of any it had before.

    For each stretch of a topic partition the offsets seen are kept as intervals. A broker
    numbers messages in order, so they grow together, and the state holds one
    interval for each stretch and each gap: an offset that is still missing or never came.
    The stretches of a busy topic partition are dealt out among tasks, and pass in Arrow batches.
    The session needs the RocksDB state store.
    """
    return by_stretch(messages).transformWithStateInPandas(SeenOffsets(), messages.schema, "Append", "None")


def by_stretch(messages: DataFrame) -> GroupedData:
    dealt = messages.withColumn(STRETCH, F.floor(F.col("offset") / F.lit(OFFSETS_TOGETHER)))
    return dealt.groupBy("topic", "partition", STRETCH)


def first_sightings_to_total(messages: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``first_sightings``, for streams that keep running totals of the messages.

    Spark lets an aggregate in update mode follow this kind of step, and it works with any state store.
    """
    def pass_new(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = tuple(np.array(x, np.int64) for x in (state.get if state.exists else ([], [])))
        for batch in rows:
            new, seen = sift(seen, batch)
            yield new[columns]
        state.update(tuple(x.tolist() for x in seen))

    # The values pass as text, as pandas would round large integers next to a null.
    kinds = messages.select(*columns).schema
    as_text = messages.select(*MESSAGE_ID, *[F.col(c).cast("string").alias(c) for c in columns])
    new = by_stretch(as_text).applyInPandasWithState(pass_new, as_text.select(*columns).schema, STATE, "Append", GroupStateTimeout.NoTimeout)
    return new.select(*[F.col(c).cast(kinds[c].dataType).alias(c) for c in columns])
