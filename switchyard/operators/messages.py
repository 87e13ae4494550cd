"""Message identity, log order and keyed upserts.

A message is identified by ``(topic, partition, offset)``; at-least-once
landing can store it more than once, always with equal content. Spark rows have
no order, so every "latest" or "first" takes an explicit ordering column list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_ID = ("topic", "partition", "offset")
ENVELOPE_COLUMNS = ("topic", "partition", "offset", "timestamp")
# Log order across partitions of one topic: broker time, then position.
LOG_ORDER = ("timestamp", "partition", "offset")


def distinct_messages(df: DataFrame, columns: Sequence[str] | None = None,
                      id_columns: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """Keep one row per message id, with the id and ``columns``.

    Copies of a message are equal, so in batch the distinct rows over the id
    and the needed columns are exactly the messages. Grouping on the columns
    themselves keeps the aggregate hash-based with a partial step before the
    shuffle, whereas keeping one arbitrary copy of text or binary columns
    would force a sort of every row. List only the columns the job needs:
    the scan is pruned to them. A stream drops copies on its state store.
    """
    ids = list(id_columns)
    wanted = ids + [c for c in (columns if columns is not None else df.columns) if c not in ids]
    narrowed = df.select(*wanted)
    if df.isStreaming:
        return narrowed.dropDuplicates(ids)
    return narrowed.distinct()


def fence(df: DataFrame) -> DataFrame:
    """Stop later filters from being pushed into an expensive projection.

    Catalyst pushes a filter below the projection that computes its columns
    by substituting their expressions, so a filter on a decoded field would
    parse the payload again for every reference. Passing the decoded columns
    through a one-element ``inline`` keeps such filters above this point. The
    envelope columns pass through unchanged, so a partitioning on the message
    id survives; rows and their order are unchanged.
    """
    keep = [c for c in ENVELOPE_COLUMNS if c in df.columns]
    rest = [c for c in df.columns if c not in keep]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c) for c in rest]))))


def _as_columns(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def ordering(*items: str | Column) -> Column:
    """A struct that compares like the listed columns, left to right."""
    cols = _as_columns(items)
    return F.struct(*[c.alias(f"o{i}") for i, c in enumerate(cols)])


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Upsert semantics: the last whole row per key by ``order`` wins.

    Planned as a partial and a final aggregate around one shuffle on the keys,
    so a hot key is reduced to one row per map task before it moves.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.max_by(row, ordering(*order)).alias("_row"))
    return picked.select(*keys, *[F.col("_row." + c).alias(c) for c in columns])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Ordered distinct: the first row per key by ``order``."""
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.min_by(row, ordering(*order)).alias("_row"))
    return picked.select(*keys, *[F.col("_row." + c).alias(c) for c in columns])


def with_file_order(df: DataFrame, name: str = "_file_pos") -> DataFrame:
    """Attach the stored position of each row within a single-file table.

    Used only for small reference tables whose meaning depends on stored
    order (first matching lookup row). The position is the file's row order.
    """
    return df.select("*", F.struct(F.col("_metadata.file_path").alias("f"),
                                   F.col("_metadata.row_index").alias("r")).alias(name))
