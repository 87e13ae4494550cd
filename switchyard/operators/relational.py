"""Small relational building blocks shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Lift the fields of a struct column to top-level columns, keeping the other columns."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, f"{column}.*")


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every listed column is present; empty strings pass."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & F.col(c).isNotNull()
    return df.where(condition)


def sql_over_views(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Name each DataFrame as a temporary view and run ``query`` over them.

    Works for streaming DataFrames too: a query over streaming views is itself
    a stream.
    """
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)


def known_stations_only(events: DataFrame, stations: DataFrame, on: str = "station_id") -> DataFrame:
    """Events whose station is in the station list (a semi join, no columns added)."""
    return events.join(stations.select(on).distinct(), on, "left_semi")


def unknown_stations_only(events: DataFrame, stations: DataFrame, on: str = "station_id") -> DataFrame:
    """Events whose station is missing from the station list."""
    return events.join(stations.select(on).distinct(), on, "left_anti")
