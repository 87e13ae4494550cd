"""File sources: delimited exports and plain text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schemas of the delimited exports.
STOPS_CSV_SCHEMA = ("stop_id long, direction_id string, stop_name string, station_name string, "
                    "station_descriptive_name string, station_id long, `order` int, "
                    "red boolean, blue boolean, green boolean")
RIDERSHIP_SEED_CSV_SCHEMA = ("station_id long, station_name string, month_beginning string, "
                             "avg_weekday_rides double, avg_saturday_rides double, "
                             "avg_sunday_holiday_rides double, month_total long")
RIDERSHIP_CURVE_CSV_SCHEMA = "hour int, ridership_ratio double"


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read CSV with a header row under a declared schema.

    Quoted fields may hold commas, ``TRUE``/``FALSE`` read as booleans, and a
    space after each comma is ignored, so integers after it still parse.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", True)
            .option("ignoreTrailingWhiteSpace", True)
            .csv(path))


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a text file or folder, in a ``value`` column."""
    return spark.read.text(path)
