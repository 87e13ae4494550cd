"""Calendar arithmetic on epoch values, independent of the session time zone.

Dates and hours are taken in UTC straight from epoch numbers, so a job gives
the same answer whatever ``spark.sql.session.timeZone`` a cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def millis_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def timestamp_to_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def utc_date_of_millis(ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_date(ts: Column) -> Column:
    return utc_date_of_millis(F.unix_millis(ts))


def hour_start_of_millis(ms: Column) -> Column:
    """The instant at the start of the UTC hour holding ``ms``."""
    return F.timestamp_millis(F.floor(ms / F.lit(MS_PER_HOUR)) * F.lit(MS_PER_HOUR))


def utc_hour_of_day_millis(ms: Column) -> Column:
    return F.pmod(F.floor(ms / F.lit(MS_PER_HOUR)), F.lit(24)).cast("int")


def utc_hour_of_day(ts: Column) -> Column:
    return utc_hour_of_day_millis(F.unix_millis(ts))


def utc_day_type(date: Column) -> Column:
    """``weekday`` for Monday to Friday, else ``saturday`` or ``sunday``."""
    dow = F.dayofweek(date)  # 1 = Sunday, 7 = Saturday
    return F.when(dow == 1, "sunday").when(dow == 7, "saturday").otherwise("weekday")


def epoch_millis_key(ts: Column) -> Column:
    """Message key ``struct<timestamp: long>`` in epoch milliseconds, rounded to nearest."""
    return F.struct(F.bround(F.unix_micros(ts) / F.lit(1000)).cast("long").alias("timestamp"))
