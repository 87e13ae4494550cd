"""Transit expressions: line colors, directions, labels and ridership arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three lines of the board, in the order their flags are tested.
LINES = ("red", "blue", "green")

# Display colors of the board's lines.
LINE_COLOR_CODES = {"blue": "#1E90FF", "red": "#DC143C", "green": "#32CD32"}

# Board placeholders: an empty platform, and the weather before any reading.
EMPTY_PLATFORM = "---"
DEFAULT_TEMPERATURE = 70.0
DEFAULT_STATUS = "sunny"


def flag(name: str) -> Column:
    """A line flag where null counts as false."""
    return F.coalesce(F.col(name), F.lit(False))


def line_color(red: Column, blue: Column, green: Column) -> Column:
    """The first true flag in the order red, blue, green; otherwise the empty string."""
    return (F.when(F.coalesce(red, F.lit(False)), "red")
            .when(F.coalesce(blue, F.lit(False)), "blue")
            .when(F.coalesce(green, F.lit(False)), "green")
            .otherwise(""))


def color_code(line: Column) -> Column:
    """Display color of a line; ``0xFFFFFF`` for any other line."""
    return (F.when(line == "blue", LINE_COLOR_CODES["blue"])
            .when(line == "red", LINE_COLOR_CODES["red"])
            .when(line == "green", LINE_COLOR_CODES["green"])
            .otherwise("0xFFFFFF"))


def normalized_direction(direction: Column) -> Column:
    """Exactly ``a`` stays ``a``; every other value counts as ``b``."""
    return F.when(direction == "a", "a").otherwise("b")


def daily_ridership(date: Column, weekday: Column, saturday: Column, sunday: Column) -> Column:
    """Average riders for the date's day type, rounded half to even."""
    day = F.dayofweek(date)  # 1 = Sunday, 7 = Saturday
    return F.bround(F.when(day == 7, saturday).when(day == 1, sunday).otherwise(weekday), 0)


def expected_entries(riders: Column, ratio: Column, step_seconds: int) -> Column:
    """``max(0, floor(riders * ratio / steps_per_hour))``; null when an input is null."""
    raw = F.floor(riders.cast("double") * ratio / F.lit(3600.0 / step_seconds))
    return F.when(raw.isNull(), F.lit(None).cast("long")).otherwise(F.greatest(raw, F.lit(0)).cast("long"))


def status_label(train_status: Column) -> Column:
    """A train's status as riders see it, with spaces for underscores."""
    return F.replace(train_status, F.lit("_"), F.lit(" "))
