"""Text expressions: tokens, slugs, birth years and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def birth_year(birth_day: Column) -> Column:
    """Text before the first '-', or the whole text when there is none; not validated."""
    return F.substring_index(birth_day, "-", 1)


def space_tokens(text: Column) -> Column:
    """Split at every single U+0020; case, punctuation and empty tokens stay."""
    return F.split(text, " ", -1)


def name_slug(name: Column) -> Column:
    """Topic-safe station name: lower case, '/' to '_and_', space and '-' to '_', no apostrophes."""
    lowered = F.lower(name)
    return F.translate(F.replace(lowered, F.lit("/"), F.lit("_and_")), " -'", "__")


def title_words(status: Column) -> Column:
    """``partly_cloudy`` to ``Partly Cloudy``: underscores to spaces, each word capitalized."""
    return F.initcap(F.replace(status, F.lit("_"), F.lit(" ")))
