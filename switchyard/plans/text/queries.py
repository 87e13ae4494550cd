"""Word count over lines of text: the smoke job that checks a cluster end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.functions.text import space_tokens
from switchyard.sources.tables import DOCUMENTS, read_table


def word_count_of(lines: DataFrame, text: str = "value") -> DataFrame:
    """Occurrences of each token split at single spaces; empty tokens count too.

    Tokens are counted with a partial aggregate, so frequent words collapse in
    each task before the shuffle.
    """
    tokens = lines.where(F.col(text).isNotNull()).select(F.explode(space_tokens(F.col(text))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word count over the text of the documents table."""
    return word_count_of(read_table(spark, base_dir, DOCUMENTS), "text")
