"""Exact duplicates by sorting the texts themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.llm.text import kept_rows, single_spaced
from switchyard.operators.materialize import settle

# Characters of a text that choose its range; the sort within a range compares whole texts.
HEAD_CHARS = 64


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, which row of equal text stays.

    Texts are equal when they are identical after each run of ASCII white space
    became one space. Sampled splitters deal the normalised texts out by range,
    an external sort puts equal texts next to each other, and each text is
    compared with its neighbour in full; the first row of a run has the
    smallest id. A text repeated by a large part of all rows is spread over as
    many cells as there are shuffle partitions, each with a run of its own, and
    the runs' first rows are then merged by digest.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per
    input row. A null text counts as empty. Of rows that repeat an id and a
    text, one is kept. Rows with a null id stay only when no equal text has an
    id. An empty table gives no rows.
    """
    cells = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("doc_id"), single_spaced(F.col(text_col)).alias("body")).select(
        "doc_id", "body", F.left("body", F.lit(HEAD_CHARS)).alias("head"),
        F.pmod(F.xxhash64("doc_id"), F.lit(cells)).alias("cell"))
    run = Window.partitionBy("head", "cell", "body").orderBy(F.col("doc_id").asc_nulls_last())
    whole_run = run.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = settle(
        rows.repartitionByRange("head", "cell")
        .select("doc_id", "body", F.row_number().over(run).alias("nth"), F.count("*").over(whole_run).alias("run_size"))
        .select("doc_id", F.sha2("body", 256).alias("text_sha256"), "nth", "run_size"))[0]
    # A table of its own, so that adaptive execution may split the largest groups in the join.
    groups, _ = settle(
        placed.where("nth = 1").groupBy("text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), F.sum("run_size").alias("group_size")))
    return placed.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each different text, all columns unchanged."""
    return kept_rows(docs, exact_duplicates(docs, id_col, text_col), id_col, text_col)
