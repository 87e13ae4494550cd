"""What the text operators share: white space rules and filtering whole documents by decision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.operators.materialize import settle

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def single_spaced(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null as empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def word_count(text: Column) -> Column:
    """Number of runs of other characters than ASCII white space; 0 for null.

    Counts the positions where a word ends by dropping everything else, which
    needs no array of words for very long texts.
    """
    spaced = F.trim(single_spaced(text))
    gaps = F.length(spaced) - F.length(F.translate(spaced, " ", ""))
    return F.when(spaced == "", F.lit(0)).otherwise(gaps + 1).cast("long")


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with each run of white space as one space."""
    return F.sha2(single_spaced(text), 256)


def kept_rows(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` that ``found`` keeps, one for each id and text, columns unchanged.

    ``found`` holds ``doc_id, text_sha256, kept`` for every row. Different texts
    may share an id or have none, so rows are told apart by both. Rows that
    repeat both are reduced to one. The join is a merge at every size, so its
    memory never depends on how many documents are dropped.
    """
    by_row, (repeats,) = settle(
        found.groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("kept"), F.count("*").alias("copies"))
        .where("not kept or copies > 1"), F.count_if("kept"))
    digest = text_digest(docs[text_col])

    def same_row(rows: DataFrame) -> Column:
        return docs[id_col].eqNullSafe(rows["doc_id"]) & (digest == rows["text_sha256"])

    once = docs.join(by_row.hint("merge"), same_row(by_row), "left_anti")
    if not repeats:
        return once
    repeated = by_row.where("kept").select("doc_id", "text_sha256")
    again = docs.join(repeated, same_row(repeated), "left_semi").select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].alias("doc_id"), digest.alias("text_sha256"))
    return once.unionByName(again.dropDuplicates(["doc_id", "text_sha256"]).select("row.*"))
