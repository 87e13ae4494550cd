"""From raw documents to packed training sequences.

``STAGES`` run in order. Each takes ``(spark, docs, sf_dir)``, where ``docs`` is
what the stage before kept, and all but the last return the columns of
``docs``. Between stages the documents are written to the shared checkpoint
folder and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchyard.llm.exact import drop_exact_duplicates
from switchyard.llm.mixing import mixed_documents
from switchyard.llm.packing import pack
from switchyard.llm.queries import documents, ranks_path
from switchyard.llm.simhash import drop_near_duplicates
from switchyard.llm.toxicity import chain_from_labels, drop_toxic
from switchyard.operators.materialize import settle
from switchyard.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity chain, fitted on the reviewed documents, rejects."""
    return drop_toxic(docs, chain_from_labels(docs, read_table(spark, sf_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with SimHash fingerprints within three bits."""
    return drop_near_duplicates(docs, words=3, max_bits=3)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of at most 1024."""
    return pack(docs, ranks_path(), capacity=1024, end_id=2)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_duplicates", without_copies),
    ("near_duplicates", without_near_copies),
    ("source_mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs, _ = settle(stage(spark, docs, sf_dir))
    return docs
