"""The corpus jobs over landed tables: each takes ``(spark, base_dir)`` and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm.exact import exact_duplicates
from switchyard.llm.mixing import mix_sources
from switchyard.llm.packing import pack
from switchyard.llm.periodic import periodic_runs
from switchyard.llm.phrases import collocations
from switchyard.llm.privacy import personal_data, span_list
from switchyard.llm.repeats import repeated_passages
from switchyard.llm.scoring import score_texts
from switchyard.llm.sharding import shard_documents
from switchyard.llm.simhash import simhash_groups
from switchyard.llm.toxicity import chain_from_labels, toxicity
from switchyard.llm.vectors import embedding_groups
from switchyard.llm.warc import page_of, read_archives, write_archives
from switchyard.operators.materialize import shared_folder
from switchyard.sources.tables import DOCUMENTS, read_table

# File of the vocabulary that documents are packed with, in the folder TOKENIZER_DIR names.
RANKS = "byte_bpe_50k.tiktoken"


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, DOCUMENTS)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens in sequences of at most 1024."""
    return pack(documents(spark, base_dir), ranks_path(), capacity=1024, end_id=2)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints of three-word shingles chain up within three bits."""
    return simhash_groups(documents(spark, base_dir), words=3, max_bits=3)


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(documents(spark, base_dir))


def repeated_document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the strings of 100 bytes that also start earlier in the corpus."""
    return repeated_passages(documents(spark, base_dir), window=100)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document, with a digest of the spans that patterns alone found."""
    found = personal_data(documents(spark, base_dir))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone",
                        F.sha2(span_list(F.col("base_spans")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """A shard of at most 64 MB of text for each document."""
    return shard_documents(documents(spark, base_dir), max_bytes=64 << 20)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to web archives and list the records that can be read back."""
    path = shared_folder(spark, "archives")
    write_archives(read_table(spark, base_dir, "pages"), path)
    return read_archives(spark, path, payloads=False).where("record_type is not null").select(
        page_of(F.col("record_id")).alias("page_id"), "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"), "record_type",
        page_of(F.col("refers_to")).alias("refers_to"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix of sources takes from each document."""
    return mix_sources(documents(spark, base_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies", "shards")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by models fitted on the reviewed ones."""
    docs = documents(spark, base_dir)
    return toxicity(docs, chain_from_labels(docs, read_table(spark, base_dir, "labels")))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosines chain up at 0.98 or more."""
    return embedding_groups(read_table(spark, base_dir, "embeddings"), min_cosine=0.98)


def periodic_documents(docs: DataFrame) -> DataFrame:
    """Each document's most repetitive run, and digests of all its runs and of its text without their repeats."""
    found = periodic_runs(docs)
    # The greatest length for its period; products compare the fractions exactly.
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(
        ",", *[run[c].cast("string") for c in ("start", "length", "period")]))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words most keep together."""
    return collocations(documents(spark, base_dir))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How probable each document is to a model learned from four in five; ``held_out`` marks the others."""
    docs = documents(spark, base_dir)
    scored = score_texts(docs, F.crc32(docs["doc_id"].cast("string")) % 5 != 1)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
