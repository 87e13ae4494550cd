"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.operators.materialize import settle

HASH_BITS = 63
# Directory bits that one pass over the documents adds below each oversized bucket.
BITS_PER_PASS = 12


def _hash_bits(docs: DataFrame, id_col: str, text_col: str) -> Column:
    return F.lpad(F.bin(F.shiftrightunsigned(F.xxhash64(docs[id_col], docs[text_col]), 1)), HASH_BITS, "0")


def shard_documents(docs: DataFrame, max_bytes: int = 64 << 20, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Assign every document to a shard of at most ``max_bytes`` of UTF-8 text.

    Returns ``doc_id, n_bytes, shard, depth, shard_bytes``, one row per input
    row; ``shard`` is the hash prefix as a string of bits, empty if everything
    fits one shard. A null text has no bytes. Rows equal in id and text can't be
    told apart by any bit, so together they may exceed the limit, as may a
    single document that is larger than it; such a bucket ends at the full
    depth. An empty table gives no rows.
    """
    hashed, _ = settle(docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.octet_length(docs[text_col]), F.lit(0)).cast("long").alias("n_bytes"),
        _hash_bits(docs, id_col, text_col).alias("hash_bits")))
    return _located(hashed, shard_directory(hashed, max_bytes)).select(
        "doc_id", "n_bytes", "shard", F.col("depth").cast("int").alias("depth"), "shard_bytes")


def write_shards(docs: DataFrame, path: str, max_bytes: int = 64 << 20, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write ``docs`` below ``path``, one folder ``shard=b<bits>`` for each shard."""
    hashed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), _hash_bits(docs, id_col, text_col).alias("hash_bits"))
    sizes = hashed.select("hash_bits", F.coalesce(F.octet_length(F.col("row")[text_col]), F.lit(0)).cast("long").alias("n_bytes"))
    placed = _located(hashed, shard_directory(settle(sizes)[0], max_bytes))
    placed.select("row.*", F.concat(F.lit("b"), "shard").alias("shard")).repartition("shard").write.partitionBy(
        "shard").parquet(path)


def shard_directory(hashed: DataFrame, max_bytes: int) -> DataFrame:
    """``shard, depth, shard_bytes`` of the buckets that rows ``hash_bits, n_bytes`` end in.

    The directory is indexed by the first bits of the hash. All rows start in
    one bucket, and only a bucket over the limit splits on its next bit. Bucket
    sizes are partial sums, for several bits in one pass, and no bucket's rows
    are ever gathered.
    """
    shards, depth, rows = None, 0, hashed
    while True:
        deeper = min(depth + BITS_PER_PASS, HASH_BITS)
        cells = rows.groupBy(F.left("hash_bits", F.lit(deeper)).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"))
        buckets = (
            cells.select("cell", "n_bytes", F.explode(F.sequence(F.lit(depth), F.lit(deeper))).alias("depth"))
            .groupBy(F.left("cell", F.col("depth")).alias("shard"), "depth").agg(F.sum("n_bytes").alias("shard_bytes")))
        over = (F.col("shard_bytes") > max_bytes) & (F.col("depth") < HASH_BITS)
        split = buckets.where(over & (F.col("depth") < deeper)).select(F.col("shard").alias("parent"))
        root = buckets.where(~over & (F.col("depth") == 0))
        halves = buckets.where(~over & (F.col("depth") > depth)).join(
            split, F.left("shard", F.col("depth") - 1) == split["parent"], "left_semi")
        found = root.union(halves)
        shards, _ = settle(found if shards is None else shards.union(found))
        oversized, (count,) = settle(
            buckets.where(over & (F.col("depth") == deeper)).select(F.col("shard").alias("oversized")), F.count("*"))
        if not count:
            return shards
        rows = rows.join(oversized, F.left("hash_bits", F.lit(deeper)) == oversized["oversized"], "left_semi")
        depth = deeper


def _located(hashed: DataFrame, shards: DataFrame) -> DataFrame:
    depths = [row["depth"] for row in shards.select("depth").distinct().collect()]  # at most one for each hash bit
    prefixes = [F.left("hash_bits", F.lit(d)) for d in sorted(depths)] or [F.lit("")]
    return hashed.withColumn("shard", F.explode(F.array(*prefixes))).join(shards, "shard")
