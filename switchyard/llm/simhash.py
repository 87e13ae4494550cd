"""Near duplicates by SimHash fingerprints, linked through binary tries."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.components import components, local_roots
from switchyard.llm.text import kept_rows, text_digest
from switchyard.operators.materialize import settle

BITS = 64
SEED = 42
# Shingles whose bits are counted at once, which bounds memory for very long texts.
SHINGLES_AT_ONCE = 1 << 16
# Fingerprints in one half of a trie join, rows in one task's group of tries, and node pairs expanded at once.
TRIE_ROWS = 1024
TASK_ROWS = 32_768
PAIRS_AT_ONCE = 1 << 16


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text's word shingles (the whole word sequence if it is shorter; 0 if it has no word)."""
    found = (text or "").encode().lower().split()  # on bytes both touch ASCII only
    if not found:
        return 0
    starts = range(0, max(1, len(found) - words + 1), SHINGLES_AT_ONCE)
    ones, total = np.zeros(BITS, np.int64), 0
    for at in starts:
        part = found[at : at + SHINGLES_AT_ONCE + words - 1]
        shingles = zip(*(part[i:] for i in range(words)), strict=False) if len(part) >= words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        total += len(hashes)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > total))


def linked_roots(prints: np.ndarray, nodes: np.ndarray, first: np.ndarray, second: np.ndarray, max_bits: int) -> np.ndarray:
    """The smallest node that each node reaches by fingerprints at most ``max_bits`` apart.

    ``prints`` holds sorted runs of different fingerprints and ``nodes`` the
    node (0, 1, ...) each belongs to. Each row of ``first`` and ``second`` is a
    run (start, end) to join with another, or with itself. A trie node is the
    range of a run that shares a prefix, so it needs no storage. Pairs of trie
    nodes descend bit by bit, add up the bits in which their prefixes differ,
    and are dropped once that exceeds ``max_bits``, or once all their
    fingerprints are connected anyway.
    """
    ones = [np.concatenate([[0], np.cumsum((prints >> np.uint64(BITS - 1 - d)) & np.uint64(1), dtype=np.int64)])
            for d in range(BITS)]
    root = np.arange(nodes.max(initial=-1) + 1)
    place, changes = root[nodes], np.arange(len(nodes))
    waiting = [(0, np.column_stack([first, second, np.zeros(len(first), np.int64)]))]
    while waiting:
        depth, pairs = waiting.pop()
        a0, a2, b0, b2, errors = pairs.T
        apart = (place[a0] != place[b0]) | (changes[a2 - 1] != changes[a0]) | (changes[b2 - 1] != changes[b0])
        pairs = pairs[apart]
        if not len(pairs):
            continue
        if len(pairs) > PAIRS_AT_ONCE:
            half = len(pairs) // 2
            waiting += [(depth, pairs[:half]), (depth, pairs[half:])]
            continue
        a0, a2, b0, b2, errors = pairs.T
        if depth == BITS:
            root = local_roots(len(root), np.concatenate([np.arange(len(root)), nodes[a0]]), np.concatenate([root, nodes[b0]]))
            place = root[nodes]
            changes = np.concatenate([[0], np.cumsum(place[1:] != place[:-1])])
            continue
        count = ones[depth]
        a1, b1 = a2 - (count[a2] - count[a0]), b2 - (count[b2] - count[b0])
        turned, same = errors < max_bits, a0 == b0
        below = np.concatenate([
            np.column_stack([a0, a1, b0, b1, errors]), np.column_stack([a1, a2, b1, b2, errors]),
            np.column_stack([a0, a1, b1, b2, errors + 1])[turned],
            np.column_stack([a1, a2, b0, b1, errors + 1])[turned & ~same]])
        a0, a2, b0, b2, _ = below.T
        waiting.append((depth + 1, below[(a2 > a0) & (b2 > b0)]))
    return root


def _join_tries(max_bits: int):
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["band", "bits", "low_part", "high_part", "part", "turned"], ignore_index=True)
        runs = rows.groupby(["band", "bits", "low_part", "high_part", "part"], sort=False).size().reset_index(name="size")
        runs["end"] = runs["size"].cumsum()
        runs["start"] = runs["end"] - runs["size"]
        alone = runs[runs.low_part == runs.high_part]
        both = runs[runs.low_part != runs.high_part]
        met = both[both.part == both.low_part].merge(
            both[both.part == both.high_part], on=["band", "bits", "low_part", "high_part"])
        first = np.concatenate([alone[["start", "end"]].to_numpy(), met[["start_x", "end_x"]].to_numpy()])
        second = np.concatenate([alone[["start", "end"]].to_numpy(), met[["start_y", "end_y"]].to_numpy()])
        nodes, place = np.unique(rows.node.to_numpy(), return_inverse=True)
        root = linked_roots(rows.turned.to_numpy().view(np.uint64), place, first, second, max_bits)
        linked = root != np.arange(len(nodes))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[root[linked]]})

    return join


def _links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect the fingerprints (``print``) at most ``max_bits`` apart.

    Of ``max_bits + 1`` bands of a fingerprint, one must agree exactly, so tries
    are joined among fingerprints that share a band. A band shared by very many
    is split into parts, and each pair of parts is joined on its own.
    """
    bands = max_bits + 1
    edges = [BITS * i // bands for i in range(bands + 1)]
    # Turned so that the shared band comes first, a run sorts into a trie below that band.
    turned = [F.expr(f"(shiftleft(print, {e}) | shiftrightunsigned(print, {BITS - e}))") if e else F.col("print")
              for e in edges[:-1]]
    keyed = classes.select("print", F.explode(F.array(*[
        F.struct(F.lit(i).alias("band"), F.shiftrightunsigned(t, BITS - (edges[i + 1] - edges[i])).alias("bits"),
                 t.alias("turned")) for i, t in enumerate(turned)])).alias("k")).select("print", "k.*")
    sizes = (keyed.groupBy("band", "bits").agg(F.count("*").alias("size")).where("size > 1")
             .select("band", "bits", F.ceil(F.col("size") / TRIE_ROWS).alias("parts")))
    split = keyed.join(sizes, ["band", "bits"]).withColumn("part", F.pmod(F.xxhash64("turned"), "parts"))
    dealt, metrics = settle(
        split.select("print", "band", "bits", "turned", "part", F.explode(F.expr("sequence(0L, parts - 1)")).alias("other"))
        .select(F.col("print").alias("node"), "band", "bits", "turned", "part",
                F.least("part", "other").alias("low_part"), F.greatest("part", "other").alias("high_part")),
        F.count("*").alias("rows"))
    tasks = max(1, metrics[0] // TASK_ROWS + 1, min(metrics[0] // 256, 4 * dealt.sparkSession.sparkContext.defaultParallelism))
    deal = F.pmod(F.xxhash64("band", "bits", "low_part", "high_part"), F.lit(tasks))
    return dealt.groupBy(deal.alias("task")).applyInPandas(_join_tries(max_bits), "a long, b long")


def _grouped(docs: DataFrame, words: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, text_sha256, print`` of every row, and the ``first`` id and text of its group.

    Fingerprints are what is linked, as different texts may share an id or have none.
    """
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    rows = settle(docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("text_sha256"),
                              simhash(F.col(text_col)).alias("print")))[0]
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_sha256")
    classes = settle(rows.groupBy("print").agg(F.min(order).alias("least")))[0]
    linked = components(_links(classes, max_bits))
    rooted = settle(classes.join(linked, classes["print"] == linked["node"], "left").select(
        "print", "least", F.coalesce("component", "print").alias("root")))[0]
    # A table of its own, so that adaptive execution may split the largest groups in the join.
    groups = settle(rooted.groupBy("root").agg(F.min("least").alias("first")))[0]
    return rows.join(rooted.join(groups, "root").select("print", "first"), "print")


def simhash_groups(docs: DataFrame, words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    The fingerprint is the SimHash of the lower-cased (A-Z) text's shingles of
    ``words`` words, as 16 hex digits; texts without a word, nulls included,
    have fingerprint zero and are linked like any other. Fingerprints at most
    ``max_bits`` bits apart are linked, and ``component_id`` is the smallest id
    reachable, null if no row reachable has an id. Equal fingerprints are one
    node, so copies are never paired. Rows that repeat an id are all returned,
    each with the group of its own text.
    """
    return _grouped(docs, words, max_bits, id_col, text_col).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the smallest id, columns unchanged."""
    found = _grouped(docs, words, max_bits, id_col, text_col)
    first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_sha256") == F.col("first.text_sha256"))
    return kept_rows(docs, found.select("doc_id", "text_sha256", first.alias("kept")), id_col, text_col)
