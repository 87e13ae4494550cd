"""Phrases whose words keep company, from exact counts of all word sequences."""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchyard.llm.lexicon import BLOCK, BLOCK_COLUMNS, block_row, joined_entries, numbered_words, packed, unpacked
from switchyard.llm.words import split_words, text_slices
from switchyard.operators.materialize import settle

BREAKS = b".,;:!?\n\x0b\x0c\r"
UNKNOWN_LANGUAGE = "und"
# Suffixes that a task sorts at once.
GROUP_SUFFIXES = 1 << 20
LONGEST = 4
# The words a suffix begins with (0: it ended), the shortest prefix it counts for, and how often it came.
SUFFIX = np.dtype([("words", "<u4", LONGEST), ("least", "u1"), ("count", "<i8")])


def phrase_blocks(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """Blocks of lower-cased words in one language; an empty word stands between pieces."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, "text"):
                for lang in part["lang"].unique().to_pylist():
                    own = part.filter(pc.equal(part["lang"], lang))
                    words = split_words(own["text"], b" \t", BREAKS, lower=True)
                    codes = np.insert(words.codes, np.flatnonzero(words.breaks), len(words.distinct))
                    yield pa.RecordBatch.from_arrays(block_row(number, lang, words.distinct, codes), BLOCK_COLUMNS)
                    number += 1

    lang = F.coalesce(F.col(lang_col), F.lit(UNKNOWN_LANGUAGE))
    return docs.select(lang.alias("lang"), F.col(text_col).alias("text")).mapInArrow(split, BLOCK)


def suffixes_of(numbers: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Counted suffixes of a sequence of word numbers, cut after ``LONGEST`` words and at each 0.

    ``common`` marks words too frequent for one group. A suffix belongs to the
    group of its shortest prefix that has another word, and counts for that and
    longer prefixes. Its shorter ones, all of common words, are suffixes of their own.
    """
    windows = np.lib.stride_tricks.sliding_window_view(np.concatenate([numbers, np.zeros(LONGEST - 1, np.uint32)]), LONGEST)
    marks = np.lib.stride_tricks.sliding_window_view(np.concatenate([common, np.zeros(LONGEST - 1, bool)]), LONGEST)
    some = (windows[:, 0] > 0) & (windows[:, 1] > 0)
    windows = windows[some] * np.minimum.accumulate(windows[some] > 0, axis=1)
    leading = np.minimum.accumulate(marks[some], axis=1).sum(axis=1)
    sizes = (windows > 0).sum(axis=1)
    parts = [(windows[leading < sizes], np.maximum(leading + 1, 2)[leading < sizes])]
    for depth in range(2, LONGEST + 1):
        short = windows[(leading >= depth) & (sizes >= depth)].copy()
        short[:, depth:] = 0
        parts.append((short, np.full(len(short), depth)))
    words, least = (np.concatenate(x) for x in zip(*parts, strict=True))
    return _summed(words, least, np.ones(len(words), np.int64))


def _summed(words: np.ndarray, least: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Equal suffixes as one, in order of their words."""
    head, tail = (words[:, i].astype(np.uint64) << np.uint64(32) | words[:, i + 1] for i in (0, 2))
    order = np.lexsort([least, tail, head])
    words, least, head, tail = words[order], least[order], head[order], tail[order]
    first = np.ones(len(words), bool)
    first[1:] = (head[1:] != head[:-1]) | (tail[1:] != tail[:-1]) | (least[1:] != least[:-1])
    starts = np.flatnonzero(first)
    rows = np.zeros(len(starts), SUFFIX)
    rows["words"], rows["least"] = words[starts], least[starts]
    rows["count"] = np.add.reduceat(count[order], starts) if len(starts) else 0
    return rows


def _group_of(suffixes: np.ndarray, common: np.ndarray, groups: int) -> np.ndarray:
    """Group by the prefix that a suffix belongs to: its first word, or as many as it counts for where that is common."""
    mixed = suffixes["words"][:, 0].astype(np.uint64)
    for at in range(1, LONGEST):
        longer = common & (suffixes["least"] > at)
        word = np.where(longer, suffixes["words"][:, at], 0).astype(np.uint64)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + word
    return ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.int64) % groups


def prefix_counts(suffixes: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrases of each length and their counts, from the leaves of a group's tree: the sorted suffixes."""
    for depth in range(2, LONGEST + 1):
        own = suffixes[(suffixes["least"] <= depth) & (suffixes["words"][:, depth - 1] > 0)]
        if len(own):
            words = own["words"][:, :depth]
            starts = np.flatnonzero(np.append(True, (words[1:] != words[:-1]).any(axis=1)))
            counts = np.add.reduceat(own["count"], starts)
            yield words[starts[counts >= least]], counts[counts >= least]


def phrase_counts(docs: DataFrame, least: int, lang_col: str = "lang", text_col: str = "text",
                  group_suffixes: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Counts of all phrases of up to four words that occur ``least`` times or more in a language.

    Returns ``phrase, total`` for two words and more, where ``phrase`` has four
    bytes for each word's number; ``lang, number, word, total`` for single words; and
    ``lang, n`` with the number of all words. The suffixes that begin at
    each word are dealt out by their first word, or by longer prefixes where
    that is too frequent for one group. Each group then sorts its own.
    """
    blocks, _ = settle(phrase_blocks(docs, lang_col, text_col))
    numbered, vocabulary = numbered_words(blocks, least)
    vocabulary, _ = settle(vocabulary)

    def words_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [int(np.delete(unpacked(counts, "<i8"), blank).sum()) for blank, counts in zip(
                batch["blank"].to_pylist(), batch["counts"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(sizes, pa.int64())], ["lang", "n"])

    sizes, _ = settle(blocks.select("lang", "blank", "counts").mapInArrow(words_in, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n")))
    groups = -(-(sizes.agg(F.sum("n")).first()[0] or 0) // group_suffixes) or 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, parts, blank in zip(*[batch[c].to_pylist() for c in ("codes", "entries", "blank")], strict=True):
                entries = joined_entries(parts)
                if entries["number"].max(initial=0) >> 32:
                    raise ValueError("more words than a phrase has numbers for; raise the least count")
                numbers = entries["number"].astype("<u4")
                numbers[blank] = 0
                common = entries["total"] > group_suffixes // 8
                codes = unpacked(codes, "<i4")
                found = suffixes_of(numbers[codes], common[codes])
                frequent = np.isin(found["words"][:, 0], numbers[common])
                group = _group_of(found, frequent, groups)
                order = np.argsort(group, kind="stable")
                starts = np.flatnonzero(np.append(True, np.diff(group[order]) > 0)) if len(order) else np.zeros(0, int)
                rows = [packed(found[part]) for part in np.split(order, starts[1:])] if len(order) else []
                yield pa.RecordBatch.from_arrays([pa.array(group[order][starts]), pa.array(rows, pa.binary())], ["group", "suffixes"])

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        all_rows = np.concatenate([unpacked(x, SUFFIX) for x in rows.suffixes])
        tree = _summed(all_rows["words"], all_rows["least"], all_rows["count"])
        found = [([w.tobytes() for w in words.astype(">u4")], counts) for words, counts in prefix_counts(tree, least)]
        return pd.DataFrame({"phrase": [p for phrases, _ in found for p in phrases],
                             "total": np.concatenate([np.zeros(0, np.int64), *[c for _, c in found]])})

    dealt = blocks.select("block", "codes", "blank").join(numbered.hint("merge"), "block").mapInArrow(deal, "group long, suffixes binary")
    phrases, _ = settle(dealt.groupBy("group").applyInPandas(count, "phrase binary, total long"))
    return phrases, vocabulary, sizes


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80, lang_col: str = "lang",
                 text_col: str = "text", group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The phrases of two to four words that most keep together, ranked for each language.

    A phrase counts wherever its lower-cased words follow each other without
    a full stop, comma, semicolon, colon, exclamation or question mark or line
    break. It is cut in two after each of its words, and its score is the
    least of ``2000000 * a / (l + r)``, rounded down, where ``a``, ``l`` and ``r`` count the
    phrase and both parts. Phrases found ``least`` times or more take part,
    but for those of which ``covered`` percent or more lie in one longer phrase.

    Returns ``lang, rank, phrase, a, l, r, n, score`` for the first ``top`` of each
    language; ``n`` counts all its words. A null language is ``und``, a null text counts
    as empty, repeated rows count as often as they come, and an empty table gives no rows.
    """
    phrases, vocabulary, sizes = phrase_counts(docs, least, lang_col, text_col, group_suffixes)
    counts = phrases.unionByName(vocabulary.select(F.unhex(F.lpad(F.hex("number"), 8, "0")).alias("phrase"), "total"))
    sized = phrases.withColumn("size", F.expr("octet_length(phrase) div 4"))

    def part(start, size):
        return F.expr(f"substring(phrase, cast(1 + 4 * ({start}) as int), cast(4 * ({size}) as int))")

    inner = sized.where("size > 2").select(
        "size", "phrase", "total", F.explode(F.expr("sequence(2, size - 1)")).alias("width")).select(
        "phrase", "total", "width", F.explode(F.expr("sequence(0, size - width)")).alias("at")).select(
        part("at", "width").alias("phrase"), "total").groupBy("phrase").agg(F.max("total").alias("longer"))
    own = sized.join(inner, "phrase", "left").where(
        f"longer is null or 100BD * longer < {covered}BD * total").drop("longer")
    cuts = own.select("phrase", F.col("total").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"), "size").select(
        "phrase", "a", "k", part("0", "k").alias("left"), part("k", "size - k").alias("right"))
    scored = cuts.join(counts.select(F.col("phrase").alias("left"), F.col("total").alias("l")), "left").join(
        counts.select(F.col("phrase").alias("right"), F.col("total").alias("r")), "right").withColumn(
        "score", F.expr("(2000000BD * a) div (l + r)")).groupBy("phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    spelled = scored.select("phrase", "a", "cut", F.explode(F.expr("sequence(0, octet_length(phrase) div 4 - 1)")).alias("at")).select(
        "phrase", "a", "cut", "at", F.conv(F.hex(part("at", "1")), 16, 10).cast("long").alias("number"))
    named = spelled.join(vocabulary.select("number", "lang", "word"), "number").groupBy("phrase", "a", "cut").agg(
        F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).getField("word").alias("words"))
    best = named.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for spread in (parts, isqrt(parts), 1):  # the first of each part hold the first of all
        order = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(spread))).orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
