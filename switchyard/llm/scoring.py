"""Language-model scores of texts, by a probabilistic suffix tree over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchyard.llm.lexicon import BLOCK, BLOCK_COLUMNS, block_row, joined_entries, numbered_words, packed, unpacked
from switchyard.llm.words import split_words, text_slices
from switchyard.operators.materialize import settle

# Times that a word has to occur in training to be part of a context.
LEAST_CONTEXT = 8
# Places in texts whose contexts one task holds.
GROUP_PLACES = 1 << 20
TEXT = np.dtype([("tokens", "<i8"), ("known", "<i8"), ("base", "<f8"), ("plain", "<f8")])
SUMS = ("<i8", "<i8", "<i8", "<i8", "<f8")
PART = np.dtype([("text", "<i4"), ("score", "<f4")])


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before."""
    first = np.zeros(len(columns[0]), bool)
    first[:1] = True
    for column in columns:
        first[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(first)


def _sum_by(starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else values[:0]


def _log(values: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(values, 1))


class Subtree:
    """What follows each context that ends in one of a group's words.

    ``last`` and ``before`` are the words of the context (``before`` 0: unused),
    ``word`` is what followed, ``total`` that word's count in the corpus, and
    ``trained`` whether the place counts. Every array has one element per place.
    """

    def __init__(self, last: np.ndarray, before: np.ndarray, word: np.ndarray, total: np.ndarray, trained: np.ndarray):
        order = np.lexsort([word, before, last])
        last, before, word, total = last[order], before[order], word[order], total[order]
        leaves = _starts(last, before, word)
        self.leaf_of = np.empty(len(order), np.int64)
        self.leaf_of[order] = np.repeat(np.arange(len(leaves)), np.diff(np.append(leaves, len(order))))
        self.last, self.before, self.total = last[leaves], before[leaves], total[leaves]
        self.seen = _sum_by(leaves, trained[order].astype(np.int64))
        # The same leaves by last word and what followed, for the shorter context.
        order = np.lexsort([word[leaves], self.last])
        pairs = _starts(self.last[order], word[leaves][order])
        self.pair_of = np.empty(len(order), np.int64)
        self.pair_of[order] = np.repeat(np.arange(len(pairs)), np.diff(np.append(pairs, len(order))))
        self.pair_last, self.pair_total = self.last[order][pairs], self.total[order][pairs]
        self.pair_seen = _sum_by(pairs, self.seen[order])

    def sums(self) -> tuple[np.ndarray, ...]:
        """For each context: its words, how often it came, how many words followed it, and their count-weighted log ratios to the parent's counts."""
        one = _starts(self.pair_last)
        two = _starts(self.last, self.before)
        gain = self.pair_seen * (_log(self.pair_seen) - _log(self.pair_total))
        longer = self.seen * (_log(self.seen) - _log(self.pair_seen[self.pair_of]))
        return (np.concatenate([self.pair_last[one], self.last[two]]), np.concatenate([np.full(len(one), -1), self.before[two]]),
                np.concatenate([_sum_by(one, self.pair_seen), _sum_by(two, self.seen)]),
                np.concatenate([_sum_by(one, (self.pair_seen > 0).astype(np.int64)), _sum_by(two, (self.seen > 0).astype(np.int64))]),
                np.concatenate([_sum_by(one, gain), _sum_by(two, longer)]))

    def log_probabilities(self, sums: tuple[np.ndarray, ...], tokens: int, known: int) -> np.ndarray:
        """Natural logarithm of each place's probability in the longest retained context."""
        last, before, count, kinds, ratio = sums
        order = np.lexsort([before, last])
        last, before, count, kinds, ratio = (x[order] for x in (last, before, count, kinds, ratio))
        whole = _starts(last)  # the context of one word comes first, as its ``before`` is -1
        parent = np.repeat(count[whole], np.diff(np.append(whole, len(last))))
        parent = np.where(before == -1, tokens, parent)
        kept = (before != 0) & (ratio + count * (_log(parent) - _log(count)) > kinds * np.log(max(known, 2)))
        one = whole[np.searchsorted(last[whole], self.last)]
        two = one + 1 + self._place(last, before, whole)
        root = (self.total + 0.5) / (tokens + 0.5 * (known + 1))

        def smoothed(seen: np.ndarray, context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
            # Where nothing followed in training, the shorter context has to do.
            weight = np.maximum(kinds[context], np.where(count[context], 0, 1))
            return (seen + weight * shorter) / (count[context] + weight)

        short = smoothed(self.pair_seen[self.pair_of], one, root)
        long = smoothed(self.seen, two, short)
        return np.log(np.where(kept[two], long, np.where(kept[one], short, root)))[self.leaf_of]

    def _place(self, last: np.ndarray, before: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """Place of each leaf's longer context among those of its last word. All leaves' contexts are in ``sums``."""
        own = _starts(self.last, self.before)
        number = np.repeat(np.arange(len(own)), np.diff(np.append(own, len(self.last))))
        words = _starts(self.last)
        return number - np.repeat(number[words], np.diff(np.append(words, len(self.last))))


def _text_blocks(docs: DataFrame, trained: Column, id_col: str, text_col: str) -> DataFrame:
    """Blocks of lower-cased words with an empty word at each text's end; only trained texts are counted."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(trained, F.lit(True)).alias("trained"), F.col(text_col).alias("text"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = split_words(part["text"], lower=True)
                codes = np.insert(words.codes, words.borders[1:], len(words.distinct))
                counted = np.repeat(part["trained"].to_numpy(zero_copy_only=False), np.diff(words.borders) + 1)
                whole = pa.array([0, len(part)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*block_row(number, "", words.distinct, codes, counted),
                     pa.ListArray.from_arrays(whole, part["doc_id"]), pa.ListArray.from_arrays(whole, part["trained"]),
                     pa.array([packed(words.borders + np.arange(len(part) + 1))])],
                    [*BLOCK_COLUMNS, "doc_ids", "trained", "borders"])
                number += 1

    return rows.mapInArrow(split, f"{BLOCK}, doc_ids array<{rows.schema['doc_id'].dataType.simpleString()}>, trained array<boolean>, borders binary")


def _packed_places(places: dict[str, np.ndarray]) -> list[bytes]:
    """Sorted places as packed columns. What followed is listed once with its total, as most of it comes again."""
    words, codes = np.unique(places["word"], return_inverse=True)
    totals = np.zeros(len(words), np.int64)
    totals[codes] = places["total"]
    befores, before_codes = np.unique(places["before"], return_inverse=True)
    return [packed(x) for x in (
        np.diff(places["last"], prepend=0), np.diff(befores, prepend=0), before_codes.astype("<u4"),
        np.diff(words, prepend=0), totals, codes.astype("<u4"), places["text"].astype("<u4"))]


def _places(columns: list[bytes]) -> dict[str, np.ndarray]:
    last, befores, before, words, totals, codes, text = (
        unpacked(x, kind) for x, kind in zip(columns, ("<i8", "<i8", "<u4", "<i8", "<i8", "<u4", "<u4"), strict=True))
    return {"last": np.cumsum(last), "before": np.cumsum(befores)[before], "word": np.cumsum(words)[codes], "total": totals[codes], "text": text}


def _packed_sums(sums: list[np.ndarray]) -> list[bytes]:
    return [packed(x.astype(kind)) for x, kind in zip(sums, SUMS, strict=True)]


def _sums(columns: list[bytes]) -> list[np.ndarray]:
    return [unpacked(x, kind) for x, kind in zip(columns, SUMS, strict=True)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(33)


def _joined_places(rows: pd.DataFrame) -> dict[str, np.ndarray]:
    """The places of all rows and their ``block``."""
    each = [_places(x) for x in rows.places]
    places = {name: np.concatenate([x[name] for x in each]) for name in each[0]}
    return places | {"block": np.repeat(rows.block.to_numpy(), [len(x["last"]) for x in each])}


def _subtree(places: dict[str, np.ndarray]) -> Subtree:
    return Subtree(places["last"], places["before"], places["word"], places["total"], places["text"] % 2 == 1)


def _scores_by_block(places: dict[str, np.ndarray], scores: np.ndarray) -> pd.DataFrame:
    """``block, scores``: each text's sum, packed by block. Places of a block lie together."""
    starts = _starts(places["block"])
    rows = []
    for start, stop in zip(starts, np.append(starts[1:], len(scores)), strict=True):
        texts, of = np.unique(places["text"][start:stop] // 2, return_inverse=True)
        part = np.zeros(len(texts), PART)
        part["text"], part["score"] = texts, np.bincount(of, scores[start:stop])
        rows.append((places["block"][start], packed(part)))
    return pd.DataFrame(rows, columns=["block", "scores"])


def score_texts(docs: DataFrame, trained: Column, id_col: str = "doc_id", text_col: str = "text",
                least_context: int = LEAST_CONTEXT, group_places: int = GROUP_PLACES) -> DataFrame:
    """How probable every text is to a model of words learned from the texts where ``trained`` holds.

    Tokens are lower-cased words between ASCII white space and an end after
    each text. The model is a probabilistic suffix tree. A context of one or two words
    is kept if what follows it differs from what follows the shorter context by more than it
    takes to list it: count times divergence is above the number of different next words
    times the logarithm of the vocabulary. Each word of a context has to occur ``least_context`` times.
    Next words are smoothed with the shorter context's, at the weight of the number of different ones, and
    at last with the words' own frequencies. A token is scored in the longest context kept for the words before it.

    Returns ``doc_id, trained, n_tokens, n_known, train_tokens, base_score, score``, one row per
    input row, with scores as decimal logarithms. ``base_score`` uses the words' frequencies alone.
    A null text counts as empty and has one token, a null in ``trained`` counts as true. An
    empty table gives no rows; without trained texts all tokens are equally likely.

    Contexts are dealt out by their last word, and those of words too common
    for one task also by what follows; their counts are then added up. Nothing is held by all tasks.
    """
    blocks, _ = settle(_text_blocks(docs, trained, id_col, text_col))
    numbered, vocabulary = numbered_words(blocks, 1)
    known, tokens = vocabulary.agg(F.count("*"), F.coalesce(F.sum("total"), F.lit(0))).first()
    groups = -(-tokens // group_places) or 1
    crowded = group_places // 2

    def of_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, codes, borders, flags, parts in zip(*[batch[c].to_pylist() for c in (
                    "block", "codes", "borders", "trained", "entries")], strict=True):
                entries, codes, borders = joined_entries(parts), unpacked(codes, "<i4"), unpacked(borders, "<i8")
                total, number = entries["total"], entries["number"]
                text = np.repeat(np.arange(len(flags)), np.diff(borders))
                base = np.log((total + 0.5) / (tokens + 0.5 * (known + 1)))[codes]
                place = np.arange(len(codes)) - borders[text]
                usable = np.where(total >= least_context, number, 0)[codes]
                last = np.where(place > 0, np.roll(usable, 1), 0)
                some = last > 0
                texts = np.zeros(len(flags), TEXT)
                texts["tokens"] = np.diff(borders)
                for name, values in (("known", total[codes] > 0), ("base", base), ("plain", np.where(some, 0, base))):
                    texts[name] = np.bincount(text, values, len(flags))
                # Texts are numbered in twos, the odd ones for those trained on.
                places = {"last": last, "before": np.where(place > 1, np.roll(usable, 2), 0), "word": number[codes],
                          "total": total[codes], "text": 2 * text + np.array(flags)[text]}
                places = {name: values[some] for name, values in places.items()}
                shares = 1 + np.roll(total[codes], 1)[some] // crowded
                group = 2 * ((_mixed(places["last"]) + _mixed(places["word"]) % shares) % groups) + (shares > 1)
                order = np.lexsort([places["word"], places["before"], places["last"], group])
                starts = np.flatnonzero(np.diff(group[order], prepend=-1))
                rows = [_packed_places({name: values[own] for name, values in places.items()}) for own in np.split(order, starts[1:]) if len(own)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([*group[order][starts].tolist(), 2 * (block % groups)], pa.int64()), pa.array([block] * (len(rows) + 1), pa.int64()),
                    pa.array([*rows, None], pa.list_(pa.binary())), pa.array([None] * len(rows) + [packed(texts)], pa.binary())],
                    ["group", "block", "places", "texts"])

    def add_up(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        """The sums of contexts whose last word is spread over groups, dealt out by context."""
        rows = rows[rows.places.notna()]
        if key[0] % 2 == 0 or not len(rows):
            return pd.DataFrame(columns=["group", "part", "sums"], dtype=object)
        sums = _subtree(_joined_places(rows)).sums()
        part = (_mixed(sums[0]) + _mixed(sums[1])) % groups
        order = np.argsort(part, kind="stable")
        starts = np.flatnonzero(np.diff(part[order], prepend=-1))
        return pd.DataFrame([(key[0], part[own[0]], _packed_sums([x[own] for x in sums])) for own in np.split(order, starts[1:])],
                            columns=["group", "part", "sums"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        """The same rows with each context's sums over all groups."""
        each = [_sums(x) for x in rows.sums]
        last, before, *values = (np.concatenate(x) for x in zip(*each, strict=True))
        order = np.lexsort([before, last])
        starts = _starts(last[order], before[order])
        whole = np.empty(len(order), np.int64)
        whole[order] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(order))))
        added = [_sum_by(starts, x[order])[whole] for x in values]
        parts = np.split(np.arange(len(order)), np.cumsum([len(x[0]) for x in each])[:-1])
        return rows.assign(sums=[_packed_sums([x[own] for x in (last, before, *added)]) for own in parts])[["group", "sums"]]

    def score(rows: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        texts = rows.loc[rows.texts.notna(), ["block", "texts"]]
        rows = rows[rows.places.notna()]
        if not len(rows):
            return texts.assign(scores=None)
        places = _joined_places(rows)
        tree = _subtree(places)
        known_sums = tuple(np.concatenate(x) for x in zip(*map(_sums, sums.sums), strict=True)) if len(sums) else tree.sums()
        return pd.concat([_scores_by_block(places, tree.log_probabilities(known_sums, tokens, known)), texts])[["block", "texts", "scores"]]

    # Both steps read the same shuffle of the places.
    dealt = blocks.select("block", "codes", "borders", "trained").join(numbered.hint("merge"), "block").mapInArrow(
        of_groups, "group long, block long, places array<binary>, texts binary")
    own = dealt.groupBy("group").applyInPandas(add_up, "group long, part long, sums array<binary>")
    added = own.groupBy("part").applyInPandas(merge, "group long, sums array<binary>")
    scored = dealt.groupBy("group").cogroup(added.groupBy("group")).applyInPandas(score, "block long, texts binary, scores binary")
    by_block = scored.groupBy("block").agg(F.max("texts").alias("texts"), F.collect_list("scores").alias("scores"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                texts = unpacked(batch["texts"][row].as_py(), TEXT)
                total = texts["plain"].copy()
                for part in batch["scores"][row].as_py():
                    scores = unpacked(part, PART)
                    total[scores["text"]] += scores["score"]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_ids"][row].values, batch["trained"][row].values, pa.array(texts["tokens"]), pa.array(texts["known"]),
                    pa.array(np.full(len(texts), tokens)), pa.array(texts["base"] / np.log(10)), pa.array(total / np.log(10))],
                    ["doc_id", "trained", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    return blocks.select("block", "doc_ids", "trained").join(by_block, "block").mapInArrow(
        finish, f"doc_id {kind}, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
