"""Removing passages that repeat anywhere in a corpus, byte by byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.suffixes import sort_suffixes
from switchyard.operators.materialize import settle

# Bytes of the content that an anchor is chosen by, of text hashed at once, and strings sorted together.
ANCHOR_BYTES = 32
SLICE_BYTES = 1 << 20
STRINGS_AT_ONCE = 256
# Different surroundings of one anchor that are still sorted together. More are dealt out by whole windows.
LARGEST_GROUP = 16_384
# Bytes of text for each group of anchors, which one task compares in memory.
GROUP_BYTES = 32 << 20
LAST_ID = (1 << 63) - 1

# A run of window starts in a document. ``asked``: 0 all of them repeat, 1 to be sorted with others of its anchor, 2 too many.
RUN = np.dtype([("anchor", "<u8"), ("start", "<u4"), ("windows", "<u2"), ("asked", "u1")])
SIGHTING = np.dtype([("anchor", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("key", "<i8"), ("start", "<u4"), ("windows", "<u2")])


class Rolling:
    """Hashes of any part of a buffer from running sums, and each window's anchor."""

    def __init__(self, size: int, window: int, seed: int = 11):
        random = np.random.default_rng(seed)
        self.values = random.integers(1, 1 << 63, 256, dtype=np.uint64)
        base = int(random.integers(1, 1 << 62)) * 2 + 1
        self.powers = np.cumprod(np.full(size + 1, base, np.uint64)) * np.uint64(pow(base, -1, 1 << 64))
        self.inverse = np.cumprod(np.full(size + 1, pow(base, -1, 1 << 64), np.uint64)) * np.uint64(base)
        self.window, self.span = window, window - ANCHOR_BYTES + 1

    def hashes(self, sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return _scrambled((sums[last] - sums[first]) * self.inverse[first] + (last - first).astype(np.uint64))

    def runs(self, data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, ...]:
        """Runs of window starts with one anchor each: first, end, the anchor's hash and the hash of all bytes covered.

        A window's anchor is the leftmost place of the least hash in it, so
        equal windows have equal anchors at equal distance wherever they stand.
        """
        sums = np.concatenate([[np.uint64(0)], np.cumsum(self.values[data] * self.powers[: len(data)])])
        starts = len(data) - ANCHOR_BYTES + 1
        grams = _scrambled((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * self.inverse[:starts])
        least = _sliding(np.minimum, grams, self.span)
        # A place is some window's anchor if its hash is the largest minimum of the windows around it.
        edge = np.zeros(self.span - 1, np.uint64)
        anchors = np.flatnonzero(grams == _sliding(np.maximum, np.concatenate([edge, least, edge]), self.span))
        tied = (grams[anchors[1:]] == grams[anchors[:-1]]) & (np.diff(anchors) < self.span)
        change = np.zeros(len(least) + 1, bool)
        change[1:-1] = least[1:] != least[:-1]
        for cuts in (anchors[:-1][tied] + 1, borders):
            change[cuts[cuts < len(least)]] = True
        change[0], change[-1] = True, True
        edges = np.flatnonzero(change)
        first, end = edges[:-1], edges[1:]
        doc = np.searchsorted(borders, first, "right") - 1
        end = np.minimum(end, np.append(borders[1:], len(data))[doc] - self.window + 1)
        whole = end > first
        first, end, doc = first[whole], end[whole], doc[whole]
        return first, end, doc, least[first], self.hashes(sums, first, end + self.window - 1)


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sliding(least: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    size, total = 1, len(values) - width + 1
    while 2 * size <= width:
        values, size = least(values[:-size], values[size:]), 2 * size
    return least(values[:total], values[width - size : width - size + total])


def _slices(batch: pd.DataFrame, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined up to ``SLICE_BYTES``: bytes, borders, row and offset of each part. Longer ones overlap by a window."""
    parts, rows, offsets, size = [], [], [], 0

    def joined():
        lengths = [len(p) for p in parts]
        return (np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *lengths[:-1]]), np.array(rows), np.array(offsets))

    for row, text in enumerate(batch.text):
        data = text.encode()
        for at in range(0, len(data) - window + 1, SLICE_BYTES - window + 1):
            part = data[at : at + SLICE_BYTES]
            if parts and size + len(part) > SLICE_BYTES:
                yield joined()
                parts, rows, offsets, size = [], [], [], 0
            parts.append(part)
            rows.append(row)
            offsets.append(at)
            size += len(part)
    if parts:
        yield joined()


def _sightings(window: int, tasks: int):
    """Where each anchor stands, packed by task. Repeats within a batch are known at once and need no comparison."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rolling = Rolling(SLICE_BYTES, window)
        for batch in batches:
            batch = batch.sort_values(["doc", "key"]).drop_duplicates(["doc", "key"], ignore_index=True)
            found = []
            for data, borders, rows, offsets in _slices(batch, window):
                first, end, part, anchor, content = rolling.runs(data, borders)
                seen = np.empty(len(first), SIGHTING)
                seen["anchor"], seen["content"] = anchor, content
                seen["doc"], seen["key"] = batch.doc.to_numpy()[rows[part]], batch.key.to_numpy()[rows[part]]
                seen["start"], seen["windows"] = first - borders[part] + offsets[part], end - first
                found.append(seen)
            if not found:
                continue
            found = np.concatenate(found)
            _, first = np.unique(found["anchor"] ^ (found["content"] * np.uint64(3)), return_index=True)
            again = np.ones(len(found), bool)
            again[first] = False
            task = (found["anchor"] % np.uint64(tasks)).astype(np.int64)
            task[again] = np.arange(again.sum()) * tasks // max(1, again.sum())
            order = np.lexsort([again, task])
            keys = task[order] * 2 + again[order]
            ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
            rows, start = [], 0
            for stop in ends:
                part = found[order[start:stop]]
                repeated = bool(keys[start] & 1)
                columns = SIGHTING.names[2:] if repeated else SIGHTING.names
                rows.append((keys[start] // 2, repeated, b"".join(part[c].tobytes() for c in columns)))
                start = stop
            yield pd.DataFrame(rows, columns=["task", "repeated", "sightings"])

    return find


def _unpacked(rows: pd.DataFrame, repeated: bool) -> np.ndarray:
    columns = SIGHTING.names[2:] if repeated else SIGHTING.names
    width = sum(SIGHTING[c].itemsize for c in columns)
    parts = []
    for packed in rows.sightings[rows.repeated == repeated]:
        part, at = np.zeros(len(packed) // width, SIGHTING), 0
        for c in columns:
            part[c] = np.frombuffer(packed, SIGHTING[c], len(part), at)
            at += len(part) * SIGHTING[c].itemsize
        parts.append(part)
    return np.concatenate(parts) if parts else np.zeros(0, SIGHTING)


def _by_document(doc: np.ndarray, key: np.ndarray, runs: np.ndarray) -> pd.DataFrame:
    """One row per document with its runs as bytes."""
    if not len(runs):
        return pd.DataFrame({"doc": [], "key": [], "asked": [], "runs": []}).astype({"doc": "int64", "key": "int64", "asked": bool})
    asked = runs["asked"] > 0
    order = np.lexsort([runs["start"], asked, key, doc])
    doc, key, asked, runs = doc[order], key[order], asked[order], runs[order]
    first = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (key[1:] != key[:-1]) | (asked[1:] != asked[:-1])]))
    return pd.DataFrame({"doc": doc[first], "key": key[first], "asked": asked[first],
                         "runs": [part.tobytes() for part in np.split(runs, first[1:])]})


def _compare_sightings(rows: pd.DataFrame, largest_group: int) -> pd.DataFrame:
    """Of runs with equal content all but the first repeat. Different content at an anchor must be sorted."""
    known, seen = _unpacked(rows, True), _unpacked(rows, False)
    seen = seen[seen["anchor"].argsort()]
    same = seen["anchor"][1:] == seen["anchor"][:-1]
    seen = seen[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(seen) else seen
    seen = seen[np.lexsort([seen[c] for c in ("start", "key", "doc", "content", "anchor")])]
    seen = seen[np.concatenate([[True], seen[1:] != seen[:-1]])[: len(seen)]]  # rows that repeat an id and a text
    new_anchor = np.concatenate([[True], seen["anchor"][1:] != seen["anchor"][:-1]])[: len(seen)]
    new_content = new_anchor | np.concatenate([[True], seen["content"][1:] != seen["content"][:-1]])[: len(seen)]
    group = np.cumsum(new_anchor) - 1
    contents = np.bincount(group[new_content], minlength=1)[group]
    asked = np.where(new_content, np.where(contents > largest_group, 2, 1), 0)
    wanted = ~new_content | (contents > 1)
    seen, asked = np.concatenate([known, seen[wanted]]), np.concatenate([np.zeros(len(known), int), asked[wanted]])
    runs = np.zeros(len(seen), RUN)
    for c in ("anchor", "start", "windows"):
        runs[c] = seen[c]
    runs["asked"] = asked
    return _by_document(seen["doc"], seen["key"], runs)


def _surroundings(window: int, tasks: int):
    """The text of the runs that were asked for; of an anchor with too many, a digest of each window."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, key, text, packed in zip(batch.doc, batch.key, batch.text, batch.runs, strict=True):
                data = text.encode()
                for anchor, start, windows, asked in np.frombuffer(b"".join(packed), RUN).tolist():
                    if asked == 1:
                        rows.append((anchor % tasks, anchor >> 1, doc, key, start, False, data[start : start + windows + window - 1]))
                        continue
                    for at in range(start, start + windows):
                        digest = xxhash.xxh3_128_digest(data[at : at + window])
                        rows.append((int.from_bytes(digest[:4]) % tasks, 0, doc, key, at, True, digest))
            yield pd.DataFrame(rows, columns=["task", "anchor", "doc", "key", "start", "digest", "content"]).astype({"digest": bool})

    return cut


def _sort_surroundings(window: int):
    """Runs of windows that also stand in an earlier place, by the order of all suffixes."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc", "key", "start"], ignore_index=True).drop_duplicates(
            ["doc", "key", "start", "digest"], ignore_index=True)
        digests = np.flatnonzero(rows.digest)
        later = digests[rows.content[digests].duplicated().to_numpy()]
        found = [(later, np.zeros(len(later), np.int64))]
        texts = np.flatnonzero(~rows.digest)
        groups = np.split(texts[rows.anchor[texts].argsort(kind="stable")], np.cumsum(rows.anchor[texts].value_counts().sort_index())[:-1])
        held, size = [], 0
        for group in [*groups, None]:  # strings are sorted in collections of bounded size that keep equal anchors together
            if held and (group is None or size + len(group) > STRINGS_AT_ONCE):
                index = np.sort(np.concatenate(held))
                owner, offset = _repeated_windows(rows.content[index].tolist(), window)
                found.append((index[owner], offset))
                held, size = [], 0
            if group is not None:
                held.append(group)
                size += len(group)
        row, offset = (np.concatenate(x) for x in zip(*found, strict=True))
        runs = np.zeros(len(row), RUN)
        runs["start"], runs["windows"] = rows.start.to_numpy()[row] + offset, 1
        return _by_document(rows.doc.to_numpy()[row], rows.key.to_numpy()[row], runs)

    return compare


def _repeated_windows(strings: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner and offset of each window of ``strings`` that equals one of an earlier string, or an earlier one of its own."""
    suffixes = sort_suffixes(strings)
    alike = suffixes.common >= window
    member = alike | np.append(alike[1:], False)
    offset = np.fromiter(map(len, strings), np.int64, len(strings))[suffixes.owner[member]] - suffixes.size[member]
    owner = suffixes.owner[member].astype(np.int64)
    if not len(owner):
        return owner, offset
    first = np.flatnonzero(~alike[member])
    rank = (owner << 8) + offset
    earliest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(rank))))
    later = rank != earliest
    return owner[later], offset[later]


def _without_runs(window: int):
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, packed in zip(batch.doc_id, batch.text, batch.runs, strict=True):
                data = text.encode()
                starts, ends = removed_spans(b"".join(packed if packed is not None else []), window)
                digest, at = hashlib.sha256(), 0
                for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
                    digest.update(data[at:start])
                    at = end
                digest.update(data[at:])
                rows.append((doc_id, len(data), int((ends - starts).sum()), len(starts), digest.hexdigest(),
                             np.column_stack([starts, ends]).tolist()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"]).astype(
                {"doc_id": "Int64"})

    return remove


def removed_spans(packed: bytes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the byte spans that runs of windows cover, joined where they touch."""
    runs = np.sort(np.frombuffer(packed, RUN), order="start")
    if not len(runs):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    start = runs["start"].astype(np.int64)
    end = np.maximum.accumulate(start + runs["windows"] + window - 1)
    new = np.concatenate([[True], start[1:] > end[:-1]])
    return start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]


def repeated_passages(docs: DataFrame, window: int = 100, largest_group: int = LARGEST_GROUP, id_col: str = "doc_id", text_col: str = "text",
                      group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Find every byte covered by a string of ``window`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or further ahead in the same
    one. Strings never cross documents and are judged on the input as it is.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans``, one row
    per input row: the text's size in UTF-8, how many bytes repeat and in how
    many unbroken spans, the digest of the others, and the spans.

    Every window has an anchor that its own bytes choose, so equal windows
    anywhere meet by their anchors' hashes, as runs of windows with one anchor.
    Runs of equal content repeat as a whole. Where surroundings of an anchor
    differ, their texts form collections whose suffixes are sorted column by
    column; neighbours that share ``window`` bytes are equal windows. An anchor
    with more than ``largest_group`` different surroundings is spread over all
    tasks by digests of its windows instead.

    A null text counts as empty. Rows that repeat an id and a text are one
    document, and of rows that repeat an id only, the order of a hash decides. A
    null id comes last. An empty table gives no rows.
    """
    text_bytes = docs.agg(F.sum(F.octet_length(F.col(text_col)).cast("long"))).first()[0] or 0
    # Each group of anchors is held in memory, so their number grows with the texts.
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-text_bytes // group_bytes))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "doc_id", F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc"), F.xxhash64("text").alias("key"), "text")
    by_document = "doc long, key long, asked boolean, runs binary"
    sightings = rows.select("doc", "key", "text").mapInPandas(_sightings(window, tasks), "task long, repeated boolean, sightings binary")
    first, _ = settle(sightings.groupBy("task").applyInPandas(
        lambda part: _compare_sightings(part, largest_group), by_document))

    # Both joins below read the same shuffled texts.
    texts = rows.repartition("doc", "key")
    asked = first.where("asked").groupBy("doc", "key").agg(F.collect_list("runs").alias("runs"))
    strings = texts.join(asked, ["doc", "key"]).select("doc", "key", "text", "runs").mapInPandas(
        _surroundings(window, tasks), "task long, anchor long, doc long, key long, start long, digest boolean, content binary")
    sorted_out = strings.groupBy("task").applyInPandas(_sort_surroundings(window), by_document)
    repeated = first.where("not asked").union(sorted_out).groupBy("doc", "key").agg(F.collect_list("runs").alias("runs"))
    return texts.join(repeated, ["doc", "key"], "left").select("doc_id", "text", "runs").mapInPandas(
        _without_runs(window), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<array<long>>")
