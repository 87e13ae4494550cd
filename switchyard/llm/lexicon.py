"""Numbering the words of a corpus, with exact counts for every block of texts.

A vocabulary grows with its corpus, so no task and no broadcast may hold it.
Texts are kept as blocks of word codes instead, each with its own small
dictionary. The dictionaries are dealt out by hash and merged, and every block gets
back the numbers and totals of just the words it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.operators.materialize import settle

# Dictionary entries of all blocks that one task merges.
MERGED_ENTRIES = 1 << 20
NUMBERED = "block long, part int, lang string, entries binary, words binary"
# A word's number, 0 for words below the least count, and how often the corpus has it.
ENTRY = np.dtype([("number", "<i8"), ("total", "<i8")])
# ``size`` different words in order of hash, with their counts, of which ``blank`` is the empty one; ``codes`` are their places in the texts.
BLOCK = "block long, lang string, size int, blank int, words binary, counts binary, codes binary"
BLOCK_COLUMNS = ["block", "lang", "size", "blank", "words", "counts", "codes"]


def packed(values: np.ndarray) -> bytes:
    """An array compressed byte by byte: the first of every element, then the second, and so on."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked(data: bytes, dtype: np.dtype | str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def _packed_words(words: list[bytes]) -> bytes:
    return zstandard.ZstdCompressor(level=3).compress(b"\n".join(words))


def _words(data: bytes) -> list[bytes]:
    return zstandard.ZstdDecompressor().decompress(data).split(b"\n")


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def block_row(block: int, lang: str, distinct: pa.Array, codes: np.ndarray, counted: np.ndarray | slice = slice(None)) -> list[pa.Array]:
    """One row of ``BLOCK``. ``codes`` are places in ``distinct``, or its length for an empty word; ``counted`` selects those that count.

    No word may hold a line feed.
    """
    words = [*distinct.to_pylist(), b""]
    order = np.argsort(_hashes(words), kind="stable")
    place = np.empty(len(words), "<i4")
    place[order] = np.arange(len(words))
    codes = place[codes]
    counts = np.bincount(codes[counted], minlength=len(words))
    return [pa.array([block]), pa.array([lang]), pa.array([len(words)], pa.int32()), pa.array(place[-1:]),
            pa.array([_packed_words([words[i] for i in order])]), pa.array([packed(counts)]), pa.array([packed(codes)])]


def numbered_words(blocks: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Numbers and totals of all words in ``blocks`` (see ``BLOCK``), words of different ``lang`` apart.

    Returns ``block, entries``, a list of packed ``ENTRY`` arrays that joined
    are in order of the block's words, and ``lang, number, word, total`` of all words that
    occur ``least`` times or more. Words are compared byte by byte.
    """
    parts = -(-(blocks.agg(F.sum("size")).first()[0] or 0) // MERGED_ENTRIES) * 4 or 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
        for batch in batches:
            for block, lang, words, counts in zip(*batch.to_pydict().values(), strict=True):
                words, counts = _words(words), unpacked(counts, "<i8")
                ends = np.concatenate([[0], np.searchsorted(_hashes(words), borders), [len(words)]])
                some = np.flatnonzero(np.diff(ends))
                rows = [(block, part, lang, packed(counts[ends[part] : ends[part + 1]]), _packed_words(words[ends[part] : ends[part + 1]])) for part in some]
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)

    def merge(rows: pa.Table) -> pa.Table:
        out, known = [], 0
        part = rows["part"][0].as_py()
        for lang in rows["lang"].unique().to_pylist():
            own = rows.filter(pc.equal(rows["lang"], lang))
            each = [unpacked(x, "<i8") for x in own["entries"].to_pylist()]
            numbered = pa.array([word for words in own["words"].to_pylist() for word in _words(words)], pa.binary()).dictionary_encode()
            codes = numbered.indices.to_numpy()
            entries = np.zeros(len(numbered.dictionary), ENTRY)
            np.add.at(entries["total"], codes, np.concatenate(each))
            frequent = np.flatnonzero(entries["total"] >= least)
            entries["number"][frequent] = np.arange(known, known + len(frequent)) * parts + part + 1
            known += len(frequent)
            ends = np.cumsum([len(x) for x in each])[:-1]
            out += [(block, part, lang, packed(x), None) for block, x in zip(own["block"].to_pylist(), np.split(entries[codes], ends), strict=True)]
            if len(frequent):
                out.append((None, part, lang, packed(entries[frequent]), _packed_words(numbered.dictionary.take(pa.array(frequent)).to_pylist())))
        return pa.Table.from_pylist([dict(zip(schema.names, row, strict=True)) for row in out], schema)

    schema = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("lang", pa.string()), ("entries", pa.binary()), ("words", pa.binary())])
    dealt = blocks.select("block", "lang", "words", "counts").mapInArrow(deal, NUMBERED)
    merged, _ = settle(dealt.groupBy("part").applyInArrow(merge, NUMBERED))
    by_block = merged.where("block is not null").groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("part", "entries"))).getField("entries").alias("entries"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, entries in zip(*batch.to_pydict().values(), strict=True):
                words, entries = _words(words), unpacked(entries, ENTRY)
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(words), pa.string()), pa.array(entries["number"]),
                    pa.array(words, pa.binary()).view(pa.string()), pa.array(entries["total"])], ["lang", "number", "word", "total"])

    vocabulary = merged.where("block is null").select("lang", "words", "entries").mapInArrow(
        listed, "lang string, number long, word string, total long")
    return by_block, vocabulary


def joined_entries(parts: list[bytes]) -> np.ndarray:
    """The ``ENTRY`` array of a block, in order of its words."""
    return np.concatenate([np.zeros(0, ENTRY), *[unpacked(x, ENTRY) for x in parts]])
