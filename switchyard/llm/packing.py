"""Packing documents into training sequences of a fixed number of tokens."""

from __future__ import annotations

import base64
import zlib
from array import array
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.operators.materialize import settle

# How the vocabulary splits a text before merging bytes.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Words whose ids one worker remembers before it starts afresh.
REMEMBERED = 1_000_000
# Pieces that one task packs together. More leave fewer sequences part-filled at the end.
PIECES_PER_TASK = 16_384


class TokenIds(dict):
    """Bytes of the token ids (little-endian, 4 bytes each) of each word seen, encoded once."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(WORDS).findall

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = _packed(self.encoding.encode_ordinary(word))
        return ids

    def of(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join([self[word] for word in self.split(text)])


def _packed(ids: Iterable[int]) -> bytes:
    ids = array("I", ids)
    if ids.itemsize != 4 or array("H", [1]).tobytes() != b"\x01\x00":
        return b"".join(i.to_bytes(4, "little") for i in ids)
    return ids.tobytes()


class BestFit:
    """Open sequences by remaining capacity, in a segment tree that finds the tightest fit.

    Leaf ``c`` counts the open sequences with room for exactly ``c`` tokens, and
    an inner node sums its leaves, so the smallest capacity of at least a
    document's length is found in logarithmic time.
    """

    def __init__(self, capacity: int):
        self.capacity, self.leaves = capacity, 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.count = 0

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for a document of ``length`` tokens; opens a sequence if none has room."""
        room = self._tightest(length)
        if room is None:
            room, sequence = self.capacity, self.count
            self.count += 1
        else:
            sequence = self.sequences[room].pop()
            self._add(room, -1)
        self.sequences[room - length].append(sequence)
        self._add(room - length, 1)
        return sequence, self.capacity - room

    def _add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.open[node] += change
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        node = self.leaves + length
        while not self.open[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node >>= 1
                if not node:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Pieces ``doc_id, piece, start, length, ids_crc32`` of every document's tokens, ended by ``end_id``.

    Only documents longer than ``capacity`` are cut, into pieces of just that
    length but for the first, which takes the rest. A null text counts as
    empty and so has one token. ``ranks_path`` is a file of base64 tokens and
    their ids.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = TokenIds(ranks_path)
        end = _packed([end_id])
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text, strict=True):
                ids = ids_of.of(text or "") + end
                total = len(ids) // 4
                start, stop = 0, (total - 1) % capacity + 1
                piece = 0
                while start < total:
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, ranks_path: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Pack every document into as few sequences of at most ``capacity`` tokens as best fit decreasing finds.

    Returns the columns of ``token_pieces`` with ``sequence_id`` and ``offset``,
    the piece's place there; pieces fill a sequence from 0 without a gap. Pieces
    are dealt out evenly by hash, and each task places its share, longest
    first, in the open sequence with the least room that suffices. Rows that
    repeat an id are packed one by one. An empty table gives no rows.
    """
    pieces, (count,) = settle(token_pieces(docs, ranks_path, capacity, end_id, id_col, text_col), F.count("*"))
    tasks = -(-count // PIECES_PER_TASK) or 1

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        fit = BestFit(capacity)
        placed = [fit.place(length) for length in rows.length.tolist()]
        rows["sequence_id"] = [(task << 32) + sequence for task, (sequence, _) in zip(rows.task, placed, strict=True)]
        rows["offset"] = [offset for _, offset in placed]
        return rows.drop(columns="task")

    dealt = pieces.withColumn("task", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(tasks)))
    return dealt.groupBy("task").applyInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
