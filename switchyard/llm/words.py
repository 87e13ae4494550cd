"""Texts as numbered words, whole Arrow columns at a time."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that are split at once. A longer text is split alone.
TEXT_BYTES = 8 << 20
# The ASCII white space of other operators, as bytes.
WHITE_SPACE = b" \t\n\r\x0b\x0c"


@dataclass
class Words:
    """Words of several texts, one after the other.

    ``codes`` has the number of each word in ``distinct``. The words of text
    ``i`` stand at ``borders[i]`` to ``borders[i + 1]``. ``breaks`` marks words
    with a text's beginning or a breaking character between them and the word before.
    """

    distinct: pa.Array
    codes: np.ndarray
    borders: np.ndarray
    breaks: np.ndarray

    def __len__(self) -> int:
        return len(self.codes)


def text_slices(batch: pa.RecordBatch, column: str, size: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of at most ``size`` bytes of text, or of one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy().astype(np.int64))
    start = 0
    while start < len(batch):
        begun = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, begun + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(text: pa.Array, spaces: bytes = WHITE_SPACE, breaking: bytes = b"", lower: bool = False) -> Words:
    """The runs of bytes that are neither in ``spaces`` nor in ``breaking``. A null text has no words.

    With ``lower``, A to Z become a to z.
    """
    data, ends = _bytes_of(text)
    kinds = np.zeros(256, np.uint8)
    kinds[list(spaces)], kinds[list(breaking)] = 1, 2
    kind = kinds[data]
    inside = kind == 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    borders = ends[:-1][ends[:-1] < len(data)]  # a word never runs on into the next text
    first[borders] = inside[borders]
    last[borders[borders > 0] - 1] = inside[borders[borders > 0] - 1]
    starts = np.flatnonzero(first)
    offsets = np.concatenate([[0], np.cumsum(np.flatnonzero(last) + 1 - starts)])
    letters = data[inside]
    if lower:
        letters = np.where((letters >= ord("A")) & (letters <= ord("Z")), letters + 32, letters).astype(np.uint8)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)])
    numbered = words.dictionary_encode()
    breaks = np.zeros(len(starts) + 1, bool)
    word_borders = np.searchsorted(starts, ends)
    breaks[word_borders[:-1]] = True
    if breaking:
        breaks[np.searchsorted(starts, np.flatnonzero(kind == 2))] = True
    return Words(numbered.dictionary, numbered.indices.to_numpy(), word_borders, breaks[:-1])


def _bytes_of(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column, and where each text begins and the last one ends."""
    text = text.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    if not len(text) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(text) + 1, np.int64)
    return np.frombuffer(text.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
