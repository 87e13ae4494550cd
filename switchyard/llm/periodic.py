"""Words that repeat periodically within a text, such as looping output or boilerplate."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.llm.words import Words, split_words, text_slices

# Periods up to this are found by comparing each word with the one a period on.
SHORT_PERIOD = 8
RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _doubled(blocks: np.ndarray, width: int) -> np.ndarray:
    """Hashes of blocks of ``2 * width`` symbols from those of ``width``. Blocks beyond the end are all different."""
    beyond = np.arange(min(width, len(blocks)), dtype=np.uint64) + np.uint64(1 << 63)
    return _mixed(blocks + _mixed(np.concatenate([blocks[width:], beyond])) * np.uint64(3))


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours: the minimum up to a block's end and that from the next one's start."""
    most = np.iinfo(values.dtype).max
    blocks = np.concatenate([values, np.full(-len(values) % width, most, values.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    count = max(0, len(values) - width + 1)
    return np.minimum(ahead[:count], behind[width - 1 : width - 1 + count])


def _minimizers(blocks: np.ndarray, width: int) -> np.ndarray:
    """Places whose block has the least hash of some window of ``width`` places."""
    least = _window_minima(blocks, width)
    edge = np.zeros(width - 1, blocks.dtype)
    return np.flatnonzero(~_window_minima(~np.concatenate([edge, least, edge]), width) == blocks)


def _is_primitive(symbols: np.ndarray, start: int, period: int) -> bool:
    """Whether a stretch of two periods or more has no shorter period that divides this one."""
    rest, factor = period, 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor == 0:
            shorter = period // factor
            if np.array_equal(symbols[start : start + period], symbols[start + shorter : start + shorter + period]):
                return False
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return True


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many first elements are equal, comparing ever larger parts."""
    at, size = 0, 64
    while at < len(left):
        differ = np.flatnonzero(left[at : at + size] != right[at : at + size])
        if len(differ):
            return at + int(differ[0])
        at, size = at + size, 2 * size
    return len(left)


def _by_lag(symbols: np.ndarray, period: int) -> Iterator[tuple[int, int]]:
    """Stretches in which every symbol equals the one ``period`` on: start and end of what they cover."""
    same = np.flatnonzero(symbols[period:] == symbols[:-period])
    if len(same):
        cuts = np.flatnonzero(np.diff(same) != 1)
        first, last = same[np.append(0, cuts + 1)], same[np.append(cuts, len(same) - 1)]
        long = last - first + 1 >= period  # shorter ones don't even repeat once
        yield from zip(first[long].tolist(), (last[long] + 1 + period).tolist(), strict=True)


def _by_minimizers(symbols: np.ndarray, blocks: np.ndarray, longest: int) -> Iterator[tuple[int, int, int]]:
    """Stretches with a period above half of ``longest`` and up to it: start, end and period.

    ``blocks`` has the hash of the ``longest`` symbols from each place. Inside a
    run, the least block of a window comes again just one period later and no
    earlier, so neighbouring equal minimizers give the period. Each pair is
    extended in both directions as far as the symbols agree.
    """
    places = _minimizers(blocks, longest // 2)
    order = places[np.argsort(blocks[places], kind="stable")]
    lags = np.diff(order)
    seeds = np.flatnonzero((blocks[order[1:]] == blocks[order[:-1]]) & (lags > longest // 2) & (lags <= longest))
    seeds = seeds[np.lexsort([order[seeds], lags[seeds]])]
    covered = (0, 0)
    for place, period in zip(order[seeds].tolist(), lags[seeds].tolist(), strict=True):
        if covered[0] == period and place < covered[1]:
            continue
        after = _agreement(symbols[place : len(symbols) - period], symbols[place + period :])
        before = _agreement(symbols[:place][::-1], symbols[period : place + period][::-1])
        covered = (period, place + after)
        yield place - before, place + after + period, period


def periodic_runs_of(words: Words, times: int, least: int) -> np.ndarray:
    """Rows ``text, start, length, period`` of all runs, by text, start and period.

    A run is a stretch of words of one text with smallest period p and a length
    of at least ``least`` and ``times * p`` (3 or more) that can't be extended.
    """
    count = len(words.borders) - 1
    sizes = np.diff(words.borders)
    text = np.repeat(np.arange(count), sizes + 1)
    # Every text ends in a symbol of its own, so that nothing repeats across its end.
    symbols = np.insert(words.codes.astype(np.int64), words.borders[1:], -1 - np.arange(count))
    origin = np.arange(len(symbols))
    found: list[tuple[int, int, int]] = []

    def keep(start: int, end: int, period: int) -> None:
        if end - start >= max(least, times * period) and _is_primitive(symbols, start, period):
            found.append((int(origin[start]), end - start, period))

    for period in range(1, SHORT_PERIOD + 1):
        if len(symbols) > period:
            for start, end in _by_lag(symbols, period):
                keep(start, end, period)
    blocks, width = _mixed(symbols.astype(np.uint64)), 1
    while True:
        blocks, width = _doubled(blocks, width), 2 * width
        if width <= SHORT_PERIOD:
            continue
        # Only texts that can hold so long a period are searched further.
        room = np.repeat(sizes >= times * (width // 2 + 1), sizes + 1)
        sizes = sizes[sizes >= times * (width // 2 + 1)]
        if not len(sizes):
            break
        symbols, origin, blocks = symbols[room], origin[room], blocks[room]
        for start, end, period in _by_minimizers(symbols, blocks, width):
            keep(start, end, period)
    rows = np.array(found, np.int64).reshape(-1, 3)
    of = text[rows[:, 0]]
    rows = np.column_stack([of, rows[:, 0] - words.borders[of] - of, rows[:, 1:]])
    return rows[np.lexsort([rows[:, 3], rows[:, 1], rows[:, 0]])]


def _without_repeats(words: Words, runs: np.ndarray) -> pa.Array:
    """Each text's words that no run repeats, joined by one space."""
    start = words.borders[runs[:, 0]] + runs[:, 1]
    change = np.bincount(start + runs[:, 3], minlength=len(words) + 1) - np.bincount(start + runs[:, 2], minlength=len(words) + 1)
    kept = np.cumsum(change)[:-1] == 0
    borders = np.concatenate([[0], np.cumsum(kept)])[words.borders]
    lists = pa.LargeListArray.from_arrays(borders, words.distinct.take(pa.array(words.codes[kept])))
    return pc.binary_join(lists, pa.scalar(b" ", pa.large_binary())).cast(pa.binary()).view(pa.string())


def periodic_runs(docs: DataFrame, times: int = 4, least: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stretches of each text in which the same words come round again and again.

    Returns ``doc_id, runs, collapsed``, one row per input row. ``runs`` lists
    ``start, length, period`` in words, by start and period: stretches with
    smallest period p and at least ``least`` and ``times * p`` words (``times`` is
    3 or more) that no neighbouring word continues. ``collapsed`` is the text
    with the first round of each run only and one space between words. Words
    are parted by ASCII white space and compared byte by byte.

    Windows of several scales choose the block of words with the least hash.
    Inside a run these come round with its period, so equal ones next to each
    other are seeds, which are compared word by word and extended. Short periods are
    found by comparing words directly. Texts are never cut, so a task needs
    memory for its longest text. A null text counts as empty and has no runs.
    Repeated rows are returned as often as they come; an empty table gives no rows.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = split_words(part["text"])
                runs = periodic_runs_of(words, times, least)
                rows = pa.StructArray.from_arrays([pa.array(c) for c in runs[:, 1:].T], ["start", "length", "period"])
                ends = np.searchsorted(runs[:, 0], np.arange(len(part) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(ends, rows), _without_repeats(words, runs)],
                    ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(find, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs array<{RUN}>, collapsed string")
