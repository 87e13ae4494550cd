"""Suffix order and common prefixes of a collection of short byte strings, built column by column."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Suffixes(NamedTuple):
    """Suffixes in order. ``common[i]`` is the length of the prefix that suffix i shares with the one before."""

    owner: np.ndarray
    size: np.ndarray
    common: np.ndarray


def sort_suffixes(strings: list[bytes]) -> Suffixes:
    """Sort all suffixes of ``strings``, each at most 254 bytes long without the byte 255.

    The strings are read from their ends, one symbol of each in every round.
    All suffixes so far are held in order by the Burrows-Wheeler transform, the
    symbols before them. A round puts each string's next suffix where the
    transform says it belongs, passing over the arrays from front to back: the
    n-th suffix that begins with a symbol is the one that the symbol's n-th place
    in the transform leads to. It shares one symbol more with its neighbour than
    the two suffixes that they extend.
    """
    count = len(strings)
    lengths = np.fromiter(map(len, strings), np.int64, count)
    longest = int(lengths.max(initial=0))
    # Row j holds each string's j-th symbol from the end, raised by one; 0 is before its start.
    columns = np.zeros((longest + 1, count), np.uint8)
    for i, string in enumerate(strings):
        columns[: len(string), i] = np.frombuffer(string, np.uint8)[::-1] + 1
    before, common = columns[0].copy(), np.zeros(count + 1, np.uint8)  # one more, for _least
    tags = np.arange(count, dtype=np.uint32) << 8
    place, active = np.arange(count), np.arange(count)
    numbers = np.arange(count + int(lengths.sum()), dtype=np.int32)
    rank = np.empty(len(numbers), np.int32)
    for size in range(1, longest + 1):
        active = active[lengths[active] >= size]
        order = before.argsort(kind="stable")
        rank[order] = numbers[: len(order)]
        finished = len(order) - np.count_nonzero(before)
        active = active[place[active].argsort()]
        here = place[active]
        at_rank, symbol = rank[here], before[here]
        previous = order[np.maximum(at_rank - 1, 0)]
        following = order[np.minimum(at_rank + 1, len(order) - 1)]
        has_previous = (at_rank > 0) & (before[previous] == symbol)
        has_following = (at_rank + 1 < len(order)) & (before[following] == symbol)
        shared = np.where(has_previous, 1 + _least(common, np.where(has_previous, previous, here - 1) + 1, here), 0)
        shared_next = 1 + _least(common, here[has_following] + 1, following[has_following])

        at = count + at_rank - finished
        old = np.ones(len(order) + len(at) + 1, bool)
        old[at] = False
        common = _merged(old, at, common, shared)
        before, tags = (_merged(old[:-1], at, *pair) for pair in ((before, columns[size, active]), (tags, (active << 8) + size)))
        common[at[has_following] + 1] = shared_next
        place[active] = at
    return Suffixes(tags >> 8, tags & 255, common[:-1])


def _merged(old: np.ndarray, at: np.ndarray, values: np.ndarray, new: np.ndarray) -> np.ndarray:
    merged = np.empty(len(old), values.dtype)
    merged[old] = values
    merged[at] = new
    return merged


def _least(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values``, which end with an unused one, from each ``first`` to ``last``, both included."""
    if not len(first):
        return np.zeros(0, np.int64)
    bounds = np.column_stack([first, last + 1]).ravel()
    return np.minimum.reduceat(values, bounds)[::2].astype(np.int64)
