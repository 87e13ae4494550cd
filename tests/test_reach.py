"""Reach by the rides of an hour, against a plain search."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from switchyard.functions.reach import reach_in_hour


def _searched(rides: list[tuple[int, int, int, int]]) -> dict[int, int]:
    found = {}
    for origin in {ride[0] for ride in rides}:
        earliest, changed = {origin: 0}, True
        while changed:
            changed = False
            for start, end, departure, arrival in rides:
                if departure >= earliest.get(start, 10 ** 9) and arrival < earliest.get(end, 10 ** 9):
                    earliest[end], changed = arrival, True
        if len(earliest) > 1:
            found[origin] = len(earliest) - 1
    return found


@pytest.mark.parametrize("at_once", [3, 8192])
def test_reach_is_that_of_a_search_by_station(at_once):
    """Made-up rides in a few networks; many take no time or share a moment."""
    draw = random.Random(5)
    for _ in range(60):
        rides = []
        for _ in range(draw.randint(1, 40)):
            network, departure = draw.randint(0, 1) * 100, draw.randint(0, 12)
            rides.append((network + draw.randint(0, 9), network + draw.randint(0, 9), departure, departure + draw.choice([0, 0, 1, 4])))
        table = pd.DataFrame(rides, columns=["from_id", "to_id", "departure", "arrival"]).assign(hour=0)
        got = reach_in_hour(table, at_once=at_once)
        assert dict(zip(got["station_id"], got["n_reachable"])) == _searched(rides)


def test_reach_of_a_dense_hour_needs_no_pairs_of_stations():
    """A made-up ring of 3,000 stations where everyone gets everywhere: nine million pairs."""
    n = 3000
    rides = [(i % n, (i + 1) % n, i, i + 1) for i in range(2 * n)]
    table = pd.DataFrame(rides, columns=["from_id", "to_id", "departure", "arrival"]).assign(hour=0)
    assert set(reach_in_hour(table)["n_reachable"]) == {n - 1}
