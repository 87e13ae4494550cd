"""Which stations riders can reach by given rides."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd

# Stations to be reached that are followed at a time; bounds the memory of a large network.
STATIONS_AT_ONCE = 8192
LEAVES, AT_ONCE, ARRIVES = range(3)


def reach_in_hour(rides: pd.DataFrame, *, at_once: int = STATIONS_AT_ONCE) -> pd.DataFrame:
    """Number of other stations reached from each station by the rides of one hour.

    Going back in time, each station has the set of stations that a rider who
    is there can still reach, as the bits of a number. A ride adds to the
    station it leaves, at its departure, what its last station had at its arrival.
    """
    stations, ends = np.unique(rides[["from_id", "to_id"]].to_numpy(), return_inverse=True)
    ends = ends.reshape(-1, 2)
    place = places_in_networks(len(stations), np.unique(ends, axis=0))
    departure, arrival = rides["departure"].to_numpy(), rides["arrival"].to_numpy()
    lasting, instant = np.flatnonzero(departure < arrival), np.flatnonzero(departure == arrival)
    ride = np.concatenate([lasting, instant, lasting])
    kind = np.repeat([LEAVES, AT_ONCE, ARRIVES], [len(lasting), len(instant), len(lasting)])
    time = np.concatenate([departure[lasting], arrival[instant], arrival[lasting]])
    order = np.lexsort((kind, -time))
    events = list(zip(kind[order].tolist(), time[order].tolist(), ride[order].tolist()))
    start, end = ends.T.tolist()
    n_reached = np.zeros(len(stations), np.int64)
    for first in range(0, max(place) + 1, at_once):
        own = [1 << p - first if first <= p < first + at_once else 0 for p in place]
        reach = reach_at_start(events, start, end, own)
        n_reached += [(found & ~itself).bit_count() for found, itself in zip(reach, own)]
    some = n_reached > 0
    return pd.DataFrame({"station_id": stations[some], "hour": rides["hour"].iloc[0], "n_reachable": n_reached[some]})


def reach_at_start(events: list[tuple[int, int, int]], start: list[int], end: list[int], own: list[int]) -> list[int]:
    """What each station reaches before the first of ``events``, which are ordered back in time."""
    reach, onward, instant = list(own), {}, []
    for n, (kind, time, ride) in enumerate(events):
        if kind == LEAVES:
            reach[start[ride]] |= onward.pop(ride)
        elif kind == ARRIVES:
            onward[ride] = reach[end[ride]]
        else:
            instant.append(ride)
            if events[n + 1:n + 2] == [] or events[n + 1][:2] != (kind, time):
                ride_at_once([(start[r], end[r]) for r in instant], reach)
                instant = []
    return reach


def ride_at_once(rides: list[tuple[int, int]], reach: list[int]) -> None:
    """Follow rides that take no time and share a moment, in any order, as far as they lead."""
    before = defaultdict(set)
    for start, end in rides:
        before[end].add(start)
    changed = set(before)
    while changed:
        end = changed.pop()
        for start in before[end]:
            if reach[end] & ~reach[start]:
                reach[start] |= reach[end]
                if start in before:
                    changed.add(start)


def places_in_networks(n_stations: int, links: np.ndarray) -> list[int]:
    """Number the stations of each connected network from 0, so that sets of a small network stay small."""
    parent = list(range(n_stations))

    def root(station: int) -> int:
        while parent[station] != station:
            parent[station] = station = parent[parent[station]]
        return station

    for a, b in links.tolist():
        parent[root(a)] = root(b)
    taken: dict[int, int] = defaultdict(int)
    place = []
    for station in range(n_stations):
        network = root(station)
        place.append(taken[network])
        taken[network] += 1
    return place
