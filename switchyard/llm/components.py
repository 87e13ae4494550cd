"""Connected components, within a task and over a whole cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchyard.operators.materialize import settle


def local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of the nodes 0..count-1 by the links left[i]-right[i]."""
    root = np.arange(count)
    while len(left):
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[left] != root[right]
        left, right = left[apart], right[apart]
    return root


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links`` (two long columns) that isn't the smallest of its component.

    ``component`` is the smallest node reachable. Each round hangs every node's
    larger neighbours, then its smaller ones, on the smallest node it knows, so
    paths shrink by powers of two; rounds go on until the links stay the same.
    A node with very many links is only ever reduced by partial aggregates and
    joins that adaptive execution can split.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = settle(links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())[0]
    seen = None
    while True:
        mark = [F.count("*"), F.expr("bit_xor(xxhash64(high, low))")]
        stars, now = settle(_hang_smaller(_hang_larger(stars)), *mark)
        if now == seen:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = now


def _hang_larger(stars: DataFrame) -> DataFrame:
    smallest = stars.groupBy(F.col("high").alias("center")).agg(F.min("low").alias("least"))
    return (
        stars.join(smallest, stars["low"] == smallest["center"], "left")
        .select("high", F.coalesce("least", "low").alias("low")).distinct())


def _hang_smaller(stars: DataFrame) -> DataFrame:
    smallest = stars.groupBy("high").agg(F.min("low").alias("least"))
    moved = stars.join(smallest, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(smallest).distinct()
