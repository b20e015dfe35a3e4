"""Connected groups: within a task by union-find, across tasks by stars."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwell.session import new_run_dir


def settled(frame: DataFrame) -> DataFrame:
    """The frame written to the shared folder and read back: its work is done once and outlives executors."""
    path = new_run_dir(frame.sparkSession, "llm")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def roots(parent: np.ndarray, places: np.ndarray | None = None) -> np.ndarray:
    """The root of each place (default: of all) in an array of parents, which gets shorter paths."""
    places = np.arange(len(parent)) if places is None else places
    found = parent[places]
    while (further := parent[found]).tobytes() != found.tobytes():
        found = further
    parent[places] = found
    return found


def unite(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of each pair of places; the lowest place is the root."""
    while True:
        left, right = roots(parent, left), roots(parent, right)
        apart = left != right
        if not apart.any():
            return
        left, right = left[apart], right[apart]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))


def connect(links: DataFrame) -> DataFrame:
    """``node, root`` of every node that the ``a, b`` links name, but for the roots themselves.

    Each turn hangs the higher neighbours of a node, then its lower ones, on the
    lowest neighbour, until all groups are stars around their lowest node. The number
    of links never grows, and the turns grow with the logarithm of a group's width.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    edges = settled(links.where(F.col("a") != F.col("b")).select(high, low).distinct())
    before = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != before:
        before = now
        # A node's lowest neighbour, itself included; joined from a written table, so that large groups can be split.
        either = edges.select(F.col("low").alias("node"), F.col("low").alias("other")).union(edges.select("high", "low"))
        lowest = settled(either.groupBy("node").agg(F.min("other").alias("lowest")))
        hung = settled(edges.join(lowest, edges.low == lowest.node).select("high", F.col("lowest").alias("low")).distinct())
        down = settled(hung.groupBy("high").agg(F.min("low").alias("lowest")))
        rest = hung.join(down, "high").select(F.col("low").alias("high"), F.col("lowest").alias("low")).where("high != low")
        edges = settled(rest.union(down).distinct())
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
