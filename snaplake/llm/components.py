"""Connected components of links between 64-bit keys."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.llm.frames import saved


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node linked to it, directly or not (links in memory)."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        while not np.array_equal(label, label[label]):
            label = label[label]
        if np.array_equal(label, before):
            break
    return label


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), with the smallest node as component.

    Repeats two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node around it.  The depth
    of the trees shrinks so fast that long chains take few rounds.  A step is an
    aggregation, combined before its shuffle, and a join whose large keys Spark
    can split.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, state = saved(links.distinct(), "links"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = saved(_to_smallest(_to_smallest(both, F.col("b") > F.col("a")), F.lit(True)), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    node = F.explode(F.array("a", "b")).alias("node")
    return links.select(node, F.col("b").alias("component")).distinct()


def _to_smallest(links: DataFrame, moved: Column) -> DataFrame:
    """Links each node a, and its neighbours b where ``moved``, to the smallest node among a and its neighbours."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    neighbours = links.where(moved).join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return neighbours.unionByName(smallest.select("a", F.col("low").alias("b"))).where("a != b").distinct()
