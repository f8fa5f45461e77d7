"""Connected components of large graphs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerflow.llm.shared import checkpointed, gathered


def local_roots(nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``nodes`` numbered nodes reaches over the links left-right."""
    root = np.arange(nodes)
    while True:
        lower = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, left, lower)
        np.minimum.at(root, right, lower)
        np.minimum.at(root, before[left], lower)
        np.minimum.at(root, before[right], lower)
        root = root[root]
        if (root == before).all():
            return root


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to over any number of links.

    Only nodes that have a link to another node appear.  Each pass hangs the
    neighbours of every node under the smallest of them, first the larger ones
    and then the smaller ones, until the links form stars.  Passes follow the
    logarithm of the longest path, and no node's links are ever gathered.
    """
    both = lambda e: e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).where("a > b").distinct()
    edges, before = checkpointed(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, count = state, 2 * state[0]
        around = gathered(both(edges), count)
        lowest = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = around.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        hung = gathered(gathered(hung, count).distinct(), count)
        lowest = hung.groupBy("a").agg(F.min("b").alias("m"))
        moved = hung.join(lowest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = checkpointed(gathered(gathered(moved.union(lowest), count).distinct(), count))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
