"""Connected components of a large graph, by alternating star rounds.

Each round hangs every node's neighbours on the smallest of them, first the
larger neighbours, then the smaller ones, until each component is one star
around its smallest node. Rounds grow with the logarithm of the largest
component. Edges never leave the executors; a node's many edges are met by
sums before a shuffle and by joins that Spark can split.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.llm.stored import stored


def forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components as the edges ``left``-``right``, as (node, smallest node) with no more edges than nodes."""
    nodes, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = place[:len(left)], place[len(left):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        hung = root.copy()
        for side in (a, b):
            np.minimum.at(hung, root[side], low)
            np.minimum.at(hung, side, low)
        while not np.array_equal(hung, up := hung[hung]):
            hung = up
        if np.array_equal(hung, root):
            break
        root = hung
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _hang(pairs: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each ``node`` to the smallest of them; ``larger`` picks which neighbours move."""
    lowest = stored(pairs.groupBy("node").agg(F.min("other").alias("low"))
                    .select("node", F.least("node", "low").alias("low")), "components")
    linked = pairs.join(lowest, "node")
    if larger:
        linked = linked.filter(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("low").alias("other"))
    else:
        linked = linked.select(F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other"))
    return stored(linked.filter("node != other").distinct(), "components")


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges(node, other)``: the smallest node it can reach.

    Roots themselves and nodes without edges have no row. Repeated edges, both
    directions and self-links are allowed; an empty table gives an empty one.
    """
    state = None
    edges = stored(edges.filter("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct(), "components")
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if not found[0] or found == state:
            return edges.withColumnRenamed("other", "root")
        state = found
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        edges = _hang(_hang(both, larger=True), larger=False)
