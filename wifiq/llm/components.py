"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wifiq.sources.workdir import materialize


def star_edges(n: int, u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges among `n` local nodes to one edge per linked node.

    Returns (node, smallest node of its component) for every node that is not
    itself the smallest, so a dense group of k nodes leaves k - 1 edges.
    """
    label = np.arange(n)
    while True:
        lu, lv = label[u], label[v]
        differ = lu != lv
        if not differ.any():
            break
        u, v, lu, lv = u[differ], v[differ], lu[differ], lv[differ]
        low, high = np.minimum(lu, lv), np.maximum(lu, lv)
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]
    node = np.flatnonzero(label != np.arange(n))
    return node, label[node]


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    `edges` has columns u and v of one orderable type; the result has `node`
    and `component`.  Alternates two steps until nothing changes: every node
    hands its larger neighbours to its smallest one, then its smaller ones.
    Both are a grouped minimum and a join, so a node with very many
    neighbours is never one task's work.  Each round is written to the shared
    checkpoint folder, which keeps the plan short and survives lost executors.
    """
    pairs = _oriented(edges)
    state = None
    while True:
        pairs = materialize(_small_star(_large_star(pairs)), "components")
        now = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node u to the smaller node v."""
    return edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    return _oriented(pairs.select(F.col("v").alias("u"), F.col("u").alias("far")).join(low, "u").select(F.col("far").alias("u"), F.col("low").alias("v")))


def _small_star(pairs: DataFrame) -> DataFrame:
    low = pairs.groupBy("u").agg(F.min("v").alias("low"))
    linked = pairs.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return _oriented(linked.union(low.select("u", F.col("low").alias("v"))))
