"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .hot_keys import join_counted
from .tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node linked with each node: columns ``node`` and ``component``.

    ``edges`` has the columns a and b, of one type that can be ordered. Each round first links
    every node's larger neighbours, then its smaller ones, with the smallest node next to it
    (Kiveris et al., "Connected Components in MapReduce and Beyond"), until every node has one
    smaller neighbour and no larger one, or only larger ones. The number of rounds grows with the
    logarithm of the longest path. Nodes without an edge to another node are not returned.

    What a round reads more than once is written first. In one plan, it would be computed again
    for each use, and the driver would keep track of several times as many tasks.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    of_larger = Window.partitionBy("a")
    while True:
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        counts = F.count_if(F.col("b") > F.col("a")).alias("n"), F.count_if(F.col("b") < F.col("a")).alias("smaller")
        nodes = stored(links.union(larger).groupBy("a").agg(F.least("a", F.min("b")).alias("m"), *counts), "nodes")
        total, unsettled = nodes.agg(F.sum("n"), F.expr("count_if(smaller > 1 or smaller = 1 and n > 0)")).first()
        if not unsettled:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        # The smallest node of a large component is next to most of the others.
        large = join_counted(larger, nodes.where("n > 0").select("a", "m", "n"), "a", total).select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.withColumn("m", F.min("b").over(of_larger))
        # Each node goes to the smallest one, and so do its other smaller neighbours.
        moved = F.explode(F.array("a", "b")).alias("a")
        links = stored(least.select(moved, F.col("m").alias("b")).where("a > b").distinct(), "links")


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same nodes: each node with the smallest one it reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[: len(a)], at[len(a) :]
    low = np.arange(len(nodes))
    while (low[i] != low[j]).any():
        least = np.minimum(low[i], low[j])
        for side in (low[i], low[j]):
            np.minimum.at(low, side, least)
        while (low[low] != low).any():
            low = low[low]
    moved = low != np.arange(len(nodes))
    return nodes[moved], nodes[low[moved]]


def label_rows(rows: DataFrame, distinct: DataFrame, linked: DataFrame, node: str, name: str, key: str | None = None) -> DataFrame:
    """``rows`` with the smallest doc_id of their component as column ``name``.

    ``distinct`` has each value of columns ``node`` and ``key`` (default: the node) once, with the
    smallest doc_id and the number n of rows that have the key; ``linked`` is the result of ``components``. Column class_size is the number of
    rows in the component.
    """
    key = key or node
    labels = distinct.join(linked.withColumnRenamed("node", node), node, "left").withColumn("component", F.coalesce("component", node))
    labels = stored(labels, "labels")
    least = stored(
        labels.groupBy("component").agg(F.min("doc_id").alias(name), F.sum("n").alias("class_size"), F.count("*").alias("n")), "component-labels"
    )
    members, total = least.agg(F.sum("n"), F.sum("class_size")).first()
    of_node = stored(join_counted(labels.select("component", key, F.col("n").alias("rows")), least, "component", members or 0), "node-labels")
    return join_counted(rows, of_node.select(key, name, "class_size", F.col("rows").alias("n")), key, total or 0)
