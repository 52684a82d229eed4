"""Connected components: inside one task, and over a distributed edge table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 and links a[i]-b[i], the smallest node each one reaches."""
    root = np.arange(n)
    while len(a):
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if np.array_equal(before, root):
            break
    return root


def component_labels(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with an edge; component is the smallest node reachable.

    Every round takes the smallest label among a node's neighbours, then jumps
    to the label of that label, until nothing changes.  Null ends are ignored.
    """
    ends = edges.select(F.col(a).alias("node"), F.col(b).alias("other")).where(F.col(a) != F.col(b))
    links = stored(ends.union(ends.select("other", "node")).distinct(), "links")
    labels = stored(
        links.groupBy("node").agg(F.min("other").alias("other"))
        .select("node", F.least("node", "other").alias("component")),
        "labels",
    )
    while True:
        near = links.join(labels.select(F.col("node").alias("other"), "component"), "other").select(
            "node", "component", F.lit(None).cast("bigint").alias("old")
        )
        low = stored(
            labels.withColumn("old", F.col("component")).unionByName(near)
            .groupBy("node").agg(F.min("component").alias("component"), F.max("old").alias("old")),
            "labels",
        )
        # A component's final label points to itself, so only labels that still move are looked up.
        moved = low.where(F.col("component") < F.col("node")).select(
            F.col("node").alias("component"), F.col("component").alias("next")
        )
        jumped = stored(
            low.join(moved, "component", "left")
            .select("node", F.coalesce("next", "component").alias("component"), "old"),
            "labels",
        )
        labels = jumped.select("node", "component")
        if jumped.where(F.col("component") != F.col("old")).isEmpty():
            return labels
