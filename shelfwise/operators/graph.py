"""Graph algorithms over edge DataFrames: connected components and weighted PageRank.

Both iterate DataFrame joins and aggregations until a fixed point.  Each
round's state is cut from its lineage with a reliable checkpoint in the
cluster's shared checkpoint folder, so plans stay small and a lost executor
only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_root, written_once


def _undirected(edges: DataFrame, src: str, dst: str) -> DataFrame:
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component, component_size) for every node with an edge; component = smallest node id.

    Minimum-label propagation along edges, alternated with pointer jumping
    (a node adopts its label's label), which halves path lengths each round.
    The result is the unique fixed point, independent of the number of rounds.
    """
    checkpoint_root(edges.sparkSession)
    links = _undirected(edges, src, dst).checkpoint()
    labels = links.select(F.col("src").alias("node")).distinct().withColumn("comp", F.col("node")).checkpoint()
    changed = 1
    while changed:
        pushed = links.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "comp"
        )
        merged = labels.unionByName(pushed).groupBy("node").agg(F.min("comp").alias("comp"))
        hop = merged.select(F.col("node").alias("comp"), F.col("comp").alias("_comp2"))
        jumped = merged.join(hop, "comp", "left").select(
            "node", F.least(F.col("comp"), F.coalesce(F.col("_comp2"), F.col("comp"))).alias("comp")
        ).checkpoint()
        changed = (
            jumped.join(labels.withColumnRenamed("comp", "_old"), "node")
            .filter(F.col("comp") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = jumped
    sizes = labels.groupBy("comp").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "comp").select(
        "node", F.col("comp").alias("component"), F.col("size").cast("bigint").alias("component_size")
    )


def weighted_pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-12,
    rounds_per_check: int = 10,
) -> DataFrame:
    """(node, rank) of the undirected weighted graph, by power iteration to a fixed point.

    r(v) = (1 - d) / N + d * sum_u r(u) * w(u, v) / W(u), W(u) = u's total edge
    weight.  Rounds are chained in blocks; after each block the ranks are
    checkpointed and the L1 change over the block decides convergence: it ends
    below ``tol``, or where rounding keeps the change from falling further.
    """
    checkpoint_root(edges.sparkSession)
    e = written_once(
        edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).cast("double").alias("w")), "edges"
    )
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
    out_weight = both.groupBy("src").agg(F.sum("w").alias("_total"))
    trans = written_once(both.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("_total")).alias("p")), "flows")
    nodes = out_weight.select(F.col("src").alias("node")).checkpoint()
    total = nodes.count()
    if total == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    base = (1.0 - damping) / total
    ranks = nodes.withColumn("rank", F.lit(1.0 / total)).checkpoint()
    before = float("inf")
    while True:
        start = ranks
        for _ in range(rounds_per_check):
            flow = trans.join(ranks.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(
                F.sum(F.col("rank") * F.col("p")).alias("_in")
            )
            ranks = nodes.join(flow.withColumnRenamed("dst", "node"), "node", "left").select(
                "node", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank")
            )
        ranks = ranks.checkpoint()
        delta = (
            ranks.join(start.withColumnRenamed("rank", "_old"), "node")
            .agg(F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("d"))
            .first()["d"]
        )
        if delta < tol or delta >= before:
            break
        before = delta
    return ranks
