"""Near-duplicate vectors by a dual traversal of a cover tree."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import component_labels, local_roots
from shelfwise.llm.storage import stored, table
from shelfwise.session import ship_package

TILE = 512  # rows compared at a time inside a task


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # no overflow or underflow in the norm
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


@dataclass
class CoverTree:
    """Centres of nested levels on the unit sphere; each level halves the radius of the one above.

    ``levels[k]`` lists the centres of level k, which start with all those of
    level k-1; ``parents[k]`` gives each one's nearest centre there, by position.
    """

    points: np.ndarray
    levels: list[np.ndarray]
    parents: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray, smallest: float) -> CoverTree:
        chosen, radius = [0], 2.0  # one centre covers the whole unit sphere
        levels, parents = [np.array([0])], [np.array([0])]
        nearest = _distance(points, points[:1])[:, 0]
        while radius > smallest and len(chosen) < len(points):
            above = len(chosen)
            radius /= 2
            while (far := np.nonzero(nearest > radius)[0]).size:
                chosen.append(int(far[0]))
                nearest = np.minimum(nearest, _distance(points, points[far[:1]])[:, 0])
            levels.append(np.array(chosen))
            up = _distance(points[chosen], points[chosen[:above]]).argmin(axis=1)
            up[:above] = np.arange(above)
            parents.append(up)
        return cls(points, levels, parents)

    def leaf(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's leaf, reached by the nearest child at every level, and its distance to that centre."""
        at, away = np.zeros(len(rows), dtype=np.int64), np.zeros(len(rows))
        for centres, parents in zip(self.levels, self.parents):
            away = np.where(parents[None, :] == at[:, None], _distance(rows, self.points[centres]), np.inf)
            at = away.argmin(axis=1)
            away = away[np.arange(len(rows)), at]
        return at, away

    def near_leaves(self, covering: np.ndarray, within: float) -> np.ndarray:
        """Which pairs of leaves can hold rows no further apart than ``within``.

        The tree is walked against itself from the top.  A pair of nodes is
        dropped, with all below it, if its centres are further apart than the
        covering radii of both and the distance sought.
        """
        radii = [covering]
        for k in range(len(self.levels) - 1, 0, -1):
            step = _distance(self.points[self.levels[k]], self.points[self.levels[k - 1]])
            up = np.full(len(self.levels[k - 1]), -np.inf)
            np.maximum.at(up, self.parents[k], radii[0] + step[np.arange(len(step)), self.parents[k]])
            radii.insert(0, up)
        alive = np.ones((1, 1), dtype=bool)
        for centres, parents, radius in zip(self.levels, self.parents, radii):
            reach = radius[:, None] + radius[None, :] + within + 1e-9
            alive = alive[np.ix_(parents, parents)] & (_distance(self.points[centres], self.points[centres]) <= reach)
        return alive


def _linked(threshold: float):
    """Compare two blocks, or a block with itself: (node, peer, links) for rows with links.

    ``links`` counts the linked rows with their copies.  The peers form a
    spanning forest of all links, so a dense group costs one row a member.
    """

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        sides = [group.filter(group["first"]), group.filter(pa.compute.invert(group["first"]))]
        own = len(sides[1]) == 0
        a, b = sides[0], sides[0] if own else sides[1]
        x, y = _unit(a["vec"]), _unit(b["vec"])
        copies = [np.asarray(t["copies"], dtype=np.int64) for t in (a, b)]
        counts = [np.zeros(len(x), np.int64), np.zeros(len(y), np.int64)]
        shift = 0 if own else len(x)
        root = np.arange(len(x) + (0 if own else len(y)))
        for i in range(0, len(x), TILE):
            near = x[i:i + TILE] @ y.T >= threshold
            if own:
                near[np.arange(len(near)), np.arange(i, i + len(near))] = False
            elif not near.any():
                continue
            counts[0][i:i + TILE] += near @ copies[1]
            counts[1] += copies[0][i:i + TILE] @ near
            left, right = np.nonzero(near)
            root = local_roots(len(root), np.concatenate([left + i, np.arange(len(root))]),
                               np.concatenate([right + shift, root]))
        nodes = np.asarray(a["node"]) if own else np.concatenate([a["node"], b["node"]])
        links = counts[0] if own else np.concatenate(counts)
        hit = np.nonzero(links)[0]
        return pa.table({"node": nodes[hit], "peer": nodes[root[hit]], "links": links[hit]})

    return compare


def embedding_groups(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    tree_rows: int = 1024,
    block_rows: int = 4096,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept), a row for each input row.

    Vectors link if their cosine, in double precision, is ``threshold`` or
    more.  ``n_links`` counts the other vectors a vector links to directly.
    ``component_id`` is the smallest id reachable; the vector with that id is
    kept.  The result is exact.

    Equal vectors are compared once.  A cover tree over ``tree_rows`` of them,
    chosen by hash, splits the space.  Every vector descends to a leaf, and the
    leaves' covering radii are taken over all vectors, so no link is lost.
    Leaves are packed into blocks of about ``block_rows``, a large leaf into
    several.  Only blocks whose leaves can hold near vectors are compared.

    Vectors that are null, empty, all zero, or hold a null, NaN or infinite
    component link with nothing and are kept.  A shorter vector counts as
    ending in zeros.  Rows that repeat an id are separate vectors with the same
    id.  Rows without an id are returned, but counted by no other.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    v = F.col(vector_col)
    usable = F.col(id_col).isNotNull() & (F.size(v) > 0) & ~F.exists(v, odd) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.when(usable, v).alias("vec"))
    distinct = stored(
        rows.where("vec is not null").groupBy("vec")
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")),
        "distinct-vectors",
    )
    width = distinct.agg(F.max(F.size("vec"))).first()[0]
    if width is None:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    padded = F.concat("vec", F.array_repeat(F.lit(0).cast("float"), F.lit(width) - F.size("vec")))
    even = distinct.select("node", "copies", padded.alias("vec"))

    within = math.sqrt(max(0.0, 2 - 2 * threshold))
    top = even.orderBy(F.xxhash64("vec"), "node").limit(tree_rows).select("vec").toArrow()
    tree = CoverTree.build(_unit(top["vec"]), within)

    def descend(batches):
        for batch in batches:
            if len(batch):
                leaf, away = tree.leaf(_unit(batch.column(2)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf), pa.array(away)],
                                                 ["node", "copies", "vec", "leaf", "away"])

    kind = even.schema["vec"].dataType.simpleString()
    placed = stored(even.mapInArrow(descend, f"node bigint, copies bigint, vec {kind}, leaf bigint, away double"),
                    "placed-vectors")
    leaves = placed.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("r")).collect()
    size, covering = np.zeros(len(tree.levels[-1]), np.int64), np.full(len(tree.levels[-1]), -np.inf)
    for x in leaves:
        size[x.leaf], covering[x.leaf] = x.n, x.r
    near = tree.near_leaves(covering, within)

    # Leaves under one parent stand together, so a block is a compact part of the tree.
    path = np.arange(len(size))
    order = [path]
    for parents in reversed(tree.parents[1:]):
        path = parents[path]
        order.append(path)
    first, parts, block, room = np.zeros_like(size), np.ones_like(size), -1, 0
    for leaf in np.lexsort(order):
        if size[leaf] > room:
            parts[leaf] = -(-size[leaf] // block_rows)
            first[leaf] = block + 1
            block += parts[leaf]
            room = block_rows - size[leaf] if parts[leaf] == 1 else 0
        else:
            first[leaf] = block
            room -= size[leaf]
    meet = np.zeros((block + 1, block + 1), dtype=bool)
    for i, j in zip(*np.nonzero(near)):
        meet[first[i]:first[i] + parts[i], first[j]:first[j] + parts[j]] = True
    left, right = np.nonzero(np.triu(meet | meet.T))
    pair = np.arange(len(left))
    other = left != right
    pairs = spark.createDataFrame(pa.table({
        "block": np.concatenate([left, right[other]]), "pair": np.concatenate([pair, pair[other]]),
        "first": np.repeat([True, False], [len(left), int(other.sum())]),
    }))
    blocks = spark.createDataFrame(pa.table({"leaf": np.arange(len(size)), "start": first, "parts": parts}))
    blocked = placed.join(F.broadcast(blocks), "leaf").select(  # at most tree_rows rows
        "node", "copies", "vec", (F.col("start") + F.pmod(F.xxhash64("node"), "parts")).alias("block")
    )
    links = stored(
        blocked.join(pairs, "block").select("pair", "first", "node", "copies", "vec")
        .groupBy("pair").applyInArrow(_linked(threshold), "node bigint, peer bigint, links bigint"),
        "vector-links",
    )
    labels = component_labels(links, "node", "peer")
    classes = stored(
        distinct.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(labels, "node", "left")
        .select("vec", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component_id")),
        "vector-classes",
    )
    return rows.join(classes, "vec", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and groups of all stored embeddings with a cosine of 0.9 or more."""
    return embedding_groups(table(spark, source_dir, "embeddings"), threshold=0.9)
