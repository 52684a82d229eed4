"""Co-purchase counts, similar outlets, itemsets, MinHash and graph algorithms against brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from shelfwise.operators import graph as G

SCHEMA = "outlet_id bigint, area_id int, product_id bigint, sales_amount decimal(24,2)"


@pytest.fixture(scope="module")
def sets():
    # made-up purchase sets: one outlet buys everything, the rest buy random subsets
    rng = random.Random(5)
    rows = {(0, 1, p) for p in range(30)}
    for o in range(1, 40):
        area = 1 + o % 2
        for p in rng.sample(range(30), rng.randint(1, 12)):
            rows.add((o, area, p))
    return sorted(rows)


def _df(spark, rows):
    return spark.createDataFrame([(o, a, p, None) for o, a, p in rows], SCHEMA)


def _by_outlet(rows):
    out = {}
    for o, a, p in rows:
        out.setdefault(o, (a, set()))[1].add(p)
    return out


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(2)
    nodes = list(range(12))
    edges = {(a, b): rng.randint(1, 5) for a, b in itertools.combinations(nodes, 2) if rng.random() < 0.4}
    for i in nodes:
        edges.setdefault((i, (i + 1) % 12) if i < 11 else (0, 11), 1)
    df = spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()], "src bigint, dst bigint, weight bigint")
    got = {r.node: r.rank for r in G.weighted_pagerank(df).collect()}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), x in edges.items():
        w[a, b] += x
        w[b, a] += x
    trans = w / w.sum(axis=1, keepdims=True)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = (1 - 0.85) / n + 0.85 * trans.T @ r
    for i in nodes:
        assert abs(got[i] - r[i]) < 1e-10
    assert abs(sum(got.values()) - 1.0) < 1e-9
