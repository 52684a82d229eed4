"""SimHash, exact, embedding and passage duplicates against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
import xxhash
from corpus import ODD, docs, words

from shelfwise.llm import embeddings, exact, simhash
from shelfwise.llm.components import component_labels


def reach(ids, linked):
    """Smallest id reachable from each, by plain search."""
    out, left = {}, set(ids)
    while left:
        seen = todo = [min(left)]
        left -= {seen[0]}
        while todo:
            todo = [b for b in left if any(linked(a, b) for a in todo)]
            left -= set(todo)
            seen = seen + todo
        out |= dict.fromkeys(seen, min(seen))
    return out


def plain_fingerprint(text: str) -> int:
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([b" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_component_labels(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95), (7, 7), (None, 3)]
    got = {r.node: r.component for r in component_labels(spark.createDataFrame(chain, "a bigint, b bigint"), "a", "b").collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 100: 90, 90: 90, 95: 90}
    assert component_labels(spark.createDataFrame([], "a bigint, b bigint"), "a", "b").count() == 0


def test_simhash_groups_equal_brute_force(spark):
    texts = {i: t for i, t in ODD if i}
    for i in range(20, 50):
        base = words(300, i % 6).split()
        base[i] = "changed"
        texts[i] = " ".join(base)
    marks = {i: plain_fingerprint(t or "") for i, t in texts.items()}
    expected = reach(list(texts), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 2)
    got = simhash.simhash_groups(docs(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{marks[i]:016x}", expected[i]) for i in texts}
    assert len(set(expected.values())) < len(texts) - 10
    assert simhash.simhash_groups(docs(spark, ODD)).count() == len(ODD)
    assert simhash.simhash_groups(docs(spark, {})).count() == 0


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_byte_index_finds_every_near_pair(spark, max_bits):
    pick = random.Random(max_bits)
    marks = {pick.getrandbits(64) for _ in range(40)}
    for m in list(marks):
        for _ in range(8):
            marks.add(m ^ sum(1 << b for b in pick.sample(range(64), pick.randint(1, 4))))
    marks |= {x ^ 5 for x in range(1, 400)}  # one crowded posting list
    expected = reach(sorted(marks), lambda a, b: (a ^ b).bit_count() <= max_bits)
    signed = {m: m - (1 << 64) if m >> 63 else m for m in marks}
    links = simhash.near_fingerprints(spark.createDataFrame([(s,) for s in signed.values()], "fp bigint"), max_bits).collect()
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 64 for a, b in links)
    parent = {s: s for s in signed.values()}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[top(a)] = top(b)
    groups = lambda label: {frozenset(m for m in marks if label(m) == k) for k in {label(m) for m in marks}}
    assert groups(lambda m: top(signed[m])) == groups(expected.get)
    assert len(links) < 28 * len(marks)


def test_exact_index_over_two_batches(spark):
    index = exact.new_index(spark)
    batch = docs(spark, [(1, "a"), (5, "a"), (2, "b"), (3, None), (4, ""), (6, "A"), (6, "A")])
    first = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact.deduplicate(batch, index).collect()}
    assert first == {(1, 5, 2, False), (5, 5, 2, True), (2, 2, 1, True), (3, 4, 2, False), (4, 4, 2, True),
                     (6, 6, 2, True), (6, 6, 2, False)}
    again = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact.deduplicate(batch, index).collect()}
    assert again == first
    later = exact.deduplicate(docs(spark, {9: "a", 10: "c"}), index).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in later} == {(9, 5, False), (10, 10, True)}
    assert index.rows().count() == 5
    assert exact.deduplicate(docs(spark, {}), exact.new_index(spark)).count() == 0


def test_exact_reference_sql(spark, sf001):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf001}/documents.parquet'")
    got = exact.exact_duplicate_documents(spark, sf001)
    expected = con.execute(exact.EXACT_DUPLICATES_SQL).fetchall()
    order = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, got.select(order).collect())) == sorted(expected)


@pytest.mark.parametrize("block_rows", [16, 4096])
def test_embedding_groups_equal_brute_force(spark, block_rows):
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] * (1 + i % 3) + pick.normal(size=8) * 0.25).tolist()) for i in range(150)]
    rows += [(200, rows[0][1]), (201, [2 * x for x in rows[0][1]]), (202, None), (203, [0.0] * 8), (204, []),
             (205, [math.nan] * 8), (206, [1.0, None] * 4), (207, [math.inf] + [1.0] * 7), (208, [1.0]), (209, [3.0] + [0.0] * 7)]
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id bigint, embedding array<double>, node int")
    unit = {}
    for i, v in rows:
        if v and all(x is not None and math.isfinite(x) for x in v) and any(v):
            x = np.array(v + [0.0] * (8 - len(v)))
            unit[i] = x / np.linalg.norm(x)
    near = lambda a, b: a != b and a in unit and b in unit and unit[a] @ unit[b] >= 0.9
    ids = [i for i, _ in rows]
    groups = reach(ids, near)
    expected = {i: (sum(near(i, j) for j in ids), groups[i], groups[i] == i) for i in ids}
    got = embeddings.embedding_groups(frame, block_rows=block_rows, tree_rows=40).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == expected
    assert embeddings.embedding_groups(frame.limit(0)).count() == 0


def test_cover_tree_prunes_and_loses_nothing():
    pick = np.random.default_rng(5)
    rows = np.repeat(pick.normal(size=(6, 16)), 30, axis=0) + pick.normal(size=(180, 16)) * 0.05
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    tree = embeddings.CoverTree.build(rows[::4], 0.2)
    leaf, away = tree.leaf(rows)
    covering = np.full(len(tree.levels[-1]), -np.inf)
    np.maximum.at(covering, leaf, away)
    near = tree.near_leaves(covering, 0.3)
    a, b = np.nonzero(rows @ rows.T >= 1 - 0.3**2 / 2)
    assert near[leaf[a], leaf[b]].all()
    assert near.mean() < 0.5


def runs_shared_across(texts: dict, size: int) -> set:
    """Ids of the texts that hold a run of so many words which another text holds too."""
    holders: dict = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        for k in range(len(w) - size + 1):
            holders.setdefault(" ".join(w[k:k + size]), set()).add(i)
    return {i for found in holders.values() if len(found) > 1 for i in found}


def shingles(text: str) -> set[tuple[str, ...]]:
    w = text.split()
    return set(zip(*(w[i:] for i in range(5))))
