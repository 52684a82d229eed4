"""Outlet master rules: change feed merge, history, as-of, names and duplicates."""

from __future__ import annotations

import itertools
import math

from fixtures import hand_tables, ts

from shelfwise.functions.text import name_key_text
from shelfwise.operators import graph as G
from shelfwise.operators import outlets as O


def test_merge_applies_feed_and_is_idempotent(spark):
    t = hand_tables(spark)
    merged = O.merge_outlet_changes(t.outlets, t.outlet_changes)
    rows = {r.outlet_id: r for r in merged.collect()}
    assert rows[1].area_id == 2 and rows[1].updated_at == ts("2026-07-02 00:00:00")
    assert 7 not in rows              # deleted
    assert rows[8].opened_on is None  # created by the feed; repeated delivery counted once
    assert rows[3].outlet_name == "Shop Three"  # stale change ignored
    assert 9 not in rows              # delete of an absent outlet does nothing
    again = O.merge_outlet_changes(merged, t.outlet_changes)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_area_history_periods(spark):
    rows = [
        (1, 5, "I", ts("2025-01-01 00:00:00"), None, None, 1, None, None, None, None),
        (2, 5, "U", ts("2025-02-01 00:00:00"), None, None, 1, None, None, None, None),
        (3, 5, "U", ts("2025-03-01 00:00:00"), None, None, 2, None, None, None, None),
        (4, 5, "U", ts("2025-03-01 00:00:00"), None, None, 3, None, None, None, None),
        (5, 5, "D", ts("2025-04-01 00:00:00"), None, None, None, None, None, None, None),
        (6, 5, "I", ts("2025-05-01 00:00:00"), None, None, None, None, None, None, None),
    ]
    from shelfwise.sources.schemas import OUTLET_CHANGES

    hist = O.outlet_area_history(spark.createDataFrame(rows, OUTLET_CHANGES)).orderBy("valid_from").collect()
    assert [(r.area_id, r.valid_from, r.valid_to, r.is_current) for r in hist] == [
        (1, ts("2025-01-01 00:00:00"), ts("2025-03-01 00:00:00"), False),
        (3, ts("2025-03-01 00:00:00"), ts("2025-04-01 00:00:00"), False),
        (None, ts("2025-05-01 00:00:00"), None, True),
    ]


def test_name_key_laws():
    # made-up names with odd case, spacing and full-width characters
    names = ["  Shop  ONE ", "ｓｈｏｐ one", "ร้าน  ค้า", "Straße", ""]
    for n in names:
        k = name_key_text(n)
        assert name_key_text(k) == k
    assert name_key_text("  Shop  ONE ") == name_key_text("shop one") == name_key_text("ｓｈｏｐ one")
    assert name_key_text("Straße") == "strasse"


def test_duplicates_match_brute_force(spark):
    from shelfwise.sources.schemas import OUTLETS, SALES_AREAS

    base = (13.70, 100.50)
    pts = [(i, base[0] + (i % 4) * 0.0004, base[1] + (i // 4) * 0.0005) for i in range(12)]
    rows = [(i, f"C{i}", "Same Name" if i % 3 else "same  NAME", 1, None, la, lo, None, "active", ts("2026-01-01 00:00:00"))
            for i, la, lo in pts]
    outlets = spark.createDataFrame(rows, OUTLETS)
    areas = spark.createDataFrame([(1, "A", "A", None, 0.0, 0.0, True)], SALES_AREAS)
    got = {(r.outlet_id_a, r.outlet_id_b) for r in O.duplicate_outlet_candidates(outlets, areas).collect()}

    def hav(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(h)))

    want = {(a[0], b[0]) for a, b in itertools.combinations(pts, 2) if hav(a, b) <= 100}
    assert got == want and want
    comps = {r.node: (r.component, r.component_size) for r in G.connected_components(
        O.duplicate_outlet_candidates(outlets, areas), "outlet_id_a", "outlet_id_b").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in want:
        parent[find(a)] = find(b)
    groups = {}
    for x in {v for p in want for v in p}:
        groups.setdefault(find(x), []).append(x)
    expect = {x: (min(g), len(g)) for g in groups.values() for x in g}
    assert comps == expect
