"""Purchase, ranking and suggestion rules on a made-up mart full of odd rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from fixtures import brute_purchases, brute_suggestions, hand_tables

from shelfwise.operators import purchases as P
from shelfwise.operators import quality as Q
from shelfwise.operators import suggestions as S


@pytest.fixture(scope="module")
def hand(spark):
    return hand_tables(spark)


def _purchases(t, **kw):
    return P.prepare_purchases(t.invoices, t.invoice_lines, t.outlets, t.sales_areas, t.products, **kw)


def test_purchases_match_plain_rules(hand):
    got = {(r.outlet_id, r.area_id, r.product_id): (r.order_count, r.qty_total, r.sales_amount)
           for r in _purchases(hand).collect()}
    assert got == brute_purchases()
    # repeated line counted once, orphan/void/credit/unknown-area/null-buyer lines dropped
    assert got[(1, 1, 50)] == (2, 3, Decimal("40.00"))
    assert (2, 1, 40) not in got and (6, 99, 20) not in got
    # a null amount counts as zero, both lines of invoice 103 count once as an order
    assert got[(3, 1, 40)] == (1, 2, Decimal("7.00"))
    # start bound included, end bound excluded
    assert (3, 1, 30) in got and (3, 1, 20) not in got


@pytest.mark.parametrize("n", [1, 2, 3, 10])
def test_suggestions_match_plain_rules(hand, n):
    pp = _purchases(hand)
    got = {(r.outlet_id, r.product_id): (r.area_id, r.score, r.suggest_rank)
           for r in S.suggest_products(pp, S.rank_area_products(pp), hand.outlets, hand.sales_areas, n).collect()}
    assert got == brute_suggestions(brute_purchases(), n)


def test_suggestion_invariants(hand):
    pp = _purchases(hand)
    sug = S.suggest_products(pp, S.rank_area_products(pp), hand.outlets, hand.sales_areas, 2)
    outlets = {r.outlet_id for r in sug.collect()}
    assert 4 in outlets          # no history: gets the area's first products
    assert 7 not in outlets      # closed
    assert 6 not in outlets      # unknown area
    checks = {r.check_name: r.violations for r in Q.check_suggestions(sug, pp, hand.outlets, hand.products, 2).collect()}
    assert set(checks) == set(Q.CHECK_NAMES) and all(v == 0 for v in checks.values())


def test_rejects_bad_n(hand):
    pp = _purchases(hand)
    with pytest.raises(ValueError):
        S.suggest_products(pp, S.rank_area_products(pp), hand.outlets, hand.sales_areas, 0)


def test_top_products_ties_do_not_extend(hand, spark):
    sug = spark.createDataFrame(
        [(o, 1, p, 1, 1) for o in range(5) for p in (1, 2, 3)], "outlet_id bigint, area_id int, product_id bigint, score bigint, suggest_rank int"
    )
    top = S.top_suggested_products(sug, ["area_id"], 2).collect()
    assert sorted((r.product_id, r.product_rank) for r in top) == [(1, 1), (2, 2)]
    overall = S.top_suggested_products(sug, [], 2).collect()
    assert sorted(r.product_id for r in overall) == [1, 2]


FAULTS = {
    "not_empty": lambda rows: [],
    "no_null_keys": lambda rows: [(rows[0][0], None, *rows[0][2:])] + rows[1:],
    "unique_key": lambda rows: rows + [rows[0]],
    "known_outlet": lambda rows: rows + [(77, 1, 20, 1, 1)],
    "known_product": lambda rows: [(rows[0][0], rows[0][1], 99, *rows[0][3:])] + rows[1:],
    "not_already_bought": lambda rows: rows + [(1, 1, 50, 1, 3)],
    "rank_sequence": lambda rows: [r for r in rows if r[4] != 1],
    "area_matches": lambda rows: [(rows[0][0], 2, *rows[0][2:])] + rows[1:],
}


@pytest.mark.parametrize("check", list(FAULTS))
def test_each_fault_is_detected(hand, spark, check):
    pp = _purchases(hand)
    good = [tuple(r) for r in S.suggest_products(pp, S.rank_area_products(pp), hand.outlets, hand.sales_areas, 2).collect()]
    bad = spark.createDataFrame(FAULTS[check](good), S.suggest_products(
        pp, S.rank_area_products(pp), hand.outlets, hand.sales_areas, 2).schema)
    result = {r.check_name: (r.violations, r.passed) for r in Q.check_suggestions(bad, pp, hand.outlets, hand.products, 2).collect()}
    assert len(result) == 8
    assert result[check][0] > 0 and result[check][1] is False


def test_compare_versions_presence_and_nulls(spark):
    schema = "k bigint, v bigint"
    old = spark.createDataFrame([(1, 10), (2, None), (3, 5), (4, None)], schema)
    new = spark.createDataFrame([(1, 10), (2, None), (3, 6), (5, None)], schema)
    rows = {r.k: (r.old_v, r.new_v, r.change) for r in Q.compare_versions(old, new, ["k"], ["v"]).collect()}
    assert rows == {
        1: (10, 10, "unchanged"), 2: (None, None, "unchanged"), 3: (5, 6, "changed"),
        4: (None, None, "removed"), 5: (None, None, "added"),
    }
