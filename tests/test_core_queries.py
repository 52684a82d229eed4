"""Core suggestion jobs against their plain-SQL statements of the same rules."""

from __future__ import annotations

import pytest
from compare import assert_same_rows

from shelfwise.operators import purchases as P
from shelfwise.operators import suggestions as S
from shelfwise.plans import core

CASES = [
    ("prepare_purchases", core.prepare_purchases, P.PURCHASE_SUMMARY_SQL),
    ("prepare_purchases_2025", core.prepare_purchases_2025, P.PURCHASE_SUMMARY_2025_SQL),
    ("area_product_ranking", core.area_product_ranking, S.AREA_RANKING_SQL),
    ("suggest_products", core.suggest_products, S.SUGGESTIONS_SQL),
    ("top10_products_by_area", core.top10_products_by_area, S.TOP10_BY_AREA_SQL),
    ("suggestion_report", core.suggestion_report, S.SUGGESTION_REPORT_SQL),
    ("top_products_by_zone", core.top_products_by_zone, S.TOP_BY_ZONE_SQL),
    ("top_products_by_channel", core.top_products_by_channel, S.TOP_BY_CHANNEL_SQL),
    ("top_products_overall", core.top_products_overall, S.TOP_OVERALL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, dataset, name, job, sql):
    source = request.getfixturevalue(dataset)
    assert_same_rows(job(spark, source), sql, source)


@pytest.mark.parametrize("name,job,sql", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_matches_reference_sql_sf001(spark, sf001, name, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_check_suggestions_all_pass(spark, sf0001):
    rows = {r.check_name: (r.violations, r.passed) for r in core.check_suggestions(spark, sf0001).collect()}
    assert len(rows) == 8
    assert all(v == (0, True) for v in rows.values()), rows


def test_top_overall_has_at_most_ten(spark, sf0001):
    rows = core.top_products_overall(spark, sf0001).orderBy("product_rank").collect()
    assert [r.product_rank for r in rows] == list(range(1, len(rows) + 1))
    assert len(rows) == 10
