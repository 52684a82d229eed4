"""Purchases restated under kept ids, restated months, and ranks over all outlets."""

from __future__ import annotations

import uuid
from decimal import Decimal

import pytest
from fixtures import hand_tables
from pyspark.sql import functions as F
from shelfwise.operators import segments
from shelfwise.plans import insights
from shelfwise.plans.release import Store


def totals(purchases) -> list[tuple]:
    return sorted(map(tuple, purchases.groupBy("area_id").agg(F.sum("qty_total"), F.sum("sales_amount")).collect()))


def test_final_months_equal_monthly_sales(spark, sf0001):
    restated = insights.monthly_sales_restatement(spark, sf0001)
    assert restated.where("final_amount <> closed_amount + added_amount - removed_amount").isEmpty()
    assert not restated.where("added_amount <> 0").isEmpty() and not restated.where("removed_amount <> 0").isEmpty()
    final = {(r.area_id, r.month): r.final_amount for r in restated.collect()}
    assert all(final.pop((r.area_id, r.month)) == r.sales_amount for r in insights.monthly_sales_by_area(spark, sf0001).collect())
    assert not any(final.values())


def test_scores_are_shared_by_equal_values(spark):
    rows = [(i, 1, days, n, Decimal(v)) for i, (days, n, v) in enumerate([(5, 1, 10), (5, 1, 20), (9, 1, 30), (1, 1, 40), (5, 7, 50)])]
    summary = spark.createDataFrame(rows, "outlet_id bigint, area_id int, days_since_last int, invoices bigint, sales_amount decimal(24,2)")
    scores = {r.outlet_id: (r.recency_score, r.frequency_score, r.value_score) for r in segments.rfm_segments(summary).collect()}
    assert scores == {0: (2, 1, 1), 1: (2, 1, 2), 2: (1, 1, 3), 3: (5, 1, 4), 4: (2, 5, 5)}
    assert segments.rfm_segments(summary.limit(0)).count() == 0


def test_ranks_need_no_single_task(spark):
    values = spark.range(1000).select(F.lit("m").alias("measure"), (F.col("id") % 90).cast("decimal(26,2)").alias("value"))
    ranked = segments.worse_counts(values)
    assert "SinglePartition" not in ranked._jdf.queryExecution().executedPlan().toString()
    plain = {v: sum(x % 90 < v for x in range(1000)) for v in range(90)}
    assert {int(r.value): r.worse for r in ranked.collect()} == plain


def test_switches_are_counted_by_direction(spark):
    """Made-up purchases: shops 1 to 4 replace product 20 by 30, shop 5 the other way round, shop 6 keeps both."""
    products = hand_tables(spark).products
    early, late = "2025-08-01", "2026-02-01"
    bought = [(s, 20, early) for s in (1, 2, 3, 4, 6)] + [(s, 30, late) for s in (1, 2, 3, 4, 6)]
    bought += [(5, 30, early), (5, 20, late), (6, 20, late), (6, 30, early), (1, 50, late), (1, 30, "2025-01-01")]
    lines = spark.createDataFrame(bought, "outlet_id bigint, product_id bigint, at string").withColumn("invoice_ts", F.col("at").cast("timestamp_ntz"))
    assert [tuple(r) for r in segments.product_switches(lines, products).collect()] == [(20, 30, "snack", 4, 1, 4, 1.0)]
