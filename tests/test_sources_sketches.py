"""Declared-schema loading, the source report, sketches and the hash sample."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import sketches as K
from shelfwise.plans.core import Inputs
from shelfwise.sources.tables import MissingColumnError, load_table, source_report


def test_missing_column_is_named(spark, sf0001, scratch_dir):
    spark.read.parquet(f"{sf0001}/products.parquet").drop("sku").write.parquet(f"{scratch_dir}/products.parquet")
    with pytest.raises(MissingColumnError) as err:
        load_table(spark, scratch_dir, "products")
    assert "products" in str(err.value) and "sku" in str(err.value)
    report = {r.table_name: r for r in source_report(spark, scratch_dir, ["products"]).collect()}
    assert report["products"].missing_columns == ["sku"] and report["products"].ok is False


def test_source_report_ok(spark, sf0001):
    rows = source_report(spark, sf0001).collect()
    assert len(rows) == 6 and all(r.ok for r in rows)


def test_sketch_error_bounds(spark, sf001):
    i = Inputs.read(spark, sf001)
    exact = {(r.area_id, r.product_id): r.score for r in i.ranking.collect()}
    approx = {(r.area_id, r.product_id): r.approx_buyers for r in K.approx_distinct_buyers(i.purchase_lines).collect()}
    assert set(exact) == set(approx)
    close = sum(abs(approx[k] - v) <= 0.1 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(approx[k] - v) <= 0.3 * v for k, v in exact.items())
    assert all(approx[k] == v for k, v in exact.items() if v < 10)


def test_quantile_ranks(spark, sf0001):
    i = Inputs.read(spark, sf0001)
    q = {r.category: r for r in K.approx_line_amount_quantiles(i.purchase_lines, i.tables.products).collect()}
    lines = i.purchase_lines.filter(F.col("line_amount").isNotNull()).join(
        i.tables.products.select("product_id", "category"), "product_id")
    by_cat = {}
    for r in lines.select("category", F.col("line_amount").cast("double").alias("a")).collect():
        by_cat.setdefault(r.category, []).append(r.a)
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        assert q[cat].lines == n
        for name, frac in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = q[cat][name]
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            assert lo - 0.01 * n - 1 <= frac * n <= hi + 0.01 * n + 1


def test_sample_size_and_rows(spark, sf001):
    i = Inputs.read(spark, sf001)
    lines = i.purchase_lines
    sample = K.stratified_line_sample(lines)
    per_area = {r.area_id: r["count"] for r in lines.groupBy("area_id").count().collect()}
    got = {r.area_id: r["count"] for r in sample.groupBy("area_id").count().collect()}
    for area, n in per_area.items():
        assert abs(got.get(area, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    assert sample.count() == sample.dropDuplicates(["invoice_id", "line_no"]).count()
    assert sample.join(lines, ["invoice_id", "line_no", "area_id", "outlet_id", "product_id"], "left_anti").count() == 0
