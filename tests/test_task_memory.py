"""What one task holds does not grow with the tables."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from shelfwise import session
from shelfwise.operators import graph as G
from shelfwise.operators import invoices as I
from shelfwise.operators import outlets as O
from shelfwise.operators import suggestions as S

LINES = ("invoice_id bigint, line_no int, product_id bigint, qty int, unit_price decimal(12,2), "
         "discount_amt decimal(12,2), line_amount decimal(14,2), loaded_at timestamp_ntz")


@pytest.mark.parametrize("without_copies", [I.dedupe_invoice_lines, I.distinct_lines])
def test_lines_are_dealt_before_copies_are_sought(spark, without_copies):
    rows = [(i // 3, i % 3, 1, 1, None, None, None, None) for i in range(30)]  # made-up lines, each twice
    found = without_copies(spark.createDataFrame(rows * 2, LINES))
    assert sorted((r.invoice_id, r.line_no) for r in found.collect()) == [(i // 3, i % 3) for i in range(30)]
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        found.explain()
    assert "Aggregate" not in plan.getvalue().rsplit("Exchange", 1)[1]


def test_large_tables_are_dealt_to_more_partitions(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/numbers"
    spark.range(10_000).write.parquet(path)
    before = spark.conf.get(session.FIRST_PARTITIONS, None)
    try:
        monkeypatch.setattr(session, "BYTES_PER_PARTITION", 1000)
        session.deal_by_size(spark, path)
        raised = int(spark.conf.get(session.FIRST_PARTITIONS))
        assert raised > 8
        monkeypatch.setattr(session, "BYTES_PER_PARTITION", 1 << 30)
        session.deal_by_size(spark, path)
        assert int(spark.conf.get(session.FIRST_PARTITIONS)) == raised
    finally:
        if before is None:
            spark.conf.unset(session.FIRST_PARTITIONS)
        else:
            spark.conf.set(session.FIRST_PARTITIONS, before)


@pytest.mark.parametrize("size, joined", [("64m", str(16 << 20)), ("1m", "1m")])
def test_small_partitions_are_joined_up_to_a_bounded_size(spark, scratch_dir, size, joined):
    path = f"{scratch_dir}/numbers"
    spark.range(10).write.parquet(path)
    before = spark.conf.get(session.JOINED_PARTITION)
    try:
        spark.conf.set(session.JOINED_PARTITION, size)
        session.deal_by_size(spark, path)
        assert spark.conf.get(session.JOINED_PARTITION) == joined
    finally:
        spark.conf.set(session.JOINED_PARTITION, before)


def test_no_task_holds_all_outlets_to_find_duplicates(spark):
    outlets = spark.range(4).select(
        F.col("id").alias("outlet_id"), F.lit(1).alias("area_id"), F.lit("Corner shop").alias("outlet_name"),
        (13.0 + F.col("id") / 1e9).alias("latitude"), (100.0 + F.col("id") / 1e9).alias("longitude"),
    )
    pairs = O.duplicate_outlet_candidates(outlets, spark.range(3).select(F.col("id").cast("int").alias("area_id")))
    assert pairs.count() == 6
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        pairs.explain()
    pairing = next(line for line in plan.getvalue().splitlines() if "Join" in line)
    assert "SortMergeJoin" in pairing


def test_only_the_suggested_products_become_rows(spark):
    """What outlets bought and what their areas rank is compared as lists, without a row for each product."""
    # made-up purchases: 20 outlets that bought 50 products each, and one that bought nothing
    bought = spark.range(20 * 50).selectExpr(
        "id % 20 as outlet_id", "1 as area_id", "id % 20 + 3 * (id div 20) as product_id", "1.00bd as sales_amount")
    outlets = spark.range(21).selectExpr("id as outlet_id", "1 as area_id", "'active' as status")
    suggested = S.suggest_products(bought, S.rank_area_products(bought), outlets, spark.sql("select 1 as area_id"), 5)
    assert suggested.count() == 21 * 5
    assert suggested.join(bought, ["outlet_id", "product_id"]).isEmpty()
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        suggested.explain()
    assert "sequence(" not in plan.getvalue() and "array_except(" in plan.getvalue()


def _counted(df, column):
    """The same rows, and an accumulator that counts how often one of them is computed."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    @F.udf(df.schema[column].dataType)
    def count(value):
        seen.add(1)
        return value

    return df.withColumn(column, count.asNondeterministic()(column)), seen


def test_pagerank_computes_its_edges_once(spark):
    edges, seen = _counted(spark.range(30).selectExpr("id as src", "(id + 1) % 30 as dst", "1 as weight"), "weight")
    assert G.weighted_pagerank(edges).count() == 30
    assert seen.value == 30
