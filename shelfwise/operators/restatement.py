"""Restating purchases: under one id per shop and product, and as they were known when a month closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.timebounds import DEFAULT_END, DEFAULT_START, in_period
from shelfwise.operators.invoices import current_order
from shelfwise.operators.purchases import placed_outlets, summarize_purchases, zero_amount

CLOSING_DAY = 3  # a month closes when this day of the next month begins


def outlet_mapping(clusters: DataFrame, outlets: DataFrame) -> DataFrame:
    """(outlet_id, kept_outlet_id, kept_area_id) for each outlet that stands for a shop kept under another id."""
    kept = outlets.select(F.col("outlet_id").alias("kept_outlet_id"), F.col("area_id").alias("kept_area_id"))
    replaced = clusters.where("outlet_id <> cluster_id").select("outlet_id", F.col("cluster_id").alias("kept_outlet_id"))
    return replaced.join(kept, "kept_outlet_id").select("outlet_id", "kept_outlet_id", "kept_area_id")


def product_mapping(products: DataFrame) -> DataFrame:
    """(product_id, kept_product_id) for each product listed again under the same stock code and a larger id."""
    newest = products.where("sku IS NOT NULL").groupBy("sku").agg(F.max("product_id").alias("kept_product_id"))
    return products.join(newest, "sku").where("product_id <> kept_product_id").select("product_id", "kept_product_id")


def restate_ids(rows: DataFrame, outlet_map: DataFrame, product_map: DataFrame) -> DataFrame:
    """Rows with outlet_id, area_id and product_id replaced by those kept; doing it twice changes nothing more."""
    kept = {"outlet_id": "kept_outlet_id", "area_id": "kept_area_id", "product_id": "kept_product_id"}
    mapped = rows.join(outlet_map, "outlet_id", "left").join(product_map, "product_id", "left")
    return mapped.select(*[F.coalesce(kept[c], c).alias(c) if c in kept else F.col(c) for c in rows.columns])


def consolidate_purchases(purchase_lines: DataFrame, outlet_map: DataFrame, product_map: DataFrame) -> DataFrame:
    """The purchase summary under kept ids; an invoice that holds a product under both its ids counts once."""
    return summarize_purchases(restate_ids(purchase_lines, outlet_map, product_map))


def _closing(month: Column) -> Column:
    return F.date_add(F.add_months(month, 1), CLOSING_DAY - 1).cast("timestamp_ntz")


def header_views(invoices: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """(invoice_id, outlet_id, month, closed, final): sales headers current at their month's closing, now, or both.

    In load order, a header version is the current one until the next version
    arrives.  So whether it was current at closing shows from its own load time
    and that of the next version, without looking at each month apart.
    """
    by_load = Window.partitionBy("invoice_id").orderBy(*current_order())  # newest first
    versions = invoices.select(
        "invoice_id", "outlet_id", "doc_type", "status", "invoice_ts", "loaded_at",
        F.trunc(F.to_date("invoice_ts"), "month").alias("month"),
        F.lag("loaded_at").over(by_load).alias("_replaced_at"), F.row_number().over(by_load).alias("_age"),
    )
    closing = _closing(F.col("month"))
    final = F.col("_age") == 1
    closed = (F.col("loaded_at") < closing) & (final | (F.col("_replaced_at") >= closing))
    return (
        versions.where((closed | final) & (F.col("doc_type") == "INV") & (F.col("status") == "posted"))
        .where(F.col("outlet_id").isNotNull() & in_period(F.col("invoice_ts"), start, end))
        .select("invoice_id", "outlet_id", "month", F.coalesce(closed, F.lit(False)).alias("closed"), final.alias("final"))
    )


def monthly_sales_restatement(
    invoices: DataFrame, lines: DataFrame, outlets: DataFrame, sales_areas: DataFrame, products: DataFrame,
    start=DEFAULT_START, end=DEFAULT_END,
) -> DataFrame:
    """Per area and month: sales as known at closing and now, and what was added and removed in between.

    ``final_amount = closed_amount + added_amount - removed_amount`` in each row.
    """
    headers = (
        header_views(invoices, start, end).join(placed_outlets(outlets, sales_areas), "outlet_id")
        .groupBy("invoice_id", "area_id", "month").agg(F.max("closed").alias("closed"), F.max("final").alias("final"))
    )
    known = lines.join(products.select("product_id"), "product_id", "left_semi").groupBy("invoice_id", "line_no").agg(
        F.first("line_amount").alias("line_amount"), F.min("loaded_at").alias("first_loaded")  # copies are identical
    )
    amount = F.coalesce("line_amount", zero_amount())
    in_closed = F.col("closed") & (F.col("first_loaded") < _closing(F.col("month")))

    def total(chosen: Column) -> Column:
        return F.sum(F.when(chosen, amount).otherwise(zero_amount())).cast("decimal(24,2)")

    return (
        known.join(headers, "invoice_id").withColumn("closed", in_closed).where("closed OR final")
        .groupBy("area_id", "month").agg(
            total(F.col("closed")).alias("closed_amount"), total(F.col("final")).alias("final_amount"),
            total(F.col("final") & ~F.col("closed")).alias("added_amount"),
            total(F.col("closed") & ~F.col("final")).alias("removed_amount"),
        )
    )


# Reference SQL (DuckDB): every month is looked at apart, with the rows loaded before its closing.
MONTHLY_RESTATEMENT_SQL = """
WITH months AS (
    SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE) AS month
),
views AS (
    SELECT 'closed' AS kind, month, month + INTERVAL 1 MONTH + INTERVAL 2 DAY AS upto FROM months
    UNION ALL SELECT 'final', month, TIMESTAMP '9999-01-01' FROM months
),
headers AS (
    SELECT * FROM (
        SELECT v.kind, v.month, v.upto, i.*, row_number() OVER (
            PARTITION BY v.kind, v.month, i.invoice_id ORDER BY i.loaded_at DESC, (i.status = 'void') DESC) AS rn
        FROM views v JOIN invoices i ON i.loaded_at < v.upto)
    WHERE rn = 1 AND doc_type = 'INV' AND status = 'posted' AND date_trunc('month', invoice_ts) = month
),
seen AS (
    SELECT DISTINCT h.kind, h.month, o.area_id, l.invoice_id, l.line_no, coalesce(l.line_amount, 0) AS amount
    FROM headers h JOIN invoice_lines l ON l.invoice_id = h.invoice_id AND l.loaded_at < h.upto
    JOIN outlets o ON o.outlet_id = h.outlet_id
    WHERE o.area_id IN (SELECT area_id FROM sales_areas) AND l.product_id IN (SELECT product_id FROM products)
),
both_views AS (
    SELECT area_id, month, invoice_id, line_no, max(amount) AS amount,
           bool_or(kind = 'closed') AS closed, bool_or(kind = 'final') AS final
    FROM seen GROUP BY ALL
)
SELECT area_id, month,
       coalesce(sum(amount) FILTER (closed), 0)::DECIMAL(24,2) AS closed_amount,
       coalesce(sum(amount) FILTER (final), 0)::DECIMAL(24,2) AS final_amount,
       coalesce(sum(amount) FILTER (final AND NOT closed), 0)::DECIMAL(24,2) AS added_amount,
       coalesce(sum(amount) FILTER (closed AND NOT final), 0)::DECIMAL(24,2) AS removed_amount
FROM both_views GROUP BY ALL"""
