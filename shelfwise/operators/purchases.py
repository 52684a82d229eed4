"""Purchase lines and the purchase summary.

A purchase line is a distinct invoice line whose current header is a posted
sale ('INV', 'posted') in the period, for a known product, bought by an outlet
placed in a known sales area.  Everything downstream (rankings, suggestions,
reports, models) is built from purchase lines or from their summary.

Plan shape: the current-header step and the outlet join run on headers (about
one fifth of the line volume); lines meet headers once, in a join on
invoice_id, and the line de-duplication reuses that join's partitioning, so
the line table is shuffled a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.timebounds import DEFAULT_END, DEFAULT_START, in_period
from shelfwise.operators.invoices import current_invoices


def zero_amount():
    """A zero of the line amount type, standing in for a null amount."""
    return F.lit(0).cast("decimal(14,2)")


PURCHASE_LINE_COLUMNS = [
    "invoice_id", "line_no", "outlet_id", "area_id", "product_id", "qty",
    "unit_price", "line_amount", "invoice_ts",
]


def sale_headers(invoices: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Current headers of posted sales with a buyer, dated in ``[start, end)``."""
    return (
        current_invoices(invoices)
        .filter(
            (F.col("doc_type") == "INV")
            & (F.col("status") == "posted")
            & F.col("outlet_id").isNotNull()
            & in_period(F.col("invoice_ts"), start, end)
        )
        .select("invoice_id", "outlet_id", "invoice_ts")
    )


def placed_outlets(outlets: DataFrame, sales_areas: DataFrame) -> DataFrame:
    """(outlet_id, area_id) of outlets whose area is a known sales area."""
    return outlets.select("outlet_id", "area_id").join(
        sales_areas.select("area_id"), "area_id", "left_semi"
    )


def lines_of_headers(lines: DataFrame, products: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct lines of known products attached to the given headers."""
    known = lines.select("invoice_id", "line_no", "product_id", "qty", "unit_price", "line_amount").join(
        products.select("product_id"), "product_id", "left_semi"
    )
    return known.join(headers, "invoice_id").dropDuplicates(["invoice_id", "line_no"])


def purchase_lines(
    invoices: DataFrame,
    lines: DataFrame,
    outlets: DataFrame,
    sales_areas: DataFrame,
    products: DataFrame,
    start=DEFAULT_START,
    end=DEFAULT_END,
) -> DataFrame:
    """Lines that count as purchases, each with its outlet, area and invoice time."""
    headers = sale_headers(invoices, start, end).join(placed_outlets(outlets, sales_areas), "outlet_id")
    return lines_of_headers(lines, products, headers).select(*PURCHASE_LINE_COLUMNS)


def summarize_purchases(purchase_lines_df: DataFrame, keys=("outlet_id", "area_id", "product_id")) -> DataFrame:
    """One row per key: distinct invoices, units and sales value (null amounts as 0)."""
    return (
        purchase_lines_df.groupBy(*keys)
        .agg(
            F.count_distinct("invoice_id").alias("order_count"),
            F.sum(F.col("qty").cast("bigint")).alias("qty_total"),
            F.sum(F.coalesce(F.col("line_amount"), zero_amount())).alias("sales_amount"),
        )
        .select(
            *keys,
            F.col("order_count").cast("bigint"),
            F.col("qty_total").cast("bigint"),
            F.col("sales_amount").cast("decimal(24,2)"),
        )
    )


def prepare_purchases(
    invoices: DataFrame,
    lines: DataFrame,
    outlets: DataFrame,
    sales_areas: DataFrame,
    products: DataFrame,
    start=DEFAULT_START,
    end=DEFAULT_END,
) -> DataFrame:
    """Purchase summary: one row per (outlet_id, product_id) with the outlet's area.

    Columns: outlet_id, area_id, product_id, order_count, qty_total, sales_amount.
    """
    return summarize_purchases(purchase_lines(invoices, lines, outlets, sales_areas, products, start, end))


# Reference SQL (DuckDB, tables as views under their own names) that states
# the purchase rules independently of the DataFrame plan above.  The CTEs are
# shared by the reference queries of other reports.
PURCHASE_LINES_SQL_CTES = """
current_invoices AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY invoice_id ORDER BY loaded_at DESC, (status = 'void') DESC) AS rn
        FROM invoices) WHERE rn = 1
),
distinct_lines AS (
    SELECT DISTINCT invoice_id, line_no, product_id, qty, unit_price, line_amount FROM invoice_lines
),
purchase_lines AS (
    SELECT l.invoice_id, l.line_no, c.outlet_id, o.area_id, l.product_id, l.qty, l.unit_price,
           l.line_amount, c.invoice_ts
    FROM distinct_lines l
    JOIN current_invoices c ON c.invoice_id = l.invoice_id
    JOIN outlets o ON o.outlet_id = c.outlet_id
    WHERE c.doc_type = 'INV' AND c.status = 'posted' AND c.outlet_id IS NOT NULL
      AND c.invoice_ts >= TIMESTAMP '{start}' AND c.invoice_ts < TIMESTAMP '{end}'
      AND l.product_id IN (SELECT product_id FROM products)
      AND o.area_id IN (SELECT area_id FROM sales_areas)
),
purchases AS (
    SELECT outlet_id, area_id, product_id,
           count(DISTINCT invoice_id)::BIGINT AS order_count,
           sum(qty)::BIGINT AS qty_total,
           sum(coalesce(line_amount, 0))::DECIMAL(24,2) AS sales_amount
    FROM purchase_lines GROUP BY outlet_id, area_id, product_id
)"""


def purchase_ctes(start: str = "2024-01-01 00:00:00", end: str = "2026-07-01 00:00:00") -> str:
    return PURCHASE_LINES_SQL_CTES.format(start=start, end=end)


PURCHASE_SUMMARY_SQL = "WITH " + purchase_ctes() + "\nSELECT * FROM purchases"
PURCHASE_SUMMARY_2025_SQL = (
    "WITH " + purchase_ctes("2025-01-01 00:00:00", "2026-01-01 00:00:00") + "\nSELECT * FROM purchases"
)
