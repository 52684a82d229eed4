"""Invoice header and line hygiene.

Headers arrive as versions: a voided invoice is delivered again with status
``void`` and a later load time, and some rows are exact repeats.  Lines can be
delivered twice as identical rows.  These operators turn the raw loads into
one current header per invoice and one row per line key, and report what
cannot be used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.timebounds import ntz

# Invoices dated before this are placeholder dates from the source system.
BAD_DATE_BEFORE = "2000-01-01 00:00:00"

# Header columns in declared order.
HEADER_COLUMNS = [
    "invoice_id", "invoice_no", "outlet_id", "rep_code", "doc_type", "status",
    "invoice_ts", "total_amount", "note", "loaded_at", "row_guid",
]
LINE_COLUMNS = [
    "invoice_id", "line_no", "product_id", "qty", "unit_price", "discount_amt",
    "line_amount", "loaded_at",
]


def current_order():
    """Header version order: newest load first; on a tie a 'void' row wins.

    The remaining columns only make the choice among exact repeats
    deterministic; such rows are identical anyway.
    """
    return [
        F.col("loaded_at").desc(),
        (F.col("status") == "void").desc_nulls_last(),
        F.col("row_guid").desc_nulls_last(),
        F.col("invoice_ts").desc_nulls_last(),
        F.col("status").desc_nulls_last(),
        F.col("doc_type").desc_nulls_last(),
        F.col("invoice_no").desc_nulls_last(),
        F.col("outlet_id").desc_nulls_last(),
        F.col("total_amount").desc_nulls_last(),
        F.col("rep_code").desc_nulls_last(),
        F.col("note").desc_nulls_last(),
    ]


def current_invoices(invoices: DataFrame) -> DataFrame:
    """One row per invoice_id in its latest state, all columns unchanged.

    ``row_number() = 1`` over the invoice window is planned with a partial
    group limit ahead of the shuffle, so most superseded versions are dropped
    map-side.
    """
    w = Window.partitionBy("invoice_id").orderBy(*current_order())
    return (
        invoices.withColumn("_version", F.row_number().over(w))
        .filter(F.col("_version") == 1)
        .select(*HEADER_COLUMNS)
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (invoice_id, line_no); rows sharing a key are identical copies.

    Copies are rare, so lines are dealt by invoice first: looking for copies
    within each file split would hold nearly all its lines in memory in vain.
    """
    return lines.repartition("invoice_id").dropDuplicates(["invoice_id", "line_no"])


def dedupe_invoice_lines(lines: DataFrame) -> DataFrame:
    """One row per line key with the number of raw copies loaded."""
    others = [c for c in LINE_COLUMNS if c not in ("invoice_id", "line_no")]
    return lines.repartition("invoice_id").groupBy("invoice_id", "line_no").agg(
        *[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies")
    ).select("invoice_id", "line_no", *others, "copies")


def quarantine_invoice_lines(lines: DataFrame, invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Line keys that cannot count as purchases, with the first reason that applies.

    Reasons, in order: no_header, null_product, unknown_product, null_price,
    zero_price, price_outlier (unit price above ten times the list price) and
    bad_date (current header dated before 2000).  ``copies`` counts raw rows.
    """
    keyed = dedupe_invoice_lines(lines).select("invoice_id", "line_no", "product_id", "unit_price", "copies")
    headers = current_invoices(invoices).select("invoice_id", F.col("invoice_ts").alias("_invoice_ts"))
    prices = products.select("product_id", F.col("list_price").alias("_list_price"), F.lit(True).alias("_known"))
    joined = keyed.join(headers, "invoice_id", "left").join(prices, "product_id", "left")
    reason = (
        F.when(F.col("_invoice_ts").isNull(), F.lit("no_header"))
        .when(F.col("product_id").isNull(), F.lit("null_product"))
        .when(F.col("_known").isNull(), F.lit("unknown_product"))
        .when(F.col("unit_price").isNull(), F.lit("null_price"))
        .when(F.col("unit_price") == 0, F.lit("zero_price"))
        .when(F.col("unit_price") > F.col("_list_price") * 10, F.lit("price_outlier"))
        .when(F.col("_invoice_ts") < ntz(BAD_DATE_BEFORE), F.lit("bad_date"))
    )
    return (
        joined.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("invoice_id", "line_no", "product_id", "unit_price", "reason", F.col("copies").cast("bigint"))
    )


def reconcile_invoice_totals(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Current invoices whose header total is null or differs from the sum of their lines."""
    sums = (
        distinct_lines(lines)
        .groupBy("invoice_id")
        .agg(
            F.sum(F.coalesce(F.col("line_amount"), F.lit(0).cast("decimal(14,2)"))).alias("lines_amount"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )
    return (
        current_invoices(invoices)
        .select("invoice_id", "doc_type", "status", "total_amount")
        .join(sums, "invoice_id")
        .filter(F.col("total_amount").isNull() | (F.col("total_amount") != F.col("lines_amount")))
        .select(
            "invoice_id", "doc_type", "status", "total_amount",
            F.col("lines_amount").cast("decimal(24,2)").alias("lines_amount"),
            (F.col("total_amount") - F.col("lines_amount")).cast("decimal(25,2)").alias("difference"),
            F.col("line_count").cast("bigint"),
        )
    )


def late_arrival_report(invoices: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per load day: header rows, rows loaded late, placeholder dates, and the longest delay."""
    rows = invoices.distinct()
    load_date = F.to_date("loaded_at")
    delay = F.datediff(load_date, F.to_date("invoice_ts"))
    bad = F.col("invoice_ts") < ntz(BAD_DATE_BEFORE)
    return (
        rows.select(load_date.alias("load_date"), delay.alias("delay_days"), bad.alias("bad"))
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("header_rows"),
            F.count_if(~F.col("bad") & (F.col("delay_days") > late_after_days)).alias("late_rows"),
            F.count_if(F.col("bad")).alias("bad_dates"),
            F.max(F.when(~F.col("bad"), F.col("delay_days"))).cast("int").alias("max_delay_days"),
        )
        .select(
            "load_date",
            F.col("header_rows").cast("bigint"),
            F.col("late_rows").cast("bigint"),
            F.col("bad_dates").cast("bigint"),
            "max_delay_days",
        )
    )


# Reference SQL (DuckDB, tables as views under their own names).
_CURRENT_CTE = """current_invoices AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY invoice_id ORDER BY loaded_at DESC, (status = 'void') DESC) AS rn
        FROM invoices) WHERE rn = 1
)"""

CURRENT_INVOICES_SQL = f"WITH {_CURRENT_CTE}\nSELECT * FROM current_invoices"

DEDUPED_LINES_SQL = """
SELECT invoice_id, line_no, any_value(product_id) AS product_id, any_value(qty) AS qty,
       any_value(unit_price) AS unit_price, any_value(discount_amt) AS discount_amt,
       any_value(line_amount) AS line_amount, any_value(loaded_at) AS loaded_at, count(*)::BIGINT AS copies
FROM invoice_lines GROUP BY invoice_id, line_no"""

QUARANTINED_LINES_SQL = f"""WITH {_CURRENT_CTE},
keyed AS ({DEDUPED_LINES_SQL})
SELECT * FROM (
    SELECT k.invoice_id, k.line_no, k.product_id, k.unit_price,
           CASE WHEN c.invoice_id IS NULL THEN 'no_header'
                WHEN k.product_id IS NULL THEN 'null_product'
                WHEN p.product_id IS NULL THEN 'unknown_product'
                WHEN k.unit_price IS NULL THEN 'null_price'
                WHEN k.unit_price = 0 THEN 'zero_price'
                WHEN k.unit_price > 10 * p.list_price THEN 'price_outlier'
                WHEN c.invoice_ts < TIMESTAMP '2000-01-01' THEN 'bad_date' END AS reason,
           k.copies
    FROM keyed k LEFT JOIN current_invoices c USING (invoice_id)
    LEFT JOIN products p ON p.product_id = k.product_id)
WHERE reason IS NOT NULL"""

UNMATCHED_TOTALS_SQL = f"""WITH {_CURRENT_CTE},
lines AS (SELECT DISTINCT invoice_id, line_no, line_amount FROM invoice_lines),
sums AS (SELECT invoice_id, sum(coalesce(line_amount, 0))::DECIMAL(24,2) AS lines_amount,
                count(*)::BIGINT AS line_count FROM lines GROUP BY invoice_id)
SELECT c.invoice_id, c.doc_type, c.status, c.total_amount, s.lines_amount,
       (c.total_amount - s.lines_amount)::DECIMAL(25,2) AS difference, s.line_count
FROM current_invoices c JOIN sums s USING (invoice_id)
WHERE c.total_amount IS NULL OR c.total_amount <> s.lines_amount"""

LATE_HEADERS_BY_LOAD_DAY_SQL = """
WITH rows AS (SELECT DISTINCT * FROM invoices),
d AS (SELECT CAST(loaded_at AS DATE) AS load_date,
             date_diff('day', CAST(invoice_ts AS DATE), CAST(loaded_at AS DATE)) AS delay_days,
             invoice_ts < TIMESTAMP '2000-01-01' AS bad FROM rows)
SELECT load_date, count(*)::BIGINT AS header_rows,
       count(*) FILTER (WHERE NOT bad AND delay_days > 2)::BIGINT AS late_rows,
       count(*) FILTER (WHERE bad)::BIGINT AS bad_dates,
       max(delay_days) FILTER (WHERE NOT bad)::INTEGER AS max_delay_days
FROM d GROUP BY load_date"""
