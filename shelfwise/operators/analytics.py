"""Sales analytics over purchase lines and suggestions.

All of these are grouped aggregations and windows over purchase lines or
their summary.  Window partitions are per outlet, product or zone, so each
is bounded by a business dimension (days in the span, catalogue size,
categories), never by the total line volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.geo import usable_location
from shelfwise.functions.ranking import top_n_per_group
from shelfwise.functions.timebounds import as_date, in_period
from shelfwise.operators.invoices import current_invoices, distinct_lines
from shelfwise.session import written_once


def _amount(col="line_amount"):
    return F.coalesce(F.col(col), F.lit(0).cast("decimal(14,2)"))


def outlet_purchase_summary(purchase_lines: DataFrame, as_of="2026-07-01") -> DataFrame:
    """Per buying outlet: invoices, products, units, value, first and last purchase, days since last."""
    ref = F.lit(as_date(as_of).isoformat()).cast("date")
    return (
        purchase_lines.groupBy("outlet_id", "area_id")
        .agg(
            F.count_distinct("invoice_id").alias("invoices"),
            F.count_distinct("product_id").alias("products"),
            F.sum(F.col("qty").cast("bigint")).alias("qty_total"),
            F.sum(_amount()).alias("sales_amount"),
            F.min("invoice_ts").alias("first_purchase_ts"),
            F.max("invoice_ts").alias("last_purchase_ts"),
        )
        .select(
            "outlet_id", "area_id",
            F.col("invoices").cast("bigint"), F.col("products").cast("bigint"),
            F.col("qty_total").cast("bigint"), F.col("sales_amount").cast("decimal(24,2)"),
            "first_purchase_ts", "last_purchase_ts",
            F.datediff(ref, F.to_date("last_purchase_ts")).cast("int").alias("days_since_last"),
        )
    )


def month_of(ts_col: str = "invoice_ts"):
    return F.trunc(F.to_date(F.col(ts_col)), "month")


def monthly_sales_by_area(purchase_lines: DataFrame) -> DataFrame:
    return (
        purchase_lines.groupBy("area_id", month_of().alias("month"))
        .agg(
            F.count_distinct("invoice_id").cast("bigint").alias("invoices"),
            F.count_distinct("outlet_id").cast("bigint").alias("buying_outlets"),
            F.sum(_amount()).cast("decimal(24,2)").alias("sales_amount"),
        )
    )


def sales_rollup_zone_area_category(purchase_lines: DataFrame, sales_areas: DataFrame, products: DataFrame) -> DataFrame:
    """Totals by (zone, area, category), (zone, area), (zone) and overall, told apart by ``level``."""
    enriched = purchase_lines.join(sales_areas.select("area_id", "zone"), "area_id").join(
        products.select("product_id", "category"), "product_id"
    )
    gid = F.col("_gid")
    level = F.when(gid == 0, 3).when(gid == 1, 2).when(gid == 3, 1).otherwise(0)
    return (
        enriched.rollup("zone", "area_id", "category")
        .agg(
            F.count_distinct("invoice_id").cast("bigint").alias("invoices"),
            F.sum(_amount()).cast("decimal(24,2)").alias("sales_amount"),
            F.grouping_id("zone", "area_id", "category").alias("_gid"),
        )
        .select(level.cast("int").alias("level"), "zone", "area_id", "category", "invoices", "sales_amount")
    )


def rolling_90_day_outlet_sales(purchase_lines: DataFrame, days: int = 90) -> DataFrame:
    """Each outlet's trailing ``days``-day value on every day it bought."""
    daily = purchase_lines.groupBy("outlet_id", F.to_date("invoice_ts").alias("purchase_date")).agg(
        F.sum(_amount()).cast("decimal(24,2)").alias("day_sales")
    )
    day_no = F.datediff(F.col("purchase_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("outlet_id").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select(
        "outlet_id", "purchase_date", "day_sales",
        F.sum("day_sales").over(w).cast("decimal(34,2)").alias("sales_90d"),
        F.count(F.lit(1)).over(w).cast("bigint").alias("purchase_days_90d"),
    )


def product_penetration_by_area(ranking: DataFrame, outlets: DataFrame) -> DataFrame:
    area_outlets = outlets.groupBy("area_id").agg(F.count(F.lit(1)).cast("bigint").alias("area_outlets"))
    return ranking.join(area_outlets, "area_id").select(
        "area_id", "product_id", F.col("score").alias("buying_outlets"), "area_outlets",
        (F.col("score") / F.col("area_outlets")).alias("penetration"),
    )


def category_share_by_zone(purchase_lines: DataFrame, sales_areas: DataFrame, products: DataFrame) -> DataFrame:
    totals = (
        purchase_lines.join(sales_areas.select("area_id", "zone"), "area_id")
        .join(products.select("product_id", "category"), "product_id")
        .groupBy("zone", "category")
        .agg(F.sum(_amount()).cast("decimal(24,2)").alias("sales_amount"))
    )
    zone_total = F.sum("sales_amount").over(Window.partitionBy("zone"))
    return totals.select(
        "zone", "category", "sales_amount",
        F.when(zone_total != 0, F.col("sales_amount").cast("double") / zone_total.cast("double")).alias("share"),
    )


def area_whitespace_products(purchases: DataFrame, sales_areas: DataFrame, top: int = 50) -> DataFrame:
    """Top ``top`` products by distinct buyers overall that no outlet of an area has bought."""
    buyers = purchases.groupBy("product_id").agg(F.count_distinct("outlet_id").cast("bigint").alias("global_buyers"))
    ranked = top_n_per_group(
        buyers, [], [F.col("global_buyers").desc(), F.col("product_id").asc()], top, "global_rank"
    )
    # Every area meets every top product through an equi-join on the rank slot.
    slots = sales_areas.select("area_id", F.explode(F.sequence(F.lit(1), F.lit(top))).alias("global_rank"))
    bought = purchases.select("area_id", "product_id").distinct()
    return (
        slots.join(ranked, "global_rank")
        .join(bought, ["area_id", "product_id"], "left_anti")
        .select("area_id", "product_id", F.col("global_rank").cast("int"), "global_buyers")
    )


def outlets_without_purchases(outlets: DataFrame, sales_areas: DataFrame, purchases: DataFrame) -> DataFrame:
    return (
        outlets.filter(F.col("status") == "active")
        .join(sales_areas.select("area_id"), "area_id", "left_semi")
        .join(purchases.select("outlet_id"), "outlet_id", "left_anti")
        .select("outlet_id", "area_id", "opened_on")
    )


def lapsed_outlets(summary: DataFrame, outlets: DataFrame, min_invoices: int = 3, idle_days: int = 90) -> DataFrame:
    active = outlets.filter(F.col("status") == "active").select("outlet_id")
    return (
        summary.filter((F.col("invoices") >= min_invoices) & (F.col("days_since_last") > idle_days))
        .join(active, "outlet_id", "left_semi")
        .select("outlet_id", "area_id", "invoices", "last_purchase_ts", "days_since_last")
    )


def suggestion_coverage_by_area(suggestions: DataFrame, outlets: DataFrame, sales_areas: DataFrame) -> DataFrame:
    eligible = outlets.filter(F.col("status") == "active").groupBy("area_id").agg(
        F.count(F.lit(1)).alias("eligible_outlets")
    )
    stats = suggestions.groupBy("area_id").agg(
        F.count_distinct("outlet_id").alias("suggested_outlets"),
        F.count(F.lit(1)).alias("suggestions"),
        F.count_distinct("product_id").alias("distinct_products"),
    )
    zero = F.lit(0).cast("bigint")
    return (
        sales_areas.select("area_id", "area_name")
        .join(eligible, "area_id", "left")
        .join(stats, "area_id", "left")
        .select(
            "area_id", "area_name",
            *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
              for c in ["eligible_outlets", "suggested_outlets", "suggestions", "distinct_products"]],
        )
    )


def map_grid_outlet_density(outlets: DataFrame, suggestions: DataFrame, cell_deg: float = 0.1) -> DataFrame:
    scale = 1.0 / cell_deg
    suggested = suggestions.select("outlet_id").distinct().withColumn("_suggested", F.lit(True))
    return (
        outlets.filter(usable_location(F.col("latitude"), F.col("longitude")))
        .join(suggested, "outlet_id", "left")
        .select(
            (F.floor(F.col("latitude") * scale) / scale).alias("cell_lat"),
            (F.floor(F.col("longitude") * scale) / scale).alias("cell_lon"),
            "status", "_suggested",
        )
        .groupBy("cell_lat", "cell_lon")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("outlets"),
            F.count_if(F.col("status") == "active").cast("bigint").alias("active_outlets"),
            F.count_if(F.col("_suggested").isNotNull()).cast("bigint").alias("suggested_outlets"),
        )
    )


def map_suggestion_points(suggestions: DataFrame, outlets: DataFrame, products: DataFrame) -> DataFrame:
    per_outlet = suggestions.groupBy("outlet_id", "area_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("suggestions"),
        F.min(F.when(F.col("suggest_rank") == 1, F.col("product_id"))).alias("top_product_id"),
    )
    points = outlets.filter(usable_location(F.col("latitude"), F.col("longitude"))).select(
        "outlet_id", "latitude", "longitude"
    )
    names = products.select(F.col("product_id").alias("top_product_id"), F.col("product_name").alias("top_product_name"))
    return per_outlet.join(points, "outlet_id").join(names, "top_product_id", "left").select(
        "outlet_id", "latitude", "longitude", "area_id", "top_product_id", "top_product_name", "suggestions"
    )


def suggestion_drift_by_area(old_top: DataFrame, new_top: DataFrame, old_sugg: DataFrame, new_sugg: DataFrame) -> DataFrame:
    """Per area: overlap and Jaccard of the two top-10 sets, and how many first suggestions changed."""
    o = old_top.select("area_id", "product_id", F.lit(True).alias("_o"))
    n = new_top.select("area_id", "product_id", F.lit(True).alias("_n"))
    sets = o.join(n, ["area_id", "product_id"], "full").groupBy("area_id").agg(
        F.count_if(F.col("_o").isNotNull() & F.col("_n").isNotNull()).cast("bigint").alias("overlap"),
        F.count(F.lit(1)).alias("_union"),
    )
    r_old = old_sugg.filter(F.col("suggest_rank") == 1).select("outlet_id", F.col("product_id").alias("_old_top"))
    r_new = new_sugg.filter(F.col("suggest_rank") == 1).select("outlet_id", "area_id", F.col("product_id").alias("_new_top"))
    firsts = r_new.join(r_old, "outlet_id").groupBy("area_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("outlets_compared"),
        F.count_if(F.col("_old_top") != F.col("_new_top")).cast("bigint").alias("top1_changed"),
    )
    zero = F.lit(0).cast("bigint")
    return sets.join(firsts, "area_id", "left").select(
        "area_id", "overlap", (F.col("overlap") / F.col("_union")).alias("top10_jaccard"),
        F.coalesce("outlets_compared", zero).alias("outlets_compared"),
        F.coalesce("top1_changed", zero).alias("top1_changed"),
    )


def suggestion_hit_rate(suggestions: DataFrame, later_lines: DataFrame) -> DataFrame:
    """Per area: suggestions made, those bought in the following period, and the hit rate."""
    bought = later_lines.select("outlet_id", "product_id").distinct().withColumn("_hit", F.lit(True))
    return (
        suggestions.join(bought, ["outlet_id", "product_id"], "left")
        .groupBy("area_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("suggestions"),
            F.count_if(F.col("_hit").isNotNull()).cast("bigint").alias("hits"),
        )
        .withColumn("hit_rate", F.col("hits") / F.col("suggestions"))
    )


def reorder_interval_by_outlet_product(purchase_lines: DataFrame) -> DataFrame:
    day = F.to_date("invoice_ts")
    return (
        purchase_lines.groupBy("outlet_id", "product_id")
        .agg(
            F.count_distinct(day).cast("bigint").alias("purchase_days"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
        )
        .filter(F.col("purchase_days") >= 2)
        .withColumn(
            "mean_interval_days",
            F.datediff("last_date", "first_date").cast("double") / (F.col("purchase_days") - 1),
        )
    )


def product_adoption_by_month(purchase_lines: DataFrame) -> DataFrame:
    first = purchase_lines.groupBy("outlet_id", "product_id").agg(F.min("invoice_ts").alias("_first"))
    monthly = first.groupBy("product_id", month_of("_first").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("new_outlets")
    )
    w = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_outlets", F.sum("new_outlets").over(w).cast("bigint"))


def return_rate_by_product(invoices: DataFrame, lines: DataFrame, products: DataFrame, start, end) -> DataFrame:
    """Units returned on credit notes against units sold, per product (buyers not required)."""
    headers = current_invoices(invoices).filter(
        (F.col("status") == "posted") & in_period(F.col("invoice_ts"), start, end)
    ).select("invoice_id", "doc_type")
    known = distinct_lines(lines).select("invoice_id", "product_id", "qty").join(
        products.select("product_id"), "product_id", "left_semi"
    )
    zero = F.lit(0).cast("bigint")
    return (
        known.join(headers, "invoice_id")
        .groupBy("product_id")
        .agg(
            F.coalesce(F.sum(F.when(F.col("doc_type") == "INV", F.col("qty").cast("bigint"))), zero).alias("sold_qty"),
            F.coalesce(-F.sum(F.when(F.col("doc_type") == "CN", F.col("qty").cast("bigint"))), zero).alias(
                "returned_qty"
            ),
        )
        .withColumn(
            "return_rate",
            F.when(F.col("sold_qty") != 0, F.col("returned_qty") / F.col("sold_qty")),
        )
    )


def cohort_retention_by_first_month(purchase_lines: DataFrame, last_month="2026-06-01") -> DataFrame:
    # Read three times below: far fewer rows than the purchase lines they come from.
    months = written_once(purchase_lines.select("outlet_id", month_of().alias("month")).distinct(), "outlet-months")
    cohorts = months.groupBy("outlet_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    offset = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    active = (
        months.join(cohorts, "outlet_id")
        .groupBy("cohort_month", offset.alias("month_offset"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("active_outlets"))
    )
    end = F.lit(as_date(last_month).isoformat()).cast("date")
    grid = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(F.sequence(F.lit(0), F.months_between(end, F.col("cohort_month")).cast("int"))).alias("month_offset"),
    )
    return grid.join(active, ["cohort_month", "month_offset"], "left").select(
        "cohort_month", F.col("month_offset").cast("int"), "cohort_size",
        F.coalesce("active_outlets", F.lit(0).cast("bigint")).alias("active_outlets"),
        (F.coalesce("active_outlets", F.lit(0)) / F.col("cohort_size")).alias("retention"),
    )


# Reference SQL (DuckDB) over the purchase-line CTEs of ``purchases``.
def _with_purchases(body: str) -> str:
    from shelfwise.operators.purchases import purchase_ctes

    return "WITH " + purchase_ctes() + body


OUTLET_SUMMARY_SQL = _with_purchases("""
SELECT outlet_id, area_id, count(DISTINCT invoice_id)::BIGINT AS invoices,
       count(DISTINCT product_id)::BIGINT AS products, sum(qty)::BIGINT AS qty_total,
       sum(coalesce(line_amount, 0))::DECIMAL(24,2) AS sales_amount,
       min(invoice_ts) AS first_purchase_ts, max(invoice_ts) AS last_purchase_ts,
       date_diff('day', CAST(max(invoice_ts) AS DATE), DATE '2026-07-01')::INTEGER AS days_since_last
FROM purchase_lines GROUP BY outlet_id, area_id""")

MONTHLY_AREA_SALES_SQL = _with_purchases("""
SELECT area_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month,
       count(DISTINCT invoice_id)::BIGINT AS invoices, count(DISTINCT outlet_id)::BIGINT AS buying_outlets,
       sum(coalesce(line_amount, 0))::DECIMAL(24,2) AS sales_amount
FROM purchase_lines GROUP BY ALL""")

SALES_ROLLUP_SQL = _with_purchases("""
SELECT (3 - grouping(zone) - grouping(area_id) - grouping(category))::INTEGER AS level,
       zone, area_id, category, count(DISTINCT invoice_id)::BIGINT AS invoices,
       sum(coalesce(line_amount, 0))::DECIMAL(24,2) AS sales_amount
FROM purchase_lines JOIN sales_areas USING (area_id) JOIN products USING (product_id)
GROUP BY ROLLUP (zone, area_id, category)""")

ROLLING_90_DAY_SQL = _with_purchases(""",
daily AS (SELECT outlet_id, CAST(invoice_ts AS DATE) AS purchase_date,
                 sum(coalesce(line_amount, 0))::DECIMAL(24,2) AS day_sales
          FROM purchase_lines GROUP BY ALL)
SELECT d.outlet_id, d.purchase_date, d.day_sales, sum(e.day_sales)::DECIMAL(34,2) AS sales_90d,
       count(*)::BIGINT AS purchase_days_90d
FROM daily d JOIN daily e ON e.outlet_id = d.outlet_id
     AND e.purchase_date BETWEEN d.purchase_date - INTERVAL 89 DAY AND d.purchase_date
GROUP BY d.outlet_id, d.purchase_date, d.day_sales""")

CATEGORY_SHARE_SQL = _with_purchases(""",
t AS (SELECT zone, category, sum(coalesce(line_amount, 0))::DECIMAL(24,2) AS sales_amount
      FROM purchase_lines JOIN sales_areas USING (area_id) JOIN products USING (product_id) GROUP BY ALL)
SELECT zone, category, sales_amount,
       CASE WHEN sum(sales_amount) OVER (PARTITION BY zone) <> 0
            THEN sales_amount::DOUBLE / (sum(sales_amount) OVER (PARTITION BY zone))::DOUBLE END AS share
FROM t""")

WHITESPACE_SQL = _with_purchases(""",
g AS (SELECT product_id, count(DISTINCT outlet_id)::BIGINT AS global_buyers FROM purchases GROUP BY product_id),
r AS (SELECT *, row_number() OVER (ORDER BY global_buyers DESC, product_id)::INTEGER AS global_rank FROM g)
SELECT a.area_id, r.product_id, r.global_rank, r.global_buyers
FROM sales_areas a, r
WHERE r.global_rank <= 50
  AND NOT EXISTS (SELECT 1 FROM purchases p WHERE p.area_id = a.area_id AND p.product_id = r.product_id)""")

OUTLETS_WITHOUT_PURCHASES_SQL = _with_purchases("""
SELECT outlet_id, area_id, opened_on FROM outlets
WHERE status = 'active' AND area_id IN (SELECT area_id FROM sales_areas)
  AND outlet_id NOT IN (SELECT outlet_id FROM purchases)""")

REORDER_INTERVAL_SQL = _with_purchases("""
SELECT outlet_id, product_id, count(DISTINCT CAST(invoice_ts AS DATE))::BIGINT AS purchase_days,
       min(CAST(invoice_ts AS DATE)) AS first_date, max(CAST(invoice_ts AS DATE)) AS last_date,
       date_diff('day', min(CAST(invoice_ts AS DATE)), max(CAST(invoice_ts AS DATE)))::DOUBLE
           / (count(DISTINCT CAST(invoice_ts AS DATE)) - 1) AS mean_interval_days
FROM purchase_lines GROUP BY outlet_id, product_id
HAVING count(DISTINCT CAST(invoice_ts AS DATE)) >= 2""")

ADOPTION_SQL = _with_purchases(""",
f AS (SELECT outlet_id, product_id, CAST(date_trunc('month', min(invoice_ts)) AS DATE) AS month
      FROM purchase_lines GROUP BY ALL),
m AS (SELECT product_id, month, count(*)::BIGINT AS new_outlets FROM f GROUP BY ALL)
SELECT product_id, month, new_outlets,
       (sum(new_outlets) OVER (PARTITION BY product_id ORDER BY month))::BIGINT AS cumulative_outlets
FROM m""")

RETURN_RATE_SQL = _with_purchases(""",
l AS (SELECT d.product_id, d.qty, c.doc_type FROM distinct_lines d JOIN current_invoices c USING (invoice_id)
      WHERE c.status = 'posted' AND c.invoice_ts >= TIMESTAMP '2024-01-01' AND c.invoice_ts < TIMESTAMP '2026-07-01'
        AND d.product_id IN (SELECT product_id FROM products)),
s AS (SELECT product_id, coalesce(sum(qty) FILTER (WHERE doc_type = 'INV'), 0)::BIGINT AS sold_qty,
             coalesce(-sum(qty) FILTER (WHERE doc_type = 'CN'), 0)::BIGINT AS returned_qty
      FROM l GROUP BY product_id)
SELECT product_id, sold_qty, returned_qty,
       CASE WHEN sold_qty <> 0 THEN returned_qty / sold_qty END AS return_rate FROM s""")

COHORT_RETENTION_SQL = _with_purchases(""",
m AS (SELECT DISTINCT outlet_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month FROM purchase_lines),
c AS (SELECT outlet_id, min(month) AS cohort_month FROM m GROUP BY outlet_id),
sizes AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM c GROUP BY ALL),
grid AS (SELECT cohort_month, cohort_size, unnest(range(0, date_diff('month', cohort_month, DATE '2026-06-01') + 1)) AS month_offset FROM sizes),
act AS (SELECT c.cohort_month, date_diff('month', c.cohort_month, m.month) AS month_offset, count(*)::BIGINT AS active_outlets
        FROM m JOIN c USING (outlet_id) GROUP BY ALL)
SELECT g.cohort_month, g.month_offset::INTEGER AS month_offset, g.cohort_size,
       coalesce(a.active_outlets, 0)::BIGINT AS active_outlets,
       coalesce(a.active_outlets, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN act a USING (cohort_month, month_offset)""")
