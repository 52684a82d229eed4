"""Outlet segments by rank over all outlets, product switches, and how suggestions convert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.timebounds import in_period
from shelfwise.operators.analytics import OUTLET_SUMMARY_SQL
from shelfwise.operators.purchases import placed_outlets, purchase_ctes
from shelfwise.operators.suggestions import suggestion_ctes
from shelfwise.session import written_once

# Score name, and the value that is larger for a better outlet.
MEASURES = {"recency_score": "-days_since_last", "frequency_score": "invoices", "value_score": "sales_amount"}


def worse_counts(values: DataFrame) -> DataFrame:
    """(measure, value, worse, total): for each different value, how many rows of its measure are smaller.

    Equal values are counted first.  The counts are dealt out by range, so the
    number of smaller values is a running sum within a range plus the sums of
    the ranges before it; no task sees a whole measure.
    """
    counted = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
    ranges = written_once(
        counted.repartitionByRange("measure", "value").withColumn("range", F.spark_partition_id()), "value-ranges"
    )
    before = Window.partitionBy("measure").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy("measure", "range").agg(F.sum("n").alias("sum")).select(
        "measure", "range", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("earlier"),
        F.sum("sum").over(Window.partitionBy("measure")).alias("total"),
    )
    within = Window.partitionBy("measure", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    running = ranges.withColumn("running", F.coalesce(F.sum("n").over(within), F.lit(0)))
    return running.join(sums, ["measure", "range"]).select(
        "measure", "value", (F.col("earlier") + F.col("running")).alias("worse"), "total"
    )


def rfm_segments(summary: DataFrame, groups: int = 5) -> DataFrame:
    """Recency, frequency and value scores from 1 to ``groups`` for each row of the outlet purchase summary.

    A score is ``1 + floor(groups * w / N)`` for an outlet with ``w`` strictly
    worse ones among ``N``, so equal values share a score.
    """
    rows = written_once(summary.select("outlet_id", "area_id", "days_since_last", "invoices", "sales_amount"), "outlets")
    values = rows.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.expr(value).cast("decimal(26,2)").alias("value")) for name, value in MEASURES.items()
    ])).alias("v")).select("v.*")
    score = F.expr(f"int(1 + ({groups} * worse) div total)")
    # The smallest value of each score: a handful of rows, whatever the number of outlets.
    least = worse_counts(values).groupBy("measure", score.alias("score")).agg(F.min("value").alias("least")).collect()

    def scored(name: str) -> Column:
        bounds = sorted(((r.score, r.least) for r in least if r.measure == name), reverse=True)
        value = F.expr(MEASURES[name]).cast("decimal(26,2)")
        return F.coalesce(*[F.when(value >= F.lit(bound), F.lit(s)) for s, bound in bounds], F.lit(None).cast("int")).alias(name)

    return rows.select("*", *[scored(name) for name in MEASURES])


def product_switches(
    purchase_lines: DataFrame, products: DataFrame, halves=("2025-07-01", "2026-01-01", "2026-07-01"), least: int = 3
) -> DataFrame:
    """Products that outlets stop buying while they start another of the same category, between two half-years.

    Each outlet's stopped and started products meet within a category, so the
    pairs of one outlet are bounded by the catalogue; their counts are combined
    in each task before they are exchanged.
    """
    first, second = (in_period(F.col("invoice_ts"), a, b) for a, b in zip(halves, halves[1:]))
    moved = (
        purchase_lines.where(first | second).groupBy("outlet_id", "product_id")
        .agg(F.bool_or(first).alias("before"), F.bool_or(second).alias("after")).where("before <> after")
    )
    moved = written_once(moved.select("outlet_id", "product_id", F.col("before").alias("stopped")), "moved-products")
    by_category = moved.join(products.where("category IS NOT NULL").select("product_id", "category"), "product_id").groupBy(
        "outlet_id", "category"
    ).agg(
        F.collect_list(F.when(F.col("stopped"), F.col("product_id"))).alias("old"),
        F.collect_list(F.when(~F.col("stopped"), F.col("product_id"))).alias("new"),
    )
    pairs = written_once(
        by_category.select("category", F.explode("old").alias("old_product_id"), "new")
        .select("category", "old_product_id", F.explode("new").alias("new_product_id"))
        .groupBy("old_product_id", "new_product_id", "category").agg(F.count(F.lit(1)).alias("switching_outlets")),
        "switch-counts",
    )
    back = pairs.select(
        F.col("new_product_id").alias("old_product_id"), F.col("old_product_id").alias("new_product_id"),
        F.col("switching_outlets").alias("reverse_outlets"),
    )
    stopped = moved.where("stopped").groupBy(F.col("product_id").alias("old_product_id")).agg(
        F.count(F.lit(1)).alias("stopped_outlets")
    )
    return (
        pairs.where(F.col("switching_outlets") >= least).join(back, ["old_product_id", "new_product_id"], "left")
        .fillna(0, ["reverse_outlets"]).where("switching_outlets > reverse_outlets").join(stopped, "old_product_id")
        .select(
            "old_product_id", "new_product_id", "category", "switching_outlets", "reverse_outlets", "stopped_outlets",
            (F.col("switching_outlets") / F.col("stopped_outlets")).alias("switch_share"),
        )
    )


def with_conversion(suggestions: DataFrame, later_lines: DataFrame) -> DataFrame:
    """Suggestions with ``converted``: whether the outlet bought the product in the later lines."""
    bought = later_lines.select("outlet_id", "product_id").distinct().withColumn("_bought", F.lit(True))
    return suggestions.join(bought, ["outlet_id", "product_id"], "left").withColumn(
        "converted", F.coalesce("_bought", F.lit(False))
    ).drop("_bought")


def conversion_by_rank(converted: DataFrame) -> DataFrame:
    """Per suggest_rank: suggestions, those converted, and their share."""
    return converted.groupBy("suggest_rank").agg(
        F.count(F.lit(1)).alias("suggestions"), F.count_if("converted").alias("converted")
    ).withColumn("conversion_rate", F.col("converted") / F.col("suggestions"))


def rep_coverage(outlets: DataFrame, sales_areas: DataFrame, reps: DataFrame, converted: DataFrame) -> DataFrame:
    """Per area and sales rep: outlets, those with suggestions, and suggestions converted; nobody's outlets have no rep."""
    offered = converted.groupBy("outlet_id").agg(F.count_if("converted").alias("_converted"))
    return (
        placed_outlets(outlets, sales_areas).join(reps, "outlet_id", "left").join(offered, "outlet_id", "left")
        .groupBy("area_id", "rep_code").agg(
            F.count(F.lit(1)).alias("outlets_served"), F.count("_converted").alias("outlets_with_suggestions"),
            F.coalesce(F.sum("_converted"), F.lit(0)).alias("suggestions_converted"),
        )
    )


# Reference SQL (DuckDB).
RFM_SEGMENTS_SQL = f"""
SELECT outlet_id, area_id, days_since_last, invoices, sales_amount,
       (1 + 5 * (rank() OVER (ORDER BY days_since_last DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY sales_amount) - 1) // count(*) OVER ())::INTEGER AS value_score
FROM ({OUTLET_SUMMARY_SQL})"""

PRODUCT_SWITCHES_SQL = "WITH " + purchase_ctes() + """,
moved AS (
    SELECT outlet_id, product_id, category, bool_or(invoice_ts < TIMESTAMP '2026-01-01') AS stopped
    FROM purchase_lines JOIN products USING (product_id)
    WHERE invoice_ts >= TIMESTAMP '2025-07-01' GROUP BY ALL
    HAVING bool_or(invoice_ts < TIMESTAMP '2026-01-01') <> bool_or(invoice_ts >= TIMESTAMP '2026-01-01')
),
pairs AS (
    SELECT a.product_id AS old_product_id, b.product_id AS new_product_id, a.category, count(*) AS switching_outlets
    FROM moved a JOIN moved b USING (outlet_id, category) WHERE a.stopped AND NOT b.stopped GROUP BY ALL
)
SELECT p.*, coalesce(r.switching_outlets, 0) AS reverse_outlets, s.n AS stopped_outlets,
       p.switching_outlets / s.n AS switch_share
FROM pairs p
LEFT JOIN pairs r ON r.old_product_id = p.new_product_id AND r.new_product_id = p.old_product_id
JOIN (SELECT product_id, count(*) AS n FROM moved WHERE stopped GROUP BY ALL) s ON s.product_id = p.old_product_id
WHERE p.switching_outlets >= 3 AND p.switching_outlets > coalesce(r.switching_outlets, 0)"""

_CONVERTED_SQL = suggestion_ctes(end="2026-01-01 00:00:00") + """,
later AS (
    SELECT DISTINCT outlet_id, product_id FROM distinct_lines JOIN current_invoices USING (invoice_id)
    WHERE doc_type = 'INV' AND status = 'posted'
      AND invoice_ts >= TIMESTAMP '2026-01-01' AND invoice_ts < TIMESTAMP '2026-04-01'
),
converted AS (
    SELECT s.*, (l.outlet_id IS NOT NULL) AS converted FROM suggestions s LEFT JOIN later l USING (outlet_id, product_id)
)"""

CONVERSION_BY_RANK_SQL = _CONVERTED_SQL + """
SELECT suggest_rank, count(*) AS suggestions, count(*) FILTER (converted) AS converted,
       count(*) FILTER (converted) / count(*) AS conversion_rate
FROM converted GROUP BY ALL"""

REP_COVERAGE_SQL = _CONVERTED_SQL + """,
reps AS (
    SELECT outlet_id, rep_code FROM (
        SELECT outlet_id, rep_code, row_number() OVER (PARTITION BY outlet_id ORDER BY count(*) DESC, rep_code) AS rn
        FROM current_invoices WHERE rep_code IS NOT NULL GROUP BY outlet_id, rep_code)
    WHERE rn = 1
)
SELECT o.area_id, r.rep_code, count(DISTINCT o.outlet_id) AS outlets_served,
       count(DISTINCT c.outlet_id) AS outlets_with_suggestions,
       count(*) FILTER (c.converted) AS suggestions_converted
FROM outlets o LEFT JOIN reps r USING (outlet_id) LEFT JOIN converted c USING (outlet_id)
WHERE o.area_id IN (SELECT area_id FROM sales_areas) GROUP BY o.area_id, r.rep_code"""
