"""Area popularity ranking, product suggestions and the top-k suggestion reports.

Scoring rule: a product's score in an area is the number of the area's
outlets that bought it.  Each area orders its products by score, then area
sales, then product id; an active outlet is offered the first ``n`` products
in that order that it has not bought yet.

Candidate bound: an outlet that bought ``m`` products can lose at most ``m``
of its area's top ``n + m`` products to exclusion, so no more than these are
compared with what it bought.  Both are lists of product ids, one row for each
outlet and area, and only the ``n`` products that remain become rows.  The
ranking is bounded by areas x catalogue, so adaptive execution turns its joins
into broadcasts at run time when it is small, and keeps sort-merge joins
otherwise.

Per-outlet work is bounded by the catalogue size, not by data volume: even
the walk-in account, which buys almost everything, has one list of at most
the whole catalogue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.ranking import check_n, top_n_per_group

SUGGESTION_COLUMNS = ["outlet_id", "area_id", "product_id", "score", "suggest_rank"]
TOP_METRIC_COLUMNS = ["product_id", "suggested_outlets", "total_score", "product_rank"]


def rank_area_products(purchases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (area_id, product_id) bought in the area, with score, area_sales and area_rank.

    ``by`` names extra key columns (such as a cut-off date) that split the
    ranking into independent runs computed in the same plan.
    """
    by = list(by)
    per_product = purchases.groupBy(*by, "area_id", "product_id").agg(
        F.count(F.lit(1)).alias("score"), F.sum("sales_amount").alias("area_sales")
    )
    w = Window.partitionBy(*by, "area_id").orderBy(
        F.col("score").desc(), F.col("area_sales").desc(), F.col("product_id").asc()
    )
    return per_product.select(
        *by,
        "area_id",
        "product_id",
        F.col("score").cast("bigint"),
        F.col("area_sales").cast("decimal(34,2)"),
        F.row_number().over(w).alias("area_rank"),
    )


def eligible_outlets(outlets: DataFrame, sales_areas: DataFrame) -> DataFrame:
    """(outlet_id, area_id) of outlets with status exactly 'active' in a known area."""
    return (
        outlets.filter(F.col("status") == "active")
        .select("outlet_id", "area_id")
        .join(sales_areas.select("area_id"), "area_id", "left_semi")
    )


def suggest_products(
    purchases: DataFrame,
    ranking: DataFrame,
    outlets: DataFrame,
    sales_areas: DataFrame,
    n: int = 10,
    by: Sequence[str] = (),
    eligible: DataFrame | None = None,
) -> DataFrame:
    """Up to ``n`` not-yet-bought products per eligible outlet, in its area's ranking order.

    ``by`` names extra key columns shared by ``purchases``, ``ranking`` and
    ``eligible`` (outlet_id, area_id and the ``by`` columns); each value of
    them is an independent suggestion run.
    """
    check_n(n)
    by = list(by)
    if eligible is None:
        eligible = eligible_outlets(outlets, sales_areas)
    owned = purchases.groupBy(*by, "outlet_id").agg(F.collect_list("product_id").alias("_owned"))
    in_order = F.array_sort(F.collect_list(F.struct("area_rank", "product_id")))["product_id"]
    ranked = ranking.groupBy(*by, "area_id").agg(in_order.alias("_ranked"))
    bought = F.coalesce("_owned", F.array().cast("array<bigint>"))
    first = F.slice("_ranked", F.lit(1), F.lit(n) + F.size(bought))
    fresh = (
        eligible.join(owned, [*by, "outlet_id"], "left")
        .join(ranked, [*by, "area_id"])
        .select(*by, "outlet_id", "area_id", F.explode(F.slice(F.array_except(first, bought), 1, n)).alias("product_id"))
        .join(ranking.select(*by, "area_id", "area_rank", "product_id", "score"), [*by, "area_id", "product_id"])
    )
    per_outlet = Window.partitionBy(*by, "outlet_id").orderBy(F.col("area_rank").asc())
    return (
        fresh.withColumn("suggest_rank", F.row_number().over(per_outlet))
        .filter(F.col("suggest_rank") <= n)
        .select(*by, *SUGGESTION_COLUMNS)
    )


def top_suggested_products(suggestions: DataFrame, by: Sequence[str] = ("area_id",), n: int = 10) -> DataFrame:
    """The ``n`` most widely suggested products per group (all rows as one group when ``by`` is empty).

    ``suggested_outlets`` counts suggestion rows and ``total_score`` sums their
    score; ties are broken by total_score, then product id, and never extend
    the list.  A null group value is a group of its own.
    """
    by = list(by)
    counted = suggestions.groupBy(*by, "product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("suggested_outlets"),
        F.sum("score").cast("bigint").alias("total_score"),
    )
    order = [F.col("suggested_outlets").desc(), F.col("total_score").desc(), F.col("product_id").asc()]
    return top_n_per_group(counted, by, order, n, "product_rank").select(*by, *TOP_METRIC_COLUMNS)


def top10_products_by_area(
    suggestions: DataFrame, products: DataFrame, sales_areas: DataFrame, n: int = 10
) -> DataFrame:
    """Top suggested products per area with the product and area names as stored."""
    top = top_suggested_products(suggestions, ["area_id"], n)
    return (
        top.join(products.select("product_id", "product_name"), "product_id", "left")
        .join(sales_areas.select("area_id", "area_name"), "area_id", "left")
        .select(
            "area_id", "product_id", "product_name", "area_name",
            "suggested_outlets", "total_score", "product_rank",
        )
    )


def suggestion_report(
    suggestions: DataFrame, outlets: DataFrame, products: DataFrame, sales_areas: DataFrame
) -> DataFrame:
    """Each suggestion with outlet, product and area labels copied as stored (one row per suggestion)."""
    outlet_labels = outlets.select("outlet_id", "outlet_code", "outlet_name", "channel", "latitude", "longitude")
    product_labels = products.select("product_id", "product_name", "brand", "category")
    area_labels = sales_areas.select("area_id", "area_code", "area_name", "zone")
    return (
        suggestions.join(outlet_labels, "outlet_id", "left")
        .join(product_labels, "product_id", "left")
        .join(area_labels, "area_id", "left")
        .select(
            *SUGGESTION_COLUMNS,
            "outlet_code", "outlet_name", "channel", "latitude", "longitude",
            "product_name", "brand", "category", "area_code", "area_name", "zone",
        )
    )


# Reference SQL (DuckDB) in the plain form: every area product is a candidate
# and bought ones are removed with NOT EXISTS, so it checks the candidate
# bound of ``suggest_products`` independently.
SUGGESTION_SQL_CTES = """,
area_ranking AS (
    SELECT area_id, product_id, score, area_sales,
           row_number() OVER (PARTITION BY area_id
                              ORDER BY score DESC, area_sales DESC, product_id)::INTEGER AS area_rank
    FROM (SELECT area_id, product_id, count(*)::BIGINT AS score,
                 sum(sales_amount)::DECIMAL(34,2) AS area_sales
          FROM purchases GROUP BY area_id, product_id)
),
eligible AS (
    SELECT outlet_id, area_id FROM outlets
    WHERE status = 'active' AND area_id IN (SELECT area_id FROM sales_areas)
),
suggestions AS (
    SELECT outlet_id, area_id, product_id, score, suggest_rank FROM (
        SELECT e.outlet_id, e.area_id, r.product_id, r.score,
               row_number() OVER (PARTITION BY e.outlet_id ORDER BY r.area_rank)::INTEGER AS suggest_rank
        FROM eligible e JOIN area_ranking r ON r.area_id = e.area_id
        WHERE NOT EXISTS (SELECT 1 FROM purchases p
                          WHERE p.outlet_id = e.outlet_id AND p.product_id = r.product_id))
    WHERE suggest_rank <= {n}
)"""


def suggestion_ctes(start: str = "2024-01-01 00:00:00", end: str = "2026-07-01 00:00:00", n: int = 10) -> str:
    from shelfwise.operators.purchases import purchase_ctes

    return "WITH " + purchase_ctes(start, end) + SUGGESTION_SQL_CTES.format(n=n)


AREA_RANKING_SQL = suggestion_ctes() + "\nSELECT * FROM area_ranking"
SUGGESTIONS_SQL = suggestion_ctes() + "\nSELECT * FROM suggestions"

TOP_SUGGESTED_SQL_TEMPLATE = """
SELECT {select_by}product_id, suggested_outlets, total_score, product_rank FROM (
    SELECT *, row_number() OVER ({partition}ORDER BY suggested_outlets DESC, total_score DESC,
                                 product_id)::INTEGER AS product_rank
    FROM (SELECT {select_by}product_id, count(*)::BIGINT AS suggested_outlets,
                 sum(score)::BIGINT AS total_score
          FROM {source} GROUP BY {group_by}product_id))
WHERE product_rank <= 10"""


def top_suggested_sql(by: str | None, source: str) -> str:
    return TOP_SUGGESTED_SQL_TEMPLATE.format(
        select_by=f"{by}, " if by else "",
        group_by=f"{by}, " if by else "",
        partition=f"PARTITION BY {by} " if by else "",
        source=source,
    )


TOP10_BY_AREA_SQL = (
    suggestion_ctes()
    + ",\ntop AS (" + top_suggested_sql("area_id", "suggestions") + ")\n"
    + """SELECT t.area_id, t.product_id, p.product_name, a.area_name, t.suggested_outlets,
       t.total_score, t.product_rank
FROM top t LEFT JOIN products p USING (product_id) LEFT JOIN sales_areas a USING (area_id)"""
)

SUGGESTION_REPORT_SQL = suggestion_ctes() + """
SELECT s.outlet_id, s.area_id, s.product_id, s.score, s.suggest_rank,
       o.outlet_code, o.outlet_name, o.channel, o.latitude, o.longitude,
       p.product_name, p.brand, p.category, a.area_code, a.area_name, a.zone
FROM suggestions s
LEFT JOIN outlets o USING (outlet_id)
LEFT JOIN products p USING (product_id)
LEFT JOIN sales_areas a ON a.area_id = s.area_id"""

TOP_BY_ZONE_SQL = (
    suggestion_ctes()
    + ",\nzoned AS (SELECT s.*, a.zone FROM suggestions s LEFT JOIN sales_areas a USING (area_id))\n"
    + top_suggested_sql("zone", "zoned")
)
TOP_OVERALL_SQL = suggestion_ctes() + "\n" + top_suggested_sql(None, "suggestions")
TOP_BY_CHANNEL_SQL = (
    suggestion_ctes()
    + """,
channelled AS (
    SELECT s.*, lower(trim(regexp_replace(o.channel, '\\s+', ' ', 'g'))) AS channel
    FROM suggestions s LEFT JOIN outlets o USING (outlet_id))
"""
    + top_suggested_sql("channel", "channelled")
)


def outlet_reps(current_invoices: DataFrame) -> DataFrame:
    """(outlet_id, rep_code): the rep on most of an outlet's current invoices; ties to the smallest code."""
    counted = (
        current_invoices.filter(F.col("rep_code").isNotNull() & F.col("outlet_id").isNotNull())
        .groupBy("outlet_id", "rep_code")
        .agg(F.count_distinct("invoice_id").alias("_invoices"))
    )
    w = Window.partitionBy("outlet_id").orderBy(F.col("_invoices").desc(), F.col("rep_code").asc())
    return counted.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select("outlet_id", "rep_code")
