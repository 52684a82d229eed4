"""Analytics, co-purchase, sketch and model jobs over a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import analytics as A
from shelfwise.operators import baskets as B
from shelfwise.operators import graph as G
from shelfwise.operators import models as M
from shelfwise.operators import restatement, segments
from shelfwise.operators import sketches as K
from shelfwise.operators import suggestions as S
from shelfwise.plans.core import Inputs

CUTOFF = "2026-01-01 00:00:00"
QUARTER_END = "2026-04-01 00:00:00"


def outlet_purchase_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per outlet: how much, how widely and how recently it buys."""
    return A.outlet_purchase_summary(Inputs.read(spark, source_dir).purchase_lines)


def monthly_sales_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.monthly_sales_by_area(Inputs.read(spark, source_dir).purchase_lines)


def sales_rollup_zone_area_category(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs.read(spark, source_dir)
    return A.sales_rollup_zone_area_category(i.purchase_lines, i.tables.sales_areas, i.tables.products)


def rolling_90_day_outlet_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.rolling_90_day_outlet_sales(Inputs.read(spark, source_dir).purchase_lines)


def product_penetration_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs.read(spark, source_dir)
    return A.product_penetration_by_area(i.ranking, i.tables.outlets)


def category_share_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs.read(spark, source_dir)
    return A.category_share_by_zone(i.purchase_lines, i.tables.sales_areas, i.tables.products)


def area_whitespace_products(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs.read(spark, source_dir)
    return A.area_whitespace_products(i.shared_purchases, i.tables.sales_areas)


def outlets_without_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs.read(spark, source_dir)
    return A.outlets_without_purchases(i.tables.outlets, i.tables.sales_areas, i.shared_purchases)


def lapsed_outlets(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs.read(spark, source_dir)
    return A.lapsed_outlets(A.outlet_purchase_summary(i.purchase_lines), i.tables.outlets)


def suggestion_coverage_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs.read(spark, source_dir)
    return A.suggestion_coverage_by_area(i.suggestions, i.tables.outlets, i.tables.sales_areas)


def map_grid_outlet_density(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs.read(spark, source_dir)
    return A.map_grid_outlet_density(i.tables.outlets, i.suggestions)


def map_suggestion_points(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs.read(spark, source_dir)
    return A.map_suggestion_points(i.suggestions, i.tables.outlets, i.tables.products)


def suggestion_drift_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    new = Inputs.read(spark, source_dir)
    old = new.with_period(end=CUTOFF)
    t = new.tables
    return A.suggestion_drift_by_area(
        S.top_suggested_products(old.suggestions, ["area_id"]),
        S.top_suggested_products(new.suggestions, ["area_id"]),
        old.suggestions, new.suggestions,
    ).join(t.sales_areas.select("area_id"), "area_id", "left_semi")


def suggestion_hit_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs.read(spark, source_dir, end=CUTOFF)
    later = i.with_period(start=CUTOFF, end=QUARTER_END).purchase_lines
    return A.suggestion_hit_rate(i.suggestions, later)


def _converted_suggestions(i: Inputs) -> DataFrame:
    """Suggestions made at the cutoff, and whether they were bought in the quarter after it."""
    return segments.with_conversion(i.suggestions, i.with_period(start=CUTOFF, end=QUARTER_END).purchase_lines)


def suggestion_conversion_by_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often suggestions are bought in the next quarter, by their place in the list."""
    return segments.conversion_by_rank(_converted_suggestions(Inputs.read(spark, source_dir, end=CUTOFF)))


def rep_coverage_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each sales rep covers in an area: outlets, outlets with suggestions, suggestions converted."""
    i = Inputs.read(spark, source_dir, end=CUTOFF)
    reps = S.outlet_reps(i.current_invoices)
    return segments.rep_coverage(i.tables.outlets, i.tables.sales_areas, reps, _converted_suggestions(i))


def outlet_rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and value fifths of the buying outlets."""
    return segments.rfm_segments(outlet_purchase_summary(spark, source_dir))


def product_substitution_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products replaced by others of their category between the last two half-years."""
    i = Inputs.read(spark, source_dir)
    return segments.product_switches(i.purchase_lines, i.tables.products)


def monthly_sales_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late documents changed each area's sales after the month was closed."""
    t = Inputs.read(spark, source_dir).tables
    return restatement.monthly_sales_restatement(t.invoices, t.invoice_lines, t.outlets, t.sales_areas, t.products)


def reorder_interval_by_outlet_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.reorder_interval_by_outlet_product(Inputs.read(spark, source_dir).purchase_lines)


def product_adoption_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.product_adoption_by_month(Inputs.read(spark, source_dir).purchase_lines)


def return_rate_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs.read(spark, source_dir)
    t = i.tables
    return A.return_rate_by_product(t.invoices, t.invoice_lines, t.products, i.start, i.end)


def cohort_retention_by_first_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.cohort_retention_by_first_month(Inputs.read(spark, source_dir).purchase_lines)


# ---------------------------------------------------------------- co-purchase

def co_purchase_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.co_purchase_pairs(Inputs.read(spark, source_dir).shared_purchases)


def item_to_item_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.item_to_item(B.co_purchase_pairs(Inputs.read(spark, source_dir).shared_purchases))


def similar_outlets_jaccard(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.similar_outlets(Inputs.read(spark, source_dir).shared_purchases)


def _baskets(spark: SparkSession, source_dir: str):
    basket_df = B.baskets(Inputs.read(spark, source_dir).purchase_lines).checkpoint()
    total = basket_df.count()
    return basket_df, total, B.basket_min_count(total)


def frequent_basket_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwise.session import checkpoint_root

    checkpoint_root(spark)
    basket_df, _, min_count = _baskets(spark, source_dir)
    return B.frequent_itemsets(basket_df, min_count)


def association_rule_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    from shelfwise.session import checkpoint_root

    checkpoint_root(spark)
    basket_df, total, min_count = _baskets(spark, source_dir)
    return B.association_rules(B.frequent_itemsets(basket_df, min_count, max_size=2), total)


def product_copurchase_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    pairs = B.co_purchase_pairs(Inputs.read(spark, source_dir).shared_purchases)
    return G.weighted_pagerank(pairs, "product_a", "product_b", "shared_outlets").select(
        F.col("node").alias("product_id"), F.col("rank").alias("rank_score")
    )


def product_cluster_components(spark: SparkSession, source_dir: str) -> DataFrame:
    pairs = B.co_purchase_pairs(Inputs.read(spark, source_dir).shared_purchases).filter(F.col("jaccard") >= 0.3)
    return G.connected_components(pairs, "product_a", "product_b").select(
        F.col("node").alias("product_id"), F.col("component").alias("cluster_id"),
        F.col("component_size").alias("cluster_size"),
    )


def minhash_similar_outlets(spark: SparkSession, source_dir: str) -> DataFrame:
    return B.minhash_similar_outlets(Inputs.read(spark, source_dir).shared_purchases)


# ---------------------------------------------------------------- sketches

def approx_distinct_buyers_by_area_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.approx_distinct_buyers(Inputs.read(spark, source_dir).purchase_lines)


def approx_line_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs.read(spark, source_dir)
    return K.approx_line_amount_quantiles(i.purchase_lines, i.tables.products)


def approx_top_products_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.top_products_by_line_share(Inputs.read(spark, source_dir).purchase_lines)


def stratified_line_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return K.stratified_line_sample(Inputs.read(spark, source_dir).purchase_lines)


# ---------------------------------------------------------------- models

def als_product_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    i = Inputs.read(spark, source_dir, end=CUTOFF)
    return M.als_suggestions(i.shared_purchases, S.eligible_outlets(i.tables.outlets, i.tables.sales_areas))


def _lines_until(spark: SparkSession, source_dir: str, end: str) -> DataFrame:
    return Inputs.read(spark, source_dir, end=end).purchase_lines


def repurchase_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.repurchase_propensity(_lines_until(spark, source_dir, QUARTER_END), CUTOFF)


def lapse_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.lapse_risk(_lines_until(spark, source_dir, QUARTER_END), CUTOFF)
