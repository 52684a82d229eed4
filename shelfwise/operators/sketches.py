"""Approximate and sampled views of purchase lines.

Estimates use Spark's mergeable sketches: HyperLogLog++ for distinct buyers
and Greenwald-Khanna for quantiles.  Both run as partial aggregates, so each
task keeps a small fixed-size summary per group and only summaries are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_buyers(purchase_lines: DataFrame, log_buckets: int = 13) -> DataFrame:
    """Estimated distinct buying outlets per (area, product), one HyperLogLog sketch per group.

    The sketch lists the hashes themselves while there are few, so small counts are exact.
    """
    return purchase_lines.groupBy("area_id", "product_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("outlet_id", log_buckets)).cast("bigint").alias("approx_buyers")
    )


def approx_line_amount_quantiles(
    purchase_lines: DataFrame, products: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Exact line count and approximate quantiles of line value per product category.

    The rank error of each quantile is at most ``lines / accuracy``.
    """
    valued = purchase_lines.filter(F.col("line_amount").isNotNull()).join(
        products.select("product_id", "category"), "product_id"
    )
    q = F.percentile_approx(F.col("line_amount").cast("double"), list(quantiles), accuracy)
    names = ["p" + str(round(x * 100)) for x in quantiles]
    return (
        valued.groupBy("category")
        .agg(F.count(F.lit(1)).cast("bigint").alias("lines"), q.alias("_q"))
        .select("category", "lines", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )


def top_products_by_line_share(purchase_lines: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Products holding at least ``min_share`` of an area's purchase lines.

    The per-(area, product) count is a partial hash aggregate whose state per
    task is bounded by areas x catalogue, so one pass with bounded memory
    gives exact counts; the estimate reported is that count.
    """
    counts = purchase_lines.groupBy("area_id", "product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    area_total = F.sum("est_lines").over(Window.partitionBy("area_id"))
    return (
        counts.withColumn("_area_lines", area_total)
        .filter(F.col("est_lines") >= F.lit(min_share) * F.col("_area_lines"))
        .select("area_id", "product_id", F.col("est_lines").cast("bigint"))
    )


def bernoulli_sample(df: DataFrame, keys: list[str], fraction: float, seed: int = 17) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the row key and the seed, so the sample does not
    depend on partitioning or input order, and a re-run keeps the same rows.
    """
    buckets = 1 << 30
    u = F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.lit(seed)), F.lit(buckets)) / F.lit(float(buckets))
    return df.filter(u < F.lit(fraction))


def stratified_line_sample(purchase_lines: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A ``fraction`` sample of purchase lines, drawn independently per line, hence per area."""
    return bernoulli_sample(purchase_lines, ["invoice_id", "line_no"], fraction, seed).select(
        "invoice_id", "line_no", "area_id", "outlet_id", "product_id", "qty", "line_amount"
    )
