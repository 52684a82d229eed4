"""Suggestions as they would have been at many past dates, from one pass over the purchases.

An outlet owns a product from its first purchase on, so one row per outlet and
product tells what it owned at every date.  An area's ranking at a date comes
from running sums of new buyers and sales.  Both are small beside the lines, and
neither is copied for each date; only the suggestions themselves are.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.ranking import check_n
from shelfwise.operators.purchases import zero_amount
from shelfwise.session import ship_package, written_once

OUTLETS_TOGETHER = 4096  # outlets of an area served by one task call
SUGGESTED = "date_no int, outlet_id bigint, area_id int, product_id bigint, score bigint, suggest_rank int"


def rankings_by_date(new_buyers: DataFrame, sales: DataFrame, dates: int) -> DataFrame:
    """(area_id, date_no, product_id, score, area_rank) at each date since a product's first purchase in the area."""
    changes = (
        new_buyers.withColumn("sales", F.lit(0).cast("decimal(34,2)"))
        .unionByName(sales.withColumn("buyers", F.lit(0).cast("bigint")))
        .groupBy("area_id", "product_id", "date_no").agg(F.sum("buyers").alias("buyers"), F.sum("sales").alias("sales"))
    )
    since = changes.groupBy("area_id", "product_id").agg(F.min("date_no").alias("first"))
    days = since.select("area_id", "product_id", F.explode(F.sequence("first", F.lit(dates - 1))).alias("date_no"))
    so_far = Window.partitionBy("area_id", "product_id").orderBy("date_no")
    order = [F.col("score").desc(), F.col("area_sales").desc(), F.col("product_id")]
    return (
        days.join(changes, ["area_id", "product_id", "date_no"], "left")
        .select("area_id", "product_id", "date_no", F.sum("buyers").over(so_far).alias("score"), F.sum("sales").over(so_far).alias("area_sales"))
        .withColumn("area_rank", F.row_number().over(Window.partitionBy("area_id", "date_no").orderBy(*order)))
        .drop("area_sales")
    )


def _picker(dates: int, n: int):
    """A function that gives each outlet of one area its first ``n`` products not owned yet, at all dates at once."""

    def pick(owned: pd.DataFrame, ranking: pd.DataFrame) -> pd.DataFrame:
        columns = [c.split()[0] for c in SUGGESTED.split(", ")]
        if owned.empty or ranking.empty:
            return pd.DataFrame(columns=columns)
        products, index = np.unique(ranking["product_id"].to_numpy(), return_inverse=True)
        at = ranking["date_no"].to_numpy(), ranking["area_rank"].to_numpy() - 1
        order = np.full((dates, len(products)), len(products))  # the last place stands for no product
        score = np.zeros((dates, len(products)), np.int64)
        order[at], score[at] = index, ranking["score"].to_numpy()
        days = np.arange(dates)[:, None]
        parts = []
        owned = owned.sort_values("outlet_id")
        outlets, starts = np.unique(owned["outlet_id"].to_numpy(), return_index=True)
        bought = owned["product_id"].notna().to_numpy()
        product = np.searchsorted(products, owned["product_id"].fillna(-1).to_numpy(np.int64))
        since = owned["first"].fillna(dates).to_numpy(np.int64)
        for outlet, a, b in zip(outlets, starts, [*starts[1:], len(owned)]):
            first = np.full(len(products) + 1, dates)
            first[-1] = -1
            has = slice(a, b) if bought[a] else slice(0)  # an outlet without purchases has one row without a product
            first[product[has]] = since[has]
            ranked = order[:, :n + b - a]  # what it owns can push its n products down no further
            free = first[ranked] > days
            place = np.cumsum(free, axis=1)
            day, rank = np.nonzero(free & (place <= n))
            parts.append((day, np.full(len(day), outlet), products[ranked[day, rank]], score[day, rank], place[day, rank]))
        day, outlet, product, points, place = map(np.concatenate, zip(*parts))
        return pd.DataFrame(dict(zip(columns, (day, outlet, owned["area_id"].iloc[0], product, points, place))))

    return pick


def suggestions_by_date(lines: DataFrame, eligible: DataFrame, dates: list[dt.date], n: int = 10) -> DataFrame:
    """(as_of, outlet_id, area_id, product_id, score, suggest_rank) for each date, from the purchase lines before it.

    For every date these are the rows of ``suggest_products`` over the lines
    dated before it, for the ``eligible`` outlets (outlet_id, area_id).
    """
    check_n(n)
    dates = sorted(set(dates))
    ship_package(lines.sparkSession)
    cutoffs: Column = F.array(*[F.lit(d.isoformat()).cast("date") for d in dates])
    day = F.to_date("invoice_ts")
    bought = written_once(
        lines.withColumn("date_no", F.size(F.filter(cutoffs, lambda c: c <= day))).where(F.col("date_no") < len(dates))
        .groupBy("outlet_id", "area_id", "product_id", "date_no")
        .agg(F.sum(F.coalesce("line_amount", zero_amount())).alias("sales")),
        "purchases-by-date",
    )
    owned = bought.groupBy("outlet_id", "area_id", "product_id").agg(F.min("date_no").alias("first"))
    new_buyers = owned.groupBy("area_id", "product_id", F.col("first").alias("date_no")).agg(F.count(F.lit(1)).alias("buyers"))
    sales = bought.groupBy("area_id", "product_id", "date_no").agg(F.sum("sales").cast("decimal(34,2)").alias("sales"))
    size = eligible.groupBy("area_id").count().agg(F.max("count").alias("outlets"), F.count("*").alias("areas")).first()
    blocks = max(1, -(-(size.outlets or 0) // OUTLETS_TOGETHER))
    tasks = max(1, size.areas * blocks)  # the groups are small in bytes but take time, so they are not merged
    outlets = eligible.join(owned.drop("area_id"), "outlet_id", "left").withColumn(
        "block", F.pmod(F.xxhash64("outlet_id"), F.lit(blocks)).cast("int")
    )
    ranking = rankings_by_date(new_buyers, sales, len(dates)).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    # Both sides come from the same rows; fresh names tell their columns apart.
    ranking = ranking.select([F.col(c).alias(c) for c in ranking.columns])
    groups = [side.repartition(tasks, "area_id", "block").groupBy("area_id", "block") for side in (outlets, ranking)]
    picked = groups[0].cogroup(groups[1]).applyInPandas(_picker(len(dates), n), SUGGESTED)
    return picked.select(
        F.element_at(cutoffs, F.col("date_no") + 1).alias("as_of"), "outlet_id", "area_id", "product_id", "score", "suggest_rank"
    )
