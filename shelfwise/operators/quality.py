"""Checks that a suggestion result must pass before publishing, and version comparison.

Each check is a single aggregate over stored tables, so checking never
collects rows: only the eight check rows reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECK_NAMES = [
    "not_empty", "no_null_keys", "unique_key", "known_outlet", "known_product",
    "not_already_bought", "rank_sequence", "area_matches",
]


def _one(df: DataFrame, name: str, violations) -> DataFrame:
    return df.agg(violations.cast("bigint").alias("violations")).select(
        F.lit(name).alias("check_name"), "violations"
    )


def _rows(df: DataFrame, name: str) -> DataFrame:
    return _one(df, name, F.count(F.lit(1)))


def check_suggestions(
    suggestions: DataFrame, purchases: DataFrame, outlets: DataFrame, products: DataFrame, n: int = 10
) -> DataFrame:
    """One row per check with its violation count and whether it passed; always all eight."""
    s = suggestions
    outlet_keys = outlets.select("outlet_id", F.col("area_id").alias("_outlet_area"))
    per_outlet = s.groupBy("outlet_id").agg(
        F.count(F.lit(1)).alias("k"),
        F.min("suggest_rank").alias("lo"),
        F.max("suggest_rank").alias("hi"),
        F.count_distinct("suggest_rank").alias("distinct_ranks"),
    )
    bad_sequence = ~(
        (F.col("lo") == 1) & (F.col("hi") == F.col("k")) & (F.col("distinct_ranks") == F.col("k"))
        & (F.col("k") <= n)
    )
    checks = [
        _one(s, "not_empty", F.when(F.count(F.lit(1)) == 0, 1).otherwise(0)),
        _one(
            s,
            "no_null_keys",
            F.count_if(F.col("outlet_id").isNull() | F.col("area_id").isNull() | F.col("product_id").isNull()),
        ),
        _rows(s.groupBy("outlet_id", "product_id").count().filter(F.col("count") > 1), "unique_key"),
        _rows(s.join(outlets.select("outlet_id"), "outlet_id", "left_anti"), "known_outlet"),
        _rows(s.join(products.select("product_id"), "product_id", "left_anti"), "known_product"),
        _rows(
            s.join(purchases.select("outlet_id", "product_id"), ["outlet_id", "product_id"], "left_semi"),
            "not_already_bought",
        ),
        _one(per_outlet, "rank_sequence", F.count_if(F.coalesce(bad_sequence, F.lit(True)))),
        _rows(
            s.join(outlet_keys, "outlet_id").filter(~F.col("area_id").eqNullSafe(F.col("_outlet_area"))),
            "area_matches",
        ),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.withColumn("passed", F.col("violations") == 0)


def compare_versions(old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Rows added, removed, changed or unchanged between two versions of a keyed result.

    Presence on a side is decided by a marker column carried through the full
    outer join, never by null values; keys and values compare null-safely.
    """
    keys, values = list(keys), list(values)
    o = old.select(*[F.col(k).alias(f"_ok_{k}") for k in keys], *[F.col(v).alias(f"old_{v}") for v in values],
                   F.lit(True).alias("_in_old"))
    nw = new.select(*[F.col(k).alias(f"_nk_{k}") for k in keys], *[F.col(v).alias(f"new_{v}") for v in values],
                    F.lit(True).alias("_in_new"))
    cond = None
    for k in keys:
        c = F.col(f"_ok_{k}").eqNullSafe(F.col(f"_nk_{k}"))
        cond = c if cond is None else cond & c
    joined = o.join(nw, cond, "full")
    differs = None
    for v in values:
        d = ~F.col(f"old_{v}").eqNullSafe(F.col(f"new_{v}"))
        differs = d if differs is None else differs | d
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    value_cols = []
    for v in values:
        value_cols += [f"old_{v}", f"new_{v}"]
    return joined.select(
        *[F.when(F.col("_in_old").isNotNull(), F.col(f"_ok_{k}")).otherwise(F.col(f"_nk_{k}")).alias(k) for k in keys],
        *value_cols,
        change.alias("change"),
    )
