"""Ranking helpers shared by the top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_n(n: int) -> int:
    if not isinstance(n, int) or isinstance(n, bool) or n < 1:
        raise ValueError(f"n must be a positive integer, got {n!r}")
    return n


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Keep the first ``n`` rows of each group in the given total order, numbered from 1.

    With groups, ``row_number() <= n`` lets Spark apply a partial group limit
    before the shuffle.  Without groups, a distributed take-ordered runs
    instead of a single-partition window over all rows.
    """
    check_n(n)
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
