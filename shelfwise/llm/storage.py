"""Intermediate results kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import checkpoint_root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run, in the shared checkpoint folder that every executor sees."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the shared folder and read back.

    This cuts the lineage, so a lost executor costs one stage at most.  It also
    gives the planner real sizes, and drops the old partitioning, so that both
    sides of a later join are shuffled and skewed keys can be split.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
