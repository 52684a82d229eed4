"""Data-quality jobs over the raw tables: duplicates, quarantine, reconciliation, orphans, outlet checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import invoices as I
from shelfwise.operators import outlets as O
from shelfwise.operators.invoices import current_invoices, distinct_lines
from shelfwise.plans.release import Store, new_version_name
from shelfwise.plans.release_jobs import DATABASE
from shelfwise.sources.tables import load_table


def dedupe_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per line key with the number of copies loaded."""
    return I.dedupe_invoice_lines(load_table(spark, source_dir, "invoice_lines"))


def store_line_split(
    store: Store, lines: DataFrame, invoices: DataFrame, products: DataFrame, version: str
) -> tuple[DataFrame, DataFrame]:
    """(quarantined line keys with reasons, clean distinct lines without them), each stored as the version's table."""
    bad = store.write_once(I.quarantine_invoice_lines(lines, invoices, products), "quarantined_lines", version)
    lines = distinct_lines(lines)
    same = lines["invoice_id"].eqNullSafe(bad["invoice_id"]) & lines["line_no"].eqNullSafe(bad["line_no"])
    return bad, store.write_once(lines.join(bad, same, "left_anti"), "clean_lines", version)


def quarantine_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line keys that cannot count as purchases, with the first reason found; they and the clean lines are stored."""
    lines, invoices, products = (load_table(spark, source_dir, n) for n in ("invoice_lines", "invoices", "products"))
    return store_line_split(Store(spark, DATABASE), lines, invoices, products, new_version_name())[0]


def reconcile_invoice_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current invoices whose header total disagrees with their lines."""
    return I.reconcile_invoice_totals(
        load_table(spark, source_dir, "invoices"), load_table(spark, source_dir, "invoice_lines")
    )


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load day: late header rows, placeholder dates and the longest delay."""
    return I.late_arrival_report(load_table(spark, source_dir, "invoices"))


def orphan_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of broken references between the raw tables, one row per check."""
    lines = distinct_lines(load_table(spark, source_dir, "invoice_lines"))
    invoices = load_table(spark, source_dir, "invoices")
    current = current_invoices(invoices)
    outlets = load_table(spark, source_dir, "outlets")
    changes = O.distinct_changes(load_table(spark, source_dir, "outlet_changes"))
    products = load_table(spark, source_dir, "products")
    areas = load_table(spark, source_dir, "sales_areas").select("area_id")
    known_outlets = outlets.select("outlet_id").unionByName(changes.select("outlet_id")).distinct()

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
            F.lit(name).alias("check_name"), "violations"
        )

    parts = [
        count(lines.join(invoices.select("invoice_id").distinct(), "invoice_id", "left_anti"), "line_without_invoice"),
        count(lines.filter(F.col("product_id").isNull()), "line_null_product"),
        count(
            lines.filter(F.col("product_id").isNotNull()).join(products.select("product_id"), "product_id", "left_anti"),
            "line_unknown_product",
        ),
        count(current.filter(F.col("outlet_id").isNull()), "invoice_null_outlet"),
        count(
            current.filter(F.col("outlet_id").isNotNull()).join(known_outlets, "outlet_id", "left_anti"),
            "invoice_unknown_outlet",
        ),
        count(outlets.filter(F.col("area_id").isNotNull()).join(areas, "area_id", "left_anti"), "outlet_unknown_area"),
        count(changes.filter(F.col("area_id").isNotNull()).join(areas, "area_id", "left_anti"), "change_unknown_area"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_outlets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outlets that cannot be placed in an area or on the map."""
    return O.validate_outlets(load_table(spark, source_dir, "outlets"), load_table(spark, source_dir, "sales_areas"))


def normalize_outlet_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every outlet with its normalised name key."""
    return O.normalize_outlet_names(load_table(spark, source_dir, "outlets"))


def clean_outlet_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outlet master with tidy text and unusable areas and points nulled."""
    return O.clean_outlet_master(load_table(spark, source_dir, "outlets"), load_table(spark, source_dir, "sales_areas"))
