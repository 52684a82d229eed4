"""Reading the raw tables with their declared schemas.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``.
``load_table`` compares the file's own schema (read from the Parquet footers,
no data scan) with the declared one and refuses to go on when a declared
column is absent or typed differently, naming the table and the column.  The
data is then read with the declared schema, so later stages never depend on
what a writer happened to infer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import deal_by_size, ship_package
from shelfwise.sources.schemas import DECLARED


class MissingColumnError(ValueError):
    """A declared column is missing from a source table."""

    def __init__(self, table: str, column: str):
        super().__init__(f"table {table!r} is missing required column {column!r}")
        self.table = table
        self.column = column


class ColumnTypeError(ValueError):
    """A declared column arrived with another type."""

    def __init__(self, table: str, column: str, expected: T.DataType, found: T.DataType):
        super().__init__(
            f"table {table!r} column {column!r} has type {found.simpleString()}, "
            f"declared {expected.simpleString()}"
        )
        self.table = table
        self.column = column


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class SchemaCheck:
    table: str
    missing: list[str]
    mismatched: list[str]

    @property
    def ok(self) -> bool:
        return not self.missing and not self.mismatched


def check_schema(spark: SparkSession, source_dir: str, name: str) -> SchemaCheck:
    """Compare a table's file schema with its declared schema (footers only)."""
    declared = DECLARED[name]
    found = {f.name: f.dataType for f in spark.read.parquet(table_path(source_dir, name)).schema}
    missing = [f.name for f in declared if f.name not in found]
    mismatched = [f.name for f in declared if f.name in found and found[f.name] != f.dataType]
    return SchemaCheck(name, missing, mismatched)


def load_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema, failing on a missing or retyped column."""
    ship_package(spark)
    check = check_schema(spark, source_dir, name)
    if check.missing:
        raise MissingColumnError(name, check.missing[0])
    if check.mismatched:
        col = check.mismatched[0]
        found = spark.read.parquet(table_path(source_dir, name)).schema[col].dataType
        raise ColumnTypeError(name, col, DECLARED[name][col].dataType, found)
    deal_by_size(spark, table_path(source_dir, name))
    return spark.read.schema(DECLARED[name]).parquet(table_path(source_dir, name))


@dataclass
class SourceTables:
    """The raw tables of one delivery, each read with its declared schema."""

    sales_areas: DataFrame
    products: DataFrame
    outlets: DataFrame
    invoices: DataFrame
    invoice_lines: DataFrame
    outlet_changes: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, source_dir: str, with_changes: bool = False) -> "SourceTables":
        return cls(
            sales_areas=load_table(spark, source_dir, "sales_areas"),
            products=load_table(spark, source_dir, "products"),
            outlets=load_table(spark, source_dir, "outlets"),
            invoices=load_table(spark, source_dir, "invoices"),
            invoice_lines=load_table(spark, source_dir, "invoice_lines"),
            outlet_changes=load_table(spark, source_dir, "outlet_changes") if with_changes else None,
        )

    def replace(self, **tables: DataFrame) -> "SourceTables":
        values = dict(self.__dict__)
        values.update(tables)
        return SourceTables(**values)


SOURCE_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
        T.StructField("missing_columns", T.ArrayType(T.StringType(), False), False),
        T.StructField("type_mismatches", T.ArrayType(T.StringType(), False), False),
        T.StructField("ok", T.BooleanType(), False),
    ]
)


def source_report(spark: SparkSession, source_dir: str, names: list[str] | None = None) -> DataFrame:
    """One row per raw table: rows read, missing and retyped columns, and whether all is well.

    The column checks come from the Parquet footers; the row counts are one
    distributed count per table, combined into a single result.
    """
    parts = []
    for name in names or list(DECLARED):
        check = check_schema(spark, source_dir, name)
        counted = spark.read.parquet(table_path(source_dir, name)).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            counted.select(
                F.lit(name).alias("table_name"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.array(*[F.lit(c) for c in check.missing]).cast("array<string>").alias("missing_columns"),
                F.array(*[F.lit(c) for c in check.mismatched]).cast("array<string>").alias("type_mismatches"),
                F.lit(check.ok).alias("ok"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
