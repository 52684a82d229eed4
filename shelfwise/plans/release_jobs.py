"""Release jobs over a source folder: refresh, publish, rollback, retention, backfill and export.

They store their tables in the catalog database ``DATABASE`` under the
session's SQL warehouse, and name each run's version afresh.  Library
callers pass their own ``Store`` and version names to the functions in
``shelfwise.plans.release``.
"""

from __future__ import annotations

import datetime as dt
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.timebounds import DEFAULT_START, as_date
from shelfwise.operators import outlets as O
from shelfwise.operators import purchases as P
from shelfwise.operators import suggestions as S
from shelfwise.operators.backfill import suggestions_by_date
from shelfwise.plans import release as R
from shelfwise.plans.journal import Journal
from shelfwise.plans.partitioned import PartitionFiles, current_runs
from shelfwise.plans.release import Store, new_version_name
from shelfwise.sources.tables import SourceTables

DATABASE = "shelfwise"
CUTOFF = "2026-01-01 00:00:00"


def _store(spark: SparkSession) -> Store:
    return Store(spark, DATABASE)


def refresh_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh under a new version and return the stored suggestions."""
    tables = SourceTables.load(spark, source_dir)
    return R.refresh_suggestions(_store(spark), tables, new_version_name())


def publish_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh a new version, publish it, and return what the stable top-10 view shows."""
    store = _store(spark)
    version = new_version_name()
    R.refresh_suggestions(store, SourceTables.load(spark, source_dir), version)
    return R.publish_reports(store, version)


def rollback_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a version cut at 2026-01-01, then a full one, then roll back to the first."""
    store = _store(spark)
    tables = SourceTables.load(spark, source_dir)
    earlier, later = new_version_name("a"), new_version_name("b")
    R.refresh_suggestions(store, tables, earlier, end=CUTOFF)
    R.publish_reports(store, earlier)
    R.refresh_suggestions(store, tables, later)
    R.publish_reports(store, later)
    return R.rollback_reports(store, earlier)


def merge_and_store_outlets(store: Store, tables: SourceTables, version: str) -> DataFrame:
    """Merge the outlet change feed into the snapshot and store the result as the version's master."""
    merged = O.merge_outlet_changes(tables.outlets, tables.outlet_changes)
    return store.write_once(merged, "outlet_master", version)


def refresh_and_publish_version(store: Store, tables: SourceTables, version: str) -> DataFrame:
    """Nightly run: merged master, refresh, checks, both reports; resumable at every step."""
    published = {r.version for r in store.published_versions().collect()}
    if version in published and store.view_target("top10_products_by_area") == version:
        return store.table("top10_products_by_area")
    master = merge_and_store_outlets(store, tables, version)
    if not store.is_complete(version):
        R.refresh_suggestions(store, tables.replace(outlets=master), version)
    return R.publish_reports(store, version)


def refresh_and_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nightly entry point over all six tables, under a new version."""
    tables = SourceTables.load(spark, source_dir, with_changes=True)
    return refresh_and_publish_version(_store(spark), tables, new_version_name())


def purge_old_versions(spark: SparkSession, source_dir: str, keep: int = 1) -> DataFrame:
    """Store three versions, publish the oldest, purge beyond the newest one; list what stayed and went."""
    store = _store(spark)
    tables = SourceTables.load(spark, source_dir)
    names = [new_version_name(p) for p in ("p", "q", "r")]
    for name, end in zip(names, ["2025-07-01", "2026-01-01", "2026-07-01"]):
        R.refresh_suggestions(store, tables, name, end=end)
    R.publish_reports(store, names[0])
    actions = R.purge_old_versions(store, keep)
    return actions.filter(F.col("version").isin(names))


# ---------------------------------------------------------------- monthly backfill

def month_starts(first, last) -> list[dt.date]:
    d, end, out = as_date(first).replace(day=1), as_date(last), []
    while d <= end:
        out.append(d)
        d = dt.date(d.year + d.month // 12, d.month % 12 + 1, 1)
    return out


BACKFILL = "outlet_id bigint, area_id int, product_id bigint, score bigint, suggest_rank int, as_of date"


def monthly_backfill(tables: SourceTables, as_of_dates: list[dt.date], start=DEFAULT_START, n: int = 10) -> DataFrame:
    """Suggestions as they would have been at each month start.

    Eligibility and areas come from the current outlet snapshot.
    """
    lines = P.purchase_lines(
        tables.invoices, tables.invoice_lines, tables.outlets, tables.sales_areas, tables.products, start, max(as_of_dates)
    )
    return suggestions_by_date(lines, S.eligible_outlets(tables.outlets, tables.sales_areas), as_of_dates, n)


def store_backfill(store: Store, result: DataFrame, months: list[dt.date], name: str = "suggestion_backfill") -> DataFrame:
    """Take the given months from ``result``, also those without rows there; returns all months stored so far.

    The files of other months stay as they are.
    """
    files = PartitionFiles(store.spark, f"{store.root}/{name}", BACKFILL, "as_of")
    journal = Journal(store.spark, f"{store.root}/{name}_runs")
    run = uuid.uuid4().hex
    filled = files.write(result.where(F.col("as_of").isin(months)), run)
    journal.append(f"run-{run}", run=run, months=[m.isoformat() for m in months], filled=filled)
    return files.read(current_runs(journal.entries("run-"), "months", "filled"))


def monthly_suggestion_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggestions at each month start from 2024-02-01 to 2026-07-01, stored by month.

    Every source folder has a history of its own, in which a later run replaces the months it computes.
    """
    months = month_starts("2024-02-01", "2026-07-01")
    name = f"suggestion_backfill_{zlib.crc32(source_dir.rstrip('/').encode()):08x}"
    stored = store_backfill(_store(spark), monthly_backfill(SourceTables.load(spark, source_dir), months), months, name)
    return stored.select("as_of", "outlet_id", "area_id", "product_id", "score", "suggest_rank")


# ---------------------------------------------------------------- export

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("outlet_id", T.LongType()),
        T.StructField("area_id", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("suggest_rank", T.IntegerType()),
        T.StructField("outlet_code", T.StringType()),
        T.StructField("outlet_name", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("zone", T.StringType()),
    ]
)

# CSV dialect of the export: UTF-8, RFC 4180 quoting (a quote is escaped by
# doubling), an unquoted empty field for null and a quoted empty field for "".
# On reading, the CSV parser hands an unquoted empty field over as the null
# marker and a quoted one as "", and Spark turns only the marker into null.
CSV_NULL_MARKER = "__shelfwise_null__"
CSV_COMMON = {"header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"'}
CSV_WRITE = {
    **CSV_COMMON, "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
CSV_READ = {**CSV_COMMON, "nullValue": CSV_NULL_MARKER, "emptyValue": "", "multiLine": "true"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def export_report(report: DataFrame, export_root: str) -> str:
    """Write the report as CSV, one folder per area_code, and make it the current export.

    Each export goes to a new run folder; a marker under ``_current`` then
    names it.  Readers take the newest marker, so a new export replaces the
    previous one as a whole and an unfinished export is never seen.
    """
    spark = report.sparkSession
    run = new_version_name("export_")
    target = f"{export_root.rstrip('/')}/{run}"
    # Rows of an area stay together, but an area too large for one task is split over several.
    writer = report.hint("rebalance", "area_code").write.partitionBy("area_code")
    for key, value in CSV_WRITE.items():
        writer = writer.option(key, value)
    writer.csv(target)
    fs, marker = _fs(spark, f"{export_root.rstrip('/')}/_current/{run}")
    fs.create(marker, False).close()
    return target


def current_export(spark: SparkSession, export_root: str) -> str:
    fs, marks = _fs(spark, f"{export_root.rstrip('/')}/_current")
    names = sorted(s.getPath().getName() for s in fs.listStatus(marks))
    if not names:
        raise FileNotFoundError(f"no export under {export_root}")
    return f"{export_root.rstrip('/')}/{names[-1]}"


def read_export(spark: SparkSession, export_root: str) -> DataFrame:
    reader = spark.read.schema(REPORT_SCHEMA)
    for key, value in CSV_READ.items():
        reader = reader.option(key, value)
    return reader.csv(current_export(spark, export_root)).select(*[f.name for f in REPORT_SCHEMA])


def export_report_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the default suggestion report under the warehouse and read the current export back."""
    from shelfwise.plans.core import suggestion_report

    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/exports/suggestion_report"
    export_report(suggestion_report(spark, source_dir), root)
    return read_export(spark, root)

