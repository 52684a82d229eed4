"""Versioned refresh, checked publishing, rollback and retention.

Storage model: every refresh writes its tables under a version name in a
catalog database, ``<table>_<version>``.  A version is only complete once
the append-only ``refresh_log`` records its ``complete`` step.  Reports
read two stable views, ``suggestion_report`` and ``top10_products_by_area``,
which publishing points at a checked version's report tables.

* Refresh refuses a version that is already complete, so a finished
  version is never altered.  A run stopped half-way is resumed: each step's
  table exists in the catalog only once its write committed, so the restart
  reuses finished steps and writes the rest.
* Publishing runs the suggestion checks first and refuses on any failure,
  before touching a view.  It writes both report tables before switching
  either view, then switches the suggestion view and the top-10 view, in
  that order.  Repeating it changes nothing.  Publishing an older complete
  version again is the rollback.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.timebounds import DEFAULT_END, DEFAULT_START
from shelfwise.operators import purchases as P
from shelfwise.operators import quality as Q
from shelfwise.operators import suggestions as S
from shelfwise.plans.journal import Journal
from shelfwise.sources.tables import SourceTables

DIMENSIONS = ("outlets", "products", "sales_areas")
REPORT_VIEWS = ("suggestion_report", "top10_products_by_area")


class VersionExistsError(RuntimeError):
    pass


class VersionNotFoundError(RuntimeError):
    pass


class PublishRefusedError(RuntimeError):
    def __init__(self, version: str, failed: list[tuple[str, int]]):
        super().__init__(f"version {version!r} failed checks: {failed}")
        self.version = version
        self.failed = failed


def new_version_name(prefix: str = "v") -> str:
    """A fresh version name: UTC time plus a random suffix."""
    return f"{prefix}{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}_{uuid.uuid4().hex[:8]}"


def _check_name(version: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_]+", version or ""):
        raise ValueError(f"version names use letters, digits and underscores only: {version!r}")
    return version


class Store:
    """Catalog database holding versioned tables, their logs and the stable views."""

    def __init__(self, spark: SparkSession, database: str, root: str | None = None):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
            raise ValueError(f"bad database name {database!r}")
        self.spark = spark
        self.database = database
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        self.root = (root or f"{warehouse}/{database}_versions").rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def name(self, table: str, version: str | None = None) -> str:
        return f"{self.database}.{table}_{_check_name(version)}" if version else f"{self.database}.{table}"

    def exists(self, table: str, version: str | None = None) -> bool:
        """Whether a version's table was committed, by this session or an earlier one.

        A catalog that does not outlive its session forgets the tables, so a
        table found only in the table log is registered again.
        """
        name = self.name(table, version)
        if self.spark.catalog.tableExists(name):
            return True
        known = self._journal("table_log").entries(f"{_check_name(version)}.{table}.") if version else []
        if not known or self._journal("refresh_log").entries(f"{version}.purged."):
            return False
        self.spark.catalog.createTable(name, path=known[-1]["location"], source="parquet")
        return True

    def table(self, table: str, version: str | None = None) -> DataFrame:
        self.exists(table, version)
        return self.spark.table(self.name(table, version))

    def write_once(self, df: DataFrame, table: str, version: str) -> DataFrame:
        """Write a version's table unless an earlier attempt already committed it; read it back.

        The catalog entry appears only after the data is committed, so an
        existing entry is a finished step.  Each attempt writes to a folder
        of its own under the store root, so files left by an attempt that
        never committed neither block the retry nor get overwritten.
        """
        if not self.exists(table, version):
            location = f"{self.root}/{table}_{_check_name(version)}/{uuid.uuid4().hex}"
            df.write.format("parquet").option("path", location).saveAsTable(self.name(table, version))
            self._log("table_log", version, table, location)
        return self.table(table, version)

    def _journal(self, log: str) -> Journal:
        """A log kept under the store root, which every later session can read."""
        return Journal(self.spark, f"{self.root}/_logs/{log}")

    def _log(self, log: str, version: str, step: str, location: str | None = None) -> None:
        self._journal(log).append(f"{version}.{step}.{uuid.uuid4().hex}", version=version, step=step, location=location)

    def log_refresh(self, version: str, step: str) -> None:
        self._log("refresh_log", version, step)

    def log_publish(self, version: str) -> None:
        self._log("publish_log", version, "published")

    def _logged(self, log: str, step: str) -> DataFrame:
        last = {e["version"]: e["logged_at"] for e in self._journal(log).entries("*.") if e["step"] == step}
        return self.spark.createDataFrame(list(last.items()), "version string, logged_at timestamp_ntz")

    def complete_versions(self) -> DataFrame:
        return self._logged("refresh_log", "complete").join(self._logged("refresh_log", "purged"), "version", "left_anti")

    def published_versions(self) -> DataFrame:
        return self._logged("publish_log", "published")

    def is_complete(self, version: str) -> bool:
        return self.complete_versions().filter(F.col("version") == version).limit(1).count() > 0

    def view_target(self, view: str) -> str | None:
        name = self.name(view)
        if not self.spark.catalog.tableExists(name):
            return None
        rows = self.spark.sql(f"SHOW CREATE TABLE {name}").collect()
        text = rows[0][0] if rows else ""
        found = re.search(rf"{view}_([A-Za-z0-9_]+)", text)
        return found.group(1) if found else None


def refresh_suggestions(
    store: Store,
    tables: SourceTables,
    version: str,
    start=DEFAULT_START,
    end=DEFAULT_END,
    n: int = 10,
) -> DataFrame:
    """Store dimensions, purchases and suggestions under ``version``; returns the stored suggestions.

    Purchases and suggestions are computed from the stored dimension copies
    and the stored purchase table, so every later check and report of the
    version sees exactly the rows this run used.
    """
    _check_name(version)
    if store.is_complete(version):
        raise VersionExistsError(f"version {version!r} already exists in {store.database}")
    dims = {name: store.write_once(getattr(tables, name), name, version) for name in DIMENSIONS}
    purchases = store.write_once(
        P.prepare_purchases(
            tables.invoices, tables.invoice_lines, dims["outlets"], dims["sales_areas"], dims["products"], start, end
        ),
        "purchases",
        version,
    )
    ranking = S.rank_area_products(purchases)
    suggestions = store.write_once(
        S.suggest_products(purchases, ranking, dims["outlets"], dims["sales_areas"], n), "suggestions", version
    )
    store.log_refresh(version, "complete")
    return suggestions


def check_version(store: Store, version: str, n: int = 10) -> DataFrame:
    return Q.check_suggestions(
        store.table("suggestions", version), store.table("purchases", version),
        store.table("outlets", version), store.table("products", version), n,
    )


def publish_reports(store: Store, version: str, n: int = 10) -> DataFrame:
    """Check a complete version and point the stable report views at its report tables."""
    _check_name(version)
    if not store.is_complete(version):
        raise VersionNotFoundError(f"version {version!r} is not a complete stored version")
    failed = [(r.check_name, r.violations) for r in check_version(store, version, n).collect() if not r.passed]
    if failed:
        raise PublishRefusedError(version, failed)
    suggestions = store.table("suggestions", version)
    dims = {name: store.table(name, version) for name in DIMENSIONS}
    store.write_once(
        S.suggestion_report(suggestions, dims["outlets"], dims["products"], dims["sales_areas"]),
        "suggestion_report", version,
    )
    store.write_once(
        S.top10_products_by_area(suggestions, dims["products"], dims["sales_areas"], n),
        "top10_products_by_area", version,
    )
    for view in REPORT_VIEWS:
        store.spark.sql(f"CREATE OR REPLACE VIEW {store.name(view)} AS SELECT * FROM {store.name(view, version)}")
    store.log_publish(version)
    return store.table("top10_products_by_area")


def rollback_reports(store: Store, version: str, n: int = 10) -> DataFrame:
    """Point the views back at an earlier published version, reusing its stored report tables."""
    _check_name(version)
    if not (store.exists("suggestion_report", version) and store.exists("top10_products_by_area", version)):
        raise VersionNotFoundError(f"version {version!r} has no stored report tables")
    return publish_reports(store, version, n)


def purge_old_versions(store: Store, keep: int) -> DataFrame:
    """Drop the tables of complete versions beyond the newest ``keep``, never a published one.

    Version tables are external, so dropping them removes them from the
    catalog and the logs and leaves their files to the storage retention
    policy.  Returns one row per complete version with ``kept`` or ``purged``.
    """
    if keep < 0:
        raise ValueError("keep must be >= 0")
    versions = store.complete_versions().orderBy(F.col("logged_at").desc(), F.col("version").desc()).collect()
    published = {r.version for r in store.published_versions().collect()}
    current = {store.view_target(v) for v in REPORT_VIEWS}
    actions = []
    for i, row in enumerate(versions):
        if i < keep or row.version in published or row.version in current:
            actions.append((row.version, "kept"))
            continue
        for table in (*DIMENSIONS, "purchases", "suggestions", "suggestion_report", "top10_products_by_area", "outlet_master"):
            store.spark.sql(f"DROP TABLE IF EXISTS {store.name(table, row.version)}")
        store.log_refresh(row.version, "purged")
        actions.append((row.version, "purged"))
    return store.spark.createDataFrame(actions, "version string, action string")
