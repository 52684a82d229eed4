"""Incremental intake of nightly invoice loads into clean current tables.

A load is every header and line row whose load time falls on one day.  Each
run takes the next loads in day order (all pending ones, or at most
``max_loads``) and, per run ``k``:

1. upserts the loads' header versions into the current headers (the newest
   load wins; a 'void' wins a tie);
2. takes line keys not seen before, once each, and attaches those whose
   header is known; the others wait in ``pending`` until their header arrives;
3. rebuilds the clean rows of invoices whose header changed in this run;
4. records the run and the last load day taken, last of all.

Every table is a ``VersionedTable`` committed under the run number, and
each run reads its inputs as of run ``k - 1``.  A run stopped after some
commits but before the progress record redoes run ``k``: commits already
made are reused, and they hold exactly what the rerun would write.  The
final tables do not depend on how the loads were split into runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.invoices import current_invoices, distinct_lines
from shelfwise.streaming.jobs import HEADER_SCHEMA, LINE_SCHEMA
from shelfwise.streaming.state import VersionedTable

CLEAN_COLUMNS = [
    "invoice_id", "line_no", "product_id", "qty", "unit_price", "line_amount",
    "outlet_id", "doc_type", "status", "invoice_ts",
]
CLEAN_SCHEMA = (
    "invoice_id bigint, line_no int, product_id bigint, qty int, unit_price decimal(12,2), "
    "line_amount decimal(14,2), outlet_id bigint, doc_type string, status string, invoice_ts timestamp_ntz"
)
PROGRESS_SCHEMA = "run bigint, last_load_date date"


class InvoiceIntake:
    def __init__(self, spark: SparkSession, state_root: str):
        root = state_root.rstrip("/")
        self.spark = spark
        self.headers = VersionedTable(spark, f"{root}/headers", HEADER_SCHEMA)
        self.pending = VersionedTable(spark, f"{root}/pending_lines", LINE_SCHEMA)
        self.clean = VersionedTable(spark, f"{root}/clean_lines", CLEAN_SCHEMA)
        self.progress = VersionedTable(spark, f"{root}/progress", PROGRESS_SCHEMA)

    def last_run(self) -> tuple[int, dt.date | None]:
        rows = self.progress.current().collect()
        if not rows:
            return 0, None
        return int(rows[0].run), rows[0].last_load_date

    def run_once(self, invoices: DataFrame, lines: DataFrame, max_loads: int | None = None) -> bool:
        """Take the next loads; returns False when there was nothing left to take."""
        run, last = self.last_run()
        after = (F.to_date("loaded_at") > F.lit(str(last)).cast("date")) if last else F.lit(True)
        days = (
            invoices.select(F.to_date("loaded_at").alias("d")).unionByName(lines.select(F.to_date("loaded_at").alias("d")))
            .filter(F.col("d") > F.lit(str(last)).cast("date") if last else F.lit(True))
            .distinct().orderBy("d")
        )
        taken = (days.limit(max_loads) if max_loads else days).agg(F.max("d").alias("upto")).first().upto
        if taken is None:
            return False
        k = run + 1
        upto = F.lit(str(taken)).cast("date")
        new_headers = invoices.filter(after & (F.to_date("loaded_at") <= upto))
        new_lines = lines.filter(after & (F.to_date("loaded_at") <= upto))

        headers = current_invoices(self.headers.as_of(run).unionByName(new_headers))
        self.headers.commit(headers, k)
        headers = self.headers.as_of(k)

        clean_before = self.clean.as_of(run)
        seen = clean_before.select("invoice_id", "line_no").unionByName(
            self.pending.as_of(run).select("invoice_id", "line_no")
        )
        fresh = distinct_lines(new_lines).join(seen, ["invoice_id", "line_no"], "left_anti")
        pool = self.pending.as_of(run).unionByName(fresh)
        known = headers.select("invoice_id")
        self.pending.commit(pool.join(known, "invoice_id", "left_anti"), k)

        changed = new_headers.select("invoice_id").distinct()
        header_cols = headers.select("invoice_id", "outlet_id", "doc_type", "status", "invoice_ts")
        line_cols = ["invoice_id", "line_no", "product_id", "qty", "unit_price", "line_amount"]
        unchanged = clean_before.join(changed, "invoice_id", "left_anti")
        redo = (
            clean_before.join(changed, "invoice_id", "left_semi").select(*line_cols)
            .unionByName(pool.join(known, "invoice_id", "left_semi").select(*line_cols))
            .join(header_cols, "invoice_id")
            .select(*CLEAN_COLUMNS)
        )
        self.clean.commit(unchanged.unionByName(redo), k)
        progress = self.spark.createDataFrame([(k, taken)], PROGRESS_SCHEMA)
        self.progress.commit(progress, k)
        return True

    def run_all(self, invoices: DataFrame, lines: DataFrame, max_loads: int | None = None) -> DataFrame:
        while self.run_once(invoices, lines, max_loads):
            pass
        return self.clean.current()


def ingest_invoice_loads(spark: SparkSession, source_dir: str, runs: int = 4) -> DataFrame:
    """Take all nightly loads in about ``runs`` incremental runs; return the clean line table."""
    from shelfwise.plans.release import new_version_name
    from shelfwise.session import checkpoint_root
    from shelfwise.sources.tables import load_table

    invoices = load_table(spark, source_dir, "invoices")
    lines = load_table(spark, source_dir, "invoice_lines")
    days = invoices.select(F.to_date("loaded_at").alias("d")).unionByName(
        lines.select(F.to_date("loaded_at").alias("d"))
    ).agg(F.count_distinct("d").alias("n")).first().n
    root = f"{checkpoint_root(spark).rstrip('/')}/intake/{new_version_name('run_')}"
    return InvoiceIntake(spark, root).run_all(invoices, lines, max_loads=max(1, -(-days // runs)))
