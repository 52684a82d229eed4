"""Keeping stored suggestions up to date from newly loaded invoice rows alone.

Invoices and lines arrive as loads, one per date of ``loaded_at``.  A run takes
the loads not taken before and finds the invoices they touch.  For these it
derives the purchase lines twice, with and without the new rows.  The
difference is added to the stored purchases, so a late line adds a purchase, a
void takes one back, and a repeated row changes nothing.  Only areas whose
purchases changed are ranked again and get new suggestions.

Purchases and suggestions are stored by area, each run in files of its own.  A journal entry closes each run: it names the loads taken and the
areas written.  An area's current rows are those of the last closed run that
wrote it.  A run that stopped half-way has no entry, so its rows are never read
and the next run takes the same loads again.  The entry carries the number of
the run, so of two runs that start from the same state only one can close.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.timebounds import DEFAULT_END, DEFAULT_START, as_date, ntz
from shelfwise.operators import purchases as P
from shelfwise.operators import suggestions as S
from shelfwise.plans.journal import Journal
from shelfwise.plans.partitioned import PartitionFiles, current_runs
from shelfwise.plans.release import Store, new_version_name
from shelfwise.plans.release_jobs import DATABASE
from shelfwise.session import written_once
from shelfwise.sources.tables import SourceTables

STATE_KEYS = ("outlet_id", "area_id", "product_id")
SCHEMAS = {
    "purchases": "outlet_id bigint, product_id bigint, lines bigint, sales_amount decimal(24,2), area_id int",
    "suggestions": "outlet_id bigint, product_id bigint, score bigint, suggest_rank int, area_id int",
}


def loaded_before(day: dt.date) -> Column:
    """Rows of the loads before ``day``; rows without a load time count as loaded first."""
    return F.col("loaded_at").isNull() | (F.col("loaded_at") < ntz(day))


class SuggestionState:
    """Stored purchases and suggestions of one name in a store, with the journal of the runs that wrote them."""

    def __init__(self, store: Store, name: str, n: int = 10, start=DEFAULT_START, end=DEFAULT_END):
        self.store, self.spark, self.n, self.start, self.end = store, store.spark, n, start, end
        self.files = {
            kind: PartitionFiles(store.spark, f"{store.root}/{name}_{kind}", schema, "area_id") for kind, schema in SCHEMAS.items()
        }
        self.journal = Journal(store.spark, f"{store.root}/{name}_runs")

    def runs(self) -> list[dict]:
        return self.journal.entries("run-")

    def taken_before(self) -> dt.date | None:
        """The day before which all loads are taken; None before the first run."""
        runs = self.runs()
        return dt.date.fromisoformat(runs[-1]["taken_before"]) if runs else None

    def current(self, kind: str, areas: list[int] | None = None) -> DataFrame:
        """The rows of the last closed run of each area; other partitions are not read."""
        last = current_runs(self.runs(), "areas", f"{kind}_in")
        return self.files[kind].read({a: run for a, run in last.items() if areas is None or int(a) in areas})

    def _lines(self, t: SourceTables, invoices: DataFrame, lines: DataFrame) -> DataFrame:
        """Number and value of the purchase lines of each outlet and product."""
        bought = P.purchase_lines(invoices, lines, t.outlets, t.sales_areas, t.products, self.start, self.end)
        return bought.groupBy(*STATE_KEYS).agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.coalesce("line_amount", P.zero_amount())).cast("decimal(24,2)").alias("sales_amount"),
        )

    def _changes(self, t: SourceTables, taken: dt.date, upto: dt.date) -> DataFrame:
        """What the loads from ``taken`` until before ``upto`` add to each outlet and product, or take away."""
        new = loaded_before(upto) & ~loaded_before(taken)
        loaded = t.invoices.where(new).select("invoice_id").union(t.invoice_lines.where(new).select("invoice_id"))
        touched = written_once(loaded.where("invoice_id IS NOT NULL").distinct(), "touched-invoices")
        span = touched.agg(F.min("invoice_id").alias("low"), F.max("invoice_id").alias("high")).first()
        # Ids rise with time, so the span lets the scans skip what is older than all touched invoices.
        known = F.col("invoice_id").between(span.low, span.high) & loaded_before(upto)
        invoices = written_once(t.invoices.where(known).join(touched, "invoice_id", "left_semi"), "their-headers")
        lines = written_once(t.invoice_lines.where(known).join(touched, "invoice_id", "left_semi"), "their-lines")
        old = self._lines(t, invoices.where(loaded_before(taken)), lines.where(loaded_before(taken)))
        negative = old.withColumns({"lines": -F.col("lines"), "sales_amount": -F.col("sales_amount")})
        return _summed(self._lines(t, invoices, lines).unionByName(negative)).where("lines <> 0 OR sales_amount <> 0")

    def refresh(self, tables: SourceTables, upto: dt.date) -> list[int]:
        """Take all loads before ``upto`` not taken yet; returns the areas that were written."""
        taken, number = self.taken_before(), len(self.runs())
        if taken is not None and taken >= upto:
            return []
        run = uuid.uuid4().hex
        if taken is None:
            purchases = self._lines(
                tables, tables.invoices.where(loaded_before(upto)), tables.invoice_lines.where(loaded_before(upto))
            )
            areas = [r.area_id for r in tables.sales_areas.select("area_id").distinct().collect()]
        else:
            changes = written_once(self._changes(tables, taken, upto), "purchase-changes")
            areas = [r.area_id for r in changes.select("area_id").distinct().collect()]
            purchases = _summed(self.current("purchases", areas).unionByName(changes)).where("lines > 0")
        filled: dict[str, list[str]] = {"purchases_in": [], "suggestions_in": []}
        if areas:
            filled["purchases_in"] = self.files["purchases"].write(purchases, run)
            stored = self.files["purchases"].read(dict.fromkeys(filled["purchases_in"], run))
            here = F.col("area_id").isin(areas)
            suggestions = S.suggest_products(
                stored, S.rank_area_products(stored), tables.outlets.where(here), tables.sales_areas, self.n
            )
            filled["suggestions_in"] = self.files["suggestions"].write(suggestions, run)
        self.journal.append(f"run-{number:08d}", run=run, taken_before=upto.isoformat(), areas=sorted(areas), **filled)
        return areas


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*STATE_KEYS).agg(
        F.sum("lines").alias("lines"), F.sum("sales_amount").cast("decimal(24,2)").alias("sales_amount")
    )


def last_load(tables: SourceTables) -> dt.date | None:
    """The newest date of ``loaded_at`` in invoices and lines."""
    both = tables.invoices.select("loaded_at").union(tables.invoice_lines.select("loaded_at"))
    return both.agg(F.to_date(F.max("loaded_at")).alias("day")).first().day


def catch_up(state: SuggestionState, tables: SourceTables, days: int) -> DataFrame:
    """Take all loads there are, at most ``days`` of them in a run; returns the stored suggestions."""
    last = last_load(tables)
    while last is not None and (taken := state.taken_before()) <= last:
        state.refresh(tables, min(taken + dt.timedelta(days), last + dt.timedelta(1)))
    return state.current("suggestions").select(*S.SUGGESTION_COLUMNS)


def incremental_suggestion_refresh(spark: SparkSession, source_dir: str, first="2026-06-01", days: int = 45) -> DataFrame:
    """Store suggestions as of the loads before June 2026, then bring them up to date load by load."""
    tables = SourceTables.load(spark, source_dir)
    state = SuggestionState(Store(spark, DATABASE), new_version_name("current_"))
    state.refresh(tables, as_date(first))
    return catch_up(state, tables, days)
