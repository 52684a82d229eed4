"""Suggestion jobs over a source folder: purchases, ranking, suggestions and their reports.

Each job takes a Spark session and the folder holding the raw tables and
returns a lazy DataFrame; nothing is collected.  ``Inputs`` reads every table
once with its declared schema and derives the shared stages lazily, so a job
that needs both purchases and suggestions plans them from one set of scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import tidy_channel
from shelfwise.functions.timebounds import DEFAULT_END, DEFAULT_START
from shelfwise.operators import purchases as P
from shelfwise.operators import quality as Q
from shelfwise.operators import suggestions as S
from shelfwise.operators.invoices import current_invoices
from shelfwise.session import checkpoint_root
from shelfwise.sources.tables import SourceTables, source_report


class Inputs:
    """Source tables plus lazily derived purchase lines, purchases, ranking and suggestions."""

    def __init__(self, tables: SourceTables, start=DEFAULT_START, end=DEFAULT_END, n: int = 10):
        self.tables = tables
        self.start, self.end, self.n = start, end, n

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str, with_changes: bool = False, **params) -> "Inputs":
        return cls(SourceTables.load(spark, source_dir, with_changes=with_changes), **params)

    def with_period(self, start=DEFAULT_START, end=DEFAULT_END) -> "Inputs":
        return Inputs(self.tables, start, end, self.n)

    @cached_property
    def current_invoices(self) -> DataFrame:
        return current_invoices(self.tables.invoices)

    @cached_property
    def purchase_lines(self) -> DataFrame:
        t = self.tables
        return P.purchase_lines(t.invoices, t.invoice_lines, t.outlets, t.sales_areas, t.products, self.start, self.end)

    @cached_property
    def purchases(self) -> DataFrame:
        return P.summarize_purchases(self.purchase_lines)

    @cached_property
    def shared_purchases(self) -> DataFrame:
        """The purchase summary materialised once, for plans that read it several times.

        Ranking, candidate bounds and exclusions each scan the summary with
        different columns, so Spark cannot reuse one exchange for them; a
        reliable checkpoint (far smaller than the lines) is read instead.
        """
        checkpoint_root(self.tables.invoices.sparkSession)
        return self.purchases.checkpoint()

    @cached_property
    def ranking(self) -> DataFrame:
        return S.rank_area_products(self.shared_purchases)

    @cached_property
    def suggestions(self) -> DataFrame:
        t = self.tables
        return S.suggest_products(self.shared_purchases, self.ranking, t.outlets, t.sales_areas, self.n)


def load_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """What arrived per raw table and whether its declared columns are present and typed as declared."""
    return source_report(spark, source_dir)


def current_invoice_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each invoice once, in its latest loaded state."""
    return Inputs.read(spark, source_dir).current_invoices


def prepare_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase summary per outlet and product over the whole invoice span."""
    return Inputs.read(spark, source_dir).purchases


def prepare_purchases_2025(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase summary for invoices of calendar year 2025 (end exclusive)."""
    return Inputs.read(spark, source_dir, start="2025-01-01 00:00:00", end="2026-01-01 00:00:00").purchases


def area_product_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each area's products ranked by how many of its outlets bought them."""
    return Inputs.read(spark, source_dir).ranking


def suggest_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to ten not-yet-bought popular products per active outlet."""
    return Inputs.read(spark, source_dir).suggestions


def suggestion_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggestions with outlet, product and area labels for the map report."""
    i = Inputs.read(spark, source_dir)
    t = i.tables
    return S.suggestion_report(i.suggestions, t.outlets, t.products, t.sales_areas)


def top10_products_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most widely suggested products in each area."""
    i = Inputs.read(spark, source_dir)
    return S.top10_products_by_area(i.suggestions, i.tables.products, i.tables.sales_areas)


def top_products_by_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most widely suggested products in each zone (a null zone is a group)."""
    i = Inputs.read(spark, source_dir)
    zoned = i.suggestions.join(i.tables.sales_areas.select("area_id", "zone"), "area_id", "left")
    return S.top_suggested_products(zoned, ["zone"])


def top_products_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most widely suggested products per trade channel, case and spacing variants merged."""
    i = Inputs.read(spark, source_dir)
    channels = i.tables.outlets.select("outlet_id", tidy_channel(F.col("channel")).alias("channel"))
    return S.top_suggested_products(i.suggestions.join(channels, "outlet_id", "left"), ["channel"])


def top_products_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most widely suggested products across all areas."""
    return S.top_suggested_products(Inputs.read(spark, source_dir).suggestions, [])


def top_products_by_rep(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most widely suggested products among each sales rep's outlets."""
    i = Inputs.read(spark, source_dir)
    reps = S.outlet_reps(i.current_invoices)
    return S.top_suggested_products(i.suggestions.join(reps, "outlet_id"), ["rep_code"])


def check_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data-quality violations of the default suggestion result."""
    i = Inputs.read(spark, source_dir)
    # The eight checks each scan the suggestions; materialise them once.
    suggestions = i.suggestions.checkpoint()
    return Q.check_suggestions(suggestions, i.shared_purchases, i.tables.outlets, i.tables.products, i.n)


def compare_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggestions added, removed or changed by the second half-year of 2026 data."""
    new = Inputs.read(spark, source_dir)
    old = new.with_period(end="2026-01-01 00:00:00")
    return Q.compare_versions(
        old.suggestions, new.suggestions, ["outlet_id", "product_id"], ["score", "suggest_rank"]
    ).select(
        "outlet_id", "product_id", "old_score", "new_score", "old_suggest_rank", "new_suggest_rank", "change"
    )
