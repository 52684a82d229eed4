"""Jobs that keep their result as versioned tables."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from shelfwise.plans import hygiene
from shelfwise.plans.release import Store
from shelfwise.sources.tables import load_table


def test_quarantined_and_clean_lines_are_stored_apart(spark, odd):
    store = Store(spark, f"t_{uuid.uuid4().hex[:8]}")
    lines, invoices, products = (load_table(spark, odd, n) for n in ("invoice_lines", "invoices", "products"))
    hygiene.store_line_split(store, lines, invoices, products, "v1")
    keys = lambda df: {tuple(r) for r in df.select("invoice_id", "line_no").collect()}
    bad, clean = keys(store.table("quarantined_lines", "v1")), keys(store.table("clean_lines", "v1"))
    assert bad and clean and not bad & clean
    assert bad | clean == keys(lines)
    assert store.table("quarantined_lines", "v1").where(F.col("reason").isNull()).isEmpty()
