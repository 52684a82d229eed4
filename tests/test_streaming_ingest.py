"""Streaming views and incremental intake end where the batch jobs end, and resume without double counting."""

from __future__ import annotations

from fixtures import hand_tables
from pyspark.sql import functions as F

from shelfwise.operators import invoices as I
from shelfwise.plans.ingest import InvoiceIntake


def _rows(df):
    return sorted(map(tuple, df.select(*sorted(df.columns)).collect()), key=str)


def _drop(df, folder, k, col):
    """Write the rows of drop ``k`` (split by month of ``col``) as one file."""
    df.filter(F.month(col) % 3 == k).coalesce(1).write.parquet(f"{folder}/drop={k}")


def test_intake_independent_of_chunking(spark, scratch_dir):
    t = hand_tables(spark)
    expected = _rows(
        I.distinct_lines(t.invoice_lines).select("invoice_id", "line_no", "product_id", "qty", "unit_price", "line_amount")
        .join(I.current_invoices(t.invoices).select("invoice_id", "outlet_id", "doc_type", "status", "invoice_ts"),
              "invoice_id")
    )
    whole = InvoiceIntake(spark, f"{scratch_dir}/whole").run_all(t.invoices, t.invoice_lines)
    assert _rows(whole) == expected
    stepwise = InvoiceIntake(spark, f"{scratch_dir}/steps")
    assert stepwise.run_once(t.invoices, t.invoice_lines, max_loads=3)
    # a new intake object over the same folder resumes where the last run stopped
    resumed = InvoiceIntake(spark, f"{scratch_dir}/steps").run_all(t.invoices, t.invoice_lines, max_loads=2)
    assert _rows(resumed) == expected
