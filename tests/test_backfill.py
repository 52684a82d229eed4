"""Suggestions at past month starts, and replacing one month of their history."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from fixtures import hand_tables
from pyspark.sql import functions as F

from shelfwise.operators import backfill
from shelfwise.plans import core
from shelfwise.plans import release_jobs as J
from shelfwise.plans.release import Store

COLUMNS = ["outlet_id", "area_id", "product_id", "score", "suggest_rank"]


@pytest.mark.parametrize("together", [4096, 3])
@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_each_month_equals_a_run_of_its_own(spark, request, monkeypatch, dataset, together):
    monkeypatch.setattr(backfill, "OUTLETS_TOGETHER", together)
    source = request.getfixturevalue(dataset)
    months = [dt.date(2024, 2, 1), dt.date(2025, 4, 1), dt.date(2026, 7, 1)]
    tables = core.SourceTables.load(spark, source)
    got: dict = {m: set() for m in months}
    for as_of, *row in J.monthly_backfill(tables, months).collect():
        got[as_of].add(tuple(row))
    for month in months:
        own = core.Inputs(tables, end=month).suggestions
        assert got[month] == set(map(tuple, own.select(COLUMNS).collect())), month
    assert got[months[-1]]


def files(stored) -> dict[dt.date, str]:
    return {r.as_of: r.file for r in stored.select("as_of", F.input_file_name().alias("file")).distinct().collect()}


def test_one_month_is_replaced_alone(spark):
    store = Store(spark, f"t_{uuid.uuid4().hex[:8]}")
    months = [dt.date(2025, 4, 1), dt.date(2025, 7, 1), dt.date(2025, 8, 1)]
    tables = hand_tables(spark)
    first = files(J.store_backfill(store, J.monthly_backfill(tables, months, n=2), months))
    assert set(first) == set(months)
    again = files(J.store_backfill(store, J.monthly_backfill(tables, months[1:2], n=1), months[1:2]))
    assert {m for m in months if first[m] != again[m]} == {months[1]}
    # Without invoices the last month has no suggestions any more, and its old ones go.
    empty = J.monthly_backfill(tables.replace(invoices=tables.invoices.limit(0)), months[2:])
    assert set(files(J.store_backfill(store, empty, months[2:]))) == set(months[:2])
