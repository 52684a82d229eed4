"""Suggestions kept up to date load by load equal those of a full run after every load."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from fixtures import INVOICES_ROWS, LINES_ROWS, hand_tables
from pyspark.sql import functions as F

from shelfwise.operators import purchases as P
from shelfwise.operators import suggestions as S
from shelfwise.plans import core
from shelfwise.plans import incremental as I
from shelfwise.plans.journal import EntryExistsError
from shelfwise.plans.release import Store
from shelfwise.sources.schemas import INVOICE_LINES, INVOICES

DAYS = [dt.date(2025, 3, 4), dt.date(2025, 5, 3), dt.date(2025, 6, 3), dt.date(2025, 6, 21), dt.date(2025, 7, 2), dt.date(2026, 7, 2)]


@pytest.fixture()
def tables(spark):
    """Lines come with their header, but for two late ones, one before its header, and one without a load time."""
    loaded = {r[0]: r[9] for r in INVOICES_ROWS[::-1]} | {100: dt.datetime(2025, 6, 20, 12), 103: dt.datetime(2025, 1, 1), 101: None}
    lines = [(*r[:7], loaded.get(r[0], r[7])) for r in LINES_ROWS]
    late = (*INVOICES_ROWS[0][:9], dt.datetime(2025, 6, 20, 5), "again")  # a header delivered a second time
    return hand_tables(spark).replace(
        invoices=spark.createDataFrame([*INVOICES_ROWS, late], INVOICES),
        invoice_lines=spark.createDataFrame(lines, INVOICE_LINES),
    )


@pytest.fixture()
def state(spark):
    return I.SuggestionState(Store(spark, f"t_{uuid.uuid4().hex[:8]}"), "current", n=3)


def full_run(t, upto):
    """The suggestions computed anew from all rows loaded before a day."""
    before = F.col("loaded_at").isNull() | (F.col("loaded_at") < F.lit(upto.isoformat()).cast("timestamp_ntz"))
    bought = P.prepare_purchases(t.invoices.where(before), t.invoice_lines.where(before), t.outlets, t.sales_areas, t.products)
    return rows(S.suggest_products(bought, S.rank_area_products(bought), t.outlets, t.sales_areas, 3))


def rows(df):
    return sorted(map(tuple, df.select(*S.SUGGESTION_COLUMNS).collect()))


def test_equals_a_full_run_after_every_load(tables, state):
    seen = []
    for day in DAYS:
        state.refresh(tables, day)
        seen.append(rows(state.current("suggestions")))
        assert seen[-1] == full_run(tables, day), day
    assert len({str(s) for s in seen}) >= 4  # the loads do change something
    assert state.refresh(tables, DAYS[-1]) == []  # nothing is taken twice
    assert len(state.runs()) == len(DAYS)


def area_files(state) -> dict[int, str]:
    named = state.current("purchases").select("area_id", F.input_file_name().alias("file"))
    return {r.area_id: r.file for r in named.distinct().collect()}


def test_untouched_areas_keep_their_files(tables, state):
    state.refresh(tables, dt.date(2025, 4, 3))
    before = area_files(state)
    assert state.refresh(tables, dt.date(2025, 6, 22)) == [1]
    after = area_files(state)
    assert before.keys() == after.keys() == {1, 2}
    assert before[2] == after[2] and before[1] != after[1]


def test_a_stopped_run_is_taken_again(tables, state, monkeypatch):
    state.refresh(tables, DAYS[1])
    before = rows(state.current("suggestions"))

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(state.journal, "append", stop)
        with pytest.raises(KeyboardInterrupt):
            state.refresh(tables, DAYS[4])
    assert rows(state.current("suggestions")) == before and state.taken_before() == DAYS[1]
    state.refresh(tables, DAYS[4])
    assert rows(state.current("suggestions")) == full_run(tables, DAYS[4])


def test_of_two_runs_from_one_state_one_closes(tables, state, monkeypatch):
    state.refresh(tables, DAYS[0])
    other = I.SuggestionState(state.store, "current", n=3)
    known = other.runs()
    state.refresh(tables, DAYS[2])
    with monkeypatch.context() as m:
        m.setattr(other, "runs", lambda: known)
        with pytest.raises(EntryExistsError):
            other.refresh(tables, DAYS[2])
    assert rows(other.current("suggestions")) == full_run(tables, DAYS[2])


@pytest.mark.parametrize("dataset", ["sf0001", "odd"])
def test_catching_up_equals_a_full_run(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    assert rows(I.incremental_suggestion_refresh(spark, source)) == rows(core.suggest_products(spark, source))
