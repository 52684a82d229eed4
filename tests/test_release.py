"""Versioned refresh, checked publishing, rollback and retention in a fresh warehouse database."""

from __future__ import annotations

import uuid

import pytest
from fixtures import hand_tables
from pyspark.sql import functions as F

from shelfwise.plans import release as R


@pytest.fixture()
def store(spark):
    return R.Store(spark, f"t_{uuid.uuid4().hex[:8]}")


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_refresh_round_trip_and_refusal(spark, store):
    t = hand_tables(spark)
    first = _rows(R.refresh_suggestions(store, t, "v1", n=2))
    assert first
    assert _rows(store.table("outlets", "v1")) == _rows(t.outlets)
    with pytest.raises(R.VersionExistsError):
        R.refresh_suggestions(store, t, "v1", n=2)
    assert _rows(store.table("suggestions", "v1")) == first


def test_resume_after_stop(spark, store):
    t = hand_tables(spark)
    # a stopped run: dimensions and purchases written, suggestions and completion missing
    for name in R.DIMENSIONS:
        store.write_once(getattr(t, name), name, "v2")
    resumed = _rows(R.refresh_suggestions(store, t, "v2", n=2))
    other = R.Store(spark, f"t_{uuid.uuid4().hex[:8]}")
    assert resumed == _rows(R.refresh_suggestions(other, t, "v2", n=2))


def test_publish_refuses_and_keeps_views(spark, store):
    t = hand_tables(spark)
    R.refresh_suggestions(store, t, "good", n=2)
    top_good = _rows(R.publish_reports(store, "good", n=2))
    R.refresh_suggestions(store, t, "bad", n=2)
    # corrupt the bad version: repeat a suggestion row
    bad = store.table("suggestions", "bad")
    bad.unionByName(bad.limit(1)).write.mode("overwrite").saveAsTable(store.name("suggestions", "bad2"))
    spark.sql(f"DROP TABLE {store.name('suggestions', 'bad')}")
    spark.table(store.name("suggestions", "bad2")).write.saveAsTable(store.name("suggestions", "bad"))
    with pytest.raises(R.PublishRefusedError):
        R.publish_reports(store, "bad", n=2)
    assert store.view_target("top10_products_by_area") == "good"
    assert _rows(store.table("top10_products_by_area")) == top_good
    # publishing again is harmless
    assert _rows(R.publish_reports(store, "good", n=2)) == top_good


def test_rollback_and_purge(spark, store):
    t = hand_tables(spark)
    R.refresh_suggestions(store, t, "a", end="2025-03-01", n=2)
    top_a = _rows(R.publish_reports(store, "a", n=2))
    R.refresh_suggestions(store, t, "b", n=2)
    R.publish_reports(store, "b", n=2)
    b_tables = _rows(store.table("top10_products_by_area", "b"))
    assert _rows(R.rollback_reports(store, "a", n=2)) == top_a
    assert store.view_target("suggestion_report") == "a"
    assert _rows(store.table("top10_products_by_area", "b")) == b_tables
    with pytest.raises(R.VersionNotFoundError):
        R.rollback_reports(store, "never", n=2)
    assert store.view_target("top10_products_by_area") == "a"
    R.refresh_suggestions(store, t, "c", n=2)
    R.refresh_suggestions(store, t, "d", n=2)
    actions = dict(map(tuple, R.purge_old_versions(store, keep=1).collect()))
    assert actions["a"] == "kept" and actions["b"] == "kept" and actions["d"] == "kept"
    assert actions["c"] == "purged" and not store.exists("suggestions", "c")
    assert store.complete_versions().filter(F.col("version") == "c").count() == 0


def test_versions_survive_a_new_catalog(spark, store):
    """A later session over the same warehouse publishes, rolls back and purges what an earlier one stored."""
    t = hand_tables(spark)
    for version in ("v1", "v2", "v3"):
        R.refresh_suggestions(store, t, version, n=2)
    first = _rows(R.publish_reports(store, "v1", n=2))
    spark.sql(f"DROP DATABASE {store.database} CASCADE")  # the catalog forgets; the files stay
    later = R.Store(spark, store.database)
    with pytest.raises(R.VersionExistsError):
        R.refresh_suggestions(later, t, "v2", n=2)
    R.publish_reports(later, "v2", n=2)
    assert later.view_target("top10_products_by_area") == "v2"
    assert _rows(R.rollback_reports(later, "v1", n=2)) == first
    R.refresh_suggestions(later, t, "v4", n=2)
    actions = {r.version: r.action for r in R.purge_old_versions(later, 1).collect()}
    assert actions == {"v1": "kept", "v2": "kept", "v3": "purged", "v4": "kept"}


def test_writers_at_once_lose_no_entry(spark, store):
    """Four threads log steps of their own and all try to add one shared entry."""
    from concurrent.futures import ThreadPoolExecutor

    from shelfwise.plans.journal import EntryExistsError, Journal

    shared = Journal(spark, f"{store.root}/_logs/shared")

    def write(writer: int) -> int:
        won = 0
        for i in range(10):
            store.log_refresh(f"w{writer}_{i}", "complete")
            try:
                shared.append(f"load-{i}", writer=writer)
                won += 1
            except EntryExistsError:
                pass
        return won

    with ThreadPoolExecutor(4) as pool:
        assert sum(pool.map(write, range(4))) == 10
    assert {r.version for r in store.complete_versions().collect()} == {f"w{w}_{i}" for w in range(4) for i in range(10)}
    assert [e["name"] for e in shared.entries("load-3")] == ["load-3"]
