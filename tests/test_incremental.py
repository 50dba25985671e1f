"""Write policies, data-quality checks and the Parquet store."""

from __future__ import annotations

import datetime as dt

from feedlens.operators import incremental as inc
from feedlens.operators import quality
from feedlens.session import scratch_path
from feedlens.sources.store import ParquetStore


def test_upsert_and_insert_new(spark):
    stored = spark.createDataFrame([("k1", "old"), ("k2", "old")], "k string, v string")
    incoming = spark.createDataFrame([("k1", "new"), ("k3", "new")], "k string, v string")
    assert sorted(map(tuple, inc.upsert(stored, incoming, "k").collect())) == [("k1", "new"), ("k2", "old"), ("k3", "new")]
    assert sorted(map(tuple, inc.insert_new(stored, incoming, "k").collect())) == [("k1", "old"), ("k2", "old"), ("k3", "new")]


def test_append_above_date(spark):
    stored = spark.createDataFrame([(dt.date(2025, 10, 6), 2)], "date date, total bigint")
    rows = spark.createDataFrame([(dt.date(2025, 10, 5), 1), (dt.date(2025, 10, 6), 3), (dt.date(2025, 10, 7), 1)],
                                 "date date, total bigint")
    got = sorted(map(tuple, inc.append_above(stored, rows, "date", inc.DATE_FLOOR).collect()))
    assert got == [(dt.date(2025, 10, 6), 2), (dt.date(2025, 10, 7), 1)]
    recomputed = sorted(map(tuple, inc.replace_keys(stored, rows, "date").collect()))
    assert recomputed == [(dt.date(2025, 10, 5), 1), (dt.date(2025, 10, 6), 3), (dt.date(2025, 10, 7), 1)]
    empty = spark.createDataFrame([], "date date, total bigint")
    assert inc.append_above(empty, rows, "date", inc.DATE_FLOOR).count() == 3


def test_append_above_text_key(spark):
    stored = spark.createDataFrame([("2025-10-06_m",)], "date_source string")
    rows = spark.createDataFrame([("2025-10-06_a",), ("2025-10-06_z",), ("2025-10-07_a",), (None,)], "date_source string")
    got = sorted(r[0] for r in inc.rows_above(rows, stored, "date_source", inc.DATE_SOURCE_FLOOR).collect())
    assert got == ["2025-10-06_z", "2025-10-07_a"]


def test_quality_checks(spark):
    child = spark.createDataFrame([("x",), ("x",), ("y",), (None,), (None,)], "k string")
    parent = spark.createDataFrame([("x",)], "k string")
    assert quality.not_null(child, "k").count() == 2
    assert [r.k for r in quality.unique(child, "k").collect()] == ["x"]
    assert [r.k for r in quality.relationship(child, "k", parent, "k").collect()] == ["y"]
    checks = [quality.Check("k", "not_null"), quality.Check("k", "unique"),
              quality.Check("k", "relationships", "p", "k")]
    report = {(r.column_name, r.rule): r.failures
              for r in quality.audit("t", child, {"p": parent}, checks).collect()}
    assert report == {("k", "not_null"): 2, ("k", "unique"): 1, ("k", "relationships"): 1}


def test_project_has_29_tests():
    assert sum(len(v) for v in quality.TESTS.values()) == 29


def test_store_upsert_rewrites_touched_days(spark):
    store = ParquetStore(spark, scratch_path(spark, "store-test"))
    def ts(d):
        return dt.datetime(2025, 10, d, 12, tzinfo=dt.timezone.utc)

    first = spark.createDataFrame([("a", ts(1), "v1"), ("b", ts(2), "v1")], "event_id string, published_at timestamp, v string")
    store.upsert("events", first, "event_id", "published_at")
    second = spark.createDataFrame([("b", ts(2), "v2"), ("c", ts(3), "v2")], "event_id string, published_at timestamp, v string")
    store.upsert("events", second, "event_id", "published_at")
    store.insert_new("features", first, "event_id", "published_at")
    store.insert_new("features", second, "event_id", "published_at")
    got = sorted((r.event_id, r.v) for r in store.read("events").collect())
    assert got == [("a", "v1"), ("b", "v2"), ("c", "v2")]
    feats = sorted((r.event_id, r.v) for r in store.read("features").collect())
    assert feats == [("a", "v1"), ("b", "v1"), ("c", "v2")]
    daily = spark.createDataFrame([(dt.date(2025, 10, 1), 1), (dt.date(2025, 10, 2), 1)], "date date, n int")
    store.replace_keys("daily", daily, "date")
    store.replace_keys("daily", spark.createDataFrame([(dt.date(2025, 10, 2), 5)], "date date, n int"), "date")
    assert sorted((r.date, r.n) for r in store.read("daily").collect()) == [(dt.date(2025, 10, 1), 1), (dt.date(2025, 10, 2), 5)]
    assert store.read("missing") is None
