"""Batched refresh replays against a brute-force loop over daily batches, and audited cycles."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedlens.operators import incremental as inc
from feedlens.operators import marts, rollups, sentiment
from feedlens.plans import refresh
from feedlens.plans.warehouse import Warehouse
from feedlens.session import scratch_path
from feedlens.sources.store import ParquetStore

UTC = dt.timezone.utc


def _msg(title, link, published, source="Alpha", summary=None):
    return json.dumps({"title": title, "summary": summary, "link": link, "published": published, "source": source})


def _load(day, hour):
    return dt.datetime(2025, 10, day, hour, tzinfo=UTC)


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(
        [("good", "0.6", None), ("bad", "-0.6", None), ("very", None, "1.5")],
        "word string, polarity string, intensity string",
    ).select("word", F.col("polarity").cast("decimal(4,3)").alias("polarity"),
             F.col("intensity").cast("decimal(4,3)").alias("intensity"))


@pytest.fixture(scope="module")
def staging(spark):
    rows = [
        # A link redelivered later with an edited title keeps one event (same publish time).
        ("1", _msg("good start", "https://a.example/1", "2025-10-01T08:00:00Z"), _load(1, 9)),
        ("2", _msg("bad start", "https://a.example/1", "2025-10-01T08:00:00Z"), _load(3, 9)),
        # Unreadable publish time: each redelivery falls back to its own load time.
        ("3", _msg("very good", "https://a.example/2", "yesterday"), _load(1, 10)),
        ("1", _msg("very good", "https://a.example/2", "yesterday"), _load(2, 10)),
        # A late article published before the latest stored day.
        ("4", _msg("bad news", "https://b.example/1", "2025-09-30T08:00:00Z", "Beta"), _load(3, 11)),
        ("5", _msg("plain", "https://b.example/2", "2025-10-02T08:00:00Z", "Beta"), _load(2, 11)),
        ("6", _msg("good", "https://b.example/3", "2025-10-04T08:00:00Z", "Beta"), _load(4, 11)),
        ("7", _msg("good", "https://b.example/4", "2025-10-03T08:00:00Z", "Beta"), _load(4, 12)),
        ("8", _msg(None, None, "2025-10-04T09:00:00Z", "Beta"), _load(4, 13)),
    ]
    return spark.createDataFrame(rows, "id string, rss_entry string, load_timestamp timestamp")


def _days(staging):
    return sorted({r[0] for r in staging.select(F.to_date("load_timestamp")).collect()})


def _brute_events(spark, staging):
    """Run one warehouse build per daily prefix and upsert its events in a dict."""
    store = {}
    for day in _days(staging):
        prefix = staging.where(F.to_date("load_timestamp") <= F.lit(day))
        for r in Warehouse(prefix).events.collect():
            store.setdefault(r.event_id, [None, None])
            if store[r.event_id][0] is None:
                store[r.event_id][0] = (day, r)
            store[r.event_id][1] = (day, r)
    return store


def test_replay_recompute_matches_batch_loop(spark, staging, lexicon):
    brute = _brute_events(spark, staging)
    schema = Warehouse(staging).events.schema
    final = spark.createDataFrame([v[1][1] for v in brute.values()], schema)
    expected = rollups.daily_sentiment(sentiment.article_sentiment(marts.article_features(final), lexicon))
    got = refresh.replay_recompute(staging, lexicon)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    events = {r.event_id: r for r in refresh.recompute_events(staging).collect()}
    assert {k: v[1][1].title for k, v in brute.items()} == {k: r.title for k, r in events.items()}
    assert sum(1 for r in events.values() if r.link == "https://a.example/2") == 2


def test_replay_append_above_matches_batch_loop(spark, staging, lexicon):
    brute = _brute_events(spark, staging)
    schema = Warehouse(staging).events.schema
    table = spark.createDataFrame([], rollups.daily_sentiment(
        sentiment.article_sentiment(marts.article_features(Warehouse(staging).events), lexicon)).schema)
    for day in _days(staging):
        stored = [v[0][1] for v in brute.values() if v[0][0] <= day]
        feats = marts.article_features(spark.createDataFrame(stored, schema))
        daily = rollups.daily_sentiment(sentiment.article_sentiment(feats, lexicon))
        table = spark.createDataFrame(inc.append_above(table, daily, "date", inc.DATE_FLOOR).collect(), table.schema)
    got = refresh.replay_append_above(staging, lexicon)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, table.collect()))


def test_refresh_cycle_writes_clean_data(spark, staging, lexicon):
    clean = staging.where(F.col("id") != "8")
    store = ParquetStore(spark, scratch_path(spark, "cycle"))
    report = {r.model: (r.status, r.failures) for r in refresh.refresh_cycle(spark, store, clean, lexicon).collect()}
    assert all(status == "written" for status, _ in report.values()), report
    assert store.read("daily_sentiment").count() > 0
    assert store.read("article_events").count() == Warehouse(clean).events.count()


def test_refresh_cycle_stops_at_first_failure(spark, staging, lexicon):
    store = ParquetStore(spark, scratch_path(spark, "cycle"))
    rows = refresh.refresh_cycle(spark, store, staging, lexicon).orderBy("step_no").collect()
    assert [r.status for r in rows] == ["written", "failed"] + ["skipped"] * 9
    assert rows[1].failures == 3  # NULL clean_id, link and title of the one bad article
    assert rows[2].failures is None
    assert store.read("articles") is None
