"""Jobs over the shipped test tables: DuckDB statements and whole-table invariants."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from feedlens.plans import ingest, refresh, subjects, warehouse
from feedlens.streaming import jobs as streams
from feedlens.plans.sql import statements

JOBS = {
    "rollup_marks": warehouse.rollup_marks,
    "queue_rejects": ingest.queue_rejects,
    "landing_rejects": ingest.landing_rejects,
    "staging_quarantine": warehouse.staging_quarantine,
    "redelivery_summary": warehouse.redelivery_summary,
    "fallback_time_report": warehouse.fallback_time_report,
    "daily_sentiment_full": warehouse.daily_sentiment_full,
    "build_daily_sentiment": warehouse.build_daily_sentiment,
    "recompute_daily_sentiment": warehouse.recompute_daily_sentiment,
    "late_rollup_rows": warehouse.late_rollup_rows,
    "hourly_publish_profile": warehouse.hourly_publish_profile,
    "build_source_sentiment": warehouse.build_source_sentiment,
    "build_overall_sentiment": warehouse.build_overall_sentiment,
    "named_source_sentiment": warehouse.named_source_sentiment,
    "source_name_sentiment": warehouse.source_name_sentiment,
    "weekday_sentiment": warehouse.weekday_sentiment,
    "publisher_daily_sentiment": warehouse.publisher_daily_sentiment,
    "build_entries": warehouse.build_entries,
    "build_articles": warehouse.build_articles,
    "build_dim_date": warehouse.build_dim_date,
    "build_article_events": warehouse.build_article_events,
    "build_article_features": warehouse.build_article_features,
    "land_messages": streams.land_messages,
    "load_landing": ingest.load_landing,
    "stream_landing": streams.stream_landing,
    "queue_to_daily": ingest.queue_to_daily,
    "landing_to_daily": ingest.landing_to_daily,
    "duplicate_event_keys": refresh.duplicate_event_keys,
    "batched_refresh_recompute": refresh.batched_refresh_recompute,
    "batched_refresh_append_above": refresh.batched_refresh_append_above,
    "audit_report": refresh.audit_report,
    "article_history": subjects.article_history,
    "trending_phrases": subjects.trending_phrases,
    "watchlist_alerts": subjects.watchlist_alerts,
}


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return float(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(sf001, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def test_articles_are_unique_per_link(spark, sf001):
    arts = warehouse.build_articles(spark, sf001)
    staged = warehouse.build_entries(spark, sf001)
    assert arts.count() == staged.select("link").distinct().count()
    assert arts.groupBy("link").count().where("count > 1").count() == 0


def test_daily_totals_cover_every_article(spark, sf001):
    daily = warehouse.daily_sentiment_full(spark, sf001)
    total = daily.agg(F.sum("total_count")).first()[0]
    assert total == warehouse.build_articles(spark, sf001).count()
    bad = daily.where(F.col("positive_count") + F.col("neutral_count") + F.col("negative_count") != F.col("total_count"))
    assert bad.count() == 0


def test_audit_reports_29_tests(spark, sf001):
    report = refresh.audit_report(spark, sf001).collect()
    assert len(report) == 29
    assert all(r.failures >= 0 for r in report)


def test_feed_paths_agree(spark, sf001):
    published = ingest.poll_new_entries(spark, sf001)
    messages = ingest.entry_messages(spark, sf001)
    assert published.count() == messages.count()
    seen = ingest.seen_links_after_poll(spark, sf001)
    assert seen.count() == seen.distinct().count()
