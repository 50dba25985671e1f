"""Physical plan shape: JVM-only expressions, broadcast lookups, pushed filters, bounded windows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.plans import ingest, refresh, scoring, warehouse
from feedlens.sources.tables import read_table


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    warehouse.daily_sentiment_full, warehouse.score_article_sentiment, warehouse.build_article_events,
    ingest.poll_new_entries, ingest.entry_messages, refresh.batched_refresh_recompute,
], ids=lambda f: f.__name__)
def test_no_python_evaluation_outside_the_classifier(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_classifier_runs_in_arrow_batches(spark, sf0001):
    assert "ArrowEvalPython" in _plan(scoring.model_daily_sentiment(spark, sf0001))


def test_event_fact_broadcasts_both_dimensions(spark, sf0001):
    plan = _plan(warehouse.build_article_events(spark, sf0001))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_load_time_filter_reaches_the_scan(spark, sf0001):
    staging = read_table(spark, sf0001, "rss_staging")
    cut = staging.where(F.col("load_timestamp") < F.lit(dt.datetime(2026, 10, 15, tzinfo=dt.timezone.utc)))
    plan = _plan(cut.select("id"))
    assert "PushedFilters: [IsNotNull(load_timestamp), LessThan(load_timestamp" in plan
    assert "ReadSchema: struct<id:string,load_timestamp:timestamp>" in plan


@pytest.mark.parametrize("job", [
    ingest.entry_messages, warehouse.daily_sentiment_full, warehouse.build_articles,
    ingest.poll_new_entries, refresh.batched_refresh_recompute,
], ids=lambda f: f.__name__)
def test_no_single_partition_exchange(spark, sf0001, job):
    """An unpartitioned window or a global sort would gather all rows into one task."""
    assert "SinglePartition" not in _plan(job(spark, sf0001))
