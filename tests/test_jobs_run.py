"""Every job runs on the smallest table set and returns its declared columns."""

from __future__ import annotations

import os

import pytest

from feedlens.plans import ingest, refresh, scoring, trends, warehouse
from feedlens.streaming import jobs as streams
from feedlens.streaming import refresh as stream_refresh

M = "positive_count neutral_count negative_count total_count positive_pct neutral_pct negative_pct"
DAILY = f"date {M}"
ENTRY = "title summary link published source"
PREDICTIONS = "event_id title summary source_id published_at predicted_label predicted_sentiment confidence"
DIM_SOURCE = "source_id source_name domain feed_url first_seen last_seen active_flag load_timestamp"
FEATURES = ("event_id title summary source_id date_key published_at load_timestamp title_word_count "
            "summary_word_count engagement_score published_hour")

JOBS = {
    warehouse.build_entries: "id link published_at source summary_html title load_timestamp",
    warehouse.build_articles: "id clean_id link published_at source summary title load_timestamp",
    warehouse.build_dim_source: DIM_SOURCE,
    warehouse.build_dim_date: "date_key full_date year month day quarter day_of_week is_weekend",
    warehouse.build_article_events: ("event_id source_id date_key link title summary published_at load_timestamp "
                                     "title_word_count summary_word_count"),
    warehouse.build_article_features: FEATURES,
    warehouse.score_article_sentiment: (FEATURES + " title_sentiment_score summary_sentiment_score "
                                        "title_sentiment_label summary_sentiment_label"),
    warehouse.daily_sentiment_full: DAILY,
    warehouse.build_daily_sentiment: DAILY,
    warehouse.recompute_daily_sentiment: DAILY,
    warehouse.build_source_sentiment: f"date source_id {M} date_source",
    warehouse.build_overall_sentiment: f"date source_id {M} date_source",
    warehouse.named_source_sentiment: f"date source_id source_name {M}",
    warehouse.source_name_sentiment: f"date source_name {M}",
    warehouse.late_rollup_rows: "date computed_total stored_total in_store",
    warehouse.rollup_marks: "table_name mark",
    warehouse.hourly_publish_profile: f"published_hour {M}",
    warehouse.weekday_sentiment: f"day_of_week is_weekend {M}",
    warehouse.publisher_calendar: "event_id published_local local_date_key local_hour",
    warehouse.publisher_daily_sentiment: DAILY,
    warehouse.staging_quarantine: "id load_timestamp reason",
    warehouse.redelivery_summary: "source messages distinct_links superseded edited",
    warehouse.fallback_time_report: "source load_date rows missing unreadable fallback_pct",
    refresh.audit_report: "table_name column_name rule failures",
    refresh.hourly_refresh: "step_no model status failures",
    refresh.batched_refresh_recompute: DAILY,
    refresh.batched_refresh_append_above: DAILY,
    refresh.duplicate_event_keys: "link events first_published_at last_published_at",
    refresh.stale_features: "event_id feature_title event_title feature_summary event_summary",
    scoring.score_article_predictions: PREDICTIONS,
    scoring.capped_predictions: PREDICTIONS,
    scoring.model_daily_sentiment: DAILY,
    scoring.scorer_agreement: "date articles agree agree_pct",
    ingest.parse_feed_polls: f"poll_id feed_url position {ENTRY}",
    ingest.feed_rejects: "poll_id feed_url http_status reason",
    ingest.poll_new_entries: f"poll_id position {ENTRY}",
    ingest.seen_links_after_poll: "link",
    ingest.entry_messages: "feed_url msg_id value",
    ingest.feed_health: "feed_url polls rejected entries new_entries source last_ok_at new_pct",
    ingest.feed_source_dim: DIM_SOURCE,
    ingest.queue_rejects: "msg_offset enqueued_at reason",
    ingest.load_landing: f"file_name id {ENTRY} load_timestamp",
    ingest.landing_rejects: "file_name written_at reason",
    ingest.landing_to_daily: DAILY,
    ingest.queue_to_daily: DAILY,
    ingest.feeds_to_daily: DAILY,
    streams.stream_first_seen: "link msg_offset",
    streams.stream_first_seen_horizon: "link msg_offset",
    streams.land_messages: f"ingest_date msg_id {ENTRY}",
    streams.stream_landing: f"file_name id {ENTRY} load_timestamp",
    streams.stream_ingest_feeds: "link poll_id title summary published source",
    stream_refresh.stream_refresh: DAILY,
    trends.source_load_latency: "source articles median_delay_minutes p95_delay_minutes late_articles late_pct",
    trends.rolling_source_sentiment: ("date source_id window_positive_count window_neutral_count "
                                      "window_negative_count window_total_count window_positive_pct "
                                      "window_neutral_pct window_negative_pct"),
}

TYPES = {
    "date": "date", "total_count": "bigint", "positive_pct": "decimal(5,2)", "published_at": "timestamp",
    "engagement_score": "decimal(16,6)", "date_key": "int", "published_local": "timestamp_ntz",
    "failures": "bigint", "step_no": "int", "position": "int", "predicted_label": "int", "confidence": "double",
}


@pytest.mark.parametrize("job", list(JOBS), ids=lambda f: f.__name__)
def test_job_columns(spark, sf0001, job):
    df = job(spark, sf0001)
    assert df.columns == JOBS[job].split()
    types = dict(df.dtypes)
    for col, want in TYPES.items():
        if col in types:
            assert types[col] == want, col
    assert df.count() >= 0
    assert os.path.isdir(sf0001)
