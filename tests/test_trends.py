"""Delivery latency and trailing per-source shares against brute force."""

from __future__ import annotations

import datetime as dt
import statistics
from decimal import Decimal

import pytest

from feedlens.plans import ingest, trends
from feedlens.plans.warehouse import hourly_publish_profile

UTC = dt.timezone.utc


def test_rolling_shares_sum_trailing_days(spark):
    rows = [(dt.date(2025, 10, d), s, p, 0, n, p + n) for d, s, p, n in
            [(1, "a", 1, 0), (3, "a", 0, 2), (8, "a", 1, 1), (9, "a", 0, 0), (1, "b", 2, 0), (2, None, 1, 1)]]
    df = spark.createDataFrame(rows, "date date, source_id string, positive_count bigint, neutral_count bigint, "
                                     "negative_count bigint, total_count bigint")
    got = {(r.date, r.source_id): (r.window_positive_count, r.window_total_count, r.window_positive_pct)
           for r in trends.rolling_shares(df).collect()}
    for (day, src), (pos, total, share) in got.items():
        window = [r for r in rows if r[1] == src and 0 <= (day - r[0]).days < trends.ROLLING_DAYS]
        assert pos == sum(r[2] for r in window)
        assert total == sum(r[5] for r in window)
        want = (Decimal(100) * pos / total).quantize(Decimal("0.01")) if total else Decimal("0.00")
        assert share == want
    assert got[(dt.date(2025, 10, 8), "a")][:2] == (1, 4)
    assert got[(dt.date(2025, 10, 9), "a")][:2] == (1, 4)
    assert got[(dt.date(2025, 10, 3), "a")][:2] == (1, 3)


def test_load_latency_uses_first_copy(spark):
    def at(h, m=0):
        return dt.datetime(2025, 10, 6, h, m, tzinfo=UTC)

    rows = [("l1", "S", at(8), at(9)), ("l1", "S", at(8), at(12)), ("l2", "S", at(8), at(8, 30)),
            ("l3", "S", at(9), at(9)), ("l4", "T", at(0), at(0) + dt.timedelta(days=2))]
    df = spark.createDataFrame(rows, "link string, source string, published_at timestamp, load_timestamp timestamp")
    got = {r.source: r for r in trends.load_latency(df).collect()}
    assert got["S"].articles == 2 and got["S"].late_articles == 0
    assert got["S"].median_delay_minutes == pytest.approx(30.0)
    assert got["S"].p95_delay_minutes == pytest.approx(60.0)
    assert got["T"].late_articles == 1 and got["T"].late_pct == Decimal("100.00")


def test_keywords_count_once_per_article(spark):
    at = dt.datetime(2025, 10, 6, 23, 59, tzinfo=UTC)
    rows = [("Don't panic, PANIC caf\u00e9", at, "negative"), ("panic", at, "positive"), (None, at, "neutral"), ("12", at, "neutral"), ("panic", at, None)]
    df = spark.createDataFrame(rows, "title string, published_at timestamp, title_sentiment_label string")
    got = {r.keyword: (r.positive_count, r.negative_count, r.total_count, r.negative_pct) for r in trends.keyword_shares(df).collect()}
    assert got == {"panic": (1, 1, 3, Decimal("33.33")), "don't": (0, 1, 1, Decimal("100.00")), "caf": (0, 1, 1, Decimal("100.00"))}


def test_tone_anomalies_compare_with_the_previous_four_weeks(spark):
    day = dt.date(2025, 10, 1)
    days = [(0, "a", 9, 0, 0), (1, "a", 1, 7, 2), (20, "a", 12, 0, 0), (28, "a", 0, 0, 16), (29, "a", 0, 1, 0), (0, None, 3, 0, 0), (5, None, 0, 1, 0)]
    rows = [(day + dt.timedelta(days=n), s, p, u, m, p + u + m) for n, s, p, u, m in days]
    df = spark.createDataFrame(rows, "date date, source_id string, positive_count bigint, neutral_count bigint, negative_count bigint, total_count bigint")
    got = {(r.date, r.source_id): r for r in trends.tone_anomalies(df).collect()}
    assert len(got) == len(rows)
    for date, source, p, u, m, total in rows:
        tones = [t for d, s, a, b, c, _ in rows if s == source and 1 <= (date - d).days <= 28 for t in [100] * a + [0] * b + [-100] * c]
        r, tone = got[date, source], 100 * (p - m) / total
        assert (r.baseline_count, float(r.tone)) == (len(tones), pytest.approx(tone, abs=0.005))
        if len(set(tones)) < 2:
            assert r.z_score is None and r.signal is None
            continue
        z = (tone - statistics.fmean(tones)) * total**0.5 / statistics.pstdev(tones)
        assert float(r.z_score) == pytest.approx(z, abs=0.006) and float(r.baseline_tone) == pytest.approx(statistics.fmean(tones), abs=0.006)
        assert r.signal == ("spike" if z > 3 else "drop" if z < -3 else "normal")
    assert {r.signal for r in got.values()} >= {"drop", "normal", None}


def test_lost_messages_name_the_first_delivery(spark):
    at = dt.datetime(2025, 10, 6, tzinfo=UTC)
    sent = spark.createDataFrame([("a", 1, at), ("b", 3, at), ("b", 2, at), ("", 4, at), (None, 5, at), ("c", 6, at)], "link string, msg_offset bigint, enqueued_at timestamp")
    links = lambda *names: spark.createDataFrame([(n,) for n in names], "link string")
    got = {(r.link, r.msg_offset, r.deliveries, r.landed, r.staged) for r in ingest.missing_links(sent, links("a", "b", "b", None), links("a", "c", None)).collect()}
    assert got == {("b", 2, 2, True, False), ("", 4, 1, False, False), ("c", 6, 1, False, True)}


def test_hours_of_all_sources_sum_to_the_hourly_profile(spark, sf0001):
    per_source = trends.source_hourly_sentiment(spark, sf0001)
    count = lambda df: {r[0]: r[1:] for r in df.groupBy("published_hour").agg({"positive_count": "sum", "total_count": "sum"}).collect()}
    assert count(per_source) == count(hourly_publish_profile(spark, sf0001))
    assert per_source.where("source_id is not null and source_name is null").isEmpty()
