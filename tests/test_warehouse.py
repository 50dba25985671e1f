"""End-to-end golden case from staged messages to the daily report, and dedup rules."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedlens.operators import articles as art
from feedlens.operators import marts
from feedlens.plans.warehouse import Warehouse
from feedlens.sources.staging import flatten_entries

UTC = dt.timezone.utc


def _payload(title, summary, link, published, source):
    return json.dumps({"title": title, "summary": summary, "link": link, "published": published, "source": source})


@pytest.fixture(scope="module")
def lexicon(spark):
    rows = [("good", "0.6", None), ("bad", "-0.6", None), ("terrible", "-0.9", None), ("fine", "0.1", None),
            ("very", None, "1.5")]
    return spark.createDataFrame(rows, "word string, polarity string, intensity string").select(
        "word", F.col("polarity").cast("decimal(4,3)").alias("polarity"),
        F.col("intensity").cast("decimal(4,3)").alias("intensity"),
    )


@pytest.fixture(scope="module")
def golden(spark, lexicon):
    def t(d, h):
        return dt.datetime(2025, 10, d, h, tzinfo=UTC)

    rows = [
        ("1", _payload("Bad launch", "<p>old</p>", "https://a.example/1", "Mon, 06 Oct 2025 08:00:00 +0000", "Alpha"), t(6, 10)),
        ("2", _payload("Good launch", "<p>Very good</p><p>news</p>", "https://a.example/1", "Mon, 06 Oct 2025 08:00:00 +0000", "Alpha"), t(6, 11)),
        ("3", _payload("Not  good", None, "https://a.example/2", "2025-10-06T09:30:00Z", "Alpha"), t(6, 11)),
        ("4", _payload("Weekly notes", "R&amp;D is <b>terrible</b>", "https://b.example/1", "Mon, 06 Oct 2025 23:30:00 -0400", "Beta"), t(7, 5)),
        ("1", _payload("Very good results", "", "https://b.example/2", "yesterday", "Beta"), t(7, 6)),
        ("2", _payload("Fine print", "not bad", "https://b.example/3", "Sun, 05 Oct 2025 12:00:00 GMT", "Beta"), t(6, 12)),
    ]
    staging = spark.createDataFrame(rows, "id string, rss_entry string, load_timestamp timestamp")
    return Warehouse(staging, lexicon, dt.datetime(2025, 10, 8, tzinfo=UTC))


def test_articles_keep_latest_copy(golden):
    rows = {r.link: r for r in golden.articles.collect()}
    assert len(rows) == 5
    a1 = rows["https://a.example/1"]
    assert (a1.title, a1.summary, a1.clean_id) == ("Good launch", "Very goodnews", "d184f307538b5cdcc3a4c54414449ea6")
    assert rows["https://b.example/1"].summary == "R&amp;D is terrible"
    assert rows["https://b.example/2"].published_at == dt.datetime(2025, 10, 7, 6)


def test_events_and_features(golden):
    ev = {r.link: r for r in golden.events.collect()}
    a1 = ev["https://a.example/1"]
    assert a1.event_id == "3a364e2cbb5ad69d4ce364a5a82b6a7e"
    assert a1.source_id == "6132295fcf5570fb8b0a944ef322a598"
    assert (a1.date_key, a1.title_word_count, a1.summary_word_count) == (20251006, 2, 2)
    assert (ev["https://a.example/2"].title_word_count, ev["https://a.example/2"].summary_word_count) == (2, 0)
    feats = {r.title: r for r in golden.features.collect()}
    assert feats["Not  good"].title_word_count == 3
    assert feats["Not  good"].summary_word_count is None
    assert feats["Not  good"].engagement_score is None
    assert feats["Weekly notes"].engagement_score == Decimal("0.050000")
    assert feats["Weekly notes"].published_hour == 3


def test_scores_and_labels(golden):
    got = {r.title: (r.title_sentiment_score, r.summary_sentiment_score, r.title_sentiment_label,
                     r.summary_sentiment_label) for r in golden.sentiment.collect()}
    assert got["Good launch"][:2] == pytest.approx((0.6, 0.0))
    assert got["Good launch"][2:] == ("positive", "neutral")
    assert got["Not  good"][0] == pytest.approx(-0.3) and got["Not  good"][2] == "negative"
    assert got["Weekly notes"][1] == pytest.approx(-0.9) and got["Weekly notes"][3] == "negative"
    assert got["Very good results"][0] == pytest.approx(0.9) and got["Very good results"][2] == "positive"
    assert got["Fine print"][0] == pytest.approx(0.1) and got["Fine print"][2] == "neutral"
    assert got["Fine print"][1] == pytest.approx(0.3) and got["Fine print"][3] == "positive"


def test_daily_sentiment(golden):
    rows = sorted(tuple(r) for r in golden.daily.collect())
    assert rows == [
        (dt.date(2025, 10, 5), 0, 1, 0, 1, Decimal("0.00"), Decimal("100.00"), Decimal("0.00")),
        (dt.date(2025, 10, 6), 1, 0, 1, 2, Decimal("50.00"), Decimal("0.00"), Decimal("50.00")),
        (dt.date(2025, 10, 7), 1, 1, 0, 2, Decimal("50.00"), Decimal("50.00"), Decimal("0.00")),
    ]


def test_date_dimension(golden):
    d = {r.full_date: r for r in golden.dim_date.collect()}
    assert d[dt.date(2025, 10, 5)].day_of_week == 1 and d[dt.date(2025, 10, 5)].is_weekend
    assert d[dt.date(2025, 10, 6)].quarter == 4 and not d[dt.date(2025, 10, 6)].is_weekend


def test_source_dimension(golden):
    d = {r.source_name: r for r in golden.dim_source.collect()}
    assert d["Beta"].domain == "b.example"
    assert d["Beta"].first_seen == dt.datetime(2025, 10, 5, 12)
    assert d["Alpha"].active_flag


def test_ties_go_to_larger_integer_id(spark):
    same = dt.datetime(2025, 10, 6, 10, tzinfo=UTC)
    rows = [("9", _payload("nine", None, "l", None, "s"), same), ("10", _payload("ten", None, "l", None, "s"), same),
            ("3", _payload("x", None, None, None, "s"), same), ("4", _payload("y", None, None, None, "s"), same)]
    staging = spark.createDataFrame(rows, "id string, rss_entry string, load_timestamp timestamp")
    kept = {r.link: r.id for r in art.clean_articles(flatten_entries(staging)).collect()}
    assert kept == {"l": "10", None: "4"}


def test_payload_keys_are_case_sensitive(spark):
    # Made up for the test: a key in other case, a bare string, no payload and a cut-off object.
    rows = [("1", '{"Title": "A", "link": "x", "extra": [1]}', dt.datetime(2025, 1, 1, tzinfo=UTC)),
            ("2", '"just text"', dt.datetime(2025, 1, 1, tzinfo=UTC)),
            ("3", None, dt.datetime(2025, 1, 1, tzinfo=UTC)),
            ("4", '{"title": null, "link": "y"', dt.datetime(2025, 1, 1, tzinfo=UTC))]
    staging = spark.createDataFrame(rows, "id string, rss_entry string, load_timestamp timestamp")
    got = {r.id: (r.title, r.link, r.published_at) for r in flatten_entries(staging).collect()}
    assert got["1"] == (None, "x", dt.datetime(2025, 1, 1))
    assert got["2"] == (None, None, dt.datetime(2025, 1, 1))
    assert got["3"] == (None, None, dt.datetime(2025, 1, 1))
    assert got["4"] == (None, None, dt.datetime(2025, 1, 1))


def test_a_null_and_an_empty_link_of_one_time_are_one_event(spark):
    at, later = (dt.datetime(2025, 10, 6, h, tzinfo=dt.timezone.utc) for h in (8, 9))
    rows = [("1", None, "good", at), ("2", "", "bad", later), ("3", "x", "good", at)]
    articles = spark.createDataFrame(rows, "id string, link string, title string, load_timestamp timestamp")
    articles = articles.select("*", F.lit(at).alias("published_at"), F.lit("s").alias("summary"), F.lit("S").alias("source"))
    events = marts.article_events(articles, marts.dim_source(articles, at), marts.dim_date(articles))
    assert sorted((r.link, r.title) for r in events.collect()) == [("", "bad"), ("x", "good")]
