"""Column functions: time parsing, tags, word counts, shares and text normalisation."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.functions import feedtime, measures, text

UTC = dt.timezone.utc


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_feed_time_accepts_rfc822_and_iso8601(spark):
    got = _one(spark, [
        "Mon, 06 Oct 2025 08:00:00 +0000",
        "06 Oct 2025 23:30:00 -0400",
        "Sun, 05 Oct 2025 12:00:00 GMT",
        "Wed, 07 Oct 2026 08:52:35 EDT",
        "Wed, 07 Oct 2026 08:52:35 PST",
        "6 Oct 2025 08:00:00 UT",
        "  2025-10-06T09:30:00Z\t",
        "2026-09-01T07:12:11.424-03:00",
        "2026-10-01T00:00:37+05:30",
    ], feedtime.parse_feed_time)
    want = [
        dt.datetime(2025, 10, 6, 8, 0),
        dt.datetime(2025, 10, 7, 3, 30),
        dt.datetime(2025, 10, 5, 12, 0),
        dt.datetime(2026, 10, 7, 12, 52, 35),
        dt.datetime(2026, 10, 7, 16, 52, 35),
        dt.datetime(2025, 10, 6, 8, 0),
        dt.datetime(2025, 10, 6, 9, 30),
        dt.datetime(2026, 9, 1, 10, 12, 11, 424000),
        dt.datetime(2026, 9, 30, 18, 30, 37),
    ]
    assert got == want


def test_parse_feed_time_rejects_other_text(spark):
    # Made up for the test: unreadable and impossible publish times.
    got = _one(spark, [
        "yesterday", "2025", "", "  ", "Mon, 31 Feb 2025 08:00:00 +0000", "01/09/2026 17:39",
        "TBD", None, "06 oct 2025 08:00:00 Z", "2025-10-06T24:00:00Z", "2025-10-06 09:30:00",
    ], feedtime.parse_feed_time)
    assert got == [None] * 11


def test_wall_clock_ignores_zone(spark):
    got = _one(spark, ["Mon, 06 Oct 2025 23:30:00 -0400", "2025-10-06T09:30:00Z", "junk"],
               feedtime.feed_wall_clock)
    assert got == [dt.datetime(2025, 10, 6, 23, 30), dt.datetime(2025, 10, 6, 9, 30), None]


def test_strip_tags_keeps_entities_and_script_text(spark):
    got = _one(spark, ["1 < 2 and 3 > 2", "<script>f()</script>x", "a<>b", "<p>a</p><p>b</p>", None],
               text.strip_tags)
    assert got == ["1  2", "f()x", "a<>b", "ab", None]


def test_word_counts_differ_on_null_and_runs(spark):
    values = ["a  b", "a\tb\nc", "", None, " a ", "a b"]
    assert _one(spark, values, text.whitespace_word_count) == [2, 3, 1, 0, 3, 1]
    assert _one(spark, values, text.split_word_count) == [3, 1, 1, None, 3, 1]


def test_engagement_score_is_exact_decimal(spark):
    df = spark.createDataFrame([(2, 2), (3, None)], "a int, b int")
    got = [r[0] for r in df.select(text.engagement_score(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("0.040000"), None]


def test_shares_round_half_up(spark):
    df = spark.createDataFrame([(1, 32), (23, 160), (0, 0), (1, 8)], "n bigint, t bigint")
    rows = df.select(measures.pct(F.col("n"), F.col("t")), measures.pct_or_zero(F.col("n"), F.col("t"))).collect()
    assert [r[0] for r in rows] == [Decimal("3.13"), Decimal("14.38"), None, Decimal("12.50")]
    assert [r[1] for r in rows] == [Decimal("3.13"), Decimal("14.38"), Decimal("0.00"), Decimal("12.50")]


def test_event_key_matches_known_digest(spark):
    df = spark.createDataFrame([("https://a.example/1", dt.datetime(2025, 10, 6, 8, tzinfo=UTC))],
                               "link string, ts timestamp")
    got = df.select(text.event_key(F.col("link"), F.col("ts"))).first()[0]
    assert got == "3a364e2cbb5ad69d4ce364a5a82b6a7e"


def _python_normalize(s: str) -> str:
    s = s.lower()
    s = re.sub(r"(?:http|www)\S+", "", s)
    s = re.sub(r"[^a-z\s]", "", s)
    s = re.sub(r"\s+", " ", s)
    return s.strip()


def test_normalize_text_examples(spark):
    got = _one(spark, ["AI's GPT-4 café! see https://x.y/z now", "awwww nice", "http only",
                       "Hello World", None], text.normalize_text)
    assert got == ["ais gpt caf see now", "a nice", "http only", "hello world", None]


PIECES = list("aZé w\t\u00a0\x1c.-'h") + ["http", "www", "ttp", "\u2003"]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=12), min_size=1, max_size=20))
def test_normalize_text_agrees_with_python_re(spark, texts):
    values = ["".join(parts) for parts in texts]
    assert _one(spark, values, text.normalize_text) == [_python_normalize(v) for v in values]
