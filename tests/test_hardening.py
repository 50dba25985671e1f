"""Long, damaged and trailing input, failed and empty writes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.functions.text import strict_json, url_host
from feedlens.plans.trends import load_latency
from feedlens.sources import feeds
from feedlens.sources.store import ParquetStore

FEED = "<rss><channel><title>A</title><item><title>t</title></item></channel></rss>"


@pytest.mark.parametrize(
    "xml, reason",
    [
        (f"<!--{'- x ' * 250_000}-->{FEED}", None),
        (f'<!DOCTYPE rss [<!ENTITY a "b">]>{FEED}', None),
        (f"{FEED}\n<!-- end -->\n", None),
        (FEED.replace("<item>", "<description><![CDATA[</rss> x]]></description><item>"), None),
        (f"{FEED} junk", "malformed"),
        (FEED + FEED, "malformed"),
    ],
)
def test_feed_documents_of_any_prolog_and_nothing_after_the_root(spark, xml, reason):
    polls = spark.createDataFrame([(1, "u", 200, xml)], "poll_id long, feed_url string, http_status int, xml string")
    assert [r.reason for r in feeds.parse_documents(polls).select("reason").collect()] == [reason]


def test_json_must_end_with_its_value(spark):
    rows = [('{"a":1}', True), (' [1, 2] ', True), ("null", True), ('{"a":1}{"b":2}', False), ("123 abc", False), ("1,2", False), ("[1] x", False), ("", False)]
    got = spark.createDataFrame(rows, "t string, valid boolean").select("t", "valid", strict_json(F.col("t")).isNotNull().alias("got"))
    assert all(r.valid == r.got for r in got.collect())


def test_host_of_urls_that_break_the_rules_elsewhere(spark):
    urls = {"https://my_site.example/x": "my_site.example", "http://A.test/a b|c%": "a.test", "http://u@b.test:80/": "b.test", "no url": None, None: None}
    got = spark.createDataFrame([(u,) for u in urls], "u string").select("u", url_host(F.col("u")).alias("h"))
    assert {r.u: r.h for r in got.collect()} == urls


def test_a_failed_replacement_leaves_the_old_table(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    store.replace("t", spark.range(5))
    with pytest.raises(Exception):
        store.replace("t", spark.range(5).select(F.raise_error(F.lit("made up for the test")).cast("long").alias("id")))
    assert store.read("t").count() == 5
    store.replace("t", store.read("t").where("id > 1"))
    assert store.read("t").count() == 3
    other = ParquetStore(spark, str(tmp_path))
    for n in range(1, 5):
        other.replace("t", spark.range(n))
    # the two versions that the first store wrote, and the last two of the other one
    assert len(other.versions("t")) == 4 and other.read("t").count() == 4


@pytest.mark.parametrize("stop", ["_write_to", "_publish"])
def test_readers_find_a_whole_table_wherever_the_writer_stops(spark, tmp_path, monkeypatch, stop):
    store = ParquetStore(spark, str(tmp_path))
    store.replace("t", spark.range(5))
    reader = store.read("t")
    write = getattr(ParquetStore, stop)

    def stopped(*args):
        if stop == "_write_to":
            write(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(ParquetStore, stop, staticmethod(stopped) if stop == "_write_to" else stopped)
        with pytest.raises(KeyboardInterrupt):
            store.replace("t", spark.range(9))
        assert ParquetStore(spark, str(tmp_path)).read("t").count() == 5
    store.replace("t", spark.range(7))
    assert ParquetStore(spark, str(tmp_path)).read("t").count() == 7 and reader.count() == 5


def test_an_empty_first_write_can_be_read_and_upserted(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    rows = spark.createDataFrame([(1, dt.datetime(2026, 9, 1))], "k long, at timestamp")
    store.upsert("t", rows.limit(0), "k", "at")
    assert store.read("t") is None
    store.upsert("t", rows, "k", "at")
    assert store.read("t").count() == 1


def test_latency_runs_to_the_first_copy_even_if_its_time_is_unreadable(spark):
    at = lambda h: dt.datetime(2026, 9, 1) + dt.timedelta(hours=h)
    rows = [("l", "s", at(9), at(9)), ("l", "s", at(8), at(56))]
    entries = spark.createDataFrame(rows, "link string, source string, published_at timestamp, load_timestamp timestamp")
    assert load_latency(entries).first()["median_delay_minutes"] == 60
