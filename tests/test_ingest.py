"""Feed parsing and rejects, poll-by-poll publishing, queue decoding and landing loads."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedlens.operators import polls
from feedlens.plans import ingest
from feedlens.session import scratch_path
from feedlens.sources import feeds, landing, queue
from feedlens.sources.store import ParquetStore

UTC = dt.timezone.utc

RSS_NO_TITLE = """<?xml version="1.0"?>
<rss version="2.0"><channel><description>d</description>
<item><title> First &amp; best </title><link>https://a.example/1</link><pubDate>Mon, 06 Oct 2025 08:00:00 +0000</pubDate>
<description><![CDATA[<p>x</p>]]></description></item>
<item><link>https://a.example/2</link><description>&lt;b&gt;y&lt;/b&gt;</description></item>
<item><title></title><link>https://a.example/1</link></item>
</channel></rss>"""

ATOM = """<feed><title>Atomic</title>
<entry><title type="text">E1</title><link rel="self" href="https://api.example/1"/>
<link rel="alternate" href="https://b.example/1"/><published>2025-10-06T09:30:00Z</published>
<summary type="html">&lt;p&gt;s&lt;/p&gt;</summary></entry>
<entry><title>E2</title><link href="https://b.example/2"/></entry>
</feed>"""


@pytest.fixture(scope="module")
def poll_table(spark):
    t = dt.datetime(2025, 10, 6, tzinfo=UTC)
    rows = [
        (1, "https://feeds.a.example/rss", t, 200, RSS_NO_TITLE),
        (2, "https://feeds.b.example/atom", t, 200, ATOM),
        # Made up for the test: a cut-off document, an error page, no body, a 503 with a feed.
        (3, "https://feeds.a.example/rss", t, 200, RSS_NO_TITLE[:150]),
        (4, "https://feeds.a.example/rss", t, 503, "<html><body>Service Unavailable</body></html>"),
        (5, "https://feeds.a.example/rss", t, 304, None),
        (6, "https://feeds.a.example/rss", t, 503, "<rss><channel><title>T</title></channel></rss>"),
        (7, "https://feeds.a.example/rss", t, 200, "<rss><channel><title>Empty</title></channel></rss>"),
    ]
    return spark.createDataFrame(rows, "poll_id bigint, feed_url string, fetched_at timestamp, http_status int, xml string")


def test_rss_and_atom_entries(poll_table):
    got = {(r.poll_id, r.position): (r.title, r.summary, r.link, r.published, r.source)
           for r in feeds.entries(feeds.parse_documents(poll_table)).collect()}
    assert got == {
        (1, 1): ("First & best", "<p>x</p>", "https://a.example/1", "Mon, 06 Oct 2025 08:00:00 +0000", "Unknown"),
        (1, 2): (None, "<b>y</b>", "https://a.example/2", None, "Unknown"),
        (1, 3): ("", None, "https://a.example/1", None, "Unknown"),
        (2, 1): ("E1", "<p>s</p>", "https://b.example/1", "2025-10-06T09:30:00Z", "Atomic"),
        (2, 2): ("E2", None, "https://b.example/2", None, "Atomic"),
    }


def test_an_inner_element_may_have_the_name_of_another_root(spark):
    inner = "<rss><channel><title>T</title><item><title>E</title><feed>n</feed><link>l</link></item></channel></rss>"
    rows = [(1, "u", 200, inner), (2, "u", 200, inner + "<p>more</p>"), (3, "u", 200, "<feed><title>A</title><entry><title>E</title><rss>x</rss></entry></feed>")]
    parsed = feeds.parse_documents(spark.createDataFrame(rows, "poll_id bigint, feed_url string, http_status int, xml string"))
    assert {r.poll_id: r.reason for r in parsed.collect()} == {1: None, 2: "malformed", 3: None}


def test_feed_rejects(poll_table):
    got = {r.poll_id: r.reason for r in feeds.rejects(feeds.parse_documents(poll_table)).collect()}
    assert got == {3: "malformed", 4: "not_a_feed", 5: "no_body", 6: "http_error"}


def _brute_publish(rows, seen):
    seen = set(seen)
    out = []
    for poll in sorted({(r["fetched_at"], r["poll_id"]) for r in rows}):
        batch = [r for r in rows if (r["fetched_at"], r["poll_id"]) == poll]
        new = [r for r in batch if r["link"] not in seen]
        out += new
        seen |= {r["link"] for r in new}
    return out, seen


def test_first_poll_entries_match_sequential_loop(spark):
    t0 = dt.datetime(2025, 10, 6, tzinfo=UTC)
    links = ["a", "b", "b", None, "c", "a", None, "d", "b", "e", "e"]
    rows = []
    for i, link in enumerate(links):
        poll = i // 3
        rows.append({"poll_id": 10 - poll, "feed_url": "f", "fetched_at": t0 + dt.timedelta(hours=poll),
                     "position": i % 3 + 1, "link": link})
    df = spark.createDataFrame(rows, "poll_id bigint, feed_url string, fetched_at timestamp, position int, link string")
    seen = spark.createDataFrame([("a",)], "link string")
    got = sorted((r.poll_id, r.position) for r in polls.first_poll_entries(df, seen).collect())
    want, saved = _brute_publish(rows, ["a"])
    assert got == sorted((r["poll_id"], r["position"]) for r in want)
    store = ParquetStore(spark, scratch_path(spark, "producer"))
    store.replace("seen_links", seen)
    first, rest = df.where("poll_id > 8"), df.where("poll_id <= 8")  # the second run resumes from what the first one saved
    runs = [ingest.publish_polls(ParquetStore(spark, store.root), some) for some in (first, rest, df)]
    assert sorted((r.poll_id, r.position) for run in runs for r in run.collect()) == got and runs[2].isEmpty()
    assert sorted(r.link or "" for r in store.read("seen_links").collect()) == sorted(link or "" for link in saved)


def test_unseen_keeps_copies_within_a_poll(spark):
    entries = spark.createDataFrame([("a",), ("b",), ("b",)], "link string")
    seen = spark.createDataFrame([("a",)], "link string")
    assert sorted(r.link for r in polls.unseen(entries, seen).collect()) == ["b", "b"]


def test_number_within_feed(spark):
    t0 = dt.datetime(2025, 10, 6, tzinfo=UTC)
    rows = [("f", 2, t0, 1), ("f", 2, t0, 2), ("f", 1, t0 + dt.timedelta(hours=1), 1), ("g", 3, t0, 1), ("f", 0, t0, 1)]
    df = spark.createDataFrame(rows, "feed_url string, poll_id bigint, fetched_at timestamp, position int")
    got = {(r.poll_id, r.position): r.seq for r in
           polls.number_within(df, "feed_url", ["fetched_at", "poll_id", "position"]).collect()}
    assert got == {(0, 1): 1, (2, 1): 2, (2, 2): 3, (1, 1): 4, (3, 1): 1}


def test_queue_decode_and_rejects(spark):
    t = dt.datetime(2025, 10, 6, tzinfo=UTC)
    bodies = [
        json.dumps({"msg_id": "1", "rss_entry": {"title": "A", "link": "l", "published": None}}),
        json.dumps({"msg_id": 2, "rss_entry": {"Title": "B"}}),
        json.dumps({"msg_id": "3"}),
        # Made up for the test: a cut-off body and bodies that are not objects.
        '{"msg_id": "4", "rss_entry": {"title": "cut',
        '"bare string"',
        "[1, 2]",
        "null",
    ]
    df = spark.createDataFrame([(i, t, b) for i, b in enumerate(bodies)], "msg_offset bigint, enqueued_at timestamp, body string")
    decoded = {r.msg_id: (r.title, r.link) for r in queue.decode(df).collect()}
    assert decoded == {"1": ("A", "l"), "2": (None, None), "3": (None, None)}
    reasons = {r.msg_offset: r.reason for r in queue.rejects(df).collect()}
    assert reasons == {3: "invalid_json", 4: "not_object", 5: "not_object", 6: "not_object"}
    enc = queue.decode(df).select(queue.encode(queue.decode(df), F.col("msg_id")).alias("v")).collect()
    assert json.loads(enc[0].v)["rss_entry"]["summary"] is None


def test_landing_load_once_and_rejects(spark):
    t = dt.datetime(2025, 10, 6, tzinfo=UTC)
    good = json.dumps([{"msg_id": "1", "rss_entry": {"title": "A", "link": "l1"}},
                       {"msg_id": "2", "rss_entry": {"title": "B", "link": "l2"}}], indent=4)
    # Made up for the test: a file listed twice, a cut-off file and a file holding an object.
    rows = [("raw/2025-10-06/a.json", t, good), ("raw/2025-10-06/a.json", t, good),
            ("raw/2025-10-06/b.json", t, good[:40]), ("raw/2025-10-06/c.json", t, '{"msg_id": "1"}')]
    files = spark.createDataFrame(rows, "file_name string, written_at timestamp, content string")
    loaded = sorted((r.file_name, r.id, r.title) for r in landing.load(files).collect())
    assert loaded == [("raw/2025-10-06/a.json", "1", "A"), ("raw/2025-10-06/a.json", "2", "B")]
    rej = {r.file_name: r.reason for r in landing.rejects(files).collect()}
    assert rej == {"raw/2025-10-06/b.json": "invalid_json", "raw/2025-10-06/c.json": "not_array"}


def test_file_readers(spark, tmp_path):
    feed_dir = tmp_path / "feeds"
    feed_dir.mkdir()
    (feed_dir / "a.xml").write_text(ATOM, encoding="utf-8")
    docs = feeds.read_documents(spark, str(feed_dir))
    got = feeds.entries(feeds.parse_documents(docs)).collect()
    assert sorted(r.title for r in got) == ["E1", "E2"]
    land_dir = tmp_path / "raw" / "2025-10-06"
    land_dir.mkdir(parents=True)
    (land_dir / "rss_batch_1.json").write_text(json.dumps([{"msg_id": "1", "rss_entry": {"title": "A"}}], indent=4))
    loaded = landing.load(landing.read_files(spark, str(tmp_path / "raw"))).collect()
    assert [(r.id, r.title) for r in loaded] == [("1", "A")]
