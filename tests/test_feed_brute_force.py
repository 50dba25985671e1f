"""Feed jobs against a sequential pure-Python run of the producer over the dirty test tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from feedlens.plans import ingest

SPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _text(e):
    return None if e is None else (e.text or "").strip(SPACE)


def parse(poll):
    x = poll["xml"]
    if x is None:
        return "no_body", None, []
    try:
        root = ET.fromstring(x)
    except ET.ParseError:
        return "malformed", None, []
    if root.tag not in ("rss", "feed"):
        return "not_a_feed", None, []
    if poll["http_status"] != 200:
        return "http_error", None, []
    out = []
    if root.tag == "rss":
        ch = root.find("channel")
        src = _text(ch.find("title")) if ch is not None else None
        for it in ch.findall("item") if ch is not None else []:
            out.append((_text(it.find("title")), _text(it.find("description")), _text(it.find("link")),
                        _text(it.find("pubDate"))))
    else:
        src = _text(root.find("title"))
        for it in root.findall("entry"):
            link = next((lk.get("href") for lk in it.findall("link") if lk.get("rel") in (None, "alternate")), None)
            out.append((_text(it.find("title")), _text(it.find("summary")), link, _text(it.find("published"))))
    src = "Unknown" if src is None else src
    return None, src, [(i + 1, *e, src) for i, e in enumerate(out)]


def run_producer(root):
    polls = pq.read_table(os.path.join(root, "feed_polls.parquet")).to_pylist()
    seen = {r["link"] for r in pq.read_table(os.path.join(root, "seen_links.parquet")).to_pylist()}
    published, per_feed, health = [], {}, {}
    parsed = {}
    for p in polls:
        parsed[p["poll_id"]] = parse(p)
    for p in sorted(polls, key=lambda p: (p["fetched_at"], p["poll_id"])):
        reason, src, entries = parsed[p["poll_id"]]
        h = health.setdefault(p["feed_url"], {"polls": 0, "rejected": 0, "entries": 0, "new": 0, "last": None})
        h["polls"] += 1
        h["rejected"] += reason is not None
        h["entries"] += len(entries)
        if reason is None:
            h["last"] = (src, p["fetched_at"])
        new = [e for e in entries if e[3] not in seen]
        h["new"] += len(new)
        for e in new:
            per_feed[p["feed_url"]] = per_feed.get(p["feed_url"], 0) + 1
            published.append((p["poll_id"], p["feed_url"], per_feed[p["feed_url"]], p["fetched_at"], e))
        seen |= {e[3] for e in new}
    return polls, parsed, published, seen, health


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def producer(request, data_root):
    root = os.path.join(data_root, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"{request.param} is not present")
    return root, run_producer(root)


def test_published_entries_and_seen_set(spark, producer):
    root, (_, _, published, seen, _) = producer
    got = sorted((r.poll_id, r.position, r.title, r.summary, r.link, r.published, r.source)
                 for r in ingest.poll_new_entries(spark, root).collect())
    assert got == sorted((pid, *e) for pid, _, _, _, e in published)
    assert {r.link for r in ingest.seen_links_after_poll(spark, root).collect()} == seen


def test_messages_numbered_within_feed(spark, producer):
    root, (_, _, published, _, _) = producer
    got = {(r.feed_url, r.msg_id): json.loads(r.value) for r in ingest.entry_messages(spark, root).collect()}
    want = {}
    for pid, url, seq, _, e in published:
        want[(url, str(seq))] = {"msg_id": str(seq), "rss_entry": dict(zip(
            ["title", "summary", "link", "published", "source"], e[1:]))}
    assert got == want


def test_feed_health(spark, producer):
    root, (_, _, _, _, health) = producer
    got = {r.feed_url: r for r in ingest.feed_health(spark, root).collect()}
    assert set(got) == set(health)
    for url, h in health.items():
        r = got[url]
        assert (r.polls, r.rejected, r.entries, r.new_entries) == (h["polls"], h["rejected"], h["entries"], h["new"])
        assert r.source == (h["last"][0] if h["last"] else None)
        want_pct = (Decimal(100) * h["new"] / h["entries"]).quantize(Decimal("0.01"), ROUND_HALF_UP) if h["entries"] else None
        assert r.new_pct == want_pct


def test_feed_source_dimension(spark, producer):
    root, (polls, parsed, _, _, _) = producer
    from brute_time import read_time

    by_source = {}
    for p in polls:
        reason, src, entries = parsed[p["poll_id"]]
        for e in entries:
            t = read_time(e[4]) or p["fetched_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            host = None
            if e[3] is not None:
                try:
                    host = urlsplit(e[3]).hostname
                except ValueError:
                    host = None
            d = by_source.setdefault(src, {"urls": set(), "hosts": set(), "times": []})
            d["urls"].add(p["feed_url"])
            if host:
                d["hosts"].add(host)
            d["times"].append(t)
    got = {r.source_name: r for r in ingest.feed_source_dim(spark, root).collect()}
    assert set(got) == set(by_source)
    for name, d in by_source.items():
        r = got[name]
        assert r.feed_url == min(d["urls"])
        assert r.domain == (min(d["hosts"]) if d["hosts"] else None)
        assert (r.first_seen, r.last_seen) == (min(d["times"]), max(d["times"]))


def test_feed_stream_lands_each_new_link_once(spark, producer):
    from feedlens.streaming import jobs

    root, (_, _, published, _, _) = producer
    got = [r.link for r in jobs.stream_ingest_feeds(spark, root).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {e[3] for _, _, _, _, e in published}


def test_streams_equal_batch_jobs(spark, producer):
    from feedlens.streaming import jobs

    root, _ = producer
    batch = sorted(map(tuple, ingest.load_landing(spark, root).collect()), key=repr)
    stream = sorted(map(tuple, jobs.stream_landing(spark, root).collect()), key=repr)
    assert stream == batch
    queue_rows = pq.read_table(os.path.join(root, "queue_messages.parquet")).to_pylist()
    objects = 0
    for r in queue_rows:
        try:
            objects += isinstance(json.loads(r["body"]), dict)
        except ValueError:
            pass
    landed = jobs.land_messages(spark, root)
    assert landed.count() == objects
    rejected = ingest.queue_rejects(spark, root).count()
    assert objects + rejected == len(queue_rows)
