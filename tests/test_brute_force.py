"""The staging-to-daily chain against a pure-Python implementation over the dirty test tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from feedlens.plans import warehouse

from brute_time import read_time


def field(payload, key):
    if payload is None:
        return None
    try:
        obj = json.loads(payload)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    v = obj.get(key)
    return v if v is None or isinstance(v, str) else json.dumps(v)


def score(text, lexicon):
    toks = re.findall(r"[a-z]+(?:'[a-z]+)?", text.lower()) if text is not None else []
    vals = []

    def neg(t):
        return t is not None and (t in ("not", "no", "never") or t.endswith("n't"))

    for i, tok in enumerate(toks):
        pol = lexicon.get(tok, (None, None))[0]
        if pol is None:
            continue
        p1 = toks[i - 1] if i else None
        p2 = toks[i - 2] if i > 1 else None
        inten = lexicon.get(p1, (None, None))[1] if p1 is not None else None
        v = max(Decimal(-1), min(Decimal(1), pol * (inten if inten is not None else 1)))
        if neg(p1) or (inten is not None and neg(p2)):
            v *= Decimal("-0.5")
        vals.append(v)
    if not vals:
        return "neutral"
    total, n = sum(vals), len(vals)
    return "positive" if total > Decimal("0.1") * n else "negative" if total < Decimal("-0.1") * n else "neutral"


def pct(n, total):
    return (Decimal(100) * n / total).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) if total else None


def expected_daily(root):
    staging = pq.read_table(os.path.join(root, "rss_staging.parquet")).to_pylist()
    lex = {r["word"]: (r["polarity"], r["intensity"]) for r in pq.read_table(os.path.join(root, "lexicon.parquet")).to_pylist()}
    best = {}
    for r in staging:
        load = r["load_timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        title, summary, link = (field(r["rss_entry"], k) for k in ("title", "summary", "link"))
        published = read_time(field(r["rss_entry"], "published")) or load
        source = field(r["rss_entry"], "source")
        idn = int(r["id"]) if r["id"] is not None and r["id"].isdigit() else None

        def rank(x):
            return (x is not None, x)

        key = (load, rank(idn), rank(title), rank(summary), rank(published), rank(source), r["id"])
        if link not in best or key > best[link][0]:
            best[link] = (key, title, published)
    days = {}
    for _, title, published in best.values():
        counts = days.setdefault(published.date(), {"positive": 0, "neutral": 0, "negative": 0, "total": 0})
        counts[score(title, lex)] += 1
        counts["total"] += 1
    out = {}
    for day, c in days.items():
        out[day] = (c["positive"], c["neutral"], c["negative"], c["total"],
                    pct(c["positive"], c["total"]), pct(c["neutral"], c["total"]), pct(c["negative"], c["total"]))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_daily_sentiment_matches_python(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        pytest.skip(f"{folder} is not present")
    got = {r.date: tuple(r)[1:] for r in warehouse.daily_sentiment_full(spark, root).collect()}
    assert got == expected_daily(root)


def python_articles(root):
    """Kept copy per link with every article, event and feature column, in plain Python."""
    import hashlib
    from urllib.parse import urlsplit

    from brute_time import wall_clock

    staging = pq.read_table(os.path.join(root, "rss_staging.parquet")).to_pylist()
    best = {}
    for r in staging:
        load = r["load_timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        title, summary, link, published, source = (field(r["rss_entry"], k)
                                                   for k in ("title", "summary", "link", "published", "source"))
        at = read_time(published) or load
        idn = int(r["id"]) if r["id"] is not None and r["id"].isdigit() else None

        def rank(x):
            return (x is not None, x)

        key = (load, rank(idn), rank(title), rank(summary), rank(at), rank(source), r["id"])
        if link not in best or key > best[link][0]:
            best[link] = (key, dict(id=r["id"], link=link, published_at=at, source=source, summary_html=summary,
                                    title=title, load_timestamp=load, published=published))
    out = {}
    for link, (_, a) in best.items():
        summary = re.sub(r"<[^>]+>", "", a["summary_html"]) if a["summary_html"] is not None else None
        ev = hashlib.md5(f"{link or ''}-{a['published_at']:%Y-%m-%d %H:%M:%S.%f}".encode()).hexdigest()

        def ws(s):
            return len(re.findall(r"[ \t\n\x0b\f\r]+", s)) + 1 if s is not None else 0

        def sp(s):
            return len(s.split(" ")) if s is not None else None

        tw, sw = sp(a["title"]), sp(summary)
        host = None
        if link is not None:
            try:
                host = urlsplit(link).hostname
            except ValueError:
                host = None
        out[ev] = dict(
            a, clean_id=hashlib.md5(link.encode()).hexdigest() if link is not None else None, summary=summary,
            event_id=ev, source_id=hashlib.md5(a["source"].encode()).hexdigest() if a["source"] is not None else None,
            date_key=int(a["published_at"].strftime("%Y%m%d")), title_ws=ws(a["title"]), summary_ws=ws(summary),
            title_split=tw, summary_split=sw,
            engagement=(Decimal(tw + sw) / 100).quantize(Decimal("0.000001")) if tw is not None and sw is not None else None,
            hour=a["published_at"].hour, host=host,
            local=wall_clock(a["published"]) or a["load_timestamp"],
        )
    return out


@pytest.fixture(scope="module")
def python_sf001(data_root):
    root = os.path.join(data_root, "sf0.01")
    return root, python_articles(root)


def test_events_and_features_match_python(spark, python_sf001):
    root, arts = python_sf001
    events = {r.event_id: r for r in warehouse.build_article_events(spark, root).collect()}
    assert set(events) == set(arts)
    for ev, a in arts.items():
        r = events[ev]
        assert (r.link, r.title, r.summary, r.published_at, r.load_timestamp) == (
            a["link"], a["title"], a["summary"], a["published_at"], a["load_timestamp"])
        assert (r.source_id, r.date_key, r.title_word_count, r.summary_word_count) == (
            a["source_id"], a["date_key"], a["title_ws"], a["summary_ws"])
    feats = {r.event_id: r for r in warehouse.build_article_features(spark, root).collect()}
    for ev, a in arts.items():
        r = feats[ev]
        assert (r.title_word_count, r.summary_word_count, r.engagement_score, r.published_hour) == (
            a["title_split"], a["summary_split"], a["engagement"], a["hour"])


def test_scores_match_python(spark, python_sf001):
    root, arts = python_sf001
    lex = {r["word"]: (r["polarity"], r["intensity"]) for r in pq.read_table(os.path.join(root, "lexicon.parquet")).to_pylist()}
    got = {r.event_id: r for r in warehouse.score_article_sentiment(spark, root).collect()}
    for ev, a in arts.items():
        r = got[ev]
        assert r.title_sentiment_label == score(a["title"], lex)
        assert r.summary_sentiment_label == score(a["summary"], lex)


def test_source_dimension_and_calendar_match_python(spark, python_sf001):
    root, arts = python_sf001
    dims = {r.source_name: r for r in warehouse.build_dim_source(spark, root).collect()}
    names = {a["source"] for a in arts.values() if a["source"] is not None}
    assert set(dims) == names
    for name in names:
        mine = [a for a in arts.values() if a["source"] == name]
        hosts = [a["host"] for a in mine if a["host"]]
        assert dims[name].domain == (min(hosts) if hosts else None)
        assert dims[name].first_seen == min(a["published_at"] for a in mine)
        assert dims[name].last_seen == max(a["published_at"] for a in mine)
    cal = {r.event_id: r for r in warehouse.publisher_calendar(spark, root).collect()}
    for ev, a in arts.items():
        assert cal[ev].published_local == a["local"]
        assert cal[ev].local_hour == a["local"].hour
