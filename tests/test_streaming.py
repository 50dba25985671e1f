"""Streaming jobs: state and exactly-once output across restarts from the checkpoint."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from feedlens.operators import rollups
from feedlens.plans import refresh
from feedlens.session import Scratch, scratch_path
from feedlens.sources import queue
from feedlens.sources.staging import staging_rows
from feedlens.sources.store import ParquetStore
from feedlens.streaming import jobs
from feedlens.streaming import refresh as stream_refresh
from feedlens.streaming.streams import Sink

UTC = dt.timezone.utc


def _append_file(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _queue_rows(start, links, day=6):
    t = dt.datetime(2025, 10, day, 8, tzinfo=UTC)
    out = []
    for i, link in enumerate(links):
        body = json.dumps({"msg_id": str(start + i), "rss_entry": {"title": "t", "link": link, "source": "s"}})
        out.append((start + i, t + dt.timedelta(minutes=start + i), body))
    return out


QUEUE_SCHEMA = "msg_offset bigint, enqueued_at timestamp, body string"


def test_first_seen_survives_restart(spark):
    src = scratch_path(spark, "queue-src")
    sink = Sink.fresh(spark, "first-seen")
    _append_file(spark, src, _queue_rows(0, ["a", "b", "b"]), QUEUE_SCHEMA)
    _append_file(spark, src, _queue_rows(3, ["a", "c"]), QUEUE_SCHEMA)
    first = jobs.first_seen_links(spark, src, sink, max_files=1)
    assert sorted(r.link for r in first.collect()) == ["a", "b", "c"]
    # Made up for the test: a cut-off body among the messages.
    _append_file(spark, src, _queue_rows(5, ["c", "d", None]) + [(8, dt.datetime(2025, 10, 6, tzinfo=UTC), "{cut")],
                 QUEUE_SCHEMA)
    _append_file(spark, src, _queue_rows(9, [None, "b"]), QUEUE_SCHEMA)
    again = jobs.first_seen_links(spark, src, sink, max_files=1)
    links = [r.link for r in again.collect()]
    assert sorted(links, key=str) == sorted(["a", "b", "c", "d", None], key=str)


def test_landing_caps_records_per_file(spark):
    src = scratch_path(spark, "queue-src")
    _append_file(spark, src, _queue_rows(0, [f"l{i}" for i in range(250)]) + [(999, dt.datetime(2025, 10, 6, tzinfo=UTC), '"x"')],
                 QUEUE_SCHEMA)
    sink, quarantine = Sink.fresh(spark, "landing"), Sink.fresh(spark, "quarantine")
    landed = jobs.land(spark, src, sink, quarantine)
    assert landed.count() == 250
    assert {r.ingest_date for r in landed.collect()} == {"2025-10-06"}
    day = os.path.join(sink.path.replace("file:", ""), "ingest_date=2025-10-06")
    sizes = sorted(sum(1 for _ in open(os.path.join(day, f))) for f in os.listdir(day) if f.endswith(".json"))
    assert sizes == [50, 100, 100]
    assert spark.read.parquet(quarantine.path).count() == 1


def test_stream_landing_loads_each_file_once(spark):
    src = scratch_path(spark, "landing-src")
    t = dt.datetime(2025, 10, 6, tzinfo=UTC)
    content = json.dumps([{"msg_id": "1", "rss_entry": {"title": "A", "link": "l1"}}])
    schema = "file_name string, written_at timestamp, content string"
    # Made up for the test: a cut-off landing file.
    _append_file(spark, src, [("f1", t, content), ("f2", t, "[{cut")], schema)
    sink, rejects = Sink.fresh(spark, "staging"), Sink.fresh(spark, "rejects")
    assert jobs.load_landing_stream(spark, src, sink, rejects, max_files=1).count() == 1
    _append_file(spark, src, [("f1", t, content), ("f3", t, content)], schema)
    out = jobs.load_landing_stream(spark, src, sink, rejects, max_files=1)
    assert sorted(r.file_name for r in out.collect()) == ["f1", "f3"]
    assert [r.file_name for r in spark.read.parquet(rejects.path).collect()] == ["f2"]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame([("good", "0.6", None), ("bad", "-0.6", None)],
                                 "word string, polarity string, intensity string").select(
        "word", F.col("polarity").cast("decimal(4,3)").alias("polarity"),
        F.col("intensity").cast("decimal(4,3)").alias("intensity"))


def test_refresh_stream_equals_daily_batch_replay(spark, lexicon):
    def msg(title, link, published):
        return json.dumps({"title": title, "summary": "x", "link": link, "published": published, "source": "S"})

    def at(day, hour):
        return dt.datetime(2025, 10, day, hour, tzinfo=UTC)

    days = [
        [("1", msg("good", "l1", "2025-10-01T08:00:00Z"), at(1, 9)), ("2", msg("good", "l2", "junk"), at(1, 10))],
        [("3", msg("bad", "l1", "2025-10-01T08:00:00Z"), at(2, 9)), ("4", msg("good", "l2", "junk"), at(2, 10)),
         ("5", msg("bad", "l3", "2025-09-30T08:00:00Z"), at(2, 11))],
        [("6", msg("good", "l4", "2025-10-02T08:00:00Z"), at(3, 9))],
    ]
    schema = "id string, rss_entry string, load_timestamp timestamp"
    src = scratch_path(spark, "staging-src")
    for rows in days:
        _append_file(spark, src, rows, schema)
    sink = Sink.fresh(spark, "refresh")
    store = ParquetStore(spark, sink.path)
    q = stream_refresh.start_refresh(spark, src, store, lexicon, sink, max_files=1)
    q.awaitTermination()
    got = store.read("daily_sentiment")
    staging = spark.createDataFrame([r for rows in days for r in rows], schema)
    want = refresh.replay_recompute(staging, lexicon)
    cols = want.columns
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.collect()))


def test_refresh_stream_append_above_mode(spark, lexicon):
    def msg(title, link, published):
        return json.dumps({"title": title, "summary": None, "link": link, "published": published, "source": "S"})

    t1, t2 = dt.datetime(2025, 10, 2, 9, tzinfo=UTC), dt.datetime(2025, 10, 3, 9, tzinfo=UTC)
    schema = "id string, rss_entry string, load_timestamp timestamp"
    src = scratch_path(spark, "staging-src")
    _append_file(spark, src, [("1", msg("good", "l1", "2025-10-02T08:00:00Z"), t1)], schema)
    _append_file(spark, src, [("2", msg("bad", "l2", "2025-10-01T08:00:00Z"), t2),
                              ("3", msg("bad", "l3", "2025-10-03T08:00:00Z"), t2),
                              ("4", msg("bad", "l1", "2025-10-02T08:00:00Z"), t2)], schema)
    sink = Sink.fresh(spark, "refresh")
    store = ParquetStore(spark, sink.path)
    stream_refresh.start_refresh(spark, src, store, lexicon, sink, max_files=1, mode="append_above").awaitTermination()
    daily = {r.date: (r.positive_count, r.negative_count) for r in store.read("daily_sentiment").collect()}
    # The late 10-01 day is dropped and 10-02 keeps its first counts (insert-only features).
    assert daily == {dt.date(2025, 10, 2): (1, 0), dt.date(2025, 10, 3): (0, 1)}


def test_scheduled_cycles_write_reports(spark, lexicon):
    def msg(title, link):
        return json.dumps({"title": title, "summary": "s", "link": link, "published": "2025-10-02T08:00:00Z",
                           "source": "S"})

    schema = "id string, rss_entry string, load_timestamp timestamp"
    src = scratch_path(spark, "staging-src")
    _append_file(spark, src, [("1", msg("good", "l1"), dt.datetime(2025, 10, 2, 9, tzinfo=UTC))], schema)
    sink = Sink.fresh(spark, "cycles")
    store = ParquetStore(spark, sink.path)
    stream_refresh.start_scheduled_cycles(spark, src, store, lexicon, sink, available_now=True).awaitTermination()
    reports = store.read("refresh_reports").collect()
    assert {r.status for r in reports} == {"written"} and len(reports) == 11
    assert store.read("daily_sentiment").count() == 1


def test_first_seen_horizon_forgets_old_links(spark):
    def rows(start, link, day):
        t = dt.datetime(2025, 10, 1, tzinfo=UTC) + dt.timedelta(days=day)
        body = json.dumps({"msg_id": str(start), "rss_entry": {"link": link}})
        return [(start, t, body)]

    src = scratch_path(spark, "queue-src")
    for i, (link, day) in enumerate([("a", 0), ("a", 1), ("b", 10), ("c", 20), ("d", 40), ("a", 50)]):
        _append_file(spark, src, rows(i, link, day), QUEUE_SCHEMA)
    out = jobs.first_seen_links(spark, src, Sink.fresh(spark, "horizon"), horizon="7 days", max_files=1)
    got = sorted((r.link, r.msg_offset) for r in out.collect())
    # The copy a day later is dropped. State expires at the end of a micro-batch once the
    # watermark has passed the first copy by the horizon, so "a" passes again seven weeks later.
    assert got == [("a", 0), ("a", 5), ("b", 2), ("c", 3), ("d", 4)]


def test_first_seen_horizon_keeps_late_links_and_resumes(spark):
    def message(offset, link, day):
        t = dt.datetime(2025, 10, 1, tzinfo=UTC) + dt.timedelta(days=day)
        return [(offset, t, json.dumps({"msg_id": str(offset), "rss_entry": {"link": link}}))]

    src, sink = scratch_path(spark, "queue-src"), Sink.fresh(spark, "horizon")
    # "late" is new, though enqueued weeks before the newest message; the others come again in time.
    for part in ([("a", 0), ("b", 40), (None, 41)], [("late", 5), ("b", 42), (None, 43), ("late", 6)]):
        for link, day in part:
            _append_file(spark, src, message(day, link, day), QUEUE_SCHEMA)
        out = jobs.first_seen_links(spark, src, sink, horizon="7 days", max_files=1)
    assert sorted(r.msg_offset for r in out.collect()) == [0, 5, 40, 41]


@pytest.mark.parametrize("files", [[[0, 1, 8, 9, 15]], [[0, 1], [8, 9, 15]]])
def test_first_seen_horizon_holds_inside_a_batch(spark, files):
    src = scratch_path(spark, "queue-src")
    for days in files:
        times = [dt.datetime(2025, 10, 1, tzinfo=UTC) + dt.timedelta(days=day) for day in days]
        _append_file(spark, src, [(day, t, json.dumps({"msg_id": str(day), "rss_entry": {"link": "a"}})) for day, t in zip(days, times)], QUEUE_SCHEMA)
    out = jobs.first_seen_links(spark, src, Sink.fresh(spark, "horizon"), horizon="7 days", max_files=1)
    assert sorted(r.msg_offset for r in out.collect()) == [0, 8, 15]


def test_queue_reaches_staging_through_landing(spark):
    src = scratch_path(spark, "queue-src")
    landed, quarantine, staged = (Sink.fresh(spark, n) for n in ("landing", "quarantine", "staging"))
    for start, links in ((0, ["a", "b", None]), (3, ["a", "c"])):
        _append_file(spark, src, _queue_rows(start, links), QUEUE_SCHEMA)
        jobs.land(spark, src, landed, quarantine)
        rows = jobs.stage_landed(spark, landed.path, staged).orderBy("load_timestamp").collect()
    assert [(r.id, json.loads(r.rss_entry)["link"]) for r in rows] == [("0", "a"), ("1", "b"), ("2", None), ("3", "a"), ("4", "c")]
    assert rows[0].rss_entry == '{"title":"t","summary":null,"link":"a","published":null,"source":"s"}'


def test_queue_to_reports_adds_up_to_the_daily_replay(spark, sf0001):
    counts = ["positive_count", "neutral_count", "negative_count", "total_count"]
    report = jobs.queue_to_reports(spark, sf0001)
    messages = queue.decode(spark.read.parquet(f"{sf0001}/queue_messages.parquet"), keep=["enqueued_at"])
    lexicon = spark.read.parquet(f"{sf0001}/lexicon.parquet")
    daily = refresh.replay_recompute(staging_rows(messages, "msg_id", "enqueued_at"), lexicon)
    summed = report.groupBy("date").agg(*[F.sum(c).alias(c) for c in counts])
    assert sorted(summed.collect()) == sorted(daily.select("date", *counts).collect())
    assert report.select("date", "source_name").distinct().count() == report.count()


def test_landing_writes_nothing_for_an_empty_batch(spark):
    src = scratch_path(spark, "queue-src")
    # Made up for the test: a batch whose only message is undecodable.
    _append_file(spark, src, [(0, dt.datetime(2025, 10, 6, tzinfo=UTC), "{cut")], QUEUE_SCHEMA)
    sink, quarantine = Sink.fresh(spark, "landing"), Sink.fresh(spark, "quarantine")
    jobs.land(spark, src, sink, quarantine)
    data = sink.path.replace("file:", "")
    files = [f for _, _, fs in os.walk(data) for f in fs if f.endswith(".json")] if os.path.isdir(data) else []
    assert files == []
    assert spark.read.parquet(quarantine.path).count() == 1


def _labelled(rows):
    """Staging rows from (link, title, source, publish day, load hour), with made-up texts."""
    load = dt.datetime(2025, 10, 20, tzinfo=UTC)
    return [
        (str(k), json.dumps({"title": title, "summary": "good", "link": link, "published": f"2025-10-{day:02}T08:00:00Z", "source": source}), load + dt.timedelta(hours=hour))
        for k, (link, title, source, day, hour) in enumerate(rows)
    ]


BATCHES = [
    [("a", "good", "S", 1, 0), ("b", "bad", "S", 1, 0), ("c", "plain", "T", 2, 0), (None, "good", None, 2, 0)],
    [("a", "bad", "S", 1, 1), ("b", "bad", "T", 1, 1), ("d", "good", "T", 3, 1)],  # another label, another source
    [("e", "good", "S", 1, 2), ("a", "good", "S", 1, 0), ("", "bad", None, 2, 2)],  # late, an older copy, the key of a NULL link
]


def _reports_match(store):
    scored = store.read("article_sentiment")
    full = {"daily_sentiment": rollups.daily_sentiment, "source_sentiment": rollups.source_sentiment, "overall_sentiment": rollups.overall_sentiment}
    for name, rebuild in full.items():
        want = rebuild(scored)
        assert sorted(map(str, store.read(name).select(*want.columns).collect())) == sorted(map(str, want.collect())), name


def test_all_reports_equal_a_rebuild_after_every_batch(spark, lexicon, monkeypatch):
    schema = "id string, rss_entry string, load_timestamp timestamp"
    store = ParquetStore(spark, scratch_path(spark, "changes"))
    files = set()
    for n, rows in enumerate(BATCHES):
        batch = spark.createDataFrame(_labelled(rows), schema)
        if n == 1:  # stops before the scores are stored, and is applied again
            with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
                upsert = store.upsert
                m.setattr(store, "upsert", lambda name, *a: (_ for _ in ()).throw(KeyboardInterrupt) if name == "article_sentiment" else upsert(name, *a))
                stream_refresh.refresh_batch(store, batch, lexicon, name="second")
        stream_refresh.refresh_batch(store, batch, lexicon, name=["first", "second", "third"][n])
        _reports_match(store)
        before, files = files, set(spark.read.parquet(store.path("link_copies")).inputFiles())
        assert before < files
    daily = {r.date.day: (r.positive_count, r.neutral_count, r.negative_count) for r in store.read("daily_sentiment").collect()}
    assert daily == {1: (1, 0, 2), 2: (0, 1, 1), 3: (1, 0, 0)}
    monkeypatch.setattr(stream_refresh, "MERGE_FILES", 1)
    stream_refresh.refresh_batch(store, spark.createDataFrame(_labelled([("a", "good", "S", 1, 9)]), schema), lexicon)
    _reports_match(store)
    assert sorted(r.link or "" for r in store.read("link_copies").collect()) == ["", "", "a", "b", "c", "d", "e"]


def test_a_first_batch_writes_its_texts_twice_before_they_are_stored(spark, monkeypatch):
    texts, write = [], Scratch.materialize

    def noted(self, df, name, *by):
        texts.extend([name] if "title" in df.columns else [])
        return write(self, df, name, *by)

    monkeypatch.setattr(Scratch, "materialize", noted)
    store = ParquetStore(spark, scratch_path(spark, "store"))
    lexicon = spark.createDataFrame([("good", 0.7, None)], "word string, polarity double, intensity double")
    batch = spark.createDataFrame(_labelled([("a", "good", "S", 1, 9), ("b", "so", "S", 2, 9), ("c", "so", None, 2, 9)]), "id string, rss_entry string, load_timestamp timestamp")
    stream_refresh.refresh_batch(store, batch, lexicon)
    assert texts == ["batch-copies", "batch-scores"]
    for table in ("article_events", "article_features", "article_sentiment"):
        assert store.read(table).count() == 3 and store.data_files(table) == 2  # a file for each day
