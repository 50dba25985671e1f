"""Ingest jobs: feed polls, the message queue and landing files, and one-job paths to reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.feedtime import parse_feed_time
from feedlens.functions.measures import pct
from feedlens.operators import marts, polls
from feedlens.plans.warehouse import AS_OF, Warehouse
from feedlens.session import configure, materialize, scratch_path
from feedlens.sources import feeds, landing, queue
from feedlens.sources.staging import flatten_entries, ENTRY_FIELDS, staging_rows
from feedlens.sources.store import ParquetStore
from feedlens.sources.tables import read_table, spread


def _parsed_polls(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return feeds.parse_documents(spread(read_table(spark, root, "feed_polls")))


def _poll_entries(spark: SparkSession, root: str) -> DataFrame:
    return feeds.entries(_parsed_polls(spark, root), keep=["fetched_at"])


def parse_feed_polls(spark: SparkSession, root: str) -> DataFrame:
    """One row per RSS item or Atom entry of every accepted fetch."""
    return feeds.entries(_parsed_polls(spark, root))


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Fetches that give no entries, with the reason."""
    return feeds.rejects(_parsed_polls(spark, root))


def _published(spark: SparkSession, root: str) -> DataFrame:
    seen = read_table(spark, root, "seen_links")
    return polls.first_poll_entries(_poll_entries(spark, root), seen)


def poll_new_entries(spark: SparkSession, root: str) -> DataFrame:
    """Entries published poll by poll: links neither seen before nor published earlier."""
    return _published(spark, root).select("poll_id", "position", *ENTRY_FIELDS)


def publish_polls(store: ParquetStore, entries: DataFrame) -> DataFrame:
    """Publish poll entries whose link the store's ``seen_links`` lacks, and save their links there.

    ``entries`` have ``fetched_at`` beside the entry columns. What is published is written first and then
    remembered, so after a stop in between it is published once more, and never lost. New links are
    appended; the next run, also in another process, resumes from them.
    """
    seen = store.read("seen_links", like=entries.select("link"))
    published = materialize(polls.first_poll_entries(entries, seen), "published")
    store.append("seen_links", published.select("link").distinct())
    return published


def seen_links_after_poll(spark: SparkSession, root: str) -> DataFrame:
    """The seen-link set saved after all polls."""
    store = ParquetStore(spark, scratch_path(spark, "producer"))
    store.replace("seen_links", read_table(spark, root, "seen_links").select("link").distinct())
    publish_polls(store, _poll_entries(spark, root))
    return store.read("seen_links")


def _messages(spark: SparkSession, root: str) -> DataFrame:
    published = _published(spark, root)
    numbered = polls.number_within(published, "feed_url", ["fetched_at", "poll_id", "position"])
    return numbered.withColumn("msg_id", F.col("seq").cast("string"))


def entry_messages(spark: SparkSession, root: str) -> DataFrame:
    """Published entries as JSON queue messages numbered within their feed."""
    msgs = _messages(spark, root)
    return msgs.select("feed_url", "msg_id", queue.encode(msgs, F.col("msg_id")).alias("value"))


def feed_health(spark: SparkSession, root: str) -> DataFrame:
    """Per feed URL: polls, rejected fetches, parsed and new entries, latest title and fetch."""
    parsed = materialize(
        _parsed_polls(spark, root).select(
            "poll_id", "feed_url", "fetched_at", "http_status", "doc", "root", "reason"
        ),
        "parsed-polls",
    )
    per_poll = parsed.select(
        "feed_url",
        "poll_id",
        "fetched_at",
        F.col("reason").isNotNull().alias("rejected"),
        F.when(F.col("reason").isNull(), feeds.document_source(parsed)).alias("source"),
    )
    entries = feeds.entries(parsed, keep=["fetched_at"])
    published = polls.first_poll_entries(entries, read_table(spark, root, "seen_links"))
    n_entries = entries.groupBy("feed_url").agg(F.count(F.lit(1)).alias("entries"))
    n_new = published.groupBy("feed_url").agg(F.count(F.lit(1)).alias("new_entries"))
    ok_key = F.when(~F.col("rejected"), F.struct("fetched_at", "poll_id"))
    base = per_poll.groupBy("feed_url").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(F.col("rejected")).alias("rejected"),
        F.max_by(F.col("source"), ok_key).alias("source"),
        F.max(ok_key).alias("_last"),
    )
    out = base.join(n_entries, "feed_url", "left").join(n_new, "feed_url", "left")
    e = F.coalesce(F.col("entries"), F.lit(0)).cast("bigint")
    n = F.coalesce(F.col("new_entries"), F.lit(0)).cast("bigint")
    return out.select(
        "feed_url",
        F.col("polls").cast("bigint"),
        F.col("rejected").cast("bigint"),
        e.alias("entries"),
        n.alias("new_entries"),
        "source",
        F.col("_last.fetched_at").alias("last_ok_at"),
        pct(n, e).alias("new_pct"),
    )


def feed_source_dim(spark: SparkSession, root: str) -> DataFrame:
    """The source dimension built from parsed feeds, carrying each source's feed URL."""
    entries = _poll_entries(spark, root).withColumn(
        "published_at", F.coalesce(parse_feed_time(F.col("published")), F.col("fetched_at"))
    )
    return marts.dim_source(entries, AS_OF, feed_url=F.col("feed_url"))


def queue_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Queue messages whose body is not a JSON object."""
    configure(spark)
    return queue.rejects(spread(read_table(spark, root, "queue_messages")))


def load_landing(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows of the landing files, each distinct file once."""
    configure(spark)
    return landing.load(spread(read_table(spark, root, "landing_files")))


def landing_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Landing files that are not a JSON array of messages."""
    configure(spark)
    return landing.rejects(spread(read_table(spark, root, "landing_files")))


def _daily_from(staging: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(staging, read_table(spark, root, "lexicon"), materialize=True)
    return wh.daily


def landing_to_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily title sentiment from landing files: load, clean, score and roll up in one job."""
    rows = load_landing(spark, root)
    return _daily_from(staging_rows(rows, "id", "load_timestamp"), spark, root)


def queue_to_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily title sentiment from the message queue: decode, stage, clean, score and roll up."""
    configure(spark)
    decoded = queue.decode(spread(read_table(spark, root, "queue_messages")), keep=["enqueued_at"])
    return _daily_from(staging_rows(decoded, "msg_id", "enqueued_at"), spark, root)


def feeds_to_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily title sentiment from fetched feeds: publish new entries, stage, clean, score, roll up."""
    msgs = _messages(spark, root)
    return _daily_from(staging_rows(msgs, "msg_id", "fetched_at"), spark, root)


def lost_messages(spark: SparkSession, root: str) -> DataFrame:
    """Queue links that are missing from the landing files or from staging, with the message to replay."""
    configure(spark)
    delivered = queue.decode(spread(read_table(spark, root, "queue_messages")), keep=["msg_offset", "enqueued_at"])
    staged = flatten_entries(spread(read_table(spark, root, "rss_staging")))
    return missing_links(delivered, load_landing(spark, root), staged)


def missing_links(delivered: DataFrame, landed: DataFrame, staged: DataFrame) -> DataFrame:
    """Each delivered link that did not reach both tables: its first message and number of deliveries.

    Links are compared as exact text; messages without a link are left out.
    """
    links = delivered.where("link is not null").groupBy("link").agg(
        F.min(F.struct("msg_offset", "enqueued_at")).alias("first"), F.count(F.lit(1)).alias("deliveries")
    )
    for name, rows in (("landed", landed), ("staged", staged)):
        links = links.join(rows.select("link").distinct().withColumn(name, F.lit(True)), "link", "left")
    reached = [F.coalesce(name, F.lit(False)).alias(name) for name in ("landed", "staged")]
    return links.select("link", "first.*", "deliveries", *reached).where("not (landed and staged)")
