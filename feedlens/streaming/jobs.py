"""Streaming jobs over the input tables, each run until its input is drained.

Every job writes through checkpointed file sinks under the session's checkpoint root and
returns the sink's contents read back as a batch DataFrame. Started again with the same
``Sink``, a job resumes from its checkpoint: files already processed are not read again and
state (seen links, loaded files) is restored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.plans.refresh import replay_source_names
from feedlens.session import configure
from feedlens.sources import feeds, landing, queue
from feedlens.sources.staging import ENTRY_FIELDS
from feedlens.sources.tables import read_table
from feedlens.streaming.streams import Sink, drain, first_seen, first_seen_within, run_to_files, table_stream

LANDED_SCHEMA = (
    "msg_id string, rss_entry struct<title: string, summary: string, link: string, published: string, "
    "source: string>, enqueued_at string, ingest_date string"
)

# How long the bounded first-seen filter remembers a link, in enqueue time.
FIRST_SEEN_HORIZON = "7 days"

# Records per landing file, and the flush interval of a continuously running landing stream.
LANDING_FILE_RECORDS = 100
LANDING_FLUSH_INTERVAL = "15 minutes"


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def first_seen_links(
    spark: SparkSession, source: str, sink: Sink, horizon: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Decoded queue messages, each link passed once; returns the sink's rows."""
    configure(spark)
    stream = queue.decode(table_stream(spark, source, max_files), keep=["msg_offset", "enqueued_at"])
    if horizon:
        drain(first_seen_within(stream.select("link", "enqueued_at", "msg_offset"), sink, "link", "enqueued_at", horizon))
    else:
        drain(run_to_files(first_seen(stream, "link").select("link", "msg_offset"), sink))
    return spark.read.parquet(sink.path).select("link", "msg_offset")


def stream_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Each link of the message queue passed on once, with never-expiring state."""
    return first_seen_links(spark, _path(root, "queue_messages"), Sink.fresh(spark, "first-seen"))


def stream_first_seen_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Links passed on unless they were passed within a horizon of enqueue time before."""
    return first_seen_links(
        spark, _path(root, "queue_messages"), Sink.fresh(spark, "first-seen-horizon"), FIRST_SEEN_HORIZON
    )


def start_landing(
    spark: SparkSession,
    source: str,
    sink: Sink,
    quarantine: Sink,
    max_files: int | None = None,
    available_now: bool = True,
    flush_every: str = LANDING_FLUSH_INTERVAL,
):
    """Start landing queue messages as JSON, one folder per UTC day, 100 records per file.

    Without ``available_now`` the sink flushes on a processing-time trigger (every 15 minutes
    by default); an empty micro-batch writes no file. Undecodable bodies go to the quarantine
    sink. Returns the landing and quarantine queries.
    """
    configure(spark)
    stream = table_stream(spark, source, max_files)
    decoded = queue.decode(stream, keep=["enqueued_at"]).select(
        "msg_id",
        F.struct(*ENTRY_FIELDS).alias("rss_entry"),
        F.date_format("enqueued_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("enqueued_at"),
        F.date_format("enqueued_at", "yyyy-MM-dd").alias("ingest_date"),
    )
    landed = run_to_files(
        decoded, sink, fmt="json", partition_by=["ingest_date"],
        options={"maxRecordsPerFile": str(LANDING_FILE_RECORDS), "ignoreNullFields": "false"},
        available_now=available_now, processing_time=flush_every,
    )
    rejected = run_to_files(
        queue.rejects(stream), quarantine, available_now=available_now, processing_time=flush_every
    )
    return landed, rejected


def land(
    spark: SparkSession, source: str, sink: Sink, quarantine: Sink, max_files: int | None = None
) -> DataFrame:
    """Land everything available, then return the landed records read back."""
    drain(*start_landing(spark, source, sink, quarantine, max_files))
    return spark.read.schema(LANDED_SCHEMA).json(sink.path)


def land_messages(spark: SparkSession, root: str) -> DataFrame:
    """Queue messages landed as daily JSON folders, read back."""
    landed = land(
        spark, _path(root, "queue_messages"), Sink.fresh(spark, "landing"), Sink.fresh(spark, "queue-quarantine")
    )
    return landed.select("ingest_date", "msg_id", "rss_entry.*")


def stage_landed(spark: SparkSession, landed: str, sink: Sink, max_files: int | None = None) -> DataFrame:
    """Load the messages landed under the folder ``landed`` into staging, each file once.

    A staging row has the message's ``id``, its payload ``rss_entry`` as JSON text and, as load
    time, the time at which it entered the queue.
    """
    configure(spark)
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = reader.json(landed).select(
        F.col("msg_id").alias("id"),
        F.to_json("rss_entry", {"ignoreNullFields": "false"}).alias("rss_entry"),
        F.col("enqueued_at").cast("timestamp").alias("load_timestamp"),
    )
    drain(run_to_files(rows, sink))
    return spark.read.parquet(sink.path)


def queue_to_reports(spark: SparkSession, root: str) -> DataFrame:
    """Daily title sentiment per source name, from the queue through landing and staging.

    The landing and staging streams run one after the other from their checkpoints; the warehouse
    is then refreshed in batches of one UTC load day, replayed as one plan.
    """
    landed = Sink.fresh(spark, "landing")
    land(spark, _path(root, "queue_messages"), landed, Sink.fresh(spark, "queue-quarantine"))
    staging = stage_landed(spark, landed.path, Sink.fresh(spark, "staging"))
    return replay_source_names(staging, read_table(spark, root, "lexicon"))


def load_landing_stream(
    spark: SparkSession, source: str, sink: Sink, rejects: Sink, max_files: int | None = None
) -> DataFrame:
    """Load each new landing file into staging exactly once; invalid files go to rejects."""
    configure(spark)
    files = first_seen(table_stream(spark, source, max_files), "file_name")
    staged = run_to_files(landing.load(files), sink)
    rejected = run_to_files(landing.rejects(files), rejects)
    drain(staged, rejected)
    return spark.read.parquet(sink.path)


def stream_landing(spark: SparkSession, root: str) -> DataFrame:
    """Landing files loaded into staging exactly once, read back."""
    return load_landing_stream(
        spark, _path(root, "landing_files"), Sink.fresh(spark, "staging"), Sink.fresh(spark, "landing-rejects")
    )


def ingest_feeds(
    spark: SparkSession, source: str, seen_path: str, sink: Sink, rejects: Sink,
    max_files: int | None = None,
) -> DataFrame:
    """Parse fetched feeds, drop links seen before or already landed, land new entries.

    Each new entry is landed as a JSON message whose id is its poll and position; the
    first-seen state lives in the checkpoint. Broken documents go to the rejects sink.
    """
    configure(spark)
    parsed = feeds.parse_documents(table_stream(spark, source, max_files))
    seen = spark.read.parquet(seen_path).select(F.col("link").alias("_seen"))
    entries = feeds.entries(parsed)
    fresh = entries.join(seen, entries["link"].eqNullSafe(seen["_seen"]), "left_anti")
    new = first_seen(fresh, "link")
    msg_id = F.concat_ws(":", F.col("poll_id").cast("string"), F.col("position").cast("string"))
    out = new.select("link", "poll_id", "title", "summary", "published", "source",
                     queue.encode(new, msg_id).alias("value"))
    landed = run_to_files(out, sink)
    rejected = run_to_files(feeds.rejects(parsed), rejects)
    drain(landed, rejected)
    return spark.read.parquet(sink.path)


def stream_ingest_feeds(spark: SparkSession, root: str) -> DataFrame:
    """New feed entries landed once per link by the checkpointed feed stream, read back."""
    landed = ingest_feeds(
        spark, _path(root, "feed_polls"), _path(root, "seen_links"),
        Sink.fresh(spark, "feed-messages"), Sink.fresh(spark, "feed-rejects"),
    )
    return landed.select("link", "poll_id", "title", "summary", "published", "source")
