"""Keeping articles, facts and daily reports current while staging arrives as a stream.

Each micro-batch is applied by ``refresh_batch`` from ``foreachBatch``. Its copies of links are
appended, and only its links are looked up among the stored copies. The touched events, features
and scores are upserted. The three daily reports follow by signed changes: each article's new labels
are added and its earlier ones taken away. Each day keeps the name of the batch that changed it
last, so a micro-batch that is replayed after a failure counts once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import articles as art
from feedlens.operators import incremental as inc
from feedlens.operators import marts, rollups, sentiment
from feedlens.plans.warehouse import AS_OF
from feedlens.session import Scratch, configure, materialize
from feedlens.sources.staging import flatten_entries
from feedlens.sources.store import PARTITION, ParquetStore
from feedlens.sources.tables import read_table
from feedlens.streaming.streams import Sink, table_stream

# Files of the stored link copies from which they are merged into one copy for each link.
MERGE_FILES = 500

MODES = ("recompute", "append_above")

# Columns of an event that its features lack or count in another way.
EVENT_ONLY = ["link", "title_word_count", "summary_word_count"]


def refresh_batch(
    store: ParquetStore, batch: DataFrame, lexicon: DataFrame, as_of=AS_OF, mode: str = "recompute", name: str | None = None
) -> None:
    """Apply one batch of staging rows to the store.

    ``recompute`` upserts features and scores and changes the reports of every publish day the
    batch touches, so late articles are counted. A batch that is applied again after a failure must
    have the same ``name``. ``append_above`` keeps the original jobs' policies: features
    and scores are insert-only and only days after the stored daily mark are appended.
    The batch's intermediate tables are written once and removed when the batch is applied.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    with Scratch(store.spark) as scratch:
        _apply(store, batch, lexicon, as_of, scratch.materialize, mode, name or uuid.uuid4().hex)


def _latest_copies(store: ParquetStore, entries: DataFrame, materialize) -> DataFrame:
    """The best copy of each link of ``entries`` among them and all stored before; stores theirs.

    Copies are appended by load day, so a batch leaves older files alone. Storing a copy again does no harm.
    """
    load_day = F.to_date("load_timestamp")
    own = materialize(art.latest_per_link(entries), "batch-copies")
    stored = store.read("link_copies")
    kept = own
    if stored is not None:
        links = own.select(F.col("link").alias("_l"))
        copies = own.unionByName(stored.join(links, stored["link"].eqNullSafe(links["_l"]), "left_semi"))
        kept = materialize(art.latest_per_link(copies), "batch-kept")
    store.append("link_copies", own, load_day)
    if store.data_files("link_copies") > MERGE_FILES:
        store.replace("link_copies", art.latest_per_link(store.read("link_copies")), load_day)
    return kept


def _of_days(store: ParquetStore, table: str, days: DataFrame) -> DataFrame | None:
    """The stored rows of some publish days (column ``_d``), read from their partitions only."""
    if not store.exists(table):
        return None
    stored = store.spark.read.parquet(store.path(table))
    return stored.join(days, stored[PARTITION] == days["_d"], "left_semi").drop(PARTITION)


def _change_reports(store: ParquetStore, scored: DataFrame, materialize, name: str) -> None:
    """Bring the reports up to the batch's scores, which must not be stored yet."""
    days = materialize(scored.select(F.to_date("published_at").alias("_d")).distinct(), "batch-days")
    before = _of_days(store, "article_sentiment", days)
    before = scored.limit(0) if before is None else before.join(scored.select("event_id"), "event_id", "left_semi")
    counts = rollups.label_changes(before, scored)
    stored = _of_days(store, "label_counts", days)
    if stored is not None:
        done = stored.where(F.col("batch") == name).select("date").distinct()
        counts = counts.unionByName(stored.drop("batch")).join(done, "date", "left_anti")
    counts = counts.groupBy(*rollups.COUNTED).agg(F.sum("n").alias("n")).where("n > 0").withColumn("batch", F.lit(name))
    store.replace_keys("label_counts", materialize(counts, "batch-counts"), "date")
    current = _of_days(store, "label_counts", days)
    if current is not None:
        for report, rows in rollups.counted_reports(materialize(current, "batch-days-counts")).items():
            store.replace_keys(report, rows, "date")


def _apply(store: ParquetStore, batch: DataFrame, lexicon: DataFrame, as_of, materialize, mode: str, name: str) -> None:
    kept = _latest_copies(store, flatten_entries(batch), materialize)

    changed = art.clean_kept(kept)
    fresh_sources = marts.dim_source(changed, as_of)
    stored_sources = store.read("dim_source")
    if stored_sources is not None:
        fresh_sources = marts.merge_sources(stored_sources, fresh_sources, as_of)
    store.replace("dim_source", fresh_sources)
    days = marts.dim_date(changed)
    stored_days = store.read("dim_date")
    all_days = days if stored_days is None else stored_days.unionByName(days).distinct()
    store.replace("dim_date", all_days)

    events = marts.article_events(changed, store.read("dim_source"), store.read("dim_date"))
    if mode == "append_above":
        events = materialize(events, "batch-events")
        store.upsert("article_events", events, "event_id", "published_at")
        features = marts.article_features(events)
        stored_features = store.read("article_features")
        if stored_features is not None:
            features = inc.new_keys(features, stored_features, "event_id")
        features = materialize(features, "batch-features")
        store.insert_new("article_features", features, "event_id", "published_at")
        store.insert_new("article_sentiment", sentiment.article_sentiment(features, lexicon),
                         "event_id", "published_at")
        scores = store.read("article_sentiment")
        daily = store.read("daily_sentiment")
        if daily is not None:
            mark = inc.high_water_mark(daily, "date", inc.DATE_FLOOR)
            scores = scores.where(F.to_date("published_at").cast("string") > mark)
        store.append_above("daily_sentiment", rollups.daily_sentiment(scores), "date", inc.DATE_FLOOR)
        return
    # Events, features and scores share their texts and days, so all three are written from one table by day.
    features = marts.article_features(events.withColumn("event", F.struct(*EVENT_ONLY)), ["event"])
    whole = materialize(sentiment.article_sentiment(features, lexicon), "batch-scores", F.to_date("published_at"))
    scored = whole.drop("event")
    events = whole.withColumns({c: F.col("event")[c] for c in EVENT_ONLY}).select(*marts.EVENT_COLUMNS)
    store.upsert("article_events", events, "event_id", "published_at", True)
    store.upsert("article_features", scored.select(*marts.FEATURE_COLUMNS), "event_id", "published_at", True)
    _change_reports(store, scored, materialize, name)
    store.upsert("article_sentiment", scored, "event_id", "published_at", True)


def start_refresh(
    spark: SparkSession,
    source: str,
    store: ParquetStore,
    lexicon: DataFrame,
    sink: Sink,
    available_now: bool = True,
    processing_time: str = "1 hour",
    max_files: int | None = None,
    mode: str = "recompute",
):
    """Start the refresh stream over a staging folder (or one-file table)."""
    configure(spark)
    lexicon = materialize(lexicon, "lexicon")
    stream = table_stream(spark, source, max_files=max_files)
    writer = stream.writeStream.option("checkpointLocation", sink.checkpoint).foreachBatch(
        lambda df, batch_id: refresh_batch(store, df, lexicon, mode=mode, name=f"{sink.checkpoint}#{batch_id}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def stream_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Daily sentiment kept current by the refresh stream over staging, read from the store."""
    sink = Sink.fresh(spark, "refresh-stream")
    store = ParquetStore(spark, sink.path)
    q = start_refresh(
        spark, f"{root.rstrip('/')}/rss_staging.parquet", store, read_table(spark, root, "lexicon"), sink
    )
    q.awaitTermination()
    return store.read("daily_sentiment").select("date", *rollups.MEASURES)


def start_scheduled_cycles(
    spark: SparkSession,
    staging_path: str,
    store: ParquetStore,
    lexicon: DataFrame,
    sink: Sink,
    every: str = "1 hour",
    available_now: bool = False,
):
    """Run the audited refresh cycle on a schedule, whenever new staging files have arrived.

    Each trigger (every ``every``) that finds new files runs one full cycle over the staging
    folder and appends its step report to ``<store>/refresh_reports`` with the batch id; a
    failed step leaves its table and every later one as they were.
    """
    from feedlens.plans.refresh import refresh_cycle

    configure(spark)
    lexicon = materialize(lexicon, "lexicon")
    arrivals = table_stream(spark, staging_path)

    def cycle(_batch: DataFrame, batch_id: int) -> None:
        staging = spark.read.parquet(staging_path)
        report = refresh_cycle(spark, store, staging, lexicon).withColumn("batch_id", F.lit(batch_id))
        store.append("refresh_reports", report)

    writer = arrivals.writeStream.option("checkpointLocation", sink.checkpoint).foreachBatch(cycle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()
