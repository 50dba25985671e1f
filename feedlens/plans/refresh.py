"""Refresh cycles: audited model builds, and replays of batched refreshes.

``refresh_cycle`` runs one cycle of the eleven models against a ``ParquetStore``, auditing each
tested table before it is written and skipping every later step after a failure.

The two batched replays compute, as one set-based plan, the tables that running one cycle per
UTC load day would leave behind. Rows loaded on a later day always have a later load time than
rows of earlier days, so the copy of a link kept after batch k is the best copy among that
link's rows of its latest load day up to k. Every (link, load day) group therefore yields the
event its batch upserts, and the final value of each event comes from its latest group (or, for
insert-only features, its earliest one). No batch is run one after another from the Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.measures import LABELS, shares
from feedlens.operators import articles as art
from feedlens.operators import incremental as inc
from feedlens.operators import marts, quality, rollups, sentiment
from feedlens.plans.warehouse import AS_OF, Warehouse, warehouse
from feedlens.schemas import register_views
from feedlens.session import configure, materialize, scratch_path
from feedlens.sources.staging import flatten_entries
from feedlens.sources.store import ParquetStore
from feedlens.sources.tables import read_table, spread

REPORT_SCHEMA = "step_no int, model string, status string, failures bigint"

# Load-time boundary between the two refreshes compared by ``stale_features``.
STALE_CUTOFF = dt.datetime(2026, 10, 15, tzinfo=dt.timezone.utc)


def audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Failing-row counts of the 29 tests over the built tables."""
    wh = warehouse(spark, root)
    # Scores feed both rollups, and every table is audited from its written copy.
    scored = materialize(wh.sentiment, "article_sentiment")
    daily = inc.append_above(
        read_table(spark, root, "stored_trends"), rollups.daily_sentiment(scored), "date", inc.DATE_FLOOR
    )
    overall = inc.append_above(
        read_table(spark, root, "stored_overall"),
        rollups.overall_sentiment(scored),
        "date_source",
        inc.DATE_SOURCE_FLOOR,
    )
    tables = {
        "articles": wh.articles,
        "dim_source": materialize(wh.dim_source, "dim_source"),
        "dim_date": materialize(wh.dim_date, "dim_date"),
        "article_events": materialize(wh.events, "article_events"),
        "daily_sentiment": materialize(daily, "daily_sentiment"),
        "overall_sentiment": materialize(overall, "overall_sentiment"),
    }
    return quality.audit_all(tables)


class _Step:
    def __init__(self, no, model, build, write, tested):
        self.no, self.model, self.build, self.write, self.tested = no, model, build, write, tested


def refresh_cycle(
    spark: SparkSession,
    store: ParquetStore,
    staging: DataFrame,
    lexicon: DataFrame,
    as_of=AS_OF,
) -> DataFrame:
    """Run one refresh cycle into ``store`` and report each step's status and failures.

    A tested table is audited in the form it would have after its write; with any failure it
    is not written and later steps are skipped, leaving their tables as they were.
    """
    configure(spark)

    def prospective_upsert(name, rows, key):
        stored = store.read(name, like=rows)
        return inc.upsert(stored, rows, key)

    def prospective_above(name, rows, column, floor):
        stored = store.read(name, like=rows)
        return inc.append_above(stored, rows, column, floor)

    def named_view(df):
        register_views(spark, store)

    steps = [
        _Step(1, "entries", lambda: flatten_entries(staging), lambda df: store.replace("entries", df), None),
        _Step(2, "articles", lambda: art.clean_articles(store.read("entries")),
              lambda df: store.replace("articles", df), "articles"),
        _Step(3, "dim_source",
              lambda: prospective_upsert("dim_source", marts.dim_source(store.read("articles"), as_of), "source_id"),
              lambda df: store.replace("dim_source", df), "dim_source"),
        _Step(4, "dim_date",
              lambda: prospective_upsert("dim_date", marts.dim_date(store.read("articles")), "date_key"),
              lambda df: store.replace("dim_date", df), "dim_date"),
        _Step(5, "article_events",
              lambda: marts.article_events(store.read("articles"), store.read("dim_source"), store.read("dim_date")),
              lambda df: store.upsert("article_events", df, "event_id", "published_at"), "article_events"),
        _Step(6, "article_features", lambda: marts.article_features(store.read("article_events")),
              lambda df: store.insert_new("article_features", df, "event_id", "published_at"), None),
        _Step(7, "article_sentiment",
              lambda: sentiment.article_sentiment(store.read("article_features"), lexicon),
              lambda df: store.replace("article_sentiment", df), None),
        _Step(8, "daily_sentiment",
              lambda: rollups.daily_sentiment(store.read("article_sentiment")),
              lambda df: store.append_above("daily_sentiment", df, "date", inc.DATE_FLOOR), "daily_sentiment"),
        _Step(9, "source_sentiment",
              lambda: rollups.source_sentiment(store.read("article_sentiment")),
              lambda df: store.append_above("source_sentiment", df, "date_source", inc.DATE_SOURCE_FLOOR), None),
        _Step(10, "named_source_sentiment",
              lambda: rollups.named_source_sentiment(store.read("source_sentiment"), store.read("dim_source")),
              named_view, None),
        _Step(11, "overall_sentiment",
              lambda: rollups.overall_sentiment(store.read("article_sentiment")),
              lambda df: store.append_above("overall_sentiment", df, "date_source", inc.DATE_SOURCE_FLOOR),
              "overall_sentiment"),
    ]
    rows = []
    stopped = False
    for step in steps:
        if stopped:
            rows.append((step.no, step.model, "skipped", None))
            continue
        built = step.build()
        failures = 0
        if step.tested:
            audited = built
            if step.tested == "article_events":
                audited = prospective_upsert("article_events", built, "event_id")
            elif step.tested == "daily_sentiment":
                audited = prospective_above("daily_sentiment", built, "date", inc.DATE_FLOOR)
            elif step.tested == "overall_sentiment":
                audited = prospective_above("overall_sentiment", built, "date_source", inc.DATE_SOURCE_FLOOR)
            parents = {"dim_source": store.read("dim_source", like=built),
                       "dim_date": store.read("dim_date", like=built)} if step.tested == "article_events" else {}
            failures = quality.total_failures(quality.audit(step.tested, audited, parents))
        if failures:
            rows.append((step.no, step.model, "failed", failures))
            stopped = True
            continue
        step.write(built)
        rows.append((step.no, step.model, "written", failures))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def hourly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """One audited refresh cycle from staging to reports in a fresh store seeded with the rollups."""
    configure(spark)
    store = ParquetStore(spark, scratch_path(spark, "refresh-store"))
    store.replace("daily_sentiment", read_table(spark, root, "stored_trends"))
    store.replace("overall_sentiment", read_table(spark, root, "stored_overall"))
    return refresh_cycle(
        spark, store, spread(read_table(spark, root, "rss_staging")), read_table(spark, root, "lexicon")
    )


def batch_events(entries: DataFrame, as_of=AS_OF) -> DataFrame:
    """Every event some daily batch upserts: one per (link, UTC load day), with ``load_day``."""
    by_day = entries.withColumn("load_day", F.to_date("load_timestamp"))
    kept = materialize(art.clean_articles(by_day, by=["load_day"]), "batch-articles")
    return marts.article_events(
        kept, marts.dim_source(kept, as_of), marts.dim_date(kept), carry=["load_day"]
    )


def _pick(events: DataFrame, latest: bool) -> DataFrame:
    """One row per event_id, from its latest (or earliest) batch day."""
    cols = [c for c in events.columns if c not in ("event_id", "load_day")]
    value = F.struct(*[F.col(c) for c in cols])
    pick = F.max_by if latest else F.min_by
    agg = events.groupBy("event_id").agg(
        pick(value, F.col("load_day")).alias("v"), F.min("load_day").alias("first_day")
    )
    return agg.select("event_id", *[F.col(f"v.{c}").alias(c) for c in cols], "first_day")


def replay_events(staging: DataFrame) -> DataFrame:
    """Every event the daily batches upsert, one per (link, load day), written once."""
    return materialize(batch_events(flatten_entries(staging)), "batch-events")


def recompute_events(staging: DataFrame) -> DataFrame:
    """Events after upserting every daily batch, each with its values from the last batch."""
    return _pick(replay_events(staging), latest=True).drop("first_day")


def replay_recompute(staging: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The daily table after daily batches with upserted events and recomputed days."""
    final = recompute_events(staging)
    scored = sentiment.title_sentiment(marts.article_features(final), lexicon)
    return rollups.daily_sentiment(scored)


def replay_source_names(staging: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Title sentiment per day and source name after daily batches with upserted events."""
    scored = sentiment.title_sentiment(marts.article_features(recompute_events(staging)), lexicon)
    sources = marts.dim_source(flatten_entries(staging), AS_OF)
    return rollups.source_name_sentiment(rollups.named_source_sentiment(rollups.source_sentiment(scored), sources))


def replay_append_above(staging: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The daily table after daily batches with insert-only features and append-above days.

    A publish date d is first computed in the batch k0(d) that first stores a feature of that
    date, and is appended then only if no earlier-stored feature has a later date; its counts
    are those of the features of date d stored by batch k0(d).
    """
    first = _pick(replay_events(staging), latest=False)
    features = marts.article_features(first.drop("first_day")).join(
        first.select("event_id", "first_day"), "event_id"
    )
    scored = sentiment.title_sentiment(features, lexicon)
    per_batch = rollups.label_rollup(
        scored, [rollups.publish_date().alias("date"), F.col("first_day")], F.col("title_sentiment_label")
    )
    counts = [f"{n}_count" for n in LABELS] + ["total_count"]
    per_date = per_batch.groupBy("date").agg(
        F.min(F.struct("first_day", *counts)).alias("m")
    ).select("date", F.col("m.first_day").alias("k0"), *[F.col(f"m.{c}").alias(c) for c in counts])
    # One row per publish date, so this single-partition window is bounded by the calendar.
    later = Window.orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    kept = per_date.withColumn("later_k0", F.min("k0").over(later)).where(
        F.col("later_k0").isNull() | (F.col("later_k0") >= F.col("k0"))
    )
    return kept.select("date", *counts, *shares())


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return spread(read_table(spark, root, "rss_staging")), read_table(spark, root, "lexicon")


def batched_refresh_recompute(spark: SparkSession, root: str) -> DataFrame:
    """The daily table after one refresh per UTC load day, upserting and recomputing days."""
    return replay_recompute(*_inputs(spark, root))


def batched_refresh_append_above(spark: SparkSession, root: str) -> DataFrame:
    """The daily table after one refresh per UTC load day, insert-only and append-above."""
    return replay_append_above(*_inputs(spark, root))


def duplicate_event_keys(spark: SparkSession, root: str) -> DataFrame:
    """Links holding more than one event after the batched refresh (fallback times differed)."""
    final = recompute_events(_inputs(spark, root)[0])
    agg = final.groupBy("link").agg(
        F.count_distinct("event_id").cast("bigint").alias("events"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
    )
    return agg.where(F.col("events") > 1)


def stale_features(spark: SparkSession, root: str, cutoff=STALE_CUTOFF) -> DataFrame:
    """Events whose insert-only features kept an older title or summary after a second refresh."""
    configure(spark)
    staging = spread(read_table(spark, root, "rss_staging"))
    first = Warehouse(staging.where(F.col("load_timestamp") < F.lit(cutoff)), materialize=True)
    second = Warehouse(staging, materialize=True)
    events = inc.upsert(first.events, second.events, "event_id")
    feats = first.features.select(
        "event_id",
        F.col("title").alias("feature_title"),
        F.col("summary").alias("feature_summary"),
    )
    joined = feats.join(
        events.select(
            "event_id", F.col("title").alias("event_title"), F.col("summary").alias("event_summary")
        ),
        "event_id",
    )
    changed = ~F.col("feature_title").eqNullSafe(F.col("event_title")) | ~F.col(
        "feature_summary"
    ).eqNullSafe(F.col("event_summary"))
    return joined.where(changed).select(
        "event_id", "feature_title", "event_title", "feature_summary", "event_summary"
    )
