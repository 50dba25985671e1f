"""Warehouse jobs from staged messages to reports.

``Warehouse`` chains the models lazily (entries, articles, dimensions, events, features,
sentiment), so each job below is one Catalyst plan over the input tables. Functions named after
a table or report take ``(spark, root)``, where ``root`` is the folder holding the input tables.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.feedtime import feed_wall_clock, parse_feed_time
from feedlens.functions.measures import LABELS, pct, pct_or_zero, shares
from feedlens.functions.text import event_key
from feedlens.operators import articles as art
from feedlens.operators import incremental as inc
from feedlens.operators import marts, rollups, sentiment
from feedlens.session import configure, materialize, scratch_path
from feedlens.sources.staging import flatten_entries, staging_payload
from feedlens.sources.store import ParquetStore
from feedlens.sources.tables import read_table, spread

# As-of time of the source dimension's activity flag for the shipped table snapshot.
AS_OF = dt.datetime(2026, 12, 15, tzinfo=dt.timezone.utc)


class Warehouse:
    """The chain of models built from one staging DataFrame."""

    def __init__(
        self,
        staging: DataFrame,
        lexicon: DataFrame | None = None,
        as_of=AS_OF,
        materialize: bool = False,
    ):
        self.staging = staging
        self.lexicon = lexicon
        self.as_of = as_of
        self.materialize = materialize

    @cached_property
    def entries(self) -> DataFrame:
        return flatten_entries(self.staging)

    @cached_property
    def articles(self) -> DataFrame:
        """Articles; with ``materialize`` they are written once under the shared checkpoint folder.

        Articles have several readers (both dimensions, whose sizes are checked before they are
        broadcast, and the event fact), so cutting the lineage here keeps the staging parse and
        the shuffle on ``link`` from running once per reader.
        """
        articles = art.clean_articles(self.entries)
        if self.materialize:
            articles = materialize(articles, "articles")
        return articles

    @cached_property
    def dim_source(self) -> DataFrame:
        dim = marts.dim_source(self.articles, self.as_of)
        return materialize(dim, "dim_source") if self.materialize else dim

    @cached_property
    def dim_date(self) -> DataFrame:
        dim = marts.dim_date(self.articles)
        return materialize(dim, "dim_date") if self.materialize else dim

    @cached_property
    def events(self) -> DataFrame:
        return marts.article_events(self.articles, self.dim_source, self.dim_date)

    @cached_property
    def features(self) -> DataFrame:
        return marts.article_features(self.events)

    @cached_property
    def sentiment(self) -> DataFrame:
        if self.lexicon is None:
            raise ValueError("a lexicon is required for scoring")
        return sentiment.article_sentiment(self.features, self.lexicon)

    @cached_property
    def title_sentiment(self) -> DataFrame:
        """Title scores and labels with the event key, publish time and hour.

        The title-label reports group only by publish day or hour, so they are scored straight
        from the articles, without the dimension lookups of the full feature table.
        """
        if self.lexicon is None:
            raise ValueError("a lexicon is required for scoring")
        lean = self.articles.select(
            event_key(F.col("link"), F.col("published_at")).alias("event_id"),
            "title",
            "published_at",
            F.hour("published_at").alias("published_hour"),
        )
        return sentiment.title_sentiment(lean, self.lexicon)

    @cached_property
    def daily(self) -> DataFrame:
        return rollups.daily_sentiment(self.title_sentiment)

    @cached_property
    def source_daily(self) -> DataFrame:
        scored = sentiment.title_sentiment(self.features, self.lexicon)
        return rollups.source_sentiment(scored)

    @cached_property
    def overall_daily(self) -> DataFrame:
        return rollups.overall_sentiment(self.sentiment)


def warehouse(spark: SparkSession, root: str, scored: bool = True) -> Warehouse:
    """The model chain over the staging table under ``root`` (and its lexicon when scored)."""
    configure(spark)
    staging = spread(read_table(spark, root, "rss_staging"))
    lexicon = read_table(spark, root, "lexicon") if scored else None
    return Warehouse(staging, lexicon, materialize=True)


def build_entries(spark: SparkSession, root: str) -> DataFrame:
    """Typed entry columns of every staged message (publish time falling back to load time)."""
    return warehouse(spark, root, scored=False).entries


def build_articles(spark: SparkSession, root: str) -> DataFrame:
    """The latest loaded copy of each link with its MD5 key and tag-free summary."""
    return warehouse(spark, root, scored=False).articles


def build_dim_source(spark: SparkSession, root: str) -> DataFrame:
    """The source dimension over the articles."""
    return warehouse(spark, root, scored=False).dim_source


def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The date dimension of the articles' UTC publish days."""
    return warehouse(spark, root, scored=False).dim_date


def build_article_events(spark: SparkSession, root: str) -> DataFrame:
    """The article event fact, as upserted into an empty store."""
    return warehouse(spark, root, scored=False).events


def build_article_features(spark: SparkSession, root: str) -> DataFrame:
    """Event features, as inserted into an empty feature store."""
    return warehouse(spark, root, scored=False).features


def score_article_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon scores and labels of every article's title and summary."""
    return warehouse(spark, root).sentiment


def daily_sentiment_full(spark: SparkSession, root: str) -> DataFrame:
    """Daily title-label counts and shares over all staged data, rebuilt from scratch."""
    return warehouse(spark, root).daily


def build_daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily table after appending only days after its latest stored day."""
    stored = read_table(spark, root, "stored_trends")
    return inc.append_above(stored, warehouse(spark, root).daily, "date", inc.DATE_FLOOR)


def recompute_daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily table with every computed day rebuilt and other days kept."""
    stored = read_table(spark, root, "stored_trends")
    return inc.replace_keys(stored, warehouse(spark, root).daily, "date")


def build_source_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per-day, per-source title sentiment, as first written to an empty table."""
    return warehouse(spark, root).source_daily


def build_overall_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """The stored overall table after appending rows above its largest date_source key."""
    stored = read_table(spark, root, "stored_overall")
    computed = warehouse(spark, root).overall_daily
    return inc.append_above(stored, computed, "date_source", inc.DATE_SOURCE_FLOOR)


def named_source_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """The per-source reporting view with source names, newest day first."""
    wh = warehouse(spark, root)
    return rollups.named_source_sentiment(wh.source_daily, wh.dim_source)


def source_name_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """The reporting view re-aggregated by source name."""
    wh = warehouse(spark, root)
    return rollups.source_name_sentiment(rollups.named_source_sentiment(wh.source_daily, wh.dim_source))


def late_rollup_rows(spark: SparkSession, root: str) -> DataFrame:
    """Computed days the incremental daily job drops (on or before the mark), with both totals."""
    stored = read_table(spark, root, "stored_trends")
    mark = inc.high_water_mark(stored, "date", inc.DATE_FLOOR)
    computed = warehouse(spark, root).daily.where(F.col("date").cast("string") <= mark)
    totals = stored.select("date", F.col("total_count").alias("stored_total"))
    return computed.join(totals, "date", "left").select(
        "date",
        F.col("total_count").alias("computed_total"),
        "stored_total",
        F.col("stored_total").isNotNull().alias("in_store"),
    )


def rollup_marks(spark: SparkSession, root: str) -> DataFrame:
    """The high-water marks of the stored daily and overall tables."""
    configure(spark)
    trends = read_table(spark, root, "stored_trends")
    overall = read_table(spark, root, "stored_overall")
    t = trends.agg(
        F.lit("stored_trends").alias("table_name"),
        F.coalesce(F.date_format(F.max("date"), "yyyy-MM-dd"), F.lit(inc.DATE_FLOOR)).alias("mark"),
    )
    o = overall.agg(
        F.lit("stored_overall").alias("table_name"),
        F.coalesce(F.max("date_source"), F.lit(inc.DATE_SOURCE_FLOOR)).alias("mark"),
    )
    return t.unionByName(o)


def hourly_publish_profile(spark: SparkSession, root: str) -> DataFrame:
    """Title-label counts and shares per UTC publish hour."""
    return rollups.hourly_profile(warehouse(spark, root).title_sentiment)


def weekday_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Daily rollup joined to the date dimension and summed per day of week."""
    wh = warehouse(spark, root)
    days = wh.dim_date.select(F.col("full_date").alias("date"), "day_of_week", "is_weekend")
    counts = [f"{n}_count" for n in LABELS] + ["total_count"]
    agg = wh.daily.join(days, "date").groupBy("day_of_week", "is_weekend").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counts]
    )
    return agg.select("day_of_week", "is_weekend", *counts, *shares(pct_or_zero))


def _publisher_events(wh: Warehouse) -> DataFrame:
    """Events with the publisher's wall clock of their kept copy's publish text."""
    kept = art.clean_articles(flatten_entries(wh.staging, keep_published=True), carry=["published"])
    local = F.coalesce(
        feed_wall_clock(F.col("published")),
        F.col("load_timestamp").cast("timestamp_ntz"),
    )
    return kept.select(
        event_key(F.col("link"), F.col("published_at")).alias("event_id"),
        local.alias("published_local"),
    )


def publisher_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Each event's publisher wall-clock time, local date key and local hour."""
    wh = warehouse(spark, root, scored=False)
    ev = _publisher_events(wh)
    return ev.select(
        "event_id",
        "published_local",
        marts.date_key(F.col("published_local")).alias("local_date_key"),
        F.hour("published_local").alias("local_hour"),
    )


def publisher_daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Title-label counts and shares per publisher-local calendar day."""
    wh = warehouse(spark, root)
    cal = _publisher_events(wh).select("event_id", F.to_date("published_local").alias("date"))
    scored = wh.title_sentiment.join(cal, "event_id")
    return rollups.label_rollup(scored, [F.col("date")], F.col("title_sentiment_label"))


def staging_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table: staged rows that would break the article tests, with the first failing reason."""
    configure(spark)
    store = ParquetStore(spark, scratch_path(spark, "quarantine"))
    store.replace("staging_quarantine", unfit_rows(spread(read_table(spark, root, "rss_staging"))))
    return store.read("staging_quarantine")


def unfit_rows(staging: DataFrame) -> DataFrame:
    """``id``, ``load_timestamp`` and ``reason`` of staged rows without a payload, a link or a title."""
    v = staging_payload(staging)
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    link = F.try_variant_get(v, "$.link", "string")
    title = F.try_variant_get(v, "$.title", "string")
    reason = (
        F.when(~is_object, F.lit("no_payload"))
        .when(link.isNull(), F.lit("no_link"))
        .when(title.isNull(), F.lit("no_title"))
    )
    return staging.select("id", "load_timestamp", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def redelivery_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per source: staged messages, distinct links, superseded copies and edited copies."""
    wh = warehouse(spark, root, scored=False)
    kept = wh.articles.select(F.col("link").alias("_link"), F.col("title").alias("_kept_title"))
    e = wh.entries
    joined = e.join(kept, e["link"].eqNullSafe(kept["_link"]), "left")
    agg = joined.groupBy("source").agg(
        F.count(F.lit(1)).alias("messages"),
        (F.count_distinct("link") + F.max(F.col("link").isNull().cast("int"))).alias("distinct_links"),
        F.count_if(~F.col("title").eqNullSafe(F.col("_kept_title"))).alias("edited"),
    )
    return agg.select(
        "source",
        F.col("messages").cast("bigint"),
        F.col("distinct_links").cast("bigint"),
        (F.col("messages") - F.col("distinct_links")).cast("bigint").alias("superseded"),
        F.col("edited").cast("bigint"),
    )


def fallback_time_report(spark: SparkSession, root: str) -> DataFrame:
    """Per source and UTC load day: entries whose publish time was missing or unreadable."""
    configure(spark)
    staging = spread(read_table(spark, root, "rss_staging"))
    fields = flatten_entries(staging, keep_published=True)
    unreadable = F.col("published").isNotNull() & parse_feed_time(F.col("published")).isNull()
    agg = fields.groupBy("source", F.to_date("load_timestamp").alias("load_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("published").isNull()).cast("bigint").alias("missing"),
        F.count_if(unreadable).cast("bigint").alias("unreadable"),
    )
    return agg.select(
        "source", "load_date", "rows", "missing", "unreadable",
        pct(F.col("missing") + F.col("unreadable"), F.col("rows")).alias("fallback_pct"),
    )
