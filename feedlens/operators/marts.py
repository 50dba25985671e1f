"""The star schema: source and date dimensions, the event fact and its features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import (
    engagement_score,
    event_key,
    md5_hex,
    split_word_count,
    url_host,
    whitespace_word_count,
)

DIM_SOURCE_COLUMNS = [
    "source_id", "source_name", "domain", "feed_url", "first_seen", "last_seen", "active_flag",
    "load_timestamp",
]
DIM_DATE_COLUMNS = [
    "date_key", "full_date", "year", "month", "day", "quarter", "day_of_week", "is_weekend",
]
EVENT_COLUMNS = [
    "event_id", "source_id", "date_key", "link", "title", "summary", "published_at",
    "load_timestamp", "title_word_count", "summary_word_count",
]
FEATURE_COLUMNS = [
    "event_id", "title", "summary", "source_id", "date_key", "published_at", "load_timestamp",
    "title_word_count", "summary_word_count", "engagement_score", "published_hour",
]

# A source is active when its last article is at most this many days before the as-of time.
ACTIVE_DAYS = 30


def date_key(d: Column) -> Column:
    """A date as the integer yyyymmdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def dim_source(
    articles: DataFrame,
    as_of: dt.datetime,
    feed_url: Column | None = None,
    seen_at: str = "published_at",
) -> DataFrame:
    """One row per distinct non-NULL source name, keyed by the MD5 of the name.

    ``domain`` is the smallest lower-cased link host; ``first_seen``/``last_seen`` the least and
    greatest ``seen_at``; active means seen within 30 days of ``as_of``.
    """
    url = F.min(feed_url) if feed_url is not None else F.lit(None).cast("string")
    agg = (
        articles.where(F.col("source").isNotNull())
        .groupBy(F.col("source").alias("source_name"))
        .agg(
            F.min(url_host(F.col("link"))).alias("domain"),
            url.alias("feed_url"),
            F.min(seen_at).alias("first_seen"),
            F.max(seen_at).alias("last_seen"),
        )
    )
    return source_rows(agg, as_of)


def merge_sources(stored: DataFrame, fresh: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Upsert of source rows that keeps history: earliest first and latest last time per name."""
    agg = stored.unionByName(fresh).groupBy("source_name").agg(
        F.min("domain").alias("domain"),
        F.min("feed_url").alias("feed_url"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return source_rows(agg, as_of)


def source_rows(agg: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Dimension rows from per-name aggregates (source_name, domain, feed_url, first/last seen)."""
    as_of_col = F.lit(as_of).cast("timestamp")
    return agg.select(
        md5_hex(F.col("source_name")).alias("source_id"),
        "source_name",
        "domain",
        "feed_url",
        "first_seen",
        "last_seen",
        (F.col("last_seen") >= as_of_col - F.expr(f"INTERVAL {ACTIVE_DAYS} DAYS")).alias("active_flag"),
        as_of_col.alias("load_timestamp"),
    )


def calendar_rows(dates: DataFrame, date_col: str = "full_date") -> DataFrame:
    """Calendar attributes of each date: key, parts, quarter, weekday (1 = Sunday), weekend."""
    d = F.col(date_col)
    dow = F.dayofweek(d)
    return dates.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        dow.alias("day_of_week"),
        dow.isin(1, 7).alias("is_weekend"),
    )


def dim_date(articles: DataFrame) -> DataFrame:
    """One row per distinct UTC publish date of the articles."""
    days = articles.select(F.to_date("published_at").alias("full_date")).where(
        F.col("full_date").isNotNull()
    ).distinct()
    return calendar_rows(days)


def _one_per_key(articles: DataFrame, carry: list[str]) -> DataFrame:
    """Of two articles that share an event key, the one loaded last, a NULL link losing a tie.

    Only a NULL and an empty link published at one time give one key, so only such rows are grouped.
    """
    unnamed = F.coalesce("link", F.lit("")) == ""
    row = F.struct(*[F.col(c) for c in articles.columns])
    last = articles.where(unnamed).groupBy("published_at", *carry).agg(F.max_by(row, F.struct("load_timestamp", "link")).alias("row"))
    return articles.where(~unnamed).unionByName(last.select("row.*"))


def article_events(
    articles: DataFrame, sources: DataFrame, dates: DataFrame, carry: list[str] | None = None
) -> DataFrame:
    """The event fact: one row per article with its key, dimension keys and word counts.

    Dimension keys are looked up by left joins, so a name or day without a dimension row gets
    NULL. ``carry`` keeps extra article columns at the end; articles that differ in them may share a key.
    """
    carry = carry or []
    articles = _one_per_key(articles, carry)
    s = sources.select(F.col("source_name").alias("_sname"), "source_id")
    d = dates.select(F.col("full_date").alias("_day"), "date_key")
    joined = (
        articles.join(s, articles["source"] == s["_sname"], "left")
        .join(d, F.to_date(articles["published_at"]) == d["_day"], "left")
    )
    return joined.select(
        event_key(F.col("link"), F.col("published_at")).alias("event_id"),
        "source_id",
        "date_key",
        "link",
        "title",
        "summary",
        "published_at",
        "load_timestamp",
        whitespace_word_count(F.col("title")).alias("title_word_count"),
        whitespace_word_count(F.col("summary")).alias("summary_word_count"),
        *carry,
    )


def article_features(events: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Derived features of events: split word counts, engagement score, UTC publish hour.

    ``carry`` keeps extra event columns at the end.
    """
    tw = split_word_count(F.col("title"))
    sw = split_word_count(F.col("summary"))
    return events.select(
        "event_id",
        "title",
        "summary",
        "source_id",
        "date_key",
        "published_at",
        "load_timestamp",
        tw.alias("title_word_count"),
        sw.alias("summary_word_count"),
        engagement_score(tw, sw).alias("engagement_score"),
        F.hour("published_at").alias("published_hour"),
        *(carry or []),
    )
