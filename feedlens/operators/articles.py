"""Cleaning staged entries into articles: one kept copy per link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import md5_hex, strip_tags

ARTICLE_COLUMNS = [
    "id", "clean_id", "link", "published_at", "source", "summary", "title", "load_timestamp",
]


def latest_per_link(
    entries: DataFrame, carry: list[str] | None = None, by: list[str] | None = None
) -> DataFrame:
    """Keep one entry per distinct link (exact text; all NULL links form one group).

    The kept copy has the latest ``load_timestamp``; ties go to the larger integer ``id``, then
    the larger title, summary_html, published_at and source, NULL losing. This is a ``max`` over
    a struct whose field order is the ranking, so each task pre-aggregates its rows before the
    shuffle on ``link`` and a link with many copies never lands whole in one task.
    ``carry`` names extra columns to keep from the kept copy; ``by`` adds grouping columns
    (such as a batch day) next to ``link``, and they are kept in the output.
    """
    carry = carry or []
    by = by or []
    ranked = F.struct(
        F.col("load_timestamp").alias("k_load"),
        F.col("id").try_cast("bigint").alias("k_id"),
        F.col("title").alias("k_title"),
        F.col("summary_html").alias("k_summary"),
        F.col("published_at").alias("k_published"),
        F.col("source").alias("k_source"),
        F.col("id").alias("k_id_text"),
        *[F.col(c).alias(f"c_{c}") for c in carry],
    )
    kept = entries.groupBy("link", *by).agg(F.max(ranked).alias("k"))
    return kept.select(
        *by,
        F.col("k.k_id_text").alias("id"),
        "link",
        F.col("k.k_published").alias("published_at"),
        F.col("k.k_source").alias("source"),
        F.col("k.k_summary").alias("summary_html"),
        F.col("k.k_title").alias("title"),
        F.col("k.k_load").alias("load_timestamp"),
        *[F.col(f"k.c_{c}").alias(c) for c in carry],
    )


def clean_articles(
    entries: DataFrame, carry: list[str] | None = None, by: list[str] | None = None
) -> DataFrame:
    """Articles: the kept copy of each link, an MD5 link key and the summary without tags."""
    carry = carry or []
    by = by or []
    return clean_kept(latest_per_link(entries, carry, by), by, carry)


def clean_kept(
    kept: DataFrame, by: list[str] | None = None, carry: list[str] | None = None
) -> DataFrame:
    """Article columns of kept entry copies: MD5 link key and tag-free summary.

    ``by`` columns come first and ``carry`` columns last, as ``latest_per_link`` keeps them.
    """
    by = by or []
    carry = carry or []
    return kept.select(
        *by,
        "id",
        md5_hex(F.col("link")).alias("clean_id"),
        "link",
        "published_at",
        "source",
        strip_tags(F.col("summary_html")).alias("summary"),
        "title",
        "load_timestamp",
        *carry,
    )
