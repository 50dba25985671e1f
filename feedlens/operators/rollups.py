"""Daily sentiment reports: counts and shares of each label per day, source or hour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.measures import LABELS, MEASURES, label_counts, pct_or_zero, shares


def label_rollup(df: DataFrame, keys: Sequence[Column], label: Column, rows: Column | None = None) -> DataFrame:
    """Count each label and all rows per key and add the rounded shares (NULL for no rows).

    A NULL or unrecognised label counts toward the total only; NULL keys form their own group.
    ``rows`` says how many rows each stands for, if not one. One ``groupBy`` with partial aggregation, so hot days or sources are combined map-side.
    """
    agg = df.groupBy(*keys).agg(*label_counts(label, rows))
    key_names = agg.columns[: len(keys)]
    return agg.select(*key_names, *[f"{n}_count" for n in LABELS], "total_count", *shares())


def publish_date(ts: str = "published_at") -> Column:
    """The UTC calendar day of a timestamp (the session runs in UTC)."""
    return F.to_date(F.col(ts))


def date_source(date: Column, source_id: Column) -> Column:
    """Text key ``yyyy-MM-dd_<source_id>``; NULL when either part is NULL."""
    return F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit("_"), source_id)


def overall_label() -> Column:
    """The title's label, or the summary's when the title has none."""
    return F.coalesce(F.col("title_sentiment_label"), F.col("summary_sentiment_label"))


def daily_sentiment(scored: DataFrame, label: Column | None = None) -> DataFrame:
    """Counts and shares of the title label per UTC publish date."""
    label = F.col("title_sentiment_label") if label is None else label
    return label_rollup(scored, [publish_date().alias("date")], label)


def source_sentiment(scored: DataFrame, label: Column | None = None) -> DataFrame:
    """Counts and shares per (UTC publish date, source_id), with the ``date_source`` key."""
    label = F.col("title_sentiment_label") if label is None else label
    rolled = label_rollup(scored, [publish_date().alias("date"), F.col("source_id")], label)
    return rolled.withColumn("date_source", date_source(F.col("date"), F.col("source_id")))


def overall_sentiment(scored: DataFrame) -> DataFrame:
    """As ``source_sentiment``, on the overall label."""
    return source_sentiment(scored, overall_label())


#: What the daily reports distinguish; ``n`` counts the articles of each combination.
COUNTED = ["date", "source_id", "title_label", "overall_label"]


def label_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``COUNTED`` and ``n``: each article of ``after`` adds 1, and its earlier score in ``before`` takes 1 away."""
    counted = lambda scored, n: scored.select(publish_date().alias("date"), "source_id", F.col("title_sentiment_label").alias("title_label"), overall_label().alias("overall_label"), F.lit(n).cast("bigint").alias("n"))
    return counted(after, 1).union(counted(before, -1)).groupBy(*COUNTED).agg(F.sum("n").alias("n")).where("n != 0")


def counted_reports(counts: DataFrame) -> dict[str, DataFrame]:
    """The daily, per-source and overall reports from ``COUNTED`` and ``n``, as from the scored articles."""
    date, source, n = F.col("date"), F.col("source_id"), F.col("n")
    reports = {"daily_sentiment": label_rollup(counts, [date], F.col("title_label"), n)}
    for name, label in (("source_sentiment", "title_label"), ("overall_sentiment", "overall_label")):
        reports[name] = label_rollup(counts, [date, source], F.col(label), n).withColumn("date_source", date_source(date, source))
    return reports


def report_order(df: DataFrame) -> DataFrame:
    """Newest day first, then source name ascending with NULL as the highest value."""
    return df.orderBy(F.col("date").desc(), F.col("source_name").asc_nulls_last())


def named_source_sentiment(per_source: DataFrame, sources: DataFrame) -> DataFrame:
    """Per-source rows with the source's name attached (NULL when unknown), report-ordered."""
    names = sources.select("source_id", "source_name")
    joined = per_source.drop("date_source").join(names, "source_id", "left")
    return report_order(
        joined.select("date", "source_id", "source_name", *MEASURES)
    )


def source_name_sentiment(named: DataFrame) -> DataFrame:
    """Re-aggregate by (date, source name): sum the counts and recompute the shares (0 for 0)."""
    counts = [f"{n}_count" for n in LABELS] + ["total_count"]
    agg = named.groupBy("date", "source_name").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counts]
    )
    return report_order(agg.select("date", "source_name", *counts, *shares(pct_or_zero)))


def hourly_profile(scored: DataFrame) -> DataFrame:
    """Counts and shares of the title label per UTC publish hour."""
    return label_rollup(scored, [F.col("published_hour")], F.col("title_sentiment_label"))
