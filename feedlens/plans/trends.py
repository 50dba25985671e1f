"""Further reports over the warehouse: delivery latency, tone by source, hour and keyword, and its anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.measures import LABELS, MEASURES, pct, pct_or_zero
from feedlens.functions.text import LEXICON_TOKEN
from feedlens.operators import sentiment
from feedlens.operators.rollups import label_rollup, publish_date
from feedlens.plans.warehouse import warehouse

# An article counts as late when its first copy was loaded more than this many hours after it
# was published.
LATE_HOURS = 24

# Trailing window of the rolling per-source report, in days (the current day included).
ROLLING_DAYS = 7

# Days before a day that its source's tone is compared with, and the z-score that counts as unusual.
BASELINE_DAYS = 28
UNUSUAL = 3


def source_load_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per source: how long after publication articles first reach staging."""
    return load_latency(warehouse(spark, root, scored=False).entries)


def rolling_source_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per source and publish day, title-label shares over the trailing seven days."""
    return rolling_shares(warehouse(spark, root).source_daily)


def source_hourly_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Title-label counts and shares per source and UTC publish hour, with the source's name."""
    wh = warehouse(spark, root)
    scored = sentiment.title_sentiment(wh.features, wh.lexicon)
    hourly = label_rollup(scored, [F.col("source_id"), F.col("published_hour")], F.col("title_sentiment_label"))
    named = hourly.join(wh.dim_source.select("source_id", "source_name"), "source_id", "left")
    return named.select("source_id", "source_name", "published_hour", *MEASURES)


def keyword_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Title-label counts and shares per UTC publish date and title word."""
    return keyword_shares(warehouse(spark, root).title_sentiment)


def sentiment_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a source's titles are much brighter or darker than in its previous four weeks."""
    return tone_anomalies(warehouse(spark, root).source_daily)


def keyword_shares(scored: DataFrame) -> DataFrame:
    """Label counts and shares per publish date and keyword; an article counts once per keyword.

    Keywords are the tokens that scoring looks up. A title without any gives no rows.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(LEXICON_TOKEN), 0))
    used = scored.select(publish_date().alias("date"), "title_sentiment_label", F.explode(words).alias("keyword"))
    return label_rollup(used, [F.col("date"), F.col("keyword")], F.col("title_sentiment_label"))


def tone_anomalies(per_source_daily: DataFrame) -> DataFrame:
    """Each (date, source) with its tone, that of the source's baseline, and how unusual it is.

    A positive article has tone 100, a negative one -100, others 0. The baseline's mean and
    deviation follow from its label counts, so the window holds one row per day of a source.
    The z-score is NULL without a baseline or when all of its articles have one tone.
    """
    day = F.datediff("date", F.lit("1970-01-01"))
    before = Window.partitionBy("source_id").orderBy(day).rangeBetween(-BASELINE_DAYS, -1)
    net = F.col("positive_count") - F.col("negative_count")
    toned = F.col("positive_count") + F.col("negative_count")
    sums = per_source_daily.select(
        "date", "source_id", "total_count", net.alias("net"),
        F.coalesce(F.sum("total_count").over(before), F.lit(0)).alias("baseline_count"),
        F.sum(net).over(before).alias("baseline_net"),
        F.sum(toned).over(before).alias("baseline_toned"),
    )
    # Both terms are whole numbers, so equal tones give a spread of exactly 0.
    spread = F.col("baseline_toned") * F.col("baseline_count") - F.col("baseline_net") * F.col("baseline_net")
    shift = F.col("net") * F.col("baseline_count") - F.col("baseline_net") * F.col("total_count")
    z = F.when(spread > 0, F.round(shift / F.sqrt(F.col("total_count") * spread.cast("double")), 2)).cast("decimal(12,2)")
    return sums.select(
        "date", "source_id", "total_count",
        pct(F.col("net"), F.col("total_count")).alias("tone"),
        "baseline_count",
        pct(F.col("baseline_net"), F.col("baseline_count")).alias("baseline_tone"),
        z.alias("z_score"),
    ).withColumn(
        "signal",
        F.when(F.col("z_score") > UNUSUAL, "spike").when(F.col("z_score") < -UNUSUAL, "drop").when(F.col("z_score").isNotNull(), "normal"),
    )


def load_latency(entries: DataFrame) -> DataFrame:
    """Per source of the first loaded copy: delay from publication to first load.

    The delay runs to the first load of any copy of the link. The publish time is that of the
    first copy where it is readable (a fallback time equals the load time); links without one
    are left out.
    Delays are in minutes; median and 95th percentile come from a bounded-memory sketch, so a
    source with most of the articles is summarised without holding its rows.
    """
    # A conditional inside the aggregate, not a filter: a filter on the derived publish time
    # would be pushed below the projection that parses it and repeat the parsing.
    readable = F.col("published_at") != F.col("load_timestamp")
    first = entries.groupBy("link").agg(
        F.min("load_timestamp").alias("loaded"),
        F.min(F.when(readable, F.struct("load_timestamp", "published_at", "source"))).alias("f"),
    )
    delay = (F.unix_micros(F.col("loaded")) - F.unix_micros(F.col("f.published_at"))) / 60e6
    per_link = first.where(F.col("f").isNotNull()).select(
        F.col("f.source").alias("source"), delay.alias("delay_minutes")
    )
    agg = per_link.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("articles"),
        F.percentile_approx("delay_minutes", 0.5).alias("median_delay_minutes"),
        F.percentile_approx("delay_minutes", 0.95).alias("p95_delay_minutes"),
        F.count_if(F.col("delay_minutes") > LATE_HOURS * 60).cast("bigint").alias("late_articles"),
    )
    return agg.select(
        "source", "articles", "median_delay_minutes", "p95_delay_minutes", "late_articles",
        pct(F.col("late_articles"), F.col("articles")).alias("late_pct"),
    )


def rolling_shares(per_source_daily: DataFrame) -> DataFrame:
    """Trailing seven-day sums of the per-(day, source) counts, with recomputed shares.

    The window runs over the per-(source, day) rollup, one row per day a source published, so
    a busy source contributes only its days to the window, never its articles.
    """
    daily = per_source_daily.select("date", "source_id", *[f"{n}_count" for n in LABELS], "total_count")
    day_no = F.datediff(F.col("date"), F.lit("1970-01-01"))
    w = (
        Window.partitionBy("source_id")
        .orderBy(day_no)
        .rangeBetween(-(ROLLING_DAYS - 1), 0)
    )
    counts = [f"{n}_count" for n in LABELS] + ["total_count"]
    rolled = daily.select(
        "date", "source_id", *[F.sum(c).over(w).cast("bigint").alias(f"window_{c}") for c in counts]
    )
    return rolled.select(
        "date",
        "source_id",
        *[F.col(f"window_{c}") for c in counts],
        *[pct_or_zero(F.col(f"window_{n}_count"), F.col("window_total_count")).alias(f"window_{n}_pct")
          for n in LABELS],
    )
