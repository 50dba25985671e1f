"""Phrases in article texts: emerging subjects, and readers' saved searches.

Texts are compared by their tokens, the same that lexicon scoring uses, so case, white space and
punctuation don't matter and a phrase never matches a part of a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import LEXICON_TOKEN
from feedlens.operators.sentiment import title_sentiment
from feedlens.session import materialize
from feedlens.sources.store import ParquetStore

# Weeks that a week is compared with, and how many of its phrases are shown.
BASELINE_WEEKS = 4
SHOWN = 20

ALERTS = "watchlist_alerts"


def tokens(text: Column | str) -> Column:
    """The tokens of a text in order; NULL has none."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(LEXICON_TOKEN), 0)


def neighbours(words: Column) -> Column:
    """Each two neighbouring tokens, joined by a space."""
    return F.array_compact(F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b)))


def trending(articles: DataFrame) -> DataFrame:
    """Each week's phrases of two tokens whose share of articles rose most against the weeks before.

    ``score`` is the log-likelihood ratio of the two shares being different rather than equal. An
    article counts once for each phrase. Weeks without any article in the weeks before have no rows.
    """
    week = F.to_date(F.date_trunc("week", "published_at"))
    totals = articles.groupBy(week.alias("week")).agg(F.count("*").alias("all"))
    later = F.explode(F.transform(F.sequence(F.lit(1), F.lit(BASELINE_WEEKS)), lambda k: F.date_add("week", k * 7)))
    before = totals.select(later.alias("week"), "all").groupBy("week").agg(F.sum("all").alias("all_before"))

    both = F.array_distinct(F.concat(neighbours(tokens("title")), neighbours(tokens("summary"))))
    used = articles.select(week.alias("week"), F.explode(both).alias("phrase")).groupBy("week", "phrase").agg(F.count("*").alias("articles"))
    span = Window.partitionBy("phrase").orderBy(F.datediff("week", F.lit("1970-01-01"))).rangeBetween(-7 * BASELINE_WEEKS, -1)
    used = used.withColumn("baseline_articles", F.coalesce(F.sum("articles").over(span), F.lit(0)))

    a, b, n, m = (F.col(c).cast("double") for c in ("articles", "baseline_articles", "all", "all_before"))
    shared = (a + b) / (n + m)
    ratio = 2 * (a * F.ln(a / (n * shared)) + F.when(b > 0, b * F.ln(b / (m * shared))).otherwise(0.0))
    rising = used.join(totals.join(before, "week"), "week").where(a / n > b / m).withColumn("score", F.round(ratio, 2).cast("decimal(12,2)"))
    best = Window.partitionBy("week").orderBy(F.desc("score"), F.desc("articles"), "phrase")
    ranked = rising.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= SHOWN)
    return ranked.select("week", "rank", "phrase", "articles", "baseline_articles", "score")


def occurrences(articles: DataFrame, phrases: DataFrame) -> DataFrame:
    """``article`` and ``phrase``: the phrases that occur in the title or in the summary.

    ``phrases`` holds distinct phrases, as tokens joined by spaces. A phrase of several tokens is
    looked up by its pairs of neighbours: it occurs where all of them are found at their distance
    from one start. So only pairs are joined, whatever the length of texts and phrases.
    """
    placed = lambda parts: F.transform(parts, lambda part, at: F.struct(at.alias("at"), part.alias("part")))
    words = F.split("phrase", " ")
    parts = F.when(F.size(words) == 1, words).otherwise(neighbours(words))
    wanted = phrases.select("phrase", F.size(parts).alias("n"), F.inline(placed(parts))).withColumnRenamed("at", "offset")
    fields = articles.select("article", F.explode(F.array(F.struct(F.lit(0).alias("field"), tokens("title").alias("words")), F.struct(F.lit(1).alias("field"), tokens("summary").alias("words")))).alias("f"))
    held = fields.select("article", "f.field", F.inline(F.concat(placed(F.col("f.words")), placed(neighbours(F.col("f.words"))))))
    found = held.join(wanted, "part").groupBy("article", "field", "phrase", "n", (F.col("at") - F.col("offset")).alias("start")).count()
    return found.where(F.col("count") == F.col("n")).select("article", "phrase").distinct()


def watchlist_hits(articles: DataFrame, watchlists: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row for each watchlist and article that holds one of its phrases and no excluded one.

    Phrases that are NULL or hold no token are ignored. Articles are dealt out by key once, so what
    is found in them is counted, judged and labelled where they are. The phrases are written first:
    their size is then known, and tables of moderate size go to the articles instead of the
    articles' tokens to them.
    """
    listed = lambda column: watchlists.select("watch_id", F.explode(column).alias("p"), F.lit(column == "excluded").alias("bars")).select("watch_id", F.array_join(tokens("p"), " ").alias("phrase"), "bars").where("phrase != ''")
    listed = materialize(listed("phrases").union(listed("excluded")).distinct(), "watched-phrases")
    keyed = articles.withColumn("article", F.coalesce("clean_id", F.lit(""))).repartition("article")
    found = occurrences(keyed, listed.select("phrase").distinct()).join(listed, "phrase")
    hits = found.groupBy("article", "watch_id").agg(F.count_if(~F.col("bars")).cast("int").alias("phrases_found"), F.bool_or("bars").alias("barred"))
    scored = title_sentiment(keyed.select("article", "link", "source", "published_at", "title"), lexicon, "article")
    hits = hits.where("phrases_found > 0 and not barred").join(scored, "article")
    return hits.select("watch_id", "link", "source", "published_at", "phrases_found", "title_sentiment_label")


def store_alerts(store: ParquetStore, hits: DataFrame) -> DataFrame:
    """Add the hits that the store's ``watchlist_alerts`` lacks, and return all alerts.

    An article is alerted once for each watchlist, also if it changes later.
    """
    alert = F.concat_ws(" ", F.col("watch_id").cast("string"), F.md5("link"))
    store.insert_new(ALERTS, hits.withColumn("alert_id", alert), "alert_id")
    return store.read(ALERTS, like=hits.withColumn("alert_id", alert)).drop("alert_id")
