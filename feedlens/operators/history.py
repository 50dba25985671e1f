"""The history of each article: every wording of its title and summary, with its time of validity.

The stored table is a log of versions. A version is appended when a link's wording changes and never
rewritten; it ends when the link's next version starts, which ``with_ends`` adds on reading. So an
update writes only what is new, and one that is repeated after a failure adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.articles import clean_articles
from feedlens.operators.sentiment import lexicon_polarity
from feedlens.session import Scratch
from feedlens.sources.store import ParquetStore

TABLE = "article_history"
VERSION = "link string, version int, title string, summary string, valid_from timestamp"


def wordings(entries: DataFrame) -> DataFrame:
    """The article that each link was at each of its load times; entries without a link have none."""
    loads = entries.where(F.col("link").isNotNull()).withColumn("valid_from", F.col("load_timestamp"))
    return clean_articles(loads, by=["valid_from"]).select("link", "title", "summary", "valid_from")


def _changes(rows: DataFrame, *within: str) -> DataFrame:
    """Rows whose title or summary differs from that of the row before; NULL equals NULL."""
    wording = F.struct("title", "summary")
    before = F.lag(wording).over(Window.partitionBy("link", *within).orderBy("valid_from"))
    return rows.withColumn("_before", before).where(F.col("_before").isNull() | ~wording.eqNullSafe(F.col("_before"))).drop("_before")


def new_versions(states: DataFrame, stored: DataFrame) -> DataFrame:
    """The versions that ``states`` add to the stored ones.

    States up to the start of a link's latest version were judged before and are left out.
    Changes are sought within each day first, so a link that is redelivered all the time brings
    only a few rows for each day to the comparison over its whole life.
    """
    latest = stored.groupBy("link").agg(F.max(F.struct("version", "valid_from", "title", "summary")).alias("v")).select("link", "v.*")
    latest = latest.join(states.select("link").distinct(), "link", "left_semi")
    since = latest.select("link", F.col("valid_from").alias("_since"))
    later = states.join(since, "link", "left").where("_since is null or valid_from > _since").drop("_since")
    rows = later.unionByName(latest, allowMissingColumns=True).withColumn("_day", F.to_date("valid_from"))
    changed = _changes(_changes(rows, "_day"))
    order = Window.partitionBy("link").orderBy("valid_from")
    place = F.row_number().over(order)
    number = F.coalesce(F.max("version").over(order) + place - 1, place)
    return changed.withColumn("_number", number).where("version is null").select("link", F.col("_number").alias("version"), "title", "summary", "valid_from")


def update_history(store: ParquetStore, entries: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Append the versions that staged entries add, with their titles' tone, and return the history."""
    stored = store.read(TABLE)
    if stored is None:
        stored = store.spark.createDataFrame([], VERSION)
    with Scratch(store.spark) as scratch:
        key = F.md5(F.concat_ws(" ", F.col("version").cast("string"), "link"))
        new = scratch.materialize(new_versions(wordings(entries), stored).withColumn("_key", key), "new-versions")
        store.append(TABLE, lexicon_polarity(new, "_key", ["title"], lexicon).drop("_key"), F.to_date("valid_from"))
        return with_ends(store.read(TABLE, like=lexicon_polarity(new, "_key", ["title"], lexicon).drop("_key")))


def with_ends(versions: DataFrame) -> DataFrame:
    """The stored versions with ``valid_to``, NULL for the current one of each link."""
    end = F.lead("valid_from").over(Window.partitionBy("link").orderBy("version"))
    return versions.withColumn("valid_to", end).select(
        "link", "version", "title", "summary", "valid_from", "valid_to", "title_sentiment_score", "title_sentiment_label"
    )
