"""Jobs that follow stories: how they are rewritten, what emerges, and what readers watch for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import history, phrases
from feedlens.plans.warehouse import warehouse
from feedlens.session import scratch_path
from feedlens.sources.store import ParquetStore
from feedlens.sources.tables import read_table


def article_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each article with its time of validity and its title's tone, from a new store."""
    wh = warehouse(spark, root)
    return history.update_history(ParquetStore(spark, scratch_path(spark, "history")), wh.entries, wh.lexicon)


def trending_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 20 phrases of each week whose share of articles rose most against the four weeks before."""
    return phrases.trending(warehouse(spark, root, scored=False).articles)


def watchlist_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The articles that match readers' saved searches, with their titles' tone, from a new store."""
    wh = warehouse(spark, root)
    hits = phrases.watchlist_hits(wh.articles, read_table(spark, root, "watchlists"), wh.lexicon)
    return phrases.store_alerts(ParquetStore(spark, scratch_path(spark, "alerts")), hits)
