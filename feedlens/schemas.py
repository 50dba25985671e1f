"""Declared schemas of the warehouse tables, and typed conformance of DataFrames to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _TS, _I, _L, _B, _D = T.StringType(), T.TimestampType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.DateType()
_PCT = T.DecimalType(5, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


_MEASURES = [
    ("positive_count", _L), ("neutral_count", _L), ("negative_count", _L), ("total_count", _L),
    ("positive_pct", _PCT), ("neutral_pct", _PCT), ("negative_pct", _PCT),
]

STAGING = _schema(("id", _S), ("rss_entry", T.VariantType()), ("load_timestamp", _TS))
ENTRIES = _schema(("id", _S), ("link", _S), ("published_at", _TS), ("source", _S), ("summary_html", _S),
                  ("title", _S), ("load_timestamp", _TS))
ARTICLES = _schema(("id", _S), ("clean_id", _S), ("link", _S), ("published_at", _TS), ("source", _S),
                   ("summary", _S), ("title", _S), ("load_timestamp", _TS))
DIM_SOURCE = _schema(("source_id", _S), ("source_name", _S), ("domain", _S), ("feed_url", _S),
                     ("first_seen", _TS), ("last_seen", _TS), ("active_flag", _B), ("load_timestamp", _TS))
DIM_DATE = _schema(("date_key", _I), ("full_date", _D), ("year", _I), ("month", _I), ("day", _I),
                   ("quarter", _I), ("day_of_week", _I), ("is_weekend", _B))
ARTICLE_EVENTS = _schema(("event_id", _S), ("source_id", _S), ("date_key", _I), ("link", _S), ("title", _S),
                         ("summary", _S), ("published_at", _TS), ("load_timestamp", _TS),
                         ("title_word_count", _I), ("summary_word_count", _I))
ARTICLE_FEATURES = _schema(("event_id", _S), ("title", _S), ("summary", _S), ("source_id", _S), ("date_key", _I),
                           ("published_at", _TS), ("load_timestamp", _TS), ("title_word_count", _I),
                           ("summary_word_count", _I), ("engagement_score", T.DecimalType(16, 6)),
                           ("published_hour", _I))
ARTICLE_SENTIMENT = T.StructType(ARTICLE_FEATURES.fields + _schema(
    ("title_sentiment_score", T.DoubleType()), ("summary_sentiment_score", T.DoubleType()),
    ("title_sentiment_label", _S), ("summary_sentiment_label", _S)).fields)
ARTICLE_PREDICTIONS = _schema(("event_id", _S), ("title", _S), ("summary", _S), ("source_id", _S),
                              ("published_at", _TS), ("predicted_label", _I), ("predicted_sentiment", _S),
                              ("confidence", T.DoubleType()))
DAILY_SENTIMENT = _schema(("date", _D), *_MEASURES)
SOURCE_SENTIMENT = _schema(("date", _D), ("source_id", _S), *_MEASURES, ("date_source", _S))
OVERALL_SENTIMENT = SOURCE_SENTIMENT
NAMED_SOURCE_SENTIMENT = _schema(("date", _D), ("source_id", _S), ("source_name", _S), *_MEASURES)
SOURCE_NAME_SENTIMENT = _schema(("date", _D), ("source_name", _S), *_MEASURES)

TABLES: dict[str, T.StructType] = {
    "staging": STAGING,
    "entries": ENTRIES,
    "articles": ARTICLES,
    "dim_source": DIM_SOURCE,
    "dim_date": DIM_DATE,
    "article_events": ARTICLE_EVENTS,
    "article_features": ARTICLE_FEATURES,
    "article_sentiment": ARTICLE_SENTIMENT,
    "article_predictions": ARTICLE_PREDICTIONS,
    "daily_sentiment": DAILY_SENTIMENT,
    "source_sentiment": SOURCE_SENTIMENT,
    "overall_sentiment": OVERALL_SENTIMENT,
    "named_source_sentiment": NAMED_SOURCE_SENTIMENT,
    "source_name_sentiment": SOURCE_NAME_SENTIMENT,
}


def conform(df: DataFrame, table: str) -> DataFrame:
    """``df`` in the declared column order and types of ``table`` (fails on a missing column)."""
    return df.to(TABLES[table])


def register_views(spark: SparkSession, store) -> None:
    """Expose the two reporting views over the stored per-source rollup and source dimension."""
    from feedlens.operators import rollups

    named = rollups.named_source_sentiment(store.read("source_sentiment"), store.read("dim_source"))
    named.createOrReplaceTempView("named_source_sentiment")
    rollups.source_name_sentiment(named).createOrReplaceTempView("source_name_sentiment")
