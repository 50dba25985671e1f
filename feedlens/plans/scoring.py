"""Classifier jobs: predictions, the capped manual run and model-based reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.measures import pct
from feedlens.operators import classify, rollups, training
from feedlens.plans.warehouse import warehouse
from feedlens.session import materialize, scratch_path
from feedlens.sources.store import ParquetStore
from feedlens.sources.tables import read_table

# Rows of the capped manual scoring run.
MANUAL_RUN_ROWS = 5000


def _model(spark: SparkSession, root: str):
    return classify.bag_of_words_factory(read_table(spark, root, "predictor_weights"))


def replace_predictions(store: ParquetStore, features: DataFrame, make_model, limit: int | None = None) -> DataFrame:
    """Score the articles and put the result in place of the store's ``article_predictions``, which it returns."""
    store.replace("article_predictions", classify.article_predictions(features, make_model, limit))
    return store.read("article_predictions")


def _predictions(spark: SparkSession, root: str) -> DataFrame:
    return classify.article_predictions(warehouse(spark, root, scored=False).features, _model(spark, root))


def score_article_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The predictions table with the stand-in classifier's verdict on every article's features."""
    store = ParquetStore(spark, scratch_path(spark, "predictions"))
    return replace_predictions(store, warehouse(spark, root, scored=False).features, _model(spark, root))


def capped_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The predictions table with the 5,000 features with the smallest event keys."""
    store = ParquetStore(spark, scratch_path(spark, "predictions"))
    return replace_predictions(store, warehouse(spark, root, scored=False).features, _model(spark, root), MANUAL_RUN_ROWS)


def model_daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts and shares of the classifier's predicted sentiment."""
    preds = _predictions(spark, root)
    return rollups.label_rollup(
        preds, [rollups.publish_date().alias("date")], classify.predicted_label_name(F.col("predicted_label"))
    )


def scorer_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC publish day, how often the lexicon's overall label matches the prediction."""
    wh = warehouse(spark, root)
    preds = classify.article_predictions(wh.features, _model(spark, root)).select("event_id", "predicted_label")
    lex = wh.sentiment.select(
        "event_id",
        "published_at",
        classify.lexicon_code(F.col("title_sentiment_label"), F.col("summary_sentiment_label")).alias("code"),
    )
    agg = lex.join(preds, "event_id").groupBy(rollups.publish_date().alias("date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("articles"),
        F.count_if(F.col("code") == F.col("predicted_label")).cast("bigint").alias("agree"),
    )
    return agg.select("date", "articles", "agree", pct(F.col("agree"), F.col("articles")).alias("agree_pct"))


def replace_weights(store: ParquetStore, articles: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit the classifier to the verdicts, put its weights in place of the store's ``predictor_weights``, and return the fit."""
    fitted = materialize(training.fit_weights(training.labelled_tokens(articles, labels)), "fitted-weights")
    store.replace("predictor_weights", training.predictor_weights(fitted))
    return fitted


def train_article_classifier(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each word speaks for a positive verdict (above 1) or a negative one, by the editors' labels."""
    store = ParquetStore(spark, scratch_path(spark, "weights"))
    fitted = replace_weights(store, warehouse(spark, root, scored=False).articles, read_table(spark, root, "editor_labels"))
    return fitted.select("token", "examples", F.exp("weight").alias("odds_ratio"))


def score_with_pretrained_model(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the exported transformer in ``sentiment_model`` for every article's whole text.

    The table holds the model's files. They are read by Spark and sent to the workers, which each
    load the model once, so it has to fit into one worker's memory.
    """
    files = {r.file_name: bytes(r.content) for r in read_table(spark, root, "sentiment_model").collect()}
    return classify.article_predictions(warehouse(spark, root, scored=False).features, classify.onnx_factory(files))
