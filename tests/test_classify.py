"""The stand-in classifier and prediction table."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from feedlens.operators import classify
from feedlens.plans import scoring, warehouse
from feedlens.session import scratch_path
from feedlens.sources.store import ParquetStore


@pytest.fixture(scope="module")
def weights(spark):
    rows = [("<bias>", 0.05, 0.0), ("good", 1.0, 0.1), ("bad", 0.0, 1.2), ("news", 0.1, 0.1)]
    return spark.createDataFrame(rows, "token string, positive_weight double, negative_weight double")


def test_model_sums_weights_per_occurrence(weights):
    model = classify.bag_of_words_factory(weights)()
    (label, conf), (label2, conf2), (label3, conf3) = model.predict(["good good bad", "", "bad news"])
    p, n = 0.05 + 2.0, 0.2 + 1.2
    assert label == "POSITIVE" and conf == pytest.approx(1 / (1 + math.exp(-abs(p - n))))
    assert label2 == "POSITIVE" and conf2 == pytest.approx(1 / (1 + math.exp(-0.05)))
    assert label3 == "NEGATIVE" and conf3 == pytest.approx(1 / (1 + math.exp(-abs(0.15 - 1.3))))


def test_label_code(spark):
    df = spark.createDataFrame([("positive",), ("NEGATIVE",), ("LABEL_2",), (None,)], "l string")
    assert [r[0] for r in df.select(classify.label_code(F.col("l"))).collect()] == [1, -1, 0, 0]


def test_article_predictions_and_cap(spark, weights):
    t = dt.datetime(2025, 10, 6, tzinfo=dt.timezone.utc)
    rows = [(f"e{i:02d}", "Good NEWS!" if i % 2 else "bad", None if i % 3 else "https://x.y/good", "s", t)
            for i in range(12)]
    feats = spark.createDataFrame(rows, "event_id string, title string, summary string, source_id string, published_at timestamp")
    make = classify.bag_of_words_factory(weights)
    got = {r.event_id: r for r in classify.article_predictions(feats, make, batch_size=4).collect()}
    assert len(got) == 12
    assert got["e01"].predicted_sentiment == "POSITIVE" and got["e01"].predicted_label == 1
    assert got["e00"].predicted_sentiment == "NEGATIVE" and got["e00"].predicted_label == -1
    capped = classify.article_predictions(feats, make, limit=5).collect()
    assert sorted(r.event_id for r in capped) == ["e00", "e01", "e02", "e03", "e04"]


class _StubInput:
    def __init__(self, name):
        self.name = name


class _StubSession:
    """Stands in for an ONNX session: logits favour class 1 when a text has more tokens."""

    def get_inputs(self):
        return [_StubInput("input_ids"), _StubInput("attention_mask")]

    def run(self, _outputs, feeds):
        import numpy as np

        n = feeds["attention_mask"].sum(axis=1).astype(float)
        return [np.stack([np.full_like(n, 3.0), n], axis=1)]


def test_onnx_classifier_maps_logits_to_labels():
    from tokenizers import Tokenizer
    from tokenizers.models import WordLevel
    from tokenizers.pre_tokenizers import Whitespace

    tok = Tokenizer(WordLevel({"[UNK]": 0, "[PAD]": 1, "good": 2}, unk_token="[UNK]"))
    tok.pre_tokenizer = Whitespace()
    model = classify.OnnxTextClassifier(_StubSession(), tok, labels=("NEGATIVE", "POSITIVE"), max_length=8)
    (l1, p1), (l2, p2) = model.predict(["good", "good good good good good"])
    assert l1 == "NEGATIVE" and p1 == pytest.approx(1 / (1 + math.exp(-2)))
    assert l2 == "POSITIVE" and p2 == pytest.approx(1 / (1 + math.exp(-2)))


def test_a_long_text_does_not_pad_short_ones(monkeypatch):
    from tokenizers import Tokenizer
    from tokenizers.models import WordLevel
    from tokenizers.pre_tokenizers import Whitespace

    read, run = [], _StubSession.run
    monkeypatch.setattr(_StubSession, "run", lambda self, outputs, feeds: read.append(feeds["input_ids"].size) or run(self, outputs, feeds))
    tok = Tokenizer(WordLevel({"[UNK]": 0, "[PAD]": 1, "good": 2}, unk_token="[UNK]"))
    tok.pre_tokenizer = Whitespace()
    model = classify.OnnxTextClassifier(_StubSession(), tok, max_length=512)
    texts = ["good " * (500 if i == 50 else 2) for i in range(100)]
    assert [label for label, _ in model.predict(texts)] == ["POSITIVE" if i == 50 else "NEGATIVE" for i in range(100)]
    assert sum(read) < 10_000 and max(read) <= model.run_tokens


def test_exported_model_reads_texts_beyond_its_window(spark, sf0001):
    files = {r.file_name: bytes(r.content) for r in spark.read.parquet(f"{sf0001}/sentiment_model.parquet").collect()}
    model = classify.onnx_factory(files)()
    texts = ["", "good news", "good news " * 2000]
    together = model.predict(texts)
    assert {label for label, _ in together} <= {"NEGATIVE", "POSITIVE"}
    for text, (label, score) in zip(texts, together):
        alone = model.predict([text])[0]
        assert alone[0] == label and alone[1] == pytest.approx(score, abs=1e-5)


def test_exported_model_scores_every_article(spark, sf0001):
    scored = scoring.score_with_pretrained_model(spark, sf0001)
    features = warehouse.build_article_features(spark, sf0001)
    assert scored.where("abs(predicted_label) = 1 and confidence between 0.5 and 1").count() == features.count()


def test_predictions_are_replaced_in_the_store(spark, weights):
    t = dt.datetime(2025, 10, 6, tzinfo=dt.timezone.utc)
    feats = spark.createDataFrame([(f"e{i}", "good", None, "s", t) for i in range(3)], "event_id string, title string, summary string, source_id string, published_at timestamp")
    store = ParquetStore(spark, scratch_path(spark, "predictions"))
    make = classify.bag_of_words_factory(weights)
    assert scoring.replace_predictions(store, feats, make).count() == 3
    assert [r.event_id for r in scoring.replace_predictions(store, feats, make, limit=1).collect()] == ["e0"]
    assert store.read("article_predictions").columns == classify.PREDICTION_COLUMNS


def test_texts_without_known_words_and_batches_without_texts(weights):
    model = classify.bag_of_words_factory(weights)()
    assert model.predict([]) == [] and [label for label, _ in model.predict([None, "unknown", " good"])] == ["POSITIVE"] * 3
    assert classify.BagOfWordsModel({}).predict(["good"]) == [("NEGATIVE", 0.5)]
