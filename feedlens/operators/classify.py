"""Batch text classification with a pluggable model, and the prediction table.

A model is any object with ``predict(texts: list[str]) -> list[tuple[str, float]]`` (label,
confidence), made by a picklable zero-argument factory. The factory runs once per Python worker
process (keyed by its ``cache_key`` attribute when it has one) and the model is reused for every
Arrow batch that worker scores; text arrives in
Arrow batches and is scored in chunks of ``batch_size``, or of the model's own ``batch_size`` if it has one.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.text import model_text, normalize_text
from feedlens.session import ship_package

PREDICTION_COLUMNS = [
    "event_id", "title", "summary", "source_id", "published_at", "predicted_label",
    "predicted_sentiment", "confidence",
]

# Model label -> label code; any other label is 0.
LABEL_CODES = {"POSITIVE": 1, "NEGATIVE": -1}

# Row of the stand-in model's weight table holding the intercepts.
BIAS_TOKEN = "<bias>"

_MODELS: dict[int, object] = {}


def _model(factory: Callable[[], object]):
    key = getattr(factory, "cache_key", None) or id(factory)
    if key not in _MODELS:
        _MODELS[key] = factory()
    return _MODELS[key]


class BagOfWordsModel:
    """Stand-in sentiment classifier: summed per-token positive and negative weights.

    P and N are the intercepts plus the weights of every token occurrence found in the table;
    the label is POSITIVE when P > N, else NEGATIVE, with confidence 1 / (1 + exp(-|P - N|)).
    Tokens are the space-separated words of normalised text, which holds letters and spaces only.
    All tokens of a batch are looked up at once.
    """

    #: Texts that one call takes.
    batch_size = 10_000

    def __init__(self, weights: dict[str, tuple[float, float]]):
        weights = {BIAS_TOKEN: (0.0, 0.0)} | weights
        self.tokens = pa.array(weights)
        self.weights = np.array([*weights.values(), (0.0, 0.0)])  # the last for tokens without weights

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        words = pc.split_pattern(pa.array([f"{BIAS_TOKEN} {text or ''}" for text in texts], pa.string()), " ")
        known = pc.fill_null(pc.index_in(words.flatten(), self.tokens), len(self.tokens)).to_numpy()
        owner = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
        p, n = (np.bincount(owner, self.weights[known, k], len(texts)) for k in (0, 1))
        return list(zip(np.where(p > n, "POSITIVE", "NEGATIVE").tolist(), (1 / (1 + np.exp(-np.abs(p - n)))).tolist()))


def bag_of_words_factory(weights: DataFrame) -> Callable[[], BagOfWordsModel]:
    """A factory of the stand-in model with the weights ``token``, ``positive_weight`` and ``negative_weight``.

    The vocabulary is read by Spark and sent to the workers, so it has to fit into one worker's memory.
    """
    rows = {r[0]: (r[1], r[2]) for r in weights.select("token", "positive_weight", "negative_weight").collect()}

    def make() -> BagOfWordsModel:
        return BagOfWordsModel(rows)

    make.cache_key = ("bag_of_words", hashlib.sha256(repr(sorted(rows.items())).encode()).hexdigest())
    return make


def classify(text: Column, make_model: Callable[[], object], batch_size: int = 16) -> Column:
    """A struct column (label string, score double) predicted by the model for ``text``."""
    ship_package(SparkSession.active())

    @F.pandas_udf("label string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = _model(make_model)
        size = getattr(model, "batch_size", batch_size)
        for texts in batches:
            values = texts.where(texts.notna(), None).tolist()
            results: list[tuple[str, float]] = []
            for i in range(0, len(values), size):
                results.extend(model.predict(values[i : i + size]))
            yield pd.DataFrame(results, columns=["label", "score"]) if results else pd.DataFrame(
                {"label": pd.Series([], dtype=object), "score": pd.Series([], dtype=float)}
            )

    return predict(text)


def label_code(label: Column) -> Column:
    """Upper-cased model label as a code: POSITIVE 1, NEGATIVE -1, anything else 0."""
    up = F.upper(label)
    expr = F.lit(0)
    for name, code in LABEL_CODES.items():
        expr = F.when(up == name, F.lit(code)).otherwise(expr)
    return expr.cast("int")


def article_predictions(
    features: DataFrame,
    make_model: Callable[[], object],
    limit: int | None = None,
    batch_size: int = 16,
) -> DataFrame:
    """Predicted label, code and confidence of each article's normalised title and summary.

    With ``limit``, only the ``limit`` articles with the smallest event_id are scored (a top-k,
    computed per partition before one merge).
    """
    if limit is not None:
        # The limit leaves one partition; the model runs on all cores again.
        cores = features.sparkSession.sparkContext.defaultParallelism
        features = features.orderBy("event_id").limit(limit).repartition(cores)
    text = normalize_text(model_text(F.col("title"), F.col("summary")))
    scored = features.withColumn("_p", classify(text, make_model, batch_size))
    return scored.select(
        "event_id",
        "title",
        "summary",
        "source_id",
        "published_at",
        label_code(F.col("_p.label")).alias("predicted_label"),
        F.upper(F.col("_p.label")).alias("predicted_sentiment"),
        F.col("_p.score").alias("confidence"),
    )


def predicted_label_name(code: Column) -> Column:
    """Report label of a label code: 1 positive, -1 negative, 0 neutral."""
    return F.when(code == 1, "positive").when(code == -1, "negative").when(code == 0, "neutral")


def lexicon_code(title_label: Column, summary_label: Column) -> Column:
    """Code of the lexicon's overall label: positive 1, negative -1, neutral 0."""
    label = F.coalesce(title_label, summary_label)
    return F.when(label == "positive", 1).when(label == "negative", -1).when(label == "neutral", 0)


class OnnxTextClassifier:
    """A pretrained sequence classifier exported to ONNX, with its ``tokenizers`` tokenizer.

    A text longer than ``max_length`` tokens is read in overlapping windows. The model's logits are
    turned into probabilities, averaged over a text's windows by their tokens, and each text gets
    the most probable label with its probability. Windows of like length go through the model
    together, so that few of the tokens it reads are padding.
    ``labels`` names the model's output classes in order.
    """

    #: Texts that one call takes.
    batch_size = 1024
    #: Tokens, padding included, that the model reads at once.
    run_tokens = 4096

    def __init__(self, session, tokenizer, labels=("NEGATIVE", "POSITIVE"), max_length: int = 512, pad_id: int = 0):
        self.session = session
        self.tokenizer = tokenizer
        self.labels = list(labels)
        tokenizer.enable_truncation(max_length, stride=max_length // 8)
        tokenizer.no_padding()
        self.pad_id = pad_id
        self.inputs = {i.name for i in session.get_inputs()}

    @classmethod
    def load(cls, files: dict[str, bytes]):
        """The model of the files ``model.onnx``, ``tokenizer.json`` and ``config.json``.

        It uses one thread, since Spark runs a task on every core.
        """
        import onnxruntime
        from tokenizers import Tokenizer

        config = json.loads(files["config.json"])
        labels = [config["id2label"][str(i)] for i in range(len(config["id2label"]))]
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1
        session = onnxruntime.InferenceSession(files["model.onnx"], options, providers=["CPUExecutionProvider"])
        tokenizer = Tokenizer.from_str(files["tokenizer.json"].decode())
        return cls(session, tokenizer, labels, config["max_position_embeddings"], config["pad_token_id"])

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        windows = [[e, *e.overflowing] for e in self.tokenizer.encode_batch([t or "" for t in texts])]
        owner = np.repeat(np.arange(len(texts)), [len(w) for w in windows])
        encoded = [e for w in windows for e in w]
        sizes = np.array([len(e.ids) for e in encoded])
        probs = np.zeros((len(texts), len(self.labels)))
        order = np.argsort(-sizes, kind="stable")
        while len(order):
            width = max(int(sizes[order[0]]), 1)
            some, order = np.split(order, [max(self.run_tokens // width, 1)])
            np.add.at(probs, owner[some], sizes[some, None] * self._probabilities([encoded[i] for i in some], width))
        probs /= probs.sum(axis=1, keepdims=True)
        best = probs.argmax(axis=1)
        return [(self.labels[i], float(probs[row, i])) for row, i in enumerate(best)]

    def _probabilities(self, windows: list, width: int) -> np.ndarray:
        """Each label's probability for some windows, padded to ``width`` tokens."""
        padded = lambda rows, pad: np.array([row + [pad] * (width - len(row)) for row in rows], dtype=np.int64)
        feeds = {
            "input_ids": padded([e.ids for e in windows], self.pad_id),
            "attention_mask": padded([e.attention_mask for e in windows], 0),
            "token_type_ids": padded([e.type_ids for e in windows], 0),
        }
        logits = self.session.run(None, {k: v for k, v in feeds.items() if k in self.inputs})[0]
        shifted = np.exp(logits - logits.max(axis=1, keepdims=True))
        return shifted / shifted.sum(axis=1, keepdims=True)


def onnx_factory(files: dict[str, bytes]):
    """A factory loading an exported classifier from its files' contents, once per worker."""

    def make() -> OnnxTextClassifier:
        return OnnxTextClassifier.load(files)

    make.cache_key = ("onnx", *sorted((name, hashlib.sha256(content).hexdigest()) for name, content in files.items()))
    return make
