"""A document quality classifier by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label. Every passage is encoded, a gated
attention network learns from the document labels how much each passage counts, and the
classifier scores the weighted mean of the passages. Nothing but the text goes into a score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.columns import text_function

#: Words of a passage, the labelled documents a model is fitted on at most, and its layer sizes.
PASSAGE_WORDS = 64
MOST_LABELLED = 6000
HIDDEN, GATES = 16, 8

_CLASSES = [rb"A-Z", rb"a-z", rb"0-9", rb"!?", rb".,;:", rb"#*$%&|<>", rb"@+=/_~^(){}\[\]\\\"'`-", rb"\x80-\xff"]
_DROP = [bytes(c for c in range(256) if re.match(b"[" + k + b"]", bytes([c]))) for k in _CLASSES]
N_FEATURES = len(_CLASSES) + 7


def encode_passages(text: str) -> np.ndarray:
    """A row of shares and lengths for every passage of the whole text; one row for an empty text."""
    words = text.encode("utf-8", "replace").split()
    rows = []
    for i in range(0, max(len(words), 1), PASSAGE_WORDS):
        part = words[i : i + PASSAGE_WORDS]
        data, n = b"".join(part), len(part) or 1
        size = len(data) or 1
        shares = [(len(data) - len(data.translate(None, drop))) / size for drop in _DROP]
        ends = b" ".join(part)
        rows.append(
            shares
            + [
                len(set(part)) / n,
                sum(a == b for a, b in zip(part, part[1:])) / n,
                len(data) / n / 10,
                part.count(b"|") / n,
                ends.count(b". ") / n,
                len(part) / PASSAGE_WORDS,
                np.log1p(len(words)) / 10,
            ]
        )
    return np.array(rows, np.float32)


@dataclass
class PassageModel:
    """Weights by name, and the mean and deviation of the features in training."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    deviation: np.ndarray

    def forward(self, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Scores of the bags that begin at ``starts``, and what the gradient needs."""
        w = self.weights
        x = np.clip((x - self.mean) / self.deviation, -8, 8)
        sizes = np.diff([*starts, len(x)])
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        v, u = np.tanh(h @ w["value"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        e = np.exp(np.clip((v * u) @ w["attend"], -30, 30))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        score = 1 / (1 + np.exp(-np.clip(z @ w["classify"] + w["bias"], -30, 30)))
        return score, {"x": x, "h": h, "v": v, "u": u, "a": a, "z": z, "sizes": sizes}

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        starts = np.cumsum([0, *map(len, bags)])[:-1]
        return self.forward(np.concatenate(bags), starts)[0]


def fit(bags: list[np.ndarray], labels: np.ndarray, steps: int = 400, rate: float = 0.02, decay: float = 1e-4) -> PassageModel:
    """Fit by full-batch gradient descent with Adam; the same rows in the same order give the same model."""
    x, starts = np.concatenate(bags).astype(float), np.cumsum([0, *map(len, bags)])[:-1]
    rng = np.random.default_rng(0)
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
    w = {"encode": draw(x.shape[1], HIDDEN), "encode_bias": np.zeros(HIDDEN), "value": draw(HIDDEN, GATES), "gate": draw(HIDDEN, GATES), "attend": draw(GATES), "classify": draw(HIDDEN), "bias": np.zeros(())}
    model = PassageModel(w, x.mean(axis=0), x.std(axis=0) + 0.01)
    moment, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        score, s = model.forward(x, starts)
        off = (score - labels) / len(labels)
        dz = np.repeat(off[:, None] * w["classify"], s["sizes"], axis=0)
        da = s["a"] * ((s["h"] - np.repeat(s["z"], s["sizes"], axis=0)) * dz).sum(axis=1)
        dv = da[:, None] * w["attend"] * s["u"] * (1 - s["v"] ** 2)
        du = da[:, None] * w["attend"] * s["v"] * s["u"] * (1 - s["u"])
        dh = (s["a"][:, None] * dz + dv @ w["value"].T + du @ w["gate"].T) * (1 - s["h"] ** 2)
        grads = {"encode": s["x"].T @ dh, "encode_bias": dh.sum(axis=0), "value": s["h"].T @ dv, "gate": s["h"].T @ du, "attend": (s["v"] * s["u"]).T @ da, "classify": s["z"].T @ off, "bias": off.sum()}
        for k, g in grads.items():
            g = g + decay * w[k]
            moment[k] = 0.9 * moment[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            w[k] = w[k] - rate * moment[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return model


def passages(text: Column | str) -> Column:
    """The encoded passages of each text, row after row in one ``array<float>``."""

    def setup():
        return lambda texts: pa.array([encode_passages(t).ravel() for t in texts], pa.list_(pa.float32()))

    return text_function(setup, "array<float>")(text)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept for testing: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit("")).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> PassageModel:
    """Fit on at most ``most`` labelled documents that are not held out, drawn by a hash of the id.

    Documents without a label and labels without a document are not used; without any labelled
    document the model scores every text 0.5.
    """
    known = labels.where(~held_out("doc_id") & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "quality", passages("text").alias("x")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["x"]))
    if not rows:
        return fit([encode_passages("")] * 2, np.array([0.0, 1.0]), steps=1)
    return fit([np.array(r["x"]).reshape(-1, N_FEATURES) for r in rows], np.array([r["quality"] for r in rows], float))


def quality_score(text: Column | str, model: PassageModel) -> Column:
    """The score of each whole text from 0 to 1; null and empty texts get that of an empty passage."""

    def setup():
        return lambda texts: pa.array(model.score([encode_passages(t) for t in texts]).astype(float) if texts else [], pa.float64())

    return text_function(setup, "double")(text)
