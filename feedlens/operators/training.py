"""Fitting the article classifier's word weights to editors' verdicts."""

from __future__ import annotations

from functools import reduce
from itertools import islice

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import model_text, normalize_text
from feedlens.operators.classify import BIAS_TOKEN
from feedlens.session import materialize, ship_package

# Factor of the sum of squared weights in what the fit minimises.
PENALTY = 0.005

WEIGHTS = "token string, examples bigint, weight double"

# Examples that are packed into one set of arrays.
PACKED = 10_000


def _packed(rows):
    """Examples as few long arrays: their verdicts (1 or -1), then the example, word and count of each entry."""
    while some := list(islice(rows, PACKED)):
        words = [r.counts.indices for r in some]
        owner = np.repeat(np.arange(len(some), dtype=np.int32), [len(w) for w in words])
        yield np.array([2 * r.good - 1 for r in some]), owner, np.concatenate(words), np.concatenate([r.counts.values for r in some])


def _total(packed: RDD, measure, size: int) -> np.ndarray:
    """The sum of ``measure``, an array of ``size`` numbers, over all packed examples.

    Tasks add up one stretch of it each, so the driver receives the sum once, however many they are.
    """
    tasks = packed.getNumPartitions()

    def stretches(some):
        return enumerate(np.array_split(reduce(np.add, (measure(*p) for p in some), np.zeros(size)), tasks))

    sums = dict(packed.mapPartitions(stretches).reduceByKey(np.add, tasks).collect())
    return np.concatenate([sums[i] for i in range(tasks)])


class LogisticRegression:
    """Weights of ``words`` words that minimise the mean logistic loss plus ``penalty`` times their sum of squares.

    The method is L-BFGS. It starts from each word's own curvature, so that rare words, which hardly
    bend the loss, need no more steps than common ones. Each step reads all examples and sends the
    driver one slope over all words.
    """

    def __init__(self, words: int, penalty: float, memory: int = 20, tolerance: float = 1e-9, max_steps: int = 1000):
        self.words, self.penalty, self.memory, self.tolerance, self.max_steps = words, penalty, memory, tolerance, max_steps

    def fit(self, examples: DataFrame) -> np.ndarray:
        """The weights by ``good`` (1 or 0) and ``counts``, a vector over the words."""
        ship_package(examples.sparkSession)
        packed = examples.select("good", "counts").rdd.mapPartitions(_packed).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return self._minimum(packed)
        finally:
            packed.unpersist()

    def _minimum(self, packed: RDD) -> np.ndarray:
        words = self.words
        squares = _total(packed, lambda good, owner, word, count: np.append(np.bincount(word, count**2, words), len(good)), words + 1)
        number = squares[-1]
        curvature = squares[:-1] / number / 4 + 2 * self.penalty
        weights = np.zeros(words)
        loss, slope = self._loss(packed, weights, number)
        past = []
        for _ in range(self.max_steps):
            if np.abs(slope / np.sqrt(curvature)).max() <= self.tolerance:
                break
            move = self._direction(slope, curvature, past)
            part = 1.0
            while True:
                there = weights + part * move
                next_loss, next_slope = self._loss(packed, there, number)
                # Close to the minimum, losses differ by less than their rounding.
                if next_loss <= loss + 1e-4 * part * (slope @ move) + 1e-13 * loss:
                    break
                part /= 2
            moved, changed = there - weights, next_slope - slope
            weights, loss, slope = there, next_loss, next_slope
            if moved @ changed <= 0:  # the loss is convex, so only rounding is left
                break
            past = [*past, (moved, changed)][-self.memory :]
        return weights

    def _loss(self, packed: RDD, weights: np.ndarray, number: float) -> tuple[float, np.ndarray]:
        """What the fit minimises, and its slope."""
        shared = packed.context.broadcast(weights)

        def measure(good, owner, word, count):
            margin = good * np.bincount(owner, count * shared.value[word], len(good))
            pull = good * (np.tanh(margin / 2) - 1) / 2
            return np.append(np.bincount(word, count * pull[owner], len(shared.value)), np.logaddexp(0, -margin).sum())

        total = _total(packed, measure, len(weights) + 1) / number
        shared.destroy()
        return total[-1] + self.penalty * (weights @ weights), total[:-1] + 2 * self.penalty * weights

    @staticmethod
    def _direction(slope: np.ndarray, curvature: np.ndarray, past: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Where to go from a point with this slope, by the latest moves and what they changed in it."""
        move, shares = -slope, []
        for moved, changed in reversed(past):
            shares.append((moved @ move) / (moved @ changed))
            move = move - shares[-1] * changed
        move = move / curvature
        if past:
            moved, changed = past[-1]
            move *= (moved @ changed) / (changed @ (changed / curvature))
        for (moved, changed), share in zip(past, reversed(shares)):
            move = move + moved * (share - (changed @ move) / (moved @ changed))
        return move


def labelled_tokens(articles: DataFrame, labels: DataFrame) -> DataFrame:
    """``good`` (1 or 0) and ``tokens`` of each positive or negative verdict on a known article.

    Tokens are those that the classifier reads, and the intercept's. Articles judged by several
    editors count for each.
    """
    verdict = F.lower(F.trim("label"))
    judged = labels.where(verdict.isin("positive", "negative")).select("link", (verdict == "positive").cast("double").alias("good"))
    words = F.filter(F.split(normalize_text(model_text(F.col("title"), F.col("summary"))), " "), lambda w: w != "")
    return articles.join(judged, "link").select("good", F.concat(F.array(F.lit(BIAS_TOKEN)), words).alias("tokens"))


def fit_weights(examples: DataFrame) -> DataFrame:
    """``token``, ``examples`` and ``weight`` of every token of any example.

    The weights minimise the mean logistic loss plus ``PENALTY`` times their sum of squares. Their
    number is that of distinct words, which has to fit into the driver's memory, as the model does
    into a worker's.

    Every step of the fit adds up one slope from each task. So the examples lie in one partition for
    each core, also if there are many.
    """
    spark = examples.sparkSession
    examples = materialize(examples, "judged-articles")
    if examples.isEmpty():
        return spark.createDataFrame([], WEIGHTS)
    counter = CountVectorizer(inputCol="tokens", outputCol="counts", vocabSize=2**31 - 1, minDF=1).fit(examples)
    counted = counter.transform(examples).coalesce(spark.sparkContext.defaultParallelism)
    weights = LogisticRegression(len(counter.vocabulary), PENALTY).fit(counted).tolist()
    fitted = spark.createDataFrame(list(zip(counter.vocabulary, weights)), "token string, weight double")
    used = examples.select(F.explode(F.array_distinct("tokens")).alias("token")).groupBy("token").agg(F.count("*").alias("examples"))
    return used.join(fitted, "token").select("token", "examples", "weight")


def predictor_weights(fitted: DataFrame) -> DataFrame:
    """The weights as the classifier reads them: half speaks for one label, half against the other."""
    return fitted.select("token", (F.col("weight") / 2).alias("positive_weight"), (-F.col("weight") / 2).alias("negative_weight"))
