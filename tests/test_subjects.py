"""Article history, watchlist alerts, trending phrases and the fitted classifier, run by run.

All article texts and verdicts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import re

import numpy as np
import pytest

from feedlens.operators import classify, history, phrases, training
from feedlens.plans import scoring
from feedlens.session import materialize
from feedlens.sources.store import ParquetStore

ENTRY = "id string, link string, published_at timestamp, source string, summary_html string, title string, load_timestamp timestamp"
START = dt.datetime(2026, 10, 5, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame([("good", 0.7, None), ("bad", -0.7, None)], "word string, polarity double, intensity double")


def test_history_grows_run_by_run_as_in_one(spark, lexicon, tmp_path):
    rng = random.Random(4)
    at = lambda: START + dt.timedelta(hours=rng.randrange(240))
    rows = [(str(i), rng.choice(["a", "b", "", None]), START, "s", rng.choice(["<b>x</b>", "x", None]), rng.choice(["good", "bad", None]), at()) for i in range(300)]
    want, state = [], {}
    for row in sorted(rows, key=lambda r: (r[6], int(r[0]))):
        if row[1] is not None:
            state[row[1], row[6]] = (row[5], row[4] and "x")
    for link in ("a", "b", ""):
        before, number = (), 0
        for (name, loaded), wording in sorted(state.items(), key=lambda s: s[0][1]):
            if name == link and wording != before:
                before, number = wording, number + 1
                want.append((link, number, *wording, loaded.replace(tzinfo=None), {"good": "positive", "bad": "negative", None: "neutral"}[wording[0]]))
    store = ParquetStore(spark, str(tmp_path / "store"))
    entries = spark.createDataFrame(rows, ENTRY)
    for days in (0, 3, 3, 20):  # the first run finds nothing, the third what the second did
        files = set(spark.read.parquet(store.path(history.TABLE)).inputFiles()) if store.exists(history.TABLE) else set()
        got = history.update_history(store, entries.where(entries.load_timestamp < START + dt.timedelta(days=days)), lexicon)
        assert files <= (set(spark.read.parquet(store.path(history.TABLE)).inputFiles()) if store.exists(history.TABLE) else set())
        got.count()
    got = sorted(got.collect(), key=lambda r: (r.link, r.version))
    utc = lambda t: t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    assert [(r.link, r.version, r.title, r.summary, utc(r.valid_from), r.title_sentiment_label) for r in got] == sorted(want, key=lambda w: w[:2])
    for row, after in zip(got, got[1:] + [None]):
        assert row.valid_to == (after.valid_from if after and after.link == row.link else None)


def test_watchlists_find_whole_phrases_and_alert_once(spark, lexicon, tmp_path):
    articles = [("m1", "l1", "Oil-prices RISE; good", None), ("m2", "l2", "oils prices", "the the the end"), (None, None, "prices", "rise oil"), ("m4", "", None, "oil prices don't rise")]
    articles = spark.createDataFrame([(*a, "s", START) for a in articles], "clean_id string, link string, title string, summary string, source string, published_at timestamp")
    lists = [(1, ["oil  prices!", "Oil Prices", None, "rise", "..."], None), (2, ["prices"], ["don't RISE"]), (3, ["the the end", "the the the the"], []), (4, None, ["oil"]), (5, ["rise oil"], ["prices rise"])]
    hits = phrases.watchlist_hits(articles, spark.createDataFrame(lists, "watch_id long, phrases array<string>, excluded array<string>"), lexicon)
    want = {(1, "l1", 2, "positive"), (1, None, 1, "neutral"), (1, "", 2, "neutral"), (2, "l1", 1, "positive"), (2, "l2", 1, "neutral"), (2, None, 1, "neutral"), (3, "l2", 1, "neutral"), (5, None, 1, "neutral")}
    store = ParquetStore(spark, str(tmp_path / "store"))
    seen = lambda df: sorted(((r.watch_id, r.link, r.phrases_found, r.title_sentiment_label) for r in df.collect()), key=repr)
    assert seen(phrases.store_alerts(store, hits.where("watch_id > 1"))) == sorted((w for w in want if w[0] > 1), key=repr)
    assert seen(phrases.store_alerts(store, hits)) == seen(phrases.store_alerts(store, hits)) == sorted(want, key=repr)


def test_watchlists_are_matched_where_the_articles_are(spark, lexicon):
    articles = spark.createDataFrame([("m1", "l1", "oil prices rise", None, "s", START)], "clean_id string, link string, title string, summary string, source string, published_at timestamp")
    lists = spark.createDataFrame([(1, ["oil prices"], ["gas"])], "watch_id long, phrases array<string>, excluded array<string>")
    hits = phrases.watchlist_hits(articles, lists, materialize(lexicon, "lexicon"))
    hits.write.format("noop").mode("overwrite").save()
    plan = hits._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    dealt = set(re.findall(r"Exchange hashpartitioning\((\w+)#.*?([A-Z_]{9,})", plan))
    assert dealt == {("article", "REPARTITION_BY_COL"), ("phrase", "ENSURE_REQUIREMENTS")}  # neither tokens nor hits move


def test_a_rising_phrase_leads_its_week(spark):
    weeks = [(0, "old news here")] * 8 + [(7, "old news here")] * 3 + [(7, "new thing. New thing")] * 5 + [(70, "new thing")]
    df = spark.createDataFrame([(START + dt.timedelta(days=d), t, None) for d, t in weeks], "published_at timestamp, title string, summary string")
    got = [(r.week, r.rank, r.phrase, r.articles, r.baseline_articles) for r in phrases.trending(df).orderBy("rank").collect()]
    monday = dt.date(2026, 10, 12)
    assert got == [(monday, 1, "new thing", 5, 0), (monday, 2, "thing new", 5, 0)]


@pytest.mark.parametrize("verdicts", [[" Positive", "NEGATIVE ", "neutral", None], ["negative"], ["positive"], ["neutral"]])
def test_fitted_weights_are_the_minimum(spark, verdicts, tmp_path):
    rng = random.Random(6)
    articles = [(f"l{i}", " ".join(rng.choices(["up", "down", "flat", "Up!"], k=4)), rng.choice([None, "www.x.test down", "so"])) for i in range(20)] + [(None, "up", None)]
    labels = [(rng.choice([None, "l99", *(a[0] for a in articles)]), rng.choice(verdicts)) for _ in range(80)]
    articles = spark.createDataFrame(articles, "link string, title string, summary string")
    labels = spark.createDataFrame(labels, "link string, label string")
    examples = [(2 * r.good - 1, r.tokens) for r in training.labelled_tokens(articles, labels).collect()]
    store = ParquetStore(spark, str(tmp_path / "store"))
    got = {r.token: r for r in scoring.replace_weights(store, articles, labels).collect()}
    assert set(got) == {t for _, tokens in examples for t in tokens} and bool(got) == (verdicts != ["neutral"])
    slope = {t: 2 * training.PENALTY * r.weight for t, r in got.items()}
    for y, tokens in examples:
        margin = y * sum(got[t].weight for t in tokens)
        for t in tokens:
            slope[t] -= y / (1 + np.exp(margin)) / len(examples)
    assert all(abs(s) < 1e-7 for s in slope.values())
    assert all(r.examples == sum(t in tokens for _, tokens in examples) for t, r in got.items())
    if got:
        model = classify.bag_of_words_factory(store.read("predictor_weights"))()
        (label, sure), total = model.predict(["up up down"])[0], got[classify.BIAS_TOKEN].weight + 2 * got["up"].weight + got["down"].weight
        assert label == ("POSITIVE" if total > 0 else "NEGATIVE") and sure == pytest.approx(1 / (1 + np.exp(-abs(total))))


def test_the_fit_has_one_partition_for_each_core(spark, monkeypatch):
    parts, fit = [], training.LogisticRegression.fit
    monkeypatch.setattr(training.LogisticRegression, "fit", lambda self, df: parts.append(df.rdd.getNumPartitions()) or fit(self, df))
    examples = spark.createDataFrame([(float(i % 2), [classify.BIAS_TOKEN, f"w{i % 3}"]) for i in range(64)], "good double, tokens array<string>")
    assert training.fit_weights(examples.repartition(64)).count() == 4
    assert parts[0] <= spark.sparkContext.defaultParallelism


def test_rare_words_need_no_more_steps(spark):
    rng = random.Random(8)
    examples = [(float(rng.random() < 0.5), [classify.BIAS_TOKEN, *rng.choices(["up", "down", "flat"], k=4), f"once{i}", f"twice{i // 2}"]) for i in range(2000)]
    examples = spark.createDataFrame(examples, "good double, tokens array<string>")
    spark.sparkContext.setJobGroup("rare-words", "a fit with many rare words")
    try:
        assert training.fit_weights(examples).count() == 3004
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("rare-words")) < 50
