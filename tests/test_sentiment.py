"""Lexicon scoring against a brute-force Python scorer on generated titles."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedlens.operators import sentiment

LEXICON = {
    "good": (Decimal("0.6"), None), "bad": (Decimal("-0.6"), None), "fine": (Decimal("0.1"), None),
    "awful": (Decimal("-0.9"), None), "flat": (Decimal("0"), None), "super": (Decimal("0.4"), Decimal("1.5")),
    "very": (None, Decimal("1.5")), "slightly": (None, Decimal("0.5")),
}
VOCAB = list(LEXICON) + ["not", "no", "never", "isn't", "don't", "news", "the", "Good", "GOOD!", "café", "it's"]


def _tokens(text):
    import re
    return re.findall(r"[a-z]+(?:'[a-z]+)?", text.lower()) if text is not None else []


def _neg(tok):
    return tok is not None and (tok in ("not", "no", "never") or tok.endswith("n't"))


def brute_score(text):
    toks = _tokens(text)
    vals = []
    for i, tok in enumerate(toks):
        pol = LEXICON.get(tok, (None, None))[0]
        if pol is None:
            continue
        p1 = toks[i - 1] if i >= 1 else None
        p2 = toks[i - 2] if i >= 2 else None
        inten = LEXICON.get(p1, (None, None))[1] if p1 else None
        v = pol * (inten if inten is not None else 1)
        v = max(Decimal(-1), min(Decimal(1), v))
        if _neg(p1) or (inten is not None and _neg(p2)):
            v = v * Decimal("-0.5")
        vals.append(v)
    if not vals:
        return 0.0, "neutral"
    total, n = sum(vals), len(vals)
    label = "positive" if total > Decimal("0.1") * n else "negative" if total < Decimal("-0.1") * n else "neutral"
    return float(total / n), label


@pytest.fixture(scope="module")
def lexicon_df(spark):
    rows = [(w, str(p) if p is not None else None, str(i) if i is not None else None) for w, (p, i) in LEXICON.items()]
    return spark.createDataFrame(rows, "word string, polarity string, intensity string").select(
        "word", F.col("polarity").cast("decimal(4,3)").alias("polarity"),
        F.col("intensity").cast("decimal(4,3)").alias("intensity"))


def test_rules_on_examples(spark, lexicon_df):
    texts = ["Not  good", "very good", "not very good", "super good", "very super", "fine fine fine",
             "slightly awful", "no news good", "flat", None, "", "very very good", "isn't bad", "GOOD!"]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, title string")
    got = {r.k: (r.title_sentiment_score, r.title_sentiment_label)
           for r in sentiment.lexicon_polarity(df, "k", ["title"], lexicon_df).collect()}
    for k, t in enumerate(texts):
        score, label = brute_score(t)
        assert got[k][0] == pytest.approx(score), t
        assert got[k][1] == label, t
    # The mean of three 0.1 hits is exactly 0.1, which is neutral.
    assert got[5][1] == "neutral"
    assert got[0][0] == pytest.approx(-0.3)


def test_random_texts_match_brute_force(spark, lexicon_df):
    rng = random.Random(7)
    texts = [" ".join(rng.choice(VOCAB) for _ in range(rng.randint(0, 9))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, title string").repartition(5)
    got = {r.k: (r.title_sentiment_score, r.title_sentiment_label)
           for r in sentiment.lexicon_polarity(df, "k", ["title"], lexicon_df).collect()}
    assert len(got) == len(texts)
    for k, t in enumerate(texts):
        score, label = brute_score(t)
        assert got[k][0] == pytest.approx(score), t
        assert got[k][1] == label, t


def test_missing_text_column_fails(spark, lexicon_df):
    df = spark.createDataFrame([(1, "good")], "event_id int, TITLE string")
    with pytest.raises(ValueError):
        sentiment.article_sentiment(df, lexicon_df)
    ok = spark.createDataFrame([(1, "good", None)], "event_id int, TITLE string, Summary string")
    row = sentiment.article_sentiment(ok, lexicon_df).first()
    assert row.title_sentiment_label == "positive" and row.summary_sentiment_score == 0.0


def test_polarity_label_thresholds(spark):
    df = spark.createDataFrame([(0.1,), (-0.1,), (0.1001,), (float("nan"),), (None,), (-0.5,)], "s double")
    got = [r[0] for r in df.select(sentiment.polarity_label(F.col("s"))).collect()]
    assert got == ["neutral", "neutral", "positive", "neutral", "neutral", "negative"]
