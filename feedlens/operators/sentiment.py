"""Lexicon sentiment scoring of article titles and summaries.

Rules, applied to the lower-cased text:

1. tokens are the matches of ``[a-z]+('[a-z]+)?``;
2. a token whose lexicon word has a polarity is a hit;
3. a hit's value is its polarity, times the previous token's intensity when that token has one,
   clamped to [-1, 1];
4. the value is multiplied by -0.5 when the token before the hit, or before its intensifier, is
   a negator (``not``, ``no``, ``never`` or a word ending in ``n't``);
5. the score is the mean of the hit values, 0 for NULL text or no hits.

Labels are ``positive`` above 0.1, ``negative`` below -0.1 and ``neutral`` otherwise, judged on
the exact decimal mean (0.1 is neutral).

Scoring is relational: tokens are exploded with their two predecessors, joined to the lexicon,
summed per article and joined back, so no Python runs on the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import LEXICON_TOKEN

# Words that negate the sentiment word after them (besides any word ending in n't).
NEGATORS = ["not", "no", "never"]

# Label thresholds on the mean hit value (strict comparisons).
POSITIVE_ABOVE = "0.1"
NEGATIVE_BELOW = "-0.1"

# Factor applied to a negated hit.
NEGATION_FACTOR = "-0.5"

SENTIMENT_COLUMNS = [
    "title_sentiment_score",
    "summary_sentiment_score",
    "title_sentiment_label",
    "summary_sentiment_label",
]


def _is_negator(tok: Column) -> Column:
    return tok.isin(*NEGATORS) | tok.endswith("n't")


def _token_rows(df: DataFrame, key: str, text_cols: Sequence[str]) -> DataFrame:
    """One row per token: key, field name, token and its two preceding tokens."""
    fields = [
        F.struct(
            F.lit(c).alias("field"),
            F.regexp_extract_all(F.lower(F.col(c)), F.lit(LEXICON_TOKEN), 0).alias("tokens"),
        )
        for c in text_cols
    ]
    per_field = df.select(key, F.explode(F.array(*fields)).alias("f")).select(
        key, F.col("f.field").alias("field"), F.col("f.tokens").alias("tokens")
    )
    t = F.col("tokens")
    n = F.size(t)
    none = F.lit(None).cast("string")
    prev1 = F.slice(F.concat(F.array(none), t), 1, n)
    prev2 = F.slice(F.concat(F.array(none, none), t), 1, n)
    context = F.arrays_zip(t.alias("tok"), prev1.alias("prev1"), prev2.alias("prev2"))
    return per_field.select(key, "field", F.inline(context))


def hit_values(df: DataFrame, key: str, text_cols: Sequence[str], lexicon: DataFrame) -> DataFrame:
    """The value of every lexicon hit: key, field and value (decimal)."""
    words = lexicon.where(F.col("polarity").isNotNull()).select(
        F.col("word").alias("tok"), F.col("polarity").cast("decimal(4,3)").alias("polarity")
    )
    boosts = lexicon.where(F.col("intensity").isNotNull()).select(
        F.col("word").alias("prev1"), F.col("intensity").cast("decimal(4,3)").alias("intensity")
    )
    hits = _token_rows(df, key, text_cols).join(words, "tok").join(
        boosts, "prev1", "left"
    )
    boosted = F.col("polarity") * F.coalesce(F.col("intensity"), F.lit(1).cast("decimal(4,3)"))
    clamped = F.least(F.greatest(boosted, F.lit(-1)), F.lit(1))
    negated = _is_negator(F.col("prev1")) | (
        F.col("intensity").isNotNull() & F.coalesce(_is_negator(F.col("prev2")), F.lit(False))
    )
    factor = F.when(F.coalesce(negated, F.lit(False)), F.lit(NEGATION_FACTOR).cast("decimal(2,1)"))
    value = (clamped * F.coalesce(factor, F.lit(1).cast("decimal(2,1)"))).cast("decimal(12,7)")
    return hits.select(key, "field", value.alias("value"))


def polarity_label(score: Column) -> Column:
    """Label of a numeric score: ``positive`` above 0.1, ``negative`` below -0.1, else
    ``neutral``; NaN and NULL are neutral."""
    pos = F.lit(POSITIVE_ABOVE).cast("double")
    neg = F.lit(NEGATIVE_BELOW).cast("double")
    s = score.cast("double")
    return (
        F.when(s.isNull() | F.isnan(s), F.lit("neutral"))
        .when(s > pos, F.lit("positive"))
        .when(s < neg, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )


def _label(total: Column, hits: Column) -> Column:
    pos = F.lit(POSITIVE_ABOVE).cast("decimal(2,1)")
    neg = F.lit(NEGATIVE_BELOW).cast("decimal(2,1)")
    return (
        F.when(hits.isNull() | (hits == 0), F.lit("neutral"))
        .when(total > pos * hits, F.lit("positive"))
        .when(total < neg * hits, F.lit("negative"))
        .otherwise(F.lit("neutral"))
    )


def lexicon_polarity(
    df: DataFrame, key: str, text_cols: Sequence[str], lexicon: DataFrame
) -> DataFrame:
    """``df`` plus ``<col>_sentiment_score`` (double) and ``<col>_sentiment_label`` per text column.

    ``key`` must identify rows of ``df``; hit sums are aggregated per key and left-joined back,
    so rows without hits keep score 0 and label ``neutral``.
    """
    vals = hit_values(df, key, text_cols, lexicon)
    aggs = []
    for c in text_cols:
        in_field = F.col("field") == c
        aggs += [
            F.sum(F.when(in_field, F.col("value"))).alias(f"_{c}_sum"),
            F.count(F.when(in_field, F.lit(1))).alias(f"_{c}_hits"),
        ]
    sums = vals.groupBy(key).agg(*aggs)
    out = df.join(sums, key, "left")
    cols = [F.col(c) for c in df.columns]
    scores, labels = [], []
    for c in text_cols:
        total, hits = F.col(f"_{c}_sum"), F.col(f"_{c}_hits")
        mean = F.when(hits > 0, (total / hits).cast("double")).otherwise(F.lit(0.0))
        scores.append(mean.alias(f"{c}_sentiment_score"))
        labels.append(_label(total, hits).alias(f"{c}_sentiment_label"))
    return out.select(*cols, *scores, *labels)


def require_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Find each name among the columns ignoring case, fail if one is missing, lower-case names."""
    lower = {c.lower(): c for c in df.columns}
    missing = [n for n in names if n.lower() not in lower]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")
    return df.toDF(*[c.lower() for c in df.columns])


def article_sentiment(features: DataFrame, lexicon: DataFrame, key: str = "event_id") -> DataFrame:
    """Score and label title and summary of every article, keeping all feature columns."""
    features = require_columns(features, ["title", "summary"])
    return lexicon_polarity(features, key, ["title", "summary"], lexicon)


def title_sentiment(features: DataFrame, lexicon: DataFrame, key: str = "event_id") -> DataFrame:
    """Score and label only the titles: the input of every title-label report.

    Summaries hold most of the tokens, so reports that never read a summary label skip them.
    """
    features = require_columns(features, ["title"])
    return lexicon_polarity(features, key, ["title"], lexicon)
