"""Rule-based quality filtering whose thresholds follow the corpus.

Each document gets a few measures. Per language and source, quantile sketches of the measures say
what is usual there, and a document far outside the usual range fails. The range follows from the
median and the lower quartile, which junk can't carry away while it is less than half of a source.
The sketches merge: the smaller a source, the more those of its whole language judge it. Only
Spark SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.session import materialize

SPACE = r"\x20\x09-\x0D"
#: For each measure, how far above the upper quartile a document may lie wherever the quartiles coincide.
TOLERANCE = {"symbol_share": 0.02, "capital_share": 0.2, "repeat_share": 0.2, "duplicate_share": 0.5}
#: Quartile distances above the upper quartile at which a document fails, and the documents from which a source has a range of its own.
FENCE = 6.0
OWN_RANGE = 100


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of each whole text; a null text has no words.

    ``n_repeat_words`` counts the words inside three-word windows that the text has twice or more.
    Window hashes are sorted with their positions only in texts that repeat one.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id",
        "lang",
        "source",
        F.regexp_extract_all(text, F.lit(f"[^{SPACE}]+"), F.lit(0)).alias("words"),
        F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]")).alias("lines"),
    )
    n = F.size("words")
    window = lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
    hashed = split.select(
        "doc_id",
        "lang",
        "source",
        n.cast("bigint").alias("n_words"),
        F.array_join("words", "").alias("joined"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), window)).otherwise(F.array().cast("array<bigint>")).alias("windows"),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    sorted_ = hashed.withColumn("placed", F.when(repeats, placed)).drop("windows")
    twice = F.filter("placed", lambda x, i: (x["h"] == F.get("placed", i - 1)["h"]) | (x["h"] == F.get("placed", i + 1)["h"]))
    starts = sorted_.withColumn("starts", F.array_sort(F.transform(twice, lambda x: x["i"]))).drop("placed")
    covered = F.transform("starts", lambda x, i: F.least(F.lit(3), F.coalesce(F.get("starts", i + 1) - x, F.lit(3))))
    lacks = lambda chars: (F.length("joined") - F.length(F.regexp_replace("joined", chars, ""))).cast("bigint")
    return starts.select(
        "doc_id",
        "lang",
        "source",
        "n_words",
        F.length("joined").cast("bigint").alias("word_chars"),
        lacks(r"[#*$%&|<>]+").alias("n_symbols"),
        "n_dup_lines",
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("bigint").alias("n_repeat_words"),
        lacks(r"\p{Lu}+").alias("n_capitals"),
        "n_lines",
    )


def _shares() -> dict[str, Column]:
    of = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "symbol_share": of("n_symbols", "word_chars"),
        "capital_share": of("n_capitals", "word_chars"),
        "repeat_share": of("n_repeat_words", "n_words"),
        "duplicate_share": of("n_dup_lines", "n_lines"),
    }


def thresholds(measured: DataFrame) -> DataFrame:
    """The highest value of each measure that passes, for every language and source."""
    shares = _shares()
    sketches = measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(share).alias(k) for k, share in shares.items()))
    whole = sketches.groupBy("lang").agg(*(F.kll_merge_agg_double(k).alias(f"lang_{k}") for k in shares))
    both = sketches.alias("s").join(whole.alias("w"), F.col("s.lang").eqNullSafe(F.col("w.lang")))

    def fence(k: str) -> Column:
        def over(sketch: str) -> Column:
            # the upper quartile is taken to lie as far above the median as the lower one below it
            median, low = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.25))
            return median + (median - low) + F.greatest(FENCE * 2 * (median - low), F.lit(TOLERANCE[k]))

        own = F.least(F.col("n") / OWN_RANGE, F.lit(1.0))
        return own * over(k) + (1 - own) * over(f"lang_{k}")

    return both.select("s.lang", "s.source", *(fence(k).alias(f"most_{k}") for k in shares))


def judge(docs: DataFrame) -> DataFrame:
    """The counts of every document with ``base_failed`` and ``kept``.

    A text fails at once with fewer than 50 words or with more than half of its words repeated;
    others are kept if no measure exceeds the threshold of their language and source. Null
    languages and sources form groups of their own.
    """
    measured = materialize(measure(docs), "quality-measures")
    limits = thresholds(measured).alias("t")
    joined = measured.alias("m").join(limits, F.col("m.lang").eqNullSafe(F.col("t.lang")) & F.col("m.source").eqNullSafe(F.col("t.source")), "left")
    usual = F.lit(True)
    for name, share in _shares().items():
        usual = usual & (share <= F.col(f"most_{name}"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return joined.select("m.*", failed.alias("base_failed"), (~failed & usual).alias("kept"))
