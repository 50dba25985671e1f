"""Jobs that apply the corpus operators to the tables of a folder.

Each takes a SparkSession and the folder with ``documents``, ``pages``, ``benchmark`` and
``labels``, and returns one row per document or page: counts, positions and digests that let two
runs be compared without their texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import bpe, decontaminate, fingerprints, near_duplicates, page_text, personal_data, quality_model, quality_rules, repeated_text, search, secret_scan
from feedlens.session import ship_package
from feedlens.sources.tables import read_table

#: Score from which a document counts as good.
GOOD = 0.3


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts by shape, and the places of all spans."""
    ship_package(spark)
    found = read_table(spark, root, "documents").select("doc_id", secret_scan.secret_spans("text").alias("spans"))
    shapes = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *(_count("spans", k) for k in secret_scan.KINDS[:3]), _digest(_listed(shapes)).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return quality_rules.judge(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def locate_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, and the places of all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, "spans").select("doc_id", "spans")
    forms = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *(_count("spans", k) for k in personal_data.PATTERNS), _digest(_listed(forms)).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items whose passages occur in each document, and how many of its words they cover."""
    ship_package(spark)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.benchmark_overlap(docs, read_table(spark, root, "benchmark"), "o").select("doc_id", "o")
    return found.select(
        "doc_id",
        "o.n_words",
        F.size("o.hits").cast("bigint").alias("n_hit"),
        F.size("o.items").cast("bigint").alias("n_items"),
        _digest(F.array_join("o.items", ",")).alias("items_sha256"),
        (F.size("o.hits") > 0).alias("contaminated"),
    )


def read_ranks(folder: str | None = None) -> bytes:
    """The byte-level BPE vocabulary in ``folder``, by default that named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def tokenize_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    ship_package(spark)
    ranks = read_ranks(tokenizer)
    coded = read_table(spark, root, "documents").select("doc_id", bpe.encode_and_decode("text", ranks).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _digest(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document from a model fitted on labelled ones that are not held out."""
    ship_package(spark)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = quality_model.train(docs, read_table(spark, root, "labels"))
    scored = docs.select("doc_id", quality_model.held_out("doc_id").alias("held_out"), quality_model.quality_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def extract_articles(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page and its length in characters."""
    ship_package(spark)
    texts = page_text.extract_text(read_table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest id of its group of exact and near copies."""
    ship_package(spark)
    return near_duplicates.duplicate_classes(read_table(spark, root, "documents"))


def remove_repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a digest of the bytes that stay."""
    ship_package(spark)
    found = repeated_text.remove_repeats(read_table(spark, root, "documents"))
    removed = (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed")
    return found.select("doc_id", "n_bytes", removed, "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def search_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    ship_package(spark)
    return search.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def group_by_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the group that close fingerprints form."""
    ship_package(spark)
    return fingerprints.fingerprint_groups(read_table(spark, root, "documents"))
