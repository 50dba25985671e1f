"""From raw documents to training tokens: filter, deduplicate, decontaminate, sanitise, encode.

``run`` applies the stages in order and writes what each returns to shared storage, where the next
one reads it. Every stage works on all documents that its predecessor kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import bpe, decontaminate, near_duplicates, personal_data, quality_model
from feedlens.llm.jobs import GOOD, read_ranks
from feedlens.session import materialize, ship_package
from feedlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labels, rejects."""
    ship_package(spark)
    model = quality_model.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.withColumn("__score", quality_model.quality_score("text", model)).where(F.col("__score") >= GOOD).drop("__score")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of exact and near copies, keep the document with the smallest id.

    One row of an id that occurs several times stays, and every row without an id.
    """
    ship_package(spark)
    first = near_duplicates.duplicate_classes(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    ship_package(spark)
    found = decontaminate.benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"), "__overlap")
    return found.where(F.size("__overlap.hits") == 0).drop("__overlap")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in its place in the text, and correct the text's length."""
    found = personal_data.find_personal_data(docs, "__spans")
    clean = found.withColumn("text", personal_data.replace_spans("text", "__spans")).drop("__spans")
    return clean.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes).get("n_chars", "bigint")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``lang``, ``source``, the token ``ids``, their number and the text they decode to."""
    ship_package(spark)
    coded = docs.select("doc_id", "lang", "source", bpe.encode_and_decode("text", read_ranks()).alias("coded"))
    return coded.select("doc_id", "lang", "source", "coded.ids", F.size("coded.ids").cast("bigint").alias("n_tokens"), F.col("coded.decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_copy),
    ("decontamination", drop_contaminated),
    ("personal data", hide_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of all documents of the folder that pass every stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
