"""Landing files: JSON arrays of queue messages, loaded into staging one element per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import strict_json
from feedlens.sources.queue import json_kind, message_fields

STAGED_COLUMNS = [
    "file_name", "id", "title", "summary", "link", "published", "source", "load_timestamp",
]


def parse_files(files: DataFrame) -> DataFrame:
    """Each distinct file once, with its parsed content and kind (``array`` when loadable)."""
    distinct = files.dropDuplicates(["file_name"])
    v = strict_json(F.col("content"))
    return distinct.select(
        "file_name", "written_at", v.alias("_v"), json_kind(F.col("content"), v).alias("kind")
    )


def load(files: DataFrame) -> DataFrame:
    """Staging rows of every valid file: one per array element, load time = ``written_at``."""
    parsed = parse_files(files).where(F.col("kind") == "array")
    elements = parsed.select(
        "file_name",
        "written_at",
        F.explode(F.try_variant_get(F.col("_v"), "$", "array<variant>")).alias("m"),
    )
    fields = message_fields(F.col("m"))
    out = elements.select("file_name", *fields, F.col("written_at").alias("load_timestamp"))
    return out.select(
        "file_name", F.col("msg_id").alias("id"), "title", "summary", "link", "published", "source",
        "load_timestamp",
    )


def rejects(files: DataFrame) -> DataFrame:
    """Distinct files that are not a JSON array: ``invalid_json`` or ``not_array``."""
    parsed = parse_files(files)
    reason = F.when(F.col("kind") == "invalid", F.lit("invalid_json")).when(
        F.col("kind") != "array", F.lit("not_array")
    )
    return parsed.select("file_name", "written_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def read_files(spark, path: str) -> DataFrame:
    """Landing files on storage as (file_name, written_at, content): the file's path, its
    modification time standing for the flush time, and its whole text."""
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("content"),
    )
