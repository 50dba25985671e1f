"""Staged queue messages: a semi-structured payload per loaded message.

The payload is read as a Variant, so a field is looked up by its exact, case-sensitive key;
a NULL, invalid or non-object payload, a missing key and a JSON null all give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.text import strict_json
from feedlens.functions.feedtime import instant_of, time_fields

# The five fields of a feed entry, in message order.
ENTRY_FIELDS = ["title", "summary", "link", "published", "source"]

ENTRIES_COLUMNS = ["id", "link", "published_at", "source", "summary_html", "title", "load_timestamp"]


def as_variant(payload: Column, dtype: T.DataType) -> Column:
    """A payload column as Variant: JSON text is parsed (NULL when invalid), Variant kept."""
    if isinstance(dtype, T.VariantType):
        return payload
    if isinstance(dtype, T.StructType):
        return F.to_variant_object(payload)
    return strict_json(payload)


def entry_field(payload: Column, name: str) -> Column:
    """The string value of the top-level key ``name``; NULL for non-objects, JSON null, absence."""
    return F.try_variant_get(payload, f"$.{name}", "string")


def staging_payload(staging: DataFrame) -> Column:
    """The ``rss_entry`` column of a staging table as Variant."""
    return as_variant(F.col("rss_entry"), staging.schema["rss_entry"].dataType)


def flatten_entries(staging: DataFrame, keep_published: bool = False) -> DataFrame:
    """Typed entry columns of each staged message, one row per staging row.

    ``published_at`` is the instant written in ``published``, or the load time when that text
    is missing or unreadable. With ``keep_published`` the raw ``published`` text is kept too.
    """
    v = staging_payload(staging)
    fields = staging.select(
        "id",
        *[entry_field(v, f).alias(f) for f in ENTRY_FIELDS],
        "load_timestamp",
    ).withColumn("_time", time_fields(F.col("published")))
    cols = [
        F.col("id"),
        F.col("link"),
        F.coalesce(instant_of(F.col("_time")), F.col("load_timestamp")).alias("published_at"),
        F.col("source"),
        F.col("summary").alias("summary_html"),
        F.col("title"),
        F.col("load_timestamp"),
    ]
    if keep_published:
        cols.append(F.col("published"))
    return fields.select(*cols)


def staging_rows(entries: DataFrame, id_col: str, load_col: str) -> DataFrame:
    """Staging rows (id, Variant payload of the five entry fields, load time) from entry rows."""
    payload = F.to_variant_object(F.struct(*[F.col(f) for f in ENTRY_FIELDS]))
    return entries.select(
        F.col(id_col).cast("string").alias("id"),
        payload.alias("rss_entry"),
        F.col(load_col).alias("load_timestamp"),
    )
