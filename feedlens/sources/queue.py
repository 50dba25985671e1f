"""Decoding queue message bodies ``{"msg_id": ..., "rss_entry": {...}}``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import strict_json
from feedlens.sources.staging import ENTRY_FIELDS

# A JSON text whose first non-white-space character opens an object or an array.
_JSON_OBJECT = r"^[ \t\r\n]*\{"
_JSON_ARRAY = r"^[ \t\r\n]*\["


def json_kind(text: Column, parsed: Column) -> Column:
    """``invalid`` when the text is not JSON, else ``object``, ``array`` or ``scalar``."""
    return (
        F.when(parsed.isNull(), F.lit("invalid"))
        .when(text.rlike(_JSON_OBJECT), F.lit("object"))
        .when(text.rlike(_JSON_ARRAY), F.lit("array"))
        .otherwise(F.lit("scalar"))
    )


def message_fields(v: Column) -> list[Column]:
    """``msg_id`` as text and the five entry fields of a message Variant, by exact key."""
    return [F.try_variant_get(v, "$.msg_id", "string").alias("msg_id")] + [
        F.try_variant_get(v, f"$.rss_entry.{f}", "string").alias(f) for f in ENTRY_FIELDS
    ]


def decode(messages: DataFrame, body: str = "body", keep: list[str] | None = None) -> DataFrame:
    """Messages whose body is a JSON object, with ``msg_id`` and the entry fields.

    ``keep`` names input columns to carry along.
    """
    keep = keep or []
    v = strict_json(F.col(body))
    parsed = messages.select(*keep, F.col(body), v.alias("_v"))
    ok = parsed.where(json_kind(F.col(body), F.col("_v")) == "object")
    return ok.select(*keep, *message_fields(F.col("_v")))


def rejects(messages: DataFrame, body: str = "body") -> DataFrame:
    """Messages whose body is not a JSON object: ``invalid_json`` or ``not_object``."""
    kind = json_kind(F.col(body), strict_json(F.col(body)))
    reason = F.when(kind == "invalid", F.lit("invalid_json")).when(kind != "object", F.lit("not_object"))
    return messages.select("msg_offset", "enqueued_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def encode(fields: DataFrame, msg_id: Column) -> Column:
    """JSON text ``{"msg_id": ..., "rss_entry": {...}}`` with NULL fields written as null."""
    entry = F.struct(*[F.col(f) for f in ENTRY_FIELDS])
    return F.to_json(
        F.struct(msg_id.alias("msg_id"), entry.alias("rss_entry")), {"ignoreNullFields": "false"}
    )
