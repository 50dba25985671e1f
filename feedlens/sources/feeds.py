"""Parsing fetched RSS 2.0 and Atom documents into feed entries, with a rejects output.

Documents are parsed by Spark's ``from_xml`` against one declared schema covering both formats
(the root element's children become the struct's fields); entities and CDATA are resolved by
the parser. The root element's name is read from the document's prolog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import UNICODE_SPACE
from feedlens.sources.staging import ENTRY_FIELDS

_RSS_ITEM = "struct<title string, description string, link string, pubDate string>"
_ATOM_LINK = "struct<_href string, _rel string>"
_ATOM_ENTRY = f"struct<title string, summary string, published string, link array<{_ATOM_LINK}>>"

# Declared schema of a feed document: RSS `channel` or Atom `title` and `entry` children.
FEED_SCHEMA = (
    f"channel struct<title string, item array<{_RSS_ITEM}>>, "
    f"title string, entry array<{_ATOM_ENTRY}>, _corrupt_record string"
)
_XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}

# White space, comments and processing instructions, of any length. Possessive, so that matching
# neither recurses nor tries again.
_MISC = r"\s++|<\?.*?\?>|<!--.*?-->"

# Name of the first element after the XML declaration, comments, processing instructions and
# a document type declaration, which may hold declarations in brackets.
_ROOT_NAME = rf"(?s)^(?:{_MISC}|<!DOCTYPE[^\[>]*+(?:\[[^\]]*+\][^>]*+)?>)*+<([A-Za-z_][-\w.:]*)"

# The end of the root element with anything but comments and the like after it. Comments and
# CDATA sections may quote such an end.
_MORE_AFTER_ROOT = {root: rf"(?s)</{root}\s*+>(?:{_MISC})*+(?!\z)" for root in ("rss", "feed")}
_QUOTED = r"(?s)<!\[CDATA\[.*?\]\]>|<!--.*?-->"

REJECT_REASONS = ["no_body", "malformed", "not_a_feed", "http_error"]

# Source name of a feed document without a title.
UNTITLED_SOURCE = "Unknown"

ENTRY_COLUMNS = ["poll_id", "feed_url", "position", "title", "summary", "link", "published", "source"]


def _text(c: Column) -> Column:
    """Element text trimmed of surrounding Unicode white space (U+00A0 included)."""
    return F.regexp_replace(c, rf"(?U)^[{UNICODE_SPACE}]+|[{UNICODE_SPACE}]+$", "")


def parse_documents(polls: DataFrame, xml_col: str = "xml") -> DataFrame:
    """``polls`` plus ``doc`` (parsed struct), ``root`` (element name) and ``reason`` (reject)."""
    x = F.col(xml_col)
    doc = F.from_xml(x, FEED_SCHEMA, _XML_OPTIONS)
    root = F.regexp_extract(x, _ROOT_NAME, 1)
    parsed = polls.withColumn("doc", doc).withColumn("root", root)
    more = F.lit(False)
    for name, pattern in _MORE_AFTER_ROOT.items():
        more |= (F.col("root") == name) & x.rlike(pattern) & F.regexp_replace(x, _QUOTED, "").rlike(pattern)
    reason = (
        F.when(x.isNull(), F.lit("no_body"))
        .when(F.col("doc._corrupt_record").isNotNull() | (F.col("root") == "") | more, F.lit("malformed"))
        .when(~F.col("root").isin("rss", "feed"), F.lit("not_a_feed"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
    )
    return parsed.withColumn("reason", reason)


def rejects(parsed: DataFrame) -> DataFrame:
    """Fetches that give no entries, with the first reason that applies."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "poll_id", "feed_url", "http_status", "reason"
    )


def document_source(parsed: DataFrame) -> Column:
    """Feed title of a parsed document (channel title for RSS), ``Unknown`` when absent."""
    title = F.when(F.col("root") == "rss", F.col("doc.channel.title")).otherwise(F.col("doc.title"))
    return F.coalesce(_text(title), F.lit(UNTITLED_SOURCE))


def entries(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per RSS item or Atom entry of the accepted documents, with 1-based position."""
    keep = keep or []
    ok = parsed.where(F.col("reason").isNull())
    rss_items = F.transform(
        F.col("doc.channel.item"),
        lambda i: F.struct(
            i["title"].alias("title"),
            i["description"].alias("summary"),
            i["link"].alias("link"),
            i["pubDate"].alias("published"),
        ),
    )
    atom_items = F.transform(
        F.col("doc.entry"),
        lambda e: F.struct(
            e["title"].alias("title"),
            e["summary"].alias("summary"),
            F.try_element_at(
                F.filter(e["link"], lambda l: l["_rel"].isNull() | (l["_rel"] == "alternate")), F.lit(1)
            )["_href"].alias("link"),
            e["published"].alias("published"),
        ),
    )
    items = F.when(F.col("root") == "rss", rss_items).otherwise(atom_items)
    exploded = ok.select(
        "poll_id", "feed_url", *keep, document_source(ok).alias("source"),
        F.posexplode(items).alias("pos", "item"),
    )
    return exploded.select(
        "poll_id",
        "feed_url",
        (F.col("pos") + 1).cast("int").alias("position"),
        *[_text(F.col(f"item.{f}")).alias(f) for f in ENTRY_FIELDS if f != "source"],
        "source",
        *keep,
    )


def read_documents(spark, path: str) -> DataFrame:
    """Fetched feed documents stored as files: one row per file with ``feed_url`` (its path),
    ``fetched_at`` (modification time), ``http_status`` 200 and the whole text as ``xml``."""
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("feed_url"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("xml"),
    ).withColumn("poll_id", F.xxhash64("feed_url", "fetched_at"))
