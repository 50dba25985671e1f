"""Filter web captures by dated URL lists, as the lists stood when each page was fetched.

A list changes over time: an entry is added, taken off and perhaps added again. Its changes become
intervals of validity, and every capture is matched to the entries of its host and parent domains
that were valid at its fetch time. Only Spark SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column | str) -> Column:
    """The lower-cased host without port, user or final dot; empty if there is none."""
    found = F.regexp_extract(F.lower(F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.rtrim(found, F.lit("."))


def path_of(url: Column | str) -> Column:
    """The path, from the slash after the host up to a query or fragment."""
    found = F.regexp_extract(F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit("")), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)", 1)
    return F.when(found == "", "/").otherwise(found)


def validity(changes: DataFrame) -> DataFrame:
    """Turn dated changes into intervals ``[valid_from, valid_to)``, open at the end if not revoked.

    ``changes`` has ``entry`` (a domain, or a domain and the start of a path), ``category``,
    ``changed_at`` and ``listed`` (true: added, false: taken off). Of changes at the same time
    the one that adds counts. Rows without an entry, a time or a flag are left out.
    """
    clean = changes.select(F.lower(F.regexp_extract("entry", r"^\s*([^/\s]+)", 1)).alias("domain"), F.regexp_extract("entry", r"^\s*[^/\s]+(/\S*)", 1).alias("path"), "category", "changed_at", "listed")
    once = clean.where("domain != '' and changed_at is not null and listed is not null").groupBy("domain", "path", "category", "changed_at").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("domain", "path", "category").orderBy("changed_at")
    ended = once.withColumn("valid_to", F.lead("changed_at").over(order))
    return ended.where("listed").select("domain", "path", "category", F.col("changed_at").alias("valid_from"), "valid_to")


def match_captures(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Add ``host``, ``categories`` (of all entries valid at fetch time, sorted) and ``blocked``.

    Entries are first gathered for each distinct host, so a capture is joined once however many
    parent domains are listed, and a host with many captures can be split between tasks. An entry
    whose path is given matches only paths that start with it. Captures without a host or a fetch
    time match nothing. All rows and columns of ``captures`` stay.
    """
    hosted = captures.withColumn("host", host_of(url))
    hosts = hosted.select(F.col("host").alias("__host")).where("__host != ''").distinct()
    labels = F.split("__host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    entry = F.struct("path", "category", "valid_from", "valid_to")
    listed = hosts.select("__host", F.explode(parents).alias("domain")).join(validity(changes), "domain").groupBy("__host").agg(F.collect_list(entry).alias("__entries"))
    joined = hosted.join(listed, F.col("host") == F.col("__host"), "left").withColumn("__path", path_of(url)).withColumn("__at", F.col(fetched_at))
    active = F.filter(
        "__entries",
        lambda e: (e["valid_from"] <= F.col("__at")) & (e["valid_to"].isNull() | (F.col("__at") < e["valid_to"])) & F.startswith(F.col("__path"), e["path"]),
    )
    joined = joined.withColumn("categories", F.coalesce(F.array_sort(F.array_distinct(F.transform(active, lambda e: F.coalesce(e["category"], F.lit(""))))), F.array().cast("array<string>")))
    return joined.withColumn("blocked", F.size("categories") > 0).drop("__host", "__entries", "__path", "__at")
