"""Publishing feed entries poll by poll: the seen-link filter and message numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unseen(entries: DataFrame, seen: DataFrame) -> DataFrame:
    """Entries whose link (exact text, NULL equal to NULL) is not in the seen set."""
    s = seen.select(F.col("link").alias("_seen")).distinct()
    return entries.join(s, entries["link"].eqNullSafe(s["_seen"]), "left_anti")


def first_poll_entries(entries: DataFrame, seen: DataFrame) -> DataFrame:
    """Entries published when polls are handled in order of (fetched_at, poll_id).

    A link not seen before is published by the first poll that lists it, every copy in that
    poll; later polls never publish it again. So each unseen link keeps exactly its rows of
    its earliest poll: the earliest poll per link is a grouped ``min`` (combined map-side, so
    a link listed by many polls is not gathered in one task) joined back to the entries.
    """
    fresh = unseen(entries, seen)
    first = fresh.groupBy("link").agg(F.min(F.struct("fetched_at", "poll_id")).alias("_first"))
    first = first.select(F.col("link").alias("_link"), F.col("_first.poll_id").alias("_poll"))
    joined = fresh.join(
        first, fresh["link"].eqNullSafe(first["_link"]) & (fresh["poll_id"] == first["_poll"])
    )
    return joined.drop("_link", "_poll")


def number_within(df: DataFrame, group: str, order: list[str], poll: str = "poll_id") -> DataFrame:
    """Add ``seq``, the 1-based row number within ``group`` in ``order``.

    Rows are numbered within their poll, then offset by the row counts of the group's earlier
    polls. The only windows span one poll's rows or one row per poll of a group, so a feed
    with most of the entries is never sorted in one task.
    """
    per_poll = df.groupBy(group, poll).agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(*order)).alias("_key")
    )
    before = Window.partitionBy(group).orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_poll.select(
        group, poll, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(poll).orderBy(*order)
    numbered = df.withColumn("_rn", F.row_number().over(within))
    return numbered.join(offsets, [group, poll]).withColumn(
        "seq", F.col("_offset") + F.col("_rn")
    ).drop("_offset", "_rn")
