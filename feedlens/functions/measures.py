"""Share and count expressions of the sentiment reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three labels counted by every report, in column order.
LABELS = ["positive", "neutral", "negative"]


def pct(n: Column, total: Column) -> Column:
    """100 * n / total rounded half up to two places, as decimal(5,2); NULL when total is 0."""
    exact = n.cast("decimal(18,0)") * F.lit(100).cast("decimal(3,0)") / total.cast("decimal(18,0)")
    return F.when(total != 0, F.round(exact, 2)).cast("decimal(5,2)")


def pct_or_zero(n: Column, total: Column) -> Column:
    """The same share, but 0 unless the total is above 0."""
    return F.when(total > 0, pct(n, total)).otherwise(F.lit(0)).cast("decimal(5,2)")


def label_counts(label: Column, rows: Column | None = None) -> list[Column]:
    """Aggregates counting each label exactly, plus the total of all rows; each row counts once, or as ``rows`` says."""
    if rows is not None:
        some = [F.sum(F.when(label == name, rows).otherwise(0)).cast("bigint").alias(f"{name}_count") for name in LABELS]
        return some + [F.sum(rows).cast("bigint").alias("total_count")]
    counts = [F.count_if(label == name).cast("bigint").alias(f"{name}_count") for name in LABELS]
    return counts + [F.count(F.lit(1)).cast("bigint").alias("total_count")]


def shares(share=pct) -> list[Column]:
    """The three share columns computed from the count columns."""
    return [
        share(F.col(f"{name}_count"), F.col("total_count")).alias(f"{name}_pct") for name in LABELS
    ]


MEASURES = [f"{n}_count" for n in LABELS] + ["total_count"] + [f"{n}_pct" for n in LABELS]
