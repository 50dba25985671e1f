"""Data-quality tests: not-null, unique and relationship checks, and table audits.

Each check counts failing rows on Spark; only the per-test counts reach the Spark driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = ["table_name", "column_name", "rule", "failures"]


@dataclass(frozen=True)
class Check:
    """One test of one column: ``not_null``, ``unique`` or ``relationships`` (to a parent)."""

    column: str
    rule: str
    parent: str | None = None
    field: str | None = None


def _nn(c: str) -> Check:
    return Check(c, "not_null")


def _uq(c: str) -> Check:
    return Check(c, "unique")


# The project's 29 tests, per table.
TESTS: dict[str, list[Check]] = {
    "articles": [_nn("clean_id"), _nn("link"), _nn("published_at"), _nn("title"), _uq("clean_id"), _uq("link")],
    "dim_source": [_nn("source_id"), _nn("source_name"), _uq("source_id")],
    "dim_date": [_nn("date_key"), _nn("full_date"), _uq("date_key")],
    "article_events": [
        _nn("event_id"), _nn("source_id"), _nn("date_key"), _nn("published_at"), _nn("load_timestamp"),
        _uq("event_id"),
        Check("source_id", "relationships", "dim_source", "source_id"),
        Check("date_key", "relationships", "dim_date", "date_key"),
    ],
    "daily_sentiment": [
        _nn("date"), _nn("total_count"), _nn("positive_count"), _nn("neutral_count"), _nn("negative_count"),
        _uq("date"),
    ],
    "overall_sentiment": [_nn("date"), _nn("source_id"), _nn("total_count")],
}


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows with a non-NULL key that has no parent row."""
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def audit(
    table_name: str,
    df: DataFrame,
    parents: dict[str, DataFrame] | None = None,
    checks: list[Check] | None = None,
) -> DataFrame:
    """One row per test of the table: table_name, column_name, rule, failures.

    All not-null counts come from one aggregation pass; each unique test is one grouped
    aggregation and each relationship test one anti-join.
    """
    checks = TESTS.get(table_name, []) if checks is None else checks
    parents = parents or {}
    parts: list[DataFrame] = []
    nn = [c for c in checks if c.rule == "not_null"]
    if nn:
        counts = df.agg(*[F.count_if(F.col(c.column).isNull()).alias(f"n{i}") for i, c in enumerate(nn)])
        stacked = F.explode(
            F.array(*[
                F.struct(F.lit(c.column).alias("column_name"), F.col(f"n{i}").alias("failures"))
                for i, c in enumerate(nn)
            ])
        )
        parts.append(
            counts.select(stacked.alias("r")).select(
                F.lit(table_name).alias("table_name"),
                F.col("r.column_name"),
                F.lit("not_null").alias("rule"),
                F.col("r.failures").cast("bigint").alias("failures"),
            )
        )
    for c in checks:
        if c.rule == "unique":
            failing = unique(df, c.column)
        elif c.rule == "relationships":
            failing = relationship(df, c.column, parents[c.parent], c.field)
        else:
            continue
        parts.append(
            failing.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
                F.lit(table_name).alias("table_name"),
                F.lit(c.column).alias("column_name"),
                F.lit(c.rule).alias("rule"),
                "failures",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_all(tables: dict[str, DataFrame]) -> DataFrame:
    """Audits of every tested table present in ``tables``."""
    reports = [audit(name, tables[name], tables) for name in TESTS if name in tables]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def total_failures(report: DataFrame) -> int:
    """Sum of failures of an audit report (one small action)."""
    value = report.agg(F.coalesce(F.sum("failures"), F.lit(0))).first()[0]
    return int(value)
