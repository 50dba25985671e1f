"""Incremental write policies, as DataFrame operations on a stored table and new rows.

Each returns the table as it is after the write, so callers can audit it before publishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marks used when an incremental table holds no rows yet.
DATE_FLOOR = "1900-01-01"
DATE_SOURCE_FLOOR = "1900-01-01_0"


def high_water_mark(target: DataFrame, column: str, floor: str) -> Column:
    """The table's largest non-NULL ``column`` value, or ``floor`` when there is none.

    Returned as an uncorrelated scalar subquery, so it is computed once and compared in place.
    """
    return target.agg(F.coalesce(F.max(F.col(column)).cast("string"), F.lit(floor))).scalar()


def rows_above(rows: DataFrame, target: DataFrame, column: str, floor: str) -> DataFrame:
    """New rows whose ``column`` sorts strictly above the stored mark (NULL keys never pass)."""
    mark = high_water_mark(target, column, floor)
    return rows.where(F.col(column).cast("string") > mark)


def append_above(target: DataFrame, rows: DataFrame, column: str, floor: str) -> DataFrame:
    """Stored rows unchanged plus the new rows above the mark."""
    return target.unionByName(rows_above(rows, target, column, floor).select(*target.columns))


def upsert(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Rows of ``updates`` replace stored rows with the same key (NULL matching NULL);
    other stored rows stay."""
    keys = updates.select(F.col(key).alias("_upd_key"))
    kept = target.join(keys, target[key].eqNullSafe(keys["_upd_key"]), "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def new_keys(rows: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not stored yet (an anti-join that can sort-merge at any size)."""
    return rows.join(target.select(key), key, "left_anti")


def insert_new(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Stored rows unchanged plus the rows with unseen keys."""
    return target.unionByName(new_keys(rows, target, key).select(*target.columns))


def replace_keys(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Every new row, replacing stored rows of the same key; untouched stored rows stay."""
    return upsert(target, rows, key)
