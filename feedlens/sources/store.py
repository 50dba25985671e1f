"""A folder of Parquet tables written with the warehouse's incremental policies.

Large fact tables are partitioned by their UTC publish date (an event's key fixes that date),
so an upsert rewrites only the partitions it touches, with dynamic partition overwrite. The new
content of touched partitions is first written to a scratch table, so no job overwrites files it
is still reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import incremental as inc
from feedlens.session import Scratch

PARTITION = "pdate"


class ParquetStore:
    """Tables under one root folder.

    A table is a folder with one subfolder for each version and a folder ``_versions`` of empty
    files, whose names number the versions; the highest number is the current one. A new version
    is written in full before its file is created, so whoever reads finds a whole table, also if
    the writer stops at any point.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    def _file_system(self, path: str):
        """The Hadoop path and its file system."""
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self, name: str) -> list[str]:
        """The table's versions as ``<number>-<folder>``, the current one last."""
        p, fs = self._file_system(f"{self.root}/{name}/_versions")
        return sorted(f.getPath().getName() for f in fs.listStatus(p) if f.getPath().getName()[0] != ".") if fs.exists(p) else []

    def path(self, name: str) -> str | None:
        """The folder of the table's current version."""
        versions = self.versions(name)
        return f"{self.root}/{name}/{versions[-1].partition('-')[2]}" if versions else None

    def data_files(self, name: str) -> int:
        """How many files the current version holds."""
        path = self.path(name)
        return len(self.spark.read.parquet(path).inputFiles()) if path and self.exists(name) else 0

    def exists(self, name: str) -> bool:
        """Whether the table holds files; an empty partitioned write leaves a folder without any."""
        path = self.path(name)
        if path is None:
            return False
        p, fs = self._file_system(path)
        return fs.exists(p) and any(f.getPath().getName()[0] not in "_." for f in fs.listStatus(p))

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame | None:
        """The stored table (partition column dropped), an empty one shaped like ``like``, or None."""
        if self.exists(name):
            df = self.spark.read.parquet(self.path(name))
            return df.drop(PARTITION) if PARTITION in df.columns else df
        if like is not None:
            return self.spark.createDataFrame([], like.schema)
        return None

    def replace(self, name: str, df: DataFrame, partition: Column | None = None, dealt: bool = False) -> None:
        """Replace the table in full, also with content computed from itself.

        ``dealt`` says that the rows come from files of one partition each, so they needn't be shuffled.

        The version before stays for those who still read it. Older ones that this store wrote are
        removed; of others, ``versions`` tells which are no longer current.
        """
        before, folder = self.versions(name), uuid.uuid4().hex
        self._write_to(f"{self.root}/{name}/{folder}", df, partition, "errorifexists", dealt)
        version = f"{int(before[-1].partition('-')[0]) + 1 if before else 1:012}-{folder}"
        self._publish(name, version)
        for old in [v for v in before[:-1] if v in self._written]:
            for path in (f"{self.root}/{name}/_versions/{old}", f"{self.root}/{name}/{old.partition('-')[2]}"):
                p, fs = self._file_system(path)
                fs.delete(p, True)
            self._written.remove(old)

    def _publish(self, name: str, version: str) -> None:
        p, fs = self._file_system(f"{self.root}/{name}/_versions/{version}")
        fs.create(p, False).close()
        self._written.add(version)

    def append(self, name: str, rows: DataFrame, partition: Column | None = None) -> None:
        """Add rows as new files; stored files stay as they are."""
        self._write_by(rows, partition, name, "append")

    def upsert(self, name: str, updates: DataFrame, key: str, date_col: str | None = None, dealt: bool = False) -> None:
        """Matching keys are updated, new keys inserted, nothing deleted.

        With ``date_col`` the table is partitioned by that column's UTC date and only the
        partitions holding updated rows are rewritten. ``dealt`` is that of ``replace``.
        """
        part = F.to_date(F.col(date_col)) if date_col else None
        self.upsert_by(name, updates, key, part, dealt)

    def upsert_by(self, name: str, updates: DataFrame, key: str, partition: Column | None, dealt: bool = False) -> None:
        """Upsert into a table partitioned by ``partition`` (a column of the rows), rewriting
        only the partitions that receive updated rows. A key must always map to one partition.
        """
        stored = self.read(name)
        if stored is None:
            self.replace(name, updates, partition, dealt)
            return
        if partition is None:
            self.replace(name, inc.upsert(stored, updates, key))
            return
        stored_p = self.spark.read.parquet(self.path(name))
        touched = updates.select(partition.alias("_p")).distinct()
        stored_touched = stored_p.join(
            touched, stored_p[PARTITION].eqNullSafe(touched["_p"]), "left_semi"
        ).drop(PARTITION)
        with Scratch(self.spark) as scratch:
            merged = scratch.materialize(inc.upsert(stored_touched, updates, key), f"{name}-touched")
            self._write_by(merged, partition, name, "dynamic")

    def insert_new(self, name: str, rows: DataFrame, key: str, date_col: str | None = None) -> None:
        """Append only rows whose key is not stored yet; stored rows never change."""
        stored = self.read(name)
        if stored is None:
            self._write_partitioned(rows, date_col, name, "append")
            return
        with Scratch(self.spark) as scratch:
            new = scratch.materialize(inc.new_keys(rows, stored, key), f"{name}-new")
            self._write_partitioned(new, date_col, name, "append")

    def append_above(self, name: str, rows: DataFrame, column: str, floor: str) -> None:
        """Append rows whose ``column`` sorts above the stored maximum (``floor`` if empty)."""
        stored = self.read(name)
        if stored is None:
            self.append(name, rows)
            return
        with Scratch(self.spark) as scratch:
            new = scratch.materialize(inc.rows_above(rows, stored, column, floor), f"{name}-new")
            self.append(name, new)

    def replace_keys(self, name: str, rows: DataFrame, date_col: str) -> None:
        """Rewrite only the days present in ``rows``; other days stay as stored."""
        self._write_partitioned(rows, date_col, name, "dynamic")

    def _write_partitioned(self, df: DataFrame, date_col: str | None, name: str, mode: str) -> None:
        part = F.to_date(F.col(date_col)) if date_col else None
        self._write_by(df, part, name, mode)

    def _write_by(self, df: DataFrame, partition: Column | None, name: str, mode: str) -> None:
        path = self.path(name)
        if path is None or partition is None and mode == "dynamic":
            self.replace(name, df, partition)
        else:
            self._write_to(path, df, partition, mode)

    @staticmethod
    def _write_to(path: str, df: DataFrame, partition: Column | None, mode: str, dealt: bool = False) -> None:
        if partition is None:
            df.write.mode(mode).parquet(path)
            return
        # Rebalancing on the partition column lets adaptive execution merge small days into few
        # files and split a hot day over several tasks.
        df = df.withColumn(PARTITION, partition)
        writer = (df if dealt else df.hint("rebalance", PARTITION)).write.partitionBy(PARTITION)
        if mode == "dynamic":
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        else:
            writer = writer.mode(mode)
        writer.parquet(path)
