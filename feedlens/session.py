"""Session settings and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session settings every job relies on.

    All day, hour and key text is rendered in UTC, so the session time zone is fixed to UTC.
    JSON objects with a repeated key are valid JSON, so Variant parsing keeps the last value
    instead of rejecting the document. Links that streams remember for good are kept in RocksDB, on
    the executors' disks, instead of their memory.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write stream checkpoints, stores and lineage cuts below it. When the setting is absent
    in a local session (as in tests), a fresh local folder is created and registered; on a
    cluster a machine-local folder would not be shared, so the setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="feedlens-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Write ``df`` as a Parquet table under the checkpoint root and return a scan of it.

    This cuts the lineage of a DataFrame with several readers: it is computed once, and later
    reads get column pruning and filter pushdown from the Parquet scan. Task retries and lost
    executors are covered by the file commit protocol.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Python UDFs of this package import it on the executors, so it is zipped on the driver and
    added with ``addPyFile`` (the programmatic form of ``--py-files``).
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import os
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="feedlens-pyfiles-"), "feedlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


class Scratch:
    """Scratch tables written during one operation, removed when the operation finishes.

    Only folders this object created are removed; use it where no returned DataFrame still
    reads them (for example around a write that has completed).
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def materialize(self, df, name: str, by=None):
        """A scan of ``df``, written once; with ``by``, rows that differ in that column are in different files."""
        path = scratch_path(self.spark, name)
        if by is None:
            df.write.parquet(path)
        else:
            df.withColumn("_by", by).hint("rebalance", "_by").write.partitionBy("_by").parquet(path)
        self.paths.append(path)
        return self.spark.read.parquet(path).drop("_by")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self.paths:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)
        self.paths.clear()
