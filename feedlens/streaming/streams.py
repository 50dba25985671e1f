"""Streaming building blocks: sources, checkpointed sinks and stateful filters."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.session import scratch_path


def table_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet table read as a stream of its files, with the schema of its current files.

    The file source lists a folder or a glob, so a table stored as one file is read through a
    glob matching exactly that file.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(_single_file_glob(path))


def _single_file_glob(path: str) -> str:
    jvm = SparkSession.active().sparkContext._jvm
    conf = SparkSession.active().sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    if p.getFileSystem(conf).getFileStatus(p).isDirectory():
        return path
    head, dot, tail = path.rpartition(".")
    if not dot or "/" in tail:
        return re.sub(r"(.)$", r"[\1]", path)
    return f"{head}[.]{tail}"


@dataclass
class Sink:
    """Output folder and checkpoint of one streaming query."""

    path: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Sink":
        base = scratch_path(spark, name)
        return cls(f"{base}/data", f"{base}/checkpoint")


def run_to_files(
    df: DataFrame,
    sink: Sink,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start an append-mode file sink with a checkpoint (exactly-once file commits).

    With ``available_now`` the query processes everything available and stops; otherwise it
    triggers every ``processing_time``.
    """
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", sink.checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(sink.path)


def drain(*queries: StreamingQuery) -> None:
    """Wait until each available-now query has processed its input and stopped."""
    for q in queries:
        q.awaitTermination()


def first_seen(stream: DataFrame, key: str = "link") -> DataFrame:
    """Pass each key value (NULL counting as one value) only the first time it arrives.

    State is keyed by the value, kept in the checkpoint and never expires.
    """
    return stream.dropDuplicates([key])


def first_seen_within(
    stream: DataFrame, sink: Sink, key: str, event_time: str, horizon: str, available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Write each key value unless it was written within ``horizon`` of event time before.

    The sink's own rows are the memory: a micro-batch is compared with those not older than its
    oldest row less the horizon, so what is read stays bounded, and a row that arrives late is
    judged like any other. A key's copies in one micro-batch are judged in time order, each by the
    last one that passed; where none has a time, one is written. A batch takes its place by
    renaming, and one that is replayed after a failure is not written again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        folder, target, part = path(sink.path), path(f"{sink.path}/batch={batch_id}"), f"{sink.path}/_part-{uuid.uuid4().hex}"
        fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(target):
            return
        rest = [c for c in batch.columns if c not in (key, event_time)]
        # the rows of one key and time are combined first; per key only the times are gathered
        new = batch.groupBy(key, event_time).agg(F.min(F.struct(F.lit(0).alias("_"), *rest)).alias("_row")).persist()
        count, oldest = new.agg(F.count("*"), F.min(F.unix_micros(event_time))).first()
        if count:
            span = F.expr(f"interval {horizon}")
            times = new.groupBy(F.col(key).alias("_key")).agg(F.sort_array(F.collect_list(event_time)).alias("_times"))
            last = F.lit(None).cast("timestamp")
            if oldest is not None and fs.exists(folder) and any(f.getPath().getName().startswith("batch=") for f in fs.listStatus(folder)):
                seen = spark.read.parquet(sink.path).where(F.col(event_time) > F.timestamp_micros(F.lit(oldest)) - span)
                seen = seen.groupBy(F.col(key).alias("_seen")).agg(F.max(event_time).alias("_last"))
                times, last = times.join(seen, F.col("_key").eqNullSafe(F.col("_seen")), "left"), F.col("_last")
            state = "struct<last:timestamp,passed:array<timestamp>>"

            def judge(done: Column, at: Column) -> Column:
                passes = done["last"].isNull() | (done["last"] <= at - span)
                return F.when(passes, F.struct(at.alias("last"), F.concat(done["passed"], F.array(at)).alias("passed")).cast(state)).otherwise(done)

            start = F.struct(last.alias("last"), F.array().alias("passed")).cast(state)
            passed = F.when(F.size("_times") > 0, F.aggregate("_times", start, judge, lambda done: done["passed"])).otherwise(F.array(F.lit(None).cast("timestamp")))
            passed = times.select("_key", F.explode(passed).alias("_at"))
            fresh = new.join(passed, new[key].eqNullSafe(passed["_key"]) & new[event_time].eqNullSafe(passed["_at"]), "left_semi")
            fresh = fresh.select(key, event_time, *(F.col("_row")[c].alias(c) for c in rest))
            fresh.write.parquet(part)
            if not fs.rename(path(part), target):
                raise OSError(f"could not put batch {batch_id} in place")
        new.unpersist()

    writer = stream.writeStream.option("checkpointLocation", sink.checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
