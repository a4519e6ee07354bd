"""Streaming sinks: exactly-once appends and versioned snapshots of running aggregates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shopfloor.sources import versions


def append_files(stream: DataFrame, path: str, checkpoint: str, partition_by: str | None = None,
                 fmt: str = "parquet", trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Append a stream to a file table with Spark's exactly-once file sink.

    The sink records each committed micro-batch in ``path/_spark_metadata``;
    after a restart an uncommitted batch is written again and its earlier
    partial files are ignored by readers, so no row is lost or doubled.
    """
    w = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(partition_by)
    if name:
        w = w.queryName(name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start(path)


def snapshot_each_epoch(aggregate: DataFrame, base: str, checkpoint: str,
                        finish: Callable[[DataFrame], DataFrame] | None = None,
                        trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Keep a running aggregate as a table of snapshots, one published version per epoch.

    Spark holds the running state in its checkpointed state store and, in
    complete mode, hands every epoch the whole current result (one row per
    key, so it stays small). Each epoch is written to a folder named by its
    query and epoch and published. An epoch replayed after a restart finds its
    version already published and only runs through its batch, which Spark
    needs to renew its state. A new checkpoint is a new query, whose
    snapshots follow the older ones. ``finish`` turns the state rows into the published columns.
    """
    def write_epoch(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if versions.epoch_published(spark, base, query, epoch):
            batch.write.format("noop").mode("append").save()
            return
        path = versions.new_epoch_version(base, query, epoch)
        out = finish(batch) if finish else batch
        out.write.mode("errorifexists").parquet(path)
        versions.publish(spark, path)

    w = aggregate.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write_epoch)
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or {"availableNow": True})).start()
