"""Landing delivered files, and opening landed lines as a stream."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopfloor import operators as op
from shopfloor import schema as S
from shopfloor.sources import fs
from shopfloor.sources.csv_files import read_production_csv, with_lineage

# Data that one micro-batch takes at most, unless the caller sets a number of files.
BATCH_BYTES = 8 << 30
FILE_NAMES = "path string, modificationTime timestamp, length long, content binary"


def _bounded(reader, max_files_per_trigger: int | None):
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.option("maxBytesPerTrigger", BATCH_BYTES)


def start_landing(spark: SparkSession, path: str, landed: str, checkpoint: str, fmt: str = "csv",
                  max_files_per_trigger: int = 1000, trigger: dict | None = None) -> StreamingQuery:
    """Bring files as they are delivered under ``path`` into ``landed``, in one layout for ``open_line_stream``.

    Every CSV file is bound by its own header, and a CSV or Parquet file that lacks
    log columns stops the stream with an error that names them. Each
    micro-batch is written aside and then moved in place as a whole, so a
    batch repeated after a crash is neither lost nor doubled.
    """
    def land(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        query = session.sparkContext.getLocalProperty("sql.streaming.queryId")
        target = f"{landed}/batch-{query}-{epoch:09d}"
        # The names of one batch, bounded by max_files_per_trigger.
        files = [r["path"] for r in batch.select("path").collect()]
        if files and not fs.exists(session, target):
            aside = f"{landed}/_aside-{uuid.uuid4().hex}"
            _read_files(session, files, fmt).write.parquet(aside)
            fs.rename(session, aside, target)

    # Only the names are streamed: without its content column this source opens no file.
    source = spark.readStream.format("binaryFile").schema(FILE_NAMES)
    names = _bounded(source, max_files_per_trigger).load(fs.stream_source_path(spark, path))
    stream = names.select("path").writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    return stream.trigger(**(trigger or {"availableNow": True})).start()


def _read_files(spark: SparkSession, files: list[str], fmt: str) -> DataFrame:
    if fmt == "csv":
        return read_production_csv(spark, files)
    for file in files:
        S.require_log_columns(spark.read.format(fmt).load(file), file)
    return with_lineage(spark.read.format(fmt).option("mergeSchema", "true").load(files))


def open_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of delivered lines from the Parquet files under ``path``, such as ``start_landing`` writes.

    The schema is taken from the files already present (footers only, no
    data pass) and checked for every log column, so a folder in the wrong
    layout is refused before the stream starts, naming the missing columns.
    A single file is watched through an exact glob. A micro-batch takes
    ``max_files_per_trigger`` files, or 8 GB if that is not set.
    """
    source = fs.stream_source_path(spark, path)
    schema = spark.read.parquet(source).schema
    missing = S.missing_columns(schema.fieldNames())
    if missing:
        raise S.MissingColumnsError(path, missing)
    return with_lineage(_bounded(spark.readStream.schema(schema), max_files_per_trigger).parquet(source))


def typed_lines(lines: DataFrame) -> DataFrame:
    """Arriving lines typed and enriched, with lineage columns first."""
    return op.enrich(op.normalize_types(lines))


def enriched_lines(lines: DataFrame) -> DataFrame:
    """Typed and enriched arriving lines without lineage, as the log reports expect."""
    return typed_lines(lines).select(*S.ENRICHED_COLUMNS)
