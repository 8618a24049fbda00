"""Stream files from a directory and process each micro-batch under a label that is stable across restarts."""

import json
import math
from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass
from threading import Lock
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from reelwright.filesystem import glob_paths
from reelwright.functions.names import quoted_col
from reelwright.scratch import new_scratch_path
from reelwright.sinks.folders import BATCH_ROWS, KeyedTable

_MIN_ROWS_PER_TASK = 50_000
_REPORT_SECONDS = 5


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location, trigger interval and batch limit for a streaming query.

    By default a run processes the available files and stops. With an ``interval`` such as
    "5 minutes" it keeps polling for new files. ``max_batches`` stops it early by failing the
    next batch, which Spark logs as an error; a run with the same ``checkpoint`` resumes from there.
    """

    checkpoint: str
    interval: str | None = None
    max_batches: int | None = None


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "csv",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files as they arrive in a directory. A mismatched CSV header or malformed line fails the query."""
    reader = spark.readStream.format(file_format).schema(schema)
    if file_format == "csv":
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        has_string_field = any(field.dataType == StringType() for field in fields)
        reader = reader.options(
            header=True,
            escape='"',
            multiLine=has_string_field,
            enforceSchema=False,
            mode="FAILFAST",
        )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def _chunk_size(total: int, num_chunks: int) -> int:
    """Return a size that splits ``total`` into ``num_chunks`` roughly equal chunks, or a few more if needed."""
    ceil_size = math.ceil(total / num_chunks)
    return max(
        1, ceil_size if ceil_size * (num_chunks - 1) < total else total // num_chunks
    )


def replay(
    history_df: DataFrame, file_format: str = "parquet", batches: int = 3
) -> DataFrame:
    """Replay historical rows unchanged, in at least ``batches`` micro-batches, to backfill a streaming job.

    The rows are copied to a new directory in shared scratch storage, so each replay needs its own checkpoint.
    """
    spark = history_df.sparkSession
    staging_dir = new_scratch_path(spark, "inbox")
    row_count = history_df.count()
    num_tasks = min(
        spark.sparkContext.defaultParallelism,
        1 + row_count // batches // _MIN_ROWS_PER_TASK,
    )
    rows_per_file = min(BATCH_ROWS, _chunk_size(row_count, batches * num_tasks))
    writer = history_df.write.format(file_format).option(
        "maxRecordsPerFile", rows_per_file
    )
    if file_format == "csv":
        writer = writer.options(
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    writer.save(staging_dir)
    file_count = len(glob_paths(spark, f"{staging_dir}/part-*"))
    return read_file_stream(
        spark,
        staging_dir,
        history_df.schema,
        file_format,
        _chunk_size(file_count, batches),
    )


def replay_files(
    history_df: DataFrame, file_column: str, batches: int = 3
) -> DataFrame:
    """Replay rows as their original files, one per ``file_column`` value, in at least ``batches`` micro-batches."""
    spark = history_df.sparkSession
    staging_dir = new_scratch_path(spark, "inbox")
    history_df.withColumn("_file", quoted_col(file_column)).repartition(
        "_file"
    ).write.parquet(staging_dir, partitionBy="_file")
    file_count = len(glob_paths(spark, f"{staging_dir}/*/part-*"))
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": _chunk_size(file_count, batches),
    }
    return (
        spark.readStream.schema(history_df.schema)
        .options(**options)
        .parquet(staging_dir)
    )


class _ProgressReporter:
    """Passes the progress report of each completed micro-batch to a callback, once and in order."""

    def __init__(self, callback: Callable[[dict[str, Any]], object] | None) -> None:
        self._receive = callback
        self._lock = Lock()
        self._latest = -1

    def catch_up(self, query: StreamingQuery) -> None:
        if self._receive is None:
            return
        with self._lock:
            for progress in query.recentProgress:
                # Triggers with no new data also report progress, but do not add a batch.
                if (
                    progress.batchId > self._latest
                    and "addBatch" in progress.durationMs
                ):
                    self._receive(json.loads(progress.json))
                    self._latest = progress.batchId


def run_batches(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    schedule: Schedule,
    output_mode: str = "append",
    on_progress: Callable[[dict[str, Any]], object] | None = None,
) -> None:
    """Call ``write_batch`` with each micro-batch and its label until the schedule ends the run.

    After a crash, Spark retries the last batch if it was not committed. The retry has the same label,
    so tables that use the label as an idempotency key store every batch exactly once.

    ``on_progress`` receives each batch's progress report within seconds, and before the next batch is written.
    """
    query_future: Future[StreamingQuery] = Future()
    reporter = _ProgressReporter(on_progress)
    max_batches = math.inf if schedule.max_batches is None else schedule.max_batches
    batches_seen = 0

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal batches_seen
        reporter.catch_up(query_future.result())
        batches_seen += 1
        if batches_seen > max_batches:
            raise InterruptedError(f"Stopping as planned after {max_batches} batches.")
        write_batch(batch_df, f"{query_future.result().id}/{batch_id}")

    trigger = (
        {"processingTime": schedule.interval}
        if schedule.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    query = writer.start(checkpointLocation=schedule.checkpoint)
    query_future.set_result(query)
    try:
        while not query.awaitTermination(_REPORT_SECONDS):
            reporter.catch_up(query)
    except StreamingQueryException:
        if batches_seen <= max_batches:
            raise
    finally:
        query.stop()
        reporter.catch_up(query)


def run_aggregate(totals: DataFrame, table: KeyedTable, schedule: Schedule) -> None:
    """Upsert the groups of a streaming aggregation that change in each micro-batch.

    The rows are totals, not increments, so the upsert is idempotent and needs no label. A retried batch
    must not be skipped, because computing it is what updates Spark's state store.
    """
    run_batches(totals, lambda updates, _: table.upsert(updates), schedule, "update")
