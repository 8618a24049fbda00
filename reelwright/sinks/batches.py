"""Split a load into fixed-size batches without shuffling or sorting its rows.

Each task stages its input split as one file per source. Per-file row counts then determine each batch's
files and its row offsets in the first and last of them. A batch's job reads only those files, so the load
scans its input once, regardless of the number of batches or how the sources are interleaved.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import StructType

from reelwright.filesystem import (
    glob_paths,
    list_parquet_files,
    delete_directory,
    delete_on_exit,
)
from reelwright.functions.names import quoted_col
from reelwright.session import override_settings

# Concurrent output writers let a task skip sorting its split by source.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

_WRITTEN_BATCH_SCHEMA = pa.schema(
    {
        "batch_no": pa.int64(),
        "source": pa.string(),
        "rows_loaded": pa.int64(),
        "from_row": pa.int64(),
        "to_row": pa.int64(),
        "seconds": pa.float64(),
    }
)


class Batch(NamedTuple):
    """The row range ``[from_row, to_row)`` of a load, stored in ``files``.

    It starts at row index ``skipped`` of the first file and ends before row index ``stop`` of the last.
    """

    batch_no: int
    source: str | None
    from_row: int
    to_row: int
    files: list[str]
    skipped: int
    stop: int

    @property
    def size(self) -> int:
        """The number of rows in the batch."""
        return self.to_row - self.from_row


def plan_batches(
    files: Iterable[tuple[str | None, str, int]], batch_rows: int
) -> Iterator[Batch]:
    """Split each source into full batches and a remainder, given ordered (source, file name, row count) tuples."""
    batch_no = to_row = 0
    for source, source_files in groupby(files, key=lambda file: file[0]):
        for _, file_ranges in groupby(
            _plan_file_ranges(source_files, batch_rows),
            key=lambda file_range: file_range[0],
        ):
            _, file_names, starts, stops = zip(*file_ranges, strict=True)
            batch_no = batch_no + 1
            from_row = to_row
            to_row = to_row + sum(stops) - sum(starts)
            yield Batch(
                batch_no,
                source,
                from_row,
                to_row,
                list(file_names),
                starts[0],
                stops[-1],
            )


def _plan_file_ranges(
    files: Iterable[tuple[str | None, str, int]], batch_rows: int
) -> Iterator[tuple[int, str, int, int]]:
    """Yield (batch index, file name, start row, stop row) for each overlap of a batch and a file in one source."""
    offset = 0
    for _, file_name, row_count in files:
        for batch_index in range(
            offset // batch_rows, (offset + row_count - 1) // batch_rows + 1
        ):
            yield batch_index, file_name, max(
                batch_index * batch_rows - offset, 0
            ), min((batch_index + 1) * batch_rows - offset, row_count)
        offset += row_count


class StagedLoad:
    """A staged copy of ``rows`` in a folder starting with ``prefix``. Reuses a completed copy from an earlier run.

    The optional ``source`` column groups the rows and is excluded from the batches.
    """

    def __init__(
        self, rows: DataFrame, source: str | None, batch_rows: int, prefix: str
    ) -> None:
        self._spark = rows.sparkSession
        self._batch_rows = batch_rows
        row_struct = struct(
            *(quoted_col(name) for name in rows.columns if name != source)
        )
        source_col = lit(None).cast("string") if source is None else quoted_col(source)
        staged_df = rows.select(row_struct.alias("row"), source_col.alias("source"))
        self._schema = staged_df.schema

        success_markers = glob_paths(self._spark, f"{prefix}-*/_SUCCESS")
        self.is_resumed = bool(success_markers)
        self._folder = (
            success_markers[0].removesuffix("/_SUCCESS")
            if success_markers
            else f"{prefix}-{uuid.uuid4().hex}"
        )
        if not success_markers:
            with override_settings(self._spark, _CONCURRENT_WRITER_SETTINGS):
                (
                    staged_df.withColumn(
                        "tag", expr("concat('s', md5(to_json(struct(source))))")
                    )
                    .write.option("maxRecordsPerFile", batch_rows)
                    .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
                    .parquet(self._folder, partitionBy="tag")
                )

    def batches(self) -> Iterator[Batch]:
        """Return the batches ordered by source. The driver fetches only per-file counts, one partition at a time."""
        staged_df = self._spark.read.schema(
            StructType([*self._schema]).add("tag", "string")
        ).parquet(self._folder)
        file_counts = staged_df.groupBy(
            "source", expr("concat('tag=', tag, '/', _metadata.file_name) AS file")
        ).count()
        sorted_counts = file_counts.orderBy("source", "file").selectExpr(
            "string(source)", "file", "count"
        )
        return plan_batches(sorted_counts.toLocalIterator(), self._batch_rows)

    def rows_of(self, batch: Batch) -> DataFrame:
        """Read the rows of ``batch``, scanning only its files."""
        is_first_file, is_last_file = (
            col("_metadata.file_name") == batch.files[i].rpartition("/")[2]
            for i in (0, -1)
        )
        row_index = col("_metadata.row_index")
        df = self._spark.read.schema(self._schema).parquet(
            *(f"{self._folder}/{name}" for name in batch.files)
        )
        return df.filter(
            (~is_first_file | (row_index >= batch.skipped))
            & (~is_last_file | (row_index < batch.stop))
        ).select("row.*")

    def discard_on_exit(self) -> None:
        """Delete this run's staged copy on exit, even if the run fails. Use when no later run will resume from it."""
        if not self.is_resumed:
            delete_on_exit(self._spark, self._folder)

    def discard(self) -> None:
        """Delete the staged copy if this run created it."""
        if not self.is_resumed:
            delete_directory(self._spark, self._folder)


def read_batch_metadata(
    spark: SparkSession, folder: str, start_time: float
) -> DataFrame:
    """Return one batch record per non-empty Parquet file of a write, in completion order.

    Reads only the footers. A scan would visit every row to identify its file, even with no columns selected.
    """
    files = sorted(file for file in list_parquet_files(spark, folder) if file[2])
    row_counts = [row_count for _, _, row_count in files]
    end_offsets = list(accumulate(row_counts))
    batches = {
        "batch_no": range(1, len(files) + 1),
        "source": [None] * len(files),
        "rows_loaded": row_counts,
        "from_row": [
            end - row_count
            for end, row_count in zip(end_offsets, row_counts, strict=True)
        ],
        "to_row": end_offsets,
        "seconds": [max(end_time - start_time, 0.0) for end_time, _, _ in files],
    }
    # Creating the DataFrame from Arrow avoids starting Python workers.
    return spark.createDataFrame(pa.table(batches, _WRITTEN_BATCH_SCHEMA)).coalesce(1)
