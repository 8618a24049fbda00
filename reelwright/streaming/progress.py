"""Streaming progress log with exactly one entry per micro-batch, even across restarts.

Spark reports progress only after committing a batch, and never again after a restart, so a crash in between
would lose the entry. A provisional entry is therefore written before the commit, with the batch's row count
and its offsets from the checkpoint. Spark's progress report then completes that entry.
"""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, lit

from reelwright.sinks.folders import KeyedTable, label_to_tag
from reelwright.sinks.warehouse import FolderWarehouse

_PROGRESS_SCHEMA = """stream_id string, batch_no bigint, run_no int, start_offset string, end_offset string, batch_rows bigint,
    is_reported boolean, started_at timestamp, seconds double, input_rows_per_second double,
    processed_rows_per_second double, tag string"""


def progress_table(warehouse: FolderWarehouse) -> KeyedTable:
    """Return the table of run number, JSON source offsets, row count, duration and rates per stream and batch.

    Entries with ``is_reported`` set come from Spark's progress report. If a crash lost the report, the entry
    has no timings. The ``tag`` appears in the name of the directory that holds the batch's rows.
    """
    return warehouse.keyed_table("stream_progress", ["stream_id", "batch_no"])


def rows_per_batch(
    warehouse: FolderWarehouse, table_name: str, group_cols: Sequence[str]
) -> DataFrame:
    """Count a table's stored rows per group and batch as ``rows_loaded``, joined to the batch's progress entry."""
    row_counts = (
        warehouse.table(table_name)
        .read_tagged()
        .groupBy(*group_cols, "tag")
        .agg(count("*").alias("rows_loaded"))
    )
    return row_counts.join(progress_table(warehouse).read(), "tag", "left").drop("tag")


def _serialize_offset(offset: object) -> str | None:
    return None if offset is None else json.dumps(offset, separators=(",", ":"))


class ProgressLog:
    """Records progress for one run of a single-source stream. Runs that write a batch are numbered from 1."""

    def __init__(self, warehouse: FolderWarehouse, checkpoint: str) -> None:
        self._table = progress_table(warehouse)
        self._checkpoint = checkpoint
        self._run_no: int | None = None
        self._earlier_runs: dict[int, int] = {}
        if not self._table.exists():
            self._table.replace(self._entry({}).limit(0))

    def _entry(self, fields: Mapping[str, object]) -> DataFrame:
        entry = from_json(lit(json.dumps(fields)), _PROGRESS_SCHEMA).alias("entry")
        return (
            self._table.spark.range(1, numPartitions=1).select(entry).select("entry.*")
        )

    def _noted_offset(self, batch_no: int) -> str | None:
        """Read a batch's end offset from the last line of its file in the checkpoint's offset log."""
        if batch_no < 0:
            return None
        return (
            self._table.spark.read.text(f"{self._checkpoint}/offsets/{batch_no}")
            .tail(1)[0]
            .value
        )

    def _run_of(self, stream_id: str, batch_no: int) -> int:
        """Return a batch's run number. Only the latest batch can be retried, and it keeps its original run."""
        if self._run_no is None:
            stream_entries = self._table.read().filter(col("stream_id") == stream_id)
            latest_batch, latest_run = stream_entries.agg(
                F.max("batch_no"), F.max("run_no")
            ).first()
            self._run_no, self._earlier_runs = (latest_run or 0) + 1, {
                latest_batch: latest_run
            }
        return self._earlier_runs.get(batch_no, self._run_no)

    def _store(
        self, phase: str, stream_id: str, batch_no: int, **fields: object
    ) -> None:
        label = f"{stream_id}/{batch_no}"
        run_no = self._run_of(stream_id, batch_no)
        batch_fields = {
            "stream_id": stream_id,
            "batch_no": batch_no,
            "run_no": run_no,
            "tag": label_to_tag(label),
        }
        self._table.upsert(self._entry(batch_fields | fields), f"{label}/{phase}")

    def enter(self, label: str, batch_rows: int) -> None:
        """Write a provisional entry for the batch just stored under ``label``, unless an earlier run already did."""
        stream_id, _, batch_no = label.rpartition("/")
        start, end = (self._noted_offset(int(batch_no) - lag) for lag in (1, 0))
        fields = {
            "start_offset": start,
            "end_offset": end,
            "batch_rows": batch_rows,
            "is_reported": False,
        }
        self._store("entered", stream_id, int(batch_no), **fields)

    def report(self, progress: Mapping[str, Any]) -> None:
        """Replace a batch's provisional entry with Spark's progress report."""
        (source,) = progress["sources"]
        self._store(
            "reported",
            progress["id"],
            progress["batchId"],
            start_offset=_serialize_offset(source["startOffset"]),
            end_offset=_serialize_offset(source["endOffset"]),
            batch_rows=source["numInputRows"],
            is_reported=True,
            started_at=progress["timestamp"],
            seconds=progress["durationMs"]["triggerExecution"] / 1000,
            input_rows_per_second=source.get("inputRowsPerSecond"),
            processed_rows_per_second=source.get("processedRowsPerSecond"),
        )
