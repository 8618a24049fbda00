"""A warehouse is a set of named tables, with an audit trail of every load and its batches."""

import logging
import re
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelwright.functions.names import quote_literal
from reelwright.scratch import new_scratch_path, get_shared_folder
from reelwright.session import run_concurrent_jobs
from reelwright.sinks.batches import Batch, StagedLoad, read_batch_metadata
from reelwright.sinks.buckets import BucketedTable
from reelwright.sinks.database import DatabaseTable
from reelwright.sinks.folders import (
    BATCH_ROWS,
    FolderTable,
    KeyedTable,
    PartitionedTable,
    label_to_tag,
)
from reelwright.sinks.publishing import publish_buckets, publish_folder

AUDIT_TABLE = "load_audit"
PROGRESS_TABLE = "load_progress"

# Each in-flight batch uses one driver thread.
_MAX_BATCHES_AT_ONCE = 256

log = logging.getLogger(__name__)


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain table name.")
    return name


@dataclass(frozen=True)
class FolderWarehouse:
    """A warehouse of Parquet tables stored in subfolders of ``root``.

    If ``database`` is set, tables replaced by a load are also registered in the Spark catalog,
    so any tool that shares the metastore sees only their live rows.
    """

    spark: SparkSession
    root: str
    database: str | None = None

    @property
    def staging_folder(self) -> str:
        """The folder where a load stages its rows until all batches are committed."""
        return f"{self.root}/_staging"

    @property
    def batches_at_once(self) -> int:
        """The default batch concurrency: one per core, since a batch is roughly one task."""
        return min(self.spark.sparkContext.defaultParallelism, _MAX_BATCHES_AT_ONCE)

    def publish(self, table: FolderTable) -> None:
        """Point ``<database>.<name>`` at a table that has just been replaced or merged into."""
        if self.database is not None:
            location = quote_literal(f"{self.root}/_catalog")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_validate_name(self.database)} LOCATION {location}"
            )
            publish = (
                publish_buckets if isinstance(table, BucketedTable) else publish_folder
            )
            publish(table, f"{self.database}.{table.name}")

    def table(self, name: str) -> FolderTable:
        """Return a table that supports append and replace."""
        return FolderTable(self.spark, f"{self.root}/{_validate_name(name)}")

    def bucketed_table(self, name: str, key: str) -> BucketedTable:
        """Return a table that supports shuffle-free joins and per-bucket merges."""
        return BucketedTable(self.spark, f"{self.root}/{_validate_name(name)}", key)

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return a table that supports upserts."""
        return KeyedTable(self.spark, f"{self.root}/{_validate_name(name)}", keys)

    def partitioned_table(
        self, name: str, schema: str, partition_column: str
    ) -> PartitionedTable:
        """Return a table that supports partition overwrites."""
        return PartitionedTable(
            self.spark, f"{self.root}/{_validate_name(name)}", schema, partition_column
        )


@dataclass(frozen=True)
class DatabaseWarehouse:
    """A warehouse in a JDBC database. The URL and options may contain secrets and are omitted from ``repr``."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def staging_folder(self) -> str:
        """The folder where a load stages its rows until all batches are committed."""
        return f"{get_shared_folder(self.spark)}/reelwright/staging-{label_to_tag(self.url)}"

    @property
    def batches_at_once(self) -> int:
        """The default batch concurrency: 1, since a single batch may use every connection the options allow."""
        return 1

    def table(self, name: str) -> DatabaseTable:
        """Return a table that supports append and replace."""
        return DatabaseTable(self.spark, self.url, _validate_name(name), self.options)


Warehouse = FolderWarehouse | DatabaseWarehouse


def open_warehouse(
    spark: SparkSession, target: str, options: Mapping[str, str] | None = None
) -> Warehouse:
    """Open the warehouse at ``target``, which is either a ``jdbc:`` URL or a folder path."""
    options = options or {}
    if target.startswith("jdbc:"):
        return DatabaseWarehouse(spark, target, options)
    if set(options) - {"database"}:
        raise ValueError(
            "The only option of a folder target is the catalog's database."
        )
    return FolderWarehouse(spark, target.rstrip("/"), options.get("database"))


def create_scratch_warehouse(
    spark: SparkSession, published: bool = False
) -> FolderWarehouse:
    """Create an empty warehouse in the cluster's shared folder for trial runs."""
    root = new_scratch_path(spark, "warehouse")
    return FolderWarehouse(
        spark, root, root.rpartition("/")[2].replace("-", "_") if published else None
    )


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a single load, also written as a row of the audit table."""

    table_name: str
    action: str
    label: str | None
    rows_loaded: int
    seconds: float


def load_metrics(warehouse: Warehouse) -> DataFrame:
    """Read the audit table: one :class:`LoadReport` per load, plus its ``finished_at`` timestamp."""
    return warehouse.table(AUDIT_TABLE).read()


def _write_audit_record(warehouse: Warehouse, report: LoadReport) -> LoadReport:
    audit_df = warehouse.spark.sql(
        "SELECT :table_name AS table_name, :action AS action, string(:label) AS label,"
        " bigint(:rows_loaded) AS rows_loaded, :seconds AS seconds, now() AS finished_at",
        vars(report),
    )
    audit_label = (
        None if report.label is None else f"{report.table_name}/{report.label}"
    )
    warehouse.table(AUDIT_TABLE).append(audit_df, audit_label)
    log.info(
        "%s: %d rows in %.1f s", report.table_name, report.rows_loaded, report.seconds
    )
    return report


def load_progress(warehouse: Warehouse) -> DataFrame:
    """Read the progress table: one row per appended batch, with its load's ``table_name`` and ``label``.

    Each row has ``batch_no``, ``source``, ``rows_loaded``, the row range ``from_row`` to ``to_row``, and
    the elapsed ``seconds`` from the start of the run until the batch was written.
    """
    return warehouse.table(PROGRESS_TABLE).read()


def _build_progress_entry(
    spark: SparkSession, name: str, label: str | None, batch: Batch, seconds: float
) -> DataFrame:
    return spark.sql(
        "SELECT :name AS table_name, string(:label) AS label, bigint(:batch_no) AS batch_no,"
        " string(:source) AS source, bigint(:size) AS rows_loaded, bigint(:from_row) AS from_row,"
        " bigint(:to_row) AS to_row, double(:seconds) AS seconds",
        {
            key: getattr(batch, key)
            for key in ("batch_no", "source", "size", "from_row", "to_row")
        }
        | {"name": name, "label": label, "seconds": seconds},
    )


def write_replace(rows: DataFrame, warehouse: Warehouse, name: str) -> LoadReport:
    """Replace a table with ``rows``, publish it, and record the load in the audit table."""
    start_time = time.time()
    row_count = warehouse.table(name).replace(rows)
    if isinstance(warehouse, FolderWarehouse):
        warehouse.publish(warehouse.table(name))
    return _write_audit_record(
        warehouse,
        LoadReport(name, "replace", None, row_count, time.time() - start_time),
    )


def write_buckets(
    rows: DataFrame, warehouse: FolderWarehouse, table: BucketedTable, bucket_count: int
) -> LoadReport:
    """Replace a table with ``rows`` in ``bucket_count`` buckets, publish it, and record the load."""
    start_time = time.time()
    row_count = table.replace_all(rows, bucket_count)
    warehouse.publish(table)
    return _write_audit_record(
        warehouse,
        LoadReport(table.name, "replace", None, row_count, time.time() - start_time),
    )


def write_merge(
    keys_df: DataFrame,
    rows: DataFrame,
    warehouse: FolderWarehouse,
    table: BucketedTable,
    assume_changed: bool = False,
) -> LoadReport:
    """Replace the rows matching ``keys_df`` with ``rows``, publish the table, and record the rewritten row count.

    Set ``assume_changed`` to skip change detection when the old and new rows are all known to differ.
    """
    start_time = time.time()
    row_count = table.merge(keys_df, rows, assume_changed)
    warehouse.publish(table)
    return _write_audit_record(
        warehouse,
        LoadReport(table.name, "merge", None, row_count, time.time() - start_time),
    )


def is_loaded(warehouse: Warehouse, name: str, label: str | None) -> bool:
    """Return whether the audit table records a completed load with this label."""
    found = label is not None and warehouse.table(AUDIT_TABLE).has_label(
        f"{name}/{label}"
    )
    if found:
        log.info("%s already holds %r, which is not appended again", name, label)
    return found


def append_in_batches(
    rows: DataFrame,
    warehouse: Warehouse,
    name: str,
    label: str | None = None,
    batch_rows: int = BATCH_ROWS,
    source: str | None = None,
    at_once: int | None = None,
) -> LoadReport:
    """Append ``rows`` using concurrent jobs that each commit, count, log and record one batch.

    ``source`` optionally names a column holding each row's source file. That column is not written, and
    no batch spans two files. ``at_once`` limits concurrent batches and defaults to the warehouse's limit.

    An interrupted load with a ``label`` keeps its staged rows. A rerun resumes from them, appends only
    the missing batches, and reports only the rows it added.
    """
    start_time, spark = time.time(), warehouse.spark
    if is_loaded(warehouse, name, label):
        return LoadReport(name, "append", label, 0, time.time() - start_time)
    table = warehouse.table(name)
    progress_table = warehouse.table(PROGRESS_TABLE)
    load_tag = uuid.uuid4().hex if label is None else label_to_tag(f"{name}/{label}")
    staged = StagedLoad(
        rows, source, batch_rows, f"{warehouse.staging_folder}/{load_tag}"
    )
    if label is None:
        staged.discard_on_exit()

    def get_batch_label(batch: Batch) -> str | None:
        return None if label is None else f"{name}/{label}/{batch.batch_no}"

    is_newly_staged = label is not None and not staged.is_resumed
    if is_newly_staged and {
        table.has_label(get_batch_label(batch)) for batch in staged.batches()
    } == {True, False}:
        staged.discard()
        raise RuntimeError(
            f"{name} holds a part of {label!r}, but the staged rows that tell which part are gone."
        )

    empty_df = (rows if source is None else rows.drop(source)).limit(0)
    empty_progress_df = _build_progress_entry(
        spark, name, label, Batch(0, None, 0, 0, [], 0, 0), 0
    ).limit(0)
    append_rows = table.appender(empty_df, batch_rows)
    append_progress = progress_table.appender(empty_progress_df)

    def write_batch(batch: Batch) -> tuple[int, int]:
        is_new = not table.has_label(get_batch_label(batch))
        if (
            is_new
            and (
                row_count := append_rows(staged.rows_of(batch), get_batch_label(batch))
            )
            != batch.size
        ):
            raise RuntimeError(
                f"Batch {batch.batch_no} of {name} stored {row_count} of its {batch.size} rows."
            )
        if is_new or not progress_table.has_label(get_batch_label(batch)):
            seconds = time.time() - start_time
            log.info(
                "%s: rows %d to %d stored after %.1f s",
                name,
                batch.from_row,
                batch.to_row,
                seconds,
            )
            append_progress(
                _build_progress_entry(spark, name, label, batch, seconds),
                get_batch_label(batch),
            )
        return batch.size, batch.size * is_new

    added_count = total_count = 0
    for size, new_count in run_concurrent_jobs(
        spark, write_batch, staged.batches(), at_once or warehouse.batches_at_once
    ):
        added_count = added_count + new_count
        total_count = total_count + size
    if not total_count:
        append_rows(empty_df, None)
        append_progress(empty_progress_df, None)
    report = _write_audit_record(
        warehouse,
        LoadReport(name, "append", label, total_count, time.time() - start_time),
    )
    staged.discard()
    return replace(report, rows_loaded=added_count)


def write_append(
    rows: DataFrame,
    warehouse: Warehouse,
    name: str,
    label: str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> LoadReport:
    """Append ``rows`` in bounded batches, and record the load and each of its batches.

    A database target uses one transaction per batch. A folder target writes all batches in parallel as the
    files of one shuffle-free write; :func:`append_in_batches` reports progress sooner but stages the rows first.
    Loads with a ``label`` are idempotent, even if a run fails between writing the data and the audit record.
    The returned report counts only the rows added by this call.
    """
    if isinstance(warehouse, DatabaseWarehouse):
        return append_in_batches(rows, warehouse, name, label, batch_rows)
    start_time = time.time()
    table = warehouse.table(name)
    if is_loaded(warehouse, name, label):
        return LoadReport(name, "append", label, 0, time.time() - start_time)
    added_count = table.append(rows, label, batch_rows)
    folder = table.folder_of(label)
    load_columns = lit(name).alias("table_name"), lit(label).cast("string").alias(
        "label"
    )
    progress_df = read_batch_metadata(warehouse.spark, folder, start_time).select(
        *load_columns, "*"
    )
    warehouse.table(PROGRESS_TABLE).append(
        progress_df, None if label is None else f"{name}/{label}"
    )
    total_count = added_count or warehouse.spark.read.parquet(folder).count()
    report = _write_audit_record(
        warehouse,
        LoadReport(name, "append", label, total_count, time.time() - start_time),
    )
    return replace(report, rows_loaded=added_count)
