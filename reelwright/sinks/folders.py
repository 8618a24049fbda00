"""Versioned Parquet tables on any file system that Spark can access.

Every write goes to a new folder, ``table_version=<number>-...``, and is committed once Spark adds the
``_SUCCESS`` marker. Readers therefore never see a partial write, a failed overwrite leaves the old rows
in place, and a table can be rebuilt from its own rows. Nothing is ever deleted; ``obsolete_folders``
lists what a retention job can remove. Each table supports one writer at a time.

Reading a table's folder directly never returns stale rows. While a table is append-only, its versions
are stored at the top level. Once rows can be superseded, versions go to ``_versions``, which Parquet
readers skip, and the ``_LIVE`` manifest lists the folders that external tools should read.

A write may have a ``label``, such as the name of a delivery, as an idempotency key. Repeating a write
with the same label is a no-op, which makes retries safe.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from hashlib import sha256
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import desc, expr, lit, split
from pyspark.sql.types import StructType

from reelwright.filesystem import glob_paths, write_text
from reelwright.operators.ordering import dedup_first

BATCH_ROWS = 1_000_000
DELETED_COLUMN = "_deleted"
MANIFEST_FILE = "_LIVE"
BUCKET_COLUMN = "table_bucket"
APPEND, REPLACE = "append", "replace"

_VERSION_COLUMN = "table_version"
_VERSIONS_DIR = "_versions"


def label_to_tag(label: str | None) -> str:
    """Hash a label to a short tag that is safe to use in folder names and SQL."""
    return "none" if label is None else sha256(label.encode()).hexdigest()[:24]


def _write_parquet(
    df: DataFrame,
    folder: str,
    batch_rows: int = BATCH_ROWS,
    partition_by: str | None = None,
) -> None:
    (
        df.write.option("maxRecordsPerFile", batch_rows)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .parquet(folder, partitionBy=partition_by)
    )


def _write_parquet_with_count(
    df: DataFrame, folder: str, batch_rows: int = BATCH_ROWS
) -> int:
    observation = Observation()
    _write_parquet(
        df.observe(observation, expr("count(1) AS rows")), folder, batch_rows
    )
    return observation.get["rows"]


def _latest(partition_paths: Sequence[str]) -> list[str]:
    return list({path.rpartition("/")[2]: path for path in partition_paths}.values())


def _find_superseded_parts(partition_paths: Sequence[str]) -> list[str]:
    return sorted(set(partition_paths) - set(_latest(partition_paths)))


@dataclass(frozen=True)
class _Version:
    path: str
    number: int
    action: str

    @classmethod
    def at(cls, path: str) -> "_Version":
        version_number, action, *_ = path.rpartition("=")[2].split("-")
        return cls(path, int(version_number), action)

    @property
    def is_hidden(self) -> bool:
        return self.path.rpartition("/")[0].endswith(f"/{_VERSIONS_DIR}")


class _VersionedFolder:
    """Base class for tables that store each write as a numbered version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._completed())

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max((version.number for version in self._completed()), default=0)

    def has_label(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        return label is not None and bool(self._completed(f"*-{label_to_tag(label)}-*"))

    def folder_of(self, label: str | None) -> str:
        """Return the folder of the latest committed write with this label. ``None`` matches unlabeled writes."""
        return self._completed(f"*-{label_to_tag(label)}-*")[-1].path

    def obsolete_folders(self) -> list[str]:
        """Return the folders that readers no longer need. Deleting one allows its label to be written again."""
        live_versions = set(self._live())
        latest_number = max((version.number for version in live_versions), default=0)
        return [
            v.path
            for v in self._attempted()
            if v.number < latest_number and v not in live_versions
        ]

    def _attempted(self) -> list[_Version]:
        return [_Version.at(path) for path in self._find("*")]

    def _completed(self, pattern: str = "*") -> list[_Version]:
        success_markers = self._find(f"{pattern}/_SUCCESS")
        return [
            _Version.at(marker.removesuffix("/_SUCCESS")) for marker in success_markers
        ]

    def _live(self) -> list[_Version]:
        """Return the committed versions from the latest overwrite onward."""
        versions = self._completed()
        replace_indices = [
            index for index, version in enumerate(versions) if version.action == REPLACE
        ]
        return versions[max(replace_indices, default=0) :]

    def _parts(self, versions: Sequence[_Version], column: str) -> list[str]:
        """Return the partition folders for ``column`` in the given versions, in write order."""
        version_paths = {version.path for version in versions if version.is_hidden}
        return (
            [
                path
                for path in self._find(f"*/{column}=*")
                if path.rpartition("/")[0] in version_paths
            ]
            if version_paths
            else []
        )

    def _find(self, pattern: str) -> list[str]:
        """Return the matching paths in write order. Hidden versions always follow top-level ones."""
        parents = (self.path, f"{self.path}/{_VERSIONS_DIR}")
        return [
            path
            for parent in parents
            for path in glob_paths(self.spark, f"{parent}/{_VERSION_COLUMN}={pattern}")
        ]

    def _require_same_columns(
        self, df: DataFrame, live_versions: Sequence[_Version]
    ) -> None:
        """Enforce the table schema on write. Parquet accepts a mismatch, so later reads would fail or lose columns."""
        if live_versions:
            mismatched_columns = set(
                self._scan([live_versions[0].path]).drop(_VERSION_COLUMN).dtypes
            ) ^ set(df.dtypes)
            if mismatched_columns:
                raise ValueError(
                    f"The rows and {self.path} differ in the columns {sorted(mismatched_columns)}."
                )

    def _next_number(self) -> int:
        return max((version.number for version in self._attempted()), default=0) + 1

    def _new_folder(
        self,
        version_number: int,
        action: str,
        label: str | None = None,
        is_hidden: bool = True,
    ) -> str:
        parent = f"{self.path}/{_VERSIONS_DIR}" if is_hidden else self.path
        return f"{parent}/{_VERSION_COLUMN}={version_number:010d}-{action}-{label_to_tag(label)}-{uuid.uuid4().hex[:16]}"

    def _write(
        self,
        df: DataFrame,
        action: str,
        label: str | None = None,
        partition_by: str | None = None,
    ) -> None:
        _write_parquet(
            df,
            self._new_folder(self._next_number(), action, label),
            partition_by=partition_by,
        )

    def _scan(
        self, paths: Sequence[str], schema: StructType | str | None = None
    ) -> DataFrame:
        if not paths:
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        reader = self.spark.read.option(
            "basePath", paths[0].rpartition(f"/{_VERSION_COLUMN}=")[0]
        )
        return (reader.schema(schema) if schema else reader).parquet(*paths)


class FolderTable(_VersionedFolder):
    """A table that supports appends and full overwrites."""

    def append(
        self, df: DataFrame, label: str | None = None, batch_rows: int = BATCH_ROWS
    ) -> int:
        """Append ``df`` in files of at most ``batch_rows`` rows and return the number of rows written."""
        return 0 if self.has_label(label) else self.appender(df, batch_rows)(df, label)

    def appender(
        self, template_df: DataFrame, batch_rows: int = BATCH_ROWS
    ) -> Callable[[DataFrame, str | None], int]:
        """Validate the schema once and return a thread-safe append function. Callers must pass unused labels."""
        live_versions = self._live()
        version_number = self._next_number()
        if self._parts(live_versions, BUCKET_COLUMN):
            raise ValueError(
                f"{self.path} has buckets, so rows must be merged into it."
            )
        self._require_same_columns(template_df, live_versions)
        is_hidden = any(version.is_hidden for version in live_versions)
        manifest_lock = Lock()

        def append(df: DataFrame, label: str | None) -> int:
            row_count = _write_parquet_with_count(
                df,
                self._new_folder(version_number, APPEND, label, is_hidden),
                batch_rows,
            )
            if is_hidden:
                with manifest_lock:
                    self._list_live_folders()
            return row_count

        return append

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table's data and schema with ``df`` and return the row count."""
        with self._superseding(REPLACE) as folder:
            return _write_parquet_with_count(df, folder)

    def live_folders(self) -> list[str]:
        """Return the Parquet folders of the current snapshot, which external tools can read directly."""
        live_versions = self._live()
        return _latest(self._parts(live_versions, BUCKET_COLUMN)) or [
            version.path for version in live_versions
        ]

    def obsolete_folders(self) -> list[str]:
        """Return the folders of uncommitted writes, overwritten versions and superseded buckets."""
        return super().obsolete_folders() + _find_superseded_parts(
            self._parts(self._live(), BUCKET_COLUMN)
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        return self._scan(self.live_folders()).drop(_VERSION_COLUMN, BUCKET_COLUMN)

    def read_tagged(self) -> DataFrame:
        """Read the table with a ``tag`` column holding the :func:`label_to_tag` value of each row's write."""
        return (
            self._scan(self.live_folders())
            .withColumn("tag", split(_VERSION_COLUMN, "-")[2])
            .drop(_VERSION_COLUMN, BUCKET_COLUMN)
        )

    def _list_live_folders(self) -> None:
        write_text(
            self.spark,
            f"{self.path}/{MANIFEST_FILE}",
            "".join(f"{path}\n" for path in self.live_folders()),
        )

    @contextmanager
    def _superseding(self, action: str) -> Iterator[str]:
        """Yield the folder for a write that supersedes existing rows, then update the manifest."""
        top_level_versions = [
            version for version in self._live() if not version.is_hidden
        ]
        yield self._new_folder(self._next_number(), action)
        self._list_live_folders()
        for version in top_level_versions:
            # Add a non-Parquet marker file so that a direct read fails instead of returning stale rows.
            write_text(
                self.spark,
                f"{version.path}/REPLACED",
                f"See {self.path}/{MANIFEST_FILE}.\n",
            )


class PartitionedTable(_VersionedFolder):
    """A table partitioned by one column. Each write overwrites only the partitions present in its data."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, column: str
    ) -> None:
        super().__init__(spark, path)
        self.schema = schema
        self.column = column

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions in ``df``. Rebalancing gives small partitions one file and splits large ones."""
        self._write(df.hint("rebalance", self.column), APPEND, partition_by=self.column)

    def live_folders(self) -> list[str]:
        """Return the latest folder of each partition."""
        return _latest(self._parts(self._completed(), self.column))

    def obsolete_folders(self) -> list[str]:
        """Return the folders of uncommitted writes and superseded partitions."""
        return super().obsolete_folders() + _find_superseded_parts(
            self._parts(self._completed(), self.column)
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Filtering on the partition column enables partition pruning."""
        folders = self.live_folders()
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self._scan(folders, self.schema).drop(_VERSION_COLUMN)


class KeyedTable(_VersionedFolder):
    """A merge-on-read table with one row per key, using null-safe key equality.

    An upsert writes only the changed rows, and reads merge them into the latest base snapshot. After
    ``max_upserts`` upserts, the next one compacts the table into a new base snapshot to keep reads cheap.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_upserts: int = 16
    ) -> None:
        super().__init__(spark, path)
        self.keys = list(keys)
        self.max_upserts = max_upserts

    def same_key(self, left_alias: str, right_alias: str) -> list[Column]:
        """Build a null-safe join condition on this table's key for two aliased DataFrames."""
        return [
            expr(f"{left_alias}.{key} <=> {right_alias}.{key}") for key in self.keys
        ]

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must be unique by key."""
        self._write(df, REPLACE)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert ``df``, which must be unique by key. Rows with ``_deleted`` set to true delete their key."""
        if self.has_label(label):
            return
        changes = (
            df
            if DELETED_COLUMN in df.columns
            else df.withColumn(DELETED_COLUMN, lit(False))
        )
        live_versions = self._live()
        self._require_same_columns(changes.drop(DELETED_COLUMN), live_versions)
        if not live_versions:
            self._write(
                changes.filter(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN),
                REPLACE,
                label,
            )
        elif len(live_versions) > self.max_upserts:
            self._write(self._overlay(self.read(), changes, changes), REPLACE, label)
        else:
            self._write(changes, APPEND, label)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        paths = [version.path for version in self._live()]
        base_df = self._scan(paths[:1]).drop(_VERSION_COLUMN)
        if len(paths) == 1:
            return base_df
        changes = self._scan(
            paths[1:], StructType([*base_df.schema]).add(DELETED_COLUMN, "boolean")
        )
        latest_changes = (
            dedup_first(changes, self.keys, [desc(_VERSION_COLUMN)])
            if len(paths) > 2
            else changes
        )
        return self._overlay(base_df, changes, latest_changes.drop(_VERSION_COLUMN))

    def _overlay(
        self, base_df: DataFrame, changes: DataFrame, latest_changes: DataFrame
    ) -> DataFrame:
        """Union the rows of ``base_df`` whose key is not in ``changes`` with ``latest_changes``, excluding deletes."""
        unchanged_df = base_df.alias("old").join(
            changes.alias("new"), self.same_key("old", "new"), "anti"
        )
        return unchanged_df.unionByName(
            latest_changes.filter(f"NOT {DELETED_COLUMN}").drop(DELETED_COLUMN)
        )
