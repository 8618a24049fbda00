"""Tables bucketed by a join key, with one folder per bucket.

Two tables with the same key and bucket count join without a shuffle, and a merge rewrites only the buckets
with changed rows. Spark reads bucketing metadata only from its catalog, so an external table is registered
over the folders while a job needs it. Readers that ignore bucketing can read the table like any other.
"""

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, pmod, raise_error, when
from pyspark.sql.types import StructType

from reelwright.filesystem import create_directories
from reelwright.functions.names import quote_literal, quoted_col, quote_identifier
from reelwright.scratch import materialize_with_metrics, release
from reelwright.session import override_settings
from reelwright.sinks.folders import APPEND, BUCKET_COLUMN, REPLACE, FolderTable

# Allow bucketed joins when the join keys include other columns besides the bucket key.
_BUCKET_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


class BucketedRows(NamedTuple):
    """Materialized ``rows`` that include a table's key column, and the ``buckets`` they hash to."""

    rows: DataFrame
    buckets: list[int]


class BucketedTable(FolderTable):
    """A table bucketed by Spark's hash of a non-null ``key``. Each bucket is processed by one task."""

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        super().__init__(spark, path)
        self.key = key
        self._layouts: dict[str, DataFrame] = {}

    def bucket_count(self) -> int:
        """Return the number of buckets, or 0 if the last overwrite was not bucketed."""
        return max(self._bucket_folders(), default=0)

    def buckets_of(self, df: DataFrame) -> list[int]:
        """Return the sorted IDs of the buckets that the rows of ``df`` hash to. Runs one Spark job."""
        bucket_rows = df.select(self._bucket(self.bucket_count())).distinct().collect()
        return sorted(bucket for (bucket,) in bucket_rows)

    def place(self, df: DataFrame) -> BucketedRows:
        """Materialize ``df`` (the key plus any other table columns) and collect its bucket IDs in the same pass."""
        typed_df = df.to(
            StructType(
                [field for field in self._layout().schema if field.name in df.columns]
            )
        )
        materialized_df, metrics = materialize_with_metrics(
            typed_df, buckets=collect_set(self._bucket(self.bucket_count()))
        )
        return BucketedRows(materialized_df, sorted(metrics["buckets"]))

    def replace_all(self, df: DataFrame, bucket_count: int) -> int:
        """Overwrite the table with ``df`` in ``bucket_count`` buckets and return the row count."""
        return self._write_buckets(
            df.repartition(bucket_count, self.key),
            range(bucket_count),
            bucket_count,
            REPLACE,
        )

    def declare(self, table_name: str, buckets: Collection[int] | None = None) -> None:
        """Register a snapshot of ``buckets`` (default: all) in the catalog as an external table."""
        folders = self._bucket_folders()
        self._create(table_name, self._layout(), max(folders), self.path)
        selected_buckets = range(max(folders)) if buckets is None else buckets
        if partition_specs := " ".join(
            f"PARTITION ({BUCKET_COLUMN} = {n}) LOCATION {quote_literal(folders[n])}"
            for n in selected_buckets
        ):
            self.spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}"
            )

    @contextmanager
    def co_partitioned(
        self, buckets: Collection[int] | None = None
    ) -> Iterator[DataFrame]:
        """Yield ``buckets`` (default: all) as a DataFrame with bucketing metadata, valid only within the context."""
        with self._temporary_name() as table_name, override_settings(
            self.spark, _BUCKET_JOIN_SETTINGS
        ):
            self.declare(table_name, buckets)
            yield self.spark.table(table_name).drop(BUCKET_COLUMN)

    def locate(self, ids: DataFrame) -> BucketedRows:
        """Return the key and ID columns of the existing rows that match ``ids``, reading only those columns.

        If ``ids`` already includes the key column, the lookup is skipped and the table is not scanned.
        """
        if self.key in ids.columns:
            return self.place(ids.dropna())
        existing_df = self.read().select(
            *map(quote_identifier, [self.key, *ids.columns])
        )
        return self.place(existing_df.join(ids, ids.columns, "semi"))

    @contextmanager
    def rows_at(self, matched_keys: BucketedRows) -> Iterator[DataFrame]:
        """Yield the co-partitioned rows matched by :meth:`locate`, scanning only their buckets."""
        with self.co_partitioned(matched_keys.buckets) as existing_df:
            yield existing_df.join(
                matched_keys.rows, matched_keys.rows.columns, "semi"
            ).select(*map(quote_identifier, existing_df.columns))

    def merge(
        self,
        ids: DataFrame,
        updates: DataFrame | BucketedRows,
        assume_changed: bool = False,
    ) -> int:
        """Replace the existing rows that match ``ids`` with ``updates`` and return the number of rows written.

        A row's key may change. Changed buckets are committed atomically and the rest are left untouched, so
        repeating a merge writes nothing. Change detection takes an extra pass over the buckets; set
        ``assume_changed`` to skip it when the old and new rows are all known to differ.
        """
        matched_keys = self.locate(ids)
        incoming = (
            updates
            if isinstance(updates, BucketedRows)
            else self.place(updates.to(self._layout().schema))
        )
        candidate_buckets = sorted({*matched_keys.buckets, *incoming.buckets})
        changed_buckets = (
            candidate_buckets
            if assume_changed
            else self._differing(matched_keys, incoming.rows)
        )
        bucket_count = self.bucket_count()
        rows_written = 0
        if changed_buckets:
            with self.co_partitioned(changed_buckets) as existing_df:
                unmatched_df = existing_df.join(
                    matched_keys.rows, matched_keys.rows.columns, "anti"
                ).select(*map(quote_identifier, existing_df.columns))
                incoming_df = incoming.rows.filter(
                    self._bucket(bucket_count).isin(changed_buckets)
                ).repartition(bucket_count, self.key)
                rows_written = self._write_buckets(
                    unmatched_df.union(incoming_df),
                    changed_buckets,
                    bucket_count,
                    APPEND,
                )
        release(matched_keys.rows)
        if incoming is not updates:
            release(incoming.rows)
        return rows_written

    def _differing(
        self, matched_keys: BucketedRows, incoming_df: DataFrame
    ) -> list[int]:
        """Return the buckets in which ``incoming_df`` differs from the existing rows it replaces."""
        with self.rows_at(matched_keys) as existing_df:
            signed_df = existing_df.withColumn("_sign", lit(-1)).unionByName(
                incoming_df.withColumn("_sign", lit(1))
            )
            net_counts = signed_df.groupBy(
                *map(quote_identifier, existing_df.columns)
            ).agg(F.sum("_sign").alias("_sign"))
            return self.buckets_of(net_counts.filter("_sign <> 0"))

    def _layout(self) -> DataFrame:
        """Read the zero-row schema folder. Memoized because reading it runs a job and only an overwrite changes it."""
        _, folder = max(self._bucket_folders().items())
        if folder not in self._layouts:
            self._layouts[folder] = self.spark.read.parquet(folder)
        return self._layouts[folder]

    def _bucket(self, bucket_count: int) -> Column:
        key = quoted_col(self.key)
        null_key_error = raise_error(f"A row for {self.name} has no {self.key}.")
        return when(key.isNull(), null_key_error).otherwise(
            pmod(F.hash(key), lit(bucket_count))
        )

    def _bucket_folders(self) -> dict[int, str]:
        return {
            int(folder.rpartition("=")[2]): folder
            for folder in self._parts(self._live(), BUCKET_COLUMN)
        }

    @contextmanager
    def _temporary_name(self) -> Iterator[str]:
        table_name = f"reelwright_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _create(
        self, table_name: str, template_df: DataFrame, bucket_count: int, location: str
    ) -> None:
        columns_ddl = ", ".join(
            f"{quote_identifier(column)} {dtype}"
            for column, dtype in template_df.dtypes
        )
        key = quote_identifier(self.key)
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}, {BUCKET_COLUMN} int) USING parquet
            OPTIONS ('mapreduce.fileoutputcommitter.marksuccessfuljobs' 'true') PARTITIONED BY ({BUCKET_COLUMN})
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {bucket_count} BUCKETS LOCATION {quote_literal(location)}"""
        )

    def _write_buckets(
        self, df: DataFrame, buckets: Collection[int], bucket_count: int, action: str
    ) -> int:
        """Write one folder per bucket, even if empty. An overwrite adds a trailing zero-row folder for the schema."""
        observation = Observation()
        with self._superseding(action) as folder, self._temporary_name() as table_name:
            create_directories(
                self.spark, [f"{folder}/{BUCKET_COLUMN}={bucket}" for bucket in buckets]
            )
            if action == REPLACE:
                df.limit(0).write.parquet(f"{folder}/{BUCKET_COLUMN}={bucket_count}")
            self._create(table_name, df, bucket_count, folder)
            observed_df = df.observe(observation, expr("count(1) AS rows"))
            observed_df.withColumn(
                BUCKET_COLUMN, self._bucket(bucket_count)
            ).write.insertInto(table_name)
        return observation.get["rows"]
