"""Database tables written through JDBC.

Spark commits each partition separately, so a plain JDBC write can fail partway, and a task retried
after executor loss can insert duplicates. To avoid this, executors write to a staging table, its row
count is validated, and a single transaction publishes the rows; ``write_append`` submits one bounded
batch at a time. This requires a database with transactional DDL, such as PostgreSQL. Labels are
idempotency keys, as for folder tables. NaN, which many databases reject, is stored as null.
"""

import logging
import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelwright.scratch import cached
from reelwright.sinks.folders import BATCH_ROWS, label_to_tag

LABELS_TABLE = "load_labels"
STAGING_ATTEMPTS = 3

# Defaults for Spark's JDBC options: rows per round trip and maximum concurrent connections.
_JDBC_BATCH_SIZE = 10_000
_MAX_CONNECTIONS = "32"

log = logging.getLogger(__name__)


class DatabaseTable:
    """A table accessed through a JDBC URL. ``options`` are Spark's JDBC options, including credentials."""

    def __init__(
        self, spark: SparkSession, url: str, name: str, options: Mapping[str, str]
    ) -> None:
        self.spark = spark
        self.url = url
        self.name = name
        self.options = dict(options)

    def read(self, **options: str) -> DataFrame:
        """Read the table. Pass Spark's ``partitionColumn`` options to read in parallel."""
        return self._read(self.name, **options)

    def has_label(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        if label is None:
            return False
        self._create_if_missing(
            self.spark.sql("SELECT '' AS table_name, '' AS label"),
            LABELS_TABLE,
            createTableColumnTypes="table_name VARCHAR(128), label VARCHAR(64)",
        )
        matches_label = (col("table_name") == self.name) & (
            col("label") == label_to_tag(label)
        )
        return not self._read(LABELS_TABLE).filter(matches_label).isEmpty()

    def append(
        self, df: DataFrame, label: str | None = None, batch_rows: int = BATCH_ROWS
    ) -> int:
        """Append ``df`` in JDBC batches of at most ``batch_rows`` rows and return the number of rows written."""
        if self.has_label(label):
            return 0
        columns = ", ".join(
            '"' + column.replace('"', '""') + '"' for column in df.columns
        )
        insert_label_sql = f"INSERT INTO {LABELS_TABLE} VALUES ('{self.name}', '{label_to_tag(label)}')"
        with self._staged(df, batch_rows) as (staging_table, row_count):
            self._create_if_missing(df, self.name)
            self._transaction(
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}",
                *([] if label is None else [insert_label_sql]),
            )
        return row_count

    def appender(
        self, template_df: DataFrame, batch_rows: int = BATCH_ROWS
    ) -> Callable[[DataFrame, str | None], int]:
        """Create the table from the schema of ``template_df`` if needed and return a reusable append function."""
        self._create_if_missing(template_df, self.name)
        return lambda df, label: self.append(df, label, batch_rows)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table's data and schema with ``df`` and return the row count."""
        with self._staged(df, BATCH_ROWS) as (staging_table, row_count):
            self._create_if_missing(df, self.name)
            self._transaction(
                f"DROP TABLE {self.name}",
                f"CREATE TABLE {self.name} AS SELECT * FROM {staging_table} WITH NO DATA",
                f"INSERT INTO {self.name} SELECT * FROM {staging_table}",
            )
        return row_count

    @contextmanager
    def _staged(self, df: DataFrame, batch_rows: int) -> Iterator[tuple[str, int]]:
        """Write each row of ``df`` exactly once to a temporary staging table and yield its name and row count.

        Counting first computes and caches the rows across the whole cluster, not just in the JDBC writer tasks.
        """
        jdbc_batch_size = min(
            batch_rows, int(self.options.get("batchsize", _JDBC_BATCH_SIZE))
        )
        options = {
            "numPartitions": _MAX_CONNECTIONS,
            **self.options,
            "batchsize": str(jdbc_batch_size),
        }
        with cached(df.replace(math.nan, None)) as sanitized_df:
            row_count = sanitized_df.count()
            for _ in range(STAGING_ATTEMPTS):
                staging_table = f"staging_{uuid.uuid4().hex}"
                self._create_if_missing(sanitized_df, staging_table)
                try:
                    sanitized_df.write.jdbc(self.url, staging_table, "append", options)
                    staged_count_df = self._read(
                        f"(SELECT COUNT(*) AS n FROM {staging_table}) counted"
                    )
                    if staged_count_df.first()[0] == row_count:
                        yield staging_table, row_count
                        return
                finally:
                    self._transaction(f"DROP TABLE {staging_table}")
                log.warning(
                    "A retried task doubled rows for %s; staging them again.", self.name
                )
        raise RuntimeError(
            f"The rows for {self.name} could not be staged exactly once."
        )

    def _read(self, table: str, **options: str) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, table, properties={**self.options, **options}
        )

    def _create_if_missing(
        self, template_df: DataFrame, table: str, **options: str
    ) -> None:
        columns = (
            lit(None).cast(field.dataType).alias(field.name)
            for field in template_df.schema
        )
        empty_df = self.spark.range(0).select(*columns)
        empty_df.write.jdbc(self.url, table, "ignore", {**self.options, **options})

    def _transaction(self, *statements: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise
