"""Register tables in the Spark catalog so other tools see only their live rows. No data files are modified."""

import re

from pyspark.sql import SparkSession

from reelwright.functions.names import quote_literal
from reelwright.sinks.buckets import BucketedTable
from reelwright.sinks.folders import BUCKET_COLUMN, FolderTable

_VIEW_COMMENT = "The live rows of a bucketed table."


def _get_published_type(spark: SparkSession, name: str) -> str | None:
    """Return ``TABLE`` or ``VIEW`` for a previously published name, or None if it does not exist."""
    if not spark.catalog.tableExists(name):
        return None
    entry = spark.catalog.getTable(name)
    if entry.tableType == "EXTERNAL":
        return "TABLE"
    if entry.description == _VIEW_COMMENT:
        return "VIEW"
    raise ValueError(f"The catalog has a table of its own called {name}.")


def publish_folder(table: FolderTable, name: str) -> None:
    """Point an external table at the single live folder of a table that has just been replaced."""
    spark, (folder,) = table.spark, table.live_folders()
    published_type = _get_published_type(spark, name)
    if published_type == "TABLE" and spark.table(name).dtypes == table.read().dtypes:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {quote_literal(folder)}")
        return
    if published_type:
        spark.sql(f"DROP {published_type} {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {quote_literal(folder)}")


def publish_buckets(table: BucketedTable, name: str) -> None:
    """Register the live buckets as ``<name>_v<version>`` and atomically switch a view to that table.

    The previous version is retained for in-flight queries.
    """
    spark = table.spark
    published_type = _get_published_type(table.spark, name)
    versioned_name = f"{name}_v{table.version():010d}"
    table.declare(versioned_name)
    if published_type == "TABLE":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} COMMENT '{_VIEW_COMMENT}' AS SELECT * EXCEPT ({BUCKET_COLUMN}) FROM {versioned_name}"
    )
    database, _, base_name = name.rpartition(".")
    candidates = (
        row.tableName
        for row in spark.sql(
            f"SHOW TABLES IN {database} LIKE '{base_name}_v*'"
        ).collect()
    )
    for stale in sorted(
        candidate
        for candidate in candidates
        if re.fullmatch(rf"(?i){base_name}_v\d{{10}}", candidate)
    )[:-2]:
        spark.sql(
            f"DROP {_get_published_type(spark, f'{database}.{stale}')} {database}.{stale}"
        )
