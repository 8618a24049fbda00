"""Read raw tables from a data directory, where each is stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.sources.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema declared in ``schemas.TABLES``."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
