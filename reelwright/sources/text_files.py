"""Read raw text files with row positions, so that "first" is well defined."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, monotonically_increasing_id

# Either a path to files of any size, or a DataFrame of small files with ``file_id`` and ``file_text`` columns.
Files = str | DataFrame

_FILE_PATH = "_metadata.file_path"
_SPLIT_START = "_metadata.file_block_start"


def file_position() -> Column:
    """Return a string sort key that orders rows by file path, then by position in the file."""
    return format_string(
        "%s#%015d-%019d", _FILE_PATH, _SPLIT_START, monotonically_increasing_id()
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per line with ``file_id`` (the path), a 1-based ``line_no`` and ``line_text``.

    Large files are read in parallel splits. A first pass counts the lines in each split, so they
    can be numbered without sorting them.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        f"{_FILE_PATH} AS file_id",
        f"{_SPLIT_START} AS split",
        "monotonically_increasing_id() AS serial",
        "value AS line_text",
    )
    cumulative_window = Window.partitionBy("file_id").orderBy("split")
    split_offsets = (
        lines.groupBy("file_id", "split")
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .withColumn(
            "shift", F.sum("lines").over(cumulative_window) - col("last_serial")
        )
    )
    lines_with_offsets = lines.join(split_offsets, ["file_id", "split"])
    return lines_with_offsets.selectExpr(
        "file_id", "serial + shift AS line_no", "line_text"
    )
