"""Split files of any size into records in parallel, even when the separator also appears inside records.

Spark reads a multi-line CSV file or JSON array in a single task, because a reader starting mid-file cannot
tell whether it is inside quotes or brackets. This module lets each task read its own split:

1. Each split is stored as blocks, with a summary of how each block changes the quote state and nesting depth
   for both possible start states. See :mod:`reelwright.sources.record_bounds`.
2. A prefix scan over the summaries resolves each block's actual start state and preceding record count.
3. Each block is split at record boundaries. Only its leading and trailing fragments are shuffled, to
   reassemble the records that span blocks.

No row holds more than one block or one record. Record contents are left to Spark's parsers.
"""

from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last, max_by, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from reelwright.scratch import TEXT_CODEC, materialize, release
from reelwright.sources import record_bounds
from reelwright.sources.record_bounds import (
    BLOCK_SCHEMA,
    RecordSyntax,
    build_blocks,
    extract_inner_records,
)

# Pickle by value so executors need only NumPy and Arrow, not this package.
cloudpickle.register_pickle_by_value(record_bounds)

BLOCK_BYTES = 2**20
OPENING_BYTES = 2_000

# Spark reads Parquet in batches of thousands of rows, so cap the blocks per file to bound memory use.
_BLOCKS_PER_FILE = 64

_COMPRESSED = r"[.](bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"


def _resolve_block_states(blocks: DataFrame, syntax: RecordSyntax) -> DataFrame:
    """Compute each block's start state (``way_no``), record count, record offset (``earlier``) and file stats."""
    file_window = Window.partitionBy("file_id")
    preceding_window = file_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_preceding(expression: str) -> Column:
        return zeroifnull(F.sum(expr(expression)).over(preceding_window))

    converged_state = expr(
        "if(ways[0].ends_quoted = ways[1].ends_quoted, int(ways[0].ends_quoted) + flips, NULL)"
    )
    is_complete = (
        ~max_by("way.ends_quoted", "place").over(file_window)
        & (F.sum("way.deepens").over(file_window) == -syntax.enclosing)
        & (zeroifnull(F.min(expr("depth + way.lowest")).over(file_window)) >= 0)
    )
    if syntax.enclosing:
        # The text reader strips a trailing separator as well as the 3-byte byte order mark (BOM).
        stripped_bytes = col("file_size") - (F.sum("size").over(file_window) - 1)
        is_complete &= ~stripped_bytes.isin(1, 4) | col("file_id").rlike(_COMPRESSED)
    return (
        blocks.withColumn(
            "flips",
            sum_preceding("int(ways[0].ends_quoted AND NOT ways[1].ends_quoted)"),
        )
        .withColumn(
            "settled",
            zeroifnull(last(converged_state, ignorenulls=True).over(preceding_window)),
        )
        .withColumn("way_no", expr("int((settled + flips) % 2)"))
        .withColumn("way", expr("ways[way_no]"))
        .withColumn("depth", sum_preceding("way.deepens"))
        .withColumn("records", expr("if(depth + way.lowest = 0, way.records, 0)"))
        .select(
            "file_id",
            "place",
            "way_no",
            "records",
            sum_preceding("records").alias("earlier"),
            (sum_preceding("1") == 0).alias("is_first"),
            F.sum("records").over(file_window).alias("file_records"),
            is_complete.alias("is_whole"),
        )
    )


@dataclass(frozen=True)
class FileBlocks:
    """Materialized file blocks and their resolved parser states. ``file_id`` is the file path."""

    blocks: DataFrame
    states: DataFrame

    def _placed(self, condition: str) -> DataFrame:
        """Join blocks to the states matching ``condition``. Parquet pushdown skips splits after the last match."""
        states = self.states.where(condition)
        last_split = states.agg(F.max("place.split")).first()[0] or 0
        return self.blocks.where(col("place.split") <= last_split).join(
            states, ["file_id", "place"]
        )

    def files(self) -> DataFrame:
        """Return one row per non-empty file, with its leading text (``opening``) and an ``is_whole`` flag.

        The flag is false if the file has unclosed quotes or brackets, or content after its enclosing brackets.
        """
        preview_sql = (
            f"make_valid_utf8(string(substring(data, 2, {OPENING_BYTES}))) AS opening"
        )
        return self._placed("is_first").selectExpr("file_id", "is_whole", preview_sql)

    def records(self, max_per_file: int | None = None) -> DataFrame:
        """Return the records of all complete files, optionally only the first ``max_per_file`` of each.

        The result has ``file_id``, a 1-based ``record_no``, ``is_last`` and ``text``.
        """
        limit = "file_records" if max_per_file is None else max_per_file
        blocks = self._placed(f"is_whole AND earlier <= {limit}").withColumn(
            "starts", expr("starts[way_no]")
        )
        inner_records = (
            blocks.where("records > 1")
            .select("file_id", "file_records", "data", "starts", "earlier")
            .mapInArrow(
                extract_inner_records,
                "file_id string, file_records bigint, record_no bigint, text binary",
            )
        )
        fragments_sql = """if(records = 0, array((earlier AS record_no, data AS text)), array(
            (earlier AS record_no, substring(data, 1, starts[0]) AS text),
            (earlier + records AS record_no, substring(data, element_at(starts, -1) + 1) AS text)))"""
        reassembled_records = (
            blocks.selectExpr(
                "file_id", "file_records", "place", f"inline({fragments_sql})"
            )
            .groupBy("file_id", "file_records", "record_no")
            .agg(
                expr(
                    "binary(concat_ws('', sort_array(collect_list((place, string(text) AS part))).part))"
                )
            )
        )
        return (
            inner_records.union(reassembled_records)
            .where(f"record_no BETWEEN 1 AND {limit}")
            .selectExpr(
                "file_id",
                "record_no",
                "record_no = file_records AS is_last",
                "string(substring(text, 2)) AS text",
            )
        )

    def release(self) -> None:
        """Release the materialized blocks and states. Call only once their records will not be read again."""
        release(self.blocks, self.states)


def read_file_blocks(
    spark: SparkSession, path: str, syntax: RecordSyntax, block_bytes: int = BLOCK_BYTES
) -> FileBlocks:
    """Read a file or folder in a single pass and locate the record boundaries.

    Input splits follow the Spark configuration. Neither they nor ``block_bytes`` affect the resulting records.
    """
    segments = spark.read.text(path, lineSep=syntax.separator).selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_size",
        "_metadata.file_block_start AS split",
        "binary(value) AS piece",
    )
    block_builder = partial(build_blocks, syntax=syntax, block_bytes=block_bytes)
    lazy_blocks = segments.mapInArrow(block_builder, from_arrow_schema(BLOCK_SCHEMA))
    blocks = materialize(lazy_blocks, file_rows=_BLOCKS_PER_FILE, codec=TEXT_CODEC)
    return FileBlocks(blocks, materialize(_resolve_block_states(blocks, syntax)))
