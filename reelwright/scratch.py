"""Materialize intermediate results to the cluster's shared folder so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from reelwright.filesystem import delete_directory, delete_on_exit

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# For text-heavy intermediate results, which Spark's default codec compresses poorly.
TEXT_CODEC = "zstd"

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# DataFrames materialized so far in the current ``materialize_and_cleanup`` call.
_INTERMEDIATE_FRAMES: ContextVar[list[DataFrame]] = ContextVar("inner_steps")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelwright-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/reelwright/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    partition_by: str | None = None,
    file_rows: int = 0,
    codec: str | None = None,
) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, truncating its lineage.

    Unlike an RDD checkpoint, Parquet gives downstream steps column pruning and accurate size
    statistics for join planning. The files are kept until they are released or Spark shuts down.
    For very wide rows, set ``file_rows`` to cap the rows per file, and so how many are read at once.
    ``codec`` defaults to the session's compression codec.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.option("maxRecordsPerFile", file_rows).parquet(
        path, partitionBy=partition_by, compression=codec
    )
    delete_on_exit(df.sparkSession, path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    _INTERMEDIATE_FRAMES.get([]).append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They cannot be read afterwards."""
    for df in dfs:
        delete_directory(df.sparkSession, _MATERIALIZED_PATHS.pop(df))


def materialize_and_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build``, then release the intermediate DataFrames it materialized."""
    intermediate_dfs: list[DataFrame] = []
    token = _INTERMEDIATE_FRAMES.set(intermediate_dfs)
    try:
        result_df = build()
    finally:
        _INTERMEDIATE_FRAMES.reset(token)
    materialized_df = materialize(result_df)
    release(*(df for df in intermediate_dfs if df in _MATERIALIZED_PATHS))
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and evaluate global ``aggregates`` in the same pass."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    materialized_df, metrics = materialize_with_metrics(df, rows=expr("count(1)"))
    return materialized_df, metrics["rows"]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the context, e.g. to write it to several sinks. Lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
