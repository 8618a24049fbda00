"""Spark session setup tuned for the library's jobs. Results do not depend on using this session."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import (
    FIRST_COMPLETED,
    Future,
    ThreadPoolExecutor,
    as_completed,
    wait,
)
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # On Java 17, correct decoding of non-ASCII JSON text depends on the locale.
    "spark.executorEnv.LC_ALL": "C.UTF-8",
    # Joins on film, user and person IDs rely on adaptive query execution to handle skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Sorting or grouping this many narrow rows takes at most a few hundred megabytes.
ROWS_PER_TASK = 2_000_000

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("reelwright")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def override_settings(
    spark: SparkSession, changes: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def default_task_count(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, even before dynamic allocation has scaled up."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def task_count_for_rows(spark: SparkSession, rows: int) -> int:
    """Return the task count for ``rows`` rows: one per core, or more to stay within ``ROWS_PER_TASK``."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def run_concurrent_jobs(
    spark: SparkSession,
    job: Callable[[_Item], _Result],
    items: Iterable[_Item],
    at_once: int,
) -> Iterator[_Result]:
    """Run ``job`` on each item, up to ``at_once`` concurrently, and yield results as they complete.

    Jobs inherit the caller's job group. After a failure, running jobs finish but no new ones are submitted.
    """
    with ThreadPoolExecutor(at_once) as pool:
        running: set[Future[_Result]] = set()
        for item in items:
            done, running = wait(
                running, None if len(running) == at_once else 0, FIRST_COMPLETED
            )
            yield from (future.result() for future in done)
            running.add(pool.submit(inheritable_thread_target(spark)(job), item))
        yield from (future.result() for future in as_completed(running))
