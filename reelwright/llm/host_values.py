"""Look up a large per-host value, such as a template, for each page without copying it into every row.

If the values are small in total, they are broadcast and the pages are not shuffled. Otherwise pages and
values are shuffled by host into one sorted stream, in which each value appears once, just before the pages
that need it. Hot hosts are salted across many tasks, and their value is replicated to each of those tasks.
"""

from collections.abc import Callable, Iterator
from functools import cache
from typing import Any, TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    zeroifnull,
)
from pyspark.sql.types import StructType

from reelwright.scratch import materialize_with_metrics, release
from reelwright.session import default_task_count

BROADCAST_THRESHOLD_BYTES = 8 * 2**20

# Per-host overhead, excluding the host name and its value.
_HOST_BYTES = 32

_Prepared = TypeVar("_Prepared")
_Batches = Iterator[pa.RecordBatch]


def _colocate_with_host_values(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Union ``rows`` (with a null ``value``) and ``values`` so that a host's value precedes its rows in each partition.

    A host is hot if it has more rows than an average task, so fewer hosts are broadcast than there are tasks.
    """
    num_tasks = default_task_count(rows.sparkSession)
    counts, metrics = materialize_with_metrics(
        rows.groupBy("host").count(), rows=zeroifnull(F.sum("count"))
    )
    hot_hosts = broadcast(
        counts.filter(col("count") > metrics["rows"] / num_tasks).selectExpr(
            "host", f"{num_tasks} AS salts"
        )
    )
    num_salts = coalesce("salts", lit(1))
    salted = rows.join(hot_hosts, "host", "left").withColumn(
        "salt", pmod(F.hash(*rows.columns), num_salts)
    )
    replicated = values.join(hot_hosts, "host", "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.unionByName(replicated, allowMissingColumns=True)
        .withColumn(
            "task",
            expr(f"int((pmod(xxhash64(host), {num_tasks}) + salt) % {num_tasks})"),
        )
        .drop("salts", "salt")
        .repartitionById(num_tasks, "task")
        .sortWithinPartitions("host", isnull("value"))
    )


def map_with_host_values(
    rows: DataFrame,
    values: DataFrame,
    value_bytes: Column,
    prepare: Callable[[Any], _Prepared],
    compute: Callable[[pa.RecordBatch, list[_Prepared]], pa.RecordBatch],
    schema: StructType | str,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Apply ``compute`` to each batch of ``rows`` together with the prepared value of each row's host.

    ``rows`` has a ``host`` column, and ``values`` has one ``value`` of about ``value_bytes`` per ``host``; none
    of these may be null. Each task calls ``prepare`` at most once per value, and once with None for all hosts
    without a value. ``broadcast_bytes`` does not affect the result.
    """
    entry_bytes = value_bytes + octet_length("host") + _HOST_BYTES
    values, metrics = materialize_with_metrics(
        values.select("host", "value"), bytes=zeroifnull(F.sum(entry_bytes))
    )

    def map_colocated(batches: _Batches) -> _Batches:
        current_host = None
        current_value = None
        default_value = prepare(None)
        for batch in batches:
            prepared = []
            for host, value in zip(
                batch["host"].to_pylist(), batch["value"], strict=True
            ):
                if value.is_valid:
                    current_host = host
                    current_value = prepare(value.as_py())
                else:
                    prepared.append(
                        current_value if host == current_host else default_value
                    )
            yield compute(batch.filter(batch["value"].is_null()), prepared)

    if metrics["bytes"] > broadcast_bytes:
        return _colocate_with_host_values(rows, values).mapInArrow(
            map_colocated, schema
        )

    broadcast_values = rows.sparkSession.sparkContext.broadcast(
        values.toArrow().combine_chunks()
    )
    release(values)

    def map_with_broadcast(batches: _Batches) -> _Batches:
        table = broadcast_values.value
        get_prepared = cache(
            lambda index: prepare(
                None if index is None else table["value"][index].as_py()
            )
        )
        for batch in batches:
            yield compute(
                batch,
                list(
                    map(
                        get_prepared,
                        pc.index_in(batch["host"], table["host"]).to_pylist(),
                    )
                ),
            )

    return rows.mapInArrow(map_with_broadcast, schema)
