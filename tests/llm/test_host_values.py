"""Test that host values are joined to pages and prepared once per task, via broadcast or shuffle."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import size, spark_partition_id

from reelwright.llm.host_values import BROADCAST_THRESHOLD_BYTES, map_with_host_values
from reelwright.session import override_settings, default_task_count
from tests.support import physical_plan, rows


def lookup_host_values(spark, broadcast_bytes):
    """Return 3,000 rows, each with its host's value and that value's `prepare` call number within the task."""
    pages = spark.range(3_000).selectExpr(
        "id", "string(if(id % 2 = 0, 1, id % 100)) AS host"
    )
    host_values = spark.range(80).selectExpr(
        "string(id) AS host", "array(id, -id) AS value"
    )
    prepare_calls = []

    def prepare(value):
        prepare_calls.append(value)
        return value, len(prepare_calls)

    def append_host_values(batch, prepared):
        values = pa.array([value for value, _ in prepared], pa.list_(pa.int64()))
        call_numbers = pa.array(
            [call_number for _, call_number in prepared], pa.int64()
        )
        return (
            batch.select(["id", "host"])
            .append_column("found", values)
            .append_column("turn", call_numbers)
        )

    schema = "id bigint, host string, found array<bigint>, turn bigint"
    return map_with_host_values(
        pages,
        host_values,
        8 * size("value"),
        prepare,
        append_host_values,
        schema,
        broadcast_bytes,
    )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_THRESHOLD_BYTES, 0])
def test_host_values_are_joined_to_rows_and_prepared_once_per_task(
    spark, broadcast_bytes
):
    with override_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        result = lookup_host_values(spark, broadcast_bytes)
        assert ("Exchange" in physical_plan(result)) == (broadcast_bytes == 0)
        actual = rows(result.withColumn("task", spark_partition_id()))
    hosts = [n % 100 if n % 2 else 1 for n in range(3_000)]
    assert [row[2] for row in actual] == [
        [host, -host] if host < 80 else None for host in hosts
    ]
    assert len({(host, task) for _, host, _, _, task in actual}) == len(
        {(row[1], *row[3:]) for row in actual}
    )
    hot_key_rows_per_task = Counter(
        task for _, host, _, _, task in actual if host == "1"
    )
    assert max(hot_key_rows_per_task.values()) < 1.3 * 1_500 / min(
        default_task_count(spark), spark.sparkContext.defaultParallelism
    )
