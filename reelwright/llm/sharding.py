"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring. A row maps to the first node clockwise from its
key's hash, and overflows to the next node while the current node's shard is full. No shard can exceed
its capacity, and adding a shard or a few rows causes little reassignment.

All rows in an arc (the hash range between two adjacent nodes) share the same probe sequence. Allocation
therefore runs once per arc on row counts, and each row looks up its shard by its rank within the arc.
"""

import hashlib
import json
import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from reelwright.functions.names import quoted_col
from reelwright.operators.ordering import rank_rows
from reelwright.scratch import materialize

_ALLOCATIONS_SCHEMA = "array<struct<arc: int, first: bigint, last: bigint, shard: int, first_slot: bigint>>"


def build_hash_ring(num_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return the ring's (position, shard) pairs in clockwise order. Adding shards never moves existing nodes."""

    def hash_node(shard: int, node: int) -> int:
        return int.from_bytes(
            hashlib.sha256(f"{shard}/{node}".encode()).digest()[:8], signed=True
        )

    return sorted(
        (hash_node(s, node), s)
        for s in range(num_shards)
        for node in range(virtual_nodes)
    )


def _find_arc_index(position_col: str, points: Sequence[int]) -> Column:
    """Binary search for the index of the first ring point at or after a position, wrapping around."""
    ring_sql = f"array({', '.join(f'{point}L' for point in points)})"
    strides = ", ".join(
        str(2**bit) for bit in reversed(range(len(points).bit_length()))
    )
    step_sql = f"if(get({ring_sql}, passed + stride - 1) < {position_col}, passed + stride, passed)"
    return expr(
        f"aggregate(array({strides}), 0, (passed, stride) -> {step_sql}) % {len(points)}"
    )


def _compute_shard_capacities(
    num_rows: int, num_shards: int, slack: float
) -> list[int]:
    if slack:
        return [math.ceil(num_rows * (1 + slack) / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def _allocate_arcs_to_shards(
    arc_sizes: Mapping[int, int], node_shards: Sequence[int], capacities: Sequence[int]
) -> Iterator[dict[str, int]]:
    """Yield allocations of an arc's ranks ``first`` to ``last`` to a shard until all rows are assigned.

    All arcs advance one node per round, so a shard takes its own rows before accepting any overflow.
    Each allocation exhausts an arc or fills a shard, so there are at most (nodes + shards) allocations.
    """
    loads = [0] * len(capacities)
    pending = dict(sorted(arc_sizes.items()))
    probe_offset = 0
    while pending:
        for arc, num_rows in pending.items():
            shard = node_shards[(arc + probe_offset) % len(node_shards)]
            if allocation_size := min(num_rows, capacities[shard] - loads[shard]):
                num_assigned = arc_sizes[arc] - num_rows
                rank_range = {
                    "first": num_assigned + 1,
                    "last": num_assigned + allocation_size,
                }
                yield {
                    "arc": arc,
                    **rank_range,
                    "shard": shard,
                    "first_slot": loads[shard],
                }
                loads[shard] += allocation_size
                pending[arc] -= allocation_size
        pending = {arc: num_rows for arc, num_rows in pending.items() if num_rows}
        probe_offset += 1


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key_col: str = "doc_id",
    virtual_nodes: int = 128,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its contiguous, zero-based ``slot`` within that shard.

    Without ``slack``, shard row counts differ by at most one. With it, a shard may exceed the mean by
    that fraction, and fewer rows overflow from their preferred shard.

    Null keys are treated like any other key. Rows with equal keys hash to the same position but overflow
    individually, so even a hot key cannot skew the shards. Existing ``shard`` or ``slot`` columns are
    replaced, and empty input gives an empty result. Every row counts equally, whether its text is null,
    empty or very long. The result does not depend on the input partitioning.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "There must be at least one shard and virtual node, and no negative slack."
        )
    points, node_shards = zip(*build_hash_ring(num_shards, virtual_nodes), strict=True)
    hashed_df = materialize(
        df.select(
            struct("*").alias("row"), xxhash64(quoted_col(key_col)).alias("position")
        ).select(
            "*",
            _find_arc_index("position", points).alias("arc"),
            xxhash64(to_json("row")).alias("content"),
            monotonically_increasing_id().alias("repeat"),
        )
    )
    arc_sizes = dict(hashed_df.groupBy("arc").count().collect())
    capacities = _compute_shard_capacities(sum(arc_sizes.values()), num_shards, slack)
    allocations_json = json.dumps(
        list(_allocate_arcs_to_shards(arc_sizes, node_shards, capacities))
    )
    allocations_df = df.sparkSession.range(1).select(
        inline(from_json(lit(allocations_json), _ALLOCATIONS_SCHEMA))
    )

    ranked_df = rank_rows(
        hashed_df, [desc("position"), "content", "repeat"], "rank", by=["arc"]
    )
    passthrough_cols = [
        col("row")[c].alias(c) for c in df.columns if c.lower() not in ("shard", "slot")
    ]
    return (
        ranked_df.join(broadcast(allocations_df), "arc")
        .filter("rank BETWEEN first AND last")
        .select(*passthrough_cols, "shard", expr("first_slot + rank - first AS slot"))
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to new ``shard=N`` partitions, with files sorted by slot.

    The number of tasks writing a shard scales with its size.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
