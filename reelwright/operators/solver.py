"""Solve a large sparse linear system in which unknowns are coupled through groups.

Nodes are hash-partitioned into blocks, and groups with their links into shards. Both are packed into arrays
once and cached. In each iteration a block sends every shard the vector entries it needs and receives one
partial sum per entry. An iteration therefore shuffles 16 bytes per linked (node, shard) pair, with no keys
or per-group data.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit, when, xxhash64

from reelwright.operators import solver_parts
from reelwright.scratch import cached, materialize, materialize_with_metrics, release

# Pickle by value so that executors need NumPy and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(solver_parts)

MAX_STEPS = 1_000
SHARD_LINKS = 4_000_000

_MIN_SHARD_LINKS = 200_000
_MESSAGE_SCHEMA = "block int, shard int, data binary"
_STATE_SCHEMA = (
    "block int, data binary, energy double, curvature double, unsettled bigint"
)


def _placed(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    return df.repartitionById(num_partitions, key).sortWithinPartitions(key)


def _make_cogroup_runner(
    partitioned_df: DataFrame, key: str, num_partitions: int
) -> Callable[..., DataFrame]:
    """Return a function that cogroups its input with ``partitioned_df`` on ``key`` and applies an Arrow UDF."""

    def run_cogroup(
        df: DataFrame, func: Callable[..., pa.Table], schema: str, *args: object
    ) -> DataFrame:
        incoming_df = df.toDF(*df.columns).repartitionById(num_partitions, key)
        cogrouped = partitioned_df.groupBy(key).cogroup(incoming_df.groupBy(key))
        return cogrouped.applyInArrow(
            lambda left, right: func(left, right, *args), schema
        )

    return run_cogroup


def _build_shard_cells(
    links: DataFrame, node_type: str, skewed_groups: list, num_partitions: int
) -> DataFrame:
    """Pack the links of each shard. Links in ``skewed_groups`` are sharded by node instead of by group."""
    spread_no = (
        array_position(lit(skewed_groups), col("group")) if skewed_groups else lit(0)
    )
    pack_shard = solver_parts.pack_shard
    num_skewed_groups = len(skewed_groups)
    cells = (
        links.selectExpr(
            f"CAST(node AS {node_type}) AS node", "`group`", "weight", "coupling"
        )
        .withColumn(
            "shard", when(spread_no > 0, xxhash64("node")).otherwise(xxhash64("group"))
        )
        .withColumn("shard", expr(f"int(pmod(shard, {num_partitions}))"))
        .repartitionById(num_partitions, "shard")
        .sortWithinPartitions("shard")
        .withColumns(
            {
                "block": expr(f"int(pmod(xxhash64(node), {num_partitions}))"),
                "spread_no": spread_no.cast("int"),
            }
        )
        .withColumns(
            {name: col(name).cast("double") for name in ("weight", "coupling")}
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: pack_shard(shard, num_skewed_groups),
            f"shard int, block int, keys array<{node_type}>, own_pulls binary, nodes binary, groups binary,"
            " weights binary",
        )
    )
    return _placed(cells, "shard", num_partitions)


def _build_blocks(
    nodes: DataFrame, cells: DataFrame, node_type: str, num_partitions: int
) -> DataFrame:
    """Pack the equations of each block, along with the indices that route its entries to the shards."""
    numeric_exprs = (
        f"double({name}) AS {name}" for name in ("diagonal", "target", "tolerance")
    )
    grouped_equations, grouped_cells = (
        df.repartitionById(num_partitions, "block").groupBy("block")
        for df in (
            nodes.selectExpr(
                f"int(pmod(xxhash64(node), {num_partitions})) AS block",
                "node AS node",
                *numeric_exprs,
            ),
            cells.select("block", "shard", "keys", "own_pulls"),
        )
    )
    blocks = grouped_equations.cogroup(grouped_cells).applyInArrow(
        solver_parts.pack_block,
        f"block int, keys array<{node_type}>, given binary, start binary, routes binary, route_starts binary,"
        " shards binary",
    )
    return _placed(blocks, "block", num_partitions)


def _conjugate_gradient(
    state: DataFrame, run_iteration: Callable[[DataFrame, float, float], DataFrame]
) -> DataFrame:
    """Run preconditioned conjugate gradient (Chronopoulos and Gear, 1989), materializing once per iteration.

    ``run_iteration`` updates the state for a given step size and momentum, and appends the product of the
    matrix and the new ``residual / pivot``.
    """
    metric_exprs = {name: F.sum(name) for name in ("energy", "curvature", "unsettled")}
    prev_energy, step, momentum = math.inf, 0.0, 0.0
    stale_states: list[DataFrame] = []
    for _ in range(MAX_STEPS):
        state, metrics = materialize_with_metrics(
            run_iteration(state, step, momentum), **metric_exprs
        )
        release(*stale_states)
        stale_states = [state]
        if not metrics["unsettled"]:
            return state
        momentum = metrics["energy"] / prev_energy
        step = metrics["energy"] / (
            metrics["curvature"] - (momentum * metrics["energy"] / step if step else 0)
        )
        prev_energy = metrics["energy"]
    raise ArithmeticError(
        f"No solution within {MAX_STEPS} steps; is the system positive definite?"
    )


def solve_grouped_system(
    nodes: DataFrame, links: DataFrame, links_per_shard: int = SHARD_LINKS
) -> DataFrame:
    """Solve for each ``node``'s ``value`` x such that, for every node i::

        diagonal[i] * x[i] - sum over groups g of weight[i, g] * coupling[g] * total[g] = target[i]
        where total[g] = sum over nodes j of weight[j, g] * x[j]

    ``nodes`` has ``node``, ``diagonal``, ``target`` and ``tolerance``, the maximum absolute residual of
    the node's equation. ``links`` has ``node``, ``group``, ``weight`` and the group's ``coupling``.
    Both should be materialized. The system must be positive definite.

    Each task holds about ``links_per_shard`` links. A group with more is treated as skewed and spread across
    all shards. Each iteration collects only three scalars and the totals of the skewed groups to the driver.
    """
    total_rows = links.count() + nodes.count()
    node_type = nodes.schema["node"].dataType.simpleString()
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        2,
        min(parallelism, math.ceil(total_rows / _MIN_SHARD_LINKS)),
        math.ceil(total_rows / links_per_shard),
    )
    skewed_counts = (
        links.groupBy("group").count().filter(col("count") > links_per_shard)
    )
    skewed_groups = (
        [group for group, _ in skewed_counts.collect()]
        if total_rows > links_per_shard
        else []
    )

    with (
        cached(
            _build_shard_cells(links, node_type, skewed_groups, num_partitions)
        ) as cells,
        cached(_build_blocks(nodes, cells, node_type, num_partitions)) as blocks,
    ):
        run_on_shards = _make_cogroup_runner(
            cells.select("shard", "nodes", "groups", "weights"), "shard", num_partitions
        )
        run_on_blocks = _make_cogroup_runner(
            blocks.drop("keys", "start"), "block", num_partitions
        )

        def collect_skewed_totals(entries: DataFrame) -> list[float]:
            partial_sums = run_on_shards(
                entries,
                solver_parts.partial_totals,
                "number bigint, total double",
                len(skewed_groups),
            )
            return [
                total
                for _, total in sorted(
                    partial_sums.groupBy("number").sum("total").collect()
                )
            ]

        def run_iteration(state: DataFrame, step: float, momentum: float) -> DataFrame:
            state_messages = state.selectExpr(
                "block", f"{solver_parts.STATE} AS shard", "data"
            )
            entries = run_on_blocks(
                state_messages,
                solver_parts.send_entries,
                _MESSAGE_SCHEMA,
                step,
                momentum,
            )
            partial_products = run_on_shards(
                entries,
                solver_parts.send_partial_products,
                _MESSAGE_SCHEMA,
                collect_skewed_totals(entries) if skewed_groups else [],
            )
            return run_on_blocks(
                partial_products.union(state_messages),
                solver_parts.next_state,
                _STATE_SCHEMA,
                step,
                momentum,
            )

        state = _conjugate_gradient(
            blocks.selectExpr("block", "start AS data"), run_iteration
        )
        run_with_keys = _make_cogroup_runner(
            blocks.select("block", "keys"), "block", num_partitions
        )
        solution = materialize(
            run_with_keys(
                state, solver_parts.unpack_values, f"node {node_type}, value double"
            )
        )
    release(state)
    return solution
