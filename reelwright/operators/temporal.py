"""Point-in-time joins between events and versioned records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, isnotnull, sort_array, struct

from reelwright.functions.names import quoted_col
from reelwright.operators.joins import lookup_join
from reelwright.scratch import materialize_with_metrics


def _build_search_tree(versions: DataFrame, on: str, fan_out: int) -> list[DataFrame]:
    """Return one DataFrame per tree level, roots first, with ``_node`` (key, number) and sorted ``_children``."""
    children = versions.filter(quoted_col(on).isNotNull()).select(
        quoted_col(on).alias("key"),
        (col("version_no").cast("bigint") - 1).alias("number"),
        "valid_from",
        "valid_to",
        struct(*(quoted_col(name) for name in versions.columns if name != on)).alias(
            "version"
        ),
    )
    levels = []
    while True:
        level, metrics = materialize_with_metrics(
            children.groupBy(
                expr(f"struct(key, number DIV {fan_out} AS number) AS _node")
            ).agg(
                sort_array(collect_list(struct(*children.columns[1:]))).alias(
                    "_children"
                )
            ),
            last=F.max("_node.number"),
        )
        levels.insert(0, level)
        if not metrics["last"]:
            return levels
        children = level.selectExpr(
            "_node.*",
            "_children[0].valid_from AS valid_from",
            "element_at(_children, -1).valid_to AS valid_to",
        )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    on: str,
    event_time: Column,
    fan_out: int = 16,
) -> DataFrame:
    """Add the ``version`` struct valid at ``event_time``, and ``is_known``: whether the key has any versions.

    ``versions`` has the join key, a chronological ``version_no`` starting at 1, and non-overlapping validity
    intervals from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). A null bound means unbounded. Every
    event is returned exactly once; its version is null if its key or time is null or no interval contains it.

    A plain join would compare each event with every version of its key. Instead, each key's versions form a
    search tree with ``fan_out`` children per node, traversed with one equi-join per level. With few versions
    per key this is a single join. Events are never sorted, and are not shuffled if Spark can broadcast the
    level; otherwise hot keys are split.
    """
    interval_condition = "_moment IS NOT NULL AND (_moment < child.valid_from OR _moment >= child.valid_to) IS NOT TRUE"
    join_key = quoted_col(on).cast(versions.schema[on].dataType).alias("key")
    joined = events.withColumns(
        {"_moment": event_time, "_child": expr("struct(0L AS number)")}
    )
    for depth, level in enumerate(_build_search_tree(versions, on, fan_out)):
        joined = lookup_join(
            joined.withColumn("_node", struct(join_key, "_child.number")),
            level,
            "_node",
            "left",
        )
        if depth == 0:
            joined = joined.withColumn("is_known", isnotnull("_children"))
        joined = joined.withColumn(
            "_child", expr(f"get(filter(_children, child -> {interval_condition}), 0)")
        ).drop("_children")
    return joined.withColumn("version", col("_child.version")).drop(
        "_moment", "_node", "_child"
    )
