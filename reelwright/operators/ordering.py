"""Order-dependent operators that never sort a whole table or a skewed group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    create_map,
    expr,
    lead,
    lit,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from reelwright.functions.names import quoted_col, quote_identifier
from reelwright.scratch import materialize
from reelwright.session import default_task_count

Ordering = Sequence[str | Column]


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Ordering,
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000 Spark also applies the limit before the shuffle, so a skewed group
    shuffles only ``n`` rows from each task.
    """
    window = Window.partitionBy(*map(quote_identifier, keys)).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        f"{quote_identifier(rank_col)} <= {n}"
    )


def dedup_first(df: DataFrame, keys: Sequence[str], order_by: Ordering) -> DataFrame:
    """Deduplicate by key, keeping the entire first row. Null keys are treated as equal."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def dedup_and_sum(
    df: DataFrame, keys: Sequence[str], order_by: str, sum_col: str
) -> DataFrame:
    """Keep the first row per key, with ``sum_col`` summed over all rows for that key."""
    other_cols = [
        quote_identifier(name) for name in df.columns if name not in (*keys, sum_col)
    ]
    first_row = expr(
        f"min_by(struct({', '.join(other_cols)}), {quote_identifier(order_by)}) AS _first"
    )
    aggregated_df = df.groupBy(*map(quote_identifier, keys)).agg(
        first_row, F.sum(quote_identifier(sum_col)).alias(sum_col)
    )
    return aggregated_df.selectExpr(
        *map(quote_identifier, keys), "_first.*", quote_identifier(sum_col)
    )


def _limit_partitions_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce to one partition per core, so a top-n merges one partial result per core, not per input split."""
    return df.coalesce(default_task_count(df.sparkSession))


def _add_row_numbers(
    limited_df: DataFrame, order_by: str, first_row_no: int
) -> DataFrame:
    """Number the rows of an already limited DataFrame in sort order, in a leading ``row_no`` column."""
    entry = struct(quoted_col(order_by), struct("*").alias("row"))
    sorted_df = limited_df.agg(sort_array(collect_list(entry)).alias("entries"))
    return sorted_df.select(posexplode("entries").alias("index", "entry")).select(
        (col("index").cast("bigint") + first_row_no).alias("row_no"), "entry.row.*"
    )


def head(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Preview the first ``n`` rows, with zero-based ``row_no``."""
    return _add_row_numbers(
        _limit_partitions_to_cores(df).orderBy(quoted_col(order_by)).limit(n),
        order_by,
        0,
    )


def tail(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """Preview the last ``n`` rows, with zero-based ``row_no``. Runs one Spark job to count the rows."""
    last_rows = (
        _limit_partitions_to_cores(df).orderBy(quoted_col(order_by).desc()).limit(n)
    )
    return _add_row_numbers(last_rows, order_by, max(df.count() - n, 0))


def _partition_by_range(
    df: DataFrame, order_by: Ordering, by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows evenly, adding the group key as ``_group`` and the partition ID as ``_range``."""
    group_key = struct(*map(quote_identifier, by)) if by else lit(0)
    return materialize(
        df.withColumn("_group", group_key)
        .repartitionByRange("_group", *order_by)
        .withColumn("_range", spark_partition_id())
    )


def slice_rows(df: DataFrame, order_by: str, start: int, stop: int) -> DataFrame:
    """Return rows ``start`` to ``stop`` (exclusive) in the order of a unique column, with zero-based ``row_no``.

    Row counts identify the range partitions that overlap the slice. Only those are reread and sorted, each
    in its own task, so no single task processes all rows before a large offset or all rows of a long slice.
    """
    partitioned_df = _partition_by_range(df, [quoted_col(order_by)], ())
    end_offset = F.sum("count").over(Window.partitionBy("_group").orderBy("_range"))
    bounds_df = (
        partitioned_df.groupBy("_group", "_range")
        .count()
        .select("_range", end_offset - col("count"), end_offset)
    )
    overlapping_df = bounds_df.toDF("number", "first", "stop").filter(
        f"first < {stop} AND stop > {start}"
    )
    offsets = dict(overlapping_df.drop("stop").collect()) or {-1: 0}
    offset = create_map(
        *(lit(n).cast("bigint") for entry in offsets.items() for n in entry)
    )[col("_range")]
    local_row_no = row_number().over(
        Window.partitionBy("_range").orderBy(quoted_col(order_by))
    )
    numbered_df = partitioned_df.filter(col("_range").isin(*offsets)).select(
        (offset + local_row_no - 1).alias("row_no"), "*"
    )
    return numbered_df.filter(f"row_no >= {start} AND row_no < {stop}").drop(
        "_group", "_range"
    )


def add_next_value(
    df: DataFrame,
    column: str,
    order_by: Ordering,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with the value of ``column`` in the group's next row, or null for its last row.

    Scales to groups of any size: each range partition computes ``lead`` locally, and only its first
    value is passed to the preceding partition.
    """
    partitioned_df = _partition_by_range(df, order_by, by)
    value = struct(quoted_col(column).alias("value"))
    boundary_lead = lead(value).over(Window.partitionBy("_group").orderBy("_range"))
    boundary_df = dedup_first(partitioned_df, ["_group", "_range"], order_by).select(
        "_group", "_range", boundary_lead.alias("_next")
    )
    local_lead = lead(value).over(
        Window.partitionBy("_group", "_range").orderBy(*order_by)
    )
    result_df = partitioned_df.join(boundary_df, ["_group", "_range"]).withColumn(
        output_col, coalesce(local_lead, "_next")["value"]
    )
    return result_df.drop("_group", "_range", "_next")


def add_running_totals(
    df: DataFrame, columns: Sequence[str], order_by: Ordering, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<column>_running``, the cumulative sum including the current row, and ``<column>_total``.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned
    evenly; each partition is summed locally, and only one subtotal per partition and group is passed
    between partitions.
    """
    partitioned_df = _partition_by_range(df, order_by, by)
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(*(F.sum(column).alias(column) for column in columns))
        .select(
            "_group",
            "_range",
            *(F.sum(c).over(preceding_window).alias(f"{c}_running") for c in columns),
            *(F.sum(c).over(group_window).alias(f"{c}_total") for c in columns),
        )
    )
    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"{c}_running": zeroifnull(f"{c}_running") + F.sum(c).over(running_window)
        for c in columns
    }
    return (
        partitioned_df.join(offsets_df, ["_group", "_range"])
        .withColumns(running_totals)
        .drop("_group", "_range")
    )


def rank_rows(
    df: DataFrame, order_by: Ordering, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Number the rows of each group consecutively from 1. Scales to groups of any size."""
    numbered_df = add_running_totals(
        df.withColumn("_row", lit(1)), ["_row"], order_by, by
    )
    return numbered_df.withColumnRenamed("_row_running", output_col).drop(
        "_row", "_row_total"
    )
