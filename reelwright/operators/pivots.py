"""Grouped counts in long and wide (pivoted) format."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, transform, when, zeroifnull

from reelwright.functions.names import quoted_col, quote_identifier
from reelwright.operators.columns import discover_columns
from reelwright.scratch import materialize


def group_count(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Return the ``count`` of non-null ``count_col`` values per key, excluding rows with a null or NaN key."""
    key_cols = [quote_identifier(key) for key in keys]
    return (
        df.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(count(quote_identifier(count_col)).alias("count"))
    )


def pivot_name(column: str, value: Any) -> str:
    """Return the pivot column name for a value, such as ``rating_0_5``."""
    return f"{column}_{value}".replace(".", "_")


def _pivot_found_values(
    df: DataFrame, index: str, column: str, count_col: str
) -> DataFrame:
    """Count in long format and then pivot, so the cost per row is independent of the number of distinct values."""
    counts = materialize(
        group_count(df, [index, column], count_col).toDF("key", "value", "count")
    )
    values = discover_columns(counts.select("value"))
    counts_by_value = expr(
        "map_from_entries(collect_list(struct(value, count))) AS found"
    )
    cells = transform(lit(values), lambda value: zeroifnull(col("found")[value]))
    return (
        counts.groupBy("key")
        .agg(counts_by_value)
        .select("key", cells.alias("cells"))
        .selectExpr("key", *(f"cells[{position}]" for position in range(len(values))))
        .toDF(index, *(pivot_name(column, value) for value in values))
    )


def pivot_counts(
    df: DataFrame,
    index: str,
    column: str,
    count_col: str,
    values: Sequence[Any] | None = None,
) -> DataFrame:
    """Pivot to one row per ``index`` and one column per value, counting rows with a non-null ``count_col``.

    If ``values`` is omitted, every distinct value gets a column, in ascending order. Explicit values use
    conditional aggregation, which needs one shuffle where ``DataFrame.pivot`` needs two, and works on streams.
    """
    if values is None:
        return _pivot_found_values(df, index, column, count_col)
    non_null_df = df.dropna(subset=[quote_identifier(index), quote_identifier(column)])
    if not values:
        return non_null_df.select(quoted_col(index)).distinct()
    counts = [
        count(when(quoted_col(column) == value, quoted_col(count_col)))
        for value in values
    ]
    pivoted_df = non_null_df.groupBy(quoted_col(index)).agg(*counts)
    return pivoted_df.toDF(index, *(pivot_name(column, value) for value in values))
