"""Exact summary statistics and histograms for numeric columns. Null and NaN are ignored throughout."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    lit,
    struct,
    when,
)

from reelwright.functions.names import quoted_col, quote_identifier
from reelwright.operators.ordering import add_running_totals
from reelwright.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Number of distinct values per group that a single task can comfortably sort.
TASK_VALUES = 100_000


def _select_numeric_values(
    df: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    values = df.select(
        *map(quote_identifier, by), quoted_col(column).cast("double").alias("_value")
    )
    return values.filter("_value IS NOT NULL AND NOT isnan(_value)")


def _quantile(fraction: float) -> Column:
    """Interpolate between the two values adjacent to the zero-based position ``fraction * (n - 1)``."""
    position = (col("_rows_total") - 1) * fraction
    cumulative_count = col("_rows_running")
    value = col("_value")
    lower = F.min(when(cumulative_count > floor(position), value))
    upper = F.min(when(cumulative_count > ceil(position), value))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position - floor(position))
    )


def _cumulative_frequencies(
    frequencies: DataFrame, by: Sequence[str], max_task_values: int
) -> DataFrame:
    """Add running totals per group, using a plain window unless a group is too large for a single task."""
    keys = [quote_identifier(key) for key in by]
    if (
        not frequencies.groupBy(*keys)
        .agg(count("*").alias("_values"))
        .filter(f"_values > {max_task_values}")
        .isEmpty()
    ):
        return add_running_totals(frequencies, ["_rows", "_sum"], ["_value"], by)
    window = Window.partitionBy(*keys)
    totals = {f"{name}_total": F.sum(name).over(window) for name in ("_rows", "_sum")}
    return frequencies.withColumns(
        {"_rows_running": F.sum("_rows").over(window.orderBy("_value")), **totals}
    )


def describe_numeric(
    df: DataFrame,
    column: str,
    by: Sequence[str] = (),
    max_task_values: int = TASK_VALUES,
) -> DataFrame:
    """Compute ``count``, ``mean``, sample ``std``, ``min``, exact quartiles and ``max`` per group.

    Spark's ``percentile`` collects all distinct values of a group in one task. This counts each distinct
    value instead and derives the quartiles from the cumulative counts. A group with more than
    ``max_task_values`` distinct values is split across tasks, which does not affect the result.
    """
    value_counts = (
        _select_numeric_values(df, column, by)
        .groupBy(*map(quote_identifier, by), "_value")
        .agg(count("*").alias("_rows"))
    )
    return describe_frequencies(
        materialize(value_counts), "_value", "_rows", by, max_task_values
    )


def describe_frequencies(
    value_counts: DataFrame,
    column: str,
    count_column: str,
    by: Sequence[str] = (),
    max_task_values: int = TASK_VALUES,
) -> DataFrame:
    """Like :func:`describe_numeric`, but for a frequency table with positive counts in ``count_column``.

    ``value_counts`` is read twice and should be materialized.
    """
    keys = [quote_identifier(key) for key in by]
    frequencies = _select_numeric_values(
        value_counts, column, [*by, count_column]
    ).select(
        *keys,
        "_value",
        quoted_col(count_column).alias("_rows"),
        (quoted_col(count_column) * col("_value")).alias("_sum"),
    )
    sum_of_squares = "sum(_rows * pow(_value - _sum_total / _rows_total, 2))"
    return (
        _cumulative_frequencies(frequencies, by, max_task_values)
        .groupBy(*keys)
        .agg(
            expr("coalesce(sum(_rows), 0) AS count"),
            expr("sum(_sum) / sum(_rows) AS mean"),
            expr(f"sqrt(try_divide({sum_of_squares}, sum(_rows) - 1)) AS std"),
            expr("min(_value) AS min"),
            *(_quantile(fraction).alias(name) for name, fraction in QUARTILES.items()),
            expr("max(_value) AS max"),
        )
    )


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Count values in ``bins`` equal-width bins between the minimum and maximum, including empty bins.

    Each bin includes its ``lower_edge`` and excludes its ``upper_edge``, except the last, which includes both.
    A single distinct value is centred in a range of width one. If there are no values, the result is empty.
    """
    values = _select_numeric_values(df, column)
    low, high = (
        bound or 0.0 for bound in values.agg(F.min("_value"), F.max("_value")).first()
    )
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = [low + (high - low) * i / bins for i in range(bins)] + [high]
    value = col("_value")
    bin_structs = [
        struct(
            lit(bin_no),
            lit(lower),
            lit(upper),
            count_if(
                (value >= lower) & (value <= upper if bin_no == bins else value < upper)
            ),
        )
        for bin_no, (lower, upper) in enumerate(pairwise(edges), start=1)
    ]
    return (
        values.agg(array(bin_structs).alias("bins"), count("*").alias("total"))
        .filter("total > 0")
        .select(inline("bins"))
        .toDF("bin_no", "lower_edge", "upper_edge", "count")
    )
