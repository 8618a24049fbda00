"""Column profiling. Each profile takes a single pass, regardless of the number of columns."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    to_json,
)

from reelwright.functions.names import (
    quote_literal,
    quote_literals,
    quoted_col,
    quote_identifier,
)
from reelwright.functions.patterns import matches_any
from reelwright.operators.columns import non_null_counts, fill_nulls
from reelwright.operators.filters import filter_not_null


def _explode_by_name(summary: DataFrame, names: Sequence[str]) -> DataFrame:
    """Explode a one-row summary into one row per column name, with the name's zero-based ``index``."""
    return summary.selectExpr(
        "*", f"posexplode(array({quote_literals(names)})) AS (index, column_name)"
    )


def row_counts(
    stages: Mapping[str, DataFrame], tallies: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the ``stage`` and ``row_count`` of each named DataFrame.

    For a pre-aggregated stage, ``tallies`` names the count column to sum instead of counting rows.
    """
    sum_exprs = {
        stage: f"coalesce(sum({quote_identifier(column)}), 0)"
        for stage, column in (tallies or {}).items()
    }
    counts = (
        df.selectExpr(
            f"{quote_literal(stage)} AS stage",
            f"{sum_exprs.get(stage, 'count(1)')} AS row_count",
        )
        for stage, df in stages.items()
    )
    return reduce(DataFrame.union, counts)


def schema_profile(df: DataFrame) -> DataFrame:
    """Return each column's one-based ``column_no``, name, ``data_type``, and null and non-null counts."""
    types = F.expr(f"array({quote_literals(dtype for _, dtype in df.dtypes)}) AS types")
    summary = df.select(non_null_counts(df.columns).alias("counts"), types)
    return _explode_by_name(summary, df.columns).selectExpr(
        "index + 1 AS column_no",
        "column_name",
        "types[index] AS data_type",
        "counts[0] - counts[index + 1] AS null_count",
        "counts[index + 1] AS filled_count",
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return the ``column_name``, ``null_count`` and ``filled_count`` of each column."""
    return schema_profile(df).select("column_name", "null_count", "filled_count")


def constant_columns(df: DataFrame) -> DataFrame:
    """Return ``is_constant`` and ``all_null`` flags for each column, treating null as a distinct value.

    Comparing each column's min and max needs no shuffle, unlike a distinct count.
    """
    comparable_exprs = [
        (
            f"to_json({quote_identifier(name)})"
            if "variant" in dtype or "map<" in dtype
            else quote_identifier(name)
        )
        for name, dtype in df.dtypes
    ]
    min_equals_max = ", ".join(
        f"min({expr}) = max({expr})" for expr in comparable_exprs
    )
    summary = df.select(
        non_null_counts(df.columns).alias("counts"),
        F.expr(f"array({min_equals_max}) AS alike"),
    )
    all_null = "counts[0] > 0 AND counts[index + 1] = 0"
    has_single_value = (
        "counts[0] > 0 AND counts[index + 1] = counts[0] AND alike[index]"
    )
    return _explode_by_name(summary, df.columns).selectExpr(
        "column_name",
        f"({all_null}) OR ({has_single_value}) AS is_constant",
        f"{all_null} AS all_null",
    )


def value_counts(
    df: DataFrame,
    column: str,
    dropna: bool = True,
    by: Sequence[str] = (),
    sort: bool = True,
) -> DataFrame:
    """Return the ``count`` of each value per group, most frequent first unless ``sort`` is false."""
    keys = [quote_identifier(key) for key in by]
    value_col = quote_identifier(column)
    counts = (
        (filter_not_null(df, column) if dropna else df)
        .groupBy(*keys, value_col)
        .count()
    )
    return counts.orderBy(*keys, desc("count"), value_col) if sort else counts


def mixed_value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``count`` of each variant value, serialized as JSON, including nulls.

    A string is distinct from a list containing that string, and list order is significant.
    """
    json_df = df.withColumn(column, to_json(quoted_col(column)))
    return value_counts(json_df, column, dropna=False, by=by)


def pattern_coverage(
    df: DataFrame, patterns: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Count the values in each string column that match each of its named patterns, ignoring case.

    Returns one row per ``column_name`` and ``form`` (the pattern name), with ``value_count`` and ``match_count``.
    """
    pattern_stats = [
        struct(
            lit(column),
            lit(pattern_name),
            count(quoted_col(column)),
            count_if(matches_any(quoted_col(column), [pattern])),
        )
        for column, column_patterns in patterns.items()
        for pattern_name, pattern in column_patterns.items()
    ]
    coverage = df.agg(array(pattern_stats).alias("cells")).select(inline("cells"))
    return coverage.toDF("column_name", "form", "value_count", "match_count")


def compare_pairs(
    df: DataFrame,
    x: str,
    y: str,
    fill: float | None = None,
    x_below: float | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``count`` of each pair of values, as weighted points for a scatter plot.

    The ``x_below`` filter runs before nulls are replaced by ``fill``, so it excludes rows with a null ``x``.
    """
    if x_below is not None:
        df = df.filter(quoted_col(x) < x_below)
    if fill is not None:
        df = fill_nulls(df, fill, [x, y])
    return df.groupBy(*map(quote_identifier, (*by, x, y))).count()
