"""Infer the narrowest type of each string column from all of its values.

The types form a lattice: a column without values is ``empty``, every integer is a decimal, and ``string``
holds anything. A column is summarized by how many of its values are incompatible with each type. These counts
are additive, so statistics from separate tasks or batches merge in any order and match a single full pass.
Unlike Spark's schema inference, this reports how far a column is from a narrower type, and it accepts only
values that :mod:`reelwright.functions.conversions` can convert.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, regexp_extract, when

from reelwright.functions.conversions import TYPE_PATTERNS, convert, is_blank
from reelwright.functions.names import (
    quote_literal,
    quote_literals,
    quoted_col,
    quote_identifier,
)

# Inferred type names mapped to Spark SQL types, from narrowest to widest.
TYPES = {"boolean": "boolean", "integer": "bigint", "decimal": "double", "date": "date"}
EMPTY, STRING = "empty", "string"

_COUNT_COLUMNS = ("value_count", *(f"not_{name}" for name in TYPES))
_TYPE_PATTERNS = {"boolean": "(?i:true|false)"} | TYPE_PATTERNS


def _as_type(text: Column, name: str) -> Column:
    if name == "boolean":
        return regexp_extract(text, rf"^ *({_TYPE_PATTERNS[name]}) *\z", 1).try_cast(
            "boolean"
        )
    return convert(text, TYPES[name])


def _matches_type_syntax(text: Column, *type_names: str) -> Column:
    return text.rlike(
        rf"^ *(?:{'|'.join(_TYPE_PATTERNS[TYPES[name]] for name in type_names)}) *\z"
    )


def _infer_value_type(text: Column) -> Column:
    """Return the narrowest type of a single value, or null if it is blank.

    A failed cast incurs an exception inside Spark, so a value is cast only if it matches the type's syntax.
    """
    value_type = when(is_blank(text), None).when(
        ~_matches_type_syntax(text, *TYPES), STRING
    )
    for name in TYPES:
        value_type = value_type.when(
            _matches_type_syntax(text, name) & _as_type(text, name).isNotNull(), name
        )
    return value_type.otherwise(STRING)


def compute_type_stats(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return a string column's ``value_count`` and ``not_<type>`` counts of incompatible values per group.

    Surrounding spaces are ignored, and nulls and blank strings are not counted.
    """
    typed_df = df.withColumn("_type", _infer_value_type(quoted_col(column)))
    value_type = col("_type")
    compatible_types = {name: [name] for name in TYPES} | {
        "decimal": ["integer", "decimal"]
    }
    mismatch_counts = (
        count_if(~value_type.isin(compatible_types[name])).alias(f"not_{name}")
        for name in TYPES
    )
    return typed_df.groupBy(*map(quote_identifier, by)).agg(
        count(value_type).alias("value_count"), *mismatch_counts
    )


def compute_column_type_stats(df: DataFrame) -> DataFrame:
    """Run :func:`compute_type_stats` on all string columns in one pass.

    Returns one row per ``column_name``, even if ``df`` is empty.
    """
    columns = [name for name, dtype in df.dtypes if dtype == "string"]
    if not columns:
        raise ValueError("There is no text column to infer a type for.")
    stack_args = ", ".join(
        f"{quote_literal(name)}, {quote_identifier(name)}" for name in columns
    )
    unpivoted_df = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, text)"
    )
    placeholder_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"explode(array({quote_literals(columns)}))", "NULL"
    )
    return compute_type_stats(
        unpivoted_df.union(placeholder_df), "text", ["column_name"]
    )


def merge_type_stats(
    stats_df: DataFrame, by: Sequence[str] = ("column_name",)
) -> DataFrame:
    """Sum partial type statistics for the same columns."""
    return stats_df.groupBy(*map(quote_identifier, by)).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def select_narrowest_types(stats_df: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Add ``inferred_type``: the narrowest type whose fraction of incompatible values is at most ``tolerance``."""
    inferred = when(col("value_count") == 0, EMPTY)
    for name in TYPES:
        inferred = inferred.when(
            col(f"not_{name}") <= tolerance * col("value_count"), name
        )
    leading_cols = stats_df.drop(*_COUNT_COLUMNS[1:]).columns
    return stats_df.select(
        *map(quote_identifier, leading_cols),
        inferred.otherwise(STRING).alias("inferred_type"),
        *_COUNT_COLUMNS[1:],
    )


def infer_types(df: DataFrame, tolerance: float = 0.0) -> dict[str, str]:
    """Return the narrowest type of each string column. Runs one Spark job."""
    return dict(
        select_narrowest_types(compute_column_type_stats(df), tolerance)
        .select("column_name", "inferred_type")
        .collect()
    )


def apply_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert string columns to their inferred types. Blank values and tolerated invalid values become null."""
    return df.withColumns(
        {
            column: _as_type(quoted_col(column), name)
            for column, name in types.items()
            if name in TYPES
        }
    )
