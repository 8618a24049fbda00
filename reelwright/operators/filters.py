"""Row filters for finding and removing bad data. Each documents its null handling."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from reelwright.functions.cells import cell_type
from reelwright.functions.names import quoted_col
from reelwright.functions.patterns import matches_any


def is_true(predicate: Column) -> Column:
    """Return ``predicate`` with null treated as false."""
    return predicate.eqNullSafe(True)


def drop_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Drop rows where ``predicate`` is true; rows where it is null are kept."""
    return df.filter(~is_true(predicate))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` is not null."""
    return df.filter(quoted_col(column).isNotNull())


def is_missing(column: str, blank: bool = False) -> Column:
    """Return whether ``column`` is null or, if ``blank`` is set, an empty string. Whitespace is not missing."""
    value = quoted_col(column)
    return value.isNull() | (value == "") if blank else value.isNull()


def filter_missing(df: DataFrame, column: str, blank: bool = False) -> DataFrame:
    """Keep rows where :func:`is_missing` is true."""
    return df.filter(is_missing(column, blank))


def filter_outside_domain(
    df: DataFrame, column: str, allowed: Sequence[Any]
) -> DataFrame:
    """Keep rows where ``column`` is null or not in ``allowed``."""
    return drop_where(df, quoted_col(column).isin(*allowed))


def keep_equal_and_drop(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Keep rows where ``column`` equals ``value``, then drop the now-constant column."""
    return df.filter(quoted_col(column) == value).drop(column)


def filter_non_string(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where the variant ``column`` is neither a string nor null."""
    return df.filter(~cell_type(quoted_col(column)).isin("string", "null"))


def filter_unmatched(df: DataFrame, column: str, patterns: Iterable[str]) -> DataFrame:
    """Keep rows where ``column`` is not null and matches none of ``patterns``, ignoring case."""
    return df.filter(~matches_any(quoted_col(column), patterns))


def filter_disagreement(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Keep rows where the two columns differ or at least one of them is null."""
    return drop_where(df, quoted_col(left_col) == quoted_col(right_col))


def within_bounds(
    above: Mapping[str, Any] | None = None, below: Mapping[str, Any] | None = None
) -> Column:
    """Return whether every named column is strictly above or below its bound. Nulls are out of bounds."""
    conditions = [quoted_col(column) > bound for column, bound in (above or {}).items()]
    conditions += [
        quoted_col(column) < bound for column, bound in (below or {}).items()
    ]
    return is_true(reduce(operator.and_, conditions, lit(True)))


def filter_bounds(
    df: DataFrame,
    above: Mapping[str, Any] | None = None,
    below: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Keep rows where :func:`within_bounds` is true."""
    return df.filter(within_bounds(above, below))
