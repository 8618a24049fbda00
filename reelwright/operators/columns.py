"""Select, rename and fill columns by their exact names.

Spark resolves names case-insensitively, so ``df.drop("Budget")`` also drops ``budget``. Scraped
tables do contain such pairs, so the select, drop and rename operators here are case-sensitive.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, nvl, when

from reelwright.functions.names import quoted_col, quote_identifier

MAX_NULL_RATIO = 0.9


def _require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = set(names) - set(df.columns)
    if missing:
        raise KeyError(f"No such columns: {sorted(missing)}")


def rename_by_position(df: DataFrame) -> DataFrame:
    """Rename the columns to ``_0``, ``_1`` and so on, which are safe in any expression."""
    return df.toDF(*(f"_{index}" for index in range(len(df.columns))))


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns, in the order given."""
    _require_columns(df, names)
    columns = df.columns
    if all(map(str.isidentifier, names)) and len(set(map(str.lower, columns))) == len(
        columns
    ):
        return df.selectExpr(*map(quote_identifier, names))
    return (
        rename_by_position(df)
        .selectExpr(*(f"_{columns.index(name)}" for name in names))
        .toDF(*names)
    )


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns."""
    _require_columns(df, names)
    return select_columns(df, [name for name in df.columns if name not in names])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns all at once, so that two may swap names."""
    _require_columns(df, mapping)
    return df.toDF(*(mapping.get(name, name) for name in df.columns)) if mapping else df


def discover_columns(values: DataFrame) -> list:
    """Return the sorted distinct values of a single-column DataFrame, for use as pivot columns.

    This collects only one value per column of the wide table, regardless of its row count.
    """
    return sorted(row[0] for row in values.distinct().collect())


def is_dense(
    null_count: Column | int,
    row_count: Column | int,
    max_null_ratio: float = MAX_NULL_RATIO,
) -> Column | bool:
    """Return whether the null ratio is strictly below ``max_null_ratio``, using exact integer arithmetic."""
    ratio = Fraction(str(max_null_ratio))
    return null_count * ratio.denominator < row_count * ratio.numerator


def non_null_counts(names: Sequence[str]) -> Column:
    """Build an aggregate array of the row count followed by each column's non-null count."""
    return expr(
        f"array(count(1){''.join(f', count({quote_identifier(name)})' for name in names)})"
    )


def find_sparse_columns(
    names: Sequence[str], counts: Sequence[int], max_null_ratio: float = MAX_NULL_RATIO
) -> list[str]:
    """Return the columns in ``names`` that are not dense, given the result of :func:`non_null_counts`."""
    row_count, *column_counts = counts
    return [
        name
        for name, count in zip(names, column_counts, strict=True)
        if not is_dense(row_count - count, row_count, max_null_ratio)
    ]


def drop_sparse_columns(
    df: DataFrame, max_null_ratio: float = MAX_NULL_RATIO, but: Collection[str] = ()
) -> DataFrame:
    """Drop columns with a null ratio of at least ``max_null_ratio``, except those in ``but``. Runs one job."""
    names_by_alias = {
        f"_{index}": name for index, name in enumerate(df.columns) if name not in but
    }
    counts = (
        rename_by_position(df).select(non_null_counts(list(names_by_alias))).first()[0]
    )
    return drop_columns(
        df, find_sparse_columns(list(names_by_alias.values()), counts, max_null_ratio)
    )


def fill_zero_from(df: DataFrame, primary: str, fallback: str) -> DataFrame:
    """Replace zeros (unknown values) in ``primary`` with ``fallback``, then drop ``fallback``.

    Unlike ``coalesce``, nulls stay null, and a zero is replaced even if the fallback is null.
    """
    value = quoted_col(primary)
    return df.withColumn(
        primary, when(value == 0, quoted_col(fallback)).otherwise(value)
    ).drop(fallback)


def fill_nulls(
    df: DataFrame, value: float | str | bool, names: Sequence[str]
) -> DataFrame:
    """Replace nulls with ``value`` in the named columns only."""
    fill_value = lit(value)
    return df.withColumns(
        {name: nvl(quote_identifier(name), fill_value) for name in names}
    )
