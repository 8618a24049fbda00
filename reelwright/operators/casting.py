"""Cast string columns to their target types and report values that fail to cast.

``types`` maps column names to ``bigint``, ``double`` or ``date``. Blank strings are treated as null,
which is a failure only in ``required`` columns.
"""

import operator
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    format_string,
    inline,
    isnotnull,
    lit,
    raise_error,
    struct,
    when,
)

from reelwright.functions.conversions import convert, is_blank
from reelwright.functions.names import quoted_col
from reelwright.functions.times import epoch_to_utc_timestamp
from reelwright.operators.columns import fill_nulls


def _is_castable(column: str, dtype: str, required: bool) -> Column:
    text = quoted_col(column)
    has_value = isnotnull(convert(text, dtype))
    return has_value if required else has_value | is_blank(text)


def all_castable(types: Mapping[str, str], required: Collection[str] = ()) -> Column:
    """Return whether every column in ``types`` can be cast for a row. The result is never null."""
    return reduce(
        operator.and_,
        (_is_castable(c, dtype, c in required) for c, dtype in types.items()),
    )


def find_cast_failures(
    df: DataFrame,
    types: Mapping[str, str],
    required: Collection[str] = (),
    ids: Sequence[str] = (),
) -> DataFrame:
    """Return one row per failed cast, with ``ids``, ``column_name``, ``raw_value`` and ``reason``."""
    failures = [
        when(
            ~_is_castable(column, dtype, column in required),
            struct(
                lit(column).alias("column_name"), quoted_col(column).alias("raw_value")
            ),
        )
        for column, dtype in types.items()
    ]
    reason = when(is_blank(col("raw_value")), "missing").otherwise("malformed")
    return df.select(*ids, inline(array_compact(array(failures)))).withColumn(
        "reason", reason
    )


def cast_lenient(
    df: DataFrame, types: Mapping[str, str], default: Any = None
) -> DataFrame:
    """Cast columns, replacing blank or malformed values with ``default``."""
    typed = df.withColumns(
        {column: convert(quoted_col(column), dtype) for column, dtype in types.items()}
    )
    return typed if default is None else fill_nulls(typed, default, list(types))


def cast_strict(
    df: DataFrame, types: Mapping[str, str], required: Collection[str] = ()
) -> DataFrame:
    """Cast columns; a value that cannot be cast fails any job that reads its column."""

    def cast_or_raise(column: str, dtype: str) -> Column:
        text = quoted_col(column)
        error_message = format_string(
            "Column %s holds no %s: %s", lit(column), lit(dtype), text
        )
        can_cast = _is_castable(column, dtype, column in required)
        return when(can_cast, convert(text, dtype)).otherwise(
            raise_error(error_message)
        )

    return df.withColumns(
        {column: cast_or_raise(column, dtype) for column, dtype in types.items()}
    )


def cast_date(df: DataFrame, column: str) -> DataFrame:
    """Strictly cast yyyy-MM-dd strings to dates; blank strings become null."""
    return cast_strict(df, {column: "date"})


def to_flag(df: DataFrame, column: str, true_value: str = "True") -> DataFrame:
    """Convert a column to a non-null boolean that is true only where it equals ``true_value``."""
    return df.withColumn(column, quoted_col(column).eqNullSafe(true_value))


def epoch_to_timestamp(
    df: DataFrame, column: str, into: str | None = None
) -> DataFrame:
    """Convert epoch seconds to UTC wall-clock timestamps, in place or as the new column ``into``."""
    return df.withColumn(into or column, epoch_to_utc_timestamp(quoted_col(column)))
