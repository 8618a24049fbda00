"""Clean free-text columns and parse them into numbers and dates.

Inputs may be string or variant columns. Unless stated otherwise, the result replaces the input
column and is renamed to ``into`` if given.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import VariantType

from reelwright.functions.cells import flatten_cell_text, prose
from reelwright.functions.dates import DATE_PATTERNS, parse_date, detect_date_format
from reelwright.functions.durations import parse_duration_minutes
from reelwright.functions.money import (
    MONEY_PATTERNS,
    parse_dollars,
    strip_range_start,
    without_citations,
)
from reelwright.functions.names import quoted_col
from reelwright.functions.patterns import extract_first_match, matches_any


def _as_text(
    df: DataFrame,
    column: str,
    variant_to_text: Callable[[Column], Column] = flatten_cell_text,
) -> Column:
    is_variant = isinstance(df.schema[column].dataType, VariantType)
    return variant_to_text(quoted_col(column)) if is_variant else quoted_col(column)


def _replace_column(
    df: DataFrame, column: str, value: Column, into: str | None
) -> DataFrame:
    # Adding "budget" and then dropping "Budget" would drop both, so replace first and rename after.
    replaced = df.withColumn(column, value)
    return replaced.withColumnRenamed(column, into) if into else replaced


def extract_id(
    df: DataFrame, source: str | Column, pattern: str, into: str
) -> DataFrame:
    """Add the column ``into`` with the first case-sensitive match of ``pattern``, or null if there is none."""
    text = quoted_col(source) if isinstance(source, str) else source
    return df.withColumn(into, extract_first_match(text, [pattern]))


def flatten_text(
    df: DataFrame, columns: Sequence[str], separator: str = " "
) -> DataFrame:
    """Concatenate list cells into one string. Strings are unchanged and numbers are cast to strings."""
    flatten_cell = partial(flatten_cell_text, separator=separator)
    return df.withColumns(
        {column: _as_text(df, column, flatten_cell) for column in columns}
    )


def flag_patterns(df: DataFrame, column: str, patterns: Mapping[str, str]) -> DataFrame:
    """Add one boolean column per named pattern, indicating a case-insensitive match."""
    text = quoted_col(column)
    return df.withColumns(
        {name: matches_any(text, [pattern]) for name, pattern in patterns.items()}
    )


def collapse_ranges(df: DataFrame, column: str) -> DataFrame:
    """Replace dollar ranges in a string column with their end value."""
    return df.withColumn(column, strip_range_start(quoted_col(column)))


def strip_citations(df: DataFrame, column: str) -> DataFrame:
    """Remove citation markers such as "[3]" from a string column."""
    return df.withColumn(column, without_citations(quoted_col(column)))


def extract_forms(
    df: DataFrame, column: str, forms: Iterable[str], ignore_case: bool = False
) -> DataFrame:
    """Replace a string column with the leftmost match of any pattern in ``forms``, or null if none matches."""
    return df.withColumn(
        column, extract_first_match(quoted_col(column), forms, ignore_case)
    )


def normalize_money(
    df: DataFrame, column: str, into: str | None = None, citations: bool = False
) -> DataFrame:
    """Parse text such as "$5-7 million" into dollars, or null if it contains no dollar amount.

    With ``citations``, citation markers are removed first so that amounts like "$12[3] million" parse correctly.
    """
    text = strip_range_start(_as_text(df, column))
    if citations:
        text = without_citations(text)
    df = df.withColumn(
        column, extract_first_match(text, MONEY_PATTERNS.values(), ignore_case=True)
    )
    return _replace_column(df, column, parse_dollars(quoted_col(column)), into)


def normalize_dates(
    df: DataFrame, column: str, into: str | None = None, form_into: str | None = None
) -> DataFrame:
    """Parse the first date in the text, giving null if there is none.

    ``form_into`` adds a column with the number of the matched format, which indicates the date's precision.
    """
    df = df.withColumn(
        column, extract_first_match(_as_text(df, column, prose), DATE_PATTERNS)
    )
    if form_into:
        df = df.withColumn(form_into, detect_date_format(quoted_col(column)))
    return _replace_column(df, column, parse_date(quoted_col(column)), into)


def normalize_duration(
    df: DataFrame, column: str, into: str | None = None
) -> DataFrame:
    """Parse text such as "1h 42m" into minutes. Text that contains no duration gives 0, not null."""
    return _replace_column(
        df, column, parse_duration_minutes(_as_text(df, column)), into
    )
