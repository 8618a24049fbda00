"""SQL quoting for data-derived names and keys, which may contain dots, spaces, quotes or backticks.

Throughout the library, per-column and per-key expressions are built as SQL strings so that a single
JVM call replaces hundreds.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Return the column called ``name`` without interpreting dots as struct field access."""
    return col(quote_identifier(name))


def quote_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaping ``{`` to prevent Spark's ``${variable}`` substitution."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def quote_literals(values: Iterable[str]) -> str:
    """Format ``values`` as comma-separated SQL string literals."""
    return ", ".join(map(quote_literal, values))
