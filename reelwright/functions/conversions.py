"""Type conversions for exported text that are stricter than Spark's built-in casts.

A plain cast would accept "NaN", "1d" or "1995" as numbers or dates, masking misaligned fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import isnull, regexp_extract, trim

INTEGER = r"[+-]?[0-9]+"
PLAIN_DECIMAL = rf"{INTEGER}(?:\.[0-9]+)?"

# Accepted input format for each target type.
TYPE_PATTERNS = {
    "bigint": INTEGER,
    "double": rf"{PLAIN_DECIMAL}(?:[eE]{INTEGER})?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def convert(text: Column, type_name: str) -> Column:
    """Trim spaces from ``text`` and cast it to a type in ``TYPE_PATTERNS``; return null if it is invalid."""
    return regexp_extract(text, rf"^ *({TYPE_PATTERNS[type_name]}) *\z", 1).try_cast(
        type_name
    )


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only spaces. Never returns null."""
    return isnull(text) | (trim(text) == "")
