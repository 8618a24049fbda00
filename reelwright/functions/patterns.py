"""Regex helpers for scraped text, which often contains non-breaking spaces and unusual line terminators."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_substr

_UNICODE_CLASSES = {r"\s": r"\p{IsWhite_Space}", r"\S": r"\P{IsWhite_Space}"}


def to_spark_regex(pattern: str, ignore_case: bool = False) -> str:
    r"""Adapt ``pattern`` for Spark so ``\s`` matches any Unicode whitespace and ``.`` matches anything but LF.

    Java's Unicode flag is unsuitable because it would also make ``\d`` match digits that cannot be cast.
    """
    unicode_pattern = re.sub(
        r"\\.", lambda match: _UNICODE_CLASSES.get(match[0], match[0]), pattern
    )
    return ("(?di)" if ignore_case else "(?d)") + unicode_pattern


def _combine_patterns(patterns: Iterable[str], ignore_case: bool) -> str:
    return to_spark_regex(
        "|".join(f"(?:{pattern})" for pattern in patterns), ignore_case
    )


def matches_any(
    text: Column, patterns: Iterable[str], ignore_case: bool = True
) -> Column:
    """Check whether any of ``patterns`` matches anywhere in ``text``."""
    return text.rlike(_combine_patterns(patterns, ignore_case))


def extract_first_match(
    text: Column, patterns: Iterable[str], ignore_case: bool = False
) -> Column:
    """Return the leftmost match of any pattern, or null if none matches. Ties are broken by pattern order."""
    return regexp_substr(text, lit(_combine_patterns(patterns, ignore_case)))
