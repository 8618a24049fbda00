"""Dollar amounts in free text. Other currencies are not converted."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

from reelwright.functions.patterns import text_pattern

# The written forms of an amount ("$21.5 million", "$1,234,567"), the part of a range before its
# last bound ("$5–" in "$5–7 million") and a citation mark ("[3]").
MONEY_FORMS = {
    "word": r"\$\s*\d++\.?\d*\s*[mb]illi?on",
    "grouped": r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)",
}
RANGE_START = r"\$.*[-—–](?![a-z])"
CITATION = r"\[\d+\]\s*"


def last_bound(text: Column) -> Column:
    """Reduce a range of amounts to its last bound.

    The cut reaches the last dash of the line, so a later range of years takes the amount with it.
    """
    # Only a line's first dollar sign can start a match. Saying so keeps the search linear.
    return regexp_replace(text, text_pattern(rf"(?m)^([^$\n]*+){RANGE_START}"), r"$1\$")


def without_citations(text: Column) -> Column:
    """Remove numbered citation marks and the white space after them."""
    return regexp_replace(text, text_pattern(CITATION), "")


def dollars(amount: Column) -> Column:
    """The value of text that is exactly one of ``MONEY_FORMS``.

    A dot is always a decimal point: "$1.234" is 1.234, and "$1.234.567" is null.
    """
    number = regexp_replace(amount, "[^0-9.]", "").try_cast("double")
    unit = when(amount.ilike("%m%"), 1e6).when(amount.ilike("%b%"), 1e9).otherwise(1.0)
    return number * unit
