"""Parse calendar dates from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    find_in_set,
    length,
    lit,
    overlay,
    substring,
    when,
)

from reelwright.functions.times import FIRST_YEAR, LAST_YEAR

# English month names, and the supported date formats from most to least precise:
# "July 11, 1990", "1990-07-11", "July 1990" and "1990". The first two do not match days below 10.
MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
DATE_PATTERNS = (
    rf"(?:{MONTHS})\s[123]\d,\s\d{{4}}",
    r"\d{4}.[01]\d.[123]\d",
    rf"(?:{MONTHS})\s\d{{4}}",
    r"\d{4}",
)

_MONTH_ABBREVIATIONS = ",".join(month[:3] for month in MONTHS.split("|"))


def detect_date_format(date_text: Column) -> Column:
    """Return the 1-based index of the text's format in ``DATE_PATTERNS``. The text must fully match one pattern."""
    starts_with_digit = date_text < "A"
    return (
        when(length(date_text) == 4, 4)
        .when(starts_with_digit, 2)
        .when(date_text.contains(","), 1)
        .when(date_text.isNotNull(), 3)
    )


def parse_date(date_text: Column) -> Column:
    """Parse a date from text that fully matches one of ``DATE_PATTERNS``.

    A missing month or day defaults to 1. Invalid dates and out-of-range years return null.
    """
    starts_with_digit = date_text < "A"
    year = substring(date_text, when(starts_with_digit, 1).otherwise(-4), 4)
    month_no = find_in_set(substring(date_text, 1, 3), lit(_MONTH_ABBREVIATIONS))
    month_and_day = (
        when(length(date_text) == 4, "1")
        .when(starts_with_digit, overlay(substring(date_text, 6, 5), lit("-"), 3))
        .when(
            date_text.contains(","),
            concat_ws("-", month_no, substring(date_text, -8, 2)),
        )
        .otherwise(month_no.cast("string"))
    )
    year_in_range = year.between(str(FIRST_YEAR), str(LAST_YEAR))
    return when(year_in_range, concat_ws("-", year, month_and_day).try_cast("date"))
