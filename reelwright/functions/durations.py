"""Running times in free text."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract

from reelwright.functions.patterns import text_pattern

# A running time is hours with optional minutes ("1h 42m"), or minutes alone ("102 min").
DURATION = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"

# The common ways to write minutes, used to measure how regular a column is.
MINUTE_FORMS = {
    "strict": r"^\d*\s*minutes\z",
    "loose": r"^\d*\s*m",
}


def minutes(text: Column) -> Column:
    """The first running time in ``text``, in minutes. Text without one gives 0; null stays null."""
    # No match starts inside a number. Saying so keeps the search linear in a long run of digits.
    pattern = text_pattern(rf"(?<!\d)(?:{DURATION})")
    zero = lit("0")
    hours, minutes_after_hours, minutes_alone = (
        concat(zero, regexp_extract(text, pattern, group)).cast("double")
        for group in (1, 2, 3)
    )
    # Only one alternative can match, and the groups of the other are empty and count as zero.
    return hours * 60 + minutes_after_hours + minutes_alone
