"""Convert between epoch seconds and UTC dates or timestamps, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    timestamp_add,
    unix_date,
    when,
)

# Supported year range, limited to what tools with nanosecond timestamps can read.
FIRST_YEAR, LAST_YEAR = 1677, 2262
SECONDS_PER_DAY = 86_400

_MIN_EPOCH_SECONDS = int(datetime(FIRST_YEAR, 1, 1, tzinfo=UTC).timestamp())
_MAX_EPOCH_SECONDS = int(
    datetime(LAST_YEAR, 12, 31, 23, 59, 59, tzinfo=UTC).timestamp()
)


def is_plausible_epoch(epoch_seconds: Column) -> Column:
    """Check whether the time is in the supported year range. Values sent in milliseconds fall outside it."""
    return epoch_seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)


def epoch_to_utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if out of range."""
    epoch_days = floor(epoch_seconds / SECONDS_PER_DAY).cast("int")
    return when(is_plausible_epoch(epoch_seconds), date_from_unix_date(epoch_days))


def epoch_to_utc_timestamp(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ`` in UTC, or null if out of range."""
    unix_epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return when(
        is_plausible_epoch(epoch_seconds),
        timestamp_add("SECOND", epoch_seconds, unix_epoch),
    )


def date_to_epoch(date: Column) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return unix_date(date).cast("bigint") * SECONDS_PER_DAY
