"""Tests for the as-of join against a brute-force comparison of every event with every version."""

import pytest
from pyspark.sql.functions import col

from reelwright.operators.temporal import as_of_join
from tests.support import make_df, physical_plan, rows, shuffled_rows

# Key 1 has 40 versions with some gaps, key 2 has one unbounded version, and key 3 has one bounded version.
VERSIONS = [
    (1, n + 1, 3 * n if n else None, 3 * n + 2 + n % 2 if n < 39 else None)
    for n in range(40)
]
VERSIONS += [(2, 1, None, None), (3, 1, 10, 20), (None, 1, None, None)]


@pytest.fixture
def versions(spark):
    return make_df(
        spark,
        "film bigint, version_no int, valid_from bigint, valid_to bigint",
        VERSIONS,
    )


def version_as_of(film, ts):
    if film is None or ts is None:
        return None
    matches = (
        v
        for v in VERSIONS
        if v[0] == film and (v[2] is None or v[2] <= ts) and (v[3] is None or ts < v[3])
    )
    return next((version_no for _, version_no, *_ in matches), None)


@pytest.mark.parametrize(("fan_out", "joins"), [(3, 4), (16, 2), (40, 1)])
def test_as_of_join_returns_version_valid_at_event_time(
    spark, versions, fan_out, joins
):
    events = [
        (film, ts) for film in (None, 1, 1, 2, 3, 4) for ts in (None, *range(-2, 125))
    ]
    joined = as_of_join(
        make_df(spark, "film int, moment bigint", events),
        versions,
        "film",
        col("moment"),
        fan_out,
    )
    expected = [
        (film, ts, film in (1, 2, 3), version_as_of(film, ts)) for film, ts in events
    ]
    actual = rows(joined.select("film", "moment", "is_known", "version.version_no"))
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert physical_plan(joined).count("Join") == joins


def test_events_are_not_shuffled_when_version_table_is_small(spark, versions):
    events_df = spark.range(100_000).selectExpr("1L AS film", "id % 130 AS moment")
    assert (
        shuffled_rows(
            spark, lambda: as_of_join(events_df, versions, "film", col("moment"))
        )
        < 100
    )
