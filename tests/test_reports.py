"""Tests for report queries on a small dataset, checked against hand-calculated results."""

import json
from datetime import date

import pytest

from reelwright.queries import catalog, matching, ratings
from tests.support import catalog_row, page, rows, write_data_folder

DAY = 86_400
FEBRUARY = date(1970, 2, 1)
APRIL = date(1970, 4, 1)

PAGES = [
    page(1, **{"Running time": "90 minutes", "Budget": "$10,000"}),
    page(1),
    page(
        2,
        **{"Directed by": ["Ana Example", "Bo Example"], "Running time": "100 minutes"},
    ),
    page(3, **{"Release date": "2000"}),
    page(4),
    page(5),
]
CATALOG = [
    catalog_row(1),
    catalog_row(1, revenue="5000"),
    catalog_row(2, runtime="104"),
    catalog_row(3, release_date="1950-01-01"),
    catalog_row(4, adult="True"),
    catalog_row(6),
    {"adult": "False", "id": "7", "overview": "First line"},
    {
        "adult": "second line",
        "belongs_to_collection": "2.5",
        "popularity": "Torn",
        "release_date": "12",
    },
]
RATINGS = [
    *((user, 1, 4.0, 0, FEBRUARY) for user in range(112)),
    *((user, 1, 1.0, 28 * DAY, FEBRUARY) for user in range(20)),
    *((user, 1, 5.0, 29 * DAY, FEBRUARY) for user in range(20)),
    (1, 2, 2.0, 0, FEBRUARY),
    (1, 2, 2.0, 0, APRIL),
    (2, 2, 2.75, 59 * DAY, APRIL),
    (None, 2, 5.0, None, APRIL),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("reports"),
        infoboxes=enumerate(map(json.dumps, PAGES)),
        film_catalog=[{"pos": 10 * index, **row} for index, row in enumerate(CATALOG)],
        ratings=RATINGS,
    )


def test_delivery_audit(spark, folder):
    assert rows(ratings.delivery_audit(spark, folder)) == [
        (FEBRUARY, 153, 0, 0, 0, 0),
        (APRIL, 3, 1, 1, 1, 1),
    ]


def test_join_coverage(spark, folder):
    assert rows(matching.join_coverage(spark, folder)) == [
        ("tt0000001", 2, 2, 2, 2, "loaded"),
        ("tt0000002", 1, 1, 1, 1, "loaded"),
        ("tt0000003", 1, 1, 1, 0, "bad_match"),
        ("tt0000004", 1, 1, 0, 0, "removed_from_catalog"),
        ("tt0000005", 1, 0, 0, 0, "not_in_catalog"),
        ("tt0000006", 0, 1, 1, 0, "no_infobox"),
    ]


def test_rating_burst_must_exceed_five_times_trailing_28_day_mean(spark, folder):
    assert rows(ratings.rating_bursts(spark, folder)) == [
        (1, date(1970, 1, 1), 112, 4.0, 0),
        (1, date(1970, 1, 30), 20, 5.0, 20),
    ]


def test_source_agreement(spark, folder):
    assert rows(matching.source_agreement(spark, folder)) == [
        ("budget", 2, 0, 2, 9_000, None),
        ("revenue", 0, 0, 0, None, None),
        ("runtime", 3, 2, 0, 0, pytest.approx(1)),
    ]


def test_repairs_record_split_across_rows(spark, folder):
    repaired_df = catalog.mend_torn_catalog_rows(spark, folder)
    actual = rows(
        repaired_df.select(
            "pos", "tail_pos", "id", "overview", "popularity", "title", "vote_count"
        )
    )
    assert actual == [(60, 70, "7", "First line\nsecond line", "2.5", "Torn", "12")]
