"""Tests that each model beats a simple baseline on unseen rows and handles limited training data."""

from collections import defaultdict

import numpy as np
import pytest

from reelwright.models.catalog_gaps import estimate_revenue, predict_genres
from reelwright.models.match_scores import score_matches
from reelwright.plans.catalog import clean_catalog
from reelwright.queries.inputs import read_matches
from tests.support import catalog_row, make_raw_df, rows


@pytest.fixture(scope="module")
def generated(data_folders):
    return data_folders["generated"]


def catalog(spark, *row_overrides):
    raw_rows = [
        {"pos": pos, **catalog_row(pos, **overrides)}
        for pos, overrides in enumerate(row_overrides)
    ]
    return clean_catalog(make_raw_df(spark, "film_catalog", raw_rows))


def test_revenue_model_fits_on_training_rows_only(spark):
    other_films = {"revenue": "9e9", "release_date": "2012-01-01"}, {
        "revenue": "0",
        "budget": "-5",
    }
    films = catalog(
        spark,
        {"release_date": None},
        *other_films,
        {"revenue": None, "popularity": "1e999"},
    )
    actual = rows(estimate_revenue(films).drop("pos", "revenue"))
    assert actual == [
        (split, pytest.approx(3000))
        for split in ("holdout", "train", "unknown", "unknown")
    ]
    assert [row[3] for row in rows(estimate_revenue(catalog(spark, *other_films)))] == [
        1000,
        1,
    ]


def test_revenue_model_handles_constant_features(spark):
    actual = rows(
        estimate_revenue(catalog(spark, {"revenue": "100"}, {"revenue": "10000"}))
    )
    assert [row[3] for row in actual] == pytest.approx([1000, 1000])


def test_genre_model_fits_on_untruncated_training_overviews_only(spark):
    padding = "and " * 10_000
    films = catalog(
        spark,
        {"overview": padding + "ships", "genres": "[{'name': 'Sea'}, {'name': 'War'}]"},
        {"overview": padding + "horses", "genres": "[{'name': 'Western'}]"},
        {
            "overview": "Ships!",
            "genres": "[{'name': 'Space'}]",
            "release_date": "2020-01-01",
        },
        {"overview": padding + "HORSES", "genres": "[]"},
        {"overview": "  "},
    )
    unseen_rows = rows(predict_genres(films))[2:]
    assert unseen_rows == [
        (2, "holdout", "Space", "Sea"),
        (3, "unknown", None, "Western"),
    ]
    assert rows(predict_genres(films.where("pos = 2"))) == [
        (2, "holdout", "Space", None)
    ]


def test_genre_model_handles_many_classes_and_large_vocabulary(spark):
    def make_overview(genre):
        return " ".join(f"g{genre}w{word}" for word in range(400))

    training_rows = [
        {"overview": make_overview(genre), "genres": f"[{{'name': 'G{genre}'}}]"}
        for genre in range(200)
    ]
    films = catalog(
        spark, *training_rows, *({"overview": f"g{genre}w399"} for genre in range(200))
    )
    assert [row[3] for row in rows(predict_genres(films))] == [
        f"G{genre}" for genre in range(200)
    ] * 2


def test_genre_with_high_prior_can_be_predicted_without_matching_words(spark):
    dramas = [{"overview": "love", "genres": "[{'name': 'Drama'}]"}] * 9
    western = {"overview": "horses " * 8 + "mesa", "genres": "[{'name': 'Western'}]"}
    films = catalog(
        spark,
        *dramas,
        western,
        *({"overview": text, "genres": "[]"} for text in ("mesa", "mesa mesa")),
    )
    # The prior odds are 9:1 for Drama, and each "mesa" has a likelihood ratio of 13:3 for Western.
    assert [row[3] for row in rows(predict_genres(films))[-2:]] == ["Drama", "Western"]


def test_match_scores_detect_injected_same_year_mismatches(spark, generated):
    matches = read_matches(spark, generated)
    pairs = sorted(
        matches.where("NOT bad_match").toArrow().to_pylist(),
        key=lambda pair: pair["catalog_pos"],
    )
    by_year = defaultdict(list)
    injected_positions = set()
    for pair in pairs:
        by_year[
            pair["release_date_kaggle"] and pair["release_date_kaggle"].year
        ].append(dict(pair))
    for pair in pairs[::12]:
        same_year_films = by_year[
            pair["release_date_kaggle"] and pair["release_date_kaggle"].year
        ]
        if other := next(
            (
                film
                for film in reversed(same_year_films)
                if film["imdb_id"] != pair["imdb_id"]
            ),
            None,
        ):
            pair.update(
                {
                    name: other[name]
                    for name in ("title_kaggle", "runtime", "budget_kaggle", "revenue")
                }
            )
            injected_positions.add(pair["catalog_pos"])
    scores = score_matches(spark.createDataFrame(pairs, matches.schema)).toPandas()
    is_injected = scores.catalog_pos.isin(injected_positions)
    assert (scores.mismatch_probability[is_injected] > 0.5).mean() > 0.7
    assert (scores.mismatch_probability[~is_injected] > 0.5).mean() < 0.03
