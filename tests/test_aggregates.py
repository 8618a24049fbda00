"""Tests for ordering, statistics, profiling and pivots, checked against NumPy and plain Python."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc, parse_json, rand

from reelwright.operators import ordering, pivots, profile
from reelwright.operators.statistics import describe_numeric, histogram
from reelwright.queries.ratings import pivot_observed_ratings
from reelwright.session import override_settings
from tests.support import make_df, capture_write_plans, rows, run_sql, to_tuples

NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_numbers_df(spark, values):
    return make_df(spark, "x double", [(value,) for value in values])


def test_previews_have_consecutive_row_numbers(spark):
    df = spark.range(0, 70, 7, numPartitions=3).orderBy(rand(1))
    assert rows(ordering.head(df, "id", 2)) == [(0, 0), (1, 7)]
    assert rows(ordering.slice_rows(df, "id", 8, 12)) == [(8, 56), (9, 63)]
    assert rows(ordering.slice_rows(df, "id", 10, 12)) == []
    assert rows(ordering.tail(df, "id", 2)) == [(8, 56), (9, 63)]
    assert rows(ordering.tail(df.filter("id < 8"), "id")) == [(0, 0), (1, 7)]


def test_ranks_are_consecutive_across_range_partitions(spark):
    df = spark.range(900).selectExpr(
        "id", "CASE WHEN id < 700 THEN 'hot' WHEN id < 890 THEN 'b' END AS g"
    )
    with override_settings(spark, NO_COALESCE):
        ranked = rows(
            ordering.rank_rows(df, [desc("id")], "rank", by=["g"]).select("id", "rank")
        )
    assert [rank for _, rank in ranked] == [
        *range(700, 0, -1),
        *range(190, 0, -1),
        *range(10, 0, -1),
    ]


def test_quartiles_are_interpolated(spark):
    summary = describe_numeric(
        make_numbers_df(spark, [4, 1, None, 3, math.nan, 2]), "x"
    ).first()
    assert tuple(summary) == pytest.approx(
        (4, 2.5, math.sqrt(5 / 3), 1, 1.75, 2.5, 3.25, 4)
    )


def test_describe_numeric_handles_all_null_and_single_value_input(spark):
    assert rows(describe_numeric(make_numbers_df(spark, [None]), "x")) == [
        (0, *[None] * 7)
    ]
    assert rows(describe_numeric(make_numbers_df(spark, [2]), "x")) == [
        (1, 2, None, 2, 2, 2, 2, 2)
    ]


@pytest.mark.parametrize("task_values", [1_999, 2_000])
def test_grouped_statistics_match_numpy(spark, task_values):
    rng = np.random.default_rng(1)
    groups = {
        "continuous": rng.normal(1e9, 1, 2_000),
        "repeats": rng.integers(0, 5, 501).astype(float),
        None: np.array([1.0, 8.0]),
    }
    df = make_df(
        spark,
        "g string, x double",
        [(g, x) for g, values in groups.items() for x in values],
    )
    with override_settings(spark, NO_COALESCE), capture_write_plans() as plans:
        actual = {
            row[0]: row[1:]
            for row in describe_numeric(df, "x", ["g"], task_values).collect()
        }
    assert any("rangepartitioning" in plan for plan in plans) == (task_values < 2_000)
    for group, x in groups.items():
        expected = (
            len(x),
            x.mean(),
            x.std(ddof=1),
            *np.percentile(x, [0, 25, 50, 75, 100]),
        )
        assert actual[group] == pytest.approx(expected, rel=1e-11)


@pytest.mark.parametrize(
    "values", [[0, 0.5, 0.5, 2.25, 5], [3, 3], [0], [-4.5, -1.1, 0.3, 7.9]]
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, bins=10)
    actual = np.array(
        rows(histogram(make_numbers_df(spark, [*values, None, math.nan]), "x"))
    )
    assert actual == pytest.approx(
        np.column_stack([range(1, 11), edges[:-1], edges[1:], counts])
    )


def test_constant_columns_count_null_as_a_value(spark):
    df = spark.range(3).selectExpr(
        "id",
        "'a' AS same",
        "int(NULL) AS nothing",
        "if(id = 0, NULL, 1) AS gap",
        "parse_json('[1]') AS v",
    )
    actual = {name: flags for name, *flags in profile.constant_columns(df).collect()}
    assert actual == {
        "id": [False, False],
        "same": [True, False],
        "nothing": [True, True],
        "gap": [False, False],
        "v": [True, False],
    }


def test_mixed_value_counts_distinguish_type_and_element_order(spark):
    json_values = ['"a"', '["a"]', '["a","b"]', '["b","a"]', '["a", "b"]', None]
    df = make_df(spark, "cell string", [(value,) for value in json_values]).select(
        parse_json("cell").alias("c")
    )
    counts = [tuple(row) for row in profile.mixed_value_counts(df, "c").collect()]
    assert counts == [
        ('["a","b"]', 2),
        (None, 1),
        ('"a"', 1),
        ('["a"]', 1),
        ('["b","a"]', 1),
    ]


def test_compare_pairs_filters_before_filling_nulls(spark):
    df = make_df(spark, "x bigint, y bigint", [(1, None), (1, 0), (None, 2), (9, 9)])
    assert rows(profile.compare_pairs(df, "x", "y", fill=0, x_below=9)) == [(1, 0, 2)]


def test_pivot_counts_sum_to_non_null_row_count(spark):
    rng = random.Random(2)
    data = [tuple(rng.choice([None, 1, 2, 10]) for _ in range(3)) for _ in range(300)]
    pivoted_df = pivots.pivot_counts(
        make_df(spark, "a bigint, b bigint, c bigint", data), "a", "b", "c"
    )
    assert pivoted_df.columns == ["a", "b_1", "b_2", "b_10"]
    assert sum(sum(row[1:]) for row in pivoted_df.collect()) == sum(
        None not in row for row in data
    )


def test_observed_ratings_are_pivoted_in_ascending_order(spark, data_dir):
    sql = "SELECT movie_id, rating, user_id FROM ratings WHERE movie_id IS NOT NULL AND NOT isnan(rating)"
    rating_rows = to_tuples(run_sql(data_dir, sql))
    counts = Counter(
        (movie_id, rating)
        for movie_id, rating, user_id in rating_rows
        if user_id is not None
    )
    movie_ids, ratings = (
        sorted({row[index] for row in rating_rows}) for index in (0, 1)
    )
    pivoted_df = pivot_observed_ratings(spark, data_dir)
    assert pivoted_df.columns == [
        "movie_id",
        *(f"rating_{rating}".replace(".", "_") for rating in ratings),
    ]
    assert rows(pivoted_df) == [
        (movie_id, *(counts[movie_id, rating] for rating in ratings))
        for movie_id in movie_ids
    ]


def test_pivot_supports_high_cardinality_columns(spark):
    ratings_df = spark.range(3_003).selectExpr(
        "id % 2 AS film", "id % 1001 AS mark", "id AS user"
    )
    pivoted_df = pivots.pivot_counts(ratings_df, "film", "mark", "user")
    assert pivoted_df.columns == [
        "film",
        *(f"mark_{rating}" for rating in range(1_001)),
    ]
    assert rows(pivoted_df) == [
        (movie_id, *(2 - (rating + movie_id) % 2 for rating in range(1_001)))
        for movie_id in (0, 1)
    ]
