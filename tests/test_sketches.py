"""Tests that approximate aggregates stay close to exact results, even when sketches are at capacity."""

from datetime import date

import pytest

from reelwright.jobs.updates import rater_sketches_table, update_rater_sketches
from reelwright.plans import sketches
from reelwright.queries import estimates
from tests.support import run_sql_definition, rows, run_sql, to_tuples


def approx_count(count):
    return pytest.approx(count, rel=0.03)


def test_raters_per_film(spark, data_dir):
    sql = """
        SELECT movie_id, count(*), count(DISTINCT user_id) FROM ratings
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY 1 ORDER BY 1
    """
    expected = [
        (film, n, approx_count(users))
        for film, n, users in to_tuples(run_sql(data_dir, sql))
    ]
    assert rows(estimates.approx_raters_per_film(spark, data_dir)) == expected


def test_sketch_at_capacity_ignores_duplicates_and_row_order(spark):
    ratings_df = spark.range(200_000, numPartitions=1).selectExpr(
        "id AS user_id", "1L AS movie_id"
    )
    [(_, _, estimate)] = rows(sketches.estimate_raters_per_film(ratings_df))
    assert estimate == approx_count(200_000)
    assert rows(
        sketches.estimate_raters_per_film(ratings_df.union(ratings_df).repartition(5))
    ) == [(1, 400_000, estimate)]


def test_raters_by_delivery(spark, data_dir):
    sql = """
        SELECT delivered_on, count(*), count(DISTINCT user_id),
               (SELECT count(DISTINCT user_id) FROM ratings WHERE delivered_on <= r.delivered_on)
        FROM ratings r WHERE user_id IS NOT NULL GROUP BY 1 ORDER BY 1
    """
    expected = [
        (*row[:2], *map(approx_count, row[2:]))
        for row in to_tuples(run_sql(data_dir, sql))
    ]
    assert rows(estimates.approx_raters_by_delivery(spark, data_dir)) == expected


def test_stored_sketches_are_bounded_and_merge_across_years(spark, warehouse):
    days = [date(2020, 12, 1), date(2023, 1, 1), date(2023, 2, 1)]
    for index in (2, 0, 1, 0):
        users_df = spark.range(index * 50_000, index * 50_000 + 100_000)
        delivery_df = users_df.selectExpr(
            "id AS user_id", f"DATE '{days[index]}' AS delivered_on"
        )
        update_rater_sketches(delivery_df, warehouse)
    stored_df = rater_sketches_table(warehouse).read()
    assert all(
        len(row.sketch) < 8 * 2**sketches.SKETCH_BITS + 100
        for row in stored_df.collect()
    )
    assert rows(sketches.estimate_cumulative_raters(stored_df)) == [
        (day, 100_000, approx_count(100_000), approx_count(100_000 + 50_000 * index))
        for index, day in enumerate(days)
    ]


def test_field_cardinality(spark, data_dir):
    cells = (
        run_sql_definition(data_dir, "page_cells").to_pandas().query("kind != 'NULL'")
    )
    exact = cells.groupby("key_name")["cell"].agg(["size", "nunique"])
    expected = [
        (key, value_count, approx_count(distinct))
        for key, value_count, distinct in exact.itertuples()
    ]
    assert rows(estimates.approx_field_cardinality(spark, data_dir)) == expected


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    catalog = run_sql_definition(data_dir, "clean_catalog")
    actual = rows(estimates.approx_catalog_quantiles(spark, data_dir))
    assert {row[:2] for row in actual} >= {("budget", 25), ("revenue", 99)}
    for measure, pct, count, value in actual:
        values = sorted(v for v in catalog[measure].to_pylist() if v and v > 0)
        ranks = [
            rank for rank, candidate in enumerate(values, start=1) if candidate == value
        ]
        assert count == len(values)
        assert min(abs(rank - count * pct / 100) for rank in ranks) <= count / 1_000 + 1


def test_most_rated_films(spark, data_dir):
    sql = """
        SELECT movie_id, count(*) AS n, (sum(count(*)) OVER ())::BIGINT AS total FROM ratings
        WHERE movie_id IS NOT NULL GROUP BY 1 QUALIFY n * 200 >= total ORDER BY 1
    """
    assert rows(estimates.approx_most_rated_films(spark, data_dir)) == to_tuples(
        run_sql(data_dir, sql)
    )


def test_heavy_hitter_at_exact_threshold_is_found_despite_long_tail(spark):
    ratings_df = spark.range(100_000, numPartitions=7).selectExpr(
        "if(id < 500, 0, id) AS movie_id"
    )
    assert rows(sketches.find_heavy_hitter_films(ratings_df)) == [(0, 500, 100_000)]
