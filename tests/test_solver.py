"""Tests for the iterative linear solver: accuracy against a direct solve, and shuffle volume."""

import random

import numpy as np
import pytest

from reelwright.models.ratings import compute_debiased_scores
from reelwright.operators.solver import SHARD_LINKS, solve_grouped_system
from tests.support import make_df, rows, shuffled_rows


@pytest.mark.parametrize(
    "shard_links", [SHARD_LINKS, 50], ids=["whole groups", "spread groups"]
)
def test_solver_matches_numpy_with_duplicate_links_and_large_groups(spark, shard_links):
    rng = random.Random(12)
    couplings = [0.1, -0.05, *[0.5, -0.5] * 5]
    links = [(node, group, rng.random()) for group in (0, 1) for node in range(1, 60)]
    links += [
        (rng.randrange(1, 61), rng.randrange(2, 12), 1.0) for _ in range(15)
    ] * 2 + [(60, 2, 1.0)]
    weights = np.zeros((61, 12))
    for node, group, weight in links:
        weights[node, group] += weight
    # Node 0 has no links, and node 60 has no equation.
    expected = np.linalg.solve(
        100 * np.eye(60) - (weights * couplings @ weights.T)[:60, :60], np.arange(60)
    )
    equations = [(node, 100.0, float(node), 1e-8) for node in range(60)]
    coupled_links = [
        (node, group, weight, couplings[group]) for node, group, weight in links
    ]
    result_df = solve_grouped_system(
        make_df(
            spark,
            "node bigint, diagonal double, target double, tolerance double",
            equations,
        ),
        make_df(
            spark,
            "node bigint, group bigint, weight double, coupling double",
            coupled_links,
        ),
        shard_links,
    )
    assert rows(result_df) == [
        (node, pytest.approx(value, abs=1e-9)) for node, value in enumerate(expected)
    ]


def test_debiasing_iterations_do_not_shuffle_per_user_rows(spark):
    ratings_df = spark.range(60_000).selectExpr(
        "id DIV 2 AS user_id",
        "pmod(hash(id), 50) AS movie_id",
        "1D + pmod(hash(id, 1), 5) AS rating",
    )
    assert (
        shuffled_rows(spark, lambda: compute_debiased_scores(ratings_df)) < 4 * 60_000
    )
