"""Tests that user profiles are built with a bounded number of rows per task."""

from reelwright import session
from reelwright.plans.ratings import build_user_profiles
from tests.support import physical_plan, rows


def test_partitions_scale_with_input_and_skewed_movie_key_is_not_sorted(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    num_tasks = spark.sparkContext.defaultParallelism + 5
    ratings_df = spark.range(100 * num_tasks).selectExpr(
        "id DIV 10 AS user_id",
        "if(id % 10 < 5, -1, id) AS movie_id",
        "3D AS rating",
        "id % 2 * 86400 AS rated_epoch",
    )
    with session.override_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        profiles_df = build_user_profiles(ratings_df)
        assert [row[:6] for row in rows(profiles_df)] == [
            (user, 10, 6, 3.0, 3.0, 2) for user in range(10 * num_tasks)
        ]
    plan = physical_plan(profiles_df)
    assert plan.count(f", {num_tasks}), REPARTITION_BY_NUM") == 2
    assert "Sort [coalesce(movie_id" not in plan
