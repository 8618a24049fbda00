"""Tests for optimizations on large, skewed data: skew joins, map-side reduction and scan pruning."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, struct

from reelwright.operators.joins import (
    join_with_suffixes,
    left_enrich,
    lookup_join,
    repeated_lookups,
)
from reelwright.operators.ordering import dedup_first, add_next_value
from reelwright.queries import matching, ratings
from reelwright.scratch import materialize, release, get_shared_folder
from reelwright.session import override_settings
from tests.support import make_df, physical_plan, rows

# Disable automatic broadcast joins and lower the AQE skew threshold so test-sized partitions count as skewed.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha(string(id)) AS payload"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_skew_join_applies_between_aggregations_on_join_key(spark, hot_rows, how):
    with override_settings(spark, LARGE_DATA_SETTINGS):
        joined_df = lookup_join(
            hot_rows, hot_rows.groupBy("key").count().filter("count > 0"), "key", how
        )
        result = joined_df.groupBy("key").agg(F.max(struct("*")), count("*").alias("n"))
        assert sum(result.toArrow()["n"].to_pylist()) == 60_000
    assert "skew=true" in physical_plan(result)


def test_repeated_lookups_salt_a_hot_key_and_shuffle_only_the_lookup(spark):
    links = spark.range(180_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    lookup = spark.range(180_000).selectExpr("id AS key", "1 AS one")
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with override_settings(spark, no_broadcast), repeated_lookups(
        links, "key"
    ) as join_lookup:
        partition_counts = (
            join_lookup(lookup).groupBy(spark_partition_id()).agg(F.sum("one"))
        )
        sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == 180_000 and max(sizes) < 45_000
    cache_shuffle_pattern = (
        r"ENSURE_REQUIREMENTS.*\n(.*Filter.*\n)?.*(TableCache|InMemory)"
    )
    assert not re.search(cache_shuffle_pattern, physical_plan(partition_counts))


def test_duplicates_are_dropped_before_shuffle(hot_rows):
    plan = physical_plan(dedup_first(hot_rows, ["key"], ["payload"]))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_null_keys_match_only_in_null_safe_joins(spark):
    left = make_df(spark, "key bigint, Budget bigint", [(1, 10), (None, 20)])
    right = make_df(spark, "key bigint, budget bigint", [(1, 30), (1, 40), (None, 50)])
    joined_df = join_with_suffixes(left, right, "key", ("_l", "_r"))
    assert joined_df.columns == ["key", "Budget_l", "budget_r"]
    assert rows(joined_df) == [(1, 10, 30), (1, 10, 40)]
    assert rows(join_with_suffixes(left, right, "key", ("_l", "_r"), True))[0] == (
        None,
        20,
        50,
    )
    enriched_df = left_enrich(left, right.toDF("other", "value"), "key", "other")
    assert rows(enriched_df) == [(None, 20, None), (1, 10, 30), (1, 10, 40)]


def test_ratings_use_predicate_pushdown_and_aggregate_before_join(spark, data_folders):
    with override_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(
            ratings.movies_with_ratings(spark, data_folders["awkward"])
        )
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan
    assert re.search(r"PushedFilters: \[[^\n]*In\(rating", plan)
    assert re.search(r"Exchange hashpartitioning\(movie_id.*\n.*partial_count", plan)


def test_report_prunes_unused_catalog_columns(spark, data_folders):
    with override_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(
            matching.title_disagreements(spark, data_folders["awkward"])
        )
    assert "EqualTo(adult,False)" in plan
    assert "overview" not in plan
    assert "parseJson" not in plan


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_only_materialized_results_can_be_released(spark):
    materialized_df = materialize(spark.range(3))
    folder = Path(materialized_df.inputFiles()[0].removeprefix("file:")).parent
    with pytest.raises(KeyError):
        release(spark.read.parquet(str(folder)))
    assert folder.exists()
    release(materialized_df)
    assert not folder.exists()


def test_add_next_value_crosses_range_partitions_of_skewed_group(spark):
    df = spark.range(90).selectExpr(
        "id", "id >= 80 AS rare", "nullif(id % 4, 0) AS value"
    )
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = rows(
            add_next_value(df, "value", ["id"], "next", by=["rare"]).select(
                "id", "next"
            )
        )
    assert actual == [
        (n, None if n in (79, 89) else (n + 1) % 4 or None) for n in range(90)
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
