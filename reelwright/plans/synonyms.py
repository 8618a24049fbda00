"""Infer which keys in the scraped records are synonyms of a more frequent key.

Two keys are synonyms if they share values, such as people's names, but rarely co-occur on a page.
Both checks avoid enumerating key pairs per value or per record: each value is reduced to the set of frequent
keys that contain it and each record to its key set, and identical sets are aggregated before being exploded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    isnotnull,
    map_keys,
    sort_array,
    trim,
)

from reelwright.functions.cells import cell_string
from reelwright.operators.joins import lookup_join
from reelwright.operators.ordering import dedup_first
from reelwright.operators.records import FIELDS, explode_fields
from reelwright.scratch import materialize, materialize_with_count

# Minimum expected co-occurrence count under independence. Below this, low overlap is not evidence of a synonym.
MIN_EXPECTED_OVERLAP = 10


def _count_shared_values(records: DataFrame, targets: DataFrame) -> DataFrame:
    """Count the distinct strings each ``key_name`` shares with each ``target_key`` in ``targets``, omitting zeros."""
    cell = col("cell")
    items = explode(coalesce(cell.try_cast("array<variant>"), array(cell))).alias(
        "cell"
    )
    key_values = materialize(
        explode_fields(records)
        .select(col("key").alias("key_name"), items)
        .select("key_name", trim(cell_string(cell)).alias("value"))
        .filter("value <> ''")
        .distinct()
    )
    by_value = lookup_join(key_values, targets, "key_name", "semi").groupBy("value")
    return (
        lookup_join(
            key_values,
            by_value.agg(sort_array(collect_list("key_name")).alias("targets")),
            "value",
        )
        .groupBy("key_name", "targets")
        .count()
        .withColumn("target_key", explode("targets"))
        .groupBy("key_name", "target_key")
        .agg(F.sum("count").alias("shared_values"))
    )


def _count_key_cooccurrences(key_sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the records that contain both keys of each pair, omitting pairs that never co-occur."""
    targets_by_key = pairs.groupBy("key_name").agg(
        collect_list("target_key").alias("targets")
    )
    return (
        lookup_join(
            key_sets.withColumn("key_name", explode("keys")), targets_by_key, "key_name"
        )
        .withColumn("target_key", explode(array_intersect("keys", "targets")))
        .groupBy("key_name", "target_key")
        .agg(F.sum("count").alias("joint_records"))
    )


def infer_key_synonyms(records: DataFrame) -> DataFrame:
    """Map each ``key_name`` to its likely synonym ``target_key``, with supporting counts.

    A target must appear in more records than the key, share a value with it, and co-occur with it less than
    half as often as expected by chance. The target with the most shared values is chosen; ties break by name.
    """
    records, total = materialize_with_count(
        records.select(FIELDS).filter(isnotnull(FIELDS))
    )
    key_sets = materialize(
        records.groupBy(sort_array(map_keys(FIELDS)).alias("keys")).count()
    )
    key_counts = materialize(
        key_sets.withColumn("key_name", explode("keys"))
        .groupBy("key_name")
        .agg(F.sum("count").alias("records"))
    )
    exact_product = "CAST({} AS decimal(18)) * CAST({} AS decimal(18))".format
    min_product = exact_product(MIN_EXPECTED_OVERLAP, total)
    product = exact_product("records", "target_records")
    shared = _count_shared_values(
        records,
        key_counts.filter(f"{exact_product('records', 'records')} > {min_product}"),
    )
    target_counts = key_counts.toDF("target_key", "target_records")
    pair_stats = lookup_join(
        lookup_join(shared, key_counts, "key_name"), target_counts, "target_key"
    )
    pairs = materialize(
        pair_stats.filter(f"target_records > records AND {product} >= {min_product}")
    )
    candidates = (
        pairs.join(
            _count_key_cooccurrences(key_sets, pairs),
            ["key_name", "target_key"],
            "left",
        )
        .fillna(0, ["joint_records"])
        .filter(f"{exact_product('2 * joint_records', total)} < {product}")
        .select(
            "key_name",
            "target_key",
            "records",
            "target_records",
            "joint_records",
            "shared_values",
        )
    )
    return dedup_first(candidates, ["key_name"], [desc("shared_values"), "target_key"])
