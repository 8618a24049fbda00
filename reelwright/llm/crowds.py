"""Split skewed buckets of similar but rarely matching texts, such as filled-in forms, without losing matches.

Such texts collide on many bands, so their buckets grow with the corpus. They are split by prefix filtering
(Chaudhuri, Ganti and Kaushik, 2006), applied repeatedly while it reduces the cost. Shingles that occur in the
same texts form one feature, and each text's features are sorted rarest first. Two matching texts must share the
bucket of their first common feature, which comes early enough in both lists for the remaining weight to reach
the required overlap. The same holds for their second common feature within that bucket, and so on.

An *assignment* is a (bucket, text) pair. Bucket size is not capped: a bucket is split only if that is cheaper.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    col,
    count,
    count_if,
    desc_nulls_first,
    expr,
    greatest,
    inline,
    lit,
    row_number,
    xxhash64,
)

from reelwright.operators.graphs import connected_components
from reelwright.operators.joins import lookup_join
from reelwright.operators.ordering import dedup_first
from reelwright.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Approximate cost of shuffling a text to a bucket, measured in comparisons.
_ASSIGNMENT_COST = 32

# A split must reduce the cost to this fraction, which keeps the number of iterations logarithmic.
_MAX_SPLIT_COST_RATIO = 0.75


def _find_candidate_buckets(assignments: DataFrame) -> DataFrame:
    """Return the buckets that may contain a cross-group match, with their comparisons per text (``probes``)."""
    group_stats = assignments.groupBy("bucket", "group").agg(
        count("*").alias("texts"),
        count_if("close").alias("close"),
        expr("bit_xor(xxhash64(text_no)) AS roster"),
    )
    probes = expr("least(sum(close), sum(texts) - max(texts)) AS probes")
    return (
        group_stats.groupBy("bucket")
        .agg(probes, bit_xor("roster").alias("roster"))
        .filter("probes > 0")
    )


def _assign_bucket_clusters(assignments: DataFrame) -> DataFrame:
    """Assign the same cluster id (``crowd``) to buckets connected through shared texts."""
    min_text_ids = assignments.groupBy("bucket").agg(F.min("text_no").alias("a"))
    edges = lookup_join(assignments, min_text_ids, "bucket").selectExpr(
        "a", "text_no AS b"
    )
    return materialize(
        assignments.join(
            connected_components(edges).toDF("text_no", "crowd"), "text_no"
        )
    )


def _rank_shared_features(texts: DataFrame, vectors: DataFrame) -> DataFrame:
    """Rank the features that each text shares with other groups, rarest first.

    Each ``feature`` has a position (``place``), a weight (``gain``) and an inclusive suffix weight (``rest``).
    Every list ends in a zero-weight sentinel, which buckets together texts with no further features in common.
    """
    entries = inline(arrays_zip("shingles", "weights")).alias("shingle", "weight")
    postings = (
        texts.select("text_no", "group").hint("shuffle_hash").join(vectors, "text_no")
    )
    postings = postings.select("text_no", "group", entries)
    shingles = postings.groupBy("shingle").agg(
        count("*").alias("holders"),
        expr("bit_xor(xxhash64(text_no)) AS feature"),
        expr("min(group) <> max(group) AS common"),
    )
    suffix_window = Window.partitionBy("text_no").orderBy(
        desc_nulls_first("holders"), "feature"
    )
    return materialize(
        lookup_join(postings, shingles.filter("common").hint("shuffle_hash"), "shingle")
        .groupBy("text_no", "holders", "feature")
        .agg(F.sum("weight").alias("gain"))
        .union(texts.selectExpr("text_no", "NULL", "NULL", "0D"))
        .withColumns(
            {
                "place": -row_number().over(suffix_window),
                "rest": F.sum("gain").over(suffix_window),
            }
        )
        .drop("holders")
    )


def _assign_prefix_buckets(texts: DataFrame, features: DataFrame) -> DataFrame:
    """Bucket a cluster's texts by each feature after position ``passed`` that can still reach overlap ``needed``."""
    assignments = (
        texts.join(features, "text_no")
        .filter(
            "rest >= needed AND (passed IS NULL OR place > passed OR feature IS NULL)"
        )
        .withColumns(
            {"bucket": xxhash64("crowd", "feature"), "needed": expr("needed - gain")}
        )
        .selectExpr(
            "crowd", "bucket", "text_no", "group", "close", "needed", "place AS passed"
        )
    )
    return materialize(
        lookup_join(
            assignments, _find_candidate_buckets(assignments).drop("roster"), "bucket"
        )
    )


def _select_cheaper_splits(current: DataFrame, proposed: DataFrame) -> DataFrame:
    """Return the clusters whose ``proposed`` assignments are sufficiently cheaper than their ``current`` ones."""
    cost = f"double({_ASSIGNMENT_COST} + probes)"
    costs = current.selectExpr(
        "crowd", f"{cost} * {_MAX_SPLIT_COST_RATIO} AS saving"
    ).union(proposed.selectExpr("crowd", f"-{cost}"))
    return materialize(
        costs.groupBy("crowd").agg(F.sum("saving").alias("saving")).filter("saving > 0")
    )


def split_skewed_buckets(
    members: DataFrame, vectors: DataFrame, threshold: float, crowd_texts: int
) -> DataFrame:
    """Split buckets with more than ``crowd_texts`` probes into smaller ones.

    ``members`` must be materialized, with columns ``bucket``, ``text_no`` and the text's ``size``, ``weight``,
    ``group`` and ``close`` flag (true for at least one text of every match). The result has the same columns.
    Texts from different groups that shared a bucket and reach ``threshold`` still share a bucket.
    """
    buckets, metrics = materialize_with_metrics(
        dedup_first(_find_candidate_buckets(members), ["roster"], ["bucket"]).drop(
            "roster"
        ),
        crowded=count_if(is_skewed := col("probes") > crowd_texts),
    )
    assignments = lookup_join(members, buckets, "bucket")
    if not metrics["crowded"]:
        return assignments.select(members.columns)

    finalized, assignments = [assignments.filter(~is_skewed)], _assign_bucket_clusters(
        assignments.filter(is_skewed)
    )
    texts = materialize(assignments.drop("bucket", "probes").distinct())
    features = _rank_shared_features(texts, vectors)
    min_overlap = threshold * greatest(
        "weight", (col("weight") + col("lightest")) / (1 + threshold)
    )
    texts = lookup_join(
        texts, texts.groupBy("crowd").agg(F.min("weight").alias("lightest")), "crowd"
    )
    texts = texts.withColumns({"needed": min_overlap, "passed": lit(None).cast("int")})
    pending = True
    while pending:
        proposed = _assign_prefix_buckets(texts, features)
        split_clusters = _select_cheaper_splits(assignments, proposed)
        proposed = lookup_join(proposed, split_clusters, "crowd", "semi")
        finalized += [
            lookup_join(assignments, split_clusters, "crowd", "anti"),
            proposed.filter(~is_skewed),
        ]
        assignments, pending = materialize_with_count(
            proposed.filter(is_skewed).withColumn("crowd", col("bucket"))
        )
        texts = assignments
    final_assignments = reduce(
        DataFrame.union, (df.select("bucket", "text_no") for df in finalized)
    )
    return final_assignments.join(members.drop("bucket").distinct(), "text_no").select(
        members.columns
    )
