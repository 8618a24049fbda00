"""Deduplicate co-occurrences, so two nodes count as neighbours once however many groups they share.

Groups are ordered by size, and a pair of nodes counts only in its largest shared group. Each group therefore
subtracts the co-occurrences already counted in an earlier group. It does so for whole sets of members:

* A group's *core* is its largest overlap with an earlier group. Every pair in the core is already counted,
  regardless of other memberships.
* Members with the same earlier groups form a *cluster* (the ``troupe`` column). For a cluster outside the core,
  its internal pairs are already counted, as are its pairs with any cluster that shares one of those groups.

Only clusters are paired, and never two from the core. When a node belongs to more groups than those groups
have members, it is cheaper to search from that node, so its neighbours in those groups are listed individually.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    monotonically_increasing_id,
    struct,
)

from reelwright.operators.graphs import find_wedges
from reelwright.operators.joins import lookup_join
from reelwright.scratch import materialize


def _find_repeat_cooccurrences(node_wedges: DataFrame) -> DataFrame:
    """Return, per ``group`` and ``node``, the ``earlier`` groups shared with another member and an ``in_core`` flag.

    Each earlier group has at least as many members as the list has entries, so the list's length is bounded
    by the square root of the edge count.
    """
    keyed = node_wedges.withColumn("ends", struct("larger", "smaller"))
    overlaps = materialize(
        lookup_join(
            keyed, keyed.groupBy("ends").count().filter("count > 1"), "ends"
        ).drop("ends")
    )
    cores = overlaps.groupBy("smaller").agg(
        expr("max(struct(count, larger)).larger AS core")
    )
    return materialize(
        lookup_join(overlaps, cores, "smaller")
        .groupBy(col("smaller").alias("group"), "node")
        .agg(
            expr("sort_array(collect_list(larger)) AS earlier"),
            expr("bool_or(larger = core) AS in_core"),
        )
    )


def _cross_cluster_corrections(repeat_cooccurrences: DataFrame) -> DataFrame:
    """Return weight corrections for repeat co-occurrences outside the cores.

    Pairs are subtracted for the union of two clusters, then added back within each cluster (inclusion-exclusion).
    """
    members = repeat_cooccurrences.select(
        "node", struct("group", "earlier", "in_core").alias("past")
    )
    clusters = materialize(
        members.groupBy("past")
        .count()
        .withColumn("troupe", monotonically_increasing_id())
    )
    earlier_groups = clusters.selectExpr(
        "troupe", "past.group", "past.in_core", "explode(past.earlier) AS origin"
    )
    pair_corrections = (
        earlier_groups.filter("NOT in_core")
        .selectExpr("troupe AS outsider", "group", "origin")
        .join(earlier_groups, ["group", "origin"])
        .filter("in_core OR outsider < troupe")
        .select(array("outsider", "troupe").alias("pair"))
        .distinct()
        .selectExpr(
            "explode(pair) AS troupe",
            "concat('troupes ', to_json(pair)) AS `group`",
            "-1L AS times",
        )
    )
    self_corrections = (
        clusters.filter("count > 1")
        .join(
            pair_corrections.groupBy("troupe").agg(count("*").alias("partners")),
            "troupe",
            "left",
        )
        .selectExpr(
            "troupe",
            "concat('troupe ', troupe)",
            "coalesce(partners, 0) - if(past.in_core, 0, 1) AS times",
        )
        .filter("times <> 0")
    )
    node_clusters = lookup_join(members, clusters, "past")
    return lookup_join(
        node_clusters, pair_corrections.union(self_corrections), "troupe"
    ).select("node", "group", "times")


def _high_degree_corrections(
    group_wedges: DataFrame, repeat_cooccurrences: DataFrame
) -> DataFrame:
    """Return weight corrections for pairs whose shared groups are all smaller than one of the two nodes' degrees."""
    pairs = group_wedges.groupBy("a", "b").agg(
        expr("1 - count(1) AS times"), F.min("group").alias("group")
    )
    pairs = pairs.filter("times < 0")
    for endpoint in ("a", "b"):
        earlier_groups = repeat_cooccurrences.selectExpr(
            "group", f"node AS {endpoint}", f"earlier AS earlier_{endpoint}"
        )
        pairs = pairs.join(earlier_groups, ["group", endpoint], "left")
    return pairs.filter("arrays_overlap(earlier_a, earlier_b) IS NOT TRUE").selectExpr(
        "explode(array(a, b)) AS node",
        "concat('pair ', to_json(array(a, b))) AS `group`",
        "times",
    )


def deduplicate_cooccurrences(edges: DataFrame) -> DataFrame:
    """Return weighted edges (``node``, ``group``, ``times``) that count each pair of neighbours exactly once.

    ``edges`` (``node``, ``group``) must have no nulls or duplicates. Its groups each get a weight of 1, and
    correction groups are added so that ``times`` sums to 1 over all groups that two neighbours share.
    """
    group_wedges, node_wedges = find_wedges(edges)
    repeat_cooccurrences = _find_repeat_cooccurrences(node_wedges)
    return (
        edges.selectExpr("node", "concat('group ', `group`) AS `group`", "1L AS times")
        .union(
            repeat_cooccurrences.filter("in_core").selectExpr(
                "node", "concat('core ', `group`)", "-1L"
            )
        )
        .union(_cross_cluster_corrections(repeat_cooccurrences))
        .union(_high_degree_corrections(group_wedges, repeat_cooccurrences))
    )
