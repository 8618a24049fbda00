"""Graph algorithms built from joins and aggregations. Each iteration is materialized to shared storage.

Co-membership graphs are stored as distinct ``links`` (``node``, ``group``). Two nodes are neighbours
if they share a group, but those pairs are not enumerated: a group of n would give n².
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from reelwright.operators.joins import lookup_join, repeated_lookups
from reelwright.scratch import materialize, materialize_with_count

_SHRINK_FACTOR = 4


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` id to each ``vertex`` that has an edge (``a``, ``b``) to another vertex.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each vertex merges into the vertex
    with the lowest hash among itself and its neighbours. Each iteration shrinks the graph by a constant
    fraction, so even a long chain takes only a logarithmic number of iterations.
    """
    edges, edge_count = materialize_with_count(_normalize_edges(edges))
    contractions: list[DataFrame] = []
    while edge_count:
        seed = len(contractions)
        min_hash_endpoint = (
            f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS choice"
        )
        leaders = materialize(
            edges.selectExpr("explode(array(a, b)) AS vertex", min_hash_endpoint)
            .groupBy("vertex")
            .agg(expr(f"min_by(choice, xxhash64({seed}, choice)) AS leader"))
        )
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            edges = lookup_join(edges, leaders.toDF(endpoint, "leader"), endpoint)
            edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges, edge_count = materialize_with_count(_normalize_edges(edges))

    components = (contractions.pop() if contractions else edges).toDF(
        "vertex", "component"
    )
    for leaders in reversed(contractions):
        joined = lookup_join(
            leaders, components.toDF("leader", "component"), "leader", "left"
        )
        components = joined.selectExpr(
            "vertex", "coalesce(component, leader) AS component"
        )
    return components


def hop_distances(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its ``distance`` from the nearest node in ``sources``.

    Uses breadth-first search. A level's neighbours can only be in the previous, current or next level,
    so each iteration checks two levels rather than all visited nodes. Whenever most of the remaining
    nodes have been visited, their links are pruned so that later iterations scan less data.
    """
    frontier, frontier_size = materialize_with_count(
        sources.selectExpr("node", "0 AS distance")
    )
    levels = [frontier]
    remaining_count = links.select("node").distinct().count()
    while True:
        first_level = len(levels) - 1
        prune_threshold = remaining_count // _SHRINK_FACTOR
        with repeated_lookups(links, "node") as lookup_by_node, repeated_lookups(
            links, "group"
        ) as lookup_by_group:
            while frontier_size and remaining_count >= prune_threshold:
                remaining_count = max(remaining_count - frontier_size, 0)
                groups = lookup_by_node(frontier).select("group").distinct()
                neighbours = lookup_by_group(groups).select("node").distinct()
                unvisited = neighbours.join(
                    reduce(DataFrame.union, levels[-2:]), "node", "anti"
                )
                frontier, frontier_size = materialize_with_count(
                    unvisited.withColumn("distance", lit(len(levels)))
                )
                levels.append(frontier)
        if not frontier_size:
            return reduce(DataFrame.union, levels)
        links = materialize(
            lookup_join(
                links, reduce(DataFrame.union, levels[first_level:-1]), "node", "anti"
            )
        )


def find_wedges(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find wedges (paths of two links). Any two wedges with the same endpoints form a 4-cycle.

    The first DataFrame connects nodes ``a`` < ``b`` through a ``group``, the second a ``larger`` and a
    ``smaller`` group through a ``node``. Following Chiba and Nishizeki (1985), each cycle is found from
    its highest-degree vertex, and a link is only extended at its lower-degree endpoint. A single large
    group or high-degree node therefore costs only linear work.
    """
    degrees = links.groupBy("node").agg(count("*").alias("degree")).filter("degree > 1")
    sizes = links.groupBy("group").agg(count("*").alias("size")).filter("size > 1")
    ranked = materialize(
        lookup_join(lookup_join(links, degrees, "node"), sizes, "group")
    )
    top = ranked.alias("top")
    other = ranked.alias("other")
    wedges_via_groups = (
        top.filter("size < degree")
        .join(other, "group")
        .filter("(other.degree, other.node) < (top.degree, top.node)")
        .selectExpr(
            "least(top.node, other.node) AS a",
            "greatest(top.node, other.node) AS b",
            "group",
        )
    )
    wedges_via_nodes = (
        top.filter("size >= degree")
        .join(other, "node")
        .filter("(other.size, other.group) < (top.size, top.group)")
        .selectExpr("top.group AS larger", "other.group AS smaller", "node")
    )
    return wedges_via_groups, wedges_via_nodes
