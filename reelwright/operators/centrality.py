"""PageRank on a co-membership graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from reelwright.operators.joins import lookup_join
from reelwright.operators.meetings import deduplicate_cooccurrences
from reelwright.operators.solver import solve_grouped_system
from reelwright.scratch import materialize, materialize_and_cleanup


def page_rank(
    links: DataFrame, damping: float = 0.85, relative_error: float = 1e-7
) -> DataFrame:
    """Return the ``degree`` and ``rank`` of each ``node`` that has neighbours.

    Nodes are neighbours if they share a group in ``links`` (``node``, ``group``). Edges are unweighted,
    regardless of the number of shared groups. Ranks average 1.

    Sums over a node's neighbours are computed from its groups' totals, which is linear in the number
    of links. This counts a neighbour once per shared group, so extra groups with negative weights
    correct the overcounting.
    """
    memberships = materialize_and_cleanup(lambda: deduplicate_cooccurrences(links))
    nodes = materialize(
        lookup_join(
            memberships,
            memberships.groupBy("group").agg(count("*").alias("size")),
            "group",
        )
        .groupBy("node")
        .agg(expr("sum(times * (size - 1)) AS degree"), expr("sum(times) AS own_times"))
        .filter("degree > 0")
    )
    # Solving for rank / degree makes the system symmetric. The largest residual relative to its
    # target bounds the relative error of every rank.
    equations = nodes.select(
        "node",
        (col("degree") + col("own_times") * damping).alias("diagonal"),
        lit(1 - damping).alias("target"),
        lit((1 - damping) * relative_error).alias("tolerance"),
    )
    couplings = memberships.withColumns(
        {"weight": lit(1.0), "coupling": col("times") * damping}
    )
    solution = nodes.join(solve_grouped_system(equations, couplings), "node")
    return solution.selectExpr("node", "degree", "value * degree AS rank")
