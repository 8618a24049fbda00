"""Host trust and distrust scores, computed with personalised PageRank over the link graph.

Trust propagates from trusted seeds along links (TrustRank, Gyöngyi et al., 2004). Distrust propagates from
blocked seeds along reversed links (Anti-TrustRank, Krishnan and Raj, 2006), so a host is penalised for its
outbound links, not its inbound links.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from reelwright.operators.joins import lookup_join, repeated_lookups
from reelwright.scratch import materialize, materialize_with_metrics, release

_NODE_SQL = "to_json(struct(host, trusted)) AS node"


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Build one transition table for both walks, with the ``share`` of mass a ``node`` sends to each ``target``."""
    bidirectional_edges = edges.selectExpr("""inline(array(
            (src AS host, true AS trusted, dst AS target, weight),
            (dst AS host, false AS trusted, src AS target, weight)))""").selectExpr(
        _NODE_SQL, "target", "weight"
    )
    totals = bidirectional_edges.groupBy("node").agg(
        expr("greatest(sum(weight), 1) AS total")
    )
    return lookup_join(bidirectional_edges, totals, "node").selectExpr(
        "node", "target", "weight / total AS share"
    )


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from a seed. Each seed starts with mass 1.

    ``edges`` has ``src``, ``dst`` and a positive ``weight``; ``seeds`` has ``host`` and ``trusted``
    (false for blocked hosts). Rows containing nulls are ignored. A host whose weights sum to less than 1
    propagates only that fraction of its mass. The rest would teleport to the seeds and scale all scores
    uniformly, so the scores equal personalised PageRank up to a constant factor per walk.

    Each iteration propagates only the residual mass received in the previous one, which decays by a
    factor of ``damping`` or faster. Iteration stops once the total residual is at most ``tolerance``, so
    the total underestimate is at most ``tolerance * damping / (1 - damping)``. The edges are distributed
    once and never reshuffled, and only the latest iteration's running totals are retained.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "The damping must lie from 0 up to 1, and the tolerance above 0."
        )
    transitions = materialize(
        _build_transitions(edges.select("src", "dst", "weight").dropna())
    )
    state = (
        seeds.select("host", "trusted")
        .dropna()
        .distinct()
        .selectExpr("*", "1D AS mass", "1D AS total")
    )
    previous_states: list[DataFrame] = []
    with repeated_lookups(transitions, "node") as join_transitions:
        while True:
            state, metrics = materialize_with_metrics(
                state, moving=expr("coalesce(sum(mass), 0D)")
            )
            release(*previous_states)
            previous_states = [state]
            if metrics["moving"] <= tolerance:
                break
            contribution = damping * col("share") * col("mass")
            active_edges = join_transitions(
                state.filter("mass > 0").selectExpr(_NODE_SQL, "trusted", "mass")
            )
            state = (
                state.withColumn("mass", lit(0.0))
                .union(
                    active_edges.select("target", "trusted", contribution, contribution)
                )
                .groupBy("host", "trusted")
                .agg(F.sum("mass").alias("mass"), F.sum("total").alias("total"))
            )
    score_aggs = expr("sum(if(trusted, total, 0)) AS trust"), expr(
        "sum(if(trusted, 0, total)) AS distrust"
    )
    scores = materialize(state.groupBy("host").agg(*score_aggs))
    release(transitions, state)
    return scores
