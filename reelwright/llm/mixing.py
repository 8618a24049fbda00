"""Mix sources to target weights, matching token targets exactly where document lengths allow.

Each source is repeated for as many full epochs as fit in its target. To fill the remaining budget, its
documents are counted by exact length, a knapsack solver sets a quota for each length, and a seeded
ranking selects the documents. Only per-length counts are gathered in one task, never a source's documents.

Null is treated as a regular source, and sources without a positive weight are excluded. Null or empty
texts have size 0 and are included only in full epochs. Duplicate rows count as separate documents.
Long texts are never split or truncated. Extra columns are ignored regardless of their names. Empty
input produces empty output. Results are deterministic and independent of partitioning.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    to_json,
    xxhash64,
)

from reelwright.llm.corpus import WORD, sanitize_text
from reelwright.llm.knapsack import fit_budget
from reelwright.operators.joins import lookup_join
from reelwright.operators.ordering import rank_rows, add_running_totals
from reelwright.scratch import materialize, materialize_with_metrics


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = rank_rows(sources, [asc_nulls_last("source")], "rank")
    cycle_index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit(list(map(float, cycle)))[cycle_index].alias("weight")
    )


def _add_sampling_columns(
    docs: DataFrame, size: Column | None, seed: int, *passthrough_cols: Column | str
) -> DataFrame:
    """Select the passthrough columns plus ``size``, a seeded hash ``draw``, a unique ``row_no`` and a source ``key``."""
    size = regexp_count(sanitize_text(), lit(WORD)) if size is None else size
    return materialize(
        docs.select(
            *passthrough_cols,
            struct("source").alias("key"),
            greatest(size.cast("bigint"), lit(0)).alias("size"),
            xxhash64(lit(seed), "doc_id", "text").alias("draw"),
            monotonically_increasing_id().alias("row_no"),
        )
    )


def _compute_source_targets(
    sized_docs: DataFrame, weights: DataFrame, budget: int | None, max_epochs: int
) -> DataFrame:
    """Compute each source's token ``target``, split into full ``epochs`` and ``remaining`` tokens.

    Uses water-filling: each target is its weight times a common scale, capped at ``max_epochs`` times the
    source size. With sources in saturation order, assuming all earlier ones are capped gives a candidate
    scale that never overestimates and is exact for one source, so the true scale is the largest candidate.
    """
    source_weights = weights.groupBy(struct("source").alias("key")).agg(
        F.max("weight").alias("weight")
    )
    sources, metrics = materialize_with_metrics(
        sized_docs.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
        .withColumns(
            {
                "weight": expr("greatest(weight, 0D)"),
                "cap": col("source_size") * max_epochs,
            }
        ),
        tokens=expr("coalesce(sum(source_size), 0)"),
    )
    budget = metrics["tokens"] if budget is None else budget
    running_totals = add_running_totals(
        sources.filter("weight > 0"), ["cap", "weight"], [expr("cap / weight"), "key"]
    )
    candidate_scale = (budget - expr("cap_running - cap")) / expr(
        "weight_total - weight_running + weight"
    )
    scale = running_totals.agg(F.max(candidate_scale)).first()[0] or 0.0
    return sources.withColumn("target", least(col("weight") * scale, "cap")).selectExpr(
        "key",
        "source_size",
        "target",
        "bigint(round(target)) DIV greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS remaining",
    )


def _assign_bins(sized_docs: DataFrame) -> DataFrame:
    """Add a ``bin`` key that groups documents by source and size."""
    return sized_docs.withColumn("bin", to_json(struct("key", "size")))


def _add_copy_counts(sized_docs: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, the number of times each row appears in the mix."""

    def compute_bin_quotas(size_counts: pa.Table) -> pa.Table:
        size_counts = size_counts.sort_by("size")
        budget = size_counts["remaining"][0].as_py()
        quotas = fit_budget(
            size_counts["size"].to_numpy(),
            size_counts["count"].to_numpy(),
            budget,
            seed,
        )
        return pa.table({"bin": size_counts["bin"], "quota": quotas})

    binned = _assign_bins(sized_docs)
    quotas = (
        lookup_join(
            binned.filter("size > 0").groupBy("bin", "key", "size").count(),
            targets,
            "key",
        )
        .groupBy("key")
        .applyInArrow(compute_bin_quotas, "bin string, quota bigint")
    )
    ranked = rank_rows(binned, ["draw", "row_no"], "rank", by=["bin"])
    plan = lookup_join(lookup_join(ranked, quotas, "bin", "left"), targets, "key")
    return plan.withColumn("copies", expr("int(epochs) + if(rank <= quota, 1, 0)"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` for each row.

    ``weights`` has ``source`` and ``weight``. ``budget`` is the total number of tokens to allocate and
    defaults to the corpus size. Any allocation beyond ``max_epochs`` of a source is redistributed to the
    other sources. ``size`` is a document's token count and defaults to its word count.
    """
    sized_docs = _add_sampling_columns(docs, size, seed, "doc_id")
    plan = _add_copy_counts(
        sized_docs,
        _compute_source_targets(sized_docs, weights, budget, max_epochs),
        seed,
    )
    return plan.select(
        "doc_id", "key.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated as many times as ``plan_mix`` specifies.

    The plan is reduced to one sampling rule per source and size. Spark broadcasts the rules if their
    measured size is small enough, and shuffles the texts only if it is not.
    """
    sized_docs = _add_sampling_columns(docs, size, seed, struct("*").alias("row"))
    plan = _add_copy_counts(
        sized_docs.drop("row"),
        _compute_source_targets(sized_docs, weights, budget, max_epochs),
        seed,
    )
    rules = plan.groupBy("bin", "epochs").agg(
        expr("max(if(copies > epochs, (draw, row_no), NULL)) AS last")
    )
    copies = expr("int(epochs) + if((draw, row_no) <= last, 1, 0)")
    docs_with_rules = lookup_join(_assign_bins(sized_docs), materialize(rules), "bin")
    return docs_with_rules.select("row", explode(array_repeat(lit(0), copies))).select(
        "row.*"
    )
