"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Vectors are quantized to integers, and every anchor is scored exactly against all rows using the lookup
tables in :mod:`reelwright.llm.bit_planes`. Anchors are hash-partitioned into blocks and all rows into stripes,
and each task searches one tile (one block against one stripe). Nothing is broadcast, frequent labels or
vectors cause no skew, and only each tile's top rows are written. The first pass finds the positives, and
the second finds the negatives within the score band derived from each positive.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    length,
    when,
    zeroifnull,
)

from reelwright.llm.bit_planes import (
    PackedCandidates,
    pack_planes,
    build_subset_sum_tables,
)
from reelwright.llm.corpus import arrow_to_vectors
from reelwright.operators.ordering import dedup_first, top_per_group
from reelwright.scratch import materialize, materialize_with_metrics, release
from reelwright.session import default_task_count

# Maximum number of anchors whose tables and scores a task holds at once; fewer for high-dimensional vectors.
_ANCHOR_BATCH_SIZE = 64
_COMPONENTS_PER_BATCH = 2**17

# Per-row overhead in a tile, excluding its bit planes, and the minimum stripe size that justifies a task.
_ROW_BYTES = 32
_MIN_STRIPE_BYTES = 2**18

# By Cauchy-Schwarz, the inner product of two vectors with squared norms below this fits in 64 bits.
_MAX_SQUARED_LENGTH = 9e18

_RESULT_COLUMNS = ("anchor_id", "positive_id", "positive_score", "found_id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Options for mining up to ``negatives`` rows for each of an anchor's top ``positives``.

    Each component x is quantized to floor(``scale`` * x). A negative scores between ``min_percent`` and
    ``max_percent`` of its positive's score; the upper bound excludes likely mislabelled rows. A task holds about
    ``stripe_bytes`` of packed rows and ``block_bytes`` of packed anchors; neither setting affects the result.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: float = 256.0
    stripe_bytes: int = 8 * 2**20
    block_bytes: int = 2 * 2**20


def _quantize_and_pack(
    vectors: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    """Quantize valid rows into bit ``planes``, deduplicated by id. Anchors also keep their integer ``vector``."""
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))"
    scaled = f"transform(embedding, x -> double(x) * {float(scale)!r}D)"
    quantized = f"""
        if(aggregate(scaled, 0D, (total, x) -> total + pow(abs(x) + 1, 2)) < {_MAX_SQUARED_LENGTH},
           transform(scaled, x -> floor(x)),
           raise_error(concat('Scores of vector ', vec_id, ' could exceed 64 bits. Use a smaller scale.')))
    """
    rows = (
        vectors.filter(f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}")
        .select(
            "vec_id",
            "label",
            expr(scaled).alias("scaled"),
            is_anchor.alias("is_anchor"),
        )
        .withColumn("vector", expr(quantized))
        .withColumn(
            "planes", arrow_udf(lambda column: pack_planes(column), "binary")("vector")
        )
        .selectExpr(
            "bigint(vec_id) AS vec_id",
            "label",
            "planes",
            "if(is_anchor, vector, NULL) AS vector",
        )
    )
    return dedup_first(rows, ["vec_id"], ["label", "planes", isnull("vector")])


def _score_anchors(
    anchors: pa.Table, rows: pa.Table, same_label: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per anchor, the ids and scores of rows with its label if ``same_label``, or of all other rows if not."""
    labels = anchors["label"].unique()
    anchor_labels, row_labels = (
        pc.index_in(t["label"], labels).fill_null(-1).to_numpy()
        for t in (anchors, rows)
    )
    candidates = PackedCandidates(rows["planes"].combine_chunks())
    ids = rows["vec_id"].to_numpy()
    vectors = arrow_to_vectors(anchors["vector"])
    batch_size = min(
        _ANCHOR_BATCH_SIZE, 1 + _COMPONENTS_PER_BATCH // max(1, *map(len, vectors))
    )
    for start in range(0, len(vectors), batch_size):
        batch_slice = slice(start, start + batch_size)
        row_mask = np.isin(row_labels, anchor_labels[batch_slice]) | (not same_label)
        selected_ids = ids[row_mask]
        selected_labels = row_labels[row_mask]
        batch_scores = candidates.scores(
            build_subset_sum_tables(vectors[batch_slice]), row_mask
        )
        for label, scores in zip(anchor_labels[batch_slice], batch_scores, strict=True):
            label_mask = (selected_labels == label) == same_label
            yield selected_ids[label_mask], scores[label_mask]


def _top_k_in_range(scores: np.ndarray, low: int, high: int, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores in ``[low, high]``, breaking ties by lowest index."""
    indices = np.flatnonzero((scores >= low) & (scores <= high))
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]


def _search_tile(
    anchors: pa.Table, rows: pa.Table, same_label: bool, k: int
) -> pa.Table:
    results = [np.empty((len(_RESULT_COLUMNS), 0), np.int64)]
    if len(anchors) and len(rows):
        anchors = anchors.sort_by("label")
        rows = rows.sort_by("vec_id")
        queries = anchors.select(["vec_id", "bands"]).to_pylist()
        for anchor, (ids, scores) in zip(
            queries, _score_anchors(anchors, rows, same_label), strict=True
        ):
            for band in anchor["bands"]:
                top_k = _top_k_in_range(scores, band["low"], band["high"], k)
                columns = (
                    anchor["vec_id"],
                    band["positive_id"],
                    band["positive_score"],
                    ids[top_k],
                    scores[top_k],
                )
                results.append(np.stack(np.broadcast_arrays(*columns)))
    return pa.table(list(np.hstack(results)), _RESULT_COLUMNS)


@dataclass(frozen=True)
class _Tiling:
    """Packed ``rows``, with the number of anchor partitions (``blocks``) and row partitions (``stripes``)."""

    rows: DataFrame
    blocks: int
    stripes: int

    def best(self, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Return the top ``k`` rows, with their ``rank``, in each of an anchor's score ``bands``."""

        def partition_by_tile(df: DataFrame, block: str, stripe: str) -> DataFrame:
            # Both sides derive from one table, so re-alias the columns to avoid ambiguity in the cogroup.
            aliased = df.selectExpr(
                *(f"{c} AS {c}" for c in df.columns),
                f"{block} AS block",
                f"{stripe} AS stripe",
            )
            tiled = aliased.withColumn(
                "tile", expr(f"int(block * {self.stripes} + stripe)")
            )
            return tiled.drop("block", "stripe").repartitionById(
                self.blocks * self.stripes, "tile"
            )

        hashed = "pmod(xxhash64(vec_id), {})"
        replicated = "explode(sequence(0, {} - 1))"
        blocks = partition_by_tile(
            anchors, hashed.format(self.blocks), replicated.format(self.stripes)
        )
        stripes = partition_by_tile(
            self.rows.drop("vector"),
            replicated.format(self.blocks),
            hashed.format(self.stripes),
        )
        tile_results = (
            blocks.groupBy("tile")
            .cogroup(stripes.groupBy("tile"))
            .applyInArrow(
                lambda block, stripe: _search_tile(block, stripe, same_label, k),
                ", ".join(f"{column} bigint" for column in _RESULT_COLUMNS),
            )
        )
        return top_per_group(
            tile_results,
            ["anchor_id", "positive_id"],
            [desc("score"), "found_id"],
            k,
            "rank",
        )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triplets: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``, and ``is_anchor`` selects the anchor rows. A
    score is the integer inner product with the anchor. Rows are ranked by descending score, then by
    ascending id. Positives are the top rows with the anchor's label, excluding the anchor itself. A positive
    that scores below zero has an empty score band, and therefore no negatives.

    Rows with a null id, label, vector or component, or with a non-finite component, are dropped. For
    duplicate ids, one row with the smallest label is kept. Vectors may be empty or of any length; missing
    components are treated as zero. Other columns are ignored regardless of their names, and empty input
    produces an empty result. If a vector's scores could overflow 64 bits, the job fails and reports its id.
    """
    row_bytes = length("planes") + _ROW_BYTES
    rows, total_bytes = materialize_with_metrics(
        _quantize_and_pack(vectors, is_anchor, config.scale),
        rows=zeroifnull(F.sum(row_bytes)),
        anchors=zeroifnull(F.sum(when(isnotnull("vector"), row_bytes))),
    )
    num_blocks = 1 + total_bytes["anchors"] // config.block_bytes
    min_stripes = min(
        math.ceil(default_task_count(rows.sparkSession) / num_blocks),
        total_bytes["rows"] // _MIN_STRIPE_BYTES,
    )
    tiling = _Tiling(
        rows,
        num_blocks,
        max(1 + total_bytes["rows"] // config.stripe_bytes, min_stripes),
    )
    anchors = rows.filter("vector IS NOT NULL").drop("planes")

    # The same-label search can return the anchor itself, so request one extra row.
    unbounded_band = f"array((0L AS positive_id, 0L AS positive_score, {-(2**63)} AS low, {2**63 - 1} AS high))"
    same_label_matches = tiling.best(
        anchors.withColumn("bands", expr(unbounded_band)), True, config.positives + 1
    )
    positive_candidates = same_label_matches.filter("found_id <> anchor_id")
    positives = top_per_group(
        positive_candidates, ["anchor_id", "positive_id"], ["rank"], config.positives
    )

    one_percent = "CAST(score AS decimal(20)) / 100"
    band = f"""(found_id AS positive_id, score AS positive_score,
        bigint(ceil({one_percent} * {config.min_percent})) AS low,
        bigint(floor({one_percent} * {config.max_percent})) AS high)"""
    bands = positives.groupBy(col("anchor_id").alias("vec_id")).agg(
        expr(f"collect_list({band}) AS bands")
    )
    triplets = materialize(
        tiling.best(anchors.join(bands, "vec_id"), False, config.negatives).selectExpr(
            "anchor_id",
            "positive_id",
            "rank",
            "found_id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )
    )
    release(rows)
    return triplets
