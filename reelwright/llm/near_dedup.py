"""Near-duplicate clustering using weighted MinHash over TF-IDF shingles.

Two texts match if their weighted Jaccard similarity reaches a threshold, and clusters are the connected
components of the match graph. Candidates are texts that agree on a full LSH band of consistent weighted
samples, and every match is verified on the full vectors. Candidate pairs are never materialized as rows:

* Exact duplicates are collapsed up front and count once in the document frequencies.
* A text is pruned if the fraction of its weight shared with all other texts combined is below the threshold.
* Each text is first compared with a pivot, the most representative text in its buckets. This resolves
  even a very large cluster of near duplicates in linear time.
* In skewed buckets where many texts remain unmerged, e.g. because of shared boilerplate, only weight
  shared with other clusters counts from then on, so a text's own duplicates no longer keep it a candidate.
  Buckets that are still skewed are split by their rarest shingles; see :mod:`reelwright.llm.crowds`.
* In buckets that still contain multiple clusters, probes are compared with all other texts in tiles of
  bounded size. A candidate is skipped only if its weights alone rule out a match.

Null texts are treated as empty, a text shorter than one shingle becomes a single shingle, and long texts
are not truncated. The similarity threshold is inclusive. Extra columns are ignored regardless of their
names. Empty input produces empty output.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    asc_nulls_last,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from reelwright.llm.corpus import (
    select_id_and_text,
    vectors_to_arrow,
    arrow_to_vectors,
    sanitize_text,
)
from reelwright.llm.crowds import split_skewed_buckets
from reelwright.llm.shingles import build_shingle_vectors
from reelwright.llm.weighted_sampling import (
    generate_sample_seeds,
    find_spanning_edges,
    weighted_samples,
)
from reelwright.operators.graphs import connected_components
from reelwright.operators.joins import lookup_join
from reelwright.operators.ordering import dedup_first
from reelwright.scratch import (
    materialize,
    materialize_and_cleanup,
    materialize_with_count,
    materialize_with_metrics,
    release,
)
from reelwright.session import override_settings, default_task_count

# Every step is materialized, so its shuffle files can be deleted immediately instead of accumulating.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_ROUNDING_TOLERANCE = 1e-9

# Below this many shingles, a tile's startup overhead exceeds its comparison cost.
_MIN_TILE_SHINGLES = 5_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH search parameters for near-duplicate detection.

    A pair with similarity s is missed with probability (1 - s ** band_size) ** bands: by default 1 in
    14,000 at 0.8 and 1 in two billion at 0.9. ``idf_floor`` is the weight of a shingle found in every text
    relative to one found in a single text. At 0, the more often a text is duplicated, the more small edits
    outweigh the shared content. ``tile_shingles`` bounds task memory, and a bucket is skewed if it has more
    than ``crowd_texts`` texts outside its largest cluster. Neither of these two settings affects recall.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_floor: float = 0.5
    bands: int = 24
    band_size: int = 5
    tile_shingles: int = 250_000
    crowd_texts: int = 256
    seed: int = 0


def _text_digest() -> Column:
    return unhex(sha2(sanitize_text(), 256)).alias("digest")


def _assign_lsh_buckets(vectors: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each text to one LSH ``bucket`` per band."""
    seeds = generate_sample_seeds(
        similarity.bands * similarity.band_size, similarity.seed
    )

    @arrow_udf("array<bigint>")
    def compute_signatures(shingles: pa.Array, weights: pa.Array) -> pa.Array:
        weighted_sets = zip(
            arrow_to_vectors(shingles), arrow_to_vectors(weights), strict=True
        )
        return vectors_to_arrow(
            [weighted_samples(*weighted_set, seeds) for weighted_set in weighted_sets],
            np.int64,
        )

    signatures = vectors.withColumn(
        "samples", compute_signatures("shingles", "weights")
    ).drop("shingles", "weights")
    band_size = similarity.band_size
    return (
        materialize(signatures)
        .withColumn("band", explode(sequence(lit(0), lit(similarity.bands - 1))))
        .withColumn(
            "bucket",
            xxhash64(
                "band", F.slice("samples", col("band") * band_size + 1, band_size)
            ),
        )
        .drop("samples", "band")
    )


def _block_count(size_expr: str, similarity: SimilarityConfig) -> Column:
    return ceil(expr(size_expr) / similarity.tile_shingles)


def _limit_tile_size(
    similarity: SimilarityConfig, shingles_per_task: float
) -> SimilarityConfig:
    """Cap the tile size at one task's share of the work, so a single large group is spread across executors."""
    return replace(
        similarity,
        tile_shingles=min(
            similarity.tile_shingles, max(int(shingles_per_task), _MIN_TILE_SHINGLES)
        ),
    )


def _assign_pivot_tiles(buckets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each text to a tile with its pivot: the text in its buckets with the most frequent shingles.

    With shared boilerplate, that pivot may be unrelated. A text in a large bucket is therefore also
    paired with the pivot of its smallest bucket, which contains its own near duplicates.
    """
    pivot_agg = expr("min(struct(rarity, text_no)) AS pivot")
    bucket_stats = (
        buckets.groupBy("bucket")
        .agg(pivot_agg, count("*").alias("texts"))
        .filter("texts > 1")
    )
    nearest_pivot_sql = f"if(max(texts) > {similarity.crowd_texts}, min(struct(texts, pivot)).pivot, min(pivot))"
    candidates, metrics = materialize_with_metrics(
        lookup_join(buckets, bucket_stats, "bucket")
        .groupBy("text_no", "size")
        .agg(
            expr(
                f"array_distinct(array(min(pivot).text_no, {nearest_pivot_sql}.text_no)) AS pivots"
            )
        )
        .selectExpr("text_no", "size", "explode(pivots) AS pivot")
        .filter("pivot <> text_no"),
        work=expr("coalesce(sum(size), 0)"),
    )
    similarity = _limit_tile_size(
        similarity, metrics["work"] / default_task_count(buckets.sparkSession)
    )
    pivots = candidates.groupBy("pivot").agg(
        _block_count("sum(size)", similarity).alias("blocks")
    )
    candidates = lookup_join(candidates, pivots, "pivot").selectExpr(
        "xxhash64(pivot, pmod(xxhash64(text_no), blocks)) AS tile",
        "text_no",
        "false AS probe",
    )
    pivots = pivots.selectExpr("pivot", "explode(sequence(0L, blocks - 1)) AS block")
    tile_assignments = candidates.union(
        pivots.selectExpr("xxhash64(pivot, block)", "pivot", "true")
    )
    return tile_assignments.withColumn("group", col("text_no"))


def _prune_by_overlap_bound(members: DataFrame, threshold: float) -> DataFrame:
    """Prune texts that cannot match any other text in their bucket, whichever shingles they share.

    A match requires an overlap of at least t / (1 + t) of the pair's combined weight, and overlap cannot
    exceed a text's ``shared`` weight. This bounds the weight of the texts it can match. A text is ``close``
    if that bound is at least its own weight, so the lighter text of every matching pair is ``close``.
    """
    max_match_weight = col("shared") * (1 + 1 / threshold) - col("weight")
    candidates = members.filter(col("shared") >= threshold * col("weight"))
    bucket_stats = candidates.groupBy("bucket").agg(
        F.min("weight").alias("lightest"), count("*").alias("texts")
    )
    return (
        lookup_join(candidates, bucket_stats.filter("texts > 1"), "bucket")
        .filter(max_match_weight >= col("lightest"))
        .select(
            "bucket",
            "text_no",
            "size",
            "weight",
            "group",
            (max_match_weight >= col("weight")).alias("close"),
        )
    )


def _find_candidate_buckets(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find buckets that may still contain a cross-group match, with their total and probe shingle counts.

    Every such match includes a text outside the ``largest`` group and a ``close`` text. The smaller of
    those two sets is used as the probes.
    """
    group_stats = members.groupBy("bucket", "group").agg(
        count("*").alias("texts"),
        F.sum("size").alias("size"),
        expr("sum(if(close, size, 0)) AS close_size"),
        expr("bit_xor(xxhash64(text_no)) AS roster"),
    )
    return (
        group_stats.groupBy("bucket")
        .agg(
            bit_xor("roster").alias("roster"),
            expr("max(struct(size, group)).group AS largest"),
            expr(f"sum(texts) - max(texts) > {similarity.crowd_texts} AS crowded"),
            expr("sum(close_size) < sum(size) - max(size) AS few_close"),
            expr("least(sum(close_size), sum(size) - max(size)) AS probe_shingles"),
            F.sum("size").alias("all_shingles"),
        )
        .filter("probe_shingles > 0")
    )


def _compute_cross_group_weights(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """Sum the weight ``shared`` with members of other groups per ``text_no``, omitting texts that share none."""
    texts = (
        members.select("text_no", "group")
        .distinct()
        .hint("shuffle_hash")
        .join(vectors, "text_no")
    )
    entries = inline(arrays_zip("shingles", "weights")).alias("shingle", "weight")
    postings = texts.select("text_no", "group", entries)
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(expr("min(group) <> max(group) AS common"))
        .filter("common")
    )
    shared_postings = lookup_join(
        postings, shared_shingles.hint("shuffle_hash"), "shingle", "semi"
    )
    return materialize(
        shared_postings.groupBy("text_no").agg(F.sum("weight").alias("shared"))
    )


def _refine_skewed_buckets(
    members: DataFrame,
    vectors: DataFrame,
    similarity: SimilarityConfig,
    threshold: float,
) -> DataFrame:
    """Prune skewed buckets again using only cross-group shared weight, then split what remains."""
    skewed_buckets, num_skewed = materialize_with_count(
        _find_candidate_buckets(members, similarity).filter("crowded").select("bucket")
    )
    if not num_skewed:
        return members
    skewed_members, other_members = (
        lookup_join(members, skewed_buckets, "bucket", how) for how in ("semi", "anti")
    )
    shared_weights = _compute_cross_group_weights(skewed_members, vectors)
    candidates = materialize(
        _prune_by_overlap_bound(
            skewed_members.join(shared_weights, "text_no"), threshold
        )
    )
    split_buckets = partial(
        split_skewed_buckets, candidates, vectors, threshold, similarity.crowd_texts
    )
    return materialize_and_cleanup(lambda: other_members.unionByName(split_buckets()))


def _assign_remaining_tiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign tiles so that every probe in a candidate bucket is compared with all other texts in that bucket.

    Tiles form a grid, with probes hash-partitioned into rows and all texts into columns. Buckets with
    identical members are deduplicated.
    """
    buckets, metrics = materialize_with_metrics(
        dedup_first(
            _find_candidate_buckets(members, similarity), ["roster"], ["bucket"]
        ),
        work=expr("coalesce(sum(double(probe_shingles) * all_shingles), 0D)"),
    )
    similarity = _limit_tile_size(
        similarity,
        math.sqrt(metrics["work"] / default_task_count(members.sparkSession)),
    )
    size_col_by_axis = {"tile_rows": "probe_shingles", "tile_columns": "all_shingles"}
    buckets = buckets.withColumns(
        {
            axis: _block_count(size_col, similarity)
            for axis, size_col in size_col_by_axis.items()
        }
    )
    row_sql = "pmod(xxhash64(text_no), tile_rows)"
    column_sql = "pmod(xxhash64(text_no), tile_columns)"
    column_tiles_sql = f"transform(sequence(0L, tile_rows - 1), n -> (n AS tile_row, {column_sql} AS tile_column))"
    row_tiles_sql = f"transform(sequence(0L, tile_columns - 1), n -> ({row_sql} AS tile_row, n AS tile_column))"
    return (
        lookup_join(members, buckets, "bucket")
        .withColumn("probes", expr("if(few_close, close, group <> largest)"))
        .selectExpr(
            "*",
            f"inline(if(probes, array_union({column_tiles_sql}, {row_tiles_sql}), {column_tiles_sql}))",
        )
        .selectExpr(
            "xxhash64(bucket, tile_row, tile_column) AS tile",
            "text_no",
            f"probes AND tile_row = {row_sql} AS probe",
            "group",
        )
    )


def _find_verified_components(
    tile_assignments: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Compare each tile's probes with its other texts and map each matched ``group`` to its connected ``component``."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("probe", "descending")])
        flat_arrays = (
            tile[name].combine_chunks().flatten().to_numpy()
            for name in ("shingles", "weights")
        )
        sizes, groups, is_probe = (
            tile[name].to_numpy() for name in ("size", "group", "probe")
        )
        edges = find_spanning_edges(
            *flat_arrays, sizes, groups, is_probe.sum(), threshold
        )
        return pa.table(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["a", "b"]
        )

    tiles = (
        tile_assignments.hint("shuffle_hash").join(vectors, "text_no").groupBy("tile")
    )
    edges = tiles.applyInArrow(find_tile_edges, "a bigint, b bigint")
    return materialize(connected_components(edges).toDF("group", "component"))


def _merge_groups(df: DataFrame, components: DataFrame) -> DataFrame:
    merged = lookup_join(df, components, "group", "left")
    return merged.withColumn("group", coalesce("component", "group")).drop("component")


def _cluster_distinct_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``digest``, ``class_id``, ``class_size`` and ``stays`` (whether it is retained) for each distinct text.

    Exact duplicates are found on narrow rows, so texts are shuffled only if there are too many duplicates to broadcast.
    """
    threshold = similarity.threshold - _ROUNDING_TOLERANCE
    with override_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        hashed_docs = materialize(
            select_id_and_text(docs)
            .select("*", _text_digest(), octet_length("text").alias("bytes"))
            .withColumn("text_no", monotonically_increasing_id())
        )
        digest_aggs = (
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            F.min("text_no").alias("group"),
        )
        digest_index = materialize(hashed_docs.groupBy("digest").agg(*digest_aggs))
        duplicate_ids = hashed_docs.select("text_no").join(
            digest_index.selectExpr("group AS text_no"), "text_no", "anti"
        )
        distinct_texts = hashed_docs.join(materialize(duplicate_ids), "text_no", "anti")
        vectors = build_shingle_vectors(
            distinct_texts, similarity.shingle_words, similarity.idf_floor, threshold
        )
        release(hashed_docs)

        buckets = _assign_lsh_buckets(vectors, similarity)
        pivot_components = _find_verified_components(
            _assign_pivot_tiles(buckets, similarity), vectors, threshold
        )
        members = _prune_by_overlap_bound(
            buckets.withColumn("group", col("text_no")), threshold
        )
        members = _refine_skewed_buckets(
            materialize(_merge_groups(members, pivot_components)),
            vectors,
            similarity,
            threshold,
        )
        tile_components = _find_verified_components(
            _assign_remaining_tiles(members, similarity), vectors, threshold
        )
        release(vectors)

    clustered = _merge_groups(
        _merge_groups(digest_index, pivot_components), tile_components
    )
    clusters = clustered.groupBy("group").agg(
        expr("min(struct(isnull(first_id), first_id, digest)) AS first"),
        F.sum("copies").alias("class_size"),
    )
    return lookup_join(clustered, clusters, "group").selectExpr(
        "digest",
        "first.first_id AS class_id",
        "class_size",
        "digest = first.digest AS stays",
    )


def mark_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each row.

    ``class_id`` is the smallest id in the cluster, and that row is marked as kept. Null ids sort last, and
    rows with the same id and text get the same result.
    """
    text_clusters = materialize_and_cleanup(
        partial(_cluster_distinct_texts, docs, similarity)
    )
    doc_clusters = lookup_join(
        docs.select("doc_id", _text_digest()), text_clusters, "digest", "left"
    )
    return doc_clusters.selectExpr(
        "doc_id", "class_id", "class_size", "stays AND doc_id <=> class_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, even if that id is duplicated."""
    dropped_digests = materialize_and_cleanup(
        lambda: _cluster_distinct_texts(docs, similarity)
        .filter("NOT stays")
        .select("digest")
    )
    hashed_docs = docs.select(struct("*").alias("row"), "doc_id", _text_digest())
    distinct_docs = dedup_first(hashed_docs, ["digest"], [asc_nulls_last("doc_id")])
    return distinct_docs.join(
        dropped_digests.hint("shuffle_hash"), "digest", "anti"
    ).select("row.*")
