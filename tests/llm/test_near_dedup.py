"""Test near-duplicate clustering against a brute-force pairwise comparison of full TF-IDF vectors."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from reelwright.llm import queries
from reelwright.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from reelwright.llm.weighted_sampling import generate_sample_seeds, weighted_samples
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    prose,
    read_stored_rows,
)
from tests.support import rows, shuffled_bytes, shuffled_rows


def count_shingles(text):
    words = text.lower().encode().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def expected_clusters(texts, idf_floor=0.5):
    shingle_counts = {text: count_shingles(text) for text in texts.values()}
    inverted_index = defaultdict(list)
    for text, shingles in shingle_counts.items():
        for shingle in shingles:
            inverted_index[shingle].append(text)
    idf = {
        s: math.log(len(shingle_counts) / len(postings)) / math.log(len(shingle_counts))
        for s, postings in inverted_index.items()
    }
    vectors = {
        text: {
            s: n * (idf_floor + (1 - idf_floor) * idf[s]) for s, n in shingles.items()
        }
        for text, shingles in shingle_counts.items()
    }
    totals = {text: sum(vector.values()) for text, vector in vectors.items()}
    clusters = {text: frozenset([text]) for text in shingle_counts}
    for a, b in {
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    }:
        overlap = sum(
            min(vectors[a][s], vectors[b][s])
            for s in vectors[a].keys() & vectors[b].keys()
        )
        if overlap / (totals[a] + totals[b] - overlap) >= 0.8 - 1e-9:
            clusters.update(
                dict.fromkeys(clusters[a] | clusters[b], clusters[a] | clusters[b])
            )
    members = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        members[clusters[text]].append(doc_id)
    return sorted(
        (n, ids[0], len(ids), n == ids[0]) for ids in members.values() for n in ids
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_query_matches_brute_force(spark, corpus):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_stored_rows(corpus, "documents")
    }
    actual = rows(queries.near_duplicates(spark, corpus))
    assert actual == expected_clusters(texts)
    assert sum(kept for *_, kept in actual) < len(set(texts.values()))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(idf_floor=0, tile_shingles=700),
        SimilarityConfig(tile_shingles=700, crowd_texts=1),
    ],
)
def test_edit_trees_chains_and_boilerplate_match_brute_force(spark, similarity):
    rng = random.Random(11)
    texts = [prose("chain", 150)]
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    for group_id in range(12):
        variants = [
            apply_random_edits(prose(group_id // 2, 160), rng.randrange(4), rng)
        ]
        for _ in range(rng.randrange(25)):
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randrange(4), rng)
            )
        texts += variants
    texts += [
        f"{prose('notice', 100)} {prose(n // 2, 30)} {n}" for n in range(100, 140)
    ]
    texts += [f"{prose('refrain', 10)} " * repeats for repeats in (10, 11, 30)]
    marked_df = mark_near_duplicates(make_documents(spark, texts), similarity)
    assert rows(marked_df) == expected_clusters(
        dict(enumerate(texts)), similarity.idf_floor
    )


@pytest.mark.parametrize("change", [0.1, 1.0, 3.0])
def test_sample_collision_rate_approximates_weighted_jaccard_similarity(change):
    rng = np.random.default_rng(12)
    shingles = rng.integers(-(2**63), 2**63, 300)
    weights_a = rng.lognormal(size=300)
    weights_b = weights_a * rng.lognormal(sigma=change, size=300)
    seeds = generate_sample_seeds(5_000, 0)
    collision_rate = np.mean(
        weighted_samples(shingles, weights_a, seeds)
        == weighted_samples(shingles, weights_b, seeds)
    )
    assert collision_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.025,
    )


def test_shuffled_rows_scale_linearly_with_cluster_size(spark):
    def build_and_check_clusters(n_copies):
        rng = random.Random(13)
        texts = [
            prose("hot", 60),
            *(apply_random_edits(prose("hot", 60), 1, rng) for _ in range(n_copies)),
        ]
        texts += [f"{prose('hot', 60)} {n}" for n in range(n_copies)]
        marked_df = mark_near_duplicates(
            make_documents(spark, texts), SimilarityConfig(tile_shingles=5_000)
        )
        assert (
            n_copies
            < marked_df.filter("doc_id = 0").first().class_size
            < 1.5 * n_copies
        )
        return marked_df

    assert shuffled_rows(
        spark, lambda: build_and_check_clusters(2_000)
    ) < 2.2 * shuffled_rows(spark, lambda: build_and_check_clusters(1_000))


def test_shuffled_bytes_scale_linearly_for_skewed_buckets_below_similarity_threshold(
    spark,
):
    def build_and_check_clusters(n_pages):
        crawled_twice = [
            f"{prose('site', 60)} {prose(n // 2, 16)} {n}" for n in range(2 * n_pages)
        ]
        two_editions = [
            f"{prose('book', 60)} {prose(f'edition {n % 2}', 12)} {n}"
            for n in range(2 * n_pages)
        ]
        templated_texts = [
            f"{prose('form', 60)} {prose(f'entry {n}', 6)}" for n in range(n_pages)
        ]
        texts = [*crawled_twice, *two_editions, *templated_texts, prose("form", 48)]
        marked_df = mark_near_duplicates(
            make_documents(spark, texts),
            SimilarityConfig(tile_shingles=5_000, crowd_texts=16),
        )
        size_counts = Counter(
            size for (size,) in marked_df.filter("kept").select("class_size").collect()
        )
        assert size_counts == {2: n_pages, n_pages: 2, 1: n_pages + 1}
        return marked_df

    assert shuffled_bytes(
        spark, lambda: build_and_check_clusters(800)
    ) < 2.2 * shuffled_bytes(spark, lambda: build_and_check_clusters(400))


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    marked = rows(mark_near_duplicates(docs))
    assert len(marked) == docs.count() and marked.count((7, 7, 4, True)) == 2
    assert {
        (1, 1, 4, True),
        (3, 1, 4, False),
        (None, 7, 4, False),
        (None, None, 1, True),
    } <= set(marked)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and set(rows(deduplicated_df)) <= set(
        rows(docs)
    )
    assert [row[0] for row in rows(deduplicated_df)] == [None, -9, 1, 4, 5, 6, 7, 8, 8]
    assert (
        drop_near_duplicates(docs.limit(0)).count()
        == mark_near_duplicates(docs.limit(0)).count()
        == 0
    )
