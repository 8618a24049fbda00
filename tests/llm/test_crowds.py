"""Test skewed bucket splitting against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from reelwright.llm.crowds import split_skewed_buckets
from reelwright.llm.near_dedup import SimilarityConfig, mark_near_duplicates
from tests.llm.support import make_documents, prose
from tests.llm.test_near_dedup import expected_clusters
from tests.support import make_df, rows

MEMBERS_SCHEMA = (
    "bucket bigint, text_no bigint, size bigint, weight double, group bigint"
)


def split(spark, vectors, skew_threshold):
    """Put all vectors in one bucket, split it and return each resulting bucket's vector indices."""
    member_rows = [
        (0, text_no, len(vector), sum(vector.values()), text_no)
        for text_no, vector in enumerate(vectors)
    ]
    members_df = make_df(spark, MEMBERS_SCHEMA, member_rows).selectExpr(
        "*", "true AS close"
    )
    vectors_df = spark.createDataFrame(
        [
            (text_no, list(vector), list(vector.values()))
            for text_no, vector in enumerate(vectors)
        ],
        "text_no bigint, shingles array<bigint>, weights array<double>",
    )
    buckets = defaultdict(list)
    for bucket, text_no in rows(
        split_skewed_buckets(members_df, vectors_df, 0.8 - 1e-9, skew_threshold).select(
            "bucket", "text_no"
        )
    ):
        buckets[bucket].append(text_no)
    return list(buckets.values())


def make_template_vectors(count, field_cardinality):
    rng = random.Random(21)
    return [
        {
            -1: 10.0,
            **{
                100 * field + rng.randrange(field_cardinality): 1.0
                for field in range(8)
            },
        }
        for _ in range(count)
    ]


def make_variable_length_vectors(count):
    rng = random.Random(22)
    return [
        {
            -1: 6.0,
            **{
                shingle: rng.choice([1.0, 1.0, 2.0])
                for shingle in rng.sample(range(40), rng.randrange(5))
            },
        }
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    "vectors",
    [make_template_vectors(700, 6), make_variable_length_vectors(500)],
    ids=["ties", "uneven"],
)
def test_matching_pairs_share_a_bucket_after_split(spark, vectors):
    candidate_pairs = {
        pair for bucket in split(spark, vectors, 4) for pair in combinations(bucket, 2)
    }
    counters = enumerate(map(Counter, vectors))
    matches = {
        (m, n)
        for (m, a), (n, b) in combinations(counters, 2)
        if 5 * (a & b).total() >= 4 * (a | b).total()
    }
    assert matches and matches <= candidate_pairs
    assert len(candidate_pairs) < len(vectors) ** 2 / 4


def test_unsplittable_bucket_is_unchanged(spark):
    assert split(spark, [{1: 5.0 + n / 100, 2: 5.0} for n in range(60)], 4) == [
        list(range(60))
    ]


def test_large_bucket_of_templated_texts_is_split_repeatedly(spark):
    buckets = split(spark, make_template_vectors(12_000, 12), 16)
    assert max(map(len, buckets)) < 200
    assert sum(len(bucket) ** 2 for bucket in buckets) < 12_000**2 / 20


def test_templated_text_clusters_match_brute_force(spark):
    rng = random.Random(23)
    texts = [
        " ".join(
            f"{prose(field, 14)} {prose(f'{field} {rng.randrange(6)}', 2)}"
            for field in range(8)
        )
        for _ in range(250)
    ]
    actual = rows(
        mark_near_duplicates(
            make_documents(spark, texts),
            SimilarityConfig(tile_shingles=5_000, crowd_texts=8),
        )
    )
    assert actual == expected_clusters(dict(enumerate(texts)))
    assert 1 < sum(kept for *_, kept in actual) < len(set(texts))
