"""Test hard negative mining and lookup table scoring against brute-force dot products."""

import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from reelwright.llm.bit_planes import (
    PackedCandidates,
    pack_planes,
    build_subset_sum_tables,
)
from reelwright.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tests.llm.support import read_stored_rows
from tests.support import rows, shuffled_rows

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.string()}
)
SMALL_TILES = MiningConfig(stripe_bytes=2_000, block_bytes=500)


def table(spark, records):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in records], SCHEMA)
    )


def dot_product(left, right):
    return sum(a * b for a, b in zip(left, right, strict=False))


def brute_force_triplets(records, every, config=MiningConfig()):
    vectors = {
        n: ([math.floor(config.scale * x) for x in vector], label)
        for n, vector, label in records
    }
    triplets = []
    for anchor, (anchor_vector, anchor_label) in vectors.items():
        if anchor % every == 0:
            ranked = sorted(
                (-dot_product(anchor_vector, vector), n, label)
                for n, (vector, label) in vectors.items()
                if n != anchor
            )
            for positive, score in [
                (n, -negated_score)
                for negated_score, n, label in ranked
                if label == anchor_label
            ][: config.positives]:
                low, high = config.min_percent * score, config.max_percent * score
                negatives = [
                    (n, -negated_score)
                    for negated_score, n, label in ranked
                    if label != anchor_label and low <= -100 * negated_score <= high
                ]
                triplets += [
                    (anchor, positive, rank, n, score, s)
                    for rank, (n, s) in enumerate(negatives[: config.negatives], 1)
                ]
    return sorted(triplets)


COMPONENTS = st.one_of(
    st.integers(-130, 130),
    st.integers(-(2**28), 2**28),
    st.sampled_from([-1, 0, 127, -128, 128]),
)
VECTORS = st.lists(st.lists(COMPONENTS, max_size=20), min_size=1, max_size=8)


@settings(max_examples=300, deadline=None, database=None)
@given(VECTORS, VECTORS)
def test_lookup_tables_give_exact_dot_products(anchors, candidates):
    mask = np.arange(len(candidates)) != 1
    packed = PackedCandidates(pack_planes(pa.array(candidates, pa.list_(pa.int64()))))
    scores = packed.scores(
        build_subset_sum_tables([np.array(anchor, np.int64) for anchor in anchors]),
        mask,
    )
    assert scores.tolist() == [
        [dot_product(a, c) for i, c in enumerate(candidates) if mask[i]]
        for a in anchors
    ]


def test_corpus_triplets_match_brute_force(spark, corpus):
    expected = brute_force_triplets(
        [tuple(row.values()) for row in read_stored_rows(corpus, "embeddings")],
        every=20,
    )
    vectors = spark.read.parquet(f"{corpus}/embeddings.parquet")
    assert len(expected) == 25 * 5 * 10
    assert rows(mine_hard_negatives(vectors, col("vec_id") % 20 == 0)) == expected


@pytest.mark.parametrize(
    "how",
    [
        MiningConfig(),
        replace(SMALL_TILES, positives=40, negatives=3, max_percent=100, scale=1),
    ],
)
def test_ties_and_skewed_labels_match_brute_force_across_tile_sizes(spark, how):
    rng = random.Random(3)
    records = [
        (n, [rng.randint(-2, 2) for _ in range(3)], rng.choice("aaabcd"))
        for n in range(-50, 100)
    ]
    records += [(n, [1, 1, 1], "ab"[n % 2]) for n in range(100, 175)]
    assert rows(
        mine_hard_negatives(table(spark, records), col("vec_id") % 5 == 0, how)
    ) == brute_force_triplets(records, 5, how)


def test_does_not_shuffle_a_row_per_pair(spark):
    vectors = spark.range(20_000).selectExpr(
        "id AS vec_id", "array(sin(id), cos(id)) AS embedding", "id % 2 AS label"
    )
    assert (
        shuffled_rows(
            spark, lambda: mine_hard_negatives(vectors, col("vec_id") % 100 == 0)
        )
        < 5 * 20_000
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0.5], "a"),
        (1, [1.0], "a"),
        (2, [], "a"),
        (3, [0.5] * 30_000, "b"),
        (4, [0.0, 0.0], "b"),
    ]
    valid_rows += [
        (5, [-1.0], "a"),
        (-(2**63), [0.7, -1e-9], ""),
        (2**63 - 1, [0.7, 1000.0], "b"),
    ]
    invalid_rows = [
        (None, [0.5], "b"),
        (6, None, "b"),
        (7, [0.5], None),
        (8, [0.5, None], "b"),
        (9, [0.5, math.nan], "b"),
    ]
    invalid_rows += [(10, [0.5, -math.inf], "b")]
    duplicate_id_rows = [valid_rows[0], valid_rows[1], (1, [0.5], "b")]
    conflicting_columns = dict.fromkeys(
        "vector planes scaled is_anchor tile bands rank score x _place a.b".split(),
        lit(1),
    )
    vectors = table(spark, valid_rows + invalid_rows + duplicate_id_rows).withColumns(
        conflicting_columns
    )
    expected = brute_force_triplets(valid_rows, every=1)
    assert expected and rows(mine_hard_negatives(vectors, lit(True))) == expected
    assert mine_hard_negatives(vectors, lit(False)).count() == 0
    assert mine_hard_negatives(vectors.limit(0), lit(True)).count() == 0


def test_overflow_error_includes_vector_id(spark):
    with pytest.raises(
        PySparkException, match="Scores of vector 7 could exceed 64 bits"
    ):
        mine_hard_negatives(table(spark, [(7, [1e30], "a")]), lit(True))
