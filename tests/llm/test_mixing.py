"""Test source mixing targets against naive water-filling, and budgets against exhaustive subset search."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, octet_length

from reelwright.llm import queries
from reelwright.llm.knapsack import EXACT_TOKENS, fit_budget, nearest_subset_sum
from reelwright.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from tests.llm.support import (
    DOCUMENTS,
    make_edge_case_documents,
    prose,
    read_stored_rows,
)
from tests.support import make_df, rows, shuffled_bytes

WEIGHTS_SCHEMA = "source string, weight double"


def exact_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: n % 3 + 1 for n, source in enumerate(sources)}
    capped = {}
    while True:
        level = (sum(sizes.values()) - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s, w in weights.items()
            if s not in capped and w * level > 3 * sizes[s]
        }
        if not newly_capped:
            return {
                source: weight * level for source, weight in weights.items()
            } | capped
        capped |= newly_capped


def assert_valid_mixture(plan, docs):
    word_counts = {
        doc_id: len((text or "").encode().split()) for doc_id, text, _ in docs
    }
    sizes = Counter()
    sampled_sizes = Counter()
    copy_counts = defaultdict(set)
    for doc_id, _, source in docs:
        sizes[source] += word_counts[doc_id]
    targets, plan = exact_targets(sizes), plan.collect()
    assert {row.doc_id: row["size"] for row in plan} == word_counts and len(
        plan
    ) == len(word_counts)
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        sampled_sizes[row.source] += row["size"] * row.copies
        copy_counts[row.source].add(row.copies)
    assert all(
        abs(sampled_sizes[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert all(
        max(counts) <= min(min(counts) + 1, 3) for counts in copy_counts.values()
    )


def test_query_meets_targets_to_nearest_word(spark, corpus):
    docs = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in read_stored_rows(corpus, "documents")
    ]
    assert_valid_mixture(queries.source_mix(spark, corpus), docs)


def test_small_sources_are_capped_and_mix_is_deterministic(spark):
    rng = random.Random(5)
    sources = (
        ["big"] * 600
        + ["Z"] * 5
        + ["é"] * 70
        + ["🎬"] * 150
        + ["\uffff"] * 60
        + [None] * 200
    )
    docs = [
        (n, prose(n, rng.randrange(30)), source) for n, source in enumerate(sources)
    ] + [(-1, "", "empty")]
    docs_df = make_df(spark, "doc_id bigint, text string, source string", docs)
    weights = assign_cyclic_weights(docs_df, [1, 2, 3])
    plan = plan_mix(docs_df, weights)
    assert_valid_mixture(plan, docs)
    assert rows(plan_mix(docs_df, weights, seed=1)) != rows(plan)
    mixed = mix_sources(docs_df.repartition(5, "text"), weights)
    assert rows(mixed.groupBy("doc_id").count()) == rows(
        plan.filter("copies > 0").select("doc_id", "copies")
    )


def test_custom_budget_and_size_with_missing_source_weight(spark):
    docs = make_df(
        spark, DOCUMENTS, [(n, "x" * (n % 7), None, "abc"[n % 3]) for n in range(300)]
    )
    weights = make_df(spark, WEIGHTS_SCHEMA, [("a", 0.2), ("b", 0.8), ("absent", 5.0)])
    mixed = mix_sources(docs, weights, budget=500, size=length("text"))
    assert rows(mixed.groupBy("source").agg(F.sum(length("text")))) == [
        ("a", 100),
        ("b", 400),
    ]


@pytest.mark.parametrize("seed", range(25))
def test_nearest_subset_sum_matches_brute_force(seed):
    rng = random.Random(seed)
    lengths = np.array(rng.sample(range(1, 90), 4))
    counts = np.array(rng.choices(range(7), k=4))
    target = rng.randrange(lengths @ counts + 1)
    quotas = nearest_subset_sum(lengths, counts, target, seed)
    assert (0 <= quotas).all() and (quotas <= counts).all()
    subsets = product(*(range(count + 1) for count in counts))
    assert abs(lengths @ quotas - target) == min(
        abs(lengths @ subset - target) for subset in subsets
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 3_000)
    counts = 10**10 // lengths
    budget = int(lengths @ counts) // 3 + 7
    quotas = fit_budget(lengths, counts, budget, seed=0)
    assert lengths @ quotas == budget and quotas / counts == pytest.approx(
        1 / 3, rel=1e-3
    )


def test_selects_long_document_when_short_documents_cannot_fill_budget():
    assert fit_budget(
        np.array([100, 300_000]), np.array([6_000, 1]), 750_000, seed=0
    ).tolist() == [4_500, 1]


@pytest.mark.parametrize("seed", range(25))
def test_fit_budget_matches_brute_force_for_long_documents(seed):
    rng = random.Random(seed)
    lengths = np.array(
        [
            rng.randrange(1, 500),
            *rng.sample(range(EXACT_TOKENS + 1, 5 * EXACT_TOKENS), 3),
        ]
    )
    counts = np.array([rng.randrange(1_000), *rng.choices(range(1, 7), k=3)])
    budget = rng.randrange(lengths @ counts + 1)
    quotas = fit_budget(lengths, counts, budget, seed)
    assert (0 <= quotas).all() and (quotas <= counts).all()
    subset_sums = np.unique(lengths @ np.indices(counts + 1).reshape(4, -1))
    assert lengths @ quotas == subset_sums[np.argmin(np.abs(subset_sums - budget))]


def test_large_infeasible_budget_uses_nearest_sum_and_preserves_length_distribution():
    lengths = np.array([777, 2**17, 2**18])
    counts = np.array([1, 10**7, 10**7])
    quotas = fit_budget(lengths, counts, 2**17 * 10**7 + 1_000, seed=0)
    assert lengths @ quotas == 2**17 * 10**7 + 777
    assert quotas[1:] / counts[1:] == pytest.approx(1 / 3, rel=1e-3)


def test_fit_budget_matches_brute_force_for_lengths_with_common_divisor():
    lengths = np.array([30, 42])
    counts = np.array([6, 5])
    subset_sums = np.unique(lengths @ np.indices(counts + 1).reshape(2, -1))
    for budget in range(lengths @ counts + 1):
        assert (
            lengths @ fit_budget(lengths, counts, budget, seed=0)
            == subset_sums[np.argmin(np.abs(subset_sums - budget))]
        )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    weights = assign_cyclic_weights(docs, [1, 2, 3])
    plan = rows(plan_mix(docs, weights))
    mixed = mix_sources(docs, weights)
    assert len(plan) == docs.count() and mixed.count() == sum(row[-1] for row in plan)
    assert mixed.dtypes == docs.dtypes and set(rows(mixed)) <= set(rows(docs))
    assert (1, None, 0, 3, 9.0, 3) in plan
    empty_df = docs.limit(0)
    assert (
        plan_mix(empty_df, weights).count()
        == mix_sources(empty_df, assign_cyclic_weights(empty_df, [1])).count()
        == 0
    )


@pytest.mark.parametrize(
    ("step", "beyond", "miss"), [(3, 2, -1), (8, 5, 3), (512, 200, -199)]
)
def test_padded_lengths_with_one_unpadded_document_skip_exhaustive_search(
    monkeypatch, step, beyond, miss
):
    monkeypatch.delattr("reelwright.llm.knapsack._nearest_by_exchange")
    lengths = np.append(1, step * np.arange(1, 501))
    counts = np.append(1, np.full(500, 100))
    budget = step * 4_000_000 + beyond
    quotas = fit_budget(lengths, counts, budget, 0)
    assert (
        lengths @ quotas == budget + miss
        and (0 <= quotas).all()
        and (quotas <= counts).all()
    )


def test_mixing_does_not_shuffle_text_column(spark):
    docs = make_df(
        spark,
        DOCUMENTS,
        [(n, prose(n, 2_000 + n % 5), None, "abc"[n % 3]) for n in range(90)],
    )
    weights = make_df(spark, WEIGHTS_SCHEMA, [("a", 1.0), ("b", 2.0), ("c", 4.0)])
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0]
    assert shuffled_bytes(spark, lambda: mix_sources(docs, weights)) < text_bytes / 5
