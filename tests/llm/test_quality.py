"""Tests for text statistics against a Python reference, and for the risk guarantee of calibrated cutoffs."""

import math
import random
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import col, expr

from reelwright.llm import queries
from reelwright.llm.quality import (
    NUM_CUTOFF_STEPS,
    QualityRule,
    calibrate_cutoffs,
    evaluate_quality,
    measure_quality,
    max_tolerated_failures,
)
from tests.llm.support import (
    DOCUMENTS,
    LABELS,
    EDGE_CASE_DOCUMENTS,
    make_documents,
    make_edge_case_documents,
    prose,
    read_stored_rows,
)
from tests.support import make_df, rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_statistics(text):
    def split_words(part):
        return re.findall(r"[^\x20\x09-\x0D]+", part)

    text = text or ""
    words = split_words(text)
    lines = list(filter(split_words, text.split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return *counts, repeated, len(words) < 10 or 100 * repeated > 20 * len(words)


def test_query_computes_statistics_and_separates_good_from_bad_documents(spark, corpus):
    actual = {row[0]: row for row in rows(queries.quality_verdicts(spark, corpus))}
    expected = {
        doc["doc_id"]: base_statistics(doc["text"])
        for doc in read_stored_rows(corpus, "documents")
    }
    assert {doc_id: row[1:7] for doc_id, row in actual.items()} == expected
    verdicts = Counter(
        (label["quality"], *actual[label["doc_id"]][6:8])
        for label in read_stored_rows(corpus, "labels")
    )
    assert verdicts[1, False, False] <= 0.05 * verdicts[1, False, True]
    assert verdicts[0, False, False] > verdicts[0, False, True]


def test_statistics_match_reference_on_repetitive_texts(spark):
    rng = random.Random(2)
    fragments = ["a ", "b ", "a\n", "#\t", "\n", " \n", "\r\n", "é\u00a0", "🎬\u2028"]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 9)], k=rng.randrange(60)))
        for _ in range(300)
    ]
    actual = rows(
        measure_quality(make_documents(spark, texts), "lang").select(*BASE_COLUMNS)
    )
    assert actual == [(n, *base_statistics(text)) for n, text in enumerate(texts)]


def test_max_tolerated_failures_matches_exact_binomial(spark):
    def exact_bound(trials):
        masses = (
            math.comb(trials, k) * 19 ** (trials - k) for k in range(trials // 20 + 1)
        )
        return bisect_right(list(accumulate(masses)), 20**trials // 1_000) - 1

    sizes = [0, 1, 134, 135, 1_000, 20_000]
    actual = make_df(spark, "n bigint", zip(sizes)).select(
        "n", max_tolerated_failures(col("n"), 0.05, 0.001)
    )
    assert rows(actual) == [(size, exact_bound(size)) for size in sizes]


def test_per_stratum_cutoffs_meet_risk_bound_on_held_out_rows(spark):
    rng, docs, labels = random.Random(3), [], []
    for doc_id in range(6_000):
        stratum, is_good = (
            "rare" if doc_id % 100 < 2 else rng.choice(["prose", None])
        ), rng.random() < 0.5
        num_symbols = round(
            rng.gauss((8 if is_good else 13) * (1 if stratum else 3), 3)
        )
        docs.append((doc_id, prose(doc_id, 50) + "#" * num_symbols, stratum, None))
        labels.append((doc_id, int(is_good), None))
    docs = make_df(spark, DOCUMENTS, docs)
    labels = make_df(spark, LABELS, labels)
    rules = [QualityRule("symbols", "n_symbols / n_words", 1.0, 0.1)]
    evaluated = evaluate_quality(
        docs, labels.filter("doc_id % 2 = 0"), rules=rules
    ).join(labels, "doc_id")
    held_out = (
        evaluated.filter("doc_id % 2 = 1")
        .groupBy("stratum", "quality")
        .agg(expr("avg(int(NOT kept))"))
    )
    rejection_rates = {
        (stratum, quality): rate for stratum, quality, rate in rows(held_out)
    }
    assert 0 < rejection_rates["prose", 1] <= 0.05 and rejection_rates["prose", 0] > 0.2
    assert rejection_rates[None, 1] <= 0.05 and rejection_rates[None, 0] > 0.9
    assert rejection_rates["rare", 0] == rejection_rates["rare", 1] == 0


def test_calibrated_cutoffs_match_brute_force_search(spark):
    rng = random.Random(5)
    rules = [
        QualityRule("first", "a", 100.0, 10.0),
        QualityRule("second", "b", 100.0, 10.0),
    ]
    docs = [
        (n, n % 3 > 0, *(rng.gauss(30 if n % 3 else 45, 8) for _ in rules))
        for n in range(900)
    ]

    def meets_risk_bound(failures):
        return (
            sum(
                math.comb(600, k) * 0.05**k * 0.95 ** (600 - k)
                for k in range(failures + 1)
            )
            <= 0.1 / 3
        )

    candidates = []
    for step, rule_mask in product(range(NUM_CUTOFF_STEPS), (1, 2, 3)):
        cutoffs = [
            100 * 0.1 ** (step / (NUM_CUTOFF_STEPS - 1)) if rule_mask & bit else None
            for bit in (1, 2)
        ]
        rejected = Counter(
            good
            for _, good, *signals in docs
            if any(c and s > c for s, c in zip(signals, cutoffs))
        )
        if meets_risk_bound(good_rejected := rejected[True]):
            candidates.append(
                (
                    good_rejected - rejected[False],
                    step,
                    rule_mask,
                    cutoffs,
                    good_rejected,
                    rejected[False],
                )
            )
    df = make_df(spark, "doc_id bigint, good boolean, a double, b double", docs)
    metrics = df.selectExpr(
        "doc_id", "a", "b", "'all' AS stratum", "false AS base_failed"
    )
    actual = calibrate_cutoffs(
        metrics, df.selectExpr("doc_id", "int(good) AS quality"), rules
    )
    assert rows(actual.select("cutoffs", "good_rejected", "bad_rejected")) == [
        min(candidates)[3:]
    ]


def test_more_strata_reduce_tolerated_failures(spark):
    def get_tolerated_failures(num_other_strata):
        strata = ["main"] * 1_020 + [f"other {n}" for n in range(num_other_strata)]
        docs = [
            (n, prose(n, 12) + "#" * 9 * (n < 20), stratum, None)
            for n, stratum in enumerate(strata)
        ]
        labels = make_df(spark, LABELS, [(n, int(n >= 20), None) for n, *_ in docs])
        return (
            calibrate_cutoffs(
                measure_quality(make_df(spark, DOCUMENTS, docs), "lang"), labels
            )
            .first()
            .tolerated
        )

    assert 50 > get_tolerated_failures(0) > get_tolerated_failures(200) > 0


def test_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    labels = make_df(
        spark, LABELS, [(7, 1, 0), (7, 0, 0), (8, None, 0), (None, 0, 0), (99, 1, 0)]
    )
    actual = rows(evaluate_quality(docs, labels).select(*BASE_COLUMNS, "kept"))
    assert Counter(row[:7] for row in actual) == Counter(
        (n, *base_statistics(t)) for n, t, *_ in EDGE_CASE_DOCUMENTS
    )
    assert all(kept != base_failed for *_, base_failed, kept in actual)
    assert evaluate_quality(docs.limit(0), labels.limit(0)).count() == 0
    with pytest.raises(ValueError, match="risk"):
        evaluate_quality(docs.limit(0), labels, risk=1)
