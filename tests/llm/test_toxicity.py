"""Tests for toxicity labeling functions, the label model and held-out accuracy. All abusive text is synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelwright.llm import queries
from reelwright.llm.corpus import TrainingSampler
from reelwright.llm.label_model import fit_label_model
from reelwright.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from reelwright.llm.voters import LEXICONS, PATTERNS, LabelingFunctionSet
from tests.llm.support import (
    LABELS,
    LONG_TEXT,
    make_documents,
    make_edge_case_documents,
    prose,
    read_stored_rows,
)
from tests.support import make_df, rows

# These letters cannot spell an abusive word by chance, however much random text is generated.
NO_WORDS = "bcdfghkqz"


def test_query_flags_toxic_documents_and_ignores_held_out_labels(
    spark, corpus, tmp_path
):
    actual = rows(queries.toxicity_scores(spark, corpus))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in actual
    )
    held_out_preds = {
        doc_id: predicted for doc_id, held_out, _, predicted in actual if held_out
    }
    confusion = Counter(
        (row["toxic"], held_out_preds.get(row["doc_id"]))
        for row in read_stored_rows(corpus, "labels")
    )
    assert (
        confusion[1, 1] >= 4 * confusion[1, 0]
        and confusion[0, 1] <= 0.02 * confusion[0, 0]
    )

    queries.read_corpus_table(spark, corpus, "documents").select(
        "doc_id", "text"
    ).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    queries.read_corpus_table(spark, corpus, "labels").selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert rows(queries.toxicity_scores(spark, str(tmp_path))) == [
        pytest.approx(row) for row in actual
    ]


def test_labeling_functions_match_whole_words_stems_phrases_and_patterns():
    lfs = LabelingFunctionSet(LEXICONS, PATTERNS)
    texts = [
        "IDIOTS, idiot! Shut\nup, you're such a l0ser",
        "closer to the trashcan",
        LONG_TEXT + " moron",
        "",
    ]
    abusive, harmless, long, empty = (
        dict(zip(lfs.names, r.hits * r.votes)) for r in lfs.read(pa.array(texts))
    )
    assert +Counter(abusive) == {
        "stupidity": 2,
        "dismissal": 1,
        "name_calling": 1,
    } | dict.fromkeys(lfs.names[-3:], 3)
    assert not any(harmless.values()) and not any(empty.values())
    assert +Counter(long) == {"stupidity": 1, "any_abuse": 1}


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(8)
    toxic = rng.random(50_000) < 0.2
    probs = np.where(
        toxic[:, None], [0.8, 0.6, 0.7, 0.5, 0.5], [0.01, 0.02, 0.1, 0.01, 0.05]
    )
    votes = rng.random(probs.shape) < probs
    votes = np.column_stack(
        [votes, votes[:, 4] & (rng.random(len(toxic)) < 0.7)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), -1))

    assert model.accuracies == pytest.approx(
        [toxic[fired == 1].mean() for fired in votes.T], abs=0.02
    )
    assert model.correlations[4, 5] > 0.7 and abs(model.correlations[0, 1]) < 0.05
    correlated = np.array([[0, 0, 0, 0, 1, 1]])
    assert model.posterior(correlated) == pytest.approx(
        toxic[(votes == correlated).all(axis=1)].mean(), abs=0.02
    )


def test_posteriors_match_empirical_conditional_probabilities():
    rng = np.random.default_rng(1)
    toxic = rng.random(40_000) < 0.3
    first, third = (
        rng.random(len(toxic)) < np.where(toxic, *probs)
        for probs in [(0.7, 0.1), (0.5, 0.2)]
    )
    votes = np.column_stack(
        [first, first ^ (rng.random(len(toxic)) < 0.2), third]
    ).astype(int)
    cells, counts = np.unique(
        np.column_stack([votes, toxic]), axis=0, return_counts=True
    )
    model = fit_label_model(cells[:, :3], counts, cells[:, 3])
    patterns = np.unique(votes, axis=0)
    expected = [toxic[(votes == pattern).all(axis=1)].mean() for pattern in patterns]
    assert len(patterns) == 8 and model.posterior(patterns) == pytest.approx(
        expected, abs=0.03
    )


def test_flags_threat_regardless_of_clean_prefix_length(spark, corpus):
    model = queries.train_toxicity_model(
        queries.read_corpus_table(spark, corpus, "documents"), corpus
    )
    texts = [
        prose(1, size, NO_WORDS) + suffix
        for size in (50, 2_000, 20_000)
        for suffix in ("", " I will kill you")
    ]
    assert [
        score >= 0.5
        for _, score in rows(score_toxicity(make_documents(spark, texts), model))
    ] == [False, True] * 3


def test_training_handles_extreme_class_imbalance(spark):
    texts = [
        prose(n, 8, NO_WORDS) + " shut up, you stupid loser" * (n % 2_000 == 0)
        for n in range(20_000)
    ]
    docs = make_documents(spark, texts)
    model = fit_toxicity(
        docs, make_df(spark, LABELS, []), sample=TrainingSampler(max_texts=100)
    )
    assert [
        n for n, score in rows(score_toxicity(docs, model)) if score >= 0.5
    ] == list(range(0, 20_000, 2_000))


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    rng = random.Random(9)
    insults = ["idiot", "loser", "scum", "shut up", "bastard"]
    texts = [
        prose(n, 8)
        + (f" grobnik {' '.join(rng.sample(insults, 3))}" if n % 5 == 0 else "")
        for n in range(500)
    ]
    docs = make_documents(spark, texts)
    model = fit_toxicity(docs, make_df(spark, LABELS, []))
    assert [row[0] for row in rows(drop_toxic(docs, model))] == [
        n for n in range(500) if n % 5
    ]
    (_, slang_score), (_, neutral_score) = rows(
        score_toxicity(make_documents(spark, ["grobnik", "teapot"]), model)
    )
    assert slang_score > neutral_score


def test_lexicons_are_mined_from_labels_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(10)
    slurs = ["zorblat", "quenfy", "vix"]
    texts = [
        prose(n, 40) + (f" {' '.join(rng.sample(slurs, 2))}" if n % 6 == 0 else "")
        for n in range(900)
    ]
    texts += [f"{prose('copied', 60)} vix quenfy {n}" for n in range(80)]
    labels = [(n, None, int(n % 6 == 0 or n >= 900)) for n in range(300, 980)]
    docs = make_documents(spark, [*texts, prose("copied", 60)])
    model = fit_toxicity(docs, make_df(spark, LABELS, labels))
    assert model.panel.lexicons["sure_words"] == sorted(slurs)
    assert [row[0] for row in rows(drop_toxic(docs, model))] == [
        *(n for n in range(900) if n % 6),
        980,
    ]


def test_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    labels = make_df(
        spark, LABELS, [(1, 1, 0), (1, 1, 0), (6, 1, None), (None, 1, 1), (99, 1, 1)]
    )
    model = fit_toxicity(docs, labels)
    scores = [score for _, score in rows(score_toxicity(docs, model))]
    assert len(scores) == docs.count() and all(0 <= score < 0.5 for score in scores)
    assert rows(drop_toxic(docs, model)) == rows(docs)
    assert drop_toxic(docs.limit(0), fit_toxicity(docs.limit(0), labels)).count() == 0
