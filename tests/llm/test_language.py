"""Test language identification for held-out accuracy and probability calibration."""

import random
from functools import reduce

import numpy as np
import pytest

from reelwright.llm import queries, subword_model
from reelwright.llm.corpus import TrainingSampler
from reelwright.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import (
    DOCUMENTS,
    make_documents,
    make_edge_case_documents,
    prose,
    read_stored_rows,
)
from tests.support import make_df, rows

# Synthetic languages that share most of their letters.
LETTERS = {"aa": "abcdeiomnrst", "bb": "abcdeiomnrsu", "cc": "aabcdeeiomnk"}


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        (prose((lang, n), 80, letters), lang)
        for lang, letters in LETTERS.items()
        for n in range(150)
    ]
    return make_df(
        spark,
        DOCUMENTS,
        [(n, text, lang, None) for n, (text, lang) in enumerate(texts)],
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, TrainingSampler(300))


def test_query_is_accurate_on_held_out_documents(spark, corpus):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_stored_rows(corpus, "documents")
    }
    predictions = queries.language_guesses(spark, corpus).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.99
    )


def test_held_out_labels_do_not_leak_into_training(spark, training, tmp_path):
    relabelled = training.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 4 = 2, 'leak', lang) AS lang"
    )
    relabelled.write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row.lang_pred
        for row in queries.language_guesses(spark, str(tmp_path)).collect()
    } == set(LETTERS)


def test_probabilities_of_short_texts_are_calibrated(spark, model):
    rng = random.Random(7)
    labels = rng.choices(list(LETTERS), k=1_500)
    texts = [
        prose(n, rng.randint(1, 6), LETTERS[lang]) for n, lang in enumerate(labels)
    ]
    _, predictions, probabilities, rejected = map(
        np.array, zip(*rows(identify_languages(make_documents(spark, texts), model)))
    )
    correct = predictions == labels
    assert abs(correct.mean() - probabilities.mean()) < 0.06
    assert (
        0.1 < rejected.mean() < 0.9
        and correct[~rejected].mean() >= 0.9 > correct[rejected].mean()
    )


def test_rejects_unknown_script_and_predicts_from_full_text(spark, model):
    texts = [
        prose(1, 200, "абвгдежзик"),
        prose(2, 8_000, LETTERS["aa"]) + " " + prose(3, 30_000, LETTERS["cc"]),
    ]
    unknown_script, mixed_language = rows(
        identify_languages(make_documents(spark, texts), model)
    )
    assert unknown_script[3] and (mixed_language[1], mixed_language[3]) == ("cc", False)


def test_model_is_independent_of_partitioning(training, model):
    retrained = fit_language_model(
        training.repartition(3, "text"), TrainingSampler(300)
    )
    assert np.array_equal(
        retrained.classifier.bucket_logits, model.classifier.bucket_logits
    )


def test_sample_is_balanced_and_respects_row_and_byte_limits(spark):
    docs = spark.range(3_000).selectExpr(
        "id AS doc_id", "repeat('x', 100) AS text", "id % 10 = 0 AS label"
    )
    (_, majority_count), (_, minority_count) = rows(
        TrainingSampler(200).balanced(docs, docs).groupBy("label").count()
    )
    assert majority_count + minority_count == 200 and minority_count > 75
    assert TrainingSampler(200, max_bytes=5_000).uniform(docs).count() == 50


def test_subwords_respect_word_boundaries_and_span_blocks(monkeypatch):
    def get_buckets(text):
        return sorted(np.concatenate(list(subword_model.hash_subwords(text))))

    assert len(get_buckets("ab")) == len(
        ["a", "b", "<a", "ab", "b>", "<ab", "ab>", "<ab>"]
    )
    expected = sorted([*get_buckets("ab"), *get_buckets("a"), *get_buckets("größer")])
    monkeypatch.setattr(subword_model, "_BLOCK_CHARS", 3)
    assert get_buckets("AB, a 1 größer!") == expected


def test_predictions_match_brute_force_subword_softmax(spark, model):
    def hash_subword(subword):
        return (
            reduce(lambda acc, char: (acc + ord(char)) * 0x9E3779B1 % 2**32, subword, 0)
            >> 14
        )

    texts = [prose(n, 1 + n % 3, LETTERS["aa"] + "KUé") for n in range(30)]
    classifier = model.classifier
    expected = []
    for n, text in enumerate(texts):
        words = [f" {word} " for word in text.lower().split()]
        subwords = [
            w[start : start + size]
            for w in words
            for size in range(1, 5)
            for start in range(len(w) - size + 1)
        ]
        logits = [
            classifier.bucket_logits[hash_subword(subword)]
            for subword in subwords
            if subword != " "
        ]
        exp_logits = np.exp(
            np.sum(logits, 0, float)
            * classifier.sharpness
            / (len(logits) + classifier.half_length)
        )
        expected.append(
            (
                n,
                model.languages[exp_logits.argmax()],
                pytest.approx(exp_logits.max() / exp_logits.sum(), abs=1e-4),
            )
        )
    assert [
        row[:3] for row in rows(identify_languages(make_documents(spark, texts), model))
    ] == expected


def test_tie_predicts_first_language_and_is_rejected(spark):
    uniform_model = LanguageModel(
        ["aa", "bb"], subword_model.SubwordModel(np.zeros((2**18, 2), np.float32))
    )
    assert rows(identify_languages(make_documents(spark, ["word"]), uniform_model)) == [
        (0, "aa", 0.5, True)
    ]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    fitted_model = fit_language_model(docs)
    actual = rows(identify_languages(docs, fitted_model))
    assert fitted_model.languages == ["el", "en"] and len(actual) == docs.count()
    assert [row for row in actual if row[1] == "und"] == [
        (n, "und", 0, True) for n in (None, 1, 2, 3, 4)
    ]
    assert {
        row[1:]
        for row in rows(identify_languages(docs, fit_language_model(docs.limit(0))))
    } == {("und", 0, True)}
    assert identify_languages(docs.limit(0), fitted_model).count() == 0
