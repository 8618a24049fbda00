"""Tests that naive Bayes text classification keeps task sizes bounded."""

from reelwright import session
from reelwright.models.naive_bayes import classify_words
from tests.support import peak_mean_rows_per_task, rows


def test_rows_per_task_stay_bounded_for_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 5_000)
    words_expr = "transform(sequence(1, 200), n -> string(n + id % 2 * 100)) AS words"
    documents = spark.range(500).selectExpr("id", "string(id % 2) AS label", words_expr)

    def classify_and_verify():
        predictions = classify_words(documents, documents.drop("label"), "id")
        assert rows(predictions) == [(doc_id, str(doc_id % 2)) for doc_id in range(500)]
        return predictions

    assert peak_mean_rows_per_task(spark, classify_and_verify) <= 5_000
