"""Language identification using a subword classifier with calibrated probabilities.

Spark draws a balanced, bounded sample and counts its subwords. The small model is then fitted in NumPy
(see :mod:`reelwright.llm.subword_model`), and inference runs map-side on the full text of each document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from reelwright.llm.corpus import (
    TrainingSampler,
    select_id_and_text,
    vectors_to_arrow,
    arrow_to_vectors,
)
from reelwright.llm.subword_model import (
    TrainingExample,
    SubwordModel,
    calibrate_model,
    hash_subwords,
    train,
)

UNDETERMINED = "und"

# Every Nth text of each language is held out from training for probability calibration.
_CALIBRATION_STRIDE = 5

# Excerpts of 1 to 32 words from the middle of a text, used to calibrate probabilities for short texts.
_EXCERPTS_SQL = r"""transform(array(1, 2, 4, 8, 16, 32), words -> regexp_extract(
    substr(text, length(text) DIV 2 + 8 * words, 500), concat('\\s((?:\\S+\\s*){1,', words, '})')))"""


@dataclass(frozen=True)
class LanguageModel:
    """A classifier and the language label for each of its output classes."""

    languages: list[str]
    classifier: SubwordModel

    def identify(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability, breaking ties alphabetically."""
        probs = self.classifier.classify(text)
        return (
            (UNDETERMINED, 0.0)
            if probs is None
            else (self.languages[probs.argmax()], probs.max())
        )


def _count_buckets(text: str) -> tuple[np.ndarray, np.ndarray]:
    buckets = np.zeros(0, np.uint32)
    counts = np.zeros(0)
    for block in hash_subwords(text):
        buckets, inverse = np.unique(
            np.concatenate([buckets, block]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, np.ones(len(block))]))
    return buckets.astype(np.int32), counts.astype(np.int32)


def _count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bucket_counts = [_count_buckets(text.as_py()) for text in batch["text"]]
        columns = [
            vectors_to_arrow([pair[i] for pair in bucket_counts], np.int32)
            for i in range(2)
        ]
        yield batch.drop_columns("text").append_column(
            "buckets", columns[0]
        ).append_column("counts", columns[1])


def fit_language_model(
    docs: DataFrame, sampler: TrainingSampler = TrainingSampler(max_texts=4_000)
) -> LanguageModel:
    """Train a model to predict ``lang`` on a bounded, roughly class-balanced sample of full texts.

    Rows with no id, no language or no letters are ignored. Provide a few hundred texts per language.
    """
    features = (
        sampler.balanced(docs, docs.selectExpr("doc_id", "lang AS label"))
        .selectExpr(
            "bigint(doc_id) AS doc_id", "label", f"{_EXCERPTS_SQL} AS excerpts", "text"
        )
        .mapInArrow(
            _count_subwords,
            "doc_id bigint, label string, excerpts array<string>, buckets array<int>, counts array<int>",
        )
        .filter("size(buckets) > 0")
        .toArrow()
        .sort_by([("label", "ascending"), ("doc_id", "ascending")])
    )
    languages, label_offsets, labels = np.unique(
        features["label"].to_numpy(), return_index=True, return_inverse=True
    )
    running_counts = map(np.cumsum, arrow_to_vectors(features["counts"]))
    examples = map(
        TrainingExample,
        labels,
        arrow_to_vectors(features["buckets"]),
        running_counts,
        features["excerpts"].to_pylist(),
    )
    train_set, holdout_set = [], []
    for i, example in enumerate(examples):
        (
            train_set
            if (i - label_offsets[example.label] + 1) % _CALIBRATION_STRIDE
            else holdout_set
        ).append(example)
    classifier = train(train_set, len(languages), np.random.default_rng(sampler.seed))
    return LanguageModel(languages.tolist(), calibrate_model(classifier, holdout_set))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = 0.9
) -> DataFrame:
    """Return ``doc_id``, the predicted ``language``, its ``probability`` and a ``rejected`` flag for each row.

    Probabilities are calibrated, so predictions that reach ``min_confidence`` have roughly that accuracy
    or better; the rest are rejected. Null texts and texts without letters get ``und`` with probability 0,
    as do all texts if the model had no training data. Ties are broken alphabetically, and long texts are
    not truncated. Duplicate rows get identical results, extra columns are ignored regardless of their
    names, and empty input produces empty output. No shuffle is required.
    """
    prediction_type = pa.struct({"language": pa.string(), "probability": pa.float64()})

    @arrow_udf("language string, probability double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.identify(text.as_py()) for text in texts], prediction_type
        )

    predictions = (
        select_id_and_text(docs)
        .select("doc_id", predict_language("text").alias("guess"))
        .select("doc_id", "guess.*")
    )
    return predictions.withColumn("rejected", col("probability") < min_confidence)
