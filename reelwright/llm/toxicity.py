"""Toxicity scoring with weak supervision (Ratner et al., 2016).

1. Build labeling functions (LFs) from lexicons and patterns, plus lexicons mined from any labeled texts.
2. Apply the LFs to every document and count the vote patterns in Spark.
3. Fit a label model on those counts to estimate the LFs' accuracies and correlations.
4. Train a logistic classifier on the label model's posteriors, using LF hits and all words in the text
   as features, so it can generalize to words that no LF covers.

A score depends only on the full text, and abuse counts as much in a very long text as in a short one.
Null text is treated as empty, and duplicate texts get identical scores. A score equal to the threshold is
toxic. Rows with a null id are scored but excluded from training, and null labels are ignored. Extra
columns are never read, regardless of name. Empty input yields an empty result.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from reelwright.llm.corpus import (
    TrainingSampler,
    select_id_and_text,
    vectors_to_arrow,
    arrow_to_vectors,
    sanitize_text,
)
from reelwright.llm.label_model import LabelModel, fit_label_model
from reelwright.llm.lexicon_mining import mine_lexicons
from reelwright.llm.voters import (
    LEXICONS,
    PATTERNS,
    SEVERE_CATEGORIES,
    LabelingFunctionSet,
    LabelingResult,
)
from reelwright.operators.joins import lookup_join
from reelwright.scratch import materialize, release

WORD_BUCKETS = 2**18

# Weight of a labeled text relative to an unlabeled one. Keeps unlabeled data from pulling the label model
# away from the labels when its assumptions do not hold (Nigam et al., 2000).
_LABEL_WEIGHT = 10

_MIN_STEPS = 40_000
_EPOCHS = 4
_WORD_RATE, _SIGNAL_RATE = 0.1, 2.0
_WORD_DECAY = 0.05
_INITIAL_BIAS = -2.0


def _extract_features(result: LabelingResult) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's hashed word indices and its signals: a bias term, LF votes and log-scaled LF hit counts."""
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, map(str.encode, set(result.words))), np.int64
    )
    signals = np.concatenate([[1.0], result.votes, np.log1p(result.hits)])
    return np.sort(hashes % WORD_BUCKETS).astype(np.int32), signals


@dataclass(frozen=True)
class LinearClassifier:
    """Logistic regression on a text's signals and mean word weight. Neither scales with the amount of clean text."""

    word_weights: np.ndarray
    signal_weights: np.ndarray

    def probability(self, words: np.ndarray, signals: np.ndarray) -> float:
        """Return the probability that a text with these features is toxic."""
        margin = (
            self.word_weights[words].sum() / (len(words) or 1)
            + self.signal_weights @ signals
        )
        return (1 + math.tanh(margin / 2)) / 2


def _train_classifier(
    examples: Sequence[tuple[np.ndarray, np.ndarray, float]], num_lfs: int, seed: int
) -> LinearClassifier:
    """Train the word and signal weights with SGD, minimizing cross-entropy against the soft targets.

    Signals use AdaGrad so that LFs that rarely fire are still learned. Word weights decay on every update
    so that common words, which are diluted in long texts, do not act as a proxy for the bias term.
    """
    classifier = LinearClassifier(np.zeros(WORD_BUCKETS), np.zeros(1 + 2 * num_lfs))
    classifier.signal_weights[0] = _INITIAL_BIAS
    squared_grad_sum = np.full(1 + 2 * num_lfs, 0.1)
    num_steps = max(_MIN_STEPS, _EPOCHS * len(examples)) if examples else 0
    for step, i in enumerate(
        np.random.default_rng(seed).integers(len(examples) or 1, size=num_steps)
    ):
        words, signals, target = examples[i]
        error = target - classifier.probability(words, signals)
        lr_scale = 1 - step / num_steps
        squared_grad_sum += (error * signals) ** 2
        classifier.word_weights[words] += (
            _WORD_RATE
            * lr_scale
            * (error - _WORD_DECAY * classifier.word_weights[words])
        )
        classifier.signal_weights[:] += (
            _SIGNAL_RATE * lr_scale * error * signals / np.sqrt(squared_grad_sum)
        )
    return classifier


@dataclass(frozen=True)
class ToxicityModel:
    """The labeling functions, the label model fitted to their votes, and the classifier trained on its posteriors."""

    panel: LabelingFunctionSet
    label_model: LabelModel
    classifier: LinearClassifier


def _apply_labeling_functions(docs: DataFrame, lfs: LabelingFunctionSet) -> DataFrame:
    """Materialize ``doc_id`` and ``votes`` for every document."""

    @arrow_udf("array<boolean>")
    def compute_votes(texts: pa.Array) -> pa.Array:
        return vectors_to_arrow([result.votes for result in lfs.read(texts)], np.bool_)

    return materialize(
        select_id_and_text(docs).select("doc_id", compute_votes("text").alias("votes"))
    )


def _fit_label_model(
    doc_votes: DataFrame,
    labels: DataFrame,
    num_lfs: int,
    severe_results: Sequence[LabelingResult],
) -> LabelModel:
    """Fit the label model on all documents. Only counts per vote pattern and label are collected to the driver."""
    votes_with_labels = lookup_join(doc_votes, labels, "doc_id", "left").fillna(
        -1, ["label"]
    )
    weighted_counts = votes_with_labels.groupBy("votes", "label").agg(
        expr(f"sum(if(label < 0, 1, {_LABEL_WEIGHT}))")
    )
    patterns = [
        *sorted(weighted_counts.collect()),
        *((result.votes, 1, 1) for result in severe_results),
    ]
    votes, known_labels, counts = (
        np.array([row[field] for row in patterns], int) for field in range(3)
    )
    return fit_label_model(votes.reshape(-1, num_lfs), counts, known_labels)


def _assign_strata(doc_votes: DataFrame, label_model: LabelModel) -> DataFrame:
    """Assign each ``doc_id`` a stratum ``label``: 0 if no LF fires, 1 if the posterior is below 0.5, otherwise 2."""

    @arrow_udf("bigint")
    def compute_stratum(column: pa.Array) -> pa.Array:
        votes = (
            column.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(label_model.parents))
        )
        return pa.array(
            votes.any(axis=1) * (1 + (label_model.posterior(votes) >= 0.5)), pa.int64()
        )

    return doc_votes.select("doc_id", compute_stratum("votes").alias("label"))


def _build_training_examples(
    sample: DataFrame, lfs: LabelingFunctionSet, label_model: LabelModel
) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Collect the hashed words, signals and posterior label of each text in a bounded sample."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features = [
                (*_extract_features(result), result.votes)
                for result in lfs.read(batch["text"])
            ]
            words, signals, votes = zip(*features, strict=True)
            posterior = label_model.posterior(np.array(votes))
            columns = [
                batch["doc_id"],
                vectors_to_arrow(words, np.int32),
                vectors_to_arrow(signals, np.float64),
            ]
            yield pa.record_batch(
                [*columns, posterior], ["doc_id", "words", "signals", "posterior"]
            )

    examples = (
        sample.selectExpr("bigint(doc_id) AS doc_id", "text")
        .mapInArrow(
            featurize,
            "doc_id bigint, words array<int>, signals array<double>, posterior double",
        )
        .toArrow()
        .sort_by("doc_id")
    )
    words = arrow_to_vectors(examples["words"])
    signals = arrow_to_vectors(examples["signals"])
    return list(zip(words, signals, examples["posterior"].to_pylist(), strict=True))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    sample: TrainingSampler = TrainingSampler(max_texts=10_000),
) -> ToxicityModel:
    """Fit a toxicity model on a corpus. ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) and may be empty.

    The label model is fitted on all documents. ``sample`` limits the size of two training samples: the
    labeled texts used to mine lexicons, and the classifier's training set. The latter is stratified by
    posterior so that toxic texts are well represented even when rare. Sampling depends only on the votes,
    which are classifier features, so it does not bias the predicted probabilities. Each term in a
    ``SEVERE_CATEGORIES`` lexicon is added as a toxic example, so it is learned even if absent from the corpus.
    """
    labels = (
        labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label")).dropna()
    )
    mined_lexicons = mine_lexicons(sample.balanced(docs, labels))
    lfs = LabelingFunctionSet({**lexicons, **mined_lexicons}, patterns)
    severe_terms = [
        term for name in SEVERE_CATEGORIES for term in lexicons.get(name, ())
    ]
    severe_results = list(lfs.read(pa.array(severe_terms, pa.string())))
    doc_votes = _apply_labeling_functions(docs, lfs)
    label_model = _fit_label_model(doc_votes, labels, len(lfs.names), severe_results)
    strata = materialize(_assign_strata(doc_votes, label_model))
    examples = _build_training_examples(sample.balanced(docs, strata), lfs, label_model)
    release(doc_votes, strata)
    # Omit word features for severe terms, since the words in a phrase like "kill you" are harmless on their own.
    examples += [
        (np.zeros(0, np.int32), _extract_features(result)[1], 1.0)
        for result in severe_results
    ]
    return ToxicityModel(
        lfs, label_model, _train_classifier(examples, len(lfs.names), sample.seed)
    )


def _score(model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        results = model.panel.read(texts)
        return pa.array(
            [model.classifier.probability(*_extract_features(r)) for r in results],
            pa.float64(),
        )

    return predict_toxicity(sanitize_text())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for each row. Requires no shuffle."""
    return docs.select("doc_id", _score(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``. Requires no shuffle."""
    return docs.filter(_score(model) < threshold)
