"""A fastText-style classifier (Joulin et al., 2016): mean-pooled hashed subword embeddings and a softmax."""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

BUCKET_BITS = 18
DIMENSIONS = 16
MAX_SUBWORD_LENGTH = 4

_BLOCK_CHARS = 2**15
_MULTIPLIER = np.uint32(0x9E3779B1)
_BOUNDARY = ord(" ")
_LEARNING_RATE = 2.0
_MIN_STEPS = 12_000
_EPOCHS = 5

# Subword sample sizes used to simulate short texts, ranging from a word to a paragraph.
_SNIPPET_SIZES = (8, 16, 32, 64, 128, 256)


def hash_subwords(text: str) -> Iterator[np.ndarray]:
    """Yield the hashes of all 1- to 4-grams of letters and word boundaries, one block of text at a time."""
    padded = f" {text.lower()}" + " " * MAX_SUBWORD_LENGTH
    for start in range(0, len(padded) - MAX_SUBWORD_LENGTH, _BLOCK_CHARS):
        block = padded[start : start + _BLOCK_CHARS + MAX_SUBWORD_LENGTH - 1]
        code_points = np.frombuffer(block.encode("utf-32-le"), np.uint32)
        is_letter = np.strings.isalpha(code_points.view("U1"))
        code_points = np.where(is_letter, code_points, _BOUNDARY)
        num_positions = len(code_points) - MAX_SUBWORD_LENGTH + 1
        hashes = np.zeros(num_positions, np.uint32)
        in_word = is_letter[:num_positions]
        ngram_hashes = []
        for offset in range(MAX_SUBWORD_LENGTH):
            hashes = (
                hashes + code_points[offset : offset + num_positions]
            ) * _MULTIPLIER
            ngram_hashes.append(
                hashes[
                    (
                        in_word | is_letter[1 : 1 + num_positions]
                        if offset == 1
                        else in_word
                    )
                ]
            )
            # This n-gram's last character is interior to any longer n-gram, so it must be a letter to extend.
            in_word = is_letter[offset : offset + num_positions] & (
                in_word if offset > 1 else True
            )
        yield np.concatenate(ngram_hashes) >> (32 - BUCKET_BITS)


class TrainingExample(NamedTuple):
    """A labelled text with its distinct hash buckets, their cumulative counts, and a few short excerpts."""

    label: int
    buckets: np.ndarray
    running_counts: np.ndarray
    excerpts: list[str]

    def snippet(self, size: int, rng: np.random.Generator) -> np.ndarray:
        """Sample ``size`` subwords from the whole text with replacement and return their buckets."""
        positions = rng.random(size) * self.running_counts[-1]
        return self.buckets[
            self.running_counts.searchsorted(positions.astype(np.int64), "right")
        ]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SubwordModel:
    """A linear classifier over hashed subwords, with length-dependent calibration.

    The embedding table and output layer are both linear, so ``bucket_logits`` stores their product.
    The mean over a few subwords is noisy, so the logits of a text with n subwords are scaled by
    ``sharpness * n / (n + half_length)``.
    """

    bucket_logits: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0

    def probabilities(
        self, logit_sums: np.ndarray, sizes: np.ndarray | int
    ) -> np.ndarray:
        """Compute calibrated probabilities from each text's summed logits and subword count."""
        return softmax(
            logit_sums
            * self.sharpness
            / (np.asarray(sizes)[..., None] + self.half_length)
        )

    def sum_logits(self, text: str) -> tuple[np.ndarray, int]:
        """Return the summed logits of a text's subwords and the subword count."""
        logit_sums = np.zeros(self.bucket_logits.shape[1])
        size = 0
        for buckets in hash_subwords(text):
            logit_sums += np.ones(len(buckets), np.float32) @ self.bucket_logits.take(
                buckets, axis=0
            )
            size += len(buckets)
        return logit_sums, size

    def classify(self, text: str) -> np.ndarray | None:
        """Return the probability of each label, or None if the text has no letters or the model has no labels."""
        logit_sums, size = self.sum_logits(text)
        return (
            self.probabilities(logit_sums, size) if size and len(logit_sums) else None
        )


def train(
    examples: Sequence[TrainingExample], label_count: int, rng: np.random.Generator
) -> SubwordModel:
    """Train with stochastic gradient descent on cross-entropy loss, using one snippet of one text per step."""
    embeddings = rng.uniform(-0.01, 0.01, (2**BUCKET_BITS, DIMENSIONS)).astype(
        np.float32
    )
    output_weights = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, label_count))
    num_steps = max(_MIN_STEPS, _EPOCHS * len(examples)) if examples else 0
    for step, size in zip(range(num_steps), itertools.cycle(_SNIPPET_SIZES)):
        example = examples[rng.integers(len(examples))]
        buckets, counts = np.unique(example.snippet(size, rng), return_counts=True)
        frequencies = counts / size
        bucket_embeddings = embeddings[buckets]
        mean_embedding = frequencies @ bucket_embeddings
        gradient = softmax(mean_embedding @ output_weights)
        gradient[example.label] -= 1
        gradient *= _LEARNING_RATE * (1 - step / num_steps)
        embeddings[buckets] = bucket_embeddings - np.outer(
            frequencies, output_weights @ gradient
        )
        output_weights -= np.outer(mean_embedding, gradient)
    return SubwordModel((embeddings @ output_weights).astype(np.float32))


def calibrate_model(
    model: SubwordModel, holdout: Sequence[TrainingExample]
) -> SubwordModel:
    """Grid search for the logit scaling that maximizes the likelihood of held-out texts and their excerpts.

    Sampled snippets are unsuitable here: the subwords of a real word overlap, so they carry less
    information than independently sampled ones.
    """
    if not holdout:
        return model
    samples = []
    for example in holdout:
        full_text_logits = (
            np.diff(example.running_counts, prepend=0)
            @ model.bucket_logits[example.buckets]
        )
        samples.append((example.label, full_text_logits, example.running_counts[-1]))
        samples += [
            (example.label, logit_sums, size)
            for logit_sums, size in map(model.sum_logits, example.excerpts)
            if size
        ]
    labels, logit_sums, sizes = map(np.array, zip(*samples, strict=True))

    def log_likelihood(candidate: SubwordModel) -> float:
        return np.log(
            candidate.probabilities(logit_sums, sizes)[np.arange(len(labels)), labels]
            + 1e-6
        ).sum()

    grid = itertools.product(np.geomspace(0.1, 10, 21), (0, 4, 8, 16, 32, 64, 128))
    return max(
        (replace(model, sharpness=s, half_length=h) for s, h in grid),
        key=log_likelihood,
    )
