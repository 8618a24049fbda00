"""Shared utilities for corpus operators: word patterns, training data sampling and size-bounded batching."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from reelwright.operators.joins import lookup_join
from reelwright.operators.ordering import dedup_first

WHITESPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text`` to avoid name collisions with new columns."""
    return docs.select("doc_id", sanitize_text().alias("text"))


@dataclass(frozen=True)
class TrainingSampler:
    """Samples up to ``max_texts`` whole texts for training, stopping once their total size reaches ``max_bytes``.

    The sample is independent of partitioning. Only the sampled ids are broadcast, so unsampled texts
    are never shuffled. Null ids are excluded, and duplicate ids are sampled at most once.
    """

    max_texts: int
    max_bytes: int = 64 * 2**20
    seed: int = 0

    def uniform(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``text`` for a uniform random sample of documents."""
        return self._draw(docs, self._sizes(docs), lit(1))

    def balanced(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text`` and ``label`` for an approximately class-balanced sample.

        ``labels`` has ``doc_id`` and ``label``. Null labels are ignored; a document with several uses the maximum.
        """
        labelled = (
            labels.groupBy("doc_id")
            .agg(F.max("label").alias("label"))
            .join(self._sizes(docs), "doc_id")
        )
        with_label_counts = lookup_join(
            labelled, labels.groupBy("label").count(), "label"
        )
        return self._draw(docs, with_label_counts, col("count")).drop("count")

    @staticmethod
    def _sizes(docs: DataFrame) -> DataFrame:
        return (
            select_id_and_text(docs)
            .groupBy("doc_id")
            .agg(F.max(octet_length("text")).alias("bytes"))
        )

    def _draw(
        self, docs: DataFrame, candidates: DataFrame, inverse_weight: Column
    ) -> DataFrame:
        """Sample candidates with weight ``1 / inverse_weight``. The global window sees at most ``max_texts`` rows."""
        sort_key = (xxhash64(lit(self.seed), "doc_id") / 2.0**64 + 0.5) * inverse_weight
        bytes_before = F.sum("bytes").over(Window.orderBy(sort_key, "doc_id")) - col(
            "bytes"
        )
        sampled = (
            candidates.dropna()
            .orderBy(sort_key, "doc_id")
            .limit(self.max_texts)
            .withColumn("fits", bytes_before < self.max_bytes)
            .filter("fits")
            .drop("bytes", "fits")
        )
        return dedup_first(
            select_id_and_text(docs).join(broadcast(sampled), "doc_id"),
            ["doc_id"],
            ["text"],
        )


def slice_batch_by_bytes(
    batch: pa.RecordBatch, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of about ``max_bytes`` of ``text``. A slice may exceed the limit by one row."""
    sizes = pc.binary_length(batch["text"]).to_numpy()
    _, starts = np.unique((np.cumsum(sizes) - sizes) // max_bytes, return_index=True)
    for start, length in zip(starts, np.diff(starts, append=len(batch)), strict=True):
        yield batch.slice(start, length)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their start offsets, followed by the end offset."""
    offsets = np.append(
        0, np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts), pa.scalar("", texts.type)
    )
    return np.frombuffer(joined[0].as_buffer(), np.uint8), offsets


def vectors_to_arrow(vectors: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert NumPy vectors to an Arrow list column."""
    return pa.array(vectors, pa.list_(pa.from_numpy_dtype(dtype)))


def arrow_to_vectors(column: pa.ChunkedArray | pa.ListArray) -> list[np.ndarray]:
    """Convert an Arrow list column to NumPy vectors."""
    return [row.values.to_numpy(zero_copy_only=False) for row in column]
