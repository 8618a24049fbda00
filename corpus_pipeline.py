"""Corpus preprocessing pipeline: toxicity filtering, deduplication, source mixing and tokenization.

This module is part of :mod:`reelwright.llm`. Each stage takes ``(spark, docs, sf_dir)``, where ``docs``
is the previous stage's output and ``sf_dir`` is the data directory. All stages except the last preserve
their input columns, regardless of name; the last uses only ``doc_id`` and ``text``. Every stage treats
null text as empty, processes long texts without truncation, and returns no rows for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelwright.llm.exact_dedup import drop_exact_duplicates
from reelwright.llm.mixing import assign_cyclic_weights, mix_sources
from reelwright.llm.near_dedup import drop_near_duplicates
from reelwright.llm.queries import (
    SOURCE_WEIGHTS,
    read_corpus_table,
    tokenize_round_trip,
    train_toxicity_model,
)
from reelwright.llm.toxicity import drop_toxic
from reelwright.scratch import materialize_and_cleanup, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.5 or higher by a weakly supervised toxicity model trained on this corpus.

    Duplicate rows are either all kept or all dropped. Nulls in other columns have no effect.
    """
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose texts differ only in whitespace.

    Keeps the longest text, breaking ties by smallest id (nulls last). Identical rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each document up to three times with its original id.

    Null is treated as its own source. Duplicate rows count separately, and ties in length are broken
    by a seeded random draw.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids plus token and text digests for every row, including duplicates and null ids."""
    return tokenize_round_trip(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory.

    Once a stage's output is written, its intermediate data and the previous stage's output are deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_outputs: list[DataFrame] = []
    for _, stage in STAGES:
        docs = materialize_and_cleanup(partial(stage, spark, docs, sf_dir))
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs
