"""Exact deduplication that avoids shuffling the largest duplicate groups.

Texts are duplicates if their SHA-256 digests match after removing ASCII whitespace. The survivor of each
group is the longest text in code points, with ties broken by the smallest ``doc_id``.

A Misra-Gries summary finds every heavy-hitter digest. These are counted exactly and their survivors are
broadcast, so their duplicates are resolved map-side. All other digests are rare enough for a regular
shuffle.

Null text is treated as empty, null ids sort last in ties, and very long texts are hashed in full. Other
columns are never read, regardless of their names. Empty input produces an empty result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnull,
    length,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from reelwright.llm.corpus import WHITESPACE, sanitize_text
from reelwright.operators.ordering import dedup_first
from reelwright.scratch import materialize, materialize_with_count, release

DEFAULT_NUM_COUNTERS = 2_000

_SUMMARY_SCHEMA = pa.schema([("digest", pa.binary()), ("count", pa.int64())])


def _normalized_text_digest() -> Column:
    return unhex(
        sha2(regexp_replace(sanitize_text(), f"{WHITESPACE}+", ""), 256)
    ).alias("digest")


def _dedup_sort_key() -> Column:
    """Build the sort key (``claim``). The row with the smallest key in each duplicate group is kept."""
    negated_length = (-length(sanitize_text())).alias("shortness")
    return struct(negated_length, isnull("doc_id").alias("unnamed"), "doc_id").alias(
        "claim"
    )


def misra_gries(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Summarize a stream of n digests in at most ``counters`` rows, one batch at a time.

    Counts are never overestimated, and are underestimated by at most n / (counters + 1).
    """
    summary = _SUMMARY_SCHEMA.empty_table()
    for batch in batches:
        batch_counts = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=_SUMMARY_SCHEMA
        )
        merged = (
            pa.concat_tables([summary, batch_counts])
            .group_by("digest")
            .aggregate([("count", "sum")])
        )
        counts = merged["count_sum"].to_numpy()
        decrement = np.sort(counts)[-counters - 1] if len(counts) > counters else 0
        summary = pa.table(
            [merged["digest"], counts - decrement], schema=_SUMMARY_SCHEMA
        )
        summary = summary.filter(pc.greater(summary["count"], 0))
    yield from summary.to_batches()


def find_heavy_hitter_survivors(
    dedup_keys: DataFrame, row_count: int, counters: int
) -> DataFrame:
    """Return ``digest``, ``winner`` and ``group_size`` for duplicate groups with over 1 / (counters + 1) of the rows.

    There are at most ``counters`` candidates and as many survivors, which bounds the size of both broadcasts.
    """
    candidates = (
        dedup_keys.select("digest")
        .mapInArrow(
            partial(misra_gries, counters=counters), "digest binary, count bigint"
        )
        .groupBy("digest")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "digest")
        .limit(counters)
    )
    return materialize(
        dedup_keys.join(broadcast(candidates), "digest", "semi")
        .groupBy("digest")
        .agg(F.min("claim").alias("winner"), count("*").alias("group_size"))
        .filter(col("group_size") > max(1, row_count // (counters + 1)))
    )


def mark_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the binary ``digest`` for each input row.

    Rows with the same id and text get the same ``kept`` flag. ``counters`` does not affect the result.
    """
    dedup_keys, row_count = materialize_with_count(
        docs.select(_normalized_text_digest(), _dedup_sort_key())
    )
    survivors = broadcast(find_heavy_hitter_survivors(dedup_keys, row_count, counters))
    digest_window = Window.partitionBy("digest")
    infrequent_rows = dedup_keys.join(survivors, "digest", "anti").withColumns(
        {
            "winner": F.min("claim").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    return (
        dedup_keys.join(survivors, "digest")
        .unionByName(infrequent_rows)
        .selectExpr(
            "claim.doc_id",
            "winner.doc_id AS keep_id",
            "group_size",
            "claim <=> winner AS kept",
            "digest",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Keep exactly one row per duplicate group, even if the surviving row appears more than once."""
    dedup_keys, row_count = materialize_with_count(
        docs.select(_normalized_text_digest(), _dedup_sort_key())
    )
    survivors = find_heavy_hitter_survivors(dedup_keys, row_count, counters)
    release(dedup_keys)
    candidates = (
        docs.select(
            struct("*").alias("row"), _normalized_text_digest(), _dedup_sort_key()
        )
        .join(broadcast(survivors), "digest", "left")
        .filter("winner IS NULL OR claim <=> winner")
    )
    return dedup_first(candidates, ["digest"], ["claim"]).select("row.*")
