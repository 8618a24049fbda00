"""TF-IDF vectors of word shingles, with exact document frequencies over a whole corpus.

Nearly all shingles occur in only one text. The hashes are therefore shuffled in packed arrays and
filtered, so that only those shared by multiple texts become rows. A text's unique shingles cannot
match anything, so they are collapsed into one entry with their total weight. This preserves both the
weighted Jaccard similarity of any two texts and the collision probability of their weighted samples.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, log, pmod

from reelwright.llm.corpus import slice_batch_by_bytes
from reelwright.operators.joins import lookup_join
from reelwright.scratch import materialize, release

# Hashes take more space than their source text, so filtering is split into this many passes.
FILTER_PASSES = 2

_SLICE_BYTES = 8 * 2**20
_TEXT_BYTES_PER_BUCKET = 4 * 2**20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSTING_COLUMNS = ("shingle", "text_no", "uses")

# Sentinel shingle value for the posting that holds a text's total shingle count.
_TOTAL_KEY = 0


def hash_shingles(words: Sequence[bytes], width: int) -> np.ndarray:
    """Return a 64-bit hash of each ``width``-word shingle. Shorter or empty input gives one padded shingle."""
    hashes = np.ones(max(len(words), width), np.uint64)
    hashes[: len(words)] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    count = len(hashes) - width + 1
    return reduce(
        lambda acc, i: acc * _MULTIPLIER + hashes[i : i + count],
        range(1, width),
        hashes[:count],
    )


def _group_postings_by_bucket(
    buckets: np.ndarray, *postings: np.ndarray
) -> pa.RecordBatch:
    """Return one row per bucket with its postings packed into arrays. ``buckets`` must be sorted."""
    bucket_ids, starts = np.unique(buckets, return_index=True)
    offsets = pa.array(np.append(starts, len(buckets)), pa.int32())
    arrays = (
        pa.ListArray.from_arrays(offsets, column.view(np.int64)) for column in postings
    )
    return pa.record_batch(
        [bucket_ids.astype(np.int64), *arrays], ["bucket", *_POSTING_COLUMNS]
    )


def _partition_postings(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int, share: int
) -> Iterator[pa.RecordBatch]:
    """Partition the postings for filter pass ``share`` into buckets by shingle hash.

    Two postings are enough to identify a shared shingle. Any more from the same slice bypass the filter
    using a negative bucket id, so even a shingle that occurs in every text cannot cause task skew.
    """
    for chunk in (
        chunk
        for batch in batches
        for chunk in slice_batch_by_bytes(batch, _SLICE_BYTES)
    ):
        text_ids = chunk["text_no"].to_numpy()
        hashes = [
            hash_shingles(text.as_py().lower().encode().split(), width)
            for text in chunk["text"]
        ]
        shingle_counts = [
            np.unique(h[h % FILTER_PASSES == share], return_counts=True) for h in hashes
        ]
        shingles, term_freqs = map(np.concatenate, zip(*shingle_counts, strict=True))
        posting_text_ids = np.repeat(
            text_ids, [len(distinct) for distinct, _ in shingle_counts]
        )
        order = np.argsort(shingles)
        postings = shingles, _, _ = (
            shingles[order],
            posting_text_ids[order],
            term_freqs[order],
        )
        bypass_mask = np.zeros(len(order), bool)
        bypass_mask[2:] = shingles[2:] == shingles[:-2]
        bypass_bucket = -1 - xxhash.xxh32_intdigest(text_ids.tobytes()) % buckets

        yield _group_postings_by_bucket(
            (shingles[~bypass_mask] >> 32) * buckets >> 32,
            *(p[~bypass_mask] for p in postings),
        )
        yield _group_postings_by_bucket(
            np.full(bypass_mask.sum(), bypass_bucket),
            *(p[bypass_mask] for p in postings),
        )
        if share == 0:
            totals = np.array([len(h) for h in hashes])
            yield _group_postings_by_bucket(
                np.full_like(totals, bypass_bucket),
                np.full_like(totals, _TOTAL_KEY),
                text_ids,
                totals,
            )


def _filter_shared_shingles(packets: pa.Table) -> pa.Table:
    """Unpack a bucket and drop shingles with only one posting. Bypass buckets are returned unfiltered."""
    postings = pa.table(
        {name: packets[name].combine_chunks().flatten() for name in _POSTING_COLUMNS}
    )
    if packets["bucket"][0].as_py() < 0:
        return postings
    shingles = postings["shingle"].to_numpy()
    order = np.argsort(shingles)
    equals_next = np.diff(shingles[order]) == 0
    return postings.take(
        order[np.append(equals_next, False) | np.append(False, equals_next)]
    )


def build_shingle_vectors(
    texts: DataFrame, width: int, idf_floor: float, min_shared_fraction: float
) -> DataFrame:
    """Build a TF-IDF vector for each text that shares at least ``min_shared_fraction`` of its weight.

    ``texts`` is a materialized table of distinct ``text`` values with a unique ``text_no``, a ``digest``
    and a size in ``bytes``. Text is lowercased and split on ASCII whitespace. A shingle's weight is its
    term frequency times its inverse document frequency, log(N / df), rescaled to range from
    ``idf_floor`` for a shingle in all N texts to 1 for a shingle in one. The result is materialized and
    contains ``text_no``, ``shingles`` and ``weights``, plus the vector's ``size``, total ``weight``,
    ``shared`` weight and ``rarity`` (the mean inverse document frequency).
    """
    text_count, total_bytes = texts.selectExpr(
        "count(1)", "coalesce(sum(bytes), 0)"
    ).first()
    num_tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_tasks * max(
        math.ceil(total_bytes / FILTER_PASSES / _TEXT_BYTES_PER_BUCKET / num_tasks), 1
    )
    packed_schema = "bucket bigint, " + ", ".join(
        f"{name} array<bigint>" for name in _POSTING_COLUMNS
    )
    pass_dfs = [
        materialize(
            texts.select("text_no", "text")
            .mapInArrow(
                partial(
                    _partition_postings,
                    width=width,
                    buckets=num_buckets,
                    share=pass_index,
                ),
                packed_schema,
            )
            # With few buckets per task, hash partitioning would give some tasks several times the average load.
            .withColumn("task", pmod("bucket", lit(num_tasks)).cast("int"))
            .repartitionById(num_tasks, "task")
            .groupBy("task", "bucket")
            .applyInArrow(
                _filter_shared_shingles,
                ", ".join(f"{name} bigint" for name in _POSTING_COLUMNS),
            )
        )
        for pass_index in range(FILTER_PASSES)
    ]
    postings_df = reduce(DataFrame.union, pass_dfs)
    totals_df = postings_df.filter(col("shingle") == _TOTAL_KEY).selectExpr(
        "text_no", "uses AS total"
    )
    shared_df = postings_df.filter(col("shingle") != _TOTAL_KEY)
    idf = 1 - (1 - idf_floor) * log(F.count("*")) / math.log(max(text_count, 2))
    vectors_df = materialize(
        lookup_join(
            shared_df,
            shared_df.groupBy("shingle").agg(idf.alias("idf")).hint("shuffle_hash"),
            "shingle",
        )
        .selectExpr("text_no", "shingle", "uses", "uses * idf AS weight")
        .repartition("text_no")
        .groupBy("text_no")
        .agg(
            expr("collect_list(struct(shingle, weight)) AS entries"),
            F.sum("uses").alias("uses"),
            F.sum("weight").alias("shared"),
        )
        .join(
            totals_df.join(texts.select("text_no", "digest"), "text_no").hint(
                "shuffle_hash"
            ),
            "text_no",
        )
        .withColumn("weight", expr("shared + total - uses"))
        .filter(col("shared") >= min_shared_fraction * col("weight"))
        .withColumn(
            "own",
            expr("struct(xxhash64(digest) AS shingle, double(total - uses) AS weight)"),
        )
        .withColumn(
            "entries",
            expr("sort_array(if(total > uses, array_append(entries, own), entries))"),
        )
        .selectExpr(
            "text_no",
            "size(entries) AS size",
            "weight",
            "shared",
            "weight / total AS rarity",
            "entries.shingle AS shingles",
            "entries.weight AS weights",
        )
    )
    release(*pass_dfs)
    return vectors_df
