"""Store token ids as raw binary shards, with a minimal perfect hash index for lookup by ``doc_id``.

Texts are shuffled once, to range-partition them by ``doc_id``. Each task encodes its partition and streams
the token ids to one shard, returning only document locations to Spark. The locations are split by
fingerprint into partitions of bounded size, and one task builds the perfect hash for each. See
:mod:`reelwright.llm.token_files` for the file format. Tasks access the files through Arrow filesystems:
a shared mount, HDFS, S3 or GCS.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, xxhash64

from reelwright.filesystem import glob_paths
from reelwright.llm.byte_pieces import PieceEncoder
from reelwright.llm.corpus import select_id_and_text, slice_batch_by_bytes
from reelwright.llm.token_files import SLOT_DTYPE, TokenStore, atomic_write
from reelwright.operators.joins import lookup_join
from reelwright.operators.ordering import dedup_first, add_running_totals
from reelwright.scratch import materialize, release
from reelwright.session import default_task_count

SHARD_TEXT_BYTES = 256 * 2**20
KEYS_PER_PARTITION = 1_000_000

# The minimum text size that justifies a separate shard, and the text size encoded per batch.
_MIN_SHARD_TEXT_BYTES = 2**20
_ENCODE_BATCH_BYTES = 2 * 2**20

# The size of the stream ranges assigned to reader tasks, and the token ids a task holds in memory at once.
_IDS_PER_RANGE = 2**18
_IDS_PER_READ = 2**21

_LOCATION_SCHEMA = "doc_id bigint, shard int, offset bigint, length int"


def _get_worker_encoder(shared: Broadcast) -> PieceEncoder:
    """Return this Python worker's encoder, stored in the broadcast value to reuse its piece cache across tasks.

    The encoder is created on the worker because unpickling a broadcast one would require this package
    to be installed there.
    """
    if "encoder" not in shared.value:
        shared.value["encoder"] = PieceEncoder(shared.value["tokenizer"])
    return shared.value["encoder"]


def _write_shard(
    batches: Iterator[pa.RecordBatch], store: TokenStore, shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Encode a partition into the shard with the same id and yield document locations. Writes no file if empty."""
    shard = TaskContext.get().partitionId()
    file = None
    ids_written = 0
    with ExitStack() as stack:
        for chunk in (
            chunk
            for batch in batches
            for chunk in slice_batch_by_bytes(batch, _ENCODE_BATCH_BYTES)
        ):
            if file is None:
                file = stack.enter_context(atomic_write(store.shard_path(shard)))
            ids = _get_worker_encoder(shared).encode(chunk["text"])
            counts = ids.value_lengths().to_numpy()
            stream = np.insert(
                ids.flatten().to_numpy().astype(store.id_type),
                np.cumsum(counts),
                store.end_id,
            )
            file.write(stream.data)
            lengths = counts + 1
            locations = [
                np.full_like(lengths, shard),
                ids_written + np.cumsum(lengths, dtype=np.int64) - lengths,
                lengths,
            ]
            yield pa.record_batch(
                [chunk["doc_id"], *locations], ["doc_id", "shard", "offset", "length"]
            )
            ids_written += len(stream)


def _write_index(locations: DataFrame, store: TokenStore) -> None:
    """Write every index partition, including empty ones, and save the indexed keys as Parquet."""

    def write_partition(partition: pa.Table, entries: pa.Table) -> pa.Table:
        slots = np.empty(len(entries), SLOT_DTYPE)
        for field in SLOT_DTYPE.names:
            slots[field] = entries[field].to_numpy()
        store.write_index(partition["part"][0].as_py(), slots)
        return entries.select(["doc_id"])

    shard_totals = add_running_totals(
        locations.groupBy("shard").agg(F.sum("length").alias("ids")), ["ids"], ["shard"]
    )
    deduplicated = dedup_first(
        locations.filter("doc_id IS NOT NULL"), ["doc_id"], ["shard", "offset"]
    )
    entries = lookup_join(deduplicated, shard_totals, "shard").selectExpr(
        *locations.columns,
        "ids_running - ids + offset AS start",
        "xxhash64(doc_id) AS fingerprint",
        f"pmod(fingerprint, {store.index_parts}) AS part",
    )
    partition_ids = locations.sparkSession.range(store.index_parts).toDF("part")
    keys = (
        partition_ids.groupBy("part")
        .cogroup(entries.groupBy("part"))
        .applyInArrow(write_partition, "doc_id bigint")
    )
    keys.write.parquet(f"{store.folder}/keys")


def write_token_store(
    docs: DataFrame,
    tokenizer: Broadcast,
    folder: str,
    end_id: int = 0,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    part_keys: int = KEYS_PER_PARTITION,
) -> TokenStore:
    """Tokenize all documents into a new store in ascending ``doc_id`` order, appending ``end_id`` to each.

    Token ids use two bytes if the vocabulary fits, otherwise four. Each shard covers up to roughly
    ``shard_text_bytes`` of text and each index partition roughly ``part_keys`` keys; neither setting
    affects the token stream.

    Null or empty text is encoded as just ``end_id``. Documents are never truncated or split across shards.
    Every row is written to the stream: rows with a null ``doc_id`` come last and are not indexed, and rows
    with a duplicate ``doc_id`` are ordered by text hash, with only the first indexed. Extra columns are
    ignored regardless of name, and empty input yields a store with no shards.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs).withColumn("doc_id", col("doc_id").cast("bigint"))
    if not 0 <= end_id < 2**31:
        raise ValueError("The end id must be a 32-bit integer and not negative.")
    if glob_paths(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty.")
    row_count, text_bytes = docs.selectExpr(
        "count(1)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    max_token_id = max(end_id, *tokenizer.value.get_vocab().values())
    store = TokenStore(
        folder, 2 if max_token_id < 2**16 else 4, end_id, 1 + row_count // part_keys
    )

    shared = spark.sparkContext.broadcast({"tokenizer": tokenizer.value})
    min_partitions = min(
        default_task_count(spark), 1 + text_bytes // _MIN_SHARD_TEXT_BYTES
    )
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    locations = materialize(
        texts.repartitionByRange(
            max(math.ceil(text_bytes / shard_text_bytes), min_partitions), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(partial(_write_shard, store=store, shared=shared), _LOCATION_SCHEMA)
    )
    _write_index(locations, store)
    release(locations)
    store.mark_complete()
    return store


def read_stored_keys(spark: SparkSession, store: TokenStore) -> DataFrame:
    """Return every ``doc_id`` in the store."""
    return spark.read.schema("doc_id bigint").parquet(f"{store.folder}/keys")


def _lookup_locations(
    batches: Iterator[pa.RecordBatch], store: TokenStore
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots = store.look_up(batch["fingerprint"].to_numpy())
        fields = {
            name: slots[name].copy() for name in ("shard", "offset", "length", "start")
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **fields}).filter(
            slots["length"] > 0
        )


def _read_documents(
    batches: Iterator[pa.RecordBatch], store: TokenStore, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        shards, offsets, lengths = (
            batch[name].to_numpy() for name in ("shard", "offset", "length")
        )
        split_indices = (
            np.flatnonzero(
                np.diff(shards) | np.diff(np.cumsum(lengths) // _IDS_PER_READ)
            )
            + 1
        )
        for rows in np.split(np.arange(len(batch)), split_indices):
            ids = store.read_ids(shards[rows[0]], offsets[rows], lengths[rows]).astype(
                "<i4"
            )
            bounds = np.append(0, np.cumsum(lengths[rows])).astype(np.int32)
            if as_bytes:
                column = pa.Array.from_buffers(
                    pa.binary(),
                    len(rows),
                    [None, *map(pa.py_buffer, (4 * bounds, ids))],
                )
            else:
                column = pa.ListArray.from_arrays(bounds, ids)
            yield batch.select(["doc_id", "start"]).take(rows).append_column(
                "token_ids", column
            )


def fetch_documents(
    keys: DataFrame, store: TokenStore, as_bytes: bool = False
) -> DataFrame:
    """Return ``doc_id``, the stream offset ``start`` and ``token_ids`` for each distinct key found in the store.

    The token ids include ``end_id``. With ``as_bytes``, they are packed into one binary value as
    little-endian 32-bit integers. Only keys and locations are shuffled, so that reads follow file order.
    Cost scales with the number of keys, not the size of the store. Null and missing keys are dropped.
    """
    num_partitions = default_task_count(keys.sparkSession)
    return (
        keys.selectExpr("bigint(doc_id) AS doc_id")
        .dropna()
        .distinct()
        .selectExpr(
            "doc_id",
            "xxhash64(doc_id) AS fingerprint",
            f"pmod(fingerprint, {store.index_parts}) AS part",
        )
        .hint("rebalance", "part")
        .sortWithinPartitions("part")
        .mapInArrow(
            partial(_lookup_locations, store=store), f"{_LOCATION_SCHEMA}, start bigint"
        )
        .repartition(num_partitions, expr(f"start DIV {_IDS_PER_RANGE}"))
        .sortWithinPartitions("start")
        .mapInArrow(
            partial(_read_documents, store=store, as_bytes=as_bytes),
            f"doc_id bigint, start bigint, token_ids {'binary' if as_bytes else 'array<int>'}",
        )
    )
