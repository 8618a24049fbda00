"""Distributed byte-pair encoding and decoding that matches the output of the ``tokenizers`` library.

Each text is recursively halved into a binary tree, with splits allowed inside words. The leaves are
distributed across the cluster and encoded in parallel. Their encodings are then merged bottom-up, and each
boundary is re-encoded as described in :mod:`reelwright.llm.bpe_joins`. A text that fits in one leaf needs
no merging, so it is encoded without a shuffle.
"""

import os
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    count,
    explode,
    expr,
    length,
    lit,
    posexplode_outer,
    sequence,
    sha2,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from reelwright.llm.bpe_joins import EncodedChunk, concatenate_tree, split_into_leaves
from reelwright.llm.corpus import (
    select_id_and_text,
    vectors_to_arrow,
    slice_batch_by_bytes,
    arrow_to_vectors,
)

LEAF_CHARS = 16_384

# Batch sizes in bytes of text, for word deduplication, output batches and tokenizer calls respectively.
_VOCABULARY_BYTES = 16 * 2**20
_RESULT_BYTES = 2**20
_CALL_BYTES = 2**15
_DECODED_ROWS = 256
_ID_LISTS = pa.list_(pa.int32())


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Load a ``tokenizers`` JSON file, disable truncation and padding, and broadcast the tokenizer.

    The file only needs to be readable on the driver. Its size is independent of the corpus.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return spark.sparkContext.broadcast(tokenizer)


def _get_worker_tokenizer(tokenizer: Broadcast) -> Tokenizer:
    """Return the broadcast tokenizer with multithreading disabled, since Spark already runs one task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return tokenizer.value


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int32)


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    parts = [pa.array([], _ID_LISTS)]
    for batch in slice_batch_by_bytes(pa.record_batch({"text": texts}), _CALL_BYTES):
        encodings = tokenizer.encode_batch_fast(
            batch["text"].to_pylist(), add_special_tokens=False
        )
        parts.append(pa.array([encoding.ids for encoding in encodings], _ID_LISTS))
    return pa.concat_arrays(parts)


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Return whether whitespace only delimits words, so that a word's token ids do not depend on context."""
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not getattr(tokenizer.model, "end_of_word_suffix", None) or any(
        [t] != t.split() for t in added_tokens
    ):
        return False
    probe = " a b\tc\nd\ve\ff\r\n1  2 . . "
    per_word_ids = np.concatenate([_encode(tokenizer, word) for word in probe.split()])
    return np.array_equal(_encode(tokenizer, probe), per_word_ids)


def _encode_directly(
    tokenizer: Tokenizer, parts: list[pa.Array]
) -> Iterator[pa.ListArray]:
    return (_encode_each(tokenizer, texts) for texts in parts)


def _encode_by_word(
    tokenizer: Tokenizer, parts: list[pa.Array]
) -> Iterator[pa.ListArray]:
    """Encode each distinct word across ``parts`` once, then assemble each text's token ids from its words."""
    words = [pc.ascii_split_whitespace(texts) for texts in parts]
    dict_chunks = (
        pa.chunked_array([part.flatten() for part in words]).dictionary_encode().chunks
    )
    word_offsets = [part.offsets for part in words]
    del words
    distinct_word_ids = _encode_each(tokenizer, dict_chunks[-1].dictionary)
    for chunk, offsets in zip(dict_chunks, word_offsets, strict=True):
        word_ids = distinct_word_ids.take(chunk.indices)
        yield pa.ListArray.from_arrays(word_ids.offsets.take(offsets), word_ids.values)


def _make_decoder(tokenizer: Tokenizer) -> Callable[[pa.ListArray], pa.Array]:
    tokens = pa.array(
        map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())), pa.string()
    )
    # Without a decoder, the library joins tokens with spaces, which is faster to do in Arrow.
    use_fast_path = tokenizer.decoder is None and not tokens.null_count

    def decode(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().to_numpy(zero_copy_only=False)
        if use_fast_path and np.all((ids >= 0) & (ids < len(tokens))):
            offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, tokens.take(ids)), " "
            )
        valid_ids = [
            [i for i in row or () if i is not None and i >= 0]
            for row in id_lists.to_pylist()
        ]
        return pa.array(
            tokenizer.decode_batch(valid_ids, skip_special_tokens=False), pa.string()
        )

    return decode


def _map_to_ids(
    df: DataFrame,
    encode_batch: Callable[
        [Tokenizer, pa.RecordBatch], Iterator[tuple[pa.RecordBatch, pa.ListArray]]
    ],
    tokenizer: Broadcast,
    passthrough_columns: list[str],
    decoded: bool = False,
) -> DataFrame:
    """Return ``passthrough_columns`` plus the ``token_ids`` that ``encode_batch`` yields for each batch slice."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_tokenizer = _get_worker_tokenizer(tokenizer)
        decode = _make_decoder(worker_tokenizer) if decoded else None
        for batch in batches:
            for part, ids in encode_batch(worker_tokenizer, batch):
                result = part.select(passthrough_columns).append_column(
                    "token_ids", ids
                )
                yield result.append_column("decoded", decode(ids)) if decode else result

    added_fields = StructType.fromDDL(
        "token_ids array<int>" + ", decoded string" * decoded
    )
    return df.mapInArrow(
        encode_partition,
        StructType([*df.select(passthrough_columns).schema, *added_fields]),
    )


def _encode_leaf_batches(
    tokenizer: Tokenizer, leaves: pa.RecordBatch
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Encode each ``text`` independently, yielding batch slices with their token ids."""
    encode_parts = (
        _encode_by_word if _encodes_words_independently(tokenizer) else _encode_directly
    )
    for batch in slice_batch_by_bytes(leaves, _VOCABULARY_BYTES):
        parts = list(slice_batch_by_bytes(batch, _RESULT_BYTES))
        yield from zip(
            parts,
            encode_parts(tokenizer, [part["text"] for part in parts]),
            strict=True,
        )


def _merge_leaf_ids(
    tokenizer: Tokenizer, trees: pa.RecordBatch
) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Merge each row's per-leaf ``text`` and ``token_ids`` arrays into a single encoding."""
    for row, (texts, ids) in enumerate(
        zip(trees["text"], trees["token_ids"], strict=True)
    ):
        leaves = list(map(EncodedChunk, texts.as_py(), arrow_to_vectors(ids.values)))
        yield trees.slice(row, 1), vectors_to_arrow(
            [concatenate_tree(leaves, partial(_encode, tokenizer)).ids], np.int32
        )


def _distribute_leaves(texts: DataFrame, leaf_chars: int) -> DataFrame:
    """Explode texts to one row per leaf, shuffled across partitions. Duplicates are collapsed and counted in ``repeats``."""

    @arrow_udf("array<string>")
    def split_texts(column: pa.Array) -> pa.Array:
        return pa.array(
            [split_into_leaves(text.as_py(), leaf_chars) for text in column],
            pa.list_(pa.string()),
        )

    return (
        texts.select(
            "doc_id",
            sha2("text", 256).alias("digest"),
            split_texts("text").alias("leaves"),
        )
        .select("doc_id", "digest", posexplode_outer("leaves").alias("place", "text"))
        .groupBy("doc_id", "digest", "place", "text")
        .agg(count("*").alias("repeats"))
    )


def _encode_trees(
    texts: DataFrame, tokenizer: Broadcast, leaf_chars: int, decoded: bool
) -> DataFrame:
    """Encode the leaves, then collect and merge them per text. Each group is no larger than that text's result."""
    leaves = _distribute_leaves(texts, leaf_chars)
    trees = (
        _map_to_ids(leaves, _encode_leaf_batches, tokenizer, leaves.columns)
        .groupBy("doc_id", "digest", "repeats")
        .agg(expr("sort_array(collect_list(struct(place, text, token_ids))) AS leaves"))
        .select("doc_id", "repeats", "leaves.text", "leaves.token_ids")
    )
    merged = _map_to_ids(
        trees, _merge_leaf_ids, tokenizer, ["doc_id", "repeats"], decoded
    )
    return merged.withColumn("repeats", explode(sequence(lit(1), "repeats"))).drop(
        "repeats"
    )


def encode_texts(
    docs: DataFrame,
    tokenizer: Broadcast,
    leaf_chars: int = LEAF_CHARS,
    decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the full text's ``token_ids`` for each row, without adding special tokens.

    If ``decoded`` is true, a ``decoded`` column holds the same output as :func:`decode_ids`, avoiding
    a second Python worker per task. Null or empty texts produce no tokens. Null and duplicate ids are
    preserved, other columns are ignored regardless of their names, and empty input gives an empty result.
    Long texts are never truncated, and ``leaf_chars`` does not affect the result.
    """
    if leaf_chars < 1:
        raise ValueError("A leaf must hold at least one character.")
    texts = select_id_and_text(docs)
    is_leaf = length("text") <= leaf_chars
    single_leaves = _map_to_ids(
        texts.filter(is_leaf), _encode_leaf_batches, tokenizer, ["doc_id"], decoded
    )
    return single_leaves.union(
        _encode_trees(texts.filter(~is_leaf), tokenizer, leaf_chars, decoded)
    )


def decode_ids(token_ids: Column | str, tokenizer: Broadcast) -> Column:
    """Decode a column of token id lists to text, including special tokens.

    A null list decodes to an empty string, and out-of-vocabulary ids are skipped.
    """

    @arrow_udf("string")
    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = _make_decoder(_get_worker_tokenizer(tokenizer))
        for column in columns:
            yield from (
                decode(column.slice(offset, _DECODED_ROWS))
                for offset in range(0, len(column), _DECODED_ROWS)
            )

    return decoded(token_ids)
