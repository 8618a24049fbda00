"""Tests for token stores, checked against the ``tokenizers`` library and direct reads of the store files."""

import pickle
import zlib
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelwright.llm import queries, token_files
from reelwright.llm.bpe import load_tokenizer
from reelwright.llm.byte_pieces import PieceEncoder
from reelwright.llm.corpus import get_utf8_buffers
from reelwright.llm.perfect_hash import buckets_of, find_pilots, compute_slots
from reelwright.llm.piece_memory import (
    ID_LISTS,
    KEY_BYTES,
    PieceCache,
    build_piece_keys,
)
from reelwright.llm.token_files import TokenStore, atomic_write
from reelwright.llm.token_store import (
    fetch_documents,
    read_stored_keys,
    write_token_store,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    make_edge_case_documents,
    prose,
    read_stored_rows,
    tokenizer_path,
)
from tests.support import make_df, rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(queries.STORE_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoder(library):
    return PieceEncoder(library, memory_bytes=500)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_tokenizer(spark, tokenizer_path(queries.STORE_TOKENIZER_FILE))


def encode_text(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def read_token_ids(store):
    return [
        i
        for file in sorted(Path(store.folder).glob("*.bin"))
        for i in np.fromfile(file, store.id_type).tolist()
    ]


def test_query_matches_reference_tokenizer(spark, corpus, library):
    expected, offset = [], 0
    for doc in sorted(
        read_stored_rows(corpus, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = np.array([*encode_text(library, doc["text"]), 0], "<u4")
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert rows(queries.stored_token_digests(spark, corpus)) == expected


TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85  　",
    *"as1.!'é字🎬—\x00",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
    "<|end",
]


@settings(max_examples=1_000, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=8
    )
)
def test_piecewise_encoding_matches_whole_text_encoding(library, encoder, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        encode_text(library, text) for text in texts
    ]


def test_splits_combinations_of_whitespace_punctuation_and_special_tokens_correctly(
    library,
):
    fragments = [" ", "\n", "\r", "s", "é", "'", "|", "#", "<|endoftext|>"]
    texts = ["".join(combination) for combination in product(fragments, repeat=4)]
    assert PieceEncoder(library).encode(pa.array(texts)).to_pylist() == [
        encode_text(library, text) for text in texts
    ]


def test_piece_cache_requires_exact_match_and_resets_when_full():
    def make_keys(*pieces):
        return build_piece_keys(*get_utf8_buffers(pa.array(pieces)))

    cache = PieceCache(2**16)
    longest = "x" * KEY_BYTES
    cache.add(
        make_keys("a", "a\x00", longest, longest + "y"),
        pa.array([[1], [2], [3], [4]], ID_LISTS),
    )
    entries, misses = cache.find(
        make_keys(
            longest, "a\x00", "a", "a\x00\x00", "\x00", longest + "y", longest + "z"
        )
    )
    assert cache.ids.take(entries[:3]).to_pylist() == [
        [3],
        [2],
        [1],
    ] and misses.tolist() == [3, 4, 5, 6]
    cache.add(make_keys(*map(str, range(5_000))), pa.array([[0]] * 5_000, ID_LISTS))
    assert cache.find(make_keys("a", "7"))[1].tolist() == [0, 1] and len(cache.ids) == 0


@pytest.mark.parametrize("size", [*range(12), 1_000, 200_000])
def test_hash_is_minimal_perfect_and_order_independent(size):
    fingerprints = np.arange(size, dtype=np.int64) * 2**40 - 2**50
    pilots = find_pilots(fingerprints)
    assert sorted(
        compute_slots(
            fingerprints, pilots[buckets_of(fingerprints, size)], size
        ).tolist()
    ) == list(range(size))
    assert np.array_equal(pilots, find_pilots(fingerprints[::-1]))


@pytest.mark.parametrize(
    ("name", "end_id", "id_bytes"),
    [("byte_bpe_50k", 0, 2), ("word_bpe_49k", 70_000, 4)],
)
def test_shards_form_contiguous_stream_and_support_key_lookup(
    spark, tmp_path, name, end_id, id_bytes
):
    tokenizer = load_tokenizer(spark, tokenizer_path(f"{name}.json"))
    texts = [f"{prose(n, n % 9)}!" for n in range(300)]
    docs = (
        make_documents(spark, texts)
        .selectExpr("int(3 * doc_id) AS doc_id", "text")
        .repartition(5)
    )
    write_token_store(
        docs,
        tokenizer,
        f"file:{tmp_path}/a b",
        end_id,
        shard_text_bytes=1_000,
        part_keys=2,
    )
    store = TokenStore.open(f"{tmp_path}/a b")
    expected = [[*encode_text(tokenizer.value, t), end_id] for t in texts]

    assert (
        store.id_bytes == id_bytes and len(list(Path(store.folder).glob("*.bin"))) > 5
    )
    assert read_token_ids(store) == [i for ids in expected for i in ids]
    assert [store.get(3 * n).tolist() for n in range(300)] == expected
    assert all(store.get(3 * n + 1) is None for n in range(300))
    keys = make_df(
        spark, "doc_id bigint", [(None,), (3,), *((n,) for n in range(-5, 905))]
    )
    offsets = np.cumsum([0, *map(len, expected)])
    assert rows(fetch_documents(keys, store)) == [
        (3 * n, offsets[n], ids) for n, ids in enumerate(expected)
    ]


def test_point_lookup_in_large_store_takes_four_small_reads(
    spark, tmp_path, tokenizer, monkeypatch
):
    docs = spark.range(100_000).selectExpr("id AS doc_id", "'a b' AS text")
    store = write_token_store(docs, tokenizer, str(tmp_path))
    read_sizes = []

    class CountingFile(pa.OSFile):
        def read_at(self, size, offset):
            read_sizes.append(size)
            return super().read_at(size, offset)

    monkeypatch.setattr(token_files, "_open", CountingFile)
    assert store.get(54_321).tolist() == [*encode_text(tokenizer.value, "a b"), 0]
    assert read_sizes == [8, 4, 32, 6]


def test_partial_writes_are_not_visible_and_overwrites_are_rejected(
    spark, tmp_path, tokenizer
):
    with pytest.raises(InterruptedError), atomic_write(
        f"{tmp_path}/tokens-0000000.bin"
    ) as file:
        file.write(b"half")
        raise InterruptedError
    assert not list(tmp_path.glob("*.bin"))
    with pytest.raises(FileNotFoundError):
        TokenStore.open(str(tmp_path))
    with pytest.raises(FileExistsError):
        write_token_store(make_documents(spark, ["a"]), tokenizer, str(tmp_path))


def test_broadcasts_do_not_require_this_package_on_executors(
    spark, tmp_path, tokenizer, monkeypatch
):
    broadcast = spark.sparkContext.broadcast
    pickled = []

    def record_and_broadcast(value):
        pickled.append(pickle.dumps(value))
        return broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", record_and_broadcast)
    write_token_store(make_documents(spark, ["a"]), tokenizer, str(tmp_path))
    assert pickled and b"reelwright" not in b"".join(pickled)


def test_edge_cases(spark, tmp_path, tokenizer, library):
    docs = make_edge_case_documents(spark)
    store, other_store = (
        write_token_store(docs.repartition(n), tokenizer, f"{tmp_path}/{n}")
        for n in (1, 3)
    )
    stream = read_token_ids(store)
    encoded = [
        (doc[0], [*encode_text(library, doc[1]), 0]) for doc in EDGE_CASE_DOCUMENTS
    ]
    assert stream == read_token_ids(other_store) and sorted(stream) == sorted(
        i for _, ids in encoded for i in ids
    )
    actual = rows(fetch_documents(read_stored_keys(spark, store), store))
    assert [row[0] for row in actual] == sorted(
        {doc_id for doc_id, _ in encoded} - {None}
    )
    assert all(
        (doc_id, ids) in encoded and stream[offset : offset + len(ids)] == ids
        for doc_id, offset, ids in actual
    )

    empty_store = write_token_store(docs.limit(0), tokenizer, f"{tmp_path}/empty")
    assert read_token_ids(empty_store) == [] and empty_store.get(1) is None
    assert (
        fetch_documents(docs, empty_store).count()
        == read_stored_keys(spark, empty_store).count()
        == 0
    )
