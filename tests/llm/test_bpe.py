"""Test byte-pair encoding against the tokenizers library run on unsplit texts."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelwright.llm import bpe_joins, queries
from reelwright.llm.bpe import decode_ids, encode_texts, load_tokenizer
from reelwright.llm.bpe_joins import EncodedChunk, concatenate_tree, split_into_leaves
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents,
    make_edge_case_documents,
    read_stored_rows,
    tokenizer_path,
)
from tests.support import rows

# Fragments that tokenize differently when split: contractions, accents, jamo and special tokens.
EDGE_CASE_FRAGMENTS = [
    *"ab 1'\n.",
    "  ",
    "the",
    "'re",
    "'ll",
    "e\u0301",
    "\u0323",
    "\u1112\u1161\u11ab",
    "İΣ",
    "🎬",
    "\u00a0",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|", "\x1c", "\x85"]


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return tokenizer_path(request.param)


def generate_edge_case_texts(count):
    rng = random.Random(6)
    for _ in range(count):
        fragments = rng.sample(
            EDGE_CASE_FRAGMENTS, rng.randint(1, len(EDGE_CASE_FRAGMENTS))
        )
        yield "".join(
            rng.choice(fragments) * rng.choice([1, 1, 1, 2, 40])
            for _ in range(rng.randrange(80))
        )


def tokenization_digests(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    serialized_ids = " ".join(map(str, ids))
    decoded = tokenizer.decode(ids, skip_special_tokens=False)
    return (
        len(ids),
        sha256(serialized_ids.encode()).hexdigest(),
        sha256(decoded.encode()).hexdigest(),
    )


def test_query_matches_tokenizers_library(spark, corpus):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    expected = sorted(
        (doc["doc_id"], *tokenization_digests(tokenizer, doc["text"]))
        for doc in read_stored_rows(corpus, "documents")
    )
    assert rows(queries.token_digests(spark, corpus)) == expected


@pytest.mark.parametrize("first_reach", [1, bpe_joins.FIRST_REACH])
def test_concatenated_chunks_match_unsplit_encoding(path, first_reach, monkeypatch):
    tokenizer = Tokenizer.from_file(path)
    monkeypatch.setattr(bpe_joins, "FIRST_REACH", first_reach)

    def encode(text):
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int32)

    for i, text in enumerate(
        [*generate_edge_case_texts(60), "a" * 1_001, "ab" * 700, "x" + " " * 900 + "y"]
    ):
        leaves = [
            EncodedChunk(leaf, encode(leaf))
            for leaf in split_into_leaves(text, [7, 50, 333][i % 3])
        ]
        assert concatenate_tree(leaves, encode).ids.tolist() == encode(text).tolist()


def test_concatenation_within_long_word_reencodes_only_small_window(path):
    tokenizer = Tokenizer.from_file(path)
    encoded_lengths = []

    def encode(text):
        encoded_lengths.append(len(text))
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int32)

    word = LONG_TEXT.replace(" ", "")
    concatenated = concatenate_tree(
        [EncodedChunk(leaf, encode(leaf)) for leaf in split_into_leaves(word, 10_000)],
        encode,
    )
    assert sum(encoded_lengths) < 1.1 * len(word)
    assert concatenated.ids.tolist() == encode(word).tolist()


def test_encode_and_decode_match_tokenizers_library(spark, path):
    texts = list(generate_edge_case_texts(60))
    reference_tokenizer = Tokenizer.from_file(path)
    shared_tokenizer = load_tokenizer(spark, path)
    encoded_df = encode_texts(
        make_documents(spark, texts), shared_tokenizer, leaf_chars=300
    )
    ids = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    expected = list(
        zip(
            range(60),
            ids,
            reference_tokenizer.decode_batch(ids, skip_special_tokens=False),
            strict=True,
        )
    )
    assert (
        rows(
            encoded_df.withColumn("decoded", decode_ids("token_ids", shared_tokenizer))
        )
        == expected
    )
    assert (
        rows(encode_texts(make_documents(spark, texts), shared_tokenizer, decoded=True))
        == expected
    )
    if reference_tokenizer.decoder:
        assert [decoded for *_, decoded in expected] == texts


def test_decode_skips_unknown_ids(spark, path):
    ids_df = spark.sql("VALUES (NULL), (array(-1, NULL, 0, 999999)) AS lists(ids)")
    assert rows(ids_df.select(decode_ids("ids", load_tokenizer(spark, path)))) == [
        ("",),
        ("!",),
    ]


def test_handles_edge_case_rows(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    docs = make_edge_case_documents(spark)
    expected = Counter(
        (doc_id, *tokenization_digests(tokenizer, text))
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    )
    assert (
        Counter(rows(queries.tokenize_round_trip(docs).drop("token_ids"))) == expected
    )
    assert queries.tokenize_round_trip(docs.limit(0)).count() == 0
