"""Test fill-in-the-middle (FIM) against a regex-based reference implementation."""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from reelwright.llm import queries
from reelwright.llm.block_counts import BlockCounts
from reelwright.llm.fill_in_middle import (
    InfillingConfig,
    fill_in_middle,
    find_cuts,
    restore_text,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    make_edge_case_documents,
    read_stored_rows,
)
from tests.support import rows, shuffled_rows

UNITS = {
    "word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"(?s).",
}


def split_prefix_middle_suffix(text, random_values, unit):
    units = re.findall(UNITS[unit], text)
    start, end = sorted(value % (len(units) + 1) for value in random_values)
    return (
        len(units),
        "".join(units[:start]),
        "".join(units[start:end]),
        "".join(units[end:]),
    )


def expected_fim_row(doc_id, text, config=InfillingConfig()):
    text = text or ""
    digest = sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    random_values = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    n_units, prefix, middle, suffix = split_prefix_middle_suffix(
        text, random_values[:2], config.unit
    )
    p, s, m = config.sentinels
    if (
        not text
        or p in text
        or s in text
        or m in text
        or random_values[2] % 100 >= config.percent
    ):
        return doc_id, n_units, "plain", None, None, text
    if random_values[3] % 100 < config.spm_percent:
        return (
            doc_id,
            n_units,
            "spm",
            len(prefix),
            len(middle),
            s + suffix + p + prefix + m + middle,
        )
    return (
        doc_id,
        n_units,
        "psm",
        len(prefix),
        len(middle),
        p + prefix + s + suffix + m + middle,
    )


def test_query_matches_brute_force_without_shuffle(spark, corpus):
    expected = []
    for doc in read_stored_rows(corpus, "documents"):
        *metadata, output = expected_fim_row(doc["doc_id"], doc["text"])
        expected.append(
            (
                *metadata,
                *(
                    sha256(text.encode()).hexdigest()
                    for text in (output, doc["text"] or "")
                ),
            )
        )
    assert rows(queries.infilling_digests(spark, corpus)) == sorted(expected)
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert shuffled_rows(spark, lambda: queries.infilling_digests(spark, corpus)) == 0


@pytest.mark.parametrize("size", [0, 1, 63, 64, 65, 128, 4_096, 10_000])
def test_block_counts_match_prefix_sums(size):
    rng = np.random.default_rng(size)
    ends = rng.random(size) < np.linspace(-0.2, 0.5, size)
    starts = rng.random(size) < 0.7
    counts = BlockCounts(ends, starts)
    prefix_sums = np.pad(np.cumsum([ends, starts], axis=1), [(0, 0), (1, 0)])
    assert np.array_equal(counts.before(np.arange(size + 1)), prefix_sums)
    assert counts.code_points_through(np.arange(ends.sum() + 1)).tolist() == [
        0,
        *prefix_sums[1, 1:][ends],
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.text("a \n\r\vé字🎬 ", max_size=150), *[st.integers(0, 2**32 - 1)] * 2
        ),
        min_size=1,
    ),
    st.sampled_from(list(UNITS)),
)
def test_split_points_are_independent_of_blocks_and_adjacent_rows(cases, unit):
    texts, *random_values = zip(*cases, strict=True)
    expected = (
        split_prefix_middle_suffix(text, row_values, unit)
        for text, *row_values in cases
    )
    actual = find_cuts(
        pa.array(["sliced off", *texts])[1:], np.array(random_values), unit
    )
    assert np.transpose(actual).tolist() == [
        [n, len(prefix), len(middle)] for n, prefix, middle, _ in expected
    ]


@pytest.mark.parametrize(
    "how",
    [
        InfillingConfig(100, 50, "character"),
        InfillingConfig(90, 20, "line", ("<|pre|>", "<|suf|>", "[mid dle]"), seed=7),
    ],
)
def test_texts_with_partial_sentinels_round_trip(spark, how):
    texts = ["<P <S M> <<M\n>>", "a <S> b", "<|pre|>\n", "[mid\ndle]\n<|", "one"] * 40
    fim_df = fill_in_middle(make_documents(spark, texts), how)
    assert rows(fim_df) == [
        expected_fim_row(n, text, how) for n, text in enumerate(texts)
    ]
    assert rows(
        fim_df.select("doc_id", restore_text(col("output"), col("form"), how))
    ) == list(enumerate(texts))


@pytest.mark.parametrize(
    "sentinels",
    [("<P>", "<P>", "<M>"), ("ab", "bc", "m"), ("##", "s", "m"), ("", "s", "m")],
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="cannot overlap"):
        InfillingConfig(sentinels=sentinels)


def test_handles_edge_case_rows(spark):
    config = InfillingConfig(percent=100)
    actual = rows(fill_in_middle(make_edge_case_documents(spark), config))
    assert sorted(actual, key=str) == sorted(
        (expected_fim_row(*doc[:2], config) for doc in EDGE_CASE_DOCUMENTS), key=str
    )
    assert any(middle_chars == 0 for *_, middle_chars, _ in actual)
    assert fill_in_middle(make_edge_case_documents(spark).limit(0)).collect() == []
