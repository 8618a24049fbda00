"""Test exact deduplication against its SQL definition."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from reelwright.llm import queries
from reelwright.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    misra_gries,
)
from tests.llm.support import make_documents, make_edge_case_documents, run_sql
from tests.support import assert_same_table, rows, shuffled_rows

DEFINITION = queries.read_sql_definition("exact_copies")


def test_query_matches_sql_definition(spark, corpus):
    expected = run_sql(
        DEFINITION, documents=queries.read_corpus_table(spark, corpus, "documents")
    )
    assert_same_table(queries.exact_copies(spark, corpus).toArrow(), expected)


@pytest.mark.parametrize("counters", [1, 4, 1_000])
def test_frequent_and_rare_duplicates_match_sql_definition(spark, counters):
    texts = [
        f"hot{' ' * (n % 5)}text" if n % 3 == 0 else f"text\t{n % 170}"
        for n in range(600)
    ]
    docs = make_documents(
        spark, [*texts, None, "", "\r\n", "Hot text", "hot\u00a0text"]
    )
    actual_df = mark_exact_duplicates(docs, counters).selectExpr(
        "* EXCEPT (digest)", "lower(hex(digest)) AS text_sha256"
    )
    assert_same_table(actual_df.toArrow(), run_sql(DEFINITION, documents=docs))


def test_misra_gries_counts_are_within_error_bound():
    rng = random.Random(1)
    digests = [str(int(rng.paretovariate(0.6))).encode() for _ in range(5_000)]
    batches = (
        pa.record_batch({"digest": digests[start : start + 70]})
        for start in range(0, 5_000, 70)
    )
    summary = {
        row["digest"]: row["count"]
        for batch in misra_gries(batches, 9)
        for row in batch.to_pylist()
    }
    assert 0 < len(summary) <= 9
    assert all(
        count - 500 <= summary.get(digest, 0) <= count
        for digest, count in Counter(digests).items()
    )


def test_heavy_hitter_duplicates_are_not_shuffled(spark):
    docs = spark.range(30_000, numPartitions=4).selectExpr(
        "id AS doc_id", "string(least(id, 100)) AS text"
    )
    assert shuffled_rows(spark, lambda: mark_exact_duplicates(docs)) < 1_000


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    marked = rows(mark_exact_duplicates(docs).drop("digest"))
    assert len(marked) == docs.count()
    assert {(None, 3, 4, False), (None, None, 1, True), (2**62, 7, 4, False)} <= set(
        marked
    )
    assert marked.count((7, 7, 4, True)) == 2
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and set(rows(deduplicated_df)) <= set(
        rows(docs)
    )
    assert [row[0] for row in rows(deduplicated_df)] == [None, -9, 3, 4, 5, 6, 7, 8, 8]
    assert (
        mark_exact_duplicates(docs.limit(0)).count()
        == drop_exact_duplicates(docs.limit(0)).count()
        == 0
    )
