"""Tests for shard balance, contiguous slots and limited data movement when the hash ring changes."""

import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest

from reelwright.llm import queries
from reelwright.llm.sharding import assign_shards, build_hash_ring, write_shards
from tests.llm.support import make_documents, make_edge_case_documents, read_stored_rows
from tests.support import rows


def assert_balanced_and_gapless(assignments, num_shards):
    slots = defaultdict(list)
    for shard, slot in assignments:
        slots[shard].append(slot)
    sizes = [len(slots[shard]) for shard in range(num_shards)]
    assert len(slots) == num_shards and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def test_query_returns_metadata_and_shard_for_every_document(spark, corpus):
    actual = rows(queries.shard_assignments(spark, corpus))
    texts = sorted(
        (doc["doc_id"], doc["text"].encode())
        for doc in read_stored_rows(corpus, "documents")
    )
    assert [row[:4] for row in actual] == [
        (n, len(text) + 1, zlib.crc32(text), "rows") for n, text in texts
    ]
    assert_balanced_and_gapless([row[4:6] for row in actual], 16)


@pytest.mark.parametrize("slack", [0, 0.1, 100])
def test_clockwise_probing_skips_only_full_shards(spark, slack):
    actual = rows(
        assign_shards(
            spark.range(1_000).selectExpr("id", "xxhash64(id)"), 5, "id", 3, slack
        )
    )
    loads = Counter(shard for _, _, shard, _ in actual)
    assert max(loads.values()) <= 200 * (1 + slack) + 1e-9
    points, owners = zip(*build_hash_ring(5, 3), strict=True)
    for _, key_hash, shard, _ in actual:
        probe_order = (owners * 2)[bisect_left(points, key_hash) :]
        assert all(
            loads[skipped] >= int(200 * (1 + slack))
            for skipped in probe_order[: probe_order.index(shard)]
        )


def test_assignments_match_reference_ring_traversal(spark):
    actual = rows(
        assign_shards(
            spark.range(503).selectExpr("id", "xxhash64(id)"), 5, "id", virtual_nodes=3
        )
    )
    points, owners = zip(*build_hash_ring(5, 3), strict=True)
    pending = sorted(
        (bisect_left(points, key_hash) % 15, -key_hash, key)
        for key, key_hash, *_ in actual
    )
    capacities = [101, 101, 101, 100, 100]
    loads = [0] * 5
    expected = {}
    for distance in range(15):
        for point, _, key in pending:
            shard = owners[(point + distance) % 15]
            if key not in expected and loads[shard] < capacities[shard]:
                expected[key] = shard, loads[shard]
                loads[shard] += 1
    assert {key: (shard, slot) for key, _, shard, slot in actual} == expected


def test_query_treats_null_text_as_empty(spark, tmp_path):
    make_documents(spark, [None, ""]).write.parquet(f"{tmp_path}/documents.parquet")
    assert [
        row[:3] for row in rows(queries.shard_assignments(spark, str(tmp_path)))
    ] == [(0, 1, 0), (1, 1, 0)]


def test_adding_a_shard_or_a_few_rows_reassigns_few_keys(spark):
    def get_assignments(row_count, num_shards, num_partitions):
        keys = spark.range(row_count, numPartitions=num_partitions)
        return rows(assign_shards(keys, num_shards, "id").filter("id < 20000"))

    before = get_assignments(20_000, 10, 3)
    assert get_assignments(20_000, 10, 7) == before
    for after, max_moved_fraction in (
        (get_assignments(20_000, 11, 3), 0.2),
        (get_assignments(20_100, 10, 3), 0.03),
    ):
        assert (
            sum(old[1] != new[1] for old, new in zip(before, after, strict=True))
            < max_moved_fraction * 20_000
        )


def test_shards_stay_balanced_with_a_hot_key(spark):
    keys = spark.range(3_001).selectExpr("if(id % 3 = 0, NULL, id) AS doc_id")
    assert_balanced_and_gapless(rows(assign_shards(keys, 16).drop("doc_id")), 16)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(spark.range(100), 3, "id"), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    assert [
        row.slot for file in files for row in spark.read.parquet(str(file)).collect()
    ] == list(range(34))


def test_edge_cases(spark):
    docs = make_edge_case_documents(spark)
    actual = assign_shards(docs.selectExpr("*", "'old' AS shard"), 20)
    assert actual.columns == [*docs.columns, "shard", "slot"]
    assert rows(actual.drop("shard", "slot")) == rows(docs)
    assert_balanced_and_gapless(rows(actual.select("shard", "slot")), 20)
    assert assign_shards(docs.limit(0), 4).count() == 0
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(docs, 0)
