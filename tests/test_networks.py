"""Tests for the graph operators and linear solver against brute-force results on small graphs."""

import json
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from reelwright.operators.centrality import page_rank
from reelwright.operators.graphs import connected_components, hop_distances
from reelwright.operators.meetings import deduplicate_cooccurrences
from tests.support import make_df, rows, shuffled_rows, to_tuples

LINKS_SCHEMA = "node bigint, group bigint"


def skewed_links(seed):
    """Generate links for small random groups, a hub node in a third of them, and two large overlapping groups."""
    rng = random.Random(seed)
    links = {
        (rng.randrange(60), group)
        for group in range(90)
        for _ in range(rng.randrange(1, 6))
    }
    links |= {(0, group) for group in range(30)}
    return sorted(
        links | {(node, 100) for node in range(40)} | {(n, 101) for n in range(25, 70)}
    )


def count_shared_groups(links):
    members = defaultdict(set)
    for node, group in links:
        members[group].add(node)
    return Counter(
        pair for nodes in members.values() for pair in combinations(sorted(nodes), 2)
    )


def expected_ranks(links):
    pairs = count_shared_groups(links)
    index = {
        node: i for i, node in enumerate(sorted({n for pair in pairs for n in pair}))
    }
    adjacency = np.zeros((len(index), len(index)))
    for a, b in pairs:
        adjacency[index[a], index[b]] = adjacency[index[b], index[a]] = 1
    degrees = adjacency.sum(axis=0)
    ranks = np.linalg.solve(
        np.eye(len(index)) - 0.85 * adjacency / degrees, np.full(len(index), 0.15)
    )
    return [
        (node, degrees[i], pytest.approx(ranks[i], rel=1e-7))
        for node, i in index.items()
    ]


def test_connected_components_handles_long_chain_star_and_degenerate_edges(spark):
    chain = random.Random(3).sample(range(1_000), 200)
    star = [(2_000, leaf) for leaf in range(2_001, 2_100)]
    edges = [*pairwise(chain), *star, *star, (3_000, 3_000), (3_001, None)]
    members = defaultdict(set)
    for vertex, component in connected_components(
        make_df(spark, "a bigint, b bigint", edges)
    ).collect():
        members[component].add(vertex)
    assert sorted(members.values(), key=min) == [set(chain), set(range(2_000, 2_100))]


def test_hop_distances_returns_shortest_path_lengths(spark):
    ring = [(node, node) for node in range(9)] + [
        ((node + 1) % 9, node) for node in range(9)
    ]
    links = make_df(spark, LINKS_SCHEMA, [*ring, (20, 3), (30, 30), (31, 30)])
    distances = dict(rows(hop_distances(links, make_df(spark, "node bigint", [(0,)]))))
    assert distances == {**{node: min(node, 9 - node) for node in range(9)}, 20: 4}


def dense_links(seed):
    """Generate links for groups of increasing size over a small node set, so the groups overlap heavily."""
    rng = random.Random(seed)
    return [
        (node, group)
        for group in range(14)
        for node in rng.sample(range(50), 2 + 2 * group)
    ]


def shared_cast_links(cast_size):
    """Generate links for two films with the same cast.

    Each cast member also appears in two films with a partner and may appear in any of nine larger films.
    """
    rng = random.Random(5)
    links = [(person, film) for person in range(cast_size) for film in (-1, -2)]
    links += [
        (person + offset, 2 * person + n)
        for person in range(cast_size)
        for offset in (0, cast_size)
        for n in (0, 1)
    ]
    for film in range(-11, -2):
        links += [(person, film) for person in rng.sample(range(cast_size), 4)]
        links += [(film * cast_size - extra, film) for extra in range(cast_size)]
    return links


@pytest.mark.parametrize(
    "links",
    [skewed_links(1), skewed_links(2), dense_links(3), shared_cast_links(30), []],
    ids=lambda links: len(links),
)
def test_deduplication_counts_only_cooccurring_pairs_exactly_once(spark, links):
    members = defaultdict(list)
    pair_counts = Counter()
    for node, group, weight in rows(
        deduplicate_cooccurrences(make_df(spark, LINKS_SCHEMA, links))
    ):
        members[group, weight].append(node)
    for (_, weight), nodes in members.items():
        pair_counts.update(dict.fromkeys(combinations(nodes, 2), weight))
    assert len({group for group, _ in members}) == len(members)
    assert dict(pair_counts) == dict.fromkeys(count_shared_groups(links), 1)


@pytest.mark.parametrize("cast", [200, 400])
def test_deduplication_output_stays_linear_for_shared_cast_with_differing_credits(
    spark, cast
):
    links = shared_cast_links(cast)
    assert deduplicate_cooccurrences(
        make_df(spark, LINKS_SCHEMA, links)
    ).count() < 1.3 * len(links)


def test_page_rank_matches_direct_solution(spark):
    links = [*skewed_links(4), (500, 500), (501, 501), (502, 501)]
    assert rows(page_rank(make_df(spark, LINKS_SCHEMA, links))) == expected_ranks(links)


def test_page_rank_shuffle_scales_linearly_with_shared_cast_size(spark):
    def rank_cast(size):
        links = [(person, film) for person in range(size) for film in (-1, -2, person)]
        return page_rank(
            make_df(
                spark,
                LINKS_SCHEMA,
                [*links, *((size + film, film) for film in range(size))],
            )
        )

    assert shuffled_rows(spark, lambda: rank_cast(2_000)) < 2.2 * shuffled_rows(
        spark, lambda: rank_cast(1_000)
    )


def test_page_rank_iterations_do_not_shuffle_per_node_rows(spark):
    chain = [(node + offset, node) for node in range(5_000) for offset in (0, 1)]
    assert shuffled_rows(
        spark, lambda: page_rank(make_df(spark, LINKS_SCHEMA, chain))
    ) < 10 * len(chain)
