"""Tests for fuzzy title matching and audience overlap against brute-force pairwise comparison."""

import random
import re
from collections import defaultdict
from itertools import pairwise

import pytest
from reelwright.operators.fuzzy import fuzzy_join
from reelwright.queries.matching import rematch_by_title
from reelwright.session import override_settings
from tests.support import run_sql_definition, make_df, rows, shuffled_rows


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for right_char, (diagonal, up) in zip(right, pairwise(prev_row), strict=True):
            row.append(min(row[-1] + 1, up + 1, diagonal + (left_char != right_char)))
    return row[-1]


def apply_random_edits(text, rng, alphabet):
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", *alphabet])
            + text[index + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("crowd_size", [500, 4])
def test_fuzzy_join_matches_brute_force(spark, crowd_size):
    rng, alphabet = random.Random(5), "abé字🎬"
    right = {
        "".join(rng.choices(alphabet, k=length)) for length in [*range(16), 40] * 5
    }
    right |= {f"a long series, part {number * 37}" for number in range(60)}
    left = {
        apply_random_edits(text, rng, alphabet)
        for text in sorted(right)
        for _ in range(4)
    }
    result_df = fuzzy_join(
        make_df(spark, "a string", [(text,) for text in [*left, None]]),
        make_df(spark, "b string", [(text,) for text in [*right, None]]),
        "a",
        "b",
        crowd_size=crowd_size,
    )
    distances = ((a, b, edit_distance(a, b)) for a in left for b in right)
    assert rows(result_df) == sorted(match for match in distances if match[2] <= 2)


def test_best_match_in_oversized_block_matches_brute_force(spark):
    rng = random.Random(7)
    alphabet = "abcdefgh字🎬"
    templates = [
        "{}",
        "{}{}",
        "{}x{}",
        "{}{}{}",
        "the {} of {}",
        "a long series, part {}{}",
    ]
    texts = sorted(
        {template.format(*rng.choices(alphabet, k=3)) for template in templates * 30}
    )
    right = list(zip(texts, rng.sample(range(1_000), len(texts)), strict=True))
    left = {apply_random_edits(text, rng, alphabet + "yz") for text in texts * 3}
    input_dfs = make_df(spark, "a string", zip(left)), make_df(
        spark, "b string, pos bigint", right
    )
    result_df = fuzzy_join(*input_dfs, "a", "b", best_by=["pos"], crowd_size=3)
    best = ((a, *min((edit_distance(a, b), pos) for b, pos in right)) for a in left)
    assert rows(result_df.select("a", "distance", "pos")) == sorted(
        match for match in best if match[1] <= 2
    )


def test_shuffle_scales_linearly_for_two_character_titles(spark):
    def match_titles(count):
        titles = [chr(0x4E00 + 2 * n) + chr(0x4E01 + 2 * n) for n in range(2 * count)]
        right_df = make_df(spark, "pos bigint, b string", enumerate(titles[count:]))
        return fuzzy_join(
            make_df(spark, "a string", zip(titles[:count])),
            right_df,
            "a",
            "b",
            best_by=["pos"],
        )

    assert shuffled_rows(spark, lambda: match_titles(1_200)) < 2.1 * shuffled_rows(
        spark, lambda: match_titles(600)
    )


def normalize_title(title):
    return re.sub(r" \((\d{4} )?film\)\Z", "", (title or "").lower().strip(" "))


def test_pages_without_imdb_id_match_closest_catalog_row(spark, data_dir):
    dates = run_sql_definition(data_dir, "normalize_release_dates").to_pylist()
    years = {
        row["pos"]: row["release_date"].year for row in dates if row["release_date"]
    }
    catalog = [
        (
            normalize_title(row["title"]),
            row["release_date"].year,
            row["pos"],
            row["id"],
            row["imdb_id"],
        )
        for row in run_sql_definition(data_dir, "clean_catalog").to_pylist()
        if normalize_title(row["title"]) and row["release_date"]
    ]
    expected = []
    for page in run_sql_definition(data_dir, "record_traits").to_pylist():
        title, year = normalize_title(page["title"]), years.get(page["pos"])
        if page["is_directed"] and not page["imdb_id"] and title and year:
            candidates = [row for row in catalog if abs(row[1] - year) <= 1]
            ranked = sorted(
                (edit_distance(title, r[0]), abs(r[1] - year), *r[2:])
                for r in candidates
            )
            expected += [
                (page["pos"], *best[2:], *best[:2])
                for best in ranked[:1]
                if best[0] <= 2
            ]
    assert expected and rows(rematch_by_title(spark, data_dir)) == sorted(expected)


def exact_overlaps(links, k, min_shared):
    members_by_item = defaultdict(set)
    for item, member in links:
        members_by_item[item].add(member)
    expected = []
    for item, members in members_by_item.items():
        ranked = sorted(
            (
                -len(members & neighbor_members) / len(members | neighbor_members),
                -len(members & neighbor_members),
                neighbor,
            )
            for neighbor, neighbor_members in members_by_item.items()
            if neighbor != item and len(members & neighbor_members) >= min_shared
        )
        for rank, (neg_similarity, neg_shared, neighbor) in enumerate(
            ranked[:k], start=1
        ):
            expected.append(
                (item, len(members), neighbor, -neg_shared, -neg_similarity, rank)
            )
    return sorted(expected)


def make_skewed_ratings(raters, films):
    """Generate (film, rater) pairs: heavy raters who each rate 40% of the films, plus as many light raters as films."""
    rng = random.Random(8)
    links = {
        (film, -rater)
        for rater in range(1, raters + 1)
        for film in rng.sample(range(films), films * 2 // 5)
    }
    return links | {
        (rng.randrange(films), rater) for rater in range(films) for _ in range(5)
    }


def make_tiered_links(sizes, items_per_tier):
    """Generate (item, member) pairs in size tiers, each item sampling 90% of the first `size` members."""
    rng = random.Random(9)
    return {
        (tier * items_per_tier + item, member)
        for tier, size in enumerate(sizes)
        for item in range(items_per_tier)
        for member in rng.sample(range(size), size * 9 // 10)
    }
