"""Tests for type inference, unparsed format profiling, key synonym detection and quantile grids."""

from bisect import bisect_left
from collections import defaultdict
from datetime import date

import numpy as np
from pyspark.sql.functions import coalesce, raise_error

from reelwright.functions.conversions import convert
from reelwright.operators import inference
from reelwright.operators.grids import quantile_grid
from reelwright.plans.catalog import LENIENT_TYPES, STRICT_TYPES, clean_catalog
from reelwright.plans.scrape_quality import rank_unparsed_formats
from reelwright.plans.synonyms import infer_key_synonyms
from reelwright.queries.catalog import catalog_with_inferred_types
from reelwright.sources.tables import read_table
from tests.support import make_df, records, rows, shuffled_rows

COLUMNS = {
    "none": (None, " ", ""),
    "flag": (" TRUE", "false", None),
    "a.count": ("1", "-0", "+9223372036854775807"),
    "large": ("1", "2", "9223372036854775808"),
    "day": ("2000-02-29", "", "1999-12-31 "),
    "no day": ("2000-01-01", "2000-01-02", "2001-02-29"),
    "mixed": ("true", "1", "NaN"),
}


def make_text_columns_df(spark):
    return make_df(
        spark,
        ", ".join(f"`{name}` string" for name in COLUMNS),
        zip(*COLUMNS.values(), strict=True),
    )


def test_one_invalid_value_rules_out_type_unless_within_tolerance(spark):
    df = make_text_columns_df(spark)
    expected_types = dict(
        zip(
            COLUMNS,
            ["empty", "boolean", "integer", "decimal", "date", "string", "string"],
            strict=True,
        )
    )
    assert inference.infer_types(df) == expected_types
    assert inference.infer_types(df, tolerance=0.4) == expected_types | {
        "large": "integer",
        "no day": "date",
    }
    assert inference.infer_types(df.limit(0)) == dict.fromkeys(COLUMNS, "empty")
    assert rows(inference.apply_types(df, expected_types))[0] == (
        None,
        True,
        1,
        1.0,
        date(2000, 2, 29),
        "2000-01-01",
        "true",
    )


def test_merged_batch_type_stats_match_full_dataset(spark):
    df = make_text_columns_df(spark)
    first_stats_df, second_stats_df = (
        inference.compute_column_type_stats(df.filter(predicate))
        for predicate in ("mixed = 'true'", "mixed <> 'true'")
    )
    assert rows(
        inference.merge_type_stats(second_stats_df.union(first_stats_df))
    ) == rows(inference.compute_column_type_stats(df))


def test_values_are_cast_only_to_types_matching_their_format(spark, monkeypatch):
    def convert_or_fail(text, dtype):
        return coalesce(convert(text, dtype), raise_error("A cast failed.").cast(dtype))

    monkeypatch.setattr(inference, "convert", convert_or_fail)
    df = make_df(
        spark,
        "text string",
        [("A title",), ("true",), ("12",), ("1.5",), ("2000-01-01",), ("",)],
    )
    assert rows(inference.compute_column_type_stats(df)) == [("text", 5, 4, 4, 3, 4)]


def test_type_stats_handle_edge_cases_and_duplicates(spark):
    cases = {
        (0, 0, 0, 0, 0): [None, "", "  "],
        (1, 0, 1, 1, 1): [" tRuE ", "FALSE"],
        (1, 1, 0, 0, 1): ["1", " +007 ", "-9223372036854775808"],
        (1, 1, 1, 0, 1): ["9223372036854775808", "1e999", "-1.5E-3"],
        (1, 1, 1, 1, 0): [" 2000-02-29", "0001-01-01"],
        (1, 1, 1, 1, 1): [
            "\t",
            "1\n",
            "1 2",
            "1.",
            "NaN",
            "١٢",
            "falſe",
            "truefalse",
            "0000-01-01",
            "2001-02-29",
        ],
    }
    expected = {
        text: tuple(2 * count for count in counts)
        for counts, texts in cases.items()
        for text in texts
    }
    df = make_df(spark, "text string", [(text,) for text in expected] * 2)
    assert {
        row[0]: row[1:]
        for row in rows(inference.compute_type_stats(df, "text", by=["text"]))
    } == expected


def test_inferred_types_match_catalog_cleaning_rules(spark, data_folders):
    inferred_df = catalog_with_inferred_types(spark, data_folders["generated"])
    cleaned_df = clean_catalog(
        read_table(spark, data_folders["generated"], "film_catalog")
    )
    typed_columns = ["pos", *STRICT_TYPES, *LENIENT_TYPES]
    assert (
        dict(inferred_df.dtypes)["adult"] == "boolean"
        and dict(inferred_df.dtypes)["title"] == "string"
    )
    assert rows(
        inferred_df.join(cleaned_df, "pos", "semi").select(typed_columns)
    ) == rows(cleaned_df.select(typed_columns))


def test_unparsed_formats_are_ranked_by_frequency_with_rare_words_masked(spark):
    def encode_as_letters(number):
        return "".join("abcdefghij"[int(digit)] for digit in str(number))

    pages = [
        {"Budget": f"₹{n}.5  CRORE ({encode_as_letters(n)}é)", "Running time": "90 min"}
        for n in range(97)
    ]
    pages += [{"Budget": text} for text in ("1 lakh", ["2", "Lakh"], " ", "$2 million")]
    pages += [
        {"Release date": text}
        for text in ("May 4, 1990", "MARCH 5, 1991", "1990", "July 11, 1990", 1990)
    ]
    assert rows(rank_unparsed_formats(records(spark, *pages))) == [
        ("Budget", "", 1, 99, " ", 3),
        ("Budget", "9 lakh", 2, 97, "1 lakh", 2),
        ("Budget", "₹9.9 crore (W)", 97, 0, "₹0.5  CRORE (aé)", 1),
        ("Release date", "9", 1, 105, "1990", 2),
        ("Release date", "M 9, 9", 2, 101, "May 4, 1990", 1),
    ]


def test_infers_key_synonyms_and_excludes_co_occurring_keys(spark):
    def make_pages(num_pages):
        credits = (
            ("Director" if n % 4 else "Regie", f"Person {n % 15}")
            for n in range(num_pages)
        )
        return [
            {key: [f" {person}", ""], "Writer": person, "year": 1}
            for key, person in credits
        ]

    assert rows(infer_key_synonyms(records(spark, *make_pages(60)))) == [
        ("Regie", "Director", 15, 45, 0, 15)
    ]
    assert rows(infer_key_synonyms(records(spark, *make_pages(52)))) == []
    assert (
        shuffled_rows(
            spark, lambda: infer_key_synonyms(records(spark, *make_pages(5_000)))
        )
        < 1_000
    )


def test_quantile_grid_counts_all_valid_pairs_with_bounded_cell_count(spark):
    rng = np.random.default_rng(2)
    xs = (rng.lognormal(sigma=3, size=20_000) * (rng.random(20_000) < 0.67)).tolist()
    ys = np.round(rng.normal(size=20_000), 2).tolist()
    cells = defaultdict(list)
    axes = (sorted(xs), sorted(ys))
    for pair in zip(xs, ys, strict=True):
        cells[
            tuple(
                8 * bisect_left(axis, value) // len(axis)
                for axis, value in zip(axes, pair)
            )
        ].append(pair)
    expected = [
        (*cell, len(pairs), *(agg(axis) for axis in zip(*pairs) for agg in (min, max)))
        for cell, pairs in cells.items()
    ]

    points_df = make_df(
        spark,
        "x double, y double",
        [*zip(xs, ys, strict=True), (None, 1.0), (1.0, float("nan"))],
    )
    assert rows(quantile_grid(points_df, "x", "y", bands=8)) == sorted(expected)
    assert 40 < len(expected) <= 64
