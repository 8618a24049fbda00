"""Tests for sparse records and the rules that transform them into film rows. All records are synthetic."""

import json

import pytest
from pyspark.sql.functions import desc, to_json

from reelwright.operators.records import (
    cells_to_text,
    filter_by_keys,
    fold_keys_to_map,
    records_to_table,
)
from reelwright.plans.infoboxes import (
    clean_infoboxes,
    parse_page_records,
    standardize_keys,
)
from reelwright.queries.loads import infobox_column_pruning
from reelwright.queries.scrapes import dense_film_table, infobox_wide_table
from tests.support import (
    run_sql_definition,
    page,
    physical_plan,
    make_raw_df,
    records,
    rows,
    run_sql,
    to_tuples,
    write_data_folder,
)


def decode_json_column(df, column="fields"):
    json_rows = df.orderBy("pos").select(to_json(column)).collect()
    return [row[0] and json.loads(row[0]) for row in json_rows]


def to_compact_json(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def test_parsing_requires_exactly_one_valid_json_object(spark):
    malformed = [
        None,
        "",
        "null",
        "7",
        "[{}]",
        '{"a": 1',
        "{'a': 1}",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
    ]
    raw_df = make_raw_df(
        spark, "infoboxes", list(enumerate([*malformed, ' {"a": null}\n']))
    )
    assert decode_json_column(parse_page_records(raw_df)) == [None] * len(malformed) + [
        {"a": None}
    ]


def test_key_with_null_value_counts_as_present(spark):
    filtered_df = filter_by_keys(
        records(
            spark,
            {"a": None, "c": None},
            {"b": 1, "c": 1, "d": None},
            {"a": 1},
            {"A": 1, "c": 1},
        ),
        any_of=["a", "b"],
        all_of=["c"],
        none_of=["d"],
    )
    assert rows(filtered_df.select("pos")) == [(0,)]


def test_filter_by_keys_drops_unparseable_records(spark):
    assert rows(
        filter_by_keys(records(spark, {}, None), none_of=["d"]).select("pos")
    ) == [(0,)]


def test_filter_by_keys_does_not_reparse_json(spark, data_folders):
    raw_df = spark.read.parquet(f"{data_folders['awkward']}/infoboxes.parquet")
    filtered_df = filter_by_keys(
        parse_page_records(raw_df), any_of=["a", "b"], none_of=["c"]
    )
    assert physical_plan(filtered_df).count("parseJson") == 1


def test_keys_moved_to_map_are_removed_from_record(spark):
    actual = fold_keys_to_map(
        records(spark, {"a": None, "b": [], "c": 1}, {"c": 2}), ["a", "b"], "m"
    )
    assert decode_json_column(actual) == [{"c": 1}, {"c": 2}]
    assert decode_json_column(actual, "m") == [{"a": None, "b": []}, None]


def test_standardize_keys_uses_first_synonym_present(spark):
    standardized_df = standardize_keys(
        records(
            spark,
            {"Story by": "A", "Written by": ["B"], "Writer(s)": "C"},
            {"Story by": "A", "Written by": None},
            {
                "Released": "A",
                "Release Date": "B",
                "Release date": "C",
                "release date": "D",
            },
            {"Country": "A", "Productioncompany": "B"},
            None,
        )
    )
    assert decode_json_column(standardized_df) == [
        {"Writer(s)": ["B"]},
        {"Writer(s)": None},
        {"Release date": "A", "release date": "D"},
        {"Country": "A", "Productioncompany": "B"},
        None,
    ]


def test_arbitrary_keys_become_valid_parquet_columns(spark, tmp_path):
    record = {
        "Date": "a",
        "date": ["b"],
        "pos": 3,
        "": "d",
        "x.`y`": None,
        "'${env:HOME}\\": "f",
    }
    cells_to_text(records_to_table(records(spark, record))).write.parquet(
        str(tmp_path / "table")
    )
    assert spark.read.parquet(str(tmp_path / "table")).first().asDict() == {
        "pos": 0,
        "Date": "a",
        "date_2": '["b"]',
        "pos_2": "3",
        "_2": "d",
        "x.`y`": None,
        "'${env:HOME}\\": "f",
    }


def test_over_a_thousand_keys_each_become_a_column(spark, tmp_path):
    record = page(
        1,
        French="Un",
        rare_fields="real",
        **{f"key {number:04d}": "x" for number in range(1_001)},
    )
    folder = write_data_folder(tmp_path, infoboxes=[(0, json.dumps(record))])
    assert infobox_wide_table(spark, folder).first().asDict() == {"pos": 0, **record}
    retained_fields = {
        row.field
        for row in infobox_column_pruning(spark, folder).filter("kept").collect()
    }
    film = dense_film_table(spark, folder).first().asDict()
    assert len(retained_fields) == len(record) + 1 and film.keys() == {
        "pos",
        *retained_fields,
    }
    assert (film["alt_titles"], film["rare_fields"], film["title"]) == (
        '{"French":"Un"}',
        "real",
        "Film 1",
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_entire_earliest_record_per_film(spark, partitions):
    pages = records(
        spark,
        page(1, **{"No. of episodes": 3}),
        page(1, title=None),
        page("00000012", title="An id of eight digits"),
        page(2, imdb_link="no id"),
        page(3, imdb_link=None),
    )
    films = clean_infoboxes(pages.orderBy(desc("pos")).repartition(partitions))
    assert rows(films.select("pos", "imdb_id", "title")) == [
        (1, "tt0000001", None),
        (3, None, "Film 2"),
    ]


def test_fields_missing_from_90_percent_of_films_are_set_to_null(spark):
    first_page = page(0, Country="Nowhere", Budget="$1 million")
    duplicates = [page(1, Country="Elsewhere")] * 5
    films = clean_infoboxes(
        records(
            spark,
            first_page,
            page(1, Budget="?"),
            *map(page, range(2, 10)),
            *duplicates,
        )
    )
    assert rows(films.filter("pos = 0").select("country", "budget")) == [(None, 1e6)]


def test_wide_table_preserves_all_values(spark, data_dir):
    wide_df = infobox_wide_table(spark, data_dir)
    keys = sorted(
        key
        for key, *_ in to_tuples(run_sql_definition(data_dir, "infobox_key_profile"))
    )
    assert all(
        name.startswith(key)
        for name, key in zip(wide_df.columns[1:], keys, strict=True)
    )
    expected = []
    for pos, text in to_tuples(run_sql(data_dir, "FROM infoboxes ORDER BY pos")):
        try:
            record = {**json.loads(text)}
        except (TypeError, ValueError):
            record = {}
        expected.append((pos, *(to_compact_json(record.get(key)) for key in keys)))
    assert rows(wide_df) == expected


def test_dense_table_contains_retained_fields_of_first_record_per_film(spark, data_dir):
    pruning_report = to_tuples(run_sql_definition(data_dir, "infobox_column_pruning"))
    retained_fields = {
        field for field, *_, is_retained in pruning_report if is_retained
    }
    infobox_keys = sorted(retained_fields - {"imdb_id", "alt_titles"})
    values = {
        row[:2]: row[2]
        for row in to_tuples(run_sql_definition(data_dir, "merged_infobox_fields"))
    }
    first_records = sorted(
        row[:2]
        for row in to_tuples(run_sql_definition(data_dir, "film_records"))
        if row[3]
    )
    dense_df = dense_film_table(spark, data_dir)
    assert dense_df.columns == [
        "pos",
        "imdb_id",
        *(retained_fields & {"alt_titles"}),
        *infobox_keys,
    ]
    expected = [
        (*film, *(values.get((film[0], key)) for key in infobox_keys))
        for film in first_records
    ]
    assert rows(dense_df.drop("alt_titles")) == expected
