"""Tests for reading and ingesting raw files. All file contents, including malformed ones, are synthetic."""

import csv
import io
import json

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, map_filter, substring_index, to_json

from reelwright.jobs import ingest
from reelwright.session import override_settings
from reelwright.sources.csv_records import read_csv, split_csv_files
from reelwright.sources.json_records import (
    parse_records,
    read_json_records,
    split_json_arrays,
)
from reelwright.sources.text_files import read_numbered_lines
from tests.support import make_raw_df, rows


@pytest.fixture
def folder(tmp_path):
    def write_files(**files):
        path = tmp_path / "inbox"
        path.mkdir()
        for name, text in files.items():
            (path / name).write_bytes(text.encode())
        return str(path)

    return write_files


def with_basename_file_id(df):
    return df.withColumn("file_id", substring_index("file_id", "/", -1))


def test_json_element_order_is_preserved(spark, folder):
    path = folder(a='[{"x": 1},\n null, {"x": 2}]', b='[{"x": 3}', c="[]")
    result_df = with_basename_file_id(read_json_records(spark, path)).withColumn(
        "fields", to_json("fields")
    )
    assert rows(result_df) == [
        ("a", 1, "record", '{"x":1}', None),
        ("a", 2, "not_object", None, "null"),
        ("a", 3, "record", '{"x":2}', None),
        ("b", 0, "bad_file", None, '[{"x": 3}'),
    ]


def test_reads_all_records_from_140_mb_json_array(spark, folder):
    path = folder(large=json.dumps([{"text": "x" * 10_000}] * 14_000))
    result_df = (
        read_json_records(spark, path)
        .groupBy("status")
        .agg(count("fields"), F.max("element_no"))
    )
    assert rows(result_df) == [("record", 14_000, 14_000)]


def test_json_parsing_requires_single_strictly_valid_value(spark):
    texts = [
        '[1],["end"]',
        '{"a":1},"end of text "',
        "[1]] x",
        "[1],[2]",
        "['a']",
        "[NaN]",
        "[1,]",
        "[01]",
        "null",
    ]
    texts += ['"[1]"', "[1] /**/", '[{"a":1}', '["\n"]']
    files_df = make_raw_df(spark, "infobox_files", enumerate(texts))
    assert rows(split_json_arrays(files_df).drop("fields")) == [
        (n, 0, "bad_file", t) for n, t in enumerate(texts)
    ]
    assert (
        parse_records(files_df, "file_text").filter("fields IS NOT NULL").count() == 0
    )


def test_ingested_json_records_round_trip(spark, folder, warehouse):
    records = [{"a": "1", "A": 1, "b ": ["é"], "c": None, "d": [], "e": '["é"]'}, {}]
    path = folder(good=json.dumps(records), bad="{")
    for _ in range(2):
        ingest.ingest_infobox_files(path, warehouse, label="first delivery")
    stored_df = warehouse.table(ingest.INFOBOX_RECORDS).read().orderBy("element_no")
    assert [
        json.loads(row[0]) for row in stored_df.select(to_json("fields")).collect()
    ] == records
    quarantine_df = warehouse.table(ingest.INFOBOX_FILE_QUARANTINE).read()
    assert rows(with_basename_file_id(quarantine_df)) == [("bad", 0, "bad_file", "{")]


def test_csv_columns_are_resolved_by_name(spark, folder):
    path = folder(a='title,extra,id\r\n"A, ""B""\nC\\",x,1\r\n NA ,y,\r\ntorn\r\n')
    result_df = read_csv(spark, path, "id string, title string", multi_line=True)
    assert [row[1:] for row in rows(result_df)] == [
        ("1", 'A, "B"\nC\\'),
        (None, " NA "),
        (None, "torn"),
    ]
    with pytest.raises(ValueError, match="lacks the columns"):
        read_csv(spark, path, "id string, budget string")


@pytest.mark.parametrize(
    "files", [{"a": "x,y\n1,two\n"}, {"a": "x,y\n1,2\n", "b": "y,x\n3,4\n"}]
)
def test_typed_csv_fails_on_invalid_value_or_header_mismatch(spark, folder, files):
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, folder(**files), "x bigint, y bigint").collect()


@hypothesis_settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.text('ab ,"\r\n\\é🎬')] * 3), min_size=15),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_records_round_trip(spark, records, line_end):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows([("c", "a", "b"), *records])
    files_df = make_raw_df(spark, "catalog_files", [(1, buffer.getvalue())])
    result_df = split_csv_files(files_df, ["a", "b", "c"]).select(
        "record_no", "well_formed", "c", "a", "b"
    )
    expected = [
        (record_no, True, *(field or None for field in r))
        for record_no, r in enumerate(records, start=1)
    ]
    assert rows(result_df) == expected


def test_each_catalog_file_is_parsed_with_its_own_header(spark, folder, warehouse):
    path = folder(a="id,title\n1,One\n", b="title,status,id\nTwo,new,2\nThree\n")
    ingest.ingest_catalog_files(path, warehouse)
    stored_df = warehouse.table(ingest.CATALOG_RECORDS).read()
    assert rows(stored_df.select("id", "title", "adult")) == [
        ("1", "One", None),
        ("2", "Two", None),
    ]
    quarantine_df = with_basename_file_id(
        warehouse.table(ingest.CATALOG_FILE_QUARANTINE).read()
    )
    assert rows(quarantine_df.select("file_id", "record_no", "source_text")) == [
        ("b", 2, "Three")
    ]


def test_lines_are_numbered_across_file_splits(spark, folder):
    lines = [f"line {number}" if number % 7 else "" for number in range(1, 400)]
    path = folder(a="\n".join(lines) + "\n", b="one\r\ntwo")
    with override_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = rows(with_basename_file_id(read_numbered_lines(spark, path)))
    expected = [("a", number, line) for number, line in enumerate(lines, start=1)]
    assert actual == [*expected, ("b", 1, "one\r"), ("b", 2, "two")]


def test_bad_rating_lines_are_quarantined_with_text_and_reason(
    spark, folder, warehouse
):
    path = folder(a="userId,movieId,rating,timestamp\n1,2,3.5,4\n1,2,many,4\n")
    ingest.ingest_rating_lines(read_numbered_lines(spark, path), warehouse)
    assert rows(warehouse.table(ingest.RATING_RECORDS).read().drop("file_id")) == [
        (2, 1, 2, 3.5, 4)
    ]
    quarantine_df = (
        warehouse.table(ingest.RATING_LINE_QUARANTINE).read().drop("file_id")
    )
    assert rows(quarantine_df)[1:] == [(3, "1,2,many,4", "bad_value")]


def test_parsing_selected_keys_matches_filtered_full_parse(spark):
    keys = ["a", "A", "b. `c` ", "a"]
    texts = [
        '{"a": null, "A": [1, {"z": 2}], "z": 3}',
        '{"b. `c` ": "é"}',
        '{"z": 1}',
        "{}",
        "[1]",
        '"a"',
        "null",
    ]
    texts += ['{"a": 1} 2', '{"a": 1, "z": }', '{"a": 1, "z": 1, "z": 2}', "", None]
    pages_df = make_raw_df(spark, "infoboxes", enumerate(texts))
    selected_fields = map_filter("fields", lambda key, _: key.isin(keys))
    expected = rows(
        parse_records(pages_df, "infobox").select("pos", to_json(selected_fields))
    )
    actual = rows(
        parse_records(pages_df, "infobox", keys).select("pos", to_json("fields"))
    )
    assert [(pos, text and json.loads(text)) for pos, text in actual] == [
        (pos, text and json.loads(text)) for pos, text in expected
    ]
