"""Tests that parallel file reads match single-task reads. All files, including malformed ones, are synthetic."""

import csv
import gzip
import io
import json
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import nvl, substring_index, to_json

from reelwright.session import override_settings
from reelwright.sources.csv_records import (
    read_csv,
    read_csv_files,
    read_numbered_csv,
    split_csv_files,
)
from reelwright.sources.json_records import read_json_records, split_json_arrays
from reelwright.sources.large_files import read_file_blocks
from reelwright.sources.record_bounds import CSV, JSON_ARRAY
from reelwright.sources.schemas import CATALOG_COLUMNS
from tests import awkward_data
from tests.support import make_raw_df, rows, shuffled_bytes

# (split bytes, block bytes, record count). Small splits end inside multibyte characters, escapes and doubled quotes.
SPLIT_CASES = [(7, 1, 5), (97, 30, 40), (10**6, 5, 150), (10**6, 10**6, 150)]


def override_split_size(spark, split_bytes):
    return override_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    )


def write_text_files(tmp_path, files):
    for file_id, text in files:
        (tmp_path / str(file_id)).write_bytes(text.encode())
    return str(tmp_path)


def with_numeric_file_id(df):
    return df.withColumn("file_id", substring_index("file_id", "/", -1).cast("bigint"))


def random_text(rng, alphabet):
    return "".join(rng.choices(alphabet, k=rng.choice([0, 1, 2, 3, 5, 30])))


def random_json_value(rng, depth=0):
    kind = rng.randrange(5 if depth < 3 else 2)
    if kind == 0:
        return random_text(rng, 'a,"\\[]{}\n é🎬')
    if kind == 1:
        return rng.choice([None, 1, True])
    if kind == 2:
        return [random_json_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    return {
        random_text(rng, ',"\\]k'): random_json_value(rng, depth + 1)
        for _ in range(rng.randrange(4))
    }


@pytest.mark.parametrize(("split", "block", "size"), SPLIT_CASES)
def test_json_array_parsing_is_independent_of_split_boundaries(
    spark, tmp_path, split, block, size
):
    rng = random.Random(split + block)
    values = [random_json_value(rng) for _ in range(size)]
    path = write_text_files(
        tmp_path,
        [(1, json.dumps(values, ensure_ascii=block > 30, indent=block == 5 or None))],
    )
    with override_split_size(spark, split):
        actual = read_json_records(spark, path, block)
    elements = rows(actual.select("element_no", nvl(to_json("fields"), "source_text")))
    assert [(number, json.loads(text)) for number, text in elements] == list(
        enumerate(values, start=1)
    )


@pytest.mark.parametrize("block", [1, 10**6])
def test_json_syntax_error_at_any_offset_marks_file_as_bad(spark, tmp_path, block):
    valid = '[{"a":["],\\"",2]}, "\\\\",[[],{}] ,3]'
    texts = [valid[:i] for i in range(1, len(valid) + 1)] + [
        valid[:i] + valid[i + 1 :] for i in range(len(valid))
    ]
    texts += [
        valid[:i] + char + valid[i:] for i in range(len(valid) + 1) for char in ',]"'
    ]
    texts += [
        "[1],[2]",
        "[1][2]",
        "[1],,",
        ",",
        "[,]",
        "[1,2}",
        '{"a":1,"b":2}',
        "1,2",
        " \n[ ]\n",
        " ",
        "null",
    ]
    expected = split_json_arrays(make_raw_df(spark, "infobox_files", enumerate(texts)))
    actual = with_numeric_file_id(
        read_json_records(spark, write_text_files(tmp_path, enumerate(texts)), block)
    )
    projection = (
        "file_id",
        "element_no",
        "status",
        "to_json(fields)",
        "if(element_no > 0, source_text, NULL)",
    )
    assert rows(actual.selectExpr(*projection)) == rows(
        expected.selectExpr(*projection)
    )
    assert all(
        texts[row[0]].startswith(row[-1])
        for row in rows(actual.filter("element_no = 0"))
    )
    assert (
        actual.filter(f"file_id < {len(valid)} AND status = 'bad_file'").count()
        == len(valid) - 1
    )


@pytest.mark.parametrize(("split", "block", "size"), SPLIT_CASES)
def test_csv_parsing_is_independent_of_split_boundaries(
    spark, tmp_path, split, block, size
):
    rng = random.Random(split + block)
    buffer = io.StringIO()
    records = [
        [random_text(rng, 'a ,""\r\n\n\\é🎬\0\uffff') for _ in range(3)]
        for _ in range(size)
    ]
    csv.writer(buffer, lineterminator="\r\n" if block < 10 else "\n").writerows(
        [("c", "a\n", "b"), *records]
    )
    with override_split_size(spark, split):
        actual = read_numbered_csv(
            spark,
            write_text_files(tmp_path, [(1, buffer.getvalue())]),
            block_bytes=block,
        )
    assert actual.select("record.*").columns == ["c", "a\n", "b"]
    expected = [
        (number, *(field or None for field in record))
        for number, record in enumerate(records, start=1)
    ]
    assert rows(actual.select("record_no", "record.*")) == expected


def test_malformed_records_and_unescaped_quotes_match_spark_csv_reader(spark, tmp_path):
    lines = [
        '1,5" disk,x',
        '2,"two\n\n""lines"",",y',
        "",
        "torn",
        "3,a,b,surplus",
        '4,6" by 4",""',
        '5, "padded,z',
    ]
    path = write_text_files(
        tmp_path, [(1, "\n".join(["\ufeffid,title,note", *lines * 20]))]
    )
    with override_split_size(spark, 101):
        actual = read_csv(spark, path, multi_line=True)
    single_task_df = spark.read.csv(path, header=True, multiLine=True, escape='"')
    assert actual.orderBy("pos").drop("pos").collect() == single_task_df.collect()


@pytest.mark.parametrize(
    ("texts", "problem"),
    [
        (['x,y\n1,"2\n'], "stops inside a quoted field"),
        (["x,y\n1,2\n", "y,x\n3,4\n"], "one and the same header"),
        (["x,y\n1,two\n"], "(?i)malformed"),
    ],
)
def test_invalid_csv_input_raises(spark, tmp_path, texts, problem):
    with pytest.raises((ValueError, PySparkException, Py4JJavaError), match=problem):
        read_csv(
            spark,
            write_text_files(tmp_path, enumerate(texts)),
            "x bigint, y bigint",
            multi_line=True,
        ).collect()


def test_csv_with_per_file_headers_matches_whole_file_parsing(spark, tmp_path):
    files = [
        (file_id, text)
        for file_id, text in awkward_data.TABLES["catalog_files"]
        if text
    ]
    path = write_text_files(tmp_path, [*files, (99, 'id\n"cut off')])
    *actual, truncated_row = rows(
        with_numeric_file_id(
            read_csv_files(spark, path, CATALOG_COLUMNS, block_bytes=3)
        )
    )
    assert actual == rows(
        split_csv_files(make_raw_df(spark, "catalog_files", files), CATALOG_COLUMNS)
    )
    assert truncated_row == (99, 0, False, *[None] * len(CATALOG_COLUMNS), "id")


def test_reads_compressed_files_and_byte_order_marks(spark, tmp_path):
    (tmp_path / "a.json.gz").write_bytes(gzip.compress(b"[1,2]"))
    write_text_files(tmp_path, [("b.json", "\ufeff[3,4]")])
    assert [row[-1] for row in rows(read_json_records(spark, str(tmp_path)))] == [
        "1",
        "2",
        "3",
        "4",
    ]


@pytest.mark.parametrize(
    ("syntax", "text"),
    [
        (CSV, '1,"a\n""b"" and then some"\n' * 200_000),
        (JSON_ARRAY, json.dumps([{"a": ["],", 'b"']}] * 200_000)),
    ],
    ids=["csv", "json"],
)
def test_large_file_is_read_in_parallel_with_minimal_shuffle(
    spark, tmp_path, syntax, text
):
    path = write_text_files(tmp_path, [(1, text)])
    reads = []

    def read_records():
        with override_split_size(spark, len(text) // 16):
            reads.append(read_file_blocks(spark, path, syntax))
        return reads[0].records()

    assert shuffled_bytes(spark, read_records) < len(text) / 20
    num_splits, max_block_size = (
        reads[0].blocks.selectExpr("count(DISTINCT place.split)", "max(size)").first()
    )
    assert num_splits >= 16 and max_block_size < len(text) / 15
    assert rows(
        reads[0].records().selectExpr("count(DISTINCT record_no)", "max(record_no)")
    ) == [(200_000, 200_000)]
