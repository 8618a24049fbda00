"""Tests for file-based and JDBC table sinks."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from reelwright.sinks.folders import MANIFEST_FILE, KeyedTable
from reelwright.sinks.warehouse import (
    AUDIT_TABLE,
    load_progress,
    open_warehouse,
    create_scratch_warehouse,
    write_append,
    write_replace,
)
from tests.support import make_df, rows, scanned_rows


@pytest.fixture(params=["warehouse", "database"])
def target(request):
    return request.getfixturevalue(request.param)


def make_failing_df(spark):
    return spark.range(100, numPartitions=4).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )


def read_audit_rows(target):
    return rows(
        target.table(AUDIT_TABLE)
        .read()
        .select("table_name", "action", "label", "rows_loaded")
    )


@contextmanager
def fail_after_appends(target, name, appends=0):
    """Allow `appends` appends to table `name`, then fail the next one and expect the job to raise InterruptedError."""
    table_cls, attempts = type(target.table(name)), []
    original_append = table_cls.append

    def append_or_fail(table, *args):
        attempts.append(table.name)
        if attempts.count(name) > appends:
            raise InterruptedError
        return original_append(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table_cls, "append", append_or_fail)
        yield


def progress(target):
    return rows(
        load_progress(target).select(
            "batch_no", "source", "rows_loaded", "from_row", "to_row"
        )
    )


def test_replace_overwrites_rows_and_schema(spark, target):
    write_replace(spark.range(3), target, "films")
    write_replace(
        make_df(spark, "title string, gross double", [("Zoë", None), (None, 1.5)]),
        target,
        "films",
    )
    stored_df = target.table("films").read()
    assert (stored_df.columns, rows(stored_df)) == (
        ["title", "gross"],
        [(None, 1.5), ("Zoë", None)],
    )
    assert read_audit_rows(target) == [
        ("films", "replace", None, 2),
        ("films", "replace", None, 3),
    ]


def test_labeled_append_is_idempotent_and_audited_once(spark, target):
    reports = [
        write_append(spark.range(2), target, "marks", label)
        for label in ("it's May", "it's May", None, None)
    ]
    assert [report.rows_loaded for report in reports] == [2, 0, 2, 2]
    assert rows(target.table("marks").read()) == [(0,)] * 3 + [(1,)] * 3
    assert [entry[2:] for entry in read_audit_rows(target)] == [
        (None, 2),
        (None, 2),
        ("it's May", 2),
    ]


def test_retry_recovers_from_failure_between_data_and_audit_writes(spark, target):
    with fail_after_appends(target, AUDIT_TABLE):
        write_append(spark.range(2), target, "marks", "May")
    write_append(spark.range(2), target, "marks", "May")
    assert target.table("marks").read().count() == 2
    assert read_audit_rows(target) == [("marks", "append", "May", 2)]


@pytest.mark.parametrize("action", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, target, action):
    table = target.table("marks")
    table.replace(spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        getattr(table, action)(make_failing_df(spark))
    table.append(spark.range(2, 3))
    assert rows(table.read()) == [(0,), (1,), (2,)]


def test_duplicates_from_task_retry_are_not_published(spark, database, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    retried_tables = []

    def write_with_one_retry(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if mode == "append" and not retried_tables:
            retried_tables.append(table)
            original_jdbc(spark.range(1).write, url, table, mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_one_retry)
    assert write_append(spark.range(3), database, "marks").rows_loaded == 3
    assert retried_tables and rows(database.table("marks").read()) == [(0,), (1,), (2,)]


def test_append_limits_rows_per_file(spark, warehouse):
    write_append(spark.range(25, numPartitions=1), warehouse, "marks", batch_rows=10)
    files = warehouse.table("marks").read().inputFiles()
    assert sorted(spark.read.parquet(file).count() for file in files) == [5, 10, 10]


def test_large_append_reports_contiguous_batches(spark, warehouse):
    write_append(spark.range(2_500_000, numPartitions=1), warehouse, "marks")
    assert [batch[2:] for batch in progress(warehouse)] == [
        (1_000_000, 0, 1_000_000),
        (1_000_000, 1_000_000, 2_000_000),
        (500_000, 2_000_000, 2_500_000),
    ]


def test_append_does_not_rescan_written_rows(spark, warehouse):
    def append_and_load_progress():
        write_append(spark.range(10_000, numPartitions=2), warehouse, "marks")
        return load_progress(warehouse)

    assert scanned_rows(spark, append_and_load_progress) < 10_100
    assert progress(warehouse) == [
        (1, None, 5_000, 0, 5_000),
        (2, None, 5_000, 5_000, 10_000),
    ]


def test_progress_counts_null_and_duplicate_rows_but_skips_empty_files(
    spark, warehouse
):
    nulls_df = (
        spark.range(6, numPartitions=2)
        .filter("id >= 3")
        .selectExpr("bigint(NULL) AS id")
    )
    write_append(nulls_df.limit(0), warehouse, "marks")
    assert progress(warehouse) == []
    write_append(nulls_df, warehouse, "marks")
    assert progress(warehouse) == [(1, None, 3, 0, 3)]
    assert 0 <= load_progress(warehouse).first().seconds
    assert [entry[3] for entry in read_audit_rows(warehouse)] == [0, 3]


def test_direct_parquet_read_never_returns_replaced_rows(spark, warehouse):
    films = warehouse.table("films")
    marks = warehouse.table("marks")
    for write in (films.replace, films.replace, marks.append, marks.append):
        write(spark.range(2))
    assert spark.read.parquet(marks.path).count() == 4
    marks.replace(spark.range(2))
    for table in (films, marks):
        with pytest.raises((PySparkException, Py4JJavaError)):
            spark.read.parquet(table.path).collect()
        assert rows(
            spark.read.parquet(*Path(table.path, MANIFEST_FILE).read_text().split())
        ) == [(0,), (1,)]


def test_published_table_returns_current_rows_via_sql(spark):
    published = create_scratch_warehouse(spark, published=True)
    for films_df in (
        spark.range(3),
        spark.range(2),
        spark.sql("SELECT 'Other columns' AS title"),
    ):
        write_replace(films_df, published, "films")
        assert rows(spark.sql(f"SELECT * FROM {published.database}.films")) == rows(
            films_df
        )
    assert len(published.table("films").obsolete_folders()) == 2


@pytest.mark.parametrize("columns", [["string(id) AS id"], ["id", "1 AS extra"]])
def test_append_and_upsert_reject_schema_mismatch(spark, warehouse, columns):
    for write in (
        warehouse.table("marks").append,
        warehouse.keyed_table("films", ["id"]).upsert,
    ):
        write(spark.range(2))
        with pytest.raises(ValueError, match="differ in the columns"):
            write(spark.range(2).selectExpr(*columns))


def test_replaced_folders_are_reported_obsolete_but_not_deleted(spark, warehouse):
    table = warehouse.table("marks")
    table.append(spark.range(2))
    old_folders = table.live_folders()
    table.replace(table.read().filter("id = 1"))
    assert (
        table.obsolete_folders() == old_folders
        and Path(old_folders[0].removeprefix("file:")).exists()
    )
    assert rows(spark.read.parquet(*table.live_folders())) == [(1,)]


def test_only_written_partitions_are_replaced(spark, warehouse):
    schema = "mark bigint, month string"
    table = warehouse.partitioned_table("marks", schema, "month")
    assert rows(table.read()) == []
    table.replace_partitions(
        make_df(spark, schema, [(1, "May"), (2, "June/July"), (3, None)])
    )
    table.replace_partitions(make_df(spark, schema, [(4, "May"), (5, None)]))
    assert rows(table.read()) == [(2, "June/July"), (4, "May"), (5, None)]
    assert len(table.obsolete_folders()) == 2


@pytest.mark.parametrize("max_upserts", [1, 16])
def test_upsert_results_match_with_and_without_compaction(spark, tmp_path, max_upserts):
    table = KeyedTable(spark, str(tmp_path / "table"), ["key"], max_upserts)
    expected = {}
    for changes in [
        {1: "a", 2: "a", 9: None},
        {None: "b", 1: None},
        {None: "c"},
        {1: "d", 2: None},
    ]:
        df = make_df(spark, "key bigint, value string", list(changes.items()))
        table.upsert(df.selectExpr("*", "value IS NULL AS _deleted"))
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert sorted(rows(table.read()), key=str) == sorted(expected.items(), key=str)
    assert bool(table.obsolete_folders()) == (max_upserts == 1)


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="Nothing has been written"):
        warehouse.table("marks").read()


def test_unsafe_table_names_are_rejected(target):
    with pytest.raises(ValueError, match="plain table name"):
        target.table("../marks; --")


def test_repr_hides_credentials(spark):
    # The host and password are dummy values.
    database = open_warehouse(
        spark, "jdbc:postgresql://db.example/films", {"password": "sesame"}
    )
    assert "sesame" not in repr(database) and "db.example" not in repr(database)
