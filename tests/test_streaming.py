"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, crashes and restarts."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import rand

from reelwright.jobs import updates
from reelwright.jobs.load import MOVIES
from reelwright.queries.inputs import read_movies, read_records
from reelwright.sinks.warehouse import AUDIT_TABLE
from reelwright.sources.tables import read_table
from reelwright.streaming import films, ratings, runner
from reelwright.streaming.runner import Schedule, read_file_stream, replay, run_batches
from tests.support import (
    assert_same_table,
    catalog_row,
    run_sql_definition,
    make_df,
    make_raw_df,
    rows,
    run_sql,
    shuffled_rows,
    to_tuples,
)

# Maps each SQL definition name to (source table, streaming job, output table getter).
STREAMS = {
    "resume_ratings_load": (
        "ratings",
        ratings.incremental_append,
        lambda warehouse: warehouse.table(ratings.DELIVERED_RATINGS),
    ),
    "stream_rating_counts": (
        "ratings",
        ratings.count_half_stars,
        ratings.rating_counts_table,
    ),
    "stream_daily_ratings": (
        "ratings",
        ratings.aggregate_by_day,
        ratings.daily_ratings_table,
    ),
    "stream_distinct_ratings": (
        "ratings",
        ratings.append_distinct,
        ratings.distinct_ratings_table,
    ),
    "stream_rating_sessions": (
        "ratings",
        ratings.track_sessions,
        ratings.sessions_table,
    ),
    "stream_ratings_by_language": (
        "ratings",
        ratings.aggregate_by_language,
        ratings.language_ratings_table,
    ),
    "stream_first_infoboxes": (
        "infoboxes",
        films.keep_first_infoboxes,
        films.first_infoboxes_table,
    ),
    "stream_catalog_upserts": (
        "catalog_updates",
        films.merge_catalog_update_stream,
        updates.catalog_table,
    ),
}


@pytest.fixture
def schedule(tmp_path):
    return Schedule(str(tmp_path / "progress"))


@pytest.fixture
def awkward(data_folders):
    return data_folders["awkward"]


def crash_after_second_write(stream, write_batch, *args):
    """Run the stream and fail after the second batch is written but before Spark commits it to the checkpoint."""

    def write_and_crash(batch_df, label):
        write_batch(batch_df, label)
        if label.endswith("/1"):
            raise InterruptedError("crashed")

    run_batches(stream, write_and_crash, *args)


@pytest.mark.parametrize("name", STREAMS)
def test_crash_causes_no_loss_or_duplicates(
    spark, awkward, warehouse, schedule, monkeypatch, name
):
    source, job, get_table = STREAMS[name]
    if source == "catalog_updates":
        updates.bootstrap_catalog(read_table(spark, awkward, "film_catalog"), warehouse)
    if job is ratings.aggregate_by_language:
        warehouse.table(MOVIES).replace(read_movies(spark, awkward))
    stream = replay(read_table(spark, awkward, source).sortWithinPartitions(rand(7)))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        for module in (runner, ratings, films):
            patch.setattr(module, "run_batches", crash_after_second_write)
        job(stream, warehouse, schedule)
    job(stream, warehouse, schedule)

    stored_df = get_table(warehouse).read()
    expected = run_sql_definition(awkward, name)
    if "removed" in stored_df.columns:
        stored_df = stored_df.filter("NOT removed")
    assert_same_table(stored_df.select(expected.column_names).toArrow(), expected)
    if source == "infoboxes":
        valid_positions = run_sql_definition(awkward, "page_objects")["pos"].to_pylist()
        pages = to_tuples(run_sql(awkward, "FROM infoboxes ORDER BY pos"))
        quarantine_df = warehouse.table(films.INFOBOX_QUARANTINE).read()
        assert rows(quarantine_df) == [
            page for page in pages if page[0] not in valid_positions
        ]


def test_database_load_resumes_from_checkpoint(spark, database, schedule):
    stream = replay(spark.range(40, numPartitions=1), file_format="csv", batches=4)
    table = database.table(ratings.DELIVERED_RATINGS)
    audit = database.table(AUDIT_TABLE)
    ratings.incremental_append(stream, database, replace(schedule, max_batches=2))
    assert table.read().count() == 20
    for _ in range(2):
        ratings.incremental_append(stream, database, schedule)
    assert rows(table.read()) == [(number,) for number in range(40)]
    assert rows(audit.read().select("rows_loaded")) == [(10,)] * 4


def test_single_batch_runs_make_progress(spark, warehouse, schedule):
    stream = replay(spark.range(30, numPartitions=1))
    for expected_count in (10, 20, 30, 30):
        ratings.incremental_append(stream, warehouse, replace(schedule, max_batches=1))
        assert (
            warehouse.table(ratings.DELIVERED_RATINGS).read().count() == expected_count
        )


def test_interval_and_one_off_runs_share_checkpoint(spark, warehouse, schedule):
    stream = replay(spark.range(30, numPartitions=1))
    for run_schedule, expected_count in (
        (replace(schedule, interval="1 second", max_batches=2), 20),
        (schedule, 30),
    ):
        ratings.incremental_append(stream, warehouse, run_schedule)
        assert (
            warehouse.table(ratings.DELIVERED_RATINGS).read().count() == expected_count
        )


def test_batches_from_new_stream_are_not_treated_as_duplicates(
    spark, warehouse, tmp_path
):
    for name in ("first", "second"):
        stream = replay(spark.range(1), batches=1)
        ratings.incremental_append(stream, warehouse, Schedule(str(tmp_path / name)))
    assert warehouse.table(ratings.DELIVERED_RATINGS).read().count() == 2


def test_late_rating_merges_two_stored_sessions(spark, warehouse, schedule, tmp_path):
    input_dir = str(tmp_path / "inbox")
    schema = "user_id bigint, rated_epoch bigint"

    def ingest_ratings(*epochs):
        make_df(spark, schema, [(1, epoch) for epoch in epochs]).write.parquet(
            input_dir, mode="append"
        )
        ratings.track_sessions(
            read_file_stream(spark, input_dir, schema, "parquet"), warehouse, schedule
        )
        sessions_df = ratings.sessions_table(warehouse).read()
        return rows(sessions_df.select("first_epoch", "last_epoch", "row_count"))

    assert ingest_ratings(0, 3600, 5401) == [
        (0, 0, 1),
        (3600, 3600, 1),
        (5401, 5401, 1),
    ]
    assert ingest_ratings(1800) == [(0, 3600, 3), (5401, 5401, 1)]
    assert ingest_ratings(-1800, 0) == [(-1800, 3600, 5), (5401, 5401, 1)]


def test_stream_fails_on_csv_header_mismatch(spark, warehouse, schedule, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "swapped.csv").write_text("movie_id,user_id\n1,2\n")
    stream = read_file_stream(
        spark, str(tmp_path / "inbox"), "user_id bigint, movie_id bigint"
    )
    with pytest.raises(StreamingQueryException):
        ratings.incremental_append(stream, warehouse, schedule)
    assert not warehouse.table(ratings.DELIVERED_RATINGS).exists()


def test_deduplicating_late_ratings_does_not_shuffle_stored_partition(spark):
    def make_ratings(*id_range):
        columns = (
            "id AS user_id",
            "1L AS movie_id",
            "double(NULL) AS rating",
            "id AS rated_epoch",
        )
        return spark.range(*id_range).selectExpr(
            *columns, "DATE'1970-01-01' AS rated_month"
        )

    def get_new_ratings():
        return ratings.filter_new_ratings(
            make_ratings(99_999, 100_001), make_ratings(100_000)
        )

    assert rows(get_new_ratings().select("user_id")) == [(100_000,)]
    assert shuffled_rows(spark, get_new_ratings) < 100


def test_ratings_by_language_reflect_streamed_catalog_update(
    spark, awkward, warehouse, tmp_path
):
    updates.initialize_incremental_state(
        read_records(spark, awkward),
        read_table(spark, awkward, "film_catalog"),
        warehouse,
    )
    change = {
        "update_id": 1,
        "exported_at": datetime(2024, 1, 1),
        **catalog_row(1, original_language="fi"),
    }
    update_stream = replay(make_raw_df(spark, "catalog_updates", [change]), batches=1)
    films.merge_catalog_update_stream(
        update_stream, warehouse, Schedule(str(tmp_path / "catalog"))
    )
    ratings_stream = replay(
        make_raw_df(spark, "ratings", [(1, 1, 3.0, 0, date(2024, 2, 1))]), batches=1
    )
    ratings.aggregate_by_language(
        ratings_stream, warehouse, Schedule(str(tmp_path / "languages"))
    )
    assert rows(
        ratings.language_ratings_table(warehouse).read().select("original_language")
    ) == [("fi",)]
