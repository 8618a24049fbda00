"""Tests for batch job outputs, idempotency and recovery after interruption."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from reelwright.jobs import ingest, load, updates
from reelwright.plans.catalog import clean_catalog
from reelwright.plans.movies import build_movies, movies_with_ratings
from reelwright.queries.inputs import read_films, read_records
from reelwright.queries.loads import files_to_warehouse
from reelwright.queries.updates import update_warehouse
from reelwright.sources.locations import SourceLocations
from reelwright.sources.tables import read_table
from tests.support import (
    assert_same_table,
    run_sql_definition,
    page,
    make_raw_df,
    records,
    rows,
    run_sql,
    to_tuples,
    write_data_folder,
)


@pytest.fixture
def awkward(data_folders):
    return data_folders["awkward"]


def test_load_warehouse_populates_database(spark, awkward, database):
    for _ in range(2):
        reports = load.load_warehouse(
            spark, SourceLocations.in_data_folder(awkward), database.url
        )
    movies, ratings = (
        run_sql_definition(awkward, name) for name in ("build_movies", "load_ratings")
    )
    assert [report.rows_loaded for report in reports] == [
        movies.num_rows,
        ratings.num_rows,
    ]
    assert_same_table(database.table(load.MOVIES).read().toArrow(), movies)
    nan_to_null = "if(isnan(rating), NULL, rating) AS rating"
    sql = f"SELECT user_id, movie_id, {nan_to_null}, rated_epoch FROM ratings"
    appended_twice = run_sql(awkward, f"{sql} UNION ALL {sql}")
    assert_same_table(database.table(load.RATINGS).read().toArrow(), appended_twice)


def test_strict_load_writes_nothing_on_validation_failure(spark, awkward, tmp_path):
    sources = SourceLocations.in_data_folder(awkward)
    target = tmp_path / "target"
    with pytest.raises(load.InvalidCatalogError, match="budget is missing"):
        load.load_warehouse(spark, sources, str(target), strict=True)
    assert not target.exists()


def test_strict_cleaning_raises_on_invalid_rows_but_ignores_adult_rows(
    spark, awkward, warehouse
):
    catalog = read_table(spark, awkward, "film_catalog")
    with pytest.raises(PySparkException, match="holds no"):
        clean_catalog(catalog, strict=True).collect()
    rejected_positions = run_sql_definition(awkward, "catalog_rejects")[
        "pos"
    ].to_pylist()
    valid_df = load.validate_catalog(
        catalog.filter(~catalog.pos.isin(rejected_positions)), warehouse, strict=True
    )
    assert rows(valid_df) == rows(clean_catalog(catalog))


def test_every_validated_row_is_accepted_or_quarantined(spark, awkward, warehouse):
    catalog = read_table(spark, awkward, "film_catalog")
    valid_df = load.validate_catalog(catalog, warehouse).select("pos")
    quarantined_df = warehouse.table(load.CATALOG_QUARANTINE).read().select("pos")
    assert rows(quarantined_df) and rows(valid_df.union(quarantined_df)) == rows(
        catalog.filter("adult = 'False'").select("pos")
    )


def test_dense_infoboxes_exclude_sparse_columns(spark, warehouse):
    pages = [
        page(0, Rare="x", French="Un"),
        page(1, Arabic=None),
        *map(page, range(10)),
    ]
    load.load_dense_infoboxes(records(spark, *pages), warehouse)
    stored_df = warehouse.table(load.DENSE_INFOBOXES).read()
    assert stored_df.columns == [
        "pos",
        "imdb_id",
        "alt_titles",
        "Director",
        "imdb_link",
        "title",
        "url",
    ]
    assert stored_df.count() == 10


def test_reload_overwrites_only_affected_months(spark, awkward, warehouse):
    ratings = read_table(spark, awkward, "ratings")
    load.load_monthly_ratings(ratings, warehouse)
    load.load_monthly_ratings(
        ratings.filter("rated_epoch BETWEEN 1609459200 AND 1700000000"), warehouse
    )
    stored_df = load.monthly_ratings_table(warehouse).read()
    assert_same_table(
        stored_df.toArrow(), run_sql_definition(awkward, "ratings_by_time")
    )


def test_rating_upserts_are_idempotent_and_order_independent(spark, awkward, warehouse):
    ratings = read_table(spark, awkward, "ratings")
    for day in (
        date(2024, 1, 1),
        date(2021, 3, 15),
        date(2021, 2, 1),
        date(2024, 1, 1),
    ):
        updates.upsert_ratings(ratings.filter(ratings.delivered_on == day), warehouse)
    stored_df = updates.current_ratings_table(warehouse).read()
    assert_same_table(
        stored_df.toArrow(), run_sql_definition(awkward, "current_ratings")
    )


def test_stale_updates_do_not_overwrite_newer_rows_or_restore_deleted_rows(
    spark, awkward, warehouse
):
    feed = read_table(spark, awkward, "catalog_updates")
    for batch_filter in (
        "day(exported_at) IN (2, 8, 10)",
        "day(exported_at) NOT IN (2, 8, 10)",
        "true",
    ):
        updates.bootstrap_catalog(read_table(spark, awkward, "film_catalog"), warehouse)
        updates.apply_catalog_updates(feed.filter(batch_filter), warehouse)
    expected = run_sql_definition(awkward, "stream_catalog_upserts")
    assert_same_table(updates.read_current_catalog(warehouse).toArrow(), expected)
    rejected_df = (
        updates.rejected_updates_table(warehouse).read().select("update_id", "reason")
    )
    assert rows(rejected_df) == [
        (13, "invalid_value"),
        (14, "corrupt_flag"),
        (15, "no_id"),
    ]


def test_retrying_interrupted_refresh_matches_full_rebuild(
    spark, awkward, warehouse, monkeypatch
):
    films = read_films(spark, awkward)
    feed = read_table(spark, awkward, "catalog_updates")
    updates.initialize_incremental_state(
        read_records(spark, awkward),
        read_table(spark, awkward, "film_catalog"),
        warehouse,
    )
    movies = warehouse.table(load.MOVIES)

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(updates, "write_merge", raise_interrupted)
        updates.apply_catalog_feed(feed, warehouse)
    for _ in range(2):
        updates.apply_catalog_feed(feed, warehouse)

    rebuilt_df = build_movies(films, updates.read_current_catalog(warehouse))
    assert rows(movies.read()) == rows(rebuilt_df)
    change_log = (
        warehouse.table(updates.MOVIE_CHANGES).read().select("kaggle_id", "change_type")
    )
    assert rows(change_log) == sorted(
        row[:2] for row in to_tuples(run_sql_definition(awkward, "refresh_movies"))
    )
    assert {change_type for _, change_type in rows(change_log)} == {
        "insert",
        "update",
        "delete",
    }


def test_merge_scrape_files_is_idempotent(spark, awkward, warehouse):
    for _ in range(2):
        updates.bootstrap_scraped_films(read_records(spark, awkward), warehouse)
        updates.merge_scrape_files(
            read_table(spark, awkward, "infobox_files"), warehouse
        )
    stored_df = updates.scraped_films_table(warehouse).read()
    summaries = stored_df.select(
        "imdb_id", *updates.SOURCE_ORDER_COLUMNS, "strings.*", "box_office", "budget"
    )
    assert_same_table(
        summaries.toArrow(), run_sql_definition(awkward, "merge_new_scrapes")
    )
    elements = to_tuples(run_sql_definition(awkward, "read_infobox_files"))
    quarantined_df = (
        updates.scrape_quarantine_table(warehouse).read().drop("source_text")
    )
    assert rows(quarantined_df) == sorted(
        row[:3] for row in elements if row[2] != "record"
    )


def test_updates_can_arrive_before_initial_export(spark, awkward, warehouse):
    updates.apply_catalog_feed(read_table(spark, awkward, "catalog_updates"), warehouse)
    updates.bootstrap_catalog(read_table(spark, awkward, "film_catalog"), warehouse)
    expected = run_sql_definition(awkward, "stream_catalog_upserts")
    assert_same_table(updates.read_current_catalog(warehouse).toArrow(), expected)


def test_catalog_history_handles_out_of_order_and_replayed_updates(
    spark, awkward, warehouse
):
    export, feed = (
        read_table(spark, awkward, name) for name in ("film_catalog", "catalog_updates")
    )
    for batch_filter in ("update_id % 2 = 0", "update_id % 2 = 1", "update_id < 9"):
        updates.record_catalog_history(export, feed.filter(batch_filter), warehouse)
    stored_df = warehouse.table(updates.CATALOG_HISTORY).read()
    assert_same_table(
        stored_df.toArrow(), run_sql_definition(awkward, "catalog_history")
    )


def test_strict_ingest_matches_clean_catalog_for_accepted_files(
    spark, data_dir, warehouse
):
    files = read_table(spark, data_dir, "catalog_files")
    ingest.ingest_catalog_strict(files, warehouse)
    ingest.ingest_catalog_files(files, warehouse)
    rejected_df = warehouse.table(ingest.REFUSED_CATALOG_FILES).read()
    valid_df = (
        warehouse.table(ingest.CATALOG_RECORDS)
        .read()
        .join(rejected_df, "file_id", "anti")
    )
    assert rows(rejected_df) and rows(
        warehouse.table(ingest.TYPED_CATALOG).read()
    ) == rows(clean_catalog(valid_df))


def parse_raw_files(data_dir):
    """Return the parseable pages, catalog records and ratings from a data folder's raw files, in order."""
    elements = sorted(
        to_tuples(run_sql_definition(data_dir, "file_elements")),
        key=lambda row: row[:2],
    )
    catalog_records = run_sql_definition(data_dir, "read_catalog_files").to_pylist()
    rating_lines = run_sql_definition(data_dir, "read_rating_lines").to_pylist()
    return (
        [body for _, _, body, status in elements if status == "record"],
        [
            {"pos": pos, **record}
            for pos, record in enumerate(catalog_records)
            if record["well_formed"]
        ],
        [line for line in rating_lines if line["status"] == "ok"],
    )


def test_loading_raw_files_matches_loading_parsed_tables(spark, data_dir, tmp_path):
    pages, catalog, ratings = parse_raw_files(data_dir)
    parsed_dir = write_data_folder(
        tmp_path, infoboxes=enumerate(pages), film_catalog=catalog, ratings=ratings
    )
    expected = run_sql_definition(parsed_dir, "movies_with_ratings")
    assert expected.num_rows
    assert_same_table(files_to_warehouse(spark, data_dir).toArrow(), expected)


def test_incremental_update_matches_full_load(spark, data_folders, tmp_path):
    data_dir = data_folders["generated"]
    new_pages, _, new_ratings = parse_raw_files(data_dir)
    raw_catalog = [
        {
            "adult": "False",
            **{
                name: None if value is None else str(value)
                for name, value in film.items()
            },
        }
        for film in run_sql_definition(data_dir, "upsert_catalog").to_pylist()
    ]
    combined_dir = write_data_folder(
        tmp_path,
        infoboxes=enumerate(
            run_sql(data_dir, "FROM infoboxes ORDER BY pos")["infobox"].to_pylist()
            + new_pages
        ),
        film_catalog=[{"pos": pos, **film} for pos, film in enumerate(raw_catalog)],
        ratings=run_sql(data_dir, "FROM ratings").to_pylist() + new_ratings,
    )
    assert_same_table(
        update_warehouse(spark, data_dir).toArrow(),
        run_sql_definition(combined_dir, "movies_with_ratings"),
    )


def test_applying_feeds_is_idempotent_and_order_independent(spark, awkward, warehouse):
    sources = SourceLocations.in_data_folder(awkward)
    load.load_warehouse(spark, sources, warehouse.root)
    updates.initialize_incremental_state(
        sources.read_infoboxes(spark), sources.read_catalog(spark), warehouse
    )
    for _ in range(2):
        updates.apply_rating_feed(read_table(spark, awkward, "rating_lines"), warehouse)
        updates.apply_catalog_feed(
            read_table(spark, awkward, "catalog_updates"), warehouse
        )
        updates.apply_scrape_feed(
            read_table(spark, awkward, "infobox_files"), warehouse
        )
    rated_movies = movies_with_ratings(
        warehouse.table(load.MOVIES).read(), warehouse.table(load.RATINGS).read()
    )
    assert rows(rated_movies) == rows(update_warehouse(spark, awkward))


def test_only_new_rating_files_are_appended(spark, warehouse):
    lines = make_raw_df(
        spark, "rating_lines", [(1, 1, "1,1,1,1"), (2, 1, "2,2,2,2"), (2, 2, "junk")]
    )
    for feed in (lines.filter("file_id = 1"), lines, lines):
        updates.apply_rating_feed(feed, warehouse)
    assert rows(warehouse.table(load.RATINGS).read()) == [
        (1, 1, 1.0, 1),
        (2, 2, 2.0, 2),
    ]
    assert warehouse.table(ingest.RATING_LINE_QUARANTINE).read().count() == 1
