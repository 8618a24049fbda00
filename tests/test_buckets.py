"""Tests for bucketed tables: shuffle-free joins and incremental refreshes that rewrite only changed buckets."""

import json
import re
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from reelwright.jobs import load, updates
from reelwright.plans.movies import MOVIE_COLUMNS, build_movies
from reelwright.session import override_settings
from reelwright.sinks.folders import MANIFEST_FILE
from reelwright.sinks.warehouse import (
    create_scratch_warehouse,
    write_buckets,
    write_merge,
    write_replace,
)
from tests.support import (
    catalog_row,
    make_df,
    page,
    physical_plan,
    capture_write_plans,
    make_raw_df,
    records,
    rows,
    scanned_rows,
    shuffled_rows,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FILMS = 200


def update(spark, update_id, film_id, **overrides):
    update_row = {
        "update_id": update_id,
        "exported_at": datetime(2024, 1, update_id),
        **catalog_row(film_id, **overrides),
    }
    return make_raw_df(spark, "catalog_updates", [update_row])


def test_merge_upserts_and_deletes_rewrite_only_affected_buckets(spark, warehouse):
    table = warehouse.bucketed_table("marks", "key")
    table.replace_all(
        make_df(spark, "id bigint, key string", [(1, "a"), (2, "b"), (3, "")]), 16
    )
    expected = {1: "a", 2: "b", 3: ""}
    delete_all = dict.fromkeys(range(5), "gone")
    for changes, expected_rewrites in [
        ({1: "a"}, 0),
        ({1: "b"}, 2),
        ({4: "b", 9: "gone"}, 1),
        (delete_all, 2),
    ]:
        folders_before = set(table.live_folders())
        changes_df = make_df(spark, "id bigint, key string", changes.items())
        table.merge(
            changes_df.select("id"),
            changes_df.filter("key <> 'gone'").select("key", "id"),
        )
        expected = {
            row_id: key for row_id, key in (expected | changes).items() if key != "gone"
        }
        assert rows(warehouse.table("marks").read()) == sorted(expected.items())
        assert len(set(table.live_folders()) - folders_before) == expected_rewrites
    assert spark.read.parquet(
        *Path(table.path, MANIFEST_FILE).read_text().split()
    ).columns == ["id", "key"]
    assert len(table.obsolete_folders()) == 5
    with pytest.raises(ValueError, match="must be merged"):
        table.append(changes_df)
    with pytest.raises(PySparkException, match="has no key"):
        table.merge(
            spark.range(1), make_df(spark, "id bigint, key string", [(0, None)])
        )


def test_merge_does_not_shuffle_existing_rows(spark, warehouse):
    table = warehouse.bucketed_table("marks", "id")
    table.replace_all(spark.range(50_000).selectExpr("id", "0 AS mark"), 4)

    def merge_and_read():
        assert (
            table.merge(spark.range(30), spark.range(30).selectExpr("id", "1 AS mark"))
            == 50_000
        )
        return table.read()

    with override_settings(spark, NO_BROADCAST):
        assert shuffled_rows(spark, merge_and_read) < 300


def test_published_table_stays_current_when_bucketing_is_added_or_removed(spark):
    published_warehouse = create_scratch_warehouse(spark, published=True)
    table = published_warehouse.bucketed_table("films", "id")
    qualified_name = f"{published_warehouse.database}.films"
    write_replace(spark.range(2), published_warehouse, "films")
    write_buckets(spark.range(5), published_warehouse, table, 4)
    for num_deleted in (1, 2):
        write_merge(
            spark.range(num_deleted), spark.range(0), published_warehouse, table
        )
        assert rows(spark.table(qualified_name)) == rows(spark.range(num_deleted, 5))
    assert "Exchange" not in physical_plan(
        spark.table(qualified_name).groupBy("id").count()
    )
    assert len(spark.catalog.listTables(published_warehouse.database)) == 3
    write_replace(spark.range(1), published_warehouse, "films")
    assert rows(spark.table(qualified_name)) == [(0,)]


def test_single_film_update_uses_bucketed_join_and_rewrites_one_bucket(
    spark, warehouse
):
    pages_df = records(spark, *map(page, range(FILMS)))
    catalog_df = make_raw_df(
        spark, "film_catalog", [{"pos": n, **catalog_row(n)} for n in range(FILMS)]
    )
    updates.initialize_incremental_state(
        pages_df, catalog_df, warehouse, bucket_films=10
    )
    table_factories = (
        updates.movies_table,
        updates.bucketed_catalog_table,
        updates.bucketed_films_table,
    )
    tables = [open_table(warehouse) for open_table in table_factories]

    def apply_and_count_rewrites(feed_df):
        folders_before = [set(table.live_folders()) for table in tables]
        updates.apply_catalog_feed(feed_df, warehouse)
        return [
            len(set(table.live_folders()) - folders)
            for table, folders in zip(tables, folders_before, strict=True)
        ]

    with override_settings(spark, NO_BROADCAST), capture_write_plans() as plans:
        assert apply_and_count_rewrites(update(spark, 1, 7, title="Renamed")) == [
            1,
            1,
            0,
        ]
    (rebuild_plan,) = (plan for plan in plans if "FullOuter" in plan)
    join_plan = rebuild_plan[
        re.search(
            r"SortMergeJoin \[imdb_id#\d+\], \[imdb_id#\d+\], Inner", rebuild_plan
        ).start() :
    ]
    # The only Exchange below the join repartitions the changed ids to match the bucketing.
    assert re.findall("Bucketed: true|Exchange", join_plan) == [
        "Bucketed: true",
        "Bucketed: true",
        "Exchange",
    ]

    assert apply_and_count_rewrites(update(spark, 2, 7, title="Renamed")) == [0, 0, 0]
    assert apply_and_count_rewrites(update(spark, 3, 7, imdb_id="tt0000008")) == [
        2,
        2,
        0,
    ]
    movies_df = warehouse.table(load.MOVIES).read()
    assert tuple(movies_df.columns) == MOVIE_COLUMNS
    assert rows(movies_df) == rows(
        build_movies(
            updates.read_current_films(warehouse),
            updates.read_current_catalog(warehouse),
        )
    )

    load.load_movies(pages_df, catalog_df.filter("pos < 3"), warehouse)
    updates.apply_catalog_feed(update(spark, 4, 2, title="After a load"), warehouse)
    assert rows(warehouse.table(load.MOVIES).read().select("title")) == [
        ("After a load",),
        ("Film 0",),
        ("Film 1",),
    ]


def test_applying_feed_avoids_redundant_table_scans(spark, warehouse):
    num_films = 2_000
    catalog_df = make_raw_df(
        spark,
        "film_catalog",
        [{"pos": n, **catalog_row(n)} for n in range(num_films + 1)],
    )
    updates.initialize_incremental_state(
        records(spark, *map(page, range(num_films))), catalog_df, warehouse
    )

    def measure_table_scans(apply_feed, feed_df):
        """Apply a feed and return the rows read, in units of full table scans. One bucket is 1/8 of a table."""
        return (
            scanned_rows(
                spark, lambda: apply_feed(feed_df, warehouse) or spark.range(0)
            )
            / num_films
        )

    # The catalog versions are scanned twice, and the bucketed catalog keys and movie keys once each.
    assert (
        measure_table_scans(
            updates.apply_catalog_feed, update(spark, 1, 7, title="Renamed")
        )
        < 5
    )
    # The scraped films are scanned twice, and the movie keys once.
    assert (
        measure_table_scans(
            updates.apply_scrape_feed,
            make_raw_df(spark, "infobox_files", [(1, json.dumps([page(num_films)]))]),
        )
        < 4
    )
    titles_df = (
        warehouse.table(load.MOVIES)
        .read()
        .filter(f"kaggle_id IN (7, {num_films})")
        .select("title")
    )
    assert rows(titles_df) == [(f"Film {num_films}",), ("Renamed",)]


def test_refresh_handles_duplicate_ids_null_keys_and_empty_feeds(spark, warehouse):
    catalog_rows = [
        catalog_row(1),
        catalog_row(1, imdb_id="tt0000002"),
        catalog_row(3),
        catalog_row(3),
        catalog_row(4),
    ]
    catalog_df = make_raw_df(
        spark,
        "film_catalog",
        [{"pos": pos, **row} for pos, row in enumerate(catalog_rows)],
    )
    pages_df = records(spark, *map(page, range(5)))
    updates.initialize_incremental_state(pages_df, catalog_df, warehouse)
    load.load_movies(pages_df, catalog_df, warehouse)

    def read_movie_keys():
        return rows(warehouse.table(load.MOVIES).read().select("kaggle_id", "imdb_id"))

    updates.apply_catalog_feed(make_raw_df(spark, "catalog_updates", []), warehouse)
    updates.apply_scrape_feed(
        make_raw_df(spark, "infobox_files", [(1, None)]), warehouse
    )
    assert len(read_movie_keys()) == 5
    feed_df = (
        update(spark, 1, 3, title=None)
        .union(update(spark, 2, 4, imdb_id=None))
        .union(update(spark, 3, 5, id=None))
    )
    updates.apply_catalog_feed(feed_df.union(feed_df), warehouse)
    assert read_movie_keys() == [(1, "tt0000001"), (1, "tt0000002"), (3, "tt0000003")]
    updates.refresh_movies(
        make_df(spark, "id bigint", [(1,), (1,), (None,)]), warehouse
    )
    assert read_movie_keys() == [(1, "tt0000002"), (3, "tt0000003")]
