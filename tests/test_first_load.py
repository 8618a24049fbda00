"""Tests that an initial load set up for incremental updates gives the same result and scans the scrape once."""

from functools import partial

from reelwright.jobs import load, updates
from reelwright.queries.updates import update_warehouse
from reelwright.session import override_settings
from reelwright.sources.locations import SourceLocations
from tests.support import assert_same_table, run_sql_definition, capture_write_plans


def test_storing_cleaned_films_does_not_change_initial_load(spark, data_dir, warehouse):
    clean_fn = partial(updates.clean_and_store_films, warehouse=warehouse)
    load.load_warehouse(
        spark, SourceLocations.in_data_folder(data_dir), warehouse.root, clean=clean_fn
    )
    assert_same_table(
        warehouse.table(load.MOVIES).read().toArrow(),
        run_sql_definition(data_dir, "build_movies"),
    )


def test_initial_scrape_is_parsed_once(spark, data_folders):
    with override_settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ), capture_write_plans() as plans:
        update_warehouse(spark, data_folders["awkward"])
    assert sum(plan.count("infoboxes.parquet") for plan in plans) == 1
