"""Demo runs of the update jobs: each writes an initial table to a scratch warehouse and merges into it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelwright.jobs import load, updates
from reelwright.plans.catalog import ratings_as_of
from reelwright.plans.movies import movies_with_ratings
from reelwright.queries.inputs import read_ratings, read_records
from reelwright.sinks.warehouse import FolderWarehouse, create_scratch_warehouse
from reelwright.sources.locations import SourceLocations
from reelwright.sources.schemas import RATING_COLUMNS
from reelwright.sources.tables import read_table


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per user and film after upserting the last delivery into the earlier ones."""
    warehouse = create_scratch_warehouse(spark)
    ratings = read_ratings(spark, data_dir)
    last_delivery_date = ratings.agg(F.max("delivered_on")).first()[0]
    updates.upsert_ratings(
        ratings.filter(col("delivered_on") < last_delivery_date), warehouse
    )
    updates.upsert_ratings(
        ratings.filter(col("delivered_on") == last_delivery_date), warehouse
    )
    return updates.current_ratings_table(warehouse).read()


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed catalog after applying the inserts, updates and deletes from all later exports."""
    warehouse = create_scratch_warehouse(spark)
    updates.bootstrap_catalog(read_table(spark, data_dir, "film_catalog"), warehouse)
    updates.apply_catalog_updates(
        read_table(spark, data_dir, "catalog_updates"), warehouse
    )
    return updates.read_current_catalog(warehouse).drop("exported_at")


def _build_updated_warehouse(spark: SparkSession, data_dir: str) -> FolderWarehouse:
    warehouse = create_scratch_warehouse(spark)
    updates.initialize_incremental_state(
        read_records(spark, data_dir),
        read_table(spark, data_dir, "film_catalog"),
        warehouse,
    )
    updates.apply_catalog_feed(
        read_table(spark, data_dir, "catalog_updates"), warehouse
    )
    return warehouse


def refreshed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full film table, joined from co-partitioned sources and incrementally refreshed by bucket."""
    return _build_updated_warehouse(spark, data_dir).table(load.MOVIES).read()


def refresh_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films that the later catalog exports insert, update or delete in the film table."""
    changes = (
        _build_updated_warehouse(spark, data_dir).table(updates.MOVIE_CHANGES).read()
    )
    return changes.select(
        "kaggle_id",
        "change_type",
        "changed_columns",
        "title",
        "runtime",
        "budget",
        "revenue",
    )


def merge_new_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films from the initial scrape plus any new films from later scrape files."""
    warehouse = create_scratch_warehouse(spark)
    updates.bootstrap_scraped_films(read_records(spark, data_dir), warehouse)
    updates.merge_scrape_files(read_table(spark, data_dir, "infobox_files"), warehouse)
    films = updates.scraped_films_table(warehouse).read()
    return films.select(
        "imdb_id", *updates.SOURCE_ORDER_COLUMNS, "strings.*", "box_office", "budget"
    )


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each catalog film with its validity period (SCD Type 2)."""
    warehouse = create_scratch_warehouse(spark)
    export, feed = (
        read_table(spark, data_dir, name)
        for name in ("film_catalog", "catalog_updates")
    )
    updates.record_catalog_history(export, feed, warehouse)
    return warehouse.table(updates.CATALOG_HISTORY).read()


def ratings_as_of_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each rating to its film's catalog values as of the time of the rating."""
    return ratings_as_of(
        read_ratings(spark, data_dir).select(*RATING_COLUMNS),
        catalog_history(spark, data_dir),
    )


def update_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, apply the scrape, catalog and rating feeds, and return the films with their ratings."""
    warehouse = create_scratch_warehouse(spark, published=True)
    sources = SourceLocations.in_data_folder(data_dir)
    clean = partial(updates.clean_and_store_films, warehouse=warehouse)
    load.load_warehouse(
        spark, sources, warehouse.root, {"database": warehouse.database}, clean=clean
    )
    updates.initialize_incremental_state(
        sources.read_infoboxes(spark), sources.read_catalog(spark), warehouse
    )
    updates.apply_scrape_feed(read_table(spark, data_dir, "infobox_files"), warehouse)
    updates.apply_catalog_feed(
        read_table(spark, data_dir, "catalog_updates"), warehouse
    )
    updates.apply_rating_feed(read_table(spark, data_dir, "rating_lines"), warehouse)
    movies = spark.table(f"{warehouse.database}.{load.MOVIES}")
    return movies_with_ratings(movies, warehouse.table(load.RATINGS).read())
