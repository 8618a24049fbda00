"""Incrementally update stored tables as new deliveries arrive. Every job is idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from reelwright.jobs.ingest import validate_rating_lines
from reelwright.jobs.load import MOVIES, RATINGS, load_ratings
from reelwright.operators.joins import lookup_join
from reelwright.operators.ordering import dedup_first
from reelwright.operators.records import FIELDS
from reelwright.plans.catalog import (
    VERSION_COLUMNS,
    initial_versions,
    filter_active_films,
    split_updates,
    build_version_history,
)
from reelwright.plans.infoboxes import (
    FILM_COLUMNS,
    TITLE_ID_PATTERN,
    nullify_columns,
    extract_film_cells,
    filter_film_pages,
    cast_and_find_sparse_columns,
    string_field,
    cast_cells,
)
from reelwright.plans.movies import MOVIE_COLUMNS, build_movies, diff_movies
from reelwright.plans.ratings import (
    RATING_KEY,
    RATING_VERSION,
    filter_timestamped_ratings,
)
from reelwright.plans.sketches import build_delivery_sketches
from reelwright.scratch import cached, materialize, materialize_with_count, release
from reelwright.sinks.buckets import BucketedTable, BucketedRows
from reelwright.sinks.folders import KeyedTable
from reelwright.sinks.merges import insert_missing, upsert_newer
from reelwright.sinks.warehouse import (
    FolderWarehouse,
    is_loaded,
    write_buckets,
    write_merge,
    write_replace,
)
from reelwright.sources.json_records import RECORD, split_json_arrays

CATALOG_HISTORY = "catalog_history"
MOVIE_CHANGES = "movie_changes"
SPARSE_FILM_COLUMNS = "sparse_film_columns"

# Source position of a scraped record, used as the sort key to find the earliest one.
SOURCE_ORDER_COLUMNS = ("pos", "file_id", "element_no")

# Changing a film rewrites its whole bucket. At this size, that takes one task a few seconds.
FILMS_PER_BUCKET = 100_000
_MIN_BUCKETS = 8


def current_ratings_table(warehouse: FolderWarehouse) -> KeyedTable:
    """Return the table of the latest rating for each user and film."""
    return warehouse.keyed_table("current_ratings", RATING_KEY)


def rater_sketches_table(warehouse: FolderWarehouse) -> KeyedTable:
    """Return the table of mergeable, bounded-size user sketches, one per delivery."""
    return warehouse.keyed_table("rater_sketches", ["delivered_on"])


def catalog_table(warehouse: FolderWarehouse) -> KeyedTable:
    """Return the table of each film's latest version. Tombstones are kept so stale updates cannot undo deletes."""
    return warehouse.keyed_table("catalog_versions", ["id"])


def rejected_updates_table(warehouse: FolderWarehouse) -> KeyedTable:
    """Return the quarantine table of rejected catalog updates and their rejection reasons."""
    return warehouse.keyed_table("catalog_update_quarantine", ["update_id"])


def catalog_events_table(warehouse: FolderWarehouse) -> KeyedTable:
    """Return the table of the final upsert or delete event for each film and export time."""
    return warehouse.keyed_table("catalog_events", ["id", "exported_at"])


def rating_files_table(warehouse: FolderWarehouse) -> KeyedTable:
    """Return the table of registered incremental rating files and their ``intake`` batch labels."""
    return warehouse.keyed_table("rating_files", ["file_id"])


def scraped_films_table(warehouse: FolderWarehouse) -> KeyedTable:
    """Return the table of each film's earliest scraped record, typed, with its raw URL and title in ``strings``."""
    return warehouse.keyed_table("scraped_films", ["imdb_id"])


def scrape_quarantine_table(warehouse: FolderWarehouse) -> KeyedTable:
    """Return the quarantine table of incremental scrape files and array elements that contain no record."""
    return warehouse.keyed_table("scrape_quarantine", ["file_id", "element_no"])


def movies_table(warehouse: FolderWarehouse) -> BucketedTable:
    """Return the movies table. In incremental mode it is bucketed the same way as its two sources."""
    return warehouse.bucketed_table(MOVIES, "imdb_id")


def bucketed_films_table(warehouse: FolderWarehouse) -> BucketedTable:
    """Return the table of cleaned films from all scrapes, bucketed by title id."""
    return warehouse.bucketed_table("films_by_title", "imdb_id")


def bucketed_catalog_table(warehouse: FolderWarehouse) -> BucketedTable:
    """Return the table of current catalog films with a well-formed title id, bucketed by that id."""
    return warehouse.bucketed_table("catalog_by_title", "imdb_id")


def upsert_ratings(ratings: DataFrame, warehouse: FolderWarehouse) -> None:
    """Upsert delivered ratings into the current ratings. Late-arriving rows never overwrite newer ones."""
    upsert_newer(
        current_ratings_table(warehouse),
        filter_timestamped_ratings(ratings),
        RATING_VERSION,
    )


def update_rater_sketches(ratings: DataFrame, warehouse: FolderWarehouse) -> None:
    """Upsert a sketch for each complete delivery in ``ratings``, leaving other deliveries unchanged."""
    rater_sketches_table(warehouse).upsert(build_delivery_sketches(ratings))


def bootstrap_catalog(catalog: DataFrame, warehouse: FolderWarehouse) -> None:
    """Merge a raw full export into the stored catalog. Updates take precedence regardless of arrival order."""
    upsert_newer(catalog_table(warehouse), initial_versions(catalog), VERSION_COLUMNS)


def apply_catalog_updates(
    updates: DataFrame, warehouse: FolderWarehouse, label: str | None = None
) -> None:
    """Merge raw, possibly out-of-order updates into the stored catalog and quarantine invalid ones."""
    versions, rejected = split_updates(updates)
    rejected_updates_table(warehouse).upsert(rejected.distinct(), label)
    upsert_newer(catalog_table(warehouse), versions, VERSION_COLUMNS, label)


def read_current_catalog(warehouse: FolderWarehouse) -> DataFrame:
    """Read the stored catalog, excluding deleted films."""
    return filter_active_films(catalog_table(warehouse).read())


def record_catalog_history(
    catalog: DataFrame, updates: DataFrame, warehouse: FolderWarehouse
) -> None:
    """Merge a raw export and raw updates into the event table, then rebuild the full version history."""
    versions, rejected = split_updates(updates)
    rejected_updates_table(warehouse).upsert(rejected.distinct())
    events = catalog_events_table(warehouse)
    upsert_newer(events, initial_versions(catalog).unionByName(versions), ["update_id"])
    write_replace(build_version_history(events.read()), warehouse, CATALOG_HISTORY)


def _get_earliest_film_cells(records: DataFrame) -> DataFrame:
    strings = struct(string_field("url"), string_field("title")).alias("strings")
    pages = filter_film_pages(records).select(
        "imdb_id", *SOURCE_ORDER_COLUMNS, strings, FIELDS
    )
    return dedup_first(extract_film_cells(pages), ["imdb_id"], SOURCE_ORDER_COLUMNS)


def bootstrap_scraped_films(
    records: DataFrame, warehouse: FolderWarehouse, file_id_type: str = "bigint"
) -> None:
    """Store the initial scrape's films and the names of its sparse columns, unless already stored.

    Set ``file_id_type`` to ``string`` if subsequent files will be identified by path.
    """
    sparse_columns_table = warehouse.table(SPARSE_FILM_COLUMNS)
    if not sparse_columns_table.exists():
        null_file_columns = {
            "file_id": lit(None).cast(file_id_type),
            "element_no": lit(None).cast("int"),
        }
        films, sparse_columns = cast_and_find_sparse_columns(
            _get_earliest_film_cells(records.withColumns(null_file_columns))
        )
        scraped_films_table(warehouse).upsert(films.filter("imdb_id IS NOT NULL"))
        sparse_columns_table.replace(
            warehouse.spark.range(1).select(
                lit(sparse_columns).cast("array<string>").alias("names")
            )
        )


def merge_scrape_files(files: DataFrame, warehouse: FolderWarehouse) -> DataFrame:
    """Insert new films from incremental JSON array files. Existing rows are never updated.

    Returns the ``imdb_id`` of every film in the files.
    """
    with cached(split_json_arrays(files)) as elements:
        invalid_elements = elements.filter(elements["status"] != RECORD).drop(FIELDS)
        scrape_quarantine_table(warehouse).upsert(invalid_elements)
        table = scraped_films_table(warehouse)
        null_pos = lit(None).cast(
            table.read().schema["pos"].dataType if table.exists() else "bigint"
        )
        cells = _get_earliest_film_cells(elements.withColumn("pos", null_pos)).filter(
            "imdb_id IS NOT NULL"
        )
        films = materialize(cast_cells(cells))
    insert_missing(table, films)
    return films.select("imdb_id")


def read_current_films(warehouse: FolderWarehouse) -> DataFrame:
    """Read the cleaned films from all scrapes, nulling the columns that were sparse in the initial scrape."""
    films = scraped_films_table(warehouse).read().select("imdb_id", *FILM_COLUMNS)
    return nullify_columns(
        films, warehouse.table(SPARSE_FILM_COLUMNS).read().first().names
    )


def clean_and_store_films(
    records: DataFrame, warehouse: FolderWarehouse, file_id_type: str = "bigint"
) -> DataFrame:
    """Store and return the initial load's cleaned films, so :func:`initialize_incremental_state` need not reparse them."""
    bootstrap_scraped_films(records, warehouse, file_id_type)
    return read_current_films(warehouse)


def is_incremental_initialized(warehouse: FolderWarehouse) -> bool:
    """Return whether :func:`initialize_incremental_state` has completed."""
    return warehouse.table(MOVIE_CHANGES).exists()


def _log_changes(changes: DataFrame, warehouse: FolderWarehouse, version: int) -> None:
    entries = changes.filter("changed_columns IS DISTINCT FROM ''").withColumn(
        "applies_to", lit(version)
    )
    warehouse.table(MOVIE_CHANGES).append(entries, label=str(version))


def _read_joinable_catalog(warehouse: FolderWarehouse) -> DataFrame:
    """Read catalog rows with a valid title id. Others cannot match a page, and nulls or placeholders skew buckets."""
    return (
        read_current_catalog(warehouse)
        .drop(*VERSION_COLUMNS)
        .filter(col("imdb_id").rlike(rf"^{TITLE_ID_PATTERN}\z"))
    )


def _join_copartitioned(films: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build movies from co-partitioned sources with a bucketed sort-merge join."""
    return build_movies(films.hint("merge"), catalog)


def initialize_incremental_state(
    records: DataFrame,
    catalog: DataFrame,
    warehouse: FolderWarehouse,
    file_id_type: str = "bigint",
    bucket_films: int = FILMS_PER_BUCKET,
) -> None:
    """Store the initial scrape and export as the baseline for incremental feeds, unless already initialized.

    Afterwards, ``movies`` has one row per catalog id and its changes are logged. It uses the same
    bucketing as both sources, with about ``bucket_films`` films per bucket.
    """
    if is_incremental_initialized(warehouse):
        return
    bootstrap_scraped_films(records, warehouse, file_id_type)
    bootstrap_catalog(catalog, warehouse)
    bucketed_films = bucketed_films_table(warehouse)
    bucketed_catalog = bucketed_catalog_table(warehouse)
    bucket_count = max(
        _MIN_BUCKETS, catalog_table(warehouse).read().count() // bucket_films
    )
    bucketed_films.replace_all(read_current_films(warehouse), bucket_count)
    bucketed_catalog.replace_all(_read_joinable_catalog(warehouse), bucket_count)
    with (
        bucketed_films.co_partitioned() as films_df,
        bucketed_catalog.co_partitioned() as catalog_df,
    ):
        write_buckets(
            _join_copartitioned(films_df, catalog_df),
            warehouse,
            movies_table(warehouse),
            bucket_count,
        )
    movies = movies_table(warehouse).read()
    _log_changes(diff_movies(movies, movies).limit(0), warehouse, version=0)


def refresh_movies(
    ids: DataFrame,
    warehouse: FolderWarehouse,
    known_catalog_keys: BucketedRows | None = None,
) -> None:
    """Rebuild the movies with the given catalog ids from the stored sources and log the changes.

    Only the affected buckets are read, without a shuffle, and only buckets with changes are rewritten.
    The change log is written first, labelled with the table version that it ``applies_to``, so
    retrying an interrupted run with the same ids neither loses nor duplicates entries.

    If the ids have just been located in the joinable catalog, pass their keys as ``known_catalog_keys``.
    """
    bucketed_films = bucketed_films_table(warehouse)
    bucketed_catalog = bucketed_catalog_table(warehouse)
    movies = movies_table(warehouse)
    if not movies.bucket_count():
        movies.replace_all(movies.read(), bucketed_catalog.bucket_count())
    catalog_keys = known_catalog_keys or bucketed_catalog.locate(ids.toDF("id"))
    movie_keys = movies.locate(ids.toDF("kaggle_id"))
    with (
        bucketed_films.co_partitioned(catalog_keys.buckets) as films_df,
        bucketed_catalog.rows_at(catalog_keys) as catalog_df,
        movies.rows_at(movie_keys) as existing_df,
    ):
        changes, change_count = materialize_with_count(
            diff_movies(existing_df, _join_copartitioned(films_df, catalog_df))
        )
    if change_count:
        _log_changes(changes, warehouse, movies.version())
        stale_keys = movie_keys.rows.join(changes, "kaggle_id", "semi")
        upserts = (
            changes.filter("change_type <> 'delete'").select(*MOVIE_COLUMNS).distinct()
        )
        # These rows are already known to differ, so the merge can skip change detection.
        write_merge(stale_keys, upserts, warehouse, movies, True)
    else:
        warehouse.publish(movies)
    release(movie_keys.rows, changes)
    if known_catalog_keys is None:
        release(catalog_keys.rows)


def apply_catalog_feed(
    updates: DataFrame, warehouse: FolderWarehouse, label: str | None = None
) -> None:
    """Apply raw catalog updates and refresh the affected rows in ``movies``."""
    apply_catalog_updates(updates, warehouse, label)
    if is_incremental_initialized(warehouse):
        ids = materialize(split_updates(updates)[0].select("id").distinct())
        bucketed_catalog = bucketed_catalog_table(warehouse)
        upserts = bucketed_catalog.place(
            _read_joinable_catalog(warehouse).join(ids, "id", "semi")
        )
        bucketed_catalog.merge(ids, upserts)
        refresh_movies(
            ids,
            warehouse,
            BucketedRows(upserts.rows.select("imdb_id", "id"), upserts.buckets),
        )
        release(ids, upserts.rows)


def apply_scrape_feed(files: DataFrame, warehouse: FolderWarehouse) -> None:
    """Merge incremental scrape files and add the films that match the catalog to ``movies``."""
    scraped_ids = merge_scrape_files(files, warehouse)
    if is_incremental_initialized(warehouse):
        bucketed_films_table(warehouse).merge(
            scraped_ids,
            read_current_films(warehouse).join(scraped_ids, "imdb_id", "semi"),
        )
        bucketed_catalog = bucketed_catalog_table(warehouse)
        with bucketed_catalog.rows_at(
            BucketedRows(scraped_ids, bucketed_catalog.buckets_of(scraped_ids))
        ) as catalog_df:
            catalog_keys = bucketed_catalog.place(catalog_df.select("imdb_id", "id"))
        refresh_movies(catalog_keys.rows.select("id"), warehouse, catalog_keys)
        release(catalog_keys.rows)


def apply_rating_feed(lines: DataFrame, warehouse: FolderWarehouse) -> None:
    """Append valid lines from new rating files to ``ratings`` without reading that table.

    New files are registered under a batch label, then loaded under that label. If a run fails between
    the two steps, the next run that includes those files completes the load, even if more have arrived.
    """
    file_registry = rating_files_table(warehouse)
    file_ids = materialize(lines.select("file_id").distinct())
    insert_missing(
        file_registry,
        file_ids.withColumn(
            "intake", lit(f"rating files {file_registry.version() + 1}")
        ),
    )
    registered_files = file_registry.read().join(file_ids, "file_id", "semi")
    for (batch_label,) in sorted(
        registered_files.select("intake").distinct().collect()
    ):
        if not is_loaded(warehouse, RATINGS, batch_label):
            batch_lines = lookup_join(
                lines,
                registered_files.filter(col("intake") == batch_label),
                "file_id",
                "semi",
            )
            load_ratings(
                validate_rating_lines(batch_lines, warehouse, batch_label),
                warehouse,
                batch_label,
            )
