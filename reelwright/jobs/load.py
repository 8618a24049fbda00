"""Main load job: rebuild the film table from both sources and append the rating log."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from reelwright.jobs import ingest
from reelwright.operators.records import FIELDS
from reelwright.plans.catalog import (
    clean_catalog,
    find_rejected_rows,
    find_rejected_values,
)
from reelwright.plans.infoboxes import clean_infoboxes, build_dense_film_table
from reelwright.plans.movies import build_movies
from reelwright.plans.ratings import with_rating_times
from reelwright.sinks.folders import PartitionedTable
from reelwright.sinks.warehouse import (
    FolderWarehouse,
    LoadReport,
    Warehouse,
    append_in_batches,
    open_warehouse,
    write_append,
    write_replace,
)
from reelwright.sources.locations import RawFiles, SourceLocations
from reelwright.sources.schemas import CATALOG_COLUMNS, RATING_COLUMNS
from reelwright.sources.text_files import read_numbered_lines

MOVIES = "movies"
RATINGS = "ratings"
CATALOG_QUARANTINE = "catalog_quarantine"
DENSE_INFOBOXES = "dense_infoboxes"
INFOBOX_COLUMNS = "infobox_columns"


class InvalidCatalogError(ValueError):
    """Raised when a catalog value fails type conversion during a strict load."""


def require_valid_catalog(catalog: DataFrame) -> None:
    """Raise :class:`InvalidCatalogError` if any value fails validation, reporting the first failure."""
    error_count, first_error = (
        find_rejected_values(catalog).selectExpr("count(1)", "min(struct(*))").first()
    )
    if error_count:
        raise InvalidCatalogError(
            f"{error_count} catalog values fail validation. The first is at position {first_error.pos}: "
            f"{first_error.column_name} is {first_error.reason} ({first_error.raw_value!r})."
        )


def validate_catalog(
    catalog: DataFrame, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Overwrite the quarantine table with the rows that fail validation and return the cleaned catalog.

    With ``strict``, any invalid row raises an error instead, and nothing is written.
    """
    if strict:
        require_valid_catalog(catalog)
    warehouse.table(CATALOG_QUARANTINE).replace(find_rejected_rows(catalog))
    return clean_catalog(catalog, strict)


def load_movies(
    records: DataFrame,
    catalog: DataFrame,
    warehouse: Warehouse,
    strict: bool = False,
    clean: Callable[[DataFrame], DataFrame] = clean_infoboxes,
) -> LoadReport:
    """Clean and reconcile page records and the raw catalog, then overwrite the ``movies`` table."""
    valid_catalog_df = validate_catalog(catalog, warehouse, strict)
    return write_replace(
        build_movies(clean(records), valid_catalog_df), warehouse, MOVIES
    )


def load_ratings(
    ratings: DataFrame, warehouse: Warehouse, label: str | None = None
) -> LoadReport:
    """Append the rating log to the ``ratings`` table without conversion. No shuffle is required."""
    return write_append(ratings.select(*RATING_COLUMNS), warehouse, RATINGS, label)


def load_rating_batches(
    ratings: DataFrame, warehouse: Warehouse, label: str | None = None
) -> LoadReport:
    """Append a large rating log to ``ratings`` in delivery order, reporting progress for each batch."""
    ratings_df = ratings.select(*RATING_COLUMNS, "delivered_on")
    return append_in_batches(
        ratings_df, warehouse, RATINGS, label, source="delivered_on"
    )


def load_warehouse(
    spark: SparkSession,
    sources: SourceLocations,
    target: str,
    options: Mapping[str, str] | None = None,
    strict: bool = False,
    ratings_label: str | None = None,
    progress: bool = False,
    clean: Callable[[DataFrame], DataFrame] = clean_infoboxes,
) -> list[LoadReport]:
    """Overwrite ``movies`` and append to ``ratings`` at ``target``, a directory or a JDBC URL.

    Reruns are idempotent for ``movies`` but append the ratings again unless they use the same
    ``ratings_label``. With ``progress``, ratings are written and reported batch by batch.
    ``clean`` transforms page records into cleaned film records and may persist them for downstream jobs.
    """
    warehouse = open_warehouse(spark, target, options)
    records_df = sources.read_infoboxes(spark)
    catalog_df = sources.read_catalog(spark)
    ratings_df = sources.read_ratings(spark)
    movies_report = load_movies(records_df, catalog_df, warehouse, strict, clean)
    if progress:
        return [
            movies_report,
            append_in_batches(ratings_df, warehouse, RATINGS, ratings_label),
        ]
    return [movies_report, load_ratings(ratings_df, warehouse, ratings_label)]


def load_raw_files(
    files: RawFiles, warehouse: FolderWarehouse, label: str | None = None
) -> list[LoadReport]:
    """Ingest a batch of raw files, rebuild ``movies`` from all data ingested so far, and append the batch's ratings.

    Unparseable input is quarantined and never fails the job. Passing a ``label`` makes the job
    idempotent.
    """
    ingest.ingest_infobox_files(files.infoboxes, warehouse, label)
    ingest.ingest_catalog_files(files.catalog, warehouse, label)
    ingest.ingest_rating_lines(files.rating_lines, warehouse, label)
    pages_df = (
        warehouse.table(ingest.INFOBOX_RECORDS)
        .read()
        .selectExpr("struct(file_id, element_no) AS pos", FIELDS)
    )
    catalog_records_df = warehouse.table(ingest.CATALOG_RECORDS).read()
    catalog_df = catalog_records_df.selectExpr(
        "struct(file_id, record_no) AS pos", *CATALOG_COLUMNS
    )
    ratings_df = warehouse.spark.read.parquet(
        warehouse.table(ingest.RATING_RECORDS).folder_of(label)
    )
    return [
        load_movies(pages_df, catalog_df, warehouse),
        load_ratings(ratings_df, warehouse, label),
    ]


def files_to_warehouse(
    infoboxes: str,
    catalog: str,
    ratings: str,
    target: FolderWarehouse,
    label: str | None = None,
) -> list[LoadReport]:
    """Run :func:`load_raw_files` on directories of raw infobox, catalog and rating files."""
    return load_raw_files(
        RawFiles(infoboxes, catalog, read_numbered_lines(target.spark, ratings)),
        target,
        label,
    )


def monthly_ratings_table(warehouse: FolderWarehouse) -> PartitionedTable:
    """Return the ratings table partitioned by rating month, with a separate partition for null timestamps."""
    schema = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, rated_month date"
    return warehouse.partitioned_table("ratings_by_month", schema, "rated_month")


def load_monthly_ratings(ratings: DataFrame, warehouse: FolderWarehouse) -> None:
    """Overwrite the monthly partitions present in ``ratings``, leaving other partitions unchanged."""
    monthly_ratings_table(warehouse).replace_partitions(with_rating_times(ratings))


def load_dense_infoboxes(records: DataFrame, warehouse: FolderWarehouse) -> None:
    """Write each film's first record, keeping only fields populated for more than 10% of films.

    The ``infobox_columns`` table records the result of the density check for each field.
    """
    dense_films_df, density_df = build_dense_film_table(records)
    warehouse.table(INFOBOX_COLUMNS).replace(density_df)
    warehouse.table(DENSE_INFOBOXES).replace(dense_films_df)
