"""Input DataFrames shared by the queries, derived from the raw tables in a data folder."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelwright.plans.catalog import clean_catalog
from reelwright.plans.infoboxes import (
    FILM_COLUMNS,
    clean_infoboxes,
    dedup_films,
    parse_page_records,
)
from reelwright.plans.movies import match_films, reconcile
from reelwright.sources.tables import read_table


def read_records(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Read all scraped pages as a record DataFrame. Pass the standard ``keys`` if only a few are needed."""
    return parse_page_records(read_table(spark, data_dir, "infoboxes"), keys)


def read_first_films(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Read the earliest record for each film. Pass the standard ``keys`` if only a few are needed."""
    return dedup_films(read_records(spark, data_dir, keys))


def read_films(
    spark: SparkSession, data_dir: str, columns: Collection[str] = FILM_COLUMNS
) -> DataFrame:
    """Read and clean the film infoboxes."""
    return clean_infoboxes(read_records(spark, data_dir), columns)


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the catalog."""
    return clean_catalog(read_table(spark, data_dir, "film_catalog"))


def read_matches(
    spark: SparkSession, data_dir: str, columns: Collection[str] = FILM_COLUMNS
) -> DataFrame:
    """Join the cleaned catalog to the infobox release date and other ``columns``, keeping bad matches."""
    return match_films(
        read_films(spark, data_dir, {"release_date", *columns}),
        read_catalog(spark, data_dir),
    )


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciled film table."""
    return reconcile(read_matches(spark, data_dir))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rating log."""
    return read_table(spark, data_dir, "ratings")
