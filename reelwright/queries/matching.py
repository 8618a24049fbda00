"""Join the two film sources and assess match quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, datediff, explode, when

from reelwright.operators import profile
from reelwright.operators.filters import (
    filter_bounds,
    filter_disagreement,
    filter_missing,
    is_missing,
)
from reelwright.plans import identity, match_quality
from reelwright.plans.catalog import filter_non_adult
from reelwright.plans.infoboxes import clean_infoboxes_with_counts
from reelwright.plans.movies import (
    BAD_MATCH_BOUNDS,
    match_films,
    reconcile,
    filter_valid_matches,
)
from reelwright.queries.inputs import (
    read_catalog,
    read_matches,
    read_movies,
    read_records,
)
from reelwright.sources.tables import read_table

_TITLE_COLUMNS = ("catalog_pos", "imdb_id", "title_wiki", "title_kaggle")
_DATE_COLUMNS = ("release_date_wiki", "release_date_kaggle")
_MEASURE_COLUMNS = ("running_time", "budget", "box_office")


def matched_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven attributes common to both sources, side by side for each matched pair."""
    return read_matches(
        spark,
        data_dir,
        ["title", *_MEASURE_COLUMNS, "language", "production_companies"],
    ).select(
        "catalog_pos",
        "imdb_id",
        "kaggle_id",
        "title_wiki",
        "title_kaggle",
        "running_time",
        "runtime",
        "budget_wiki",
        "budget_kaggle",
        "box_office",
        "revenue",
        *_DATE_COLUMNS,
        "language",
        "original_language",
        "production_companies_wiki",
        "production_companies_kaggle",
        "bad_match",
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning and join stage."""
    raw_catalog = read_table(spark, data_dir, "film_catalog")
    films = clean_infoboxes_with_counts(read_records(spark, data_dir), ["release_date"])
    catalog = read_catalog(spark, data_dir)
    matches = match_films(films, catalog)
    return profile.row_counts(
        {
            "infoboxes_raw": read_table(spark, data_dir, "infoboxes"),
            "infoboxes_films": films,
            "infoboxes_deduplicated": films,
            "catalog_raw": raw_catalog,
            "catalog_not_adult": filter_non_adult(raw_catalog),
            "catalog_clean": catalog,
            "matched": matches,
            "movies": filter_valid_matches(matches),
        },
        tallies={"infoboxes_films": "pages"},
    )


def title_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched pairs whose titles are not identical."""
    titles = read_matches(spark, data_dir, ["title"]).select(*_TITLE_COLUMNS)
    return filter_disagreement(titles, "title_wiki", "title_kaggle")


def untitled_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films loaded without a title, along with their infobox titles."""
    valid_matches = filter_valid_matches(read_matches(spark, data_dir, ["title"]))
    untitled = filter_missing(valid_matches, "title_kaggle", blank=True)
    return untitled.select("catalog_pos", "imdb_id", "original_title", "title_wiki")


def missing_titles_and_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing catalog titles and release dates per matched pair, to help decide which source to trust."""
    missing_checks = [when(is_missing("title_kaggle", blank=True), "title_kaggle")]
    missing_checks += [when(is_missing(column), column) for column in _DATE_COLUMNS]
    missing_column = explode(array_compact(array(missing_checks))).alias(
        "missing_column"
    )
    return read_matches(spark, data_dir, ["title"]).select(
        "catalog_pos", missing_column, "imdb_id"
    )


def suspect_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched pairs that are dropped because their release dates indicate different films."""
    return filter_bounds(
        read_matches(spark, data_dir, ["title"]), **BAD_MATCH_BOUNDS
    ).select(*_TITLE_COLUMNS, *_DATE_COLUMNS)


def compare_source_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per pair of source values for running time, budget and revenue, for scatter plots."""
    points = match_quality.build_scatter_points(
        read_matches(spark, data_dir, _MEASURE_COLUMNS)
    )
    counts = profile.compare_pairs(
        points, "wiki_value", "kaggle_value", fill=0, by=["comparison"]
    )
    return counts.withColumnRenamed("count", "films")


def compare_source_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per pair of source release dates, for a scatter plot."""
    counts = profile.compare_pairs(
        read_matches(spark, data_dir, ["release_date"]), *_DATE_COLUMNS
    )
    return counts.withColumnRenamed("count", "films").withColumn(
        "days_apart", datediff(*_DATE_COLUMNS)
    )


def source_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the five source comparison scatter plots into grids that stay small regardless of film count."""
    return match_quality.build_scatter_grids(
        read_matches(spark, data_dir, _MEASURE_COLUMNS)
    )


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films by source and language, treating a list of languages as a single value."""
    languages = filter_valid_matches(
        read_matches(spark, data_dir, ["language"])
    ).selectExpr(
        "stack(2, 'infobox', language, 'catalog', original_language) AS (source_name, language)"
    )
    counts = profile.value_counts(
        languages, "language", dropna=False, by=["source_name"]
    )
    return counts.withColumnRenamed("count", "films")


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the film table and the video flag for constant columns, which carry no information."""
    return profile.constant_columns(
        reconcile(read_matches(spark, data_dir), extra=["video"])
    )


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a data dictionary for the film table with each column's position, type and completeness."""
    return profile.schema_profile(read_movies(spark, data_dir))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each IMDb id in either source reaches the film table, or which stage drops it."""
    films = clean_infoboxes_with_counts(read_records(spark, data_dir), ["release_date"])
    return match_quality.id_coverage(films, read_table(spark, data_dir, "film_catalog"))


def fill_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the film table's running time, budget and revenue values by source."""
    return match_quality.summarize_value_sources(
        read_matches(spark, data_dir, _MEASURE_COLUMNS)
    )


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how closely the sources agree on each measure and how often they differ by an order of magnitude."""
    return match_quality.measure_agreement(
        read_matches(spark, data_dir, _MEASURE_COLUMNS)
    )


def rematch_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each film page that lacks an IMDb id to a catalog row by title and year."""
    return identity.match_by_title(
        read_records(spark, data_dir), read_catalog(spark, data_dir)
    )


def film_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records from both sources that are transitively linked by shared ids and page URLs."""
    return identity.resolve_entities(
        read_records(spark, data_dir), read_catalog(spark, data_dir)
    )
