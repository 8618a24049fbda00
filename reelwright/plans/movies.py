"""Join the two cleaned film sources and reconcile conflicting values."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from reelwright.operators.columns import (
    drop_columns,
    fill_nulls,
    fill_zero_from,
    rename_columns,
    select_columns,
)
from reelwright.operators.filters import drop_where, within_bounds
from reelwright.operators.joins import join_with_suffixes, left_enrich
from reelwright.plans.ratings import HALF_STAR_COLUMNS, half_star_counts

# If a recent film's page matches an old catalog entry, its link points to an earlier film of the same name.
BAD_MATCH_BOUNDS = {
    "above": {"release_date_wiki": date(1996, 1, 1)},
    "below": {"release_date_kaggle": date(1965, 1, 1)},
}

# Infobox columns that are dropped because their catalog equivalents are more complete.
SUPERSEDED_COLUMNS = (
    "title_wiki",
    "release_date_wiki",
    "language",
    "production_companies_wiki",
)

# Maps each measure to (catalog column, infobox column). The catalog uses 0 for missing values.
MEASURES = {
    "runtime": ("runtime", "running_time"),
    "budget": ("budget_kaggle", "budget_wiki"),
    "revenue": ("revenue", "box_office"),
}

# The film table's columns in order, followed by the mapping from joined column names to output names.
MOVIE_COLUMNS = (
    "imdb_id",
    "kaggle_id",
    "title",
    "original_title",
    "tagline",
    "belongs_to_collection",
    "wikipedia_url",
    "imdb_link",
    "runtime",
    "budget",
    "revenue",
    "release_date",
    "popularity",
    "vote_average",
    "vote_count",
    "genres",
    "original_language",
    "overview",
    "spoken_languages",
    "country",
    "production_companies",
    "production_countries",
    "distributor",
    "producers",
    "director",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
    "based_on",
)
_FINAL_NAMES = {
    "title_kaggle": "title",
    "url": "wikipedia_url",
    "budget_kaggle": "budget",
    "release_date_kaggle": "release_date",
    "production_companies_kaggle": "production_companies",
}

# Doubles within this tolerance, relative to the larger magnitude, are treated as unchanged.
CHANGE_TOLERANCE = 1e-9


def match_films(films: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join clean infobox films to clean catalog rows on ``imdb_id`` and add a ``bad_match`` flag.

    Shared columns get the suffixes ``_wiki`` and ``_kaggle``. Infobox films are unique on the join key,
    so there is at most one match per catalog row.
    """
    catalog = catalog.withColumnsRenamed({"pos": "catalog_pos", "id": "kaggle_id"})
    matches = join_with_suffixes(films, catalog, "imdb_id", ("_wiki", "_kaggle"))
    return matches.withColumn("bad_match", within_bounds(**BAD_MATCH_BOUNDS))


def filter_valid_matches(matches: DataFrame) -> DataFrame:
    """Drop the matches flagged as ``bad_match``."""
    return drop_where(matches, col("bad_match"))


def reconcile(matches: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Resolve each valid match to one value per attribute, selecting ``MOVIE_COLUMNS`` and then ``extra``."""
    movies = drop_columns(filter_valid_matches(matches), SUPERSEDED_COLUMNS)
    for catalog_column, infobox_column in MEASURES.values():
        movies = fill_zero_from(movies, catalog_column, infobox_column)
    return select_columns(
        rename_columns(movies, _FINAL_NAMES), [*MOVIE_COLUMNS, *extra]
    )


def build_movies(films: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the film table from clean infobox films and the clean catalog."""
    return reconcile(match_films(films, catalog))


def movies_with_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add each film's rating count per half-star value, defaulting to zero.

    Ratings are aggregated to one row per film before the join, with most of the reduction done map-side.
    """
    enriched = left_enrich(movies, half_star_counts(ratings), "kaggle_id", "movie_id")
    return fill_nulls(enriched, 0, HALF_STAR_COLUMNS)


def unpivot_measures(matches: DataFrame) -> DataFrame:
    """Unpivot to one row per match and ``measure``, with its ``wiki_value`` and ``kaggle_value``."""
    stack_args = ", ".join(
        f"'{name}', {wiki_col}, double({kaggle_col})"
        for name, (kaggle_col, wiki_col) in MEASURES.items()
    )
    return matches.selectExpr(
        f"stack({len(MEASURES)}, {stack_args}) AS (measure, wiki_value, kaggle_value)"
    )


def _changed_columns(movies: DataFrame) -> Column:
    """Return the comma-separated names of the columns that differ between the ``old`` and ``new`` structs."""
    change_exprs = []
    for name, dtype in movies.dtypes:
        old, new = f"old.{name}", f"new.{name}"
        is_unchanged = f"{old} <=> {new}"
        if dtype == "double":
            relative_diff = (
                f"try_divide(abs({old} - {new}), greatest(abs({old}), abs({new})))"
            )
            is_unchanged += f" OR {relative_diff} <= {CHANGE_TOLERANCE}"
        change_exprs.append(f"if({is_unchanged}, NULL, '{name}')")
    return expr(f"concat_ws(',', {', '.join(change_exprs)})")


def diff_movies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes between two film tables, both unique by ``kaggle_id``.

    Returns one row per changed film: ``change_type``, ``changed_columns`` for updates, and the new
    values, which are null except for the ID on deletes. ``changed_columns`` is empty if the only
    differences are in doubles and within ``CHANGE_TOLERANCE``.
    """
    before = old.selectExpr("kaggle_id", "struct(*) AS old")
    after = new.selectExpr("kaggle_id", "struct(*) AS new")
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return (
        before.join(after, "kaggle_id", "full")
        .filter("NOT old <=> new")
        .select(
            change_type.alias("change_type"),
            when(change_type == "update", _changed_columns(new)).alias(
                "changed_columns"
            ),
            *(name if name == "kaggle_id" else f"new.{name}" for name in new.columns),
        )
    )
