"""Entity resolution for film records that cannot be matched on a single id."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    when,
    year,
)

from reelwright.operators.fuzzy import fuzzy_join
from reelwright.operators.graphs import connected_components
from reelwright.operators.joins import lookup_join
from reelwright.operators.ordering import dedup_first
from reelwright.operators.records import FIELDS, filter_by_keys
from reelwright.operators.text import extract_id, normalize_dates
from reelwright.plans.infoboxes import (
    DIRECTOR_KEYS,
    LINK_KEY,
    SERIES_KEYS,
    TITLE_ID_PATTERN,
    filter_film_pages,
    extract_standard_cells,
    string_field,
)
from reelwright.plans.scrape_quality import FULL_TITLE_ID_PATTERN
from reelwright.scratch import materialize

MAX_YEAR_GAP = 1


def normalize_title(column: str) -> Column:
    """Lowercase and trim a title, and strip a trailing "(film)" or "(1999 film)"."""
    return regexp_replace(trim(lower(column)), r" \((?:\d{4} )?film\)\z", "")


def _select_titles_and_years(films: DataFrame, *extra_columns: str) -> DataFrame:
    normalized = films.select(
        *extra_columns,
        normalize_title("title").alias("title"),
        year("release_date").alias("year"),
    )
    return normalized.filter("title <> '' AND year IS NOT NULL")


def match_by_title(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fuzzy-match each film page without a title id to the best clean catalog row, if any.

    A match allows a title edit distance of up to two and a release year gap of up to one. Matches are ranked
    by title distance, then year gap, then row position. Each distinct title and year is looked up only once.
    """
    films = filter_by_keys(records, any_of=DIRECTOR_KEYS, none_of=SERIES_KEYS)
    pages_without_id = (
        extract_id(films, string_field(LINK_KEY), TITLE_ID_PATTERN, "imdb_id")
        .filter("imdb_id IS NULL")
        .select("pos", string_field("title"), FIELDS)
    )
    cells = extract_standard_cells(pages_without_id, {"Release date": "release_date"})
    parsed_pages = materialize(normalize_dates(cells, "release_date"))
    page_keys = _select_titles_and_years(parsed_pages, "pos").selectExpr(
        "pos", "struct(title, year) AS sought"
    )
    search_keys = (
        page_keys.select("sought")
        .distinct()
        .selectExpr(
            "sought",
            "sought.title AS sought_title",
            f"explode(sequence(sought.year - {MAX_YEAR_GAP}, sought.year + {MAX_YEAR_GAP})) AS year",
        )
    )
    candidates = dedup_first(
        _select_titles_and_years(catalog, "pos", "id", "imdb_id"),
        ["title", "year"],
        ["pos"],
    )
    matches = fuzzy_join(
        search_keys, candidates, "sought_title", "title", on=["year"], best_by=["pos"]
    ).selectExpr(
        "sought",
        "pos AS catalog_pos",
        "id AS kaggle_id",
        "imdb_id",
        "distance AS title_distance",
        "abs(year - sought.year) AS year_gap",
    )
    best_matches = dedup_first(
        matches, ["sought"], ["title_distance", "year_gap", "catalog_pos"]
    )
    return lookup_join(page_keys, best_matches, "sought").drop("sought")


def resolve_entities(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cluster film pages and clean catalog rows that are transitively linked by shared keys.

    The graph's vertices are the keys (title ids, catalog ids and page URLs) rather than the records.
    Each record is an edge between its two keys, so duplicate records collapse into a single edge.
    """
    pages = filter_film_pages(records).select(
        lit("infobox").alias("source_name"),
        "pos",
        "imdb_id",
        nullif(string_field("url"), lit("")).alias("own_key"),
    )
    catalog_rows = catalog.selectExpr("'catalog'", "pos", "imdb_id", "string(id)")
    title_id = col("imdb_id")
    edges = materialize(
        pages.union(catalog_rows).select(
            "source_name",
            "pos",
            when(title_id.rlike(rf"^{FULL_TITLE_ID_PATTERN}\z"), title_id).alias("a"),
            expr("concat(source_name, ' key ', own_key) AS b"),
        )
    )
    vertex = expr("coalesce(a, b, concat(source_name, ' row ', pos))")
    labelled = materialize(
        lookup_join(
            edges.withColumn("vertex", vertex),
            connected_components(edges),
            "vertex",
            "left",
        ).selectExpr("source_name", "pos", "coalesce(component, vertex) AS cluster")
    )
    clusters = labelled.groupBy("cluster").agg(
        expr("min(struct(source_name AS root_source, pos AS root_pos)) AS root"),
        count("*").alias("cluster_size"),
    )
    return lookup_join(labelled, clusters, "cluster").select(
        "source_name", "pos", "root.*", "cluster_size"
    )
