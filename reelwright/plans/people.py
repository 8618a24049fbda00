"""Extract film credits and analyze the collaboration graph of people who share films."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, expr, nvl, posexplode, trim

from reelwright.functions.cells import cell_string
from reelwright.operators.centrality import page_rank
from reelwright.operators.graphs import hop_distances
from reelwright.operators.joins import lookup_join
from reelwright.plans.infoboxes import explode_non_null_cells
from reelwright.plans.ratings import film_totals
from reelwright.scratch import materialize

DIRECTOR, ACTOR = "Director", "Starring"
CREDIT_ROLES = (
    DIRECTOR,
    "Producer(s)",
    "Writer(s)",
    ACTOR,
    "Composer(s)",
    "Cinematography",
    "Editor(s)",
)


def extract_credits(
    deduped_films: DataFrame, roles: Sequence[str] = CREDIT_ROLES
) -> DataFrame:
    """Return one row per ``imdb_id``, ``credit_role`` and ``person``, with the earliest 1-based ``billing``.

    ``deduped_films`` holds each film's first record. A string is treated as a single name and is
    never split, since names can contain commas.
    """
    cells = explode_non_null_cells(
        deduped_films.filter("imdb_id IS NOT NULL"), roles, keep="imdb_id"
    )
    names = nvl(col("cell").try_cast("array<variant>"), array("cell"))
    return (
        cells.select("imdb_id", "field", posexplode(names).alias("index", "name"))
        .withColumn("person", trim(cell_string(col("name"))))
        .filter("person <> ''")
        .groupBy("imdb_id", col("field").alias("credit_role"), "person")
        .agg(expr("min(index) + 1 AS billing"))
    )


def _build_credit_links(credits: DataFrame) -> DataFrame:
    return materialize(
        credits.select("person", "imdb_id").distinct().toDF("node", "group")
    )


def compute_influence(credits: DataFrame) -> DataFrame:
    """Compute ``collaborators`` and PageRank ``influence`` for each ``person`` with at least one collaborator."""
    return page_rank(_build_credit_links(credits)).toDF(
        "person", "collaborators", "influence"
    )


def degrees_of_separation(credits: DataFrame) -> DataFrame:
    """Return each ``person``'s ``films`` and ``distance`` from the person with the most films (null if unreachable)."""
    links = _build_credit_links(credits)
    film_counts = links.groupBy("node").agg(count("*").alias("films"))
    source_node = film_counts.orderBy(desc("films"), "node").limit(1)
    return film_counts.join(
        hop_distances(links, source_node), "node", "left"
    ).withColumnRenamed("node", "person")


def build_scorecards(
    credits: DataFrame, movies: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Aggregate film count, revenue and ratings per credited ``person`` over the films in ``movies``.

    A film duplicated in the catalog counts once, using its maximum revenue. Its ratings also count once.
    """
    person_films = credits.select("person", "imdb_id").distinct()
    film_revenues = movies.groupBy("imdb_id").agg(F.max("revenue").alias("revenue"))
    revenue_stats = (
        lookup_join(person_films, film_revenues, "imdb_id")
        .groupBy("person")
        .agg(count("*").alias("films"), F.sum("revenue").alias("total_revenue"))
    )
    catalog_ids = movies.selectExpr("imdb_id", "kaggle_id AS movie_id").distinct()
    person_movie_ids = (
        lookup_join(catalog_ids, person_films, "imdb_id")
        .select("person", "movie_id")
        .distinct()
    )
    rating_stats = (
        lookup_join(person_movie_ids, film_totals(ratings), "movie_id")
        .groupBy("person")
        .agg(
            F.sum("rating_count").alias("rating_count"),
            expr("sum(rating_sum) / sum(rating_count) AS mean_rating"),
        )
    )
    return revenue_stats.join(rating_stats, "person", "left").fillna(
        0, ["rating_count"]
    )
