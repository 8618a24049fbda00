"""Data quality reports on join coverage, agreement between sources and unmatched records."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, expr, lit

from reelwright.operators.grids import quantile_grid
from reelwright.operators.statistics import describe_numeric
from reelwright.plans.catalog import clean_catalog
from reelwright.plans.movies import (
    MEASURES,
    match_films,
    unpivot_measures,
    filter_valid_matches,
)
from reelwright.scratch import materialize


def round_measure_pairs(pairs: DataFrame) -> DataFrame:
    """Round measure pairs to whole numbers to remove floating-point error in values like "8.2 million"."""
    return pairs.withColumns({c: F.round(c) for c in ("wiki_value", "kaggle_value")})


def build_scatter_points(matches: DataFrame) -> DataFrame:
    """Return rounded points for each ``comparison``: one per measure, plus one for revenue below a billion."""
    is_revenue_below_billion = "measure = 'revenue' AND wiki_value < 1e9"
    comparisons = f"if({is_revenue_below_billion}, array(measure, 'revenue_below_billion'), array(measure))"
    return round_measure_pairs(
        unpivot_measures(matches).withColumn("comparison", explode(expr(comparisons)))
    )


def build_scatter_grids(matches: DataFrame) -> DataFrame:
    """Bin each numeric ``comparison``, plus release dates as epoch days, into at most 1,024 cells each."""
    numeric_points = (
        build_scatter_points(matches)
        .select("comparison", "wiki_value", "kaggle_value")
        .fillna(0)
    )
    date_points = matches.selectExpr(
        "'release_date'",
        "unix_date(release_date_wiki)",
        "unix_date(release_date_kaggle)",
    )
    grid = quantile_grid(
        numeric_points.union(date_points),
        "wiki_value",
        "kaggle_value",
        by=["comparison"],
    )
    bound_columns = (
        f"{source}_{bound}" for source in ("wiki", "kaggle") for bound in ("min", "max")
    )
    return grid.toDF("comparison", "wiki_band", "kaggle_band", "films", *bound_columns)


def id_coverage(films: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Report row counts by stage and an ``outcome`` per ``imdb_id`` in either input. ``films`` must have ``pages``."""
    catalog = clean_catalog(raw_catalog)
    stages = {
        "infobox_records": (films, "pages"),
        "catalog_rows": (raw_catalog, "1"),
        "clean_rows": (catalog, "1"),
        "movie_rows": (filter_valid_matches(match_films(films, catalog)), "1"),
    }
    stage_counts = (
        df.selectExpr("imdb_id", f"'{name}' AS stage", f"{count_expr} AS tally")
        for name, (df, count_expr) in stages.items()
    )
    outcome = """
        CASE WHEN movie_rows > 0 THEN 'loaded'
             WHEN infobox_records = 0 THEN 'no_infobox'
             WHEN catalog_rows = 0 THEN 'not_in_catalog'
             WHEN clean_rows = 0 THEN 'removed_from_catalog'
             ELSE 'bad_match' END
    """
    return (
        reduce(DataFrame.union, stage_counts)
        .filter("imdb_id IS NOT NULL")
        .groupBy("imdb_id")
        .agg(
            *(expr(f"sum(if(stage = '{name}', tally, 0)) AS {name}") for name in stages)
        )
        .withColumn("outcome", expr(outcome))
    )


def find_duplicate_keys(catalog: DataFrame) -> DataFrame:
    """Find duplicate ``id`` and ``imdb_id`` values in the clean catalog.

    Identical rows are deduplicated first, so the wide rows are shuffled once and compared exactly.
    """
    distinct_rows = catalog.groupBy(*catalog.drop("pos").columns).agg(
        count("*").alias("copies"), F.min("pos").alias("pos")
    )
    stack_expr = "stack(2, 'id', string(id), imdb_id, 'imdb_id', imdb_id, string(id))"
    return (
        distinct_rows.selectExpr(
            f"{stack_expr} AS (key_column, key_value, other_key)", "copies", "pos"
        )
        .filter("key_value IS NOT NULL")
        .groupBy("key_column", "key_value")
        .agg(
            F.sum("copies").alias("row_count"),
            count_distinct("other_key").alias("other_keys"),
            count("*").alias("versions"),
            F.min("pos").alias("first_pos"),
        )
        .filter("row_count > 1")
    )


def summarize_value_sources(matches: DataFrame) -> DataFrame:
    """Return the film count and the ``total`` of the reconciled values per ``measure`` and ``origin``."""
    origin = """
        CASE WHEN kaggle_value IS NULL THEN 'catalog_null'
             WHEN kaggle_value <> 0 THEN 'catalog'
             WHEN wiki_value IS NOT NULL THEN 'infobox'
             ELSE 'unfilled' END AS origin
    """
    total = expr("sum(if(kaggle_value = 0, wiki_value, kaggle_value)) AS total")
    grouped = unpivot_measures(filter_valid_matches(matches)).groupBy(
        "measure", expr(origin)
    )
    return grouped.agg(count("*").alias("films"), total)


def measure_agreement(matches: DataFrame) -> DataFrame:
    """Compute agreement statistics per ``measure`` for films with a positive value in both sources."""
    measures = round_measure_pairs(unpivot_measures(filter_valid_matches(matches)))
    positive_measures = materialize(
        measures.filter("wiki_value > 0 AND kaggle_value > 0")
    )
    pairs = positive_measures.selectExpr(
        "measure", "wiki_value AS x", "kaggle_value AS y", "abs(x - y) AS gap"
    )
    correlation = "covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y))"
    stats = pairs.groupBy("measure").agg(
        expr("count(1) AS pairs"),
        expr("count_if(x = y) AS equal_pairs"),
        expr("count_if(greatest(x, y) >= 10 * least(x, y)) AS tenfold_pairs"),
        expr(
            f"if(min(x) < max(x) AND min(y) < max(y), {correlation}, NULL) AS correlation"
        ),
    )
    medians = describe_numeric(pairs, "gap", by=["measure"]).selectExpr(
        "measure", "p50 AS median_gap"
    )
    measure_names = matches.sparkSession.tvf.explode(lit(list(MEASURES))).toDF(
        "measure"
    )
    return (
        measure_names.join(stats.join(medians, "measure"), "measure", "left")
        .fillna(0, ["pairs", "equal_pairs", "tenfold_pairs"])
        .select(
            "measure",
            "pairs",
            "equal_pairs",
            "tenfold_pairs",
            "median_gap",
            "correlation",
        )
    )


def find_orphaned_films(
    ratings: DataFrame, movies: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Find rated IDs missing from the film table, and flag those present in the clean catalog."""
    rated_films = (
        ratings.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(count("*").alias("rating_rows"), count_distinct("user_id").alias("raters"))
    )
    known_ids = (
        catalog.selectExpr("id AS movie_id", "false AS loaded")
        .union(movies.selectExpr("kaggle_id", "true"))
        .groupBy("movie_id")
        .agg(F.max("loaded").alias("loaded"))
    )
    orphaned_films = rated_films.join(known_ids, "movie_id", "left").filter(
        "loaded IS NOT TRUE"
    )
    return orphaned_films.selectExpr(
        "* EXCEPT (loaded)", "loaded IS NOT NULL AS in_catalog"
    )
