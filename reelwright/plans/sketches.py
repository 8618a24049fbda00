"""Approximate aggregations using small, mergeable sketches, for when exact results would shuffle too much data.

Distinct counts use Theta sketches. Up to their nominal size, they are exact and no larger than the
input values. Their estimates do not depend on row order or duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    explode,
    expr,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_json,
    when,
    year,
)

from reelwright.operators.records import explode_fields
from reelwright.plans.ratings import filter_complete_keys
from reelwright.scratch import materialize_with_metrics

# 2^14 entries of eight bytes give a standard error of 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def _build_sketch(column: str | Column) -> Column:
    return theta_sketch_agg(column, SKETCH_BITS)


def _union_sketches(sketch_column: str) -> Column:
    return theta_union_agg(sketch_column, SKETCH_BITS)


def estimate_raters_per_film(ratings: DataFrame) -> DataFrame:
    """Return the exact ``rating_rows`` and the approximate distinct user count per ``movie_id``."""
    approx_raters = theta_sketch_estimate(_build_sketch("user_id")).alias(
        "approx_raters"
    )
    return (
        filter_complete_keys(ratings)
        .groupBy("movie_id")
        .agg(count("*").alias("rating_rows"), approx_raters)
    )


def build_delivery_sketches(ratings: DataFrame) -> DataFrame:
    """Return ``rating_rows`` and a ``sketch`` of user IDs per ``delivered_on``, ignoring null user IDs."""
    deliveries = ratings.filter("user_id IS NOT NULL").groupBy("delivered_on")
    return deliveries.agg(
        count("*").alias("rating_rows"), _build_sketch("user_id").alias("sketch")
    )


def estimate_cumulative_raters(sketches: DataFrame) -> DataFrame:
    """Estimate per-delivery and cumulative distinct users from the output of :func:`build_delivery_sketches`.

    Years are merged in parallel, each seeded with the union of all prior years' sketches.
    """
    sketches_with_year = sketches.withColumn("year", year("delivered_on"))
    max_year = lit(sketches_with_year.agg(F.max("year")).first()[0])
    prior_year_sketches = (
        sketches_with_year.groupBy("year")
        .agg(_union_sketches("sketch").alias("sketch"))
        .withColumn("years_after", sequence(col("year") + 1, max_year + 1))
        .select(explode("years_after").alias("year"), "sketch")
    )
    cumulative_window = Window.partitionBy("year").orderBy(
        asc_nulls_first("delivered_on")
    )
    return (
        sketches_with_year.unionByName(prior_year_sketches, allowMissingColumns=True)
        .select(
            "delivered_on",
            "rating_rows",
            theta_sketch_estimate("sketch").alias("approx_raters"),
            theta_sketch_estimate(
                _union_sketches("sketch").over(cumulative_window)
            ).alias("approx_raters_to_date"),
        )
        .filter("delivered_on IS NOT NULL")
    )


def estimate_key_cardinality(records: DataFrame) -> DataFrame:
    """Return the exact ``value_count`` and the approximate distinct value count per ``key_name``."""
    values = explode_fields(records).filter("NOT is_variant_null(cell)")
    return values.groupBy(col("key").alias("key_name")).agg(
        count("*").alias("value_count"),
        theta_sketch_estimate(_build_sketch(to_json("cell"))).alias("approx_distinct"),
    )


def estimate_positive_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    percentiles: Sequence[int] = (25, 50, 75, 99),
) -> DataFrame:
    """Estimate quantiles of the positive values, with one row per ``measure`` and percentile ``pct``."""
    values = df.unpivot([], list(measures), "measure", "value").filter("value > 0")
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        col("value").cast("double"), probabilities, QUANTILE_ACCURACY
    )
    return (
        values.groupBy("measure")
        .agg(count("*").alias("value_count"), quantiles.alias("quantiles"))
        .select("*", posexplode(lit(list(percentiles))).alias("index", "pct"))
        .selectExpr("measure", "pct", "value_count", "quantiles[index] AS approx_value")
    )


def find_heavy_hitter_films(
    ratings: DataFrame, inverse_support: int = 200
) -> DataFrame:
    """Find films that account for at least ``1 / inverse_support`` of the rows with a non-null ``movie_id``.

    The first pass finds candidates with a few hundred counters per task and has no false negatives.
    The second counts only those candidates, so the long tail of films is never shuffled.
    """
    films = ratings.filter("movie_id IS NOT NULL").select("movie_id")
    candidates = films.freqItems(["movie_id"], support=0.5 / inverse_support).first()[0]
    movie_id = col("movie_id")
    counts = films.groupBy(
        when(movie_id.isin(candidates), movie_id).alias("movie_id")
    ).agg(count("*").alias("approx_rows"))
    materialized_counts, metrics = materialize_with_metrics(
        counts, total=expr("coalesce(sum(approx_rows), 0)")
    )
    return materialized_counts.withColumn(
        "total_rows", lit(metrics["total"]).cast("bigint")
    ).filter(f"movie_id IS NOT NULL AND approx_rows * {inverse_support} >= total_rows")
