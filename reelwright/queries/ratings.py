"""Aggregate, profile and audit the rating log."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.operators.pivots import group_count, pivot_counts
from reelwright.operators.statistics import describe_numeric, histogram
from reelwright.plans import movies, ratings
from reelwright.plans.match_quality import find_orphaned_films
from reelwright.queries.inputs import (
    read_catalog,
    read_films,
    read_movies,
    read_ratings,
)


def movies_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reconciled film with its rating count for each half-star value."""
    return movies.movies_with_ratings(
        read_movies(spark, data_dir), read_ratings(spark, data_dir)
    )


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings by film and observed rating value."""
    counts = group_count(
        read_ratings(spark, data_dir), ["movie_id", "rating"], "user_id"
    )
    return counts.withColumnRenamed("count", "rating_count")


def pivot_observed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per rated film and one count column per observed rating value, in ascending order."""
    return pivot_counts(read_ratings(spark, data_dir), "movie_id", "rating", "user_id")


def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of all rating values."""
    return describe_numeric(read_ratings(spark, data_dir), "rating").toDF(
        "rating_count",
        "mean_rating",
        "std_rating",
        "min_rating",
        "p25",
        "p50",
        "p75",
        "max_rating",
    )


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of rating values with ten equal-width bins."""
    bins = histogram(read_ratings(spark, data_dir), "rating")
    return bins.withColumnRenamed("count", "rating_count")


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each delivery for incomplete rows, invalid rating values, late arrivals and redelivered rows."""
    return ratings.audit_deliveries(read_ratings(spark, data_dir))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated film ids missing from the film table, with their orphaned rating counts."""
    catalog = read_catalog(spark, data_dir)
    loaded_movies = movies.build_movies(read_films(spark, data_dir), catalog)
    return find_orphaned_films(read_ratings(spark, data_dir), loaded_movies, catalog)


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's activity and mean rating, compared with all users' ratings of the same films."""
    return ratings.build_user_profiles(read_ratings(spark, data_dir))


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes in each film's daily rating volume, such as those caused by a voting campaign."""
    return ratings.find_bursts(read_ratings(spark, data_dir))
