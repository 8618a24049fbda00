"""Approximate aggregates computed from sketches."""

from pyspark.sql import DataFrame, SparkSession

from reelwright.jobs.updates import rater_sketches_table, update_rater_sketches
from reelwright.plans import sketches
from reelwright.queries.inputs import read_catalog, read_ratings, read_records
from reelwright.sinks.warehouse import create_scratch_warehouse


def approx_raters_per_film(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each film."""
    return sketches.estimate_raters_per_film(read_ratings(spark, data_dir))


def approx_raters_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-delivery and cumulative distinct user counts from one stored sketch per delivery."""
    warehouse = create_scratch_warehouse(spark)
    update_rater_sketches(read_ratings(spark, data_dir), warehouse)
    return sketches.estimate_cumulative_raters(rater_sketches_table(warehouse).read())


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw infobox key to distinguish identifiers from categorical fields."""
    return sketches.estimate_key_cardinality(read_records(spark, data_dir))


def approx_catalog_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of each catalog measure over its known (positive) values."""
    measures = ["budget", "revenue", "runtime", "popularity", "vote_count"]
    return sketches.estimate_positive_quantiles(read_catalog(spark, data_dir), measures)


def approx_most_rated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the films that each account for at least 0.5% of the rating log."""
    return sketches.find_heavy_hitter_films(read_ratings(spark, data_dir))
