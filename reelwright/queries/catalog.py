"""Validate, profile and unnest the catalog, and profile the raw columns of all sources."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from reelwright.operators import inference, profile
from reelwright.operators.filters import filter_outside_domain
from reelwright.operators.ordering import rank_rows
from reelwright.operators.records import (
    cells_to_text,
    explode_fields,
    merge_synonym_keys,
)
from reelwright.plans.catalog import (
    explode_list_entries,
    repair_split_rows,
    find_rejected_values,
)
from reelwright.plans.infoboxes import SYNONYMS
from reelwright.plans.match_quality import find_duplicate_keys
from reelwright.queries.inputs import read_catalog, read_first_films
from reelwright.sources.csv_records import split_numeric_lines
from reelwright.sources.schemas import RATING_FIELDS
from reelwright.sources.tables import read_table


def catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog values that fail validation. Any such value blocks a strict load."""
    return find_rejected_values(read_table(spark, data_dir, "film_catalog"))


def corrupt_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose adult flag is neither True nor False, indicating a split row or shifted columns."""
    catalog = read_table(spark, data_dir, "film_catalog")
    return filter_outside_domain(catalog, "adult", ["True", "False"])


def mend_torn_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble the catalog records that were split in two by a line break in the overview."""
    return repair_split_rows(read_table(spark, data_dir, "film_catalog"))


def catalog_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked value counts for the raw adult flag, and for the video flag among non-adult rows."""
    flags = read_table(spark, data_dir, "film_catalog").selectExpr(
        "adult", "if(adult = 'False', video, NULL) AS video"
    )
    values = flags.unpivot([], flags.columns, "column_name", "raw_value")
    counts = profile.value_counts(values, "raw_value", by=["column_name"], sort=False)
    ranked = rank_rows(
        counts, [desc("count"), "raw_value"], "frequency_rank", by=["column_name"]
    )
    return ranked.withColumnRenamed("count", "row_count")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and non-null values in every column of the raw catalog and the rating log."""
    catalog, ratings = (
        profile.null_profile(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("film_catalog", "ratings")
    )
    return catalog.union(ratings)


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type of each raw column in the three sources and report values that don't fit each type."""
    cells = cells_to_text(
        explode_fields(merge_synonym_keys(read_first_films(spark, data_dir), SYNONYMS))
    )
    lines = read_table(spark, data_dir, "rating_lines").distinct()
    type_stats = {
        "catalog": inference.compute_column_type_stats(
            read_table(spark, data_dir, "film_catalog")
        ),
        "infobox": inference.compute_type_stats(cells, "cell", by=["key"]),
        "ratings": inference.compute_column_type_stats(
            split_numeric_lines(lines, list(RATING_FIELDS))
        ),
    }
    labeled_stats = (
        stats.select(lit(source).alias("source_name"), "*")
        for source, stats in type_stats.items()
    )
    return inference.select_narrowest_types(reduce(DataFrame.union, labeled_stats))


def catalog_with_inferred_types(
    spark: SparkSession, data_dir: str, tolerance: float = 0.05
) -> DataFrame:
    """Cast each raw catalog column to the narrowest type that fits within ``tolerance``; failed casts become null."""
    catalog = read_table(spark, data_dir, "film_catalog")
    return inference.apply_types(catalog, inference.infer_types(catalog, tolerance))


def duplicate_catalog_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the cleaned catalog, which would cause join fan-out."""
    return find_duplicate_keys(read_catalog(spark, data_dir))


def catalog_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each film's genres, companies, countries, languages and collection into one row per entry."""
    entries = explode_list_entries(read_catalog(spark, data_dir), keep=["pos", "id"])
    return entries.select("pos", "column_name", "entry_no", "id", "entry_name")
