"""Filter, aggregate and audit the rating log. It is the largest source and is skewed toward a few films."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    trunc,
    unix_date,
    zeroifnull,
)

from reelwright.functions.times import (
    is_plausible_epoch,
    date_to_epoch,
    epoch_to_utc_date,
)
from reelwright.operators.casting import epoch_to_timestamp
from reelwright.operators.joins import lookup_join
from reelwright.operators.ordering import dedup_first
from reelwright.operators.pivots import pivot_counts, pivot_name
from reelwright.session import task_count_for_rows
from reelwright.sources.schemas import RATING_COLUMNS

HALF_STARS = tuple(step / 2 for step in range(1, 11))
HALF_STAR_COLUMNS = tuple(pivot_name("rating", value) for value in HALF_STARS)

# Ratings are deduplicated on RATING_KEY, keeping the row with the highest RATING_VERSION.
RATING_KEY = ("user_id", "movie_id")
RATING_VERSION = ("rated_epoch", "delivered_on", "rating")


def is_on_scale() -> Column:
    """Check whether the rating is between the minimum and maximum of the scale, inclusive."""
    return col("rating").between(HALF_STARS[0], HALF_STARS[-1])


def is_half_star() -> Column:
    """Check whether the rating is exactly one of the ten half-star values."""
    return col("rating").isin(*HALF_STARS)


def has_valid_timestamp() -> Column:
    """Check whether the rating's timestamp is in a plausible range."""
    return is_plausible_epoch(col("rated_epoch"))


def is_late() -> Column:
    """Check whether the rating predates the month its delivery covers (the month before ``delivered_on``)."""
    covered_month = add_months(trunc("delivered_on", "month"), -1)
    return col("rated_epoch") < date_to_epoch(covered_month)


def rated_month() -> Column:
    """Return the first day of the rating's UTC month, or null if the timestamp is invalid."""
    return trunc(epoch_to_utc_date(col("rated_epoch")), "month")


def filter_complete_keys(ratings: DataFrame) -> DataFrame:
    """Keep rows where both ``user_id`` and ``movie_id`` are non-null."""
    return ratings.filter("user_id IS NOT NULL AND movie_id IS NOT NULL")


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with non-null keys and an in-range rating. Duplicates are not removed."""
    return filter_complete_keys(ratings).filter(is_on_scale())


def filter_timestamped_ratings(ratings: DataFrame) -> DataFrame:
    """Keep valid ratings that also have a valid timestamp."""
    return filter_valid_ratings(ratings).filter(has_valid_timestamp())


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating for each user and film."""
    return dedup_first(
        filter_timestamped_ratings(ratings),
        RATING_KEY,
        [desc(c) for c in RATING_VERSION],
    )


def half_star_counts(ratings: DataFrame) -> DataFrame:
    """Pivot rating counts into ``HALF_STAR_COLUMNS`` per rated ``movie_id``. Supports streaming input."""
    half_star_ratings = filter_complete_keys(ratings).filter(is_half_star())
    return pivot_counts(half_star_ratings, "movie_id", "rating", "user_id", HALF_STARS)


def film_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate valid ratings into ``rating_count``, ``rating_sum`` and ``mean_rating`` per ``movie_id``."""
    return (
        filter_valid_ratings(ratings)
        .groupBy("movie_id")
        .agg(F.count("*").alias("rating_count"), F.sum("rating").alias("rating_sum"))
        .withColumn("mean_rating", expr("rating_sum / rating_count"))
    )


def with_rating_times(ratings: DataFrame) -> DataFrame:
    """Replace the epoch with ``rated_at`` and ``rated_month``, which are null if it is invalid."""
    return epoch_to_timestamp(ratings, "rated_epoch", into="rated_at").select(
        "user_id", "movie_id", "rating", "rated_at", rated_month().alias("rated_month")
    )


def audit_deliveries(ratings: DataFrame) -> DataFrame:
    """Count total, incomplete, off-scale, late and resent rows per ``delivered_on``.

    Among duplicate rows, one from the earliest delivery is the original. Subtracting originals from
    the total gives the resent count without ranking potentially large groups of duplicates.
    """
    is_incomplete = expr(" OR ".join(f"{column} IS NULL" for column in RATING_COLUMNS))
    quality_counts = ratings.groupBy("delivered_on").agg(
        F.count("*").alias("row_count"),
        count_if(is_incomplete).alias("incomplete_rows"),
        count_if(~is_half_star()).alias("off_scale_rows"),
        count_if(is_late()).alias("late_rows"),
    )
    original_counts = (
        ratings.groupBy(*RATING_COLUMNS)
        .agg(F.min("delivered_on").alias("delivered_on"))
        .groupBy("delivered_on")
        .agg(F.count("*").alias("originals"))
    )
    return quality_counts.join(original_counts, "delivered_on", "left").selectExpr(
        "* EXCEPT (originals)", "row_count - coalesce(originals, 0) AS resent_rows"
    )


def build_user_profiles(ratings: DataFrame) -> DataFrame:
    """Compute each user's activity, mean rating and ``crowd_mean`` (the average of their films' mean ratings).

    A distinct count holds state for nearly every row in a task, so the partition count scales with the input.
    """
    num_partitions = task_count_for_rows(ratings.sparkSession, ratings.count())
    film_means = film_totals(ratings).selectExpr("movie_id", "mean_rating AS film_mean")
    valid_ratings = filter_valid_ratings(ratings).withColumn(
        "rated_on", epoch_to_utc_date(col("rated_epoch"))
    )
    # A shuffle hash join streams the rows of a skewed key, which a sort-merge join would have to sort.
    rating_stats = (
        lookup_join(valid_ratings, film_means.hint("shuffle_hash"), "movie_id")
        .repartition(num_partitions, "user_id", "movie_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("rating_count"),
            count_distinct("movie_id").alias("films"),
            avg("rating").alias("mean_rating"),
            avg("film_mean").alias("crowd_mean"),
        )
    )
    # A second distinct count in the same aggregate would make Spark triple the rows.
    activity_stats = (
        valid_ratings.repartition(num_partitions, "user_id", "rated_on")
        .groupBy("user_id")
        .agg(
            count_distinct("rated_on").alias("active_days"),
            F.max("rated_on").alias("last_day"),
        )
    )
    return rating_stats.join(activity_stats, "user_id")


def find_bursts(
    ratings: DataFrame, lookback_days: int = 28, factor: int = 5, min_ratings: int = 20
) -> DataFrame:
    """Find days when a film received at least ``min_ratings`` and over ``factor`` times its trailing daily mean.

    The window runs over one row per film and day, so partition size is bounded by the number of days.
    """
    daily_stats = (
        filter_timestamped_ratings(ratings)
        .groupBy("movie_id", epoch_to_utc_date(col("rated_epoch")).alias("rated_on"))
        .agg(F.count("*").alias("rating_count"), avg("rating").alias("mean_rating"))
    )
    lookback_window = (
        Window.partitionBy("movie_id")
        .orderBy(unix_date("rated_on"))
        .rangeBetween(-lookback_days, -1)
    )
    count = col("rating_count")
    prior_count = col("prior_count")
    return daily_stats.withColumn(
        "prior_count", zeroifnull(F.sum(count).over(lookback_window))
    ).filter((count >= min_ratings) & (count * lookback_days > prior_count * factor))
