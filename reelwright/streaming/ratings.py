"""Incrementally update tables from a stream of ratings."""

from collections.abc import Collection
from datetime import date
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, isnotnull, lit

from reelwright.functions.times import epoch_to_utc_date, epoch_to_utc_timestamp
from reelwright.jobs.load import MOVIES
from reelwright.operators.joins import lookup_join, prefilter_by_keys
from reelwright.operators.sessions import aggregate_event_spans, merge_sessions
from reelwright.plans.ratings import (
    half_star_counts,
    is_late,
    is_on_scale,
    has_valid_timestamp,
    rated_month,
)
from reelwright.scratch import materialize
from reelwright.sinks.folders import DELETED_COLUMN, FolderTable, KeyedTable
from reelwright.sinks.merges import merge_aggregates
from reelwright.sinks.warehouse import FolderWarehouse, Warehouse, write_append
from reelwright.sources.schemas import RATING_COLUMNS
from reelwright.streaming.progress import ProgressLog
from reelwright.streaming.runner import Schedule, run_aggregate, run_batches

DELIVERED_RATINGS = "delivered_ratings"
SESSION_GAP_SECONDS = 1_800

_LATE_MONTH_RATIO = 4


def rating_counts_table(warehouse: FolderWarehouse) -> KeyedTable:
    """Return the table of each film's rating counts per half star."""
    return warehouse.keyed_table("rating_counts", ["movie_id"])


def daily_ratings_table(warehouse: FolderWarehouse) -> KeyedTable:
    """Return the table of rating count, mean and late-arrival count per event date."""
    return warehouse.keyed_table("daily_ratings", ["rated_on"])


def language_ratings_table(warehouse: FolderWarehouse) -> KeyedTable:
    """Return the table of rating count, sum and mean per delivery date and film language."""
    return warehouse.keyed_table(
        "language_ratings", ["delivered_on", "known_film", "original_language"]
    )


def distinct_ratings_table(warehouse: FolderWarehouse) -> FolderTable:
    """Return the deduplicated rating log table, which includes each row's ``rated_month``."""
    return warehouse.table("distinct_ratings")


def sessions_table(warehouse: FolderWarehouse) -> KeyedTable:
    """Return the table of user sessions, with start and end as both epoch seconds and timestamps."""
    return warehouse.keyed_table("rating_sessions", ["user_id", "first_epoch"])


def incremental_append(
    stream: DataFrame,
    warehouse: Warehouse,
    schedule: Schedule,
    table: str = DELIVERED_RATINGS,
) -> None:
    """Append each micro-batch exactly once, recording its row count and duration in the audit table."""
    run_batches(
        stream,
        lambda batch_df, label: write_append(batch_df, warehouse, table, label),
        schedule,
    )


def append_with_progress(
    stream: DataFrame,
    warehouse: FolderWarehouse,
    schedule: Schedule,
    table: str = DELIVERED_RATINGS,
) -> None:
    """Append each micro-batch exactly once, recording its streaming metrics in the progress table."""
    target = warehouse.table(table)
    progress_log = ProgressLog(warehouse, schedule.checkpoint)
    if not target.exists():
        target.append(warehouse.spark.createDataFrame([], stream.schema).limit(0))

    def write_batch(batch_df: DataFrame, label: str) -> None:
        # Spark reports only the rows that are read, so scan the batch even if it was already written.
        progress_log.enter(
            label,
            (
                batch_df.count()
                if target.has_label(label)
                else target.append(batch_df, label)
            ),
        )

    run_batches(stream, write_batch, schedule, "append", progress_log.report)


def count_half_stars(
    stream: DataFrame, warehouse: FolderWarehouse, schedule: Schedule
) -> None:
    """Upsert the half-star counts of the films affected by each micro-batch."""
    run_aggregate(half_star_counts(stream), rating_counts_table(warehouse), schedule)


def aggregate_by_day(
    stream: DataFrame, warehouse: FolderWarehouse, schedule: Schedule
) -> None:
    """Upsert the daily aggregates affected by each micro-batch, however late its ratings arrive."""
    daily_stats = (
        stream.filter(is_on_scale() & has_valid_timestamp())
        .groupBy(epoch_to_utc_date(col("rated_epoch")).alias("rated_on"))
        .agg(
            count("*").alias("rating_count"),
            avg("rating").alias("mean_rating"),
            count_if(is_late()).alias("late_count"),
        )
    )
    run_aggregate(daily_stats, daily_ratings_table(warehouse), schedule)


def aggregate_by_language(
    stream: DataFrame,
    warehouse: FolderWarehouse,
    schedule: Schedule,
    movies: DataFrame | None = None,
) -> None:
    """Merge each micro-batch into the rating totals per delivery date and film language.

    Films are looked up in ``movies``, which defaults to the warehouse's film table as of each batch.
    Each batch is pre-aggregated to one row per film and delivery date before the join.
    """
    table = language_ratings_table(warehouse)
    film_table = warehouse.table(MOVIES)

    @lru_cache(maxsize=1)
    def load_language_lookup(version: int) -> DataFrame:
        films = film_table.read() if movies is None else movies
        return materialize(
            films.groupBy(col("kaggle_id").alias("movie_id")).agg(
                F.min("original_language").alias("original_language"),
                lit(True).alias("known_film"),
            )
        )

    def combine_totals(totals: DataFrame) -> DataFrame:
        return totals.groupBy(*table.keys).agg(
            F.sum("rating_count").alias("rating_count"),
            F.sum("rating_sum").alias("rating_sum"),
            expr("sum(rating_sum) / sum(rating_count) AS mean_rating"),
        )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        film_totals = (
            batch_df.filter(isnotnull("user_id") & is_on_scale())
            .groupBy("delivered_on", "movie_id")
            .agg(count("*").alias("rating_count"), F.sum("rating").alias("rating_sum"))
        )
        languages = load_language_lookup(film_table.version())
        enriched = lookup_join(film_totals, languages, "movie_id", "left").fillna(
            False, ["known_film"]
        )
        merge_aggregates(table, enriched, combine_totals, label)

    run_batches(stream, write_batch, schedule)


def _count_rows_by_month(ratings: DataFrame) -> dict[date | None, int]:
    return dict(ratings.groupBy("rated_month").count().collect())


def _in_months(months: Collection[date | None]) -> Column:
    month_col = col("rated_month")
    return month_col.isin([month for month in months if month]) | (
        month_col.isNull() & (None in months)
    )


def filter_new_ratings(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``batch_df`` that are not in ``existing_df``. Both need ``rated_month``.

    Duplicates share a timestamp, so only existing rows from the batch's months are read. Months with far
    more existing rows than late arrivals are prefiltered to likely duplicates before the shuffle, so the
    shuffle scales with the batch size rather than the size of the log.
    """
    batch_counts = _count_rows_by_month(batch_df)
    existing_counts = _count_rows_by_month(existing_df.filter(_in_months(batch_counts)))
    late_months = {
        month
        for month, row_count in existing_counts.items()
        if row_count > _LATE_MONTH_RATIO * batch_counts[month]
    }
    prefiltered = prefilter_by_keys(
        existing_df.filter(_in_months(late_months)),
        batch_df.filter(_in_months(late_months)),
        RATING_COLUMNS,
    )
    candidates = existing_df.filter(
        _in_months(existing_counts.keys() - late_months)
    ).unionByName(prefiltered)
    is_duplicate = [expr(f"new.{column} <=> old.{column}") for column in RATING_COLUMNS]
    return (
        batch_df.distinct()
        .alias("new")
        .join(candidates.alias("old"), is_duplicate, "anti")
    )


def append_distinct(
    stream: DataFrame, warehouse: FolderWarehouse, schedule: Schedule
) -> None:
    """Append only new ratings, deduplicating across all deliveries.

    Files are sorted by month so that Parquet reads can skip the months absent from a later batch.
    """
    table = distinct_ratings_table(warehouse)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        ratings = batch_df.select(*RATING_COLUMNS, rated_month().alias("rated_month"))
        new_ratings = (
            filter_new_ratings(ratings, table.read())
            if table.exists()
            else ratings.distinct()
        )
        table.append(new_ratings.sortWithinPartitions("rated_month"), label)

    run_batches(stream, write_batch, schedule)


def track_sessions(
    stream: DataFrame,
    warehouse: FolderWarehouse,
    schedule: Schedule,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> None:
    """Update sessions for the users in each micro-batch. A late event may extend or merge existing sessions."""
    table = sessions_table(warehouse)
    timestamp_cols = {
        "started_at": epoch_to_utc_timestamp(col("first_epoch")),
        "ended_at": epoch_to_utc_timestamp(col("last_epoch")),
    }

    def write_batch(batch_df: DataFrame, label: str) -> None:
        events = batch_df.filter(isnotnull("user_id") & has_valid_timestamp())
        spans = aggregate_event_spans(events, "user_id", "rated_epoch", gap_seconds)
        existing_sessions = spans.limit(0)
        if table.exists():
            users = events.select("user_id").distinct()
            existing_sessions = lookup_join(
                table.read(), users, "user_id", "semi"
            ).select(*spans.columns)
        changes = merge_sessions(existing_sessions, spans, "user_id", gap_seconds)
        table.upsert(
            changes.withColumnRenamed("absorbed", DELETED_COLUMN).withColumns(
                timestamp_cols
            ),
            label,
        )

    run_batches(stream, write_batch, schedule)
