"""Backfills of the streaming jobs: each replays a stored table into a new scratch warehouse."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from reelwright.jobs.updates import read_current_catalog, bootstrap_catalog
from reelwright.queries.inputs import read_movies, read_ratings
from reelwright.sinks.warehouse import FolderWarehouse, create_scratch_warehouse
from reelwright.sources.tables import read_table
from reelwright.streaming import films, ratings
from reelwright.streaming.progress import rows_per_batch
from reelwright.streaming.runner import Schedule, replay, replay_files


def _create_stream_context(spark: SparkSession) -> tuple[FolderWarehouse, Schedule]:
    warehouse = create_scratch_warehouse(spark)
    return warehouse, Schedule(checkpoint=f"{warehouse.root}/_progress")


def resume_ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating log after a CSV load is stopped, resumed from its checkpoint, and rerun with no new data."""
    warehouse, schedule = _create_stream_context(spark)
    stream = replay(read_ratings(spark, data_dir), file_format="csv")
    for run_schedule in (replace(schedule, max_batches=1), schedule, schedule):
        ratings.incremental_append(stream, warehouse, run_schedule)
    return warehouse.table(ratings.DELIVERED_RATINGS).read()


def stream_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's stored row count with its batch's progress metrics, across a stop and two restarts."""
    warehouse, schedule = _create_stream_context(spark)
    stream = replay_files(read_ratings(spark, data_dir), "delivered_on")
    for run_schedule in (replace(schedule, max_batches=1), schedule, schedule):
        ratings.append_with_progress(stream, warehouse, run_schedule)
    offsets = (
        f"bigint(get_json_object({name}, '$.logOffset')) AS {name}"
        for name in ("start_offset", "end_offset")
    )
    return rows_per_batch(
        warehouse, ratings.DELIVERED_RATINGS, ["delivered_on"]
    ).selectExpr(
        "delivered_on", "rows_loaded", "batch_no", "run_no", *offsets, "batch_rows"
    )


def stream_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings by film and half-star value, updating the counts with each micro-batch."""
    warehouse, schedule = _create_stream_context(spark)
    ratings.count_half_stars(replay(read_ratings(spark, data_dir)), warehouse, schedule)
    return ratings.rating_counts_table(warehouse).read()


def stream_distinct_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the rating log by dropping redelivered rows."""
    warehouse, schedule = _create_stream_context(spark)
    ratings.append_distinct(replay(read_ratings(spark, data_dir)), warehouse, schedule)
    return ratings.distinct_ratings_table(warehouse).read().drop("rated_month")


def stream_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rating count and mean, updating past days as late data arrives."""
    warehouse, schedule = _create_stream_context(spark)
    ratings.aggregate_by_day(replay(read_ratings(spark, data_dir)), warehouse, schedule)
    return ratings.daily_ratings_table(warehouse).read()


def stream_ratings_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count and mean by delivery and film language."""
    warehouse, schedule = _create_stream_context(spark)
    stream = replay(read_ratings(spark, data_dir))
    ratings.aggregate_by_language(
        stream, warehouse, schedule, read_movies(spark, data_dir)
    )
    return ratings.language_ratings_table(warehouse).read().drop("rating_sum")


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's ratings, starting a new session after more than 30 minutes of inactivity."""
    warehouse, schedule = _create_stream_context(spark)
    ratings.track_sessions(replay(read_ratings(spark, data_dir)), warehouse, schedule)
    sessions = ratings.sessions_table(warehouse).read()
    return sessions.select("user_id", "started_at", "ended_at", "row_count")


def stream_first_infoboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest typed record for each film from pages that arrive out of order."""
    warehouse, schedule = _create_stream_context(spark)
    pages = read_table(spark, data_dir, "infoboxes").sortWithinPartitions(
        xxhash64("pos")
    )
    films.keep_first_infoboxes(replay(pages), warehouse, schedule)
    return (
        films.first_infoboxes_table(warehouse)
        .read()
        .selectExpr("pos", "* EXCEPT (pos, url)")
    )


def stream_catalog_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed catalog after upserting the stream of later exports."""
    warehouse, schedule = _create_stream_context(spark)
    bootstrap_catalog(read_table(spark, data_dir, "film_catalog"), warehouse)
    update_stream = replay(read_table(spark, data_dir, "catalog_updates"))
    films.merge_catalog_update_stream(update_stream, warehouse, schedule)
    return read_current_catalog(warehouse)
