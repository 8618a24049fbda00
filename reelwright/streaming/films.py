"""Incrementally update the film sources from streams of scraped pages and catalog updates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from reelwright.jobs.updates import apply_catalog_feed
from reelwright.operators.ordering import dedup_and_sum
from reelwright.operators.records import FIELDS
from reelwright.plans.infoboxes import filter_film_pages, summarize_records
from reelwright.scratch import cached
from reelwright.sinks.folders import KeyedTable
from reelwright.sinks.merges import merge_aggregates
from reelwright.sinks.warehouse import FolderWarehouse
from reelwright.sources.json_records import parse_records
from reelwright.streaming.runner import Schedule, run_batches

INFOBOX_QUARANTINE = "infobox_quarantine"


def first_infoboxes_table(warehouse: FolderWarehouse) -> KeyedTable:
    """Return the table of each film's earliest typed record and its ``records_seen`` count."""
    return warehouse.keyed_table("first_infoboxes", ["imdb_id"])


def _deduplicate_films(films: DataFrame) -> DataFrame:
    return dedup_and_sum(films, ["imdb_id"], "pos", "records_seen")


def keep_first_infoboxes(
    stream: DataFrame, warehouse: FolderWarehouse, schedule: Schedule
) -> None:
    """Store each film's record with the smallest ``pos``, and quarantine malformed pages."""
    table = first_infoboxes_table(warehouse)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with cached(parse_records(batch_df, "infobox")) as records:
            malformed = records.filter(isnull(FIELDS)).drop(FIELDS)
            warehouse.table(INFOBOX_QUARANTINE).append(malformed, label)
            films = summarize_records(filter_film_pages(records), ["imdb_id", "pos"])
            merge_aggregates(
                table,
                films.withColumn("records_seen", lit(1)),
                _deduplicate_films,
                label,
            )

    run_batches(stream, write_batch, schedule)


def merge_catalog_update_stream(
    stream: DataFrame, warehouse: FolderWarehouse, schedule: Schedule
) -> None:
    """Merge each micro-batch of raw updates into the catalog and film tables, using the batch job's rules."""
    run_batches(
        stream,
        lambda batch_df, label: apply_catalog_feed(batch_df, warehouse, label),
        schedule,
    )
