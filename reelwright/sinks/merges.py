"""Merge strategies for keyed tables. Each strategy writes only the keys that change.

Existing rows are always filtered with a semi join first. Spark can broadcast a small batch for that
join and scan the table without shuffling it.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, struct

from reelwright.operators.ordering import dedup_first
from reelwright.scratch import cached
from reelwright.sinks.folders import KeyedTable


def _find_existing_rows(
    table: KeyedTable, source_df: DataFrame, *conditions: Column
) -> DataFrame:
    """Return the table rows (alias ``old``) matching ``source_df`` (alias ``new``) on key and ``conditions``."""
    join_conditions = [*table.same_key("old", "new"), *conditions]
    return (
        table.read().alias("old").join(source_df.alias("new"), join_conditions, "semi")
    )


def _exclude_existing_rows(
    table: KeyedTable, source_df: DataFrame, *conditions: Column
) -> DataFrame:
    if not table.exists():
        return source_df
    existing_df = _find_existing_rows(table, source_df, *conditions).alias("old")
    return source_df.alias("new").join(
        existing_df, table.same_key("new", "old"), "anti"
    )


def insert_missing(
    table: KeyedTable, source_df: DataFrame, label: str | None = None
) -> None:
    """Insert rows whose key is not yet in the table. ``source_df`` must be unique by key."""
    table.upsert(_exclude_existing_rows(table, source_df), label)


def upsert_newer(
    table: KeyedTable,
    source_df: DataFrame,
    version_columns: Sequence[str],
    label: str | None = None,
) -> None:
    """Upsert the latest row per key, unless the existing row has the same or a newer version.

    Stale and duplicate rows therefore have no effect. A null version is older than any other.
    """
    latest_df = dedup_first(
        source_df, table.keys, [desc(column) for column in version_columns]
    )
    old, new = (
        struct(*(f"{alias}.{column}" for column in version_columns))
        for alias in ("old", "new")
    )
    table.upsert(_exclude_existing_rows(table, latest_df, old >= new), label)


def merge_aggregates(
    table: KeyedTable,
    source_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    label: str | None = None,
) -> None:
    """Merge ``source_df`` into the existing aggregates with the same keys.

    ``aggregate`` reduces rows with the table's schema to one per key, for example by summing counts.
    Merging the same rows twice would double-count them, so a retry must reuse its ``label``.
    """
    if not table.exists():
        table.upsert(aggregate(source_df), label)
        return
    with cached(aggregate(source_df)) as batch_df:
        table.upsert(
            aggregate(_find_existing_rows(table, batch_df).unionByName(batch_df)), label
        )
