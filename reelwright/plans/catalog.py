"""Parse raw catalog columns into typed rows, and incremental exports into change records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    when,
)

from reelwright.functions.conversions import convert
from reelwright.functions.times import epoch_to_utc_timestamp
from reelwright.operators.casting import (
    all_castable,
    cast_date,
    find_cast_failures,
    cast_lenient,
    cast_strict,
    to_flag,
)
from reelwright.operators.filters import keep_equal_and_drop
from reelwright.operators.ordering import dedup_first, add_next_value, rank_rows
from reelwright.operators.temporal import as_of_join
from reelwright.scratch import materialize
from reelwright.sources.schemas import CATALOG_COLUMNS

# A row is loaded only if its strict columns can be cast. Lenient columns become null if the cast fails.
STRICT_NUMBERS = {"budget": "bigint", "id": "bigint", "popularity": "double"}
STRICT_TYPES = STRICT_NUMBERS | {"release_date": "date"}
REQUIRED_COLUMNS = ("budget",)
LENIENT_TYPES = {
    "revenue": "double",
    "runtime": "double",
    "vote_average": "double",
    "vote_count": "bigint",
}

# Columns that hold lists such as [{'id': 18, 'name': 'Drama'}], and the regex for an entry's quoted name.
LIST_COLUMNS = (
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
    "belongs_to_collection",
)
_ENTRY_NAME_PATTERN = r"""(?s)'name': (['"])(.*?)\1"""

# Sort key for a film's versions: higher values are newer.
VERSION_COLUMNS = ("exported_at", "update_id")

# Attributes that change over time and need a point-in-time join to avoid look-ahead bias in rating analyses.
AS_OF_COLUMNS = (
    "title",
    "budget",
    "revenue",
    "popularity",
    "vote_average",
    "vote_count",
)


def filter_non_adult(catalog: DataFrame) -> DataFrame:
    """Keep rows flagged as non-adult. This also drops split-row fragments whose flag holds other text."""
    return keep_equal_and_drop(catalog, "adult", "False")


def clean_catalog(catalog: DataFrame, strict: bool = False) -> DataFrame:
    """Return typed non-adult rows, without deduplicating films.

    A row whose strict columns cannot be cast is dropped or, with ``strict``, fails the job that
    reads the column.
    """
    non_adult = to_flag(filter_non_adult(catalog), "video")
    if strict:
        return cast_lenient(
            cast_date(
                cast_strict(non_adult, STRICT_NUMBERS, REQUIRED_COLUMNS), "release_date"
            ),
            LENIENT_TYPES,
        )
    return cast_lenient(
        non_adult.filter(all_castable(STRICT_TYPES, REQUIRED_COLUMNS)),
        STRICT_TYPES | LENIENT_TYPES,
    )


def find_rejected_rows(catalog: DataFrame) -> DataFrame:
    """Return the raw non-adult rows that :func:`clean_catalog` rejects."""
    return filter_non_adult(catalog).filter(
        ~all_castable(STRICT_TYPES, REQUIRED_COLUMNS)
    )


def find_rejected_values(catalog: DataFrame) -> DataFrame:
    """Return each value that causes a row to be rejected: ``pos``, ``column_name``, ``raw_value``, ``reason``."""
    return find_cast_failures(
        filter_non_adult(catalog), STRICT_TYPES, REQUIRED_COLUMNS, ids=["pos"]
    )


def find_rejected_files(records: DataFrame) -> DataFrame:
    """Return the first rejected value per ``file_id``, ordering by column and then by ``record_no``."""
    failures = find_cast_failures(
        filter_non_adult(records),
        STRICT_TYPES,
        REQUIRED_COLUMNS,
        ids=["file_id", "record_no"],
    )
    column_order = array_position(lit(list(STRICT_TYPES)), col("column_name"))
    return dedup_first(failures, ["file_id"], [column_order, "record_no"])


def repair_split_rows(catalog: DataFrame) -> DataFrame:
    """Merge records split by a line break in the overview, returning ``pos``, ``tail_pos`` and the raw columns.

    The head fragment ends at the overview. Its tail is the next row, which starts with the rest of the
    overview and has the remaining values shifted left. Unmatched fragments are dropped. For intact
    records, only the positions are read and sorted.
    """
    overview_index = CATALOG_COLUMNS.index("overview")
    head_columns = CATALOG_COLUMNS[:overview_index]
    tail_columns = CATALOG_COLUMNS[overview_index + 1 :]
    shifted_columns = CATALOG_COLUMNS[1 : 1 + len(tail_columns)]
    unused_columns = CATALOG_COLUMNS[1 + len(tail_columns) :]
    heads = catalog.filter(
        f"adult IN ('True', 'False') AND coalesce({', '.join(tail_columns)}) IS NULL"
    )
    tails = catalog.filter(
        f"adult NOT IN ('True', 'False') AND coalesce({', '.join(unused_columns)}) IS NULL"
    )
    overview_expr = "concat(coalesce(overview, ''), '\\n', rest) AS overview"
    return (
        heads.select("pos", *head_columns, "overview")
        .join(add_next_value(catalog.select("pos"), "pos", ["pos"], "tail_pos"), "pos")
        .join(
            tails.select("pos", "adult", *shifted_columns).toDF(
                "tail_pos", "rest", *tail_columns
            ),
            "tail_pos",
        )
        .selectExpr("pos", "tail_pos", *head_columns, overview_expr, *tail_columns)
    )


def extract_entry_names(column: str) -> Column:
    """Extract the entry names, in order, from a value of one of ``LIST_COLUMNS``."""
    return regexp_extract_all(column, lit(_ENTRY_NAME_PATTERN), 2)


def explode_list_entries(films: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per list entry: ``keep``, ``column_name``, one-based ``entry_no`` and ``entry_name``."""
    unpivoted = films.unpivot(list(keep), list(LIST_COLUMNS), "column_name", "cell")
    entries = posexplode(extract_entry_names("cell")).alias("index", "entry_name")
    return unpivoted.select(*keep, "column_name", entries).selectExpr(
        *keep, "column_name", "index + 1 AS entry_no", "entry_name"
    )


def initial_versions(catalog: DataFrame) -> DataFrame:
    """Return the last clean row per ``id`` of a full export, as a baseline version older than any update."""
    latest = dedup_first(
        clean_catalog(catalog).filter("id IS NOT NULL"), ["id"], [desc("pos")]
    )
    return latest.selectExpr(
        "id",
        "bigint(NULL) AS update_id",
        "CAST(NULL AS timestamp_ntz) AS exported_at",
        "* EXCEPT (pos, id)",
        "false AS removed",
    )


def split_updates(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw updates into typed versions and rejected rows with a ``reason``.

    A film reclassified as adult is soft-deleted: its version is marked as ``removed``.
    """
    adult = col("adult")
    reason = (
        when(adult.isNull() | ~adult.isin("True", "False"), "corrupt_flag")
        .when(isnull(convert(col("id"), "bigint")), "no_id")
        .when(
            (adult == "False") & ~all_castable(STRICT_TYPES, REQUIRED_COLUMNS),
            "invalid_value",
        )
    )
    valid_updates = to_flag(updates.filter(isnull(reason)), "video")
    versions = cast_lenient(valid_updates, STRICT_TYPES | LENIENT_TYPES).selectExpr(
        "id", "* EXCEPT (id, adult)", "adult = 'True' AS removed"
    )
    return versions, updates.withColumn("reason", reason).filter("reason IS NOT NULL")


def filter_active_films(versions: DataFrame) -> DataFrame:
    """Filter out soft-deleted versions and drop the ``removed`` flag."""
    return versions.filter("NOT removed").drop("removed")


def build_version_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per film state, its ``version_no`` and its validity interval.

    ``versions`` holds at most one upsert or delete per ``id`` and ``exported_at``. Consecutive identical
    states are deduplicated. Only hashes of the states go through the sort, and a film with very many
    versions is still distributed across tasks.
    """
    value_columns = [
        name
        for name in versions.columns
        if name not in ("id", "removed", *VERSION_COLUMNS)
    ]
    # Adding zero normalizes -0.0 to 0.0; the two would otherwise serialize to different JSON.
    normalized_exprs = (
        f"{name} + 0" if dtype == "double" else name
        for name, dtype in versions.select(value_columns).dtypes
    )
    state_hash = f"if(removed, NULL, sha2(to_json(struct({', '.join(normalized_exprs)})), 256)) AS state"
    events = materialize(versions.selectExpr("id", *VERSION_COLUMNS, state_hash))
    changes = add_next_value(
        events, "state", [desc("exported_at")], "earlier", by=["id"]
    ).filter("NOT state <=> earlier")
    intervals = add_next_value(
        changes, "exported_at", ["exported_at"], "valid_to", by=["id"]
    ).filter("state IS NOT NULL")
    ranked = rank_rows(
        intervals.select("id", "exported_at", "valid_to"),
        ["exported_at"],
        "version_no",
        by=["id"],
    )
    join_key = struct("id", "exported_at").alias("event")
    return (
        ranked.select(join_key, "version_no", "valid_to")
        .join(versions.select(join_key, "*"), "event")
        .selectExpr(
            "id",
            "version_no",
            "update_id",
            "exported_at AS valid_from",
            "valid_to",
            *value_columns,
        )
        .withColumn("version_no", col("version_no").cast("int"))
    )


def ratings_as_of(
    ratings: DataFrame, history: DataFrame, columns: Sequence[str] = AS_OF_COLUMNS
) -> DataFrame:
    """Enrich each rating with a ``status`` and its film's ``version_no`` and ``columns`` as of the rating time.

    ``history`` is the result of :func:`build_version_history`. The film's values are null unless the status
    is ``matched``. The other statuses are ``no_time`` (no rating timestamp), ``unknown_film`` (not in the
    history) and ``not_listed`` (no version valid at that time).
    """
    rated_at = epoch_to_utc_timestamp(col("rated_epoch"))
    versions = history.select(
        col("id").alias("movie_id"), "version_no", "valid_from", "valid_to", *columns
    )
    status = (
        when(rated_at.isNull(), "no_time")
        .when(~col("is_known"), "unknown_film")
        .when(isnull("version"), "not_listed")
        .otherwise("matched")
    )
    version_fields = (f"version.{name}" for name in ("version_no", *columns))
    return as_of_join(ratings, versions, "movie_id", rated_at).select(
        *ratings.columns, status.alias("status"), *version_fields
    )
