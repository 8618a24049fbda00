"""Ingest raw files: store parseable records and quarantine the rest with their original text.

Each job parses its input once and appends the results. Passing a ``label``, such as a delivery name,
makes the job idempotent. Files passed by path can be of any size, since each is read in parallel
by multiple tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import is_variant_null, lit, map_values, size

from reelwright.functions.cells import cell_type
from reelwright.operators.joins import lookup_join
from reelwright.operators.records import FIELDS
from reelwright.plans.catalog import clean_catalog, find_rejected_files
from reelwright.plans.infoboxes import string_field
from reelwright.scratch import cached, materialize
from reelwright.sinks.warehouse import FolderWarehouse, Warehouse
from reelwright.sources.csv_records import (
    STATUS_OK,
    parse_numeric_lines,
    read_csv_files,
    read_numbered_csv,
    split_csv_files,
)
from reelwright.sources.json_records import RECORD, read_json_records, split_json_arrays
from reelwright.sources.schemas import (
    CATALOG_COLUMNS,
    CATALOG_EXPORT_SCHEMA,
    RATING_COLUMNS,
    RATING_FIELDS,
)
from reelwright.sources.text_files import Files

INFOBOX_RECORDS = "infobox_records"
INFOBOX_FILE_QUARANTINE = "infobox_file_quarantine"
CATALOG_RECORDS = "catalog_records"
CATALOG_FILE_QUARANTINE = "catalog_file_quarantine"
RATING_RECORDS = "rating_records"
RATING_LINE_QUARANTINE = "rating_line_quarantine"
TYPED_CATALOG = "typed_catalog"
REFUSED_CATALOG_FILES = "refused_catalog_files"


def _store_elements(
    elements_df: DataFrame, warehouse: FolderWarehouse, label: str | None
) -> None:
    is_record = elements_df["status"] == RECORD
    warehouse.table(INFOBOX_RECORDS).append(
        elements_df.filter(is_record).select("file_id", "element_no", FIELDS), label
    )
    warehouse.table(INFOBOX_FILE_QUARANTINE).append(
        elements_df.filter(~is_record).drop(FIELDS), label
    )


def ingest_infobox_files(
    files: Files, warehouse: FolderWarehouse, label: str | None = None
) -> None:
    """Ingest objects from JSON array files, preserving their order, keys and value types."""
    if isinstance(files, str):
        _store_elements(read_json_records(warehouse.spark, files), warehouse, label)
    else:
        with cached(split_json_arrays(files)) as elements_df:
            _store_elements(elements_df, warehouse, label)


def get_scrape_outcomes(warehouse: FolderWarehouse) -> DataFrame:
    """Return the ingestion status of every scrape file and element, with a short profile of each stored record."""
    cells = map_values(FIELDS)
    records_df = warehouse.table(INFOBOX_RECORDS).read()
    profiles_df = records_df.select(
        "file_id",
        "element_no",
        lit(RECORD).alias("status"),
        size(cells).alias("key_count"),
        size(F.filter(cells, lambda cell: is_variant_null(cell))).alias("null_keys"),
        size(F.filter(cells, lambda cell: cell_type(cell) == "list")).alias(
            "list_keys"
        ),
        string_field("url"),
        string_field("title"),
    )
    quarantined_df = warehouse.table(INFOBOX_FILE_QUARANTINE).read().drop("source_text")
    return profiles_df.unionByName(quarantined_df, allowMissingColumns=True)


def ingest_catalog_export(
    path: str, warehouse: Warehouse, label: str | None = None
) -> None:
    """Ingest every record of a full export as text, in order. Records split across rows are kept for later repair."""
    records_df = read_numbered_csv(warehouse.spark, path, CATALOG_EXPORT_SCHEMA)
    warehouse.table(CATALOG_RECORDS).append(
        records_df.select("file_id", "record_no", "record.*"), label
    )


def _quarantine_malformed_records(
    files: Files, warehouse: Warehouse, label: str | None
) -> DataFrame:
    """Quarantine catalog CSV records with the wrong field count and return the rest."""
    if isinstance(files, str):
        records_df = materialize(
            read_csv_files(warehouse.spark, files, CATALOG_COLUMNS)
        )
    else:
        records_df = materialize(split_csv_files(files, CATALOG_COLUMNS))
    malformed_df = records_df.filter("NOT well_formed").drop("well_formed")
    warehouse.table(CATALOG_FILE_QUARANTINE).append(malformed_df, label)
    return records_df.filter("well_formed").drop("well_formed", "source_text")


def ingest_catalog_files(
    files: Files, warehouse: Warehouse, label: str | None = None
) -> None:
    """Ingest catalog CSV records as text, quarantining those with the wrong field count."""
    warehouse.table(CATALOG_RECORDS).append(
        _quarantine_malformed_records(files, warehouse, label), label
    )


def ingest_catalog_strict(
    files: Files, warehouse: Warehouse, label: str | None = None
) -> None:
    """Ingest each catalog CSV file as typed rows, or reject the whole file and record the invalid value.

    Malformed, split and adult records are filtered out first and never cause a file to be rejected.
    """
    records_df = _quarantine_malformed_records(files, warehouse, label)
    rejected_files_df = materialize(find_rejected_files(records_df))
    warehouse.table(REFUSED_CATALOG_FILES).append(rejected_files_df, label)
    accepted_df = lookup_join(records_df, rejected_files_df, "file_id", "anti")
    warehouse.table(TYPED_CATALOG).append(
        clean_catalog(accepted_df, strict=True), label
    )


def validate_rating_lines(
    lines: DataFrame, warehouse: Warehouse, label: str | None = None
) -> DataFrame:
    """Deduplicate redelivered rating CSV lines, quarantine invalid ones and return the rest as typed rows."""
    parsed_df = materialize(parse_numeric_lines(lines.distinct(), RATING_FIELDS))
    is_valid = parsed_df["status"] == STATUS_OK
    warehouse.table(RATING_LINE_QUARANTINE).append(
        parsed_df.filter(~is_valid).drop(*RATING_COLUMNS), label
    )
    return parsed_df.filter(is_valid).select("file_id", "line_no", *RATING_COLUMNS)


def ingest_rating_lines(
    lines: DataFrame, warehouse: Warehouse, label: str | None = None
) -> None:
    """Ingest valid rating CSV lines as typed rows, deduplicating redelivered lines."""
    warehouse.table(RATING_RECORDS).append(
        validate_rating_lines(lines, warehouse, label), label
    )
