"""Trial runs of the load and ingest jobs. Each writes to a new scratch warehouse and reads the result back."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelwright.jobs import ingest, load
from reelwright.plans.catalog import STRICT_TYPES
from reelwright.plans.movies import movies_with_ratings
from reelwright.queries.inputs import read_ratings, read_records
from reelwright.sinks.warehouse import load_metrics as read_audit
from reelwright.sinks.warehouse import load_progress, create_scratch_warehouse
from reelwright.sources.csv_records import STATUS_OK
from reelwright.sources.locations import RawFiles, SourceLocations
from reelwright.sources.schemas import CATALOG_COLUMNS, RATING_COLUMNS
from reelwright.sources.tables import read_table


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load twice and report counts for both tables after each run. Only the ratings should grow."""
    warehouse = create_scratch_warehouse(spark)
    table_stats = []
    for run_no in (1, 2):
        load.load_warehouse(
            spark, SourceLocations.in_data_folder(data_dir), warehouse.root
        )
        for name, film_id_col in (
            (load.MOVIES, "kaggle_id"),
            (load.RATINGS, "movie_id"),
        ):
            stored = warehouse.table(name).read()
            non_null_count_expr = " + ".join(
                f"int({column} IS NOT NULL)" for column in stored.columns
            )
            table_stats.append(
                stored.selectExpr(
                    f"{run_no} AS run_no",
                    f"'{name}' AS table_name",
                    "count(1) AS row_count",
                    f"count(DISTINCT {film_id_col}) AS film_ids",
                    f"coalesce(sum({non_null_count_expr}), 0) AS filled_cells",
                )
            )
    return reduce(DataFrame.union, table_stats)


def files_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse from only the raw scrape, catalog and rating files, and return films with rating counts."""
    warehouse = create_scratch_warehouse(spark)
    tables = (
        read_table(spark, data_dir, name)
        for name in ("infobox_files", "catalog_files", "rating_lines")
    )
    load.load_raw_files(RawFiles(*tables), warehouse)
    return movies_with_ratings(
        warehouse.table(load.MOVIES).read(), warehouse.table(load.RATINGS).read()
    )


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full load once and return its audit metrics, excluding timings."""
    warehouse = create_scratch_warehouse(spark)
    load.load_warehouse(spark, SourceLocations.in_data_folder(data_dir), warehouse.root)
    return read_audit(warehouse).select("table_name", "action", "rows_loaded")


def build_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, join and reconcile both sources, and return the stored 31-column film table."""
    warehouse = create_scratch_warehouse(spark)
    catalog = read_table(spark, data_dir, "film_catalog")
    load.load_movies(read_records(spark, data_dir), catalog, warehouse)
    return warehouse.table(load.MOVIES).read()


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed catalog without adult or split rows. Rows that fail validation are quarantined."""
    validated = load.validate_catalog(
        read_table(spark, data_dir, "film_catalog"), create_scratch_warehouse(spark)
    )
    return validated.selectExpr("pos", "id", "* EXCEPT (pos, id)")


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full rating log unchanged in a single append and return the stored table."""
    warehouse = create_scratch_warehouse(spark)
    load.load_ratings(read_ratings(spark, data_dir), warehouse)
    return warehouse.table(load.RATINGS).read()


def ratings_load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating log in batches by delivery and return each batch's row range."""
    warehouse = create_scratch_warehouse(spark)
    load.load_rating_batches(read_ratings(spark, data_dir), warehouse)
    return load_progress(warehouse).selectExpr(
        "batch_no", "date(source) AS delivered_on", "rows_loaded", "from_row", "to_row"
    )


def ratings_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating log with UTC timestamps, partitioned by month, and return the stored table."""
    warehouse = create_scratch_warehouse(spark)
    load.load_monthly_ratings(read_ratings(spark, data_dir), warehouse)
    return load.monthly_ratings_table(warehouse).read()


def infobox_column_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each infobox field's null frequency across films and whether it was kept in the stored table."""
    warehouse = create_scratch_warehouse(spark)
    load.load_dense_infoboxes(read_records(spark, data_dir), warehouse)
    return warehouse.table(load.INFOBOX_COLUMNS).read()


def read_infobox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion outcome of each element in the scrape files, with a short profile of every record."""
    warehouse = create_scratch_warehouse(spark)
    ingest.ingest_infobox_files(read_table(spark, data_dir, "infobox_files"), warehouse)
    return ingest.get_scrape_outcomes(warehouse)


def read_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the catalog CSV files, mapping columns by header name, and return stored and quarantined records."""
    warehouse = create_scratch_warehouse(spark)
    ingest.ingest_catalog_files(read_table(spark, data_dir, "catalog_files"), warehouse)
    stored, quarantined = (
        warehouse.table(name)
        .read()
        .selectExpr("file_id", "record_no", flag_expr, *CATALOG_COLUMNS)
        for name, flag_expr in (
            (ingest.CATALOG_RECORDS, "true AS well_formed"),
            (ingest.CATALOG_FILE_QUARANTINE, "false AS well_formed"),
        )
    )
    return stored.union(quarantined)


def strict_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records from error-free catalog files and the failure reason for each rejected file."""
    warehouse = create_scratch_warehouse(spark)
    ingest.ingest_catalog_strict(
        read_table(spark, data_dir, "catalog_files"), warehouse
    )
    stored, failures = (
        warehouse.table(name).read()
        for name in (ingest.TYPED_CATALOG, ingest.REFUSED_CATALOG_FILES)
    )
    loaded = stored.selectExpr(
        "file_id", "record_no", "'loaded' AS status", *STRICT_TYPES
    )
    rejected = failures.selectExpr(
        "file_id",
        "record_no",
        "'refused' AS status",
        "column_name AS failed_column",
        "raw_value",
    )
    return loaded.unionByName(rejected, allowMissingColumns=True)


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line of the rating CSV files, with typed values if stored or the reason if quarantined."""
    warehouse = create_scratch_warehouse(spark)
    ingest.ingest_rating_lines(read_table(spark, data_dir, "rating_lines"), warehouse)
    records = warehouse.table(ingest.RATING_RECORDS).read()
    stored = records.select(
        "file_id", "line_no", lit(STATUS_OK).alias("status"), *RATING_COLUMNS
    )
    quarantined = (
        warehouse.table(ingest.RATING_LINE_QUARANTINE).read().drop("line_text")
    )
    return stored.unionByName(quarantined, allowMissingColumns=True)
