"""Locations, formats and readers for the three raw film sources."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, raise_error, when

from reelwright.operators.records import FIELDS
from reelwright.sources import schemas
from reelwright.sources.csv_records import read_csv
from reelwright.sources.json_records import BAD_FILE, parse_records, read_json_records
from reelwright.sources.text_files import Files, file_position

INFOBOX_FORMATS = ("json", "jsonl", "parquet")
TABLE_FORMATS = ("csv", "parquet")


@dataclass(frozen=True)
class SourceLocations:
    """The file or folder path of each source. ``json`` is one array per file, ``jsonl`` one object per line."""

    infoboxes: str
    catalog: str
    ratings: str
    infobox_format: str = "json"
    catalog_format: str = "csv"
    ratings_format: str = "csv"

    def __post_init__(self) -> None:
        if self.infobox_format not in INFOBOX_FORMATS:
            raise ValueError(f"Infoboxes must come as one of {INFOBOX_FORMATS}.")
        if not {self.catalog_format, self.ratings_format} <= set(TABLE_FORMATS):
            raise ValueError(
                f"The catalog and the ratings must come as one of {TABLE_FORMATS}."
            )

    @classmethod
    def in_data_folder(cls, data_dir: str) -> "SourceLocations":
        """Return the locations of the Parquet source tables in ``data_dir``."""
        paths = (
            f"{data_dir}/{name}.parquet"
            for name in ("infoboxes", "film_catalog", "ratings")
        )
        return cls(*paths, "parquet", "parquet", "parquet")

    def read_infoboxes(self, spark: SparkSession) -> DataFrame:
        """Read infoboxes as a record frame with ``pos``. A malformed array file fails the job to avoid data loss."""
        if self.infobox_format == "json":
            parse_error = raise_error(
                format_string("%s is not one complete JSON array", "file_id")
            )
            return read_json_records(spark, self.infoboxes).select(
                format_string("%s#%019d", "file_id", "element_no").alias("pos"),
                when(col("status") == BAD_FILE, parse_error)
                .otherwise(col(FIELDS))
                .alias(FIELDS),
            )
        if self.infobox_format == "jsonl":
            raw_df = spark.read.text(self.infoboxes).select(file_position(), "value")
        else:
            raw_df = spark.read.schema(schemas.TABLES["infoboxes"]).parquet(
                self.infoboxes
            )
        return parse_records(raw_df.toDF("pos", "infobox"), "infobox").drop("infobox")

    def read_catalog(self, spark: SparkSession) -> DataFrame:
        """Read the film catalog as ``pos`` plus its string columns."""
        if self.catalog_format == "parquet":
            return spark.read.schema(schemas.TABLES["film_catalog"]).parquet(
                self.catalog
            )
        return read_csv(
            spark, self.catalog, schemas.CATALOG_EXPORT_SCHEMA, multi_line=True
        )

    def read_ratings(self, spark: SparkSession) -> DataFrame:
        """Read the four columns of the rating log."""
        if self.ratings_format == "parquet":
            return spark.read.schema(schemas.RATING_LOG_SCHEMA).parquet(self.ratings)
        raw_df = read_csv(spark, self.ratings, schemas.RATING_EXPORT_SCHEMA)
        return raw_df.drop("pos").toDF(*schemas.RATING_COLUMNS)


@dataclass(frozen=True)
class RawFiles:
    """Unparsed source data: scraped infobox files, catalog files and the numbered lines of rating files."""

    infoboxes: Files
    catalog: Files
    rating_lines: DataFrame
