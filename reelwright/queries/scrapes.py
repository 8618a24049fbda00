"""Clean and profile the scraped infoboxes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, broadcast, col, explode, size

from reelwright.functions.cells import (
    cell_items,
    cell_text,
    cell_type,
    flatten_cell_text,
)
from reelwright.functions.money import MONEY_PATTERNS
from reelwright.operators import profile, text
from reelwright.operators.filters import filter_non_string, filter_not_null
from reelwright.operators.ordering import head, slice_rows, tail
from reelwright.operators.records import (
    FIELDS,
    cells_to_text,
    explode_fields,
    field,
    filter_by_keys,
    records_to_table,
)
from reelwright.plans import infoboxes, scrape_quality, synonyms
from reelwright.plans.infoboxes import SYNONYMS, extract_standard_cells, string_field
from reelwright.queries.inputs import read_films, read_first_films, read_records
from reelwright.scratch import materialize
from reelwright.sources.json_records import split_json_arrays
from reelwright.sources.tables import read_table


def clean_infoboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per film, taken from its earliest page."""
    return read_films(spark, data_dir)


def film_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film pages with their IMDb id and a flag marking each film's first page."""
    films = infoboxes.filter_film_pages(read_records(spark, data_dir))
    return infoboxes.mark_first(films.select("pos", "imdb_id", string_field("url")))


def merged_infobox_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per page and field after merging synonym keys."""
    cells = explode_fields(
        infoboxes.standardize_keys(read_records(spark, data_dir)), "pos"
    )
    return cells_to_text(cells).toDF("pos", "field", "field_value")


def alternate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's foreign and alternate titles, with the title count per page."""
    titles = infoboxes.nest_alternate_titles(read_records(spark, data_dir)).select(
        "pos",
        explode("alt_titles").alias("title_key", "alt_title"),
        size("alt_titles").alias("title_count"),
    )
    return cells_to_text(titles)


def normalize_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page's box office and budget into dollar amounts."""
    cells = records_to_table(read_records(spark, data_dir), ["Box office", "Budget"])
    with_box_office = text.normalize_money(cells, "Box office", into="box_office")
    return text.normalize_money(
        with_box_office, "Budget", into="budget", citations=True
    )


def normalize_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page's release date and report the detected date format."""
    cells = extract_standard_cells(
        read_records(spark, data_dir), {"Release date": "release_date"}
    )
    return text.normalize_dates(cells, "release_date", form_into="date_form")


def normalize_running_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each page's running time into minutes."""
    cells = extract_standard_cells(
        read_records(spark, data_dir), {"Running time": "running_time"}
    )
    return text.normalize_duration(cells, "running_time")


def infobox_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a wide table with one row per page and one text column per observed key."""
    return cells_to_text(records_to_table(read_records(spark, data_dir)))


def dense_film_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per film with every field, known or not, that is populated for more than 10% of films."""
    table, _ = infoboxes.build_dense_film_table(read_records(spark, data_dir))
    return table


def infobox_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw key's page count, film count and value types."""
    return scrape_quality.key_profile(read_records(spark, data_dir))


def infobox_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each raw key's frequency between the initial scrape and the later files."""
    later_records = split_json_arrays(read_table(spark, data_dir, "infobox_files"))
    return scrape_quality.key_drift(read_records(spark, data_dir), later_records)


def infobox_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films per country, distributor and language value, treating lists and strings as distinct."""
    keys = ["Country", "Distributor", "Language"]
    table = records_to_table(
        read_first_films(spark, data_dir).select(FIELDS), keys, SYNONYMS
    )
    counts = profile.mixed_value_counts(
        table.unpivot([], keys, "field", "cell"), "cell", ["field"]
    )
    return counts.toDF("field", "json_value", "films")


def pattern_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the films' monetary amounts and running times that match each known format."""
    formats = scrape_quality.KNOWN_FORMS
    cells = records_to_table(read_first_films(spark, data_dir), list(formats), SYNONYMS)
    coverage = profile.pattern_coverage(
        text.flatten_text(cells, list(formats)), formats
    )
    return coverage.withColumnRenamed("column_name", "field")


def money_parse_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each box office value through every parsing step, to help debug the parsed amount."""
    cells = records_to_table(read_records(spark, data_dir), ["Box office"]).toDF(
        "pos", "flat_text"
    )
    return (
        text.flatten_text(filter_not_null(cells, "flat_text"), ["flat_text"])
        .transform(
            text.flag_patterns,
            "flat_text",
            {f"has_{n}": p for n, p in MONEY_PATTERNS.items()},
        )
        .selectExpr("*", "flat_text AS amount_text", "flat_text AS box_office")
        .transform(text.collapse_ranges, "amount_text")
        .transform(
            text.extract_forms, "amount_text", MONEY_PATTERNS.values(), ignore_case=True
        )
        .transform(text.normalize_money, "box_office")
    )


def unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the films' amounts and running times that match no known format, to show gaps in the parsing rules."""
    return scrape_quality.find_unparsed_texts(read_first_films(spark, data_dir))


def discover_written_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most frequent unparsed money, date and duration formats, to prioritize new parsing rules."""
    return scrape_quality.rank_unparsed_formats(
        materialize(read_first_films(spark, data_dir).select("pos", FIELDS))
    )


def suggest_key_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw keys that are likely synonyms of a more frequent key, using film records from all scrapes."""
    later_records = split_json_arrays(read_table(spark, data_dir, "infobox_files"))
    records = (
        read_records(spark, data_dir).select(FIELDS).union(later_records.select(FIELDS))
    )
    return synonyms.infer_key_synonyms(
        filter_by_keys(records, **infoboxes.FILM_KEY_FILTER)
    )


def non_string_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box office and budget cells that contain a list or a number, with their flattened text."""
    cells = explode_fields(read_records(spark, data_dir), "pos")
    cell = col("cell")
    return filter_non_string(
        cells.filter("key IN ('Box office', 'Budget')"), "cell"
    ).select(
        "pos",
        col("key").alias("field"),
        cell_type(cell).alias("value_type"),
        array_size(cell_items(cell)).alias("item_count"),
        flatten_cell_text(cell).alias("flat_text"),
    )


def records_with_field(
    spark: SparkSession, data_dir: str, key: str = "Arabic"
) -> DataFrame:
    """Return the pages with a non-null value for ``key``, to help interpret a rare field."""
    value = cell_text(field(key)).alias("field_value")
    pages = read_records(spark, data_dir).select("pos", string_field("url"), value)
    return filter_not_null(pages, "field_value")


def preview_records(
    spark: SparkSession, data_dir: str, rows: int = 5, middle_from: int = 3600
) -> DataFrame:
    """Return a few raw pages from the start, middle and end of the scrape."""
    pages = read_table(spark, data_dir, "infoboxes")
    positions = pages.select("pos")
    preview_positions = (
        head(positions, "pos", rows)
        .selectExpr("'head' AS section", "*")
        .union(
            slice_rows(positions, "pos", middle_from, middle_from + rows).selectExpr(
                "'middle'", "*"
            )
        )
        .union(tail(positions, "pos", rows).selectExpr("'tail'", "*"))
    )
    # Rank only the positions, then broadcast join the selection (at most 3 * `rows`) to fetch the page text.
    return pages.join(broadcast(preview_positions), "pos").select(
        "section", "row_no", "pos", "infobox"
    )


def duplicate_infobox_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data lost from each duplicate film page when deduplication keeps only the first."""
    return scrape_quality.find_duplicate_conflicts(read_records(spark, data_dir))
