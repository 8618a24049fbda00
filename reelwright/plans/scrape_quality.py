"""Profile the scraped records and report the data that cleaning would discard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, transform_values

from reelwright.functions.cells import cell_text, cell_type
from reelwright.functions.dates import DATE_PATTERNS, MONTHS
from reelwright.functions.durations import MINUTE_PATTERNS
from reelwright.functions.money import MONEY_PATTERNS
from reelwright.functions.patterns import extract_first_match
from reelwright.operators.filters import filter_unmatched
from reelwright.operators.joins import lookup_join
from reelwright.operators.records import FIELDS, explode_fields, has_keys
from reelwright.operators.shapes import profile_formats
from reelwright.operators.text import (
    collapse_ranges,
    flatten_text,
    normalize_dates,
    strip_citations,
)
from reelwright.plans.infoboxes import (
    FILM_KEY_FILTER,
    LINK_KEY,
    explode_non_null_cells,
    filter_film_pages,
    standardize_keys,
    string_field,
)
from reelwright.scratch import materialize, materialize_with_metrics

# The expected formats of each free-text field.
KNOWN_FORMS = {
    "Box office": MONEY_PATTERNS,
    "Budget": MONEY_PATTERNS,
    "Running time": MINUTE_PATTERNS,
}

# Matches an IMDb title ID without truncating it.
FULL_TITLE_ID_PATTERN = r"tt\d{7,}"


def key_profile(records: DataFrame) -> DataFrame:
    """Count the records, film records and values of each type per ``key_name``."""
    flagged = records.withColumn("is_film", has_keys(**FILM_KEY_FILTER))
    cells = explode_fields(flagged, "is_film").withColumn(
        "kind", cell_type(col("cell"))
    )
    return cells.groupBy(col("key").alias("key_name")).agg(
        count("*").alias("records"),
        count_if("is_film").alias("in_films"),
        expr("count_if(kind = 'string') AS string_values"),
        expr("count_if(kind = 'list') AS list_values"),
        expr("count_if(kind = 'null') AS null_values"),
        expr("count_if(kind IN ('number', 'other')) AS other_values"),
    )


def key_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Report schema drift per ``key_name``: its count and share in each input, and its ``status``."""
    combined = old.selectExpr(FIELDS, "false AS is_new").union(
        new.selectExpr(FIELDS, "true AS is_new")
    )
    # Append a null sentinel key to every parsed record, so its count gives the total number of records.
    keys = combined.selectExpr(
        "is_new", f"explode(array_append(map_keys({FIELDS}), NULL)) AS key_name"
    )
    counts, totals = materialize_with_metrics(
        keys.groupBy("key_name").agg(
            expr("count_if(NOT is_new) AS old_records"),
            expr("count_if(is_new) AS new_records"),
        ),
        old=expr("coalesce(max(old_records), 0)"),
        new=expr("coalesce(max(new_records), 0)"),
    )
    return counts.filter("key_name IS NOT NULL").selectExpr(
        "*",
        f"try_divide(old_records, {totals['old']}) AS old_share",
        f"try_divide(new_records, {totals['new']}) AS new_share",
        "CASE 0 WHEN old_records THEN 'added' WHEN new_records THEN 'vanished' ELSE 'shared' END"
        " AS status",
    )


def find_unparsed_texts(records: DataFrame) -> DataFrame:
    """Find distinct values that match no known format after cleaning, with their field, count and first position.

    Values are grouped first, so the patterns run once per distinct value.
    """
    texts = materialize(
        flatten_text(
            explode_non_null_cells(records, list(KNOWN_FORMS), keep="pos"), ["cell"]
        )
        .groupBy("field", col("cell").alias("flat_text"))
        .agg(count("*").alias("records"), F.min("pos").alias("first_pos"))
    ).withColumn("cleaned", col("flat_text"))
    revenues = texts.filter("field = 'Box office'").transform(
        collapse_ranges, "cleaned"
    )
    budgets = texts.filter("field = 'Budget'").transform(collapse_ranges, "cleaned")
    amounts = revenues.union(strip_citations(budgets, "cleaned"))
    durations = texts.filter("field = 'Running time'")
    return (
        filter_unmatched(amounts, "cleaned", MONEY_PATTERNS.values())
        .union(filter_unmatched(durations, "cleaned", [MINUTE_PATTERNS["loose"]]))
        .drop("cleaned")
    )


def _find_misparsed_dates(records: DataFrame) -> DataFrame:
    """Like :func:`find_unparsed_texts`, for release dates that fail to parse or yield only a year from longer text."""
    cells = explode_non_null_cells(records, ["Release date"], keep="pos").withColumn(
        "flat_text", col("cell")
    )
    return (
        normalize_dates(
            flatten_text(cells, ["flat_text"]), "cell", into="day", form_into="form"
        )
        .filter(
            f"day IS NULL OR (form = {len(DATE_PATTERNS)} AND length(flat_text) > 4)"
        )
        .groupBy("field", "flat_text")
        .agg(count("*").alias("records"), F.min("pos").alias("first_pos"))
    )


def rank_unparsed_formats(records: DataFrame) -> DataFrame:
    """Rank the formats of the amounts, running times and release dates that fail to parse."""
    unparsed = find_unparsed_texts(records).union(_find_misparsed_dates(records))
    return profile_formats(
        unparsed.withColumnRenamed("flat_text", "text"), {"M": MONTHS.split("|")}
    )


def find_duplicate_conflicts(records: DataFrame) -> DataFrame:
    """Compare each dropped duplicate of a film with the record retained by deduplication.

    ``conflicting_fields`` counts fields that are non-null in both and differ, and ``lost_fields`` those set only
    in the duplicate. ``id_collision`` flags different IDs that were truncated to the same seven digits.
    """
    pages = materialize(filter_film_pages(records))
    page_counts = pages.groupBy("imdb_id").agg(
        F.min("pos").alias("first_pos"), count("*").alias("pages")
    )
    films = materialize(
        standardize_keys(
            lookup_join(pages, page_counts.filter("pages > 1"), "imdb_id")
        ).select(
            "pos",
            "imdb_id",
            expr("pos = first_pos AS is_first"),
            extract_first_match(string_field(LINK_KEY), [FULL_TITLE_ID_PATTERN]).alias(
                "full_id"
            ),
            transform_values(FIELDS, lambda _, cell: cell_text(cell)).alias("texts"),
        )
    )
    first_records = films.filter("is_first").selectExpr(
        "imdb_id", "struct(pos, full_id, texts) AS kept"
    )
    conflicting_fields = "map_filter(texts, (key, text) -> text <> kept.texts[key])"
    lost_fields = (
        "map_filter(texts, (key, text) -> text IS NOT NULL AND kept.texts[key] IS NULL)"
    )
    return lookup_join(
        films.filter("NOT is_first"), first_records, "imdb_id"
    ).selectExpr(
        "pos",
        "imdb_id",
        "kept.pos AS kept_pos",
        f"size({conflicting_fields}) AS conflicting_fields",
        f"size({lost_fields}) AS lost_fields",
        "full_id <> kept.full_id AS id_collision",
    )
