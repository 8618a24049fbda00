"""Transform scraped page records, ordered by ``pos``, into one typed row per film."""

from collections.abc import Collection, Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnotnull, lit, to_json

from reelwright.functions.cells import cell_string
from reelwright.functions.names import quote_literal, quote_identifier
from reelwright.operators.columns import (
    discover_columns,
    drop_sparse_columns,
    non_null_counts,
    is_dense,
    find_sparse_columns,
)
from reelwright.operators.ordering import dedup_and_sum, dedup_first
from reelwright.operators.records import (
    FIELDS,
    cells_to_text,
    field,
    filter_by_keys,
    fold_keys_to_map,
    merge_synonym_keys,
    records_to_table,
)
from reelwright.operators.text import (
    extract_id,
    normalize_dates,
    normalize_duration,
    normalize_money,
)
from reelwright.scratch import TEXT_CODEC, materialize
from reelwright.sources.json_records import parse_records

# A film page has a director and an IMDb link. An episode count indicates a series.
DIRECTOR_KEYS = ("Director", "Directed by")
SERIES_KEYS = ("No. of episodes",)
LINK_KEY = "imdb_link"
FILM_KEY_FILTER = {
    "any_of": DIRECTOR_KEYS,
    "all_of": (LINK_KEY,),
    "none_of": SERIES_KEYS,
}

# Matches the IMDb title ID in a link. Longer IDs are truncated to seven digits.
TITLE_ID_PATTERN = r"tt\d{7}"

# Keys that hold the film's title in another language or script.
ALTERNATE_TITLE_KEYS = (
    "Also known as",
    "Arabic",
    "Cantonese",
    "Chinese",
    "French",
    "Hangul",
    "Hebrew",
    "Hepburn",
    "Japanese",
    "Literally",
    "Mandarin",
    "McCune–Reischauer",
    "Original title",
    "Polish",
    "Revised Romanization",
    "Romanized",
    "Russian",
    "Simplified",
    "Traditional",
    "Yiddish",
)

# Maps each standard key to its synonyms, in order of precedence.
# The trailing spaces are part of the scraped keys.
SYNONYMS = {
    "Composer(s)": ("Theme music composer", "Music by"),
    "Country": ("Country of origin",),
    "Director": ("Directed by",),
    "Distributor": ("Distributed by",),
    "Editor(s)": ("Edited by",),
    "Producer(s)": ("Producer", "Produced by"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies "),
    "Release date": ("Released", "Release Date", "Original release"),
    "Running time": ("Length",),
    "Writer(s)": (
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
    ),
}

# Standard keys mapped to output column names. Text fields stay as text; measure fields are parsed.
TEXT_FIELDS = {
    "url": "url",
    "title": "title",
    "imdb_link": "imdb_link",
    "Director": "director",
    "Producer(s)": "producers",
    "Writer(s)": "writers",
    "Based on": "based_on",
    "Starring": "starring",
    "Composer(s)": "composers",
    "Cinematography": "cinematography",
    "Editor(s)": "editors",
    "Production company(s)": "production_companies",
    "Distributor": "distributor",
    "Country": "country",
    "Language": "language",
}
MEASURE_FIELDS = {
    "Box office": "box_office",
    "Budget": "budget",
    "Release date": "release_date",
    "Running time": "running_time",
}
FILM_FIELDS = TEXT_FIELDS | MEASURE_FIELDS
FILM_COLUMNS = tuple(FILM_FIELDS.values())

_PARSERS = {
    "box_office": normalize_money,
    "budget": partial(normalize_money, citations=True),
    "release_date": normalize_dates,
    "running_time": normalize_duration,
}


def string_field(key: str) -> Column:
    """Return the value of ``key`` as a column of that name, or null if it is not a string."""
    return cell_string(field(key)).alias(key)


def parse_page_records(infoboxes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Parse the raw scraped pages (``pos``, ``infobox``) into a DataFrame of records.

    If standard ``keys`` are given, keep only those, their synonyms and the keys in ``FILM_KEY_FILTER``.
    """
    selected_keys = (
        [
            *chain(
                keys,
                *(SYNONYMS.get(key, ()) for key in keys),
                *FILM_KEY_FILTER.values(),
            )
        ]
        if keys
        else ()
    )
    return parse_records(infoboxes, "infobox", selected_keys).drop("infobox")


def filter_film_pages(records: DataFrame) -> DataFrame:
    """Keep the records that describe films and extract ``imdb_id`` from each link."""
    films = filter_by_keys(records, **FILM_KEY_FILTER)
    return extract_id(films, string_field(LINK_KEY), TITLE_ID_PATTERN, "imdb_id")


def nest_alternate_titles(records: DataFrame) -> DataFrame:
    """Move each record's alternate titles into the ``alt_titles`` map, which is null if there are none."""
    return fold_keys_to_map(records, ALTERNATE_TITLE_KEYS, "alt_titles")


def standardize_keys(records: DataFrame) -> DataFrame:
    """Nest alternate titles and merge synonym keys in full records."""
    return merge_synonym_keys(nest_alternate_titles(records), SYNONYMS)


def extract_standard_cells(records: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Replace ``fields`` with cell columns, using ``columns`` to map standard keys to column names."""
    passthrough_columns = [name for name in records.columns if name != FIELDS]
    return records_to_table(records, list(columns), SYNONYMS).toDF(
        *passthrough_columns, *columns.values()
    )


def explode_non_null_cells(
    records: DataFrame, keys: Sequence[str], keep: str
) -> DataFrame:
    """Unpivot standard ``keys`` to one row per non-null cell, with the ``keep`` column, ``field`` and ``cell``."""
    table = records_to_table(records.select(keep, FIELDS), keys, SYNONYMS)
    stack_args = ", ".join(
        f"{quote_literal(key)}, {quote_identifier(key)}" for key in keys
    )
    return table.selectExpr(
        keep, f"stack({len(keys)}, {stack_args}) AS (field, cell)"
    ).filter("cell IS NOT NULL")


def dedup_films(records: DataFrame) -> DataFrame:
    """Keep each film's earliest record and nest its alternate titles. Pages without an ID count as one film."""
    return nest_alternate_titles(
        dedup_first(filter_film_pages(records), ["imdb_id"], ["pos"])
    )


def mark_first(films: DataFrame) -> DataFrame:
    """Add an ``is_first`` flag that is true for the earliest record per ``imdb_id``.

    The flags are joined back on the unique ``pos`` to avoid skew from heavily duplicated films.
    """
    films = materialize(films)
    first_positions = films.groupBy("imdb_id").agg(F.min("pos").alias("pos"))
    flags = first_positions.selectExpr("pos", "true AS is_first")
    return films.join(flags, "pos", "left").withColumn(
        "is_first", isnotnull("is_first")
    )


def parse_measures(cells: DataFrame) -> DataFrame:
    """Parse any ``MEASURE_FIELDS`` columns present from free text into numbers and dates."""
    for column, parser in _PARSERS.items():
        if column in cells.columns:
            cells = parser(cells, column)
    return cells


def summarize_records(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return the ``keep`` columns, ``url``, ``title`` and the four parsed measures for each record."""
    projected = records.select(
        *keep, string_field("url"), string_field("title"), FIELDS
    )
    return parse_measures(extract_standard_cells(projected, MEASURE_FIELDS))


def extract_film_cells(
    films: DataFrame, columns: Collection[str] = FILM_COLUMNS
) -> DataFrame:
    """Replace ``fields`` with the cells of the selected ``FILM_COLUMNS`` to avoid shuffling unused keys."""
    return extract_standard_cells(
        films, {key: name for key, name in FILM_FIELDS.items() if name in columns}
    )


def cast_cells(cells: DataFrame) -> DataFrame:
    """Convert the output of :func:`extract_film_cells` to text, numbers and dates."""
    return cells_to_text(parse_measures(cells))


def cast_and_find_sparse_columns(cells: DataFrame) -> tuple[DataFrame, list[str]]:
    """Cast deduplicated film cells, returning the typed rows and the columns that are at least 90% null.

    Non-null cells are counted during materialization, so the scraped data is parsed only once.
    """
    columns = [name for name in cells.columns if name in FILM_COLUMNS]
    observation = Observation()
    texts = cells_to_text(cells, but=MEASURE_FIELDS.values())
    films = materialize(
        parse_measures(
            texts.observe(observation, non_null_counts(columns).alias("counts"))
        ),
        codec=TEXT_CODEC,
    )
    return films, find_sparse_columns(columns, observation.get["counts"])


def nullify_columns(films: DataFrame, sparse_columns: Collection[str]) -> DataFrame:
    """Null out columns too sparse to be reliable, keeping them so that the schema stays stable."""
    return films.withColumns(
        {c: lit(None).cast(films.schema[c].dataType) for c in sparse_columns}
    )


def tabulate_films(cells: DataFrame) -> DataFrame:
    """Cast deduplicated film cells and null out the sparse columns."""
    return nullify_columns(*cast_and_find_sparse_columns(cells))


def dedup_film_cells(
    records: DataFrame, columns: Collection[str] = FILM_COLUMNS
) -> DataFrame:
    """Return ``pos``, ``imdb_id`` and the cells of each film's earliest page."""
    pages = filter_film_pages(records).select("pos", "imdb_id", FIELDS)
    return dedup_first(extract_film_cells(pages, columns), ["imdb_id"], ["pos"])


def clean_infoboxes(
    records: DataFrame, columns: Collection[str] = FILM_COLUMNS
) -> DataFrame:
    """Return one typed row per film from its earliest page, without filling nulls from later duplicates.

    Only the selected ``columns`` are shuffled, parsed and stored.
    """
    return tabulate_films(dedup_film_cells(records, columns))


def clean_infoboxes_with_counts(
    records: DataFrame, columns: Collection[str] = FILM_COLUMNS
) -> DataFrame:
    """Return the rows of :func:`clean_infoboxes` with each film's page count in ``pages``."""
    pages = filter_film_pages(records).selectExpr(
        "pos", "imdb_id", "1 AS pages", FIELDS
    )
    return tabulate_films(
        dedup_and_sum(extract_film_cells(pages, columns), ["imdb_id"], "pos", "pages")
    )


def column_density(films: DataFrame, deduped_films: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``null_count`` and ``kept`` over ``deduped_films`` for each ``field`` in ``films``.

    Both inputs must have standard keys and should be materialized. ``imdb_id`` and ``alt_titles`` are
    treated as fields. Counting in long format scales to any number of fields.
    """

    def explode_field_names(
        records: DataFrame, keys_expr: str, has_id_expr: str, is_populated: bool
    ) -> DataFrame:
        source_keys = f"array_except({keys_expr}, array('imdb_id', 'alt_titles'))"
        derived_keys = f"array(if({has_id_expr}, 'imdb_id', NULL), nvl2(alt_titles, 'alt_titles', NULL))"
        return records.selectExpr(
            f"explode(concat({source_keys}, {derived_keys})) AS field",
            f"{is_populated} AS filled",
        )

    non_null_keys = (
        f"map_keys(map_filter({FIELDS}, (key, cell) -> NOT is_variant_null(cell)))"
    )
    row_count = lit(deduped_films.count()).cast("bigint")
    null_count = row_count - count_if("filled")
    return (
        explode_field_names(films, f"map_keys({FIELDS})", "true", is_populated=False)
        .union(
            explode_field_names(
                deduped_films, non_null_keys, "imdb_id IS NOT NULL", is_populated=True
            )
        )
        .filter("field IS NOT NULL")
        .groupBy("field")
        .agg(row_count, null_count, is_dense(null_count, row_count))
        .toDF("field", "row_count", "null_count", "kept")
    )


def build_dense_film_table(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each film's first record, with a text column for each field populated in over 10% of films.

    Also returns the :func:`column_density` statistics used to select the fields. Only the selected
    fields are expanded into columns.
    """
    films = materialize(standardize_keys(filter_film_pages(records)))
    deduped_films = materialize(dedup_first(films, ["imdb_id"], ["pos"]))
    density = materialize(column_density(films, deduped_films))
    dense_keys = discover_columns(
        density.filter("kept AND field NOT IN ('imdb_id', 'alt_titles')").select(
            "field"
        )
    )
    projected = deduped_films.select(
        "pos", "imdb_id", to_json("alt_titles").alias("alt_titles"), FIELDS
    )
    table = records_to_table(
        drop_sparse_columns(projected, but=["pos", FIELDS]), dense_keys
    )
    return cells_to_text(table), density
