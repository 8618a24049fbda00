"""Parse sparse JSON records from one object per row, or from files that each contain one array."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    isnull,
    lit,
    nvl,
    posexplode_outer,
    raise_error,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from reelwright.functions.names import quote_literal, quoted_col, quote_identifier
from reelwright.operators.joins import lookup_join
from reelwright.operators.records import FIELDS, FIELDS_TYPE
from reelwright.scratch import TEXT_CODEC, materialize
from reelwright.sources.large_files import BLOCK_BYTES, read_file_blocks
from reelwright.sources.record_bounds import JSON_ARRAY

RECORD = "record"
NOT_OBJECT = "not_object"
BAD_FILE = "bad_file"

# Spark ignores anything after the first JSON value. To detect trailing content, the input is wrapped in an
# array ending with this random sentinel: if the sentinel is the second element, the input was fully consumed.
# Its last character detects a JVM that decodes variant strings with a charset other than UTF-8.
_END_SENTINEL = f"{uuid.uuid4().hex}∎"
_CHARSET_ERROR_MESSAGE = "Spark's JVMs must use UTF-8. Start them with LC_ALL=C.UTF-8 or -Dfile.encoding=UTF-8."
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _null_unless_fully_parsed(value: Column, sentinel: Column) -> Column:
    """Return ``value`` if the parsed ``sentinel`` matches the expected one, otherwise null."""
    validated = when(sentinel == _END_SENTINEL, value)
    validated = validated.when(
        sentinel.startswith(_END_SENTINEL[:-1]), raise_error(_CHARSET_ERROR_MESSAGE)
    )
    # The explode blocks predicate pushdown, which would duplicate the parse expression in every filter.
    return explode(array(validated))


def _parse_objects(df: DataFrame, column: str, data_type: str) -> DataFrame:
    """Add a ``fields`` column of ``data_type``, null unless the input is exactly one JSON object."""
    wrapped = try_parse_json(
        concat(lit("["), quoted_col(column), lit(f',"{_END_SENTINEL}"]'))
    )
    value = try_variant_get(FIELDS, "$[0]", data_type)
    sentinel = try_variant_get(FIELDS, "$[1]", "string")
    return df.withColumn(FIELDS, wrapped).withColumn(
        FIELDS, _null_unless_fully_parsed(value, sentinel)
    )


def parse_records(df: DataFrame, column: str, keys: Sequence[str] = ()) -> DataFrame:
    """Parse a JSON string column into a record frame; ``fields`` is null unless the input is exactly one object.

    Spark prunes unused columns, but not unused map keys. If ``keys`` is given, the full input is still
    validated, but only those keys are extracted and carried through downstream sorts and shuffles.
    """
    if not keys:
        return _parse_objects(df, column, FIELDS_TYPE)
    # Use positional aliases because JSON keys are case-sensitive and column names are not.
    aliases = {key: f"_{index}" for index, key in enumerate(keys)}
    named_ddl, positional_ddl = (
        ", ".join(f"{quote_identifier(name)}: variant" for name in names)
        for names in (aliases, aliases.values())
    )
    entries = ", ".join(
        f"{quote_literal(key)}, {FIELDS}.{alias}" for key, alias in aliases.items()
    )
    return (
        _parse_objects(df, column, f"struct<{named_ddl}>")
        .withColumn(FIELDS, col(FIELDS).cast(f"struct<{positional_ddl}>"))
        .withColumn(
            FIELDS,
            expr(
                f"nvl2({FIELDS}, map_filter(map({entries}), (key, cell) -> cell IS NOT NULL), NULL)"
            ),
        )
    )


def _parse_arrays(files: DataFrame) -> DataFrame:
    """Add an ``elements`` column, null unless ``file_text`` is exactly one JSON array.

    Each element is a separate variant, so Spark's variant size limit applies per element, not per file.
    """
    wrapped = concat(lit("["), "file_text", lit(f',["{_END_SENTINEL}"]]'))
    parsed_df = files.withColumn(
        "elements", from_json(wrapped, "array<array<variant>>", _STRICT_JSON_OPTIONS)
    )
    value = get("elements", 0)
    sentinel = get(get("elements", 1), 0).cast("string")
    return parsed_df.withColumn("elements", _null_unless_fully_parsed(value, sentinel))


def _with_status(elements: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Convert each ``element`` to ``status``, ``fields`` and, for non-objects, ``source_text``."""
    return elements.withColumn(FIELDS, col("element").try_cast(FIELDS_TYPE)).select(
        "file_id",
        "element_no",
        when(isnull(FIELDS), NOT_OBJECT).otherwise(RECORD).alias("status"),
        FIELDS,
        when(isnull(FIELDS), to_json("element")).alias("source_text"),
        *passthrough_columns,
    )


def split_json_arrays(files: DataFrame) -> DataFrame:
    """Explode each ``file_text`` into a record frame with ``file_id``, ``element_no`` and ``status``.

    Elements are numbered from 1, and non-objects have null ``fields``. A file that is not exactly one
    array yields a single row, numbered 0. Non-objects and bad files retain their ``source_text``.
    """
    elements = (
        _parse_arrays(files)
        .filter("elements IS NULL OR size(elements) > 0")
        .select(
            "file_id",
            when(isnull("elements"), col("file_text")).alias("bad_text"),
            posexplode_outer("elements").alias("index", "element"),
        )
    )
    numbered_df = _with_status(
        elements.withColumn("element_no", expr("coalesce(index + 1, 0)")), "bad_text"
    )
    status = when(col("element_no") == 0, BAD_FILE).otherwise(col("status"))
    return numbered_df.withColumns(
        {"status": status, "source_text": nvl("source_text", "bad_text")}
    ).drop("bad_text")


def read_json_records(
    spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read a file or folder of JSON arrays of any size, returning the same columns as :func:`split_json_arrays`.

    Each file is read in parallel (see :mod:`reelwright.sources.large_files`), and ``file_id`` is its path.
    Any syntax error marks the entire file as bad, with only its leading text kept in ``source_text``.
    """
    file_blocks = read_file_blocks(spark, path, JSON_ARRAY, block_bytes)
    # The first and last elements include the file's enclosing brackets, so those are validated too.
    singleton_array = expr(
        "concat(if(record_no = 1, '', '['), text, if(is_last, '', ']'))"
    )
    parsed_df = _parse_arrays(
        file_blocks.records().withColumn("file_text", singleton_array)
    ).selectExpr(
        "file_id",
        "record_no AS element_no",
        "get(elements, 0) AS element",
        "array_size(elements) <=> 1 OR (array_size(elements) <=> 0 AND record_no = 1 AND is_last) AS is_sound",
    )
    classified_df = _with_status(
        parsed_df.filter("element IS NOT NULL OR NOT is_sound"), "is_sound"
    )
    elements = materialize(classified_df, codec=TEXT_CODEC)
    malformed_df = (
        elements.filter("NOT is_sound").select("file_id", "is_sound").distinct()
    )
    bad_files = materialize(
        file_blocks.files()
        .join(malformed_df, "file_id", "left")
        .filter("NOT is_whole OR NOT is_sound")
        .selectExpr(
            "file_id",
            "0L AS element_no",
            f"'{BAD_FILE}' AS status",
            "opening AS source_text",
        )
    )
    file_blocks.release()
    valid_df = lookup_join(elements.drop("is_sound"), bad_files, "file_id", "anti")
    return valid_df.unionByName(bad_files, allowMissingColumns=True)
