"""CSV readers that resolve columns by header name, because column order varies between exports."""

import operator
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    from_csv,
    get,
    isnotnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from reelwright.functions.conversions import INTEGER, PLAIN_DECIMAL
from reelwright.functions.names import quote_literals, quote_identifier
from reelwright.operators.joins import lookup_join
from reelwright.scratch import materialize
from reelwright.sources.large_files import BLOCK_BYTES, FileBlocks, read_file_blocks
from reelwright.sources.record_bounds import CSV
from reelwright.sources.text_files import file_position

STATUS_OK = "ok"

# A record ends at the next unquoted line break. Possessive quantifiers keep the regex engine from
# recursing, so field length is unlimited.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'
_FIELD_PATTERN = r'((?:"[^"]*+")*+[^,]*+),'
_QUOTE_PATTERN = r'^"|"\z|"(")'
_NUMERIC_PATTERNS = {"bigint": INTEGER, "double": PLAIN_DECIMAL}

# Spark's parser treats NUL and U+FFFF specially, so swap them for random placeholders that won't collide with data.
_CHAR_PLACEHOLDERS = {char: uuid.uuid4().hex for char in "\0\uffff"}


def _bind_header(
    header: Sequence[str], schema: str | None, path: str
) -> tuple[StructType, StructType]:
    """Return the target schema and the full file schema in header order."""
    string_schema = StructType([StructField(name, StringType()) for name in header])
    target_schema = string_schema if schema is None else StructType.fromDDL(schema)
    missing = [name for name in target_schema.names if name not in header]
    if missing:
        raise ValueError(f"The header of {path} lacks the columns {missing}.")
    return target_schema, StructType(
        [
            target_schema[f.name] if f.name in target_schema.names else f
            for f in string_schema
        ]
    )


def _parser_options(schema: StructType) -> dict[str, str]:
    return {
        "escape": '"',
        "mode": (
            "PERMISSIVE"
            if all(f.dataType == StringType() for f in schema)
            else "FAILFAST"
        ),
    }


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with a common header, returning ``pos`` and the ``schema`` columns resolved by name.

    Without a schema, all columns are read as strings. ``multi_line`` allows line breaks in quoted fields,
    using :func:`read_numbered_csv`. If all columns are strings, truncated records are padded with nulls for
    later cleaning; with typed columns, a malformed record fails the job. A missing column or a header
    mismatch also fails the job.
    """
    if multi_line:
        records = read_numbered_csv(spark, path, schema)
        return records.selectExpr(
            "format_string('%s#%019d', file_id, record_no) AS pos", "record.*"
        )
    target_schema, file_schema = _bind_header(
        spark.read.csv(path, header=True, escape='"').columns, schema, path
    )
    df = spark.read.csv(
        path,
        file_schema,
        header=True,
        enforceSchema=False,
        **_parser_options(target_schema),
    )
    return df.select(
        file_position().alias("pos"), *map(quote_identifier, target_schema.names)
    )


def _trim_records(file_blocks: FileBlocks, first: int | None = None) -> DataFrame:
    """Return records as ``source_text`` without trailing line breaks. The header has ``record_no`` 0."""
    return file_blocks.records(first).select(
        "file_id",
        expr("record_no - 1 AS record_no"),
        rtrim("text", lit("\r\n")).alias("source_text"),
    )


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text)


def read_numbered_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read multi-line CSV files of any size into ``file_id``, a 1-based ``record_no`` and a ``record`` struct.

    Each file is read in parallel (see :mod:`reelwright.sources.large_files`), and Spark parses each
    record. Lines end in LF or CRLF, and empty lines are skipped. An unterminated quoted field raises
    an error; otherwise the rules of :func:`read_csv` apply.
    """
    file_blocks = read_file_blocks(spark, path, CSV, block_bytes)
    if bad_file := file_blocks.states.filter("NOT is_whole").first():
        raise ValueError(f"{bad_file.file_id} stops inside a quoted field.")
    headers = (
        _trim_records(file_blocks, first=1)
        .select(_fields(col("source_text")))
        .distinct()
        .take(2)
    )
    if len(headers) != 1:
        raise ValueError(f"The files of {path} do not have one and the same header.")
    header = [name or f"_c{index}" for index, name in enumerate(headers[0][0])]
    target_schema, file_schema = _bind_header(header, schema, path)

    positional_ddl = ", ".join(
        f"_{index} {field.dataType.simpleString()}"
        for index, field in enumerate(file_schema)
    )
    parsed = from_csv(
        _replace_all(col("source_text"), _CHAR_PLACEHOLDERS.items()),
        positional_ddl,
        _parser_options(target_schema),
    )
    reverse_replacements = [
        (placeholder, char) for char, placeholder in _CHAR_PLACEHOLDERS.items()
    ]

    def extract_field(field: StructField) -> Column:
        value = col(f"record._{header.index(field.name)}")
        return (
            _replace_all(value, reverse_replacements)
            if field.dataType == StringType()
            else value
        ).alias(field.name)

    records = (
        _trim_records(file_blocks)
        .filter("record_no > 0")
        .select("file_id", "record_no", parsed.alias("record"))
    )
    # The explode blocks predicate pushdown, which would duplicate the parse expression in every filter.
    return records.withColumn("record", explode(array("record"))).withColumn(
        "record", struct(*map(extract_field, target_schema))
    )


def _unquote(field: Column) -> Column:
    return when(
        field.startswith('"'), regexp_replace(field, _QUOTE_PATTERN, "$1")
    ).otherwise(field)


def _fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)
    return transform(raw_fields, _unquote)


def _with_header_layout(
    files: DataFrame, header: Column, columns: Sequence[str]
) -> DataFrame:
    """Add each file's header field count (``width``) and the header indices of ``columns`` (``places``)."""
    indices_sql = f"transform(array({quote_literals(columns)}), name -> int(array_position(header, name)) - 1)"
    layout = {"width": size("header"), "places": expr(indices_sql)}
    return (
        files.withColumn("header", _fields(header)).withColumns(layout).drop("header")
    )


def _bind_columns(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    fields_df = records.withColumn("texts", _fields(col("source_text")))
    values = expr("transform(places, place -> nullif(get(texts, place), ''))")
    return fields_df.withColumn("bound", values).selectExpr(
        "file_id",
        "record_no",
        "size(texts) = width AS well_formed",
        *(
            f"bound[{index}] AS {quote_identifier(column)}"
            for index, column in enumerate(columns)
        ),
        "if(size(texts) = width, NULL, source_text) AS source_text",
    )


def split_csv_files(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split each ``file_text`` into records, resolving ``columns`` against that file's own header.

    Spark's reader cannot do this because it applies one header to all files. The result has ``file_id``,
    a 1-based ``record_no``, ``well_formed`` (field count matches the header), the string columns
    (null if empty or missing), and ``source_text`` for malformed records.
    """
    exploded = posexplode(regexp_extract_all("file_text", lit(_RECORD_PATTERN), 0))
    records = (
        _with_header_layout(
            files, regexp_extract("file_text", _RECORD_PATTERN, 0), columns
        )
        .select(
            "file_id", "width", "places", exploded.alias("record_no", "source_text")
        )
        .filter("record_no > 0")
    )
    # File sizes are skewed, so rebalance the records before the more expensive field parsing.
    return _bind_columns(records.hint("rebalance"), columns)


def read_csv_files(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read CSV files of any size in parallel, returning the same columns as :func:`split_csv_files`.

    A file with an unterminated quoted field yields one malformed record, numbered 0, with its leading text.
    """
    file_blocks = read_file_blocks(spark, path, CSV, block_bytes)
    headers = _with_header_layout(
        _trim_records(file_blocks, first=1), col("source_text"), columns
    )
    layouts = materialize(headers.select("file_id", "width", "places"))
    records = _bind_columns(
        lookup_join(
            _trim_records(file_blocks).filter("record_no > 0"), layouts, "file_id"
        ),
        columns,
    )
    bad_files = (
        file_blocks.files()
        .filter("NOT is_whole")
        .toDF("file_id", "well_formed", "source_text")
    )
    return records.unionByName(
        bad_files.withColumn("record_no", lit(0)), allowMissingColumns=True
    )


def split_numeric_lines(lines: DataFrame, header: Sequence[str]) -> DataFrame:
    """Split ``line_text`` into trimmed, unquoted fields, skipping headers and lines with the wrong field count."""
    line = regexp_replace("line_text", r"\r\z", "")
    fields_df = lines.filter(line != ",".join(header)).select(
        split(line, ",").alias("texts")
    )
    unquoted = (
        regexp_replace(trim(get("texts", i)), r'(?s)^"(.*)"\z', "$1")
        for i in range(len(header))
    )
    return (
        fields_df.filter(size("texts") == len(header)).select(*unquoted).toDF(*header)
    )


def parse_numeric_lines(
    lines: DataFrame, fields: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Parse and validate each ``line_text``. ``fields`` maps header names to (column, numeric type).

    Adds ``status`` (the first match among ``blank``, ``header``, ``bad_shape``, ``bad_value`` and
    ``ok``) and the typed columns, which are null unless the status is ``ok``. A field may be padded
    with spaces, quoted or empty.
    """
    field_patterns = (_NUMERIC_PATTERNS[data_type] for _, data_type in fields.values())
    line_pattern = ",".join(
        f' *+(?:{pattern}|"(?:{pattern})?")? *+' for pattern in field_patterns
    )
    line, parts = col("_line"), col("_parts")
    values, range_checks = {}, []
    for index, (column, data_type) in enumerate(fields.values()):
        raw_value = get(parts, index)
        values[column] = when(
            col("_fits") & (raw_value != ""), raw_value.try_cast(data_type)
        )
        range_checks.append(isnotnull(column) | (raw_value == ""))
    status = (
        when(line.isNull() | (line == ""), "blank")
        .when(line == ",".join(fields), "header")
        .when(size(parts) != len(fields), "bad_shape")
        .when(reduce(operator.and_, range_checks, col("_fits")), STATUS_OK)
        .otherwise("bad_value")
    )
    stripped_fields = split(replace(replace(line, lit(" ")), lit('"')), ",")
    is_ok = col("status") == STATUS_OK
    return (
        lines.withColumn("_line", regexp_replace("line_text", r"\r\z", ""))
        .withColumns(
            {"_parts": stripped_fields, "_fits": line.rlike(rf"^{line_pattern}\z")}
        )
        .withColumns(values)
        .withColumn("status", status)
        .select(
            *lines.columns, "status", *(when(is_ok, col(c)).alias(c) for c in values)
        )
    )
