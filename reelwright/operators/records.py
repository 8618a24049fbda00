"""Operators on sparse records.

A record DataFrame has a ``fields`` column of type ``map<string, variant>`` alongside any identifier
columns. The map distinguishes a missing key from one that holds JSON null, and a string from a
list, which a table with an inferred schema cannot. It is null for a malformed record.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, explode_outer, expr, map_keys

from reelwright.functions.names import quote_literal, quote_literals, quote_identifier
from reelwright.operators.columns import rename_by_position, discover_columns

FIELDS = "fields"
FIELDS_TYPE = "map<string, variant>"


def _coalesce_keys(keys: Iterable[str]) -> str:
    return f"coalesce({', '.join(f'{FIELDS}[{quote_literal(key)}]' for key in keys)})"


def field(*keys: str) -> Column:
    """Return the value of the first of ``keys`` present in the record, even if it is JSON null."""
    return expr(_coalesce_keys(keys))


def has_keys(
    any_of: Sequence[str] = (), all_of: Sequence[str] = (), none_of: Sequence[str] = ()
) -> Column:
    """Check that a record is well-formed and has any of ``any_of``, all of ``all_of`` and none of ``none_of``."""
    conditions = [f"{FIELDS} IS NOT NULL"]
    conditions += [f"{_coalesce_keys([key])} IS NOT NULL" for key in all_of]
    if any_of:
        conditions.append(f"{_coalesce_keys(any_of)} IS NOT NULL")
    if none_of:
        conditions.append(f"{_coalesce_keys(none_of)} IS NULL")
    return expr(" AND ".join(conditions))


def filter_by_keys(
    records: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> DataFrame:
    """Keep the records that satisfy :func:`has_keys`. A key that holds JSON null counts as present."""
    return records.filter(has_keys(any_of, all_of, none_of))


def fold_keys_to_map(
    records: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Move ``keys`` out of each record into the map column ``output_col``, which is null if none are present."""
    is_moved = f"key IN ({quote_literals(keys)})"
    has_any = f"exists(map_keys({FIELDS}), key -> {is_moved})"
    moved_fields = (
        f"if({has_any}, map_filter({FIELDS}, (key, cell) -> {is_moved}), NULL)"
    )
    remaining_fields = (
        f"if({has_any}, map_filter({FIELDS}, (key, cell) -> NOT {is_moved}), {FIELDS})"
    )
    return records.withColumns(
        {output_col: expr(moved_fields), FIELDS: expr(remaining_fields)}
    )


def merge_synonym_keys(
    records: DataFrame, synonyms: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Set each canonical key to the value of its first synonym present, and remove the synonyms.

    The canonical key's own value has the lowest precedence. Values are never combined.
    """
    key_groups = [
        (*aliases, canonical_key) for canonical_key, aliases in synonyms.items()
    ]
    affected_keys = quote_literals(key for keys in key_groups for key in keys)
    canonical_entries = ", ".join(
        f"{quote_literal(keys[-1])}, {_coalesce_keys(keys)}" for keys in key_groups
    )
    merged_fields = f"""
        map_concat(
            map_filter({FIELDS}, (key, cell) -> key NOT IN ({affected_keys})),
            map_filter(map({canonical_entries}), (key, cell) -> cell IS NOT NULL))
    """
    return records.withColumn(FIELDS, expr(merged_fields))


def explode_fields(records: DataFrame, *keep_cols: str | Column) -> DataFrame:
    """Explode ``fields`` into one row per record and key, with ``keep_cols``, ``key`` and ``cell``."""
    # Before a non-outer explode, Spark inserts a non-empty filter that evaluates the map two more times.
    exploded_df = records.select(*keep_cols, explode_outer(FIELDS).alias("key", "cell"))
    return exploded_df.filter("key IS NOT NULL")


def _distinct_names(keys: Iterable[str], reserved: Iterable[str]) -> list[str]:
    """Return case-insensitively unique names: "Date" and "date" become "Date" and "date_2"."""
    used_names = {name.casefold() for name in reserved}
    names = []
    for key in keys:
        name, suffix = key, 1
        while not name or name.casefold() in used_names:
            suffix += 1
            name = f"{key}_{suffix}"
        used_names.add(name.casefold())
        names.append(name)
    return names


def records_to_table(
    records: DataFrame,
    keys: Sequence[str] | None = None,
    synonyms: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Flatten ``fields`` into one variant column per key. Missing keys and JSON nulls become null.

    If ``keys`` is omitted, one Spark job discovers all keys, and each gets a column. ``synonyms`` are
    resolved as in :func:`merge_synonym_keys`, without rebuilding the records. A key whose name would
    be ambiguous with another column in Spark gets a numeric suffix.
    """
    if keys is None:
        keys = discover_columns(records.select(explode(map_keys(FIELDS))))
    if not keys:
        return records.drop(FIELDS)
    other_cols = [name for name in records.columns if name != FIELDS]
    lookups = ", ".join(
        _coalesce_keys([*(synonyms or {}).get(key, ()), key]) for key in keys
    )
    # As separate columns, the lookups would be compiled into one method too long for the JIT.
    values_sql = (
        f"transform(array({lookups}), cell -> if(is_variant_null(cell), NULL, cell))"
    )
    return (
        records.withColumn(FIELDS, expr(values_sql))
        .selectExpr(
            *map(quote_identifier, other_cols),
            *(f"{FIELDS}[{index}]" for index in range(len(keys))),
        )
        .toDF(*other_cols, *_distinct_names(keys, other_cols))
    )


def cells_to_text(df: DataFrame, but: Collection[str] = ()) -> DataFrame:
    """Cast variant columns, except those in ``but``, to strings so that any sink accepts them.

    String values are unchanged, and other values are serialized as JSON.
    """
    select_exprs = (
        f"string(_{index})" if dtype == "variant" and name not in but else f"_{index}"
        for index, (name, dtype) in enumerate(df.dtypes)
    )
    return rename_by_position(df).selectExpr(*select_exprs).toDF(*df.columns)
