"""Exact similarity join for strings within an edit distance of two, without a cross join.

Each string is split into six segments. Two edits affect at most two segments, so the other four are
unchanged in every match, shifted by at most two positions. Hashing each choice of four segments gives
blocking keys for an equi-join that finds every match. As a key covers two thirds of the string,
strings that merely share a word do not become candidates.

Many strings may still share a key, such as the episode titles of a series. These hot keys are not
joined directly. Instead, blocking is repeated on the two segments that the key left out, which are
again at most two edits apart in a match. Eventually the strings in a block differ in only two
positions. Each of those characters either equals one in the probe string or is edited regardless of
its value, so the block splits into a few sets of equally good matches, each of which can be
represented by its first row.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, levenshtein, lit, xxhash64

from reelwright.functions.names import quoted_col, quote_identifier
from reelwright.operators.joins import lookup_join
from reelwright.operators.ordering import Ordering, dedup_first
from reelwright.scratch import materialize, materialize_with_count
from reelwright.session import default_task_count

MAX_EDITS = 2

_PARTS = 6
_WORKING_COLUMNS = ("_key", "_rest", "_open")
_LENGTH_DELTAS = [
    deltas
    for deltas in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if sum(map(abs, deltas)) <= MAX_EDITS
]


def _expand_blocking_keys(
    df: DataFrame, length_deltas: Sequence[tuple[int, int]]
) -> DataFrame:
    """Emit one row per pair of segments of ``_rest`` and per pair of length changes caused by edits.

    The other segments are hashed into ``_key``, and the selected pair becomes the new ``_rest``. ``_open``
    is its length before edits; those characters are at the same positions in all strings sharing a key.
    """
    segment_specs = ", ".join(
        f"({first}, {second}, {first_delta}, {first_delta + second_delta})"
        for first, second in combinations(range(_PARTS), 2)
        for first_delta, second_delta in length_deltas
    )
    unedited_length = "(length(_rest) - _late_shift)"
    boundaries = [
        "0",
        f"int({unedited_length} * _first / {_PARTS})",
        f"int({unedited_length} * (_first + 1) / {_PARTS}) + _early_shift",
        f"int({unedited_length} * _second / {_PARTS}) + _early_shift",
        f"int({unedited_length} * (_second + 1) / {_PARTS}) + _late_shift",
        "length(_rest)",
    ]
    prefix, first, middle, second, suffix = (
        f"substr(_rest, {start} + 1, {stop} - ({start}))"
        for start, stop in pairwise(boundaries)
    )
    inline_expr = f"inline(array({segment_specs})) AS (_first, _second, _early_shift, _late_shift)"
    # Each row explodes into many keys, so repartition across all cores even if the input is small on disk.
    repartitioned = df.repartition(default_task_count(df.sparkSession), "_key", "_rest")
    return repartitioned.selectExpr("*", inline_expr).selectExpr(
        *(
            quote_identifier(name)
            for name in df.columns
            if name not in _WORKING_COLUMNS
        ),
        f"xxhash64(_key, {unedited_length}, {boundaries[2]} - _early_shift, {prefix}, {middle}, {suffix}) AS _key",
        f"concat({first}, {second}) AS _rest",
        f"length(concat({first}, {second})) - _late_shift AS _open",
    )


def _find_hot_keys(
    probes: DataFrame, entries: DataFrame, max_rows: int
) -> DataFrame | None:
    """Return the keys with more than ``max_rows`` rows on both sides, or None if there are none."""

    def find_frequent_keys(df: DataFrame) -> DataFrame | None:
        counts = df.groupBy("_key").count()
        keys, key_count = materialize_with_count(
            counts.filter(f"count > {max_rows}").select("_key")
        )
        return keys if key_count else None

    hot_probe_keys = find_frequent_keys(probes)
    return (
        None
        if hot_probe_keys is None
        else find_frequent_keys(lookup_join(entries, hot_probe_keys, "_key", "semi"))
    )


def _expand_wildcard_keys(
    df: DataFrame, first_chars: str, second_chars: str
) -> DataFrame:
    """Extend the key with each given character, or the wildcard '', at both remaining positions."""
    return (
        df.withColumn("_first", expr(f"explode(array_union({first_chars}, array('')))"))
        .withColumn("_second", expr(f"explode(array_union({second_chars}, array('')))"))
        .withColumn("_key", xxhash64("_key", "_first", "_second"))
        .drop("_first", "_second")
    )


def _join_on_blocking_key(
    probes: DataFrame, entries: DataFrame, on: Sequence[str]
) -> DataFrame:
    # Spark's size estimates ignore rows added by generators; the merge hint prevents a broadcast join.
    return probes.join(entries.hint("merge"), ["_key", *on]).drop(*_WORKING_COLUMNS)


def _join_hot_keys(
    probes: DataFrame, entries: DataFrame, on: Sequence[str], best_by: Ordering
) -> DataFrame:
    """Join hot-key blocks that differ in at most two characters, on the characters a match leaves unedited."""
    probes = _expand_wildcard_keys(probes, "split(_rest, '')", "split(_rest, '')")
    entries = _expand_wildcard_keys(
        entries, "array(substr(_rest, 1, 1))", "array(substr(_rest, 2, 1))"
    )
    return _join_on_blocking_key(
        probes, dedup_first(entries, ["_key", *on], best_by) if best_by else entries, on
    )


def _init_blocking_columns(
    df: DataFrame, text_col: str, on: Sequence[str]
) -> DataFrame:
    initial_columns = {
        "_key": xxhash64(lit(0), *map(quoted_col, on)),
        "_rest": quoted_col(text_col),
    }
    return df.filter(quoted_col(text_col).isNotNull()).withColumns(initial_columns)


def fuzzy_join(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    on: Sequence[str] = (),
    best_by: Ordering = (),
    crowd_size: int = 100,
) -> DataFrame:
    """Return distinct row pairs with equal ``on`` keys and strings within ``MAX_EDITS``, with their ``distance``.

    An edit inserts, deletes or replaces one code point. A left row generates 195 keys and a right row
    15, so put the smaller side on the left. Deduplicate the strings on both sides first.
    With ``best_by`` (tie-breaking columns of ``right``), each left row keeps only its closest match, and
    the cost stays linear even when all strings match, as two-character strings always do.
    ``crowd_size`` is the row count above which a key is hot; it affects performance, not the result.
    """
    probes, entries = _init_blocking_columns(
        left, left_col, on
    ), _init_blocking_columns(right, right_col, on)
    candidates = []
    while True:
        probes, entries = _expand_blocking_keys(
            probes, _LENGTH_DELTAS
        ), _expand_blocking_keys(entries, [(0, 0)])
        hot_keys = _find_hot_keys(probes, entries, crowd_size)
        non_hot_probes = (
            probes
            if hot_keys is None
            else lookup_join(probes, hot_keys, "_key", "anti")
        )
        candidates.append(_join_on_blocking_key(non_hot_probes, entries, on))
        if hot_keys is None:
            break
        hot_dfs = [
            materialize(lookup_join(df, hot_keys, "_key", "semi").distinct())
            for df in (probes, entries)
        ]
        candidates.append(
            _join_hot_keys(
                *(df.filter(f"_open <= {MAX_EDITS}") for df in hot_dfs), on, best_by
            )
        )
        probes, entries = (df.filter(f"_open > {MAX_EDITS}") for df in hot_dfs)
    # A pair can match on many keys. The generator keeps the distance filter from being pushed below distinct().
    distance = explode(
        array(
            levenshtein(
                quote_identifier(left_col), quote_identifier(right_col), MAX_EDITS
            )
        )
    )
    pairs = reduce(DataFrame.union, candidates).distinct()
    matches = pairs.withColumn("distance", distance).filter("distance >= 0")
    return (
        dedup_first(matches, left.columns, ["distance", *best_by])
        if best_by
        else matches
    )
