"""Equi-joins that keep partitions balanced when the join key is skewed."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from reelwright.functions.names import quoted_col, quote_identifier
from reelwright.operators.columns import rename_columns
from reelwright.scratch import cached

_RIGHT_KEY = "_right_key"
_MIN_ROWS_PER_TASK = 20_000


def _null_safe_join(left: DataFrame, right: DataFrame, on: str, how: str) -> DataFrame:
    join_condition = quoted_col(on).eqNullSafe(quoted_col(_RIGHT_KEY))
    return left.join(right.withColumnRenamed(on, _RIGHT_KEY), join_condition, how).drop(
        _RIGHT_KEY
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to a ``lookup`` with few rows per key.

    Spark broadcasts the lookup if it is small enough, and otherwise splits a hot key across many
    tasks. However, it skips this skew optimization when the join shares its shuffle with an aggregation
    on the same key, which is how most lookups are built. A null-safe join hashes its key differently,
    so it always gets its own shuffle. Null keys still never match.
    """
    return _null_safe_join(rows, lookup.filter(quoted_col(on).isNotNull()), on, how)


@contextmanager
def repeated_lookups(
    rows: DataFrame, on: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins ``rows`` to successive lookups, shuffling ``rows`` only once.

    The rows are partitioned by key, sorted and cached. Adaptive query execution cannot split partitions
    without a shuffle, so hot keys are salted here: their rows are spread across partitions, and the
    matching lookup rows are replicated. A key is hot if it would fill a partition by itself, so there
    are fewer hot keys than partitions.
    """
    row_count = rows.count()
    max_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Spark does not treat a single partition as hash-partitioned, and would reshuffle it for every lookup.
    num_partitions = max(
        2, min(max_partitions, math.ceil(row_count / _MIN_ROWS_PER_TASK))
    )
    hot_keys_df = (
        rows.groupBy(quoted_col(on))
        .count()
        .filter(col("count") > row_count / num_partitions)
    )
    is_hot = quoted_col(on).isin([row[0] for row in hot_keys_df.collect()])
    num_salts = when(is_hot, num_partitions).otherwise(1)
    row_salt = pmod(F.hash(*map(quoted_col, rows.columns)), num_salts)
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    keys = [quoted_col(on), col("_salt")]
    salted_df = rows.withColumn("_salt", row_salt).repartition(num_partitions, *keys)
    with cached(salted_df.sortWithinPartitions(*keys)) as cached_df:

        def join_to_lookup(lookup: DataFrame) -> DataFrame:
            return cached_df.join(
                lookup.withColumn("_salt", exploded_salts), [on, "_salt"]
            ).drop("_salt")

        yield join_to_lookup


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], num_words: int = 2**21
) -> DataFrame:
    """Return all ``rows`` whose ``keys`` have a null-safe match in ``keys_df``, plus a few false positives.

    This reduces a large table before an exact join without shuffling it. It uses a Bloom filter stored
    as a table of at most ``num_words`` 64-bit words, which bounds the broadcast size. The false positive
    rate stays below 1% as long as ``keys_df`` has fewer than four rows per word.
    """
    key_hash = f"xxhash64({', '.join(map(quote_identifier, keys))})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    word_index = expr(f"pmod({key_hash}, {num_words})").alias("_word")
    bloom_filter = keys_df.groupBy(word_index).agg(expr(f"bit_or({bitmask}) AS _marks"))
    joined_df = rows.select("*", word_index).join(broadcast(bloom_filter), "_word")
    return joined_df.filter(f"({bitmask}) & ~_marks = 0").drop("_word", "_marks")


def left_enrich(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str
) -> DataFrame:
    """Left-join the non-key columns of ``right`` onto ``left``. Unmatched rows get nulls."""
    return lookup_join(
        left, right.withColumnRenamed(right_on, left_on), left_on, "left"
    )


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffixes: tuple[str, str],
    match_nulls: bool = False,
) -> DataFrame:
    """Inner-join two DataFrames, adding each side's suffix to overlapping column names.

    Joining on null keys pairs unrelated rows, so nulls match only if ``match_nulls`` is set.
    """
    shared_cols = set(map(str.lower, left.columns)) & set(map(str.lower, right.columns))

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        conflicting_cols = [
            name for name in df.columns if name != on and name.lower() in shared_cols
        ]
        return rename_columns(df, {name: name + suffix for name in conflicting_cols})

    left = add_suffix(left, suffixes[0])
    right = add_suffix(right, suffixes[1])
    return (
        _null_safe_join(left, right, on, "inner")
        if match_nulls
        else left.join(right, on)
    )
