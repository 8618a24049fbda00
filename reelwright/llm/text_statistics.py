"""Counts that describe a text's shape, computed within each row by built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from reelwright.llm.corpus import WORD

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, though lambdas in the body read it per element."""
    return transform(array(value), body)[0]


def _count_duplicates(items: Column) -> Column:
    """How many items equal an earlier one."""
    return size(items) - size(array_distinct(items))


def _sliding_windows(words: Column) -> Column:
    first_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    return transform(
        first_words,
        lambda _, at: concat_ws(" ", *(words[at + n] for n in range(REPEAT_WINDOW))),
    )


def _duplicate_window_starts(in_order: Column) -> Column:
    """From windows sorted by their text, the sorted starts of those that equal a neighbour."""

    def has_twin(entry: Column, at: Column) -> Column:
        return entry["window"].isin(
            get(in_order, at - 1)["window"], get(in_order, at + 1)["window"]
        )

    return sort_array(F.filter(in_order, has_twin)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Each window adds the words that the one before it did not reach."""
    added = transform(
        starts, lambda s, at: least(s - get(starts, at - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(added, lit(0), lambda total, words: total + words)


def _count_words_in_duplicate_windows(windows: Column) -> Column:
    placed = transform(
        windows, lambda w, at: struct(w.alias("window"), at.alias("start"))
    )
    covered = _let(
        _let(sort_array(placed), _duplicate_window_starts), _count_covered_words
    )
    return when(_count_duplicates(windows) == 0, 0).otherwise(covered)


def text_statistics(text: Column) -> Column:
    """A struct of counts over a whole text that is not null. Words lie between ASCII white space.

    * ``n_words``, and ``word_chars``, the code points in them
    * ``n_symbols``, the characters of ``SYMBOL``, and ``n_capitals``, the upper-case letters
    * ``n_lines``, the lines with a word, and ``n_dup_lines``, those that equal an earlier line
    * ``n_repeat_words``, the words in five-word windows that occur twice or more
    * ``n_stutters``, the words that equal the word before them
    """

    def counts(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        letters = parts["text"]
        found = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(letters, lit(SYMBOL)),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": _let(
                _sliding_windows(words), _count_words_in_duplicate_windows
            ),
            "n_lines": size(lines),
            "n_capitals": regexp_count(letters, lit(r"\p{Lu}")),
            "n_stutters": size(
                F.filter(words, lambda word, at: word == get(words, at - 1))
            ),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in found.items())
        )

    words = regexp_extract_all(text, lit(WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(
        struct(text.alias("text"), words.alias("words"), lines.alias("lines")), counts
    )
