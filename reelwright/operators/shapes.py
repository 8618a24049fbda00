"""The written forms of free text, induced from the texts themselves.

A text's shape keeps what many texts have in common and abstracts the rest. Numbers become ``9``, and the
words of a stated class, such as months, its symbol. A word that is common in the column stays, because it
is probably a unit or a keyword, and any other becomes ``W``. So "£3.5 million (Leeds)" has the shape
``£9.9 million (W)``, and the commonest shapes tell which parsing rule would pay most.
"""

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    translate,
    trim,
    when,
)

from reelwright.functions.patterns import text_pattern
from reelwright.operators.joins import lookup_join
from reelwright.operators.ordering import rank_rows
from reelwright.scratch import materialize

_WORD = r"\p{L}+"
_OTHER_WORD = "W"


def _outline(text: Column) -> Column:
    """The text with A to Z lowered, each number as 9, and single spaces only between other characters."""
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return trim(
        regexp_replace(
            regexp_replace(lowered, "[0-9]+", "9"), text_pattern(r"\s+"), " "
        )
    )


def _tallied(texts: DataFrame, *keys: str | Column) -> DataFrame:
    return texts.groupBy(*keys).agg(
        F.sum("records").alias("records"), F.min("first").alias("first")
    )


def _common_words(outlines: DataFrame, one_in: int) -> DataFrame:
    """Each ``term``, a field and a word, that at least one in so many of the field's values have."""
    words = explode(array_distinct(regexp_extract_all("outline", lit(_WORD), 0))).alias(
        "word"
    )
    uses = (
        outlines.select("field", "records", words)
        .groupBy("field", "word")
        .agg(F.sum("records").alias("uses"))
    )
    totals = outlines.groupBy("field").agg(F.sum("records").alias("total"))
    common = lookup_join(uses, totals, "field").filter(
        col("uses") * one_in >= col("total")
    )
    return common.selectExpr("struct(field, word) AS term", "true AS is_common")


def written_forms(
    texts: DataFrame, classes: Mapping[str, Sequence[str]], one_in: int = 50
) -> DataFrame:
    """Per ``field`` and ``shape``: its ``records``, the ``first_pos`` with its ``example``, and its ``place``.

    ``texts`` has a ``field``, a ``text`` that is not null, the number of ``records`` with it and the
    ``first_pos`` of those. ``classes`` maps capital symbols to their words. A word is common if one in
    ``one_in`` of its field's records has it. Texts that differ only in their numbers are merged before any
    word is looked at, and words are matched by a join, so neither texts nor words need fit in a task.
    """
    earliest = texts.withColumn("first", expr("struct(first_pos, text AS example)"))
    merged = _tallied(earliest, "field", _outline(col("text")).alias("outline"))
    outlines = materialize(
        merged.withColumn("outline_no", monotonically_increasing_id())
    )

    # Every outline, even an empty one, ends with a piece whose word is empty.
    pieces = regexp_extract_all("outline", lit(r"\P{L}*+\p{L}*+"), 0)
    words = (
        outlines.select(
            "outline_no", "field", posexplode(pieces).alias("piece_no", "piece")
        )
        .withColumns(
            {
                "gap": regexp_extract("piece", r"^\P{L}*", 0),
                "word": regexp_extract("piece", _WORD, 0),
            }
        )
        .withColumn("term", struct("field", "word"))
    )
    word = col("word")
    symbol = when(word == "", word)
    for own_symbol, members in classes.items():
        symbol = symbol.when(
            word.isin([member.lower() for member in members]), own_symbol
        )
    symbol = symbol.when(col("is_common"), word).otherwise(_OTHER_WORD)
    shaped = struct("piece_no", concat("gap", symbol).alias("shaped"))
    shapes = (
        lookup_join(words, _common_words(outlines, one_in), "term", "left")
        .groupBy("outline_no")
        .agg(array_join(sort_array(collect_list(shaped))["shaped"], "").alias("shape"))
    )
    forms = _tallied(outlines.join(shapes, "outline_no"), "field", "shape").selectExpr(
        "* EXCEPT (first)", "first.*"
    )
    return rank_rows(forms, [desc("records"), "first_pos"], "place", by=["field"])
