"""The fill-in-the-middle transformation (Bavarian et al., 2022), used to train a model to infill.

Each text is cut at two unit boundaries, and its middle is moved to the end, delimited by sentinels. The cuts
and the format are derived from a hash of the id, so reruns and task retries are deterministic. A UDF locates
the cuts with the Fenwick tree in :mod:`reelwright.llm.block_counts` and returns three numbers per text; Spark
expressions reorder the segments. No shuffle is required.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    get,
    lit,
    sha2,
    split,
    substring,
    when,
)

from reelwright.llm.block_counts import BlockCounts
from reelwright.llm.corpus import (
    select_id_and_text,
    slice_batch_by_bytes,
    get_utf8_buffers,
)

PLAIN, PSM, SPM = "plain", "psm", "spm"

_SLICE_BYTES = 4 * 2**20


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def _starts_code_point(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


# Whether a unit ends between two adjacent bytes. A word includes its leading whitespace, and a line its
# trailing line feed. Any remainder at the end of a text also counts as a unit.
_UNIT_BOUNDARY_PREDICATES = {
    "word": lambda left, right: ~_is_space(left) & _is_space(right),
    "line": lambda left, right: left == 0x0A,
    "character": lambda left, right: _starts_code_point(right),
}


@dataclass(frozen=True)
class InfillingConfig:
    """Sampling and formatting options for the fill-in-the-middle transformation.

    ``percent`` of the texts are cut at ``unit`` boundaries (word, line or character). Of those,
    ``spm_percent`` use suffix-prefix-middle (SPM) order and the rest prefix-suffix-middle (PSM). The
    ``sentinels`` mark the start of the prefix, suffix and middle, respectively.
    """

    percent: int = 50
    spm_percent: int = 80
    unit: str = "word"
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")
    seed: int = 42

    def __post_init__(self) -> None:
        if self.unit not in _UNIT_BOUNDARY_PREDICATES:
            raise ValueError(
                f"The unit must be one of {list(_UNIT_BOUNDARY_PREDICATES)}."
            )
        overlapping = any(
            (a != b and a in b) or any(b.startswith(a[i:]) for i in range(1, len(a)))
            for a, b in product(self.sentinels, repeat=2)
        )
        if len(set(self.sentinels)) != 3 or overlapping:
            raise ValueError(
                "Texts can be restored only with three different sentinels that cannot overlap."
            )


def find_cuts(
    texts: pa.Array, random_values: np.ndarray, unit: str
) -> list[np.ndarray]:
    """Return each text's unit count, and its prefix and middle lengths in code points.

    The cut positions, in units, are the text's two ``random_values`` modulo (unit count + 1).
    """
    data, offsets = get_utf8_buffers(texts)
    unit_ends = np.zeros(len(data), bool)
    unit_ends[:-1] = _UNIT_BOUNDARY_PREDICATES[unit](data[:-1], data[1:])
    unit_ends[offsets[offsets > 0] - 1] = True
    counts = BlockCounts(unit_ends, _starts_code_point(data))
    units_before, code_points_before = counts.before(offsets)
    num_units = np.diff(units_before)
    middle_start, middle_end = (
        counts.code_points_through(units_before[:-1] + cut)
        for cut in np.sort(random_values % (num_units + 1), axis=0)
    )
    return [
        num_units,
        middle_start - code_points_before[:-1],
        middle_end - middle_start,
    ]


def _seeded_hash_columns(seed: int) -> list[Column]:
    """Return the first four 32-bit words of the SHA-256 of ``<seed>:<doc_id>``."""
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    return [
        conv(substring(digest, 1 + 8 * word, 8), 16, 10).cast("bigint")
        for word in range(4)
    ]


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and the transformed ``output``.

    A text stays ``plain``, with null lengths, if it is not sampled, is empty or contains a sentinel. Null
    texts and ids are treated as empty strings for cutting and hashing. If the two cuts coincide, the middle is
    empty. Texts of any length are processed in full, in linear time and memory. Duplicate rows get identical
    results, other columns are ignored regardless of their names, and empty input produces an empty result.
    """
    unit = config.unit

    @arrow_udf("units bigint, prefix bigint, middle bigint")
    def find_cuts_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for chunk in slice_batch_by_bytes(
                pa.record_batch(list(columns), ["text", "first", "second"]),
                _SLICE_BYTES,
            ):
                cuts = find_cuts(
                    chunk["text"], np.stack([chunk["first"], chunk["second"]]), unit
                )
                yield pa.StructArray.from_arrays(cuts, ["units", "prefix", "middle"])

    first_cut_hash, second_cut_hash, sample_hash, form_hash = _seeded_hash_columns(
        config.seed
    )
    text, form = col("text"), col("form")
    is_plain = (text == "") | (sample_hash % 100 >= config.percent)
    for sentinel in config.sentinels:
        is_plain |= text.contains(sentinel)
    sampled_form = (
        when(is_plain, PLAIN)
        .when(form_hash % 100 < config.spm_percent, SPM)
        .otherwise(PSM)
    )

    segment_exprs = (
        "substring(text, 1, int(cuts.prefix))",
        "substring(text, int(cuts.prefix) + 1, int(cuts.middle))",
        "substring(text, int(cuts.prefix + cuts.middle) + 1)",
    )
    prefix, middle, suffix = map(expr, segment_exprs)
    prefix_token, suffix_token, middle_token = map(lit, config.sentinels)
    output = (
        when(
            form == PSM,
            concat(prefix_token, prefix, suffix_token, suffix, middle_token, middle),
        )
        .when(
            form == SPM,
            concat(suffix_token, suffix, prefix_token, prefix, middle_token, middle),
        )
        .otherwise(text)
    )
    return (
        select_id_and_text(docs)
        .withColumn("cuts", find_cuts_udf(text, first_cut_hash, second_cut_hash))
        .withColumn("form", sampled_form)
        .select(
            "doc_id",
            "cuts.units",
            "form",
            when(form != PLAIN, col("cuts.prefix")).alias("prefix_chars"),
            when(form != PLAIN, col("cuts.middle")).alias("middle_chars"),
            output.alias("output"),
        )
    )


def restore_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from the ``output`` and ``form`` of :func:`fill_in_middle`."""
    segments = split(output, "|".join(map(re.escape, config.sentinels)))
    first, second, middle = (get(segments, index) for index in (1, 2, 3))
    return (
        when(form == PSM, concat(first, middle, second))
        .when(form == SPM, concat(second, middle, first))
        .otherwise(output)
    )
