"""Executor-side record boundary detection for :mod:`reelwright.sources.large_files`.

Spark's text reader splits a file into pieces at every separator, even in the middle of a record. A piece
starts a record if it begins outside quotes and brackets. A task cannot know its initial quote state, so it
scans its pieces for both cases: row 0 of an array assumes a start outside quotes, row 1 inside quotes.
"""

from collections.abc import Callable, Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class StateTransitions(NamedTuple):
    """Each piece's final quote state, its change in bracket depth, and whether it can start a record."""

    ends_quoted: np.ndarray
    deepens: np.ndarray
    may_start: np.ndarray


class RecordSyntax(NamedTuple):
    """How a format delimits records. ``enclosing`` is the number of outer brackets opened in the first piece."""

    separator: str
    enclosing: int
    steps: Callable[[pa.BinaryArray], StateTransitions]


# Match a CSV line that ends inside a quoted field. In a well-formed file that means an odd number of quotes,
# but as in Spark's reader, a quote in the middle of a field is treated as literal text.
_OPEN_FIELD = '"(?:[^"]|"")*'
_ENDS_QUOTED = f'^(?:(?:{_OPEN_FIELD}")?(?:[^",][^,]*)?,)*{_OPEN_FIELD}$'

_DEPTH_DELTAS = np.isin(np.arange(256), list(b"[{")).astype(int) - np.isin(
    np.arange(256), list(b"]}")
)
_IS_JSON_DELIMITER = np.isin(np.arange(256), list(b'[{]}"'))


def _prepend(prefix: bytes, pieces: pa.BinaryArray) -> pa.BinaryArray:
    return pc.binary_join_element_wise(prefix, pieces, b"")


def _concat_with_offsets(pieces: pa.BinaryArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated pieces and the start offset of each."""
    sizes = pc.binary_length(pieces).to_numpy()
    return (
        pc.binary_join(pa.ListArray.from_arrays([0, len(pieces)], pieces), b"")[
            0
        ].as_py(),
        np.cumsum(sizes) - sizes,
    )


def _csv_transitions(lines: pa.BinaryArray) -> StateTransitions:
    ends_quoted = np.array(
        [
            pc.match_substring_regex(variant, _ENDS_QUOTED)
            for variant in (lines, _prepend(b'"', lines))
        ]
    )
    is_empty = np.array(pc.is_in(lines, pa.array([b"", b"\r"])))
    return StateTransitions(ends_quoted, np.zeros(ends_quoted.shape, int), ~is_empty)


def _json_transitions(pieces: pa.BinaryArray) -> StateTransitions:
    """Compute JSON state transitions. Pieces follow commas, so none begins inside an escape sequence."""
    data, offsets = _concat_with_offsets(_prepend(b",", pieces))
    masked = np.frombuffer(
        data.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    positions = np.flatnonzero(_IS_JSON_DELIMITER[masked])
    delimiters = masked[positions]
    piece_ids = np.searchsorted(offsets, positions, "right") - 1
    is_quote = delimiters == ord('"')
    quote_counts = np.bincount(piece_ids[is_quote], minlength=len(pieces))
    parity = (
        np.cumsum(is_quote) - (np.cumsum(quote_counts) - quote_counts)[piece_ids]
    ) % 2
    depth_deltas = [
        np.bincount(
            piece_ids, _DEPTH_DELTAS[delimiters] * (parity == state), len(pieces)
        )
        for state in (0, 1)
    ]
    return StateTransitions(
        np.array([quote_counts % 2 == 1, quote_counts % 2 == 0]),
        np.array(depth_deltas, int),
        np.ones(len(pieces), bool),
    )


CSV = RecordSyntax("\n", 0, _csv_transitions)
JSON_ARRAY = RecordSyntax(",", 1, _json_transitions)

# A block's scan result for one initial quote state. ``lowest`` is the minimum depth, relative to the block
# start, at which a piece could start a record, and ``records`` is the number of such pieces.
_SCAN_RESULT_TYPE = pa.struct(
    {
        "ends_quoted": pa.bool_(),
        "deepens": pa.int64(),
        "lowest": pa.int64(),
        "records": pa.int64(),
    }
)
BLOCK_SCHEMA = pa.schema(
    {
        "file_id": pa.string(),
        "file_size": pa.int64(),
        "place": pa.struct({"split": pa.int64(), "serial": pa.int64()}),
        "size": pa.int64(),
        "data": pa.binary(),
        "ways": pa.list_(_SCAN_RESULT_TYPE),
        "starts": pa.list_(pa.list_(pa.int32())),
    }
)


def _apply_transitions(
    transitions: StateTransitions, starts_quoted: bool
) -> tuple[tuple[bool, int, int | None, int], np.ndarray]:
    """Return a block's scan result and candidate record starts (piece indices) for one initial quote state.

    Each piece preserves the quote state, toggles it, or resets it to a fixed value. The state at any
    position is therefore the value of the last reset, flipped once for each toggle since.
    """
    from_outside, from_inside = transitions.ends_quoted
    toggles = np.cumsum(np.append(0, from_outside & ~from_inside))
    last_reset = np.maximum.accumulate(
        np.append(True, from_outside == from_inside) * np.arange(len(toggles))
    )
    in_quotes = (
        np.append(starts_quoted, from_outside)[last_reset]
        + toggles
        - toggles[last_reset]
    ) % 2
    depths = np.cumsum(np.append(0, np.choose(in_quotes[:-1], transitions.deepens)))
    candidates = np.flatnonzero((in_quotes[:-1] == 0) & transitions.may_start)
    min_depth = int(depths[candidates].min()) if len(candidates) else None
    start_indices = candidates[depths[candidates] == min_depth]
    return (
        bool(in_quotes[-1]),
        int(depths[-1]),
        min_depth,
        len(start_indices),
    ), start_indices


def build_blocks(
    batches: Iterator[pa.RecordBatch], syntax: RecordSyntax, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate each split's pieces, prefixed with the separator, into blocks of about ``block_bytes``."""
    block_ids, previous_split = count(), None
    for batch in filter(len, batches):
        is_boundary = (
            np.diff(
                np.cumsum(pc.binary_length(batch["piece"]).to_numpy() + 1)
                // block_bytes
            )
            > 0
        )
        for column in (batch["file_id"], batch["split"]):
            is_boundary |= np.array(pc.not_equal(column[1:], column[:-1]), bool)
        for start, stop in pairwise([0, *np.flatnonzero(is_boundary) + 1, len(batch)]):
            file_id, file_size, split = (
                batch[name][start].as_py() for name in ("file_id", "file_size", "split")
            )
            pieces = batch["piece"][start:stop]
            transitions = syntax.steps(pieces)
            if split == 0 and previous_split != (file_id, split):
                transitions.deepens[:, 0] -= syntax.enclosing
            previous_split = file_id, split
            data, offsets = _concat_with_offsets(
                _prepend(syntax.separator.encode(), pieces)
            )
            scan_results, start_indices = zip(
                _apply_transitions(transitions, False),
                _apply_transitions(transitions, True),
                strict=True,
            )
            row = (
                file_id,
                file_size,
                (split, next(block_ids)),
                len(data),
                data,
                scan_results,
                [offsets[idx] for idx in start_indices],
            )
            yield pa.record_batch([[value] for value in row], BLOCK_SCHEMA)


def extract_inner_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the records between consecutive ``starts`` offsets of each block, numbered from ``earlier + 1``."""
    for batch in batches:
        for row_index, (data, starts, prior_count) in enumerate(
            zip(batch["data"], batch["starts"], batch["earlier"])
        ):
            record_count = len(starts) - 1
            offsets = pa.py_buffer(starts.values.to_numpy())
            texts = pa.Array.from_buffers(
                pa.binary(), record_count, [None, offsets, data.as_buffer()]
            )
            file_metadata = batch.select(["file_id", "file_records"]).take(
                np.full(record_count, row_index)
            )
            record_numbers = pa.array(prior_count.as_py() + 1 + np.arange(record_count))
            yield file_metadata.append_column(
                "record_no", record_numbers
            ).append_column("text", texts)
