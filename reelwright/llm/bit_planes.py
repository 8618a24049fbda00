"""Exact integer inner products by the method of Four Russians (Arlazarov and others, 1970).

A candidate is stored as bit planes in two's complement: plane p holds bit p of every component, eight
components to a byte. An anchor gets a table of the 256 subset sums of each eight of its components.
One lookup with a plane's byte thus does the work of eight multiplications, and shifting and adding
the planes' totals gives the whole product. These run in the tasks of :mod:`reelwright.llm.hard_negatives`.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GROUP_SIZE = 8

# Candidates are looked up this many at a time, so that their running sums stay in the processor's cache.
_CACHED_ROWS = 1024


def pack_planes(vectors: pa.ListArray) -> pa.BinaryArray:
    """Each integer vector as one byte for its number of planes, then the planes from the sign down.

    A vector has only as many planes and groups as its own components need.
    """
    packed: list[bytes] = [b""] * len(vectors)
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = vectors.take(rows).flatten().to_numpy().reshape(len(rows), length)
        magnitudes = np.maximum(matrix, ~matrix).max(axis=1, initial=0)
        depths = [magnitude.bit_length() + 1 for magnitude in magnitudes.tolist()]
        bits = (matrix >> plane & 1 for plane in reversed(range(max(depths))))
        planes = np.stack(
            [np.packbits(plane, axis=1, bitorder="little") for plane in bits], axis=1
        )
        for row, depth, own in zip(rows, depths, planes, strict=True):
            packed[row] = bytes([depth]) + own[-depth:].tobytes()
    return pa.array(packed, pa.binary())


def build_subset_sum_tables(anchors: Sequence[np.ndarray]) -> np.ndarray:
    """``tables[g, byte, a]`` sums those components in group g of anchor a whose bits the byte has.

    The tables take the narrowest type in which no sum of an anchor's components can overflow.
    """
    groups = -(-max(map(len, anchors)) // GROUP_SIZE)
    components = np.zeros((groups * GROUP_SIZE, len(anchors)), np.int64)
    for column, anchor in zip(components.T, anchors, strict=True):
        column[: len(anchor)] = anchor
    narrowest = np.min_scalar_type(-1 - int(np.abs(components).sum(axis=0).max()))
    components = components.astype(narrowest).reshape(
        groups, GROUP_SIZE, 1, len(anchors)
    )
    tables = np.zeros((groups, 2**GROUP_SIZE, len(anchors)), narrowest)
    for bit in range(GROUP_SIZE):
        tables[:, 2**bit : 2 ** (bit + 1)] = tables[:, : 2**bit] + components[:, bit]
    return tables


def _shift_and_add(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The products of candidates that have the bytes ``planes[p, g, candidate]`` with all anchors."""
    scores = np.zeros((planes.shape[2], tables.shape[2]), np.int64)
    for plane_no, plane in enumerate(planes):
        total = np.zeros(scores.shape, tables.dtype)
        for table, group in zip(tables, plane, strict=False):
            total += table.take(group, axis=0)
        scores <<= 1
        scores += total if plane_no else -total
    return scores


class PackedCandidates:
    """The results of :func:`pack_planes`, sorted by shape so that they can be looked up together."""

    def __init__(self, packed: pa.BinaryArray) -> None:
        data = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
        sizes = pc.binary_length(packed).to_numpy().astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        self._shapes = []
        for size, depth in set(zip(sizes.tolist(), data[starts].tolist(), strict=True)):
            rows = np.flatnonzero((sizes == size) & (data[starts] == depth))
            own = np.lib.stride_tricks.sliding_window_view(data, size)[starts[rows], 1:]
            self._shapes.append(
                (rows, own.T.reshape(depth, (size - 1) // depth, len(rows)))
            )

    def scores(self, tables: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """One row per anchor, with its products with the ``chosen`` candidates in their order.

        Components that only one of two vectors has count as zero.
        """
        scores = np.empty((tables.shape[2], chosen.sum()), np.int64)
        columns = np.cumsum(chosen) - 1
        for rows, planes in self._shapes:
            wanted = np.flatnonzero(chosen[rows])
            for few in np.split(wanted, range(_CACHED_ROWS, len(wanted), _CACHED_ROWS)):
                scores[:, columns[rows[few]]] = _shift_and_add(
                    tables, planes.take(few, axis=2)
                ).T
        return scores
