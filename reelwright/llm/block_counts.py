"""Find the end of a text's k-th unit without materializing its units, for :mod:`reelwright.llm.fill_in_middle`.

UTF-8 text is split into fixed-size byte blocks, whose boundaries may fall inside a character. A Fenwick
tree (Fenwick, 1994) stores the number of unit ends and code point starts in each block. Queries
are vectorized, so all texts in a batch are concatenated, indexed by one tree and searched in a
single traversal.
"""

import numpy as np

BLOCK_BYTES = 64
UNITS, CODE_POINTS = 0, 1


class BlockCounts:
    """Prefix sums of two per-byte flags: whether the byte ends a unit, and whether it starts a code point."""

    def __init__(self, unit_ends: np.ndarray, code_point_starts: np.ndarray) -> None:
        num_blocks = len(unit_ends) // BLOCK_BYTES + 1
        bits = np.zeros((2, num_blocks * BLOCK_BYTES // 8), np.uint8)
        for row, flags in zip(bits, (unit_ends, code_point_starts), strict=True):
            row[: -(-len(flags) // 8)] = np.packbits(flags)
        self._bits = bits.reshape(2, num_blocks, -1)

        # Node i (1-based) stores the sum over the blocks in (i - lowest_bit(i), i].
        self._tree = np.zeros((2, num_blocks + 1), np.int64)
        self._tree[:, 1:] = np.bitwise_count(bits.view(np.uint64))
        self._spans = [1 << level for level in range(num_blocks.bit_length())]
        for span in self._spans:
            parents = self._tree[:, 2 * span :: 2 * span]
            parents += self._tree[:, span :: 2 * span][:, : parents.shape[1]]

    def _within(self, blocks: np.ndarray) -> np.ndarray:
        """Return the prefix sums of both flags within each of ``blocks``, starting with the empty prefix."""
        flags = np.unpackbits(self._bits[:, blocks], axis=2)
        return np.pad(flags, [(0, 0), (0, 0), (1, 0)]).cumsum(axis=2, dtype=np.int8)

    def before(self, positions: np.ndarray) -> np.ndarray:
        """Return the ``UNITS`` and ``CODE_POINTS`` counts for the bytes before each position."""
        nodes, byte_offsets = np.divmod(positions.astype(np.int64), BLOCK_BYTES)
        counts = self._within(nodes)[:, np.arange(len(nodes)), byte_offsets].astype(
            np.int64
        )
        while nodes.any():
            counts += self._tree[:, nodes]
            nodes &= nodes - 1
        return counts

    def code_points_through(self, unit_counts: np.ndarray) -> np.ndarray:
        """Return the number of code points in the first k units, for each k in ``unit_counts``.

        Binary lifting skips every block that ends before the k-th unit does, so only the next
        block needs to be scanned.
        """
        nodes = np.zeros(len(unit_counts), np.int64)
        prefix_sums = np.zeros((2, len(unit_counts)), np.int64)
        for span in reversed(self._spans):
            next_sums = prefix_sums + self._tree.take(nodes + span, axis=1, mode="clip")
            can_advance = (nodes + span < self._tree.shape[1]) & (
                next_sums[UNITS] < unit_counts
            )
            nodes += span * can_advance
            prefix_sums = np.where(can_advance, next_sums, prefix_sums)
        in_block_sums = self._within(nodes)
        boundaries = (
            in_block_sums[UNITS] >= (unit_counts - prefix_sums[UNITS])[:, None]
        ).argmax(axis=1)
        return (
            prefix_sums[CODE_POINTS]
            + in_block_sums[CODE_POINTS, np.arange(len(unit_counts)), boundaries]
        )
