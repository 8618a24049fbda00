"""Per-task cache of token ids for previously encoded text pieces, used by :mod:`reelwright.llm.byte_pieces`.

Pieces are keyed by their own bytes, so there are no false hits, and batch lookup time is independent of
the cache size. An evicted piece is simply encoded again.
"""

import numpy as np
import pyarrow as pa

ID_LISTS = pa.list_(pa.int32())

# Pieces longer than this are not cached.
KEY_BYTES = 16

# Approximate memory per entry, including its key, its slots and a few token ids.
_ENTRY_BYTES = 64
_SLOTS_PER_ENTRY = 4

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_piece_keys(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build a key (a column of 64-bit words) for each piece delimited by ``bounds``; oversized pieces get all zeros.

    Bytes are inverted. UTF-8 never contains 0xFF, so a zero byte in a key is always padding.
    """
    padded = np.append(~data, np.zeros(KEY_BYTES, np.uint8))
    sizes = np.diff(bounds)
    sizes[sizes > KEY_BYTES] = 0
    word_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    return np.stack(
        [
            word_view[bounds[:-1] + offset]
            & _LOW_BYTE_MASKS.take(sizes - offset, mode="clip")
            for offset in range(0, KEY_BYTES, 8)
        ]
    )


class PieceCache:
    """A direct-mapped cache of about ``memory_bytes`` that maps piece keys to indices into ``ids``.

    A slot collision evicts the existing piece. The cache is cleared when full, so it adapts to a changing corpus.
    """

    def __init__(self, memory_bytes: int) -> None:
        self._capacity = 1 + memory_bytes // _ENTRY_BYTES
        self._entries = np.zeros(_SLOTS_PER_ENTRY * self._capacity, np.int32)
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros((KEY_BYTES // 8, self._capacity), np.uint64)
        self.ids = pa.array([], ID_LISTS)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.uint64(0)
        for word in keys:
            hashes = (hashes ^ word ^ word >> 29) * _MULTIPLIER
        return ((hashes >> 32) * len(self._entries) >> 32).view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's entry index and the positions of cache misses, whose entry indices are arbitrary."""
        if len(self.ids) >= self._capacity:
            self._forget()
        entries = self._entries.take(self._slots(keys)).astype(np.int64)
        is_miss = keys[0] == 0
        for stored_words, word in zip(self._keys, keys, strict=True):
            is_miss |= stored_words.take(entries) != word
        return entries, np.flatnonzero(is_miss)

    def add(self, keys: np.ndarray, ids: pa.ListArray) -> int:
        """Append distinct pieces and return the first new entry index. All stay valid until the next ``find``."""
        start_index = len(self.ids)
        keys = keys[:, : self._capacity - start_index]
        entries = start_index + np.arange(keys.shape[1])
        self._keys[:, entries], self._entries[self._slots(keys)] = keys, entries
        self.ids = pa.concat_arrays([self.ids, ids])
        return start_index
