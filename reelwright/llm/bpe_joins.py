"""Merge the encodings of two adjacent chunks into the encoding of their concatenated text.

A chunk boundary can split a word, a special token or a combining character sequence, so nearby tokens may be
wrong. A window around the boundary is re-encoded and expanded until it exactly matches each side on a
run of tokens outside the changed region. Tokens beyond that run are unaffected: words are matched
from left to right, and a token sequence is a valid byte-pair encoding if and only if every adjacent
pair is. In the worst case, such as a single repeated letter, the window expands to the whole text.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

FIRST_REACH = 128

# Exceeds the number of tokens that a contraction or special token can produce when split.
MIN_MATCHING_TOKENS = 16

Encode = Callable[[str], np.ndarray]


class EncodedChunk(NamedTuple):
    """A chunk of text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively halve ``text`` into chunks of at most ``leaf_chars`` characters."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    min_length = min(len(a), len(b))
    mismatches = np.flatnonzero(a[:min_length] != b[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length


def _common_suffix_length(a: np.ndarray, b: np.ndarray) -> int:
    return _common_prefix_length(a[::-1], b[::-1])


def concatenate(
    left: EncodedChunk, right: EncodedChunk, encode: Encode
) -> EncodedChunk:
    """Merge two chunks, doubling the window around their boundary until its tokens match both sides.

    Each half of the window is also encoded separately. It shares one end with the window and the other
    with its chunk, so common prefix and suffix lengths align all three without character offsets.
    """
    radius = FIRST_REACH
    while True:
        before = left.text[-radius:]
        after = right.text[:radius]
        window_ids = encode(before + after)
        before_ids = encode(before)
        after_ids = encode(after)
        prefix_length = _common_prefix_length(window_ids, before_ids)
        suffix_length = _common_suffix_length(window_ids[prefix_length:], after_ids)
        stale_left = len(before_ids) - prefix_length
        stale_right = len(after_ids) - suffix_length
        left_matches = (
            _common_suffix_length(left.ids, before_ids)
            >= stale_left + MIN_MATCHING_TOKENS
        )
        right_matches = (
            _common_prefix_length(right.ids, after_ids)
            >= stale_right + MIN_MATCHING_TOKENS
        )
        if (left_matches or radius >= len(left.text)) and (
            right_matches or radius >= len(right.text)
        ):
            boundary_ids = window_ids[prefix_length : len(window_ids) - suffix_length]
            parts = (
                left.ids[: len(left.ids) - stale_left],
                boundary_ids,
                right.ids[stale_right:],
            )
            return EncodedChunk(left.text + right.text, np.concatenate(parts))
        radius *= 2


def concatenate_tree(leaves: Sequence[EncodedChunk], encode: Encode) -> EncodedChunk:
    """Merge one or more adjacent chunks pairwise using a balanced tree reduction."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    left = concatenate_tree(leaves[:middle], encode)
    right = concatenate_tree(leaves[middle:], encode)
    return concatenate(left, right, encode)
