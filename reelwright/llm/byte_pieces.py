"""Batch encoding for byte-level tokenizers that encodes each distinct piece of text only once.

A byte-level tokenizer always starts a new word at a space or line feed followed by non-whitespace,
and treats such a line feed as a separate word. It also always ends a word between a letter and
punctuation. The pieces between these split points therefore have context-independent token ids, and
most are duplicates. Other tokenizers fall back to encoding each full text. In both cases, the ids match
those of the ``tokenizers`` library.
"""

import os
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from reelwright.llm.corpus import slice_batch_by_bytes, get_utf8_buffers
from reelwright.llm.piece_memory import ID_LISTS, PieceCache, build_piece_keys

# UTF-8 lead bytes of whitespace characters.
_WHITESPACE_LEAD_BYTES = bytes(
    [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

# The text size at which the tokenizer is fastest, and the batch size per tokenizer call.
_RUN_BYTES = 2**11
_CALL_BYTES = 2**15


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


class _SplitPointFinder:
    """Finds safe split points. The library extracts ``special_tokens`` first, so splits never touch them."""

    def __init__(self, special_tokens: list[bytes]) -> None:
        self.starts_word = ~_build_byte_mask(
            _WHITESPACE_LEAD_BYTES + b"".join(token[:1] for token in special_tokens)
        )
        self._is_mark = _build_byte_mask(
            string.punctuation.encode()
        ) & ~_build_byte_mask(b"".join(special_tokens))
        self._is_letter = _build_byte_mask(string.ascii_letters.encode())

    def bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the start offset of each piece of the texts at ``text_offsets``, followed by the end offset."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        separators = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        separators = separators[~is_boundary.take(separators + 1)]
        separators = separators[self.starts_word.take(data.take(separators + 1))]
        punctuation = np.flatnonzero(self._is_mark.take(data))
        is_boundary[separators] = True
        is_boundary[separators[data.take(separators) == ord("\n")] + 1] = True
        is_boundary[punctuation[self._is_letter[data[punctuation - 1]]]] = True
        return np.flatnonzero(is_boundary)


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder()
    is_supported = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and vocabulary.keys() >= set(pre_tokenizer.alphabet())
        and not any(set(token.content) & set(" \n") for token in added_tokens.values())
        and not any(
            token.lstrip or token.rstrip or token.single_word
            for token in added_tokens.values()
        )
    )
    if not is_supported:
        return None
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    sizes[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return sizes


class PieceEncoder:
    """Encodes Arrow arrays of non-null texts as token id lists, without adding special tokens.

    Token ids of short pieces are kept in a cache of about ``memory_bytes``.
    """

    def __init__(self, tokenizer: Tokenizer, memory_bytes: int = 64 * 2**20) -> None:
        self._tokenizer = tokenizer
        self._token_bytes = _token_bytes(tokenizer)
        self._memory = PieceCache(memory_bytes)
        self._cuts = _SplitPointFinder(
            [
                token.content.encode()
                for token in tokenizer.get_added_tokens_decoder().values()
            ]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = get_utf8_buffers(texts)
        if self._token_bytes is None or not len(data):
            return self._encode_each(texts)
        piece_offsets = self._cuts.bounds(data, text_offsets)
        ids = self._encode_pieces(
            _split_at_offsets(data, piece_offsets),
            build_piece_keys(data, piece_offsets),
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(piece_offsets, text_offsets)), ids.values
        )

    def _encode_pieces(self, pieces: pa.StringArray, keys: np.ndarray) -> pa.ListArray:
        cache_indices, cache_misses = self._memory.find(keys)
        if len(cache_misses):
            uncached = pieces.take(cache_misses).dictionary_encode()
            first_index = self._memory.add(
                build_piece_keys(*get_utf8_buffers(uncached.dictionary)),
                self._encode_distinct(uncached.dictionary),
            )
            cache_indices[cache_misses] = first_index + uncached.indices.to_numpy()
        return self._memory.ids.take(cache_indices)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        parts = [pa.array([], ID_LISTS)]
        for batch in slice_batch_by_bytes(
            pa.record_batch({"text": texts}), _CALL_BYTES
        ):
            encodings = self._tokenizer.encode_batch_fast(
                batch["text"].to_pylist(), add_special_tokens=False
            )
            parts.append(pa.array([encoding.ids for encoding in encodings], ID_LISTS))
        return pa.concat_arrays(parts)

    def _encode_distinct(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each run of pieces as one text, then split the token ids back into pieces by byte offset."""
        data, offsets = get_utf8_buffers(pieces)
        starts = offsets[:-1]
        fits_in_run = np.diff(starts // _RUN_BYTES, prepend=-1) == 0
        second_byte_offsets = np.minimum(starts + 1, offsets[1:] - 1)
        continues_run = (
            fits_in_run
            & (data[starts] == ord(" "))
            & self._cuts.starts_word[data[second_byte_offsets]]
        )
        ids = self._encode_each(
            _split_at_offsets(data, np.append(starts[~continues_run], len(data)))
        ).flatten()
        token_ends = np.cumsum(self._token_bytes[ids.to_numpy()])
        return pa.ListArray.from_arrays(
            np.searchsorted(token_ends, offsets, "right").astype(np.int32), ids
        )
