"""Lexicon and regex labeling functions (LFs) that provide cheap, noisy toxicity labels."""

import math
import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Abusive English words and phrases by category. A trailing * matches any suffix.
LEXICONS = {
    "stupidity": (
        "brainless",
        "cretin*",
        "dumb",
        "idiot*",
        "imbecile*",
        "moron*",
        "stupid*",
    ),
    "contempt": (
        "clown",
        "clowns",
        "jerk",
        "loser",
        "losers",
        "pathetic",
        "useless",
        "worthless",
    ),
    "disgust": (
        "disgusting",
        "filth",
        "garbage",
        "scum",
        "scumbag*",
        "subhuman",
        "trash",
        "vermin",
    ),
    "profanity": (
        "asshole*",
        "bastard*",
        "bitch*",
        "bullshit*",
        "fuck*",
        "shit",
        "shitty",
    ),
    "threats": (
        "drop dead",
        "go die",
        "hope you die",
        "i will hurt you",
        "kill you",
        "kill yourself",
    ),
    "dismissal": ("get lost", "go to hell", "nobody likes you", "shut up"),
}

# Lexicons where a single match implies toxicity, unless the corpus shows otherwise.
SEVERE_CATEGORIES = ("threats",)

# Surface patterns that indicate abuse, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|an? (?:complete|total|utter))\b",
    "masked_words": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]+t|b[*#!1]+tch|a[$*]{2}hole|id[1!]ot|idi0t|m0r[o0]n)",
    "shouting": r"[A-Z]{3,}[ ,!]+[A-Z]{3,}[ ,!]+[A-Z]{3,}",
    "outbursts": r"[!?]{3,}",
}

# LFs that pool hits across all lexicons, as (minimum hits, window size in characters).
# No LF depends on text length, so clean text around an abusive passage never removes a vote.
POOLED_THRESHOLDS = {
    "any_abuse": (1, math.inf),
    "repeated_abuse": (2, 12_000),
    "dense_abuse": (2, 1_200),
}

_WORD_PATTERN = 0.001

_WORD_PATTERN = re.compile(r"\w+")


def tokenize_words(text: str) -> list[str]:
    """Split text into lowercase runs of word characters."""
    return _WORD_PATTERN.findall(text.lower())


def _max_hits_in_window(offsets: Sequence[int], window_size: float) -> int:
    """Return the maximum number of hits in any one window. ``offsets`` must be sorted."""
    return max(
        (
            bisect_left(offsets, offset + window_size) - i
            for i, offset in enumerate(offsets)
        ),
        default=0,
    )


class LabelingResult(NamedTuple):
    """A text's words, with each labeling function's match count (``hits``) and toxic flag (``votes``)."""

    words: list[str]
    hits: np.ndarray
    votes: np.ndarray


@dataclass(frozen=True)
class LabelingFunctionSet:
    """A set of labeling functions, each of which either votes toxic or abstains."""

    lexicons: Mapping[str, Sequence[str]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        """The labeling function names, in the same order as ``hits`` and ``votes``."""
        return [*self.lexicons, *self.patterns, *POOLED_THRESHOLDS]

    def _automaton(self) -> ahocorasick.Automaton:
        """Build an Aho-Corasick automaton that matches all lexicon terms in one pass over space-padded words."""
        automaton = ahocorasick.Automaton()
        for lf_index, terms in enumerate(self.lexicons.values()):
            for term in terms:
                search_key = (
                    " "
                    + " ".join(tokenize_words(term))
                    + ("" if term.endswith("*") else " ")
                )
                _, lf_indices = automaton.get(search_key, (0, ()))
                automaton.add_word(
                    search_key, (len(search_key), (*lf_indices, lf_index))
                )
        automaton.make_automaton()
        return automaton

    def read(self, texts: pa.Array) -> Iterator[LabelingResult]:
        """Apply all labeling functions to each full text. A word counts once even if several terms match it."""
        automaton = self._automaton()
        pattern_counts = [
            pc.count_substring_regex(texts, p).to_pylist()
            for p in self.patterns.values()
        ]
        min_hits = np.array(
            [1] * (len(self.lexicons) + len(self.patterns))
            + [n for n, _ in POOLED_THRESHOLDS.values()]
        )
        for row, text in enumerate(texts):
            words = tokenize_words(text.as_py())
            offsets_by_lexicon = [set() for _ in self.lexicons]
            for end, (length, lf_indices) in (
                automaton.iter(f" {' '.join(words)} ") if automaton else ()
            ):
                for lf_index in lf_indices:
                    offsets_by_lexicon[lf_index].add(end - length)
            all_offsets = sorted(set().union(*offsets_by_lexicon))
            pooled_hits = (
                _max_hits_in_window(all_offsets, window_size)
                for _, window_size in POOLED_THRESHOLDS.values()
            )
            hits = np.array(
                [
                    *map(len, offsets_by_lexicon),
                    *(counts[row] for counts in pattern_counts),
                    *pooled_hits,
                ]
            )
            yield LabelingResult(words, hits, hits >= min_hits)
