"""Bidirectional FM-index over word ids, used to enumerate and count a shard's phrases without scanning its text.

A phrase's occurrences form one interval in the suffix array of the text and an equally sized interval in the suffix
array of the reversed text. The Burrows-Wheeler transform (BWT) holds the preceding words in the first interval and the
following words in the second. Extending a phrase by one word LF-maps one interval and narrows the other.
"""

from functools import cached_property
from typing import NamedTuple

import numpy as np

from tallyworks.llm.batches import expand_ranges

# Word id that terminates a text segment. It never appears in a phrase.
SEPARATOR = 0
LEFT, RIGHT = 0, 1

_ROW_BITS = 32


class Phrases(NamedTuple):
    """Equal-length phrases, each with its interval start in both directions, count, parent index and added word."""

    starts: np.ndarray
    counts: np.ndarray
    parent: np.ndarray
    word: np.ndarray

    def keep(self, mask: np.ndarray) -> "Phrases":
        """Filter the phrases by a boolean mask."""
        return Phrases(*[np.compress(mask, array, axis=-1) for array in self])


def _transform(text: np.ndarray, depth: int) -> np.ndarray:
    """Compute the BWT, using prefix doubling to sort the suffixes by their first ``depth`` words."""
    key, prefix_length = text.astype(np.int64), 1
    while prefix_length < depth:
        rank = key if prefix_length == 1 else np.unique(key, return_inverse=True)[1]
        key = rank << _ROW_BITS | np.roll(rank, -prefix_length)
        prefix_length = 2 * prefix_length
    return text[np.argsort(key) - 1]


def _last_to_first(bwt: np.ndarray) -> np.ndarray:
    """Compute the LF mapping from each suffix's row to the row of the suffix that starts one word earlier."""
    rows = np.arange(len(bwt))
    mapping = np.empty(len(bwt), np.int32)
    mapping[
        np.sort(bwt.astype(np.int64) << _ROW_BITS | rows) & (2**_ROW_BITS - 1)
    ] = rows
    return mapping


class FmIndex:
    """Bidirectional FM-index backed by the BWTs of a text and its reverse."""

    def __init__(self, forward: np.ndarray, backward: np.ndarray) -> None:
        self.transforms = forward, backward

    @classmethod
    def build(cls, text: np.ndarray, depth: int) -> "FmIndex":
        """Index a ``SEPARATOR``-terminated array of word ids for phrases of up to ``depth`` words."""
        return cls(_transform(text, depth), _transform(text[::-1], depth))

    @cached_property
    def _first_words(self) -> np.ndarray:
        return np.sort(self.transforms[LEFT])

    @cached_property
    def _mappings(self) -> list[np.ndarray]:
        return [_last_to_first(bwt) for bwt in self.transforms]

    def empty_phrase(self) -> Phrases:
        """Return the empty phrase, whose extensions are all the unigrams."""
        return Phrases(
            np.zeros((2, 1), int),
            np.array([len(self.transforms[LEFT])]),
            *np.zeros((2, 1), int)
        )

    def extend(self, phrases: Phrases, side: int) -> Phrases:
        """Return every one-word extension of ``phrases`` on the given side that occurs in the text."""
        parent, rows = expand_ranges(
            phrases.starts[side], phrases.starts[side] + phrases.counts
        )
        mapped_rows = np.sort(parent << _ROW_BITS | self._mappings[side][rows]) & (
            2**_ROW_BITS - 1
        )
        word = self._first_words[mapped_rows]
        bounds = np.flatnonzero(np.diff(parent << _ROW_BITS | word, prepend=-1))
        parent = parent[bounds]
        starts = np.empty((2, len(bounds)), np.int32)
        starts[side] = mapped_rows[bounds]
        # In the opposite direction, the extensions partition their parent's interval, ordered by the added word.
        starts[1 - side] = (
            phrases.starts[1 - side][parent]
            + rows[bounds]
            - phrases.starts[side][parent]
        )
        return Phrases(
            starts, np.diff(bounds, append=len(rows)), parent, word[bounds]
        ).keep(word[bounds] != SEPARATOR)

    def extend_both_ways(self, phrases: Phrases) -> Phrases:
        """Return the intersection of the left and right extensions of ``phrases``."""
        left_extensions = self.extend(phrases, LEFT)
        is_right_extension = np.zeros(len(self.transforms[LEFT]), bool)
        is_right_extension[self.extend(phrases, RIGHT).starts[LEFT]] = True
        return left_extensions.keep(is_right_extension[left_extensions.starts[LEFT]])
