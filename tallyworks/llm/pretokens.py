"""Pre-tokenisation for byte-level BPE: split texts into the words within which merges are applied.

A word is a run of letters, digits or symbols with an optional leading space; a run of whitespace; or an English
contraction suffix. Each boundary depends on only a few neighbouring characters, so splitting is vectorised.
"""

from collections.abc import Sequence

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tallyworks.llm.batches import code_points, map_characters
from tallyworks.llm.ragged import Ragged, sizes_to_offsets

# Suffixes that form a separate word together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# One example per character class: letter, digit and symbol. Whitespace takes the next class index.
_CLASS_EXAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CLASS_EXAMPLES)
_CHAR_CLASS_CACHE: dict[str, int] = {}


def _classify_char(character: str) -> int:
    """Classify a character via ``tokenizers``, whose Unicode data differs from Python's for thousands of characters."""
    if character not in _CHAR_CLASS_CACHE:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        class_matches = [
            len(pre_tokenize(example + character)) == 1 for example in _CLASS_EXAMPLES
        ]
        _CHAR_CLASS_CACHE[character] = (
            class_matches.index(True) if any(class_matches) else _WHITESPACE_CLASS
        )
    return _CHAR_CLASS_CACHE[character]


def split_words(texts: Sequence[str]) -> tuple[Ragged, np.ndarray]:
    """Split texts into words, returning a ragged array of their UTF-8 bytes and each text's word offsets into it."""
    codepoints = code_points(texts)
    char_classes = map_characters(codepoints, _classify_char, np.uint8)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    is_text_boundary = np.zeros(len(codepoints) + 1, bool)
    is_text_boundary[text_offsets] = True

    is_word_boundary = is_text_boundary.copy()
    ends_whitespace_run = (
        (char_classes[:-1] == _WHITESPACE_CLASS)
        & (char_classes[1:] != _WHITESPACE_CLASS)
        & ~is_text_boundary[1:-1]
    )
    is_word_boundary[1:-1] |= (char_classes[:-1] != char_classes[1:]) & (
        codepoints[:-1] != ord(" ")
    )
    is_word_boundary[:-2] |= ends_whitespace_run

    apostrophes = np.flatnonzero((codepoints == ord("'")) & is_word_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[codepoints[matches + offset] == ord(letter)]
        is_word_boundary[matches + 1], is_word_boundary[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    utf8_bytes = np.frombuffer("".join(texts).encode(), np.uint8)
    word_starts = np.flatnonzero(is_word_boundary)
    char_byte_offsets = np.append(
        np.flatnonzero(utf8_bytes >> 6 != 0b10), len(utf8_bytes)
    )
    return Ragged(utf8_bytes, char_byte_offsets[word_starts]), np.searchsorted(
        word_starts, text_offsets
    )
