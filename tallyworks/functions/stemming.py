"""Porter stemmer for English, following M. F. Porter, "An algorithm for suffix stripping" (1980)."""

import re
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyworks.functions.columns import ColumnOrName

# Suffix-to-replacement mappings for steps 1a, 2, 3 and 4 of the paper.
PLURALS = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
DERIVED_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
FINAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)


def _consonant_vowel_pattern(word: str) -> str:
    """Encode each letter as ``c`` (consonant) or ``v`` (vowel). A ``y`` after a consonant counts as a vowel."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    return (
        _measure(word) == 1
        and _consonant_vowel_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _replace_suffix(
    word: str, replacements: Mapping[str, str], min_measure: int
) -> str:
    """Replace the longest matching suffix if the remaining stem's Porter measure is at least ``min_measure``."""
    suffix = max(filter(word.endswith, replacements), key=len, default="")
    base = word.removesuffix(suffix)
    if (
        not suffix
        or _measure(base) < min_measure
        or (suffix == "ion" and not base.endswith(("s", "t")))
    ):
        return word
    return base + replacements[suffix]


def _strip_participle(word: str) -> str:
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, 1)
    base = re.sub("(ed|ing)$", "", word)
    if base == word or "v" not in _consonant_vowel_pattern(base):
        return word
    if base[-1] * 2 == base[-2:] and _consonant_vowel_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if base.endswith(("at", "bl", "iz")) or _is_short(base) else base


def stem_word(word: str) -> str:
    """Stem a word of three or more lowercase ASCII letters. Other words are returned unchanged."""
    if not re.fullmatch("[a-z]{3,}", word):
        return word
    word = _strip_participle(_replace_suffix(word, PLURALS, 0))
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    for replacements, min_measure in (
        (DOUBLE_SUFFIXES, 1),
        (DERIVED_SUFFIXES, 1),
        (FINAL_SUFFIXES, 2),
    ):
        word = _replace_suffix(word, replacements, min_measure)
    if word.endswith("e") and _measure(word[:-1]) > 0 and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def stem(word: ColumnOrName) -> Column:
    """Apply ``stem_word`` to a column. Use this on a deduplicated vocabulary rather than on every token."""

    @F.pandas_udf(StringType())
    def stem_batch(words: pd.Series) -> pd.Series:
        return words.map(stem_word, na_action="ignore")

    return stem_batch(word)
