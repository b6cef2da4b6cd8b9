"""Finding credentials in text with built-in functions alone: no Python runs on the executors, and nothing is shuffled.

Three patterns find secrets of a known form. Beyond those, every long token of a character class is a candidate. A
window slides over it while its character counts and its Shannon entropy are updated for the one character that
enters and the one that leaves. A token with a window that looks random is a secret, unless the allow-list explains it.
In a path or URL, each part between slashes is a token of its own.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import any_of
from tallyworks.llm.columns import let, unique_column_name, text_or_empty
from tallyworks.llm.spans import find_matches, running_max_end, replace_spans

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
HEX_STRING_PATTERN = r"[0-9a-f]{16,}"
PATTERN_KINDS = ("assign", "access", "hex")


@dataclass(frozen=True)
class CharacterClass:
    """Tokens of ``alphabet`` are secrets if some ``window`` of them has ``min_bits`` of entropy per character."""

    name: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def candidate(self) -> str:
        """The pattern of tokens that hold at least one window."""
        escaped = "".join(f"\\x{{{ord(character):x}}}" for character in self.alphabet)
        return f"[{escaped}]{{{self.window},}}"


# Twenty random characters have about 3.4 bits each in hexadecimal, and about 4.0 in Base64. In one letter case
# they have about 3.8, and fewer than one window in a thousand falls below the bars here. Base32 counts as one case.
CHARACTER_CLASSES = (
    CharacterClass("hex", "0123456789abcdefABCDEF", 20, 3.0),
    CharacterClass("lowercase", "abcdefghijklmnopqrstuvwxyz0123456789", 20, 3.0),
    CharacterClass("uppercase", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 20, 3.0),
    CharacterClass(
        "base64",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-",
        20,
        3.8,
    ),
)

_WORDS_PATTERN = r"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}(?![a-z])|[0-9]++|[+/_-]++(?:[A-Za-z](?![A-Za-z]))?)++"
# Any letters of one case pass for a word. A key shows by switching between letters and digits three times or more, or
# by having both a digit and five consonants in a row.
_SINGLE_CASE_KEY_PATTERN = r"(?=[a-z0-9]++$|[A-Z0-9]++$)(?:(?:\d++|\D++){4}|(?=\D*+\d).*?(?i:[b-df-hj-np-tv-xz]{5}))"

# About three in a thousand Base64 keys have a lower-case word between slashes by chance. Their long parts still count.
_PATH_PATTERN = r"(?:^|/)[a-z][a-z_-]{2,}+/"

# Tokens that look random and are harmless.
ALLOW_LIST = {
    "number": r"^[0-9]+$",
    "words or a path": rf"^(?!{_SINGLE_CASE_KEY_PATTERN}){_WORDS_PATTERN}$",
    "UUID": r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    "integrity hash": r"^sha(?:1|256|384|512)-",
    "placeholder": r"(?i)example|placeholder|changeme|redacted|dummy|x{6}",
    "alphabet": r"(?i)abcdefgh|01234567|qwertyui",
}


def _weight(count: Column) -> Column:
    return count * F.log2(F.greatest(count, F.lit(1)))


def _update_entropy_state(state: Column, symbol: Column, change: int) -> Column:
    """The counts, and their sum of ``count * log2(count)``, after one symbol has entered or left the window."""
    before = F.get(state["counts"], symbol)
    counts = F.transform(
        state["counts"],
        lambda count, index: F.when(index == symbol, count + change).otherwise(count),
    )
    weight = state["weight"] - _weight(before) + _weight(before + change)
    return F.struct(
        counts.alias("counts"), weight.alias("weight"), state["peak"].alias("peak")
    )


def peak_entropy(
    token: Column, characters: CharacterClass, enough: float = math.inf
) -> Column:
    """The highest entropy of any window of a token, in bits per character. The scan rests once it has ``enough``."""
    window = characters.window

    def measured(state: Column) -> Column:
        return state.withField(
            "peak",
            F.greatest(state["peak"], math.log2(window) - state["weight"] / window),
        )

    def scan(symbols: Column) -> Column:
        def step(state: Column, position: Column) -> Column:
            entered = _update_entropy_state(state, F.get(symbols, position), 1)
            oldest = F.get(symbols, position - (window - 1))
            slid = let(
                let(entered, measured),
                lambda full: _update_entropy_state(full, oldest, -1),
            )
            return (
                F.when(state["peak"] >= enough, state)
                .when(position < window - 1, entered)
                .otherwise(slid)
            )

        nothing = F.array_repeat(F.lit(0), len(characters.alphabet))
        empty = F.struct(
            nothing.alias("counts"),
            F.lit(0.0).alias("weight"),
            F.lit(0.0).alias("peak"),
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(symbols) - 1), empty, step)[
            "peak"
        ]

    def place(character: Column) -> Column:
        return F.position(character, F.lit(characters.alphabet)) - 1

    return let(F.transform(F.split(token, ""), place), scan)


def _label_spans(matches: Column, kind: str, rank: int) -> Column:
    """Spans that sort by their start and then by ``rank``."""

    def label(match: Column) -> Column:
        start = match["start"].alias("start")
        end = match["end"].alias("end")
        return F.struct(
            start, F.lit(rank).alias("rank"), end, F.lit(kind).alias("kind")
        )

    return F.transform(matches, label)


def _find_pattern_matches(text: Column) -> list[Column]:
    def long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    return [
        F.filter(find_matches(text, ASSIGNMENT_PATTERN), long_enough),
        find_matches(text, ACCESS_KEY_PATTERN),
        find_matches(text, HEX_STRING_PATTERN),
    ]


def _find_high_entropy_tokens(
    text: Column, characters: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def is_secret(match: Column) -> Column:
        allowed = any_of(match["value"].rlike(pattern) for pattern in allow_list)
        return ~allowed & (
            peak_entropy(match["value"], characters, characters.min_bits)
            >= characters.min_bits
        )

    def parts(match: Column) -> Column:
        def moved(part: Column) -> Column:
            start = part["start"] + match["start"]
            end = part["end"] + match["start"]
            return part.withField("start", start).withField("end", end)

        in_path = F.transform(
            find_matches(match["value"], f"[^/]{{{characters.window},}}"), moved
        )
        return F.when(match["value"].rlike(_PATH_PATTERN), in_path).otherwise(
            F.array(match)
        )

    tokens = find_matches(text, characters.candidate)
    return F.filter(
        F.flatten(F.transform(tokens, parts)) if "/" in characters.alphabet else tokens,
        is_secret,
    )


def _drop_covered_tokens(spans: Column) -> Column:
    def keep(reached: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["rank"] < len(PATTERN_KINDS))
            | (span["end"] > F.get(reached, i)),
        )

    def public(span: Column) -> Column:
        return F.struct(
            *[span[field].alias(field) for field in ("kind", "start", "end")]
        )

    return F.transform(let(running_max_end(spans), keep), public)


def secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = tuple(ALLOW_LIST.values()),
) -> Column:
    """The ``(kind, start, end)`` spans of the secrets in a non-null text, by start and then in the order of kinds.

    The kinds are ``assign``, ``access``, ``hex``, and ``entropy_<class>`` for a random token that no earlier span
    covers. The allow-list holds regular expressions, and suppresses only random tokens.
    """
    found = dict(zip(PATTERN_KINDS, _find_pattern_matches(text)))
    found |= {
        f"entropy_{each.name}": _find_high_entropy_tokens(text, each, allow_list)
        for each in classes
    }
    labelled = [
        _label_spans(matches, kind, rank)
        for rank, (kind, matches) in enumerate(found.items())
    ]
    return let(F.sort_array(F.concat(*labelled)), _drop_covered_tokens)


def find_secrets(docs: DataFrame, **options: Sequence) -> DataFrame:
    """Add the ``secret_spans`` of each whole ``text`` as ``spans``, which replaces an input column of that name.

    Null and empty texts have none. Every row is judged alone, so repeated rows stay repeated and an empty table stays
    empty. A very long text takes memory in proportion to its length.
    """
    return docs.withColumn("spans", secret_spans(text_or_empty(), **options))


def redact_secrets(
    docs: DataFrame,
    replacement: str = "[REDACTED]",
    length_column: str | None = None,
    **options: Sequence,
) -> DataFrame:
    """Replace every secret in ``text``. All rows stay, and one whose text is null or has no secret is left as it is.

    Where a text changes, its new length is put in ``length_column`` if the table has such a column.
    """
    name = unique_column_name(docs, "redacted")

    def redacted(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0, replace_spans(text_or_empty(), spans, replacement)
        )

    changes = {"text": F.coalesce(name, "text")}
    if length_column in docs.columns:
        changes[length_column] = F.coalesce(
            F.length(name).cast(docs.schema[length_column].dataType), length_column
        )
    return (
        docs.withColumn(name, let(secret_spans(text_or_empty(), **options), redacted))
        .withColumns(changes)
        .drop(name)
    )
