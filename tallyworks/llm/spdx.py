"""Reading SPDX tags, such as ``SPDX-License-Identifier: (MIT OR GPL-2.0+) AND Zlib``, with built-in functions alone."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import first_match

_TERM = r"[( \t]*+[a-z0-9][a-z0-9.+:-]*+[) \t]*+"
TAG = rf"(?i)spdx-licen[cs]e-identifier:({_TERM}(?:(?:and|or|with)\b{_TERM})*+)"

_OPERATORS = ("(", ")", "and", "or")
# WITH exceptions are ignored, because they only make a licence more permissive.
_REWRITES = (
    (r"\swith\s+[^\s()]+", ""),
    (r"-only\b|[.-]+(?![a-z0-9])", ""),
    (r"\+", "-or-later"),
)


def tags(text: Column) -> Column:
    """Extract each SPDX tag in the text as an array of lower-case identifiers, operators and parentheses."""

    def tokenize(expression: Column) -> Column:
        expression = F.lower(expression)
        for pattern, replacement in _REWRITES:
            expression = F.regexp_replace(expression, pattern, replacement)
        return F.regexp_extract_all(expression, F.lit(r"([()]|[^\s()]+)"))

    return F.transform(F.regexp_extract_all(text, F.lit(TAG)), tokenize)


def _rank_of(token: Column, ranks: Mapping[str, int], default_rank: int) -> Column:
    position = F.array_position(F.lit([name.lower() for name in ranks]), token)
    return F.get(F.lit([default_rank, *ranks.values()]), position.cast("int"))


def license_ranks(
    tokens: Column, ranks: Mapping[str, int], default_rank: int
) -> Column:
    """Return the rank of each licence identifier in ``tokens``."""
    identifiers = F.filter(tokens, lambda token: ~token.isin(*_OPERATORS))
    return F.transform(identifiers, lambda name: _rank_of(name, ranks, default_rank))


def effective_license_rank(
    tokens: Column, ranks: Mapping[str, int], default_rank: int
) -> Column:
    """Return the rank of an expression's least restrictive option: ``OR`` takes the minimum and ``AND`` the maximum.

    The stack holds two ranks per nesting level: the current conjunction's on top of the best previous alternative's.
    """
    initial_frame = F.lit([0, max(default_rank, *ranks.values())])

    def apply_token(stack: Column, token: Column) -> Column:
        def replace_top(count: int, *values: Column) -> Column:
            return F.concat(F.array(*values), F.slice(stack, count + 1, F.size(stack)))

        current_rank, best_rank, outer_rank = (
            F.get(stack, index) for index in range(3)
        )
        transitions = [
            (F.concat(initial_frame, stack), token == "("),
            (
                replace_top(
                    3, F.greatest(F.least(current_rank, best_rank), outer_rank)
                ),
                (token == ")") & outer_rank.isNotNull(),
            ),
            (replace_top(2, F.lit(0), F.least(current_rank, best_rank)), token == "or"),
            (stack, token.isin(*_OPERATORS)),
        ]
        return first_match(
            transitions,
            replace_top(
                1, F.greatest(current_rank, _rank_of(token, ranks, default_rank))
            ),
        )

    padded_tokens = F.concat(tokens, F.array_repeat(F.lit(")"), F.size(tokens)))
    return F.aggregate(padded_tokens, initial_frame, apply_token, F.array_min)
