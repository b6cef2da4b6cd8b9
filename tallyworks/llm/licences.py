"""Recognising licences by their sentences (German, Manabe and Inoue, 2010), with built-in functions alone.

A text is split into sentences. Each is normalised and replaced by the identifiers of the known licence sentences that
it holds, and ordered rules are matched against that sequence. SPDX tags are expressions rather than sentences, and are
read as such. No Python runs on the executors and nothing is shuffled.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import any_of
from tallyworks.llm import spdx
from tallyworks.llm.columns import let, text_or_empty, with_fields
from tallyworks.llm.licence_rules import (
    ANY_GRANT_PATTERN,
    LEGAL_TERMS,
    RULES,
    SENTENCE_PATTERNS,
    LICENCE_CATEGORIES,
    UNKNOWN_GRANT,
    UNKNOWN_RULE,
    Rule,
)

NO_LICENCE = "none"
# Stands for any run of sentences that are not known, so that a rule cannot match across them.
UNKNOWN = "_"

# Notices wrap their lines, so a sentence ends at a stop or a blank line, but not at a list number or after "v."
_SENTENCE_END_PATTERN = (
    r"[.!?\n](?:(?<=\n)[ \t\r]*+\n|(?<=[.!?])(?<!\b[vV]\.|\n[ \t*#/]{0,8}[1-9]\.)\s)"
)
_NEGATED_GRANT_PATTERN = r"\b(?:not|never|no longer|[a-z]+n t) (?:[a-z]+ ){0,2}?(?:licensed|released|distributed|available|covered)\b"
_SEPARATOR_PATTERN = r"[^a-z0-9]+"
_REWRITES = (
    (r"©", " copyright "),
    (_SEPARATOR_PATTERN, " "),
    (r"licenc", "licens"),
    (r"(?:\b|(?<=gpl))(?:version|ver|v) ?(?=[0-9])|(?<=gpl)(?=[0-9])", " "),
    (r" {2,}", " "),
    (_NEGATED_GRANT_PATTERN + r"(?: (?!but\b)[a-z0-9]+)*+", ""),
)


def normalise_sentence(sentence: Column) -> Column:
    """Lower-case a sentence, unify its spelling and versions, and drop punctuation and any grant that it denies."""
    normalised = F.lower(sentence)
    for pattern, replacement in _REWRITES:
        normalised = F.regexp_replace(normalised, pattern, replacement)
    return F.trim(normalised)


def _contains_term(lowered: Column, term: str) -> Column:
    """Whether a text holds the term, with anything between its words that normalising would turn into a space."""
    words = term.split()
    return (
        lowered.rlike(_SEPARATOR_PATTERN.join(map(re.escape, words)))
        if len(words) > 1
        else lowered.contains(term)
    )


def _contains_any_term(text: Column, terms: Sequence[str]) -> Column:
    return let(
        F.lower(text),
        lambda lowered: any_of(_contains_term(lowered, term) for term in terms),
    )


def _match_sentence_ids(normalised: Column, sentences: Mapping[str, str]) -> Column:
    """The identifiers that one sentence holds, in the order of their places and joined by spaces."""
    places = F.array(
        *[
            F.struct(
                F.regexp_instr(normalised, F.lit(rf"\b(?:{pattern})\b")).alias("place"),
                F.lit(name).alias("name"),
            )
            for name, pattern in sentences.items()
        ]
    )

    def with_unknown_grant(known: Column) -> Column:
        unnamed = ~known.rlike(r"\bNames|:") & normalised.rlike(
            rf"\b(?:{ANY_GRANT_PATTERN})\b"
        )
        return F.trim(F.concat_ws(" ", known, F.when(unnamed, UNKNOWN_GRANT)))

    in_order = F.sort_array(F.filter(places, lambda found: found["place"] > 0))
    return let(F.array_join(in_order["name"], " "), with_unknown_grant)


def sentence_sequence(
    text: Column,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    legal_terms: Sequence[str] = LEGAL_TERMS,
) -> Column:
    """A text as the identifiers of its known sentences, joined by spaces, with ``_`` where others come between."""

    def identify(sentence: Column) -> Column:
        known = let(
            normalise_sentence(sentence),
            lambda normalised: _match_sentence_ids(normalised, sentences),
        )
        return F.when(_contains_any_term(sentence, legal_terms), known).otherwise("")

    listed = F.array_join(
        F.transform(F.split(text, f"(?:{_SENTENCE_END_PATTERN})\\s*+"), identify), " "
    )
    sequence = F.regexp_replace(F.trim(listed), " {2,}", f" {UNKNOWN} ")
    return F.when(_contains_any_term(text, legal_terms), sequence).otherwise("")


def _rule_pattern(rule: Rule) -> str:
    steps = (
        (name.removesuffix("?"), "?" * name.endswith("?"))
        for name in rule.sentences.split()
    )
    parts = (
        "[^:]*?" if name == "..." else rf"(?: {re.escape(name)}(?!\S)){optional}"
        for name, optional in steps
    )
    return "".join(parts)


def _matching_rules(sequence: Column, rules: Sequence[Rule], tagged: Column) -> Column:
    """The numbers of the ``tagged`` rules and of those that match. Each takes its sentences out of the sequence."""
    patterns = F.lit([_rule_pattern(rule) for rule in rules])
    fallbacks = F.lit([rule.fallback for rule in rules])

    def apply(state: Column, number: Column) -> Column:
        pattern = F.get(patterns, number)
        is_due = ~F.get(fallbacks, number) | (F.size(state["matched"]) == 0)
        left = F.regexp_replace(state["left"], pattern, F.lit(f" {UNKNOWN}"))
        applied = F.struct(
            left.alias("left"),
            F.array_append(state["matched"], number).alias("matched"),
        )
        return F.when(
            is_due & F.regexp_like(state["left"], pattern), applied
        ).otherwise(state)

    start = F.struct(
        F.concat(F.lit(" "), sequence).alias("left"), tagged.alias("matched")
    )
    due = F.slice(
        F.lit(list(range(len(rules)))),
        1,
        F.when(sequence == "", 0).otherwise(len(rules)),
    )
    return F.aggregate(due, start, apply)["matched"]


def scan_licences(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
    legal_terms: Sequence[str] = LEGAL_TERMS,
) -> DataFrame:
    """Add the licences that each whole ``text`` declares.

    ``licences`` lists them all in the order of the rules. ``licence`` is the most restrictive one, the earlier rule
    on a tie, and ``terms`` its kind of terms; where an SPDX tag offers a choice, the freest counts. A grant or a tag
    that no rule knows is ``unknown``. ``sentence_ids`` is the evidence: the ``sentence_sequence`` of the text.

    A text that is null or empty, or that declares nothing, has an empty list and the licence and terms ``none``. Every
    row is judged alone, so repeated rows stay repeated and an empty table stays empty. The four columns replace input
    columns of their names. A very long text takes memory in proportion to its length.
    """
    rules = list(dict.fromkeys([*rules, UNKNOWN_RULE]))
    names = F.lit([rule.licence for rule in rules])
    terms = F.lit([rule.terms for rule in rules])
    freest_first = sorted(
        range(len(rules)),
        key=lambda number: (LICENCE_CATEGORIES.index(rules[number].terms), -number),
    )
    ranks = {rules[number].licence: rank for rank, number in enumerate(freest_first)}
    known = ranks, ranks[UNKNOWN_RULE.licence]

    def pick(values: Column, places: Column) -> Column:
        return F.transform(places, lambda place: F.get(values, place))

    def judge(read: Column) -> Column:
        def report(matched: Column) -> Column:
            strictest = F.try_element_at(
                F.array_intersect(F.lit(freest_first), matched), F.lit(-1)
            )
            listed = F.concat(
                matched,
                pick(
                    F.lit(freest_first),
                    spdx.license_ranks(F.flatten(read["tags"]), *known),
                ),
            )
            return F.struct(
                F.coalesce(F.get(names, strictest), F.lit(NO_LICENCE)).alias("licence"),
                F.coalesce(F.get(terms, strictest), F.lit(NO_LICENCE)).alias("terms"),
                F.array_distinct(pick(names, F.sort_array(listed))).alias("licences"),
                read["sequence"].alias("sentence_ids"),
            )

        tagged = pick(
            F.lit(freest_first),
            F.transform(
                read["tags"], lambda tag: spdx.effective_license_rank(tag, *known)
            ),
        )
        return let(_matching_rules(read["sequence"], rules, tagged), report)

    prose = F.regexp_replace(text_or_empty(), spdx.TAG, "\n\n")
    sequence = let(prose, lambda text: sentence_sequence(text, sentences, legal_terms))
    return with_fields(
        docs,
        let(
            F.struct(
                sequence.alias("sequence"), spdx.tags(text_or_empty()).alias("tags")
            ),
            judge,
        ),
    )
