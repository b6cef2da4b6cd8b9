"""Arrays of text spans, handled with built-in functions alone.

A span is a struct with a ``start`` and an ``end``, counted in code points from 0 with the end excluded, and usually
a ``kind``. Every function here stays close to linear in the length of the text and the number of spans.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.llm.columns import let, running

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_BLOCK = 512


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern that cannot match nothing, as ``(start, end, value)``."""

    def place(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = running(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, _match_ending_at)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), place)


def _match_ending_at(match: Column, end: Column) -> Column:
    return F.struct(
        (end - F.length(match)).alias("start"), end.alias("end"), match.alias("value")
    )


def running_max_end(spans: Column) -> Column:
    """For spans in order of their start: the furthest end before each of them, and lastly that of them all."""
    return running(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Put ``replacement`` in the place of every span, and once for spans that overlap. Spans are in order of start."""

    def between(blocks: Column, start: Column, end: Column) -> Column:
        # Finding an offset in UTF-8 means reading up to it, so pieces are cut from short blocks, not the whole text.
        numbers = F.sequence((start / _BLOCK).cast("int"), (end / _BLOCK).cast("int"))
        touched = F.array_join(
            F.transform(numbers, lambda number: F.get(blocks, number)), ""
        )
        return F.substring(touched, start % _BLOCK + 1, end - start)

    def rebuild(blocks: Column, reached: Column) -> Column:
        def up_to(span: Column, index: Column) -> Column:
            start = F.get(reached, index)
            return F.when(
                span["start"] >= start,
                F.concat(between(blocks, start, span["start"]), F.lit(replacement)),
            )

        tail = F.substr(text, F.element_at(reached, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, up_to), ""), tail)

    in_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}+"), 0)
    rebuilt = let(
        in_blocks,
        lambda blocks: let(
            running_max_end(spans), lambda reached: rebuild(blocks, reached)
        ),
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)


def format_spans(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    described = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(described, ",")
