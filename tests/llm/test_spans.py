"""Spans and running sums with built-in functions."""

import random
import re
from itertools import accumulate

from pyspark.sql import functions as F

from tallyworks.llm.columns import running, with_fields
from tallyworks.llm.spans import find_matches, replace_spans


def test_running_sums_of_every_length(table):
    arrays = [list(range(3, 3 + size)) for size in (*range(10), 63, 64, 65, 1000)]
    sums = table("values array<int>", [(array,) for array in arrays]).select(
        running(F.col("values"))
    )
    assert [row[0] for row in sums.collect()] == [
        list(accumulate(array)) for array in arrays
    ]


def test_matches_are_placed_in_code_points(table):
    texts = ["", "ab", "😀ab😀 aab", "abab", "none", "𝒜 ab " * 3000]
    found = (
        table("text string", [(text,) for text in texts])
        .select(find_matches(F.col("text"), "a+b"))
        .collect()
    )
    expected = [
        [(*match.span(), match[0]) for match in re.finditer("a+b", text)]
        for text in texts
    ]
    assert [list(map(tuple, row[0])) for row in found] == expected


def test_overlapping_spans_are_replaced_once(table):
    cases = [
        ("abcdefgh", [(0, 2), (1, 4), (2, 3), (6, 8)], "#ef#"),
        ("a😀b\nc", [(1, 2), (2, 3)], "a##\nc"),
        ("abc", [], "abc"),
        (None, [], None),
    ]
    df = table(
        "text string, spans array<struct<start: int, end: int>>, wanted string", cases
    )
    replaced = df.select(
        replace_spans(F.col("text"), F.col("spans"), "#"), "wanted"
    ).collect()
    assert all(found == wanted for found, wanted in replaced)


def test_replacement_in_a_text_of_many_blocks(table):
    text = "".join(
        random.Random(1).choices("😀é\nabcdefghijklmnopqrstuvwxyz", k=51_200)
    )
    replaced = replace_spans(F.col("text"), F.col("spans"), "<>")
    df = table("text string", [(text,)]).withColumn(
        "spans", find_matches(F.col("text"), "ab|cd")
    )
    assert df.select(replaced).first()[0] == re.sub("ab|cd", "<>", text)


def test_fields_replace_their_namesakes_and_spare_other_columns(table):
    df = table("`_record` int, `_RECORD_` int, `a.b` int, Score int", [(1, 2, 3, 4)])
    added = with_fields(df, F.struct(F.lit(9).alias("score"), F.lit(8).alias("new")))
    assert added.first().asDict() == {
        "_record": 1,
        "_RECORD_": 2,
        "a.b": 3,
        "score": 9,
        "new": 8,
    }
