"""Tests for the FM-index, phrase counts and collocation mining, checked against brute-force counts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyworks.llm.collocations import count_phrases, mine_collocations
from tallyworks.llm.fm_index import LEFT, RIGHT, FmIndex
from tallyworks.llm.jobs import phrase_collocations
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    documents,
    generate_text,
    write_tables,
)
from tests.support import (
    SAMPLE_DATASET,
    assert_matches_sql,
    get_data_dir,
    rows,
    get_sql_path,
)

COUNTS_SCHEMA = "group string, phrase string, count bigint, words int, n bigint"


def counted(docs: list[tuple], min_count: int, max_words: int) -> list[tuple]:
    phrase_counts, word_totals = Counter(), Counter()
    for _, text, lang, *_ in docs:
        lowercased, group = re.sub(
            "[A-Z]", lambda match: match[0].lower(), text or ""
        ), ("und" if lang is None else lang)
        for words in (
            re.findall(r"[^ \t]+", segment)
            for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercased)
        ):
            word_totals[group] += len(words)
            for size in range(1, max_words + 1):
                phrase_counts.update(
                    (group, " ".join(words[start : start + size]), size)
                    for start in range(len(words) - size + 1)
                )
    return sorted(
        (group, phrase, count, size, word_totals[group])
        for (group, phrase, size), count in phrase_counts.items()
        if count >= min_count
    )


def chatter(seed: int) -> str:
    fragments = [
        "New York ",
        "a ",
        "a\t",
        "A ",
        "É ",
        "é ",
        "b\xa0c ",
        "of the same kind ",
        "x",
        ". ",
        ",",
        "\r\n",
        "  ",
    ]
    return "".join(random.Random(seed).choices(fragments, k=seed % 50))


@pytest.mark.parametrize(
    "sides", [(LEFT,) * 5, (RIGHT,) * 5, (LEFT, RIGHT, RIGHT, LEFT, RIGHT)]
)
def test_bidirectional_extension_enumerates_all_phrases_with_counts(sides):
    word_ids = [*random.Random(0).choices(range(4), weights=(1, 6, 3, 1), k=800), 0]
    index = FmIndex.build(np.array(word_ids, np.int32), len(sides))
    phrases, ngrams = index.empty_phrase(), [()]
    for size, side in enumerate(sides, 1):
        phrases = index.extend(phrases, side)
        extensions = zip(phrases.parent, phrases.word)
        ngrams = [
            (word, *ngrams[parent]) if side == LEFT else (*ngrams[parent], word)
            for parent, word in extensions
        ]
        windows = (
            tuple(word_ids[start : start + size]) for start in range(len(word_ids))
        )
        assert sorted(zip(ngrams, phrases.counts)) == sorted(
            Counter(w for w in windows if 0 not in w).items()
        )


@pytest.mark.parametrize(
    ("min_count", "max_words", "shard_bytes"),
    [(1, 2, 10**6), (3, 5, 200), (30, 4, 2_000)],
)
def test_counts_are_exact_regardless_of_sharding(
    scattered_table, min_count, max_words, shard_bytes
):
    docs = [
        row
        for lang in ("aa", None, "und", "")
        for row in documents(map(chatter, range(150)), lang)
    ]
    docs += documents(EDGE_CASE_TEXTS * 3) + docs[:20]
    df = scattered_table(SCHEMAS["documents"], docs).selectExpr(
        "*", "1 AS group", "2 AS phrase", "3 AS count"
    )
    assert rows(
        count_phrases(df, "lang", min_count, max_words, shard_bytes)
    ) == counted(docs, min_count, max_words)


def test_counts_are_exact_with_multiple_cell_ranges_and_long_segments(table):
    docs = documents(
        [
            generate_text(1, 400_000),
            generate_text(2, 200_000).replace(".", ""),
            "again " * 50_000,
        ],
        None,
    )
    assert rows(
        count_phrases(table(SCHEMAS["documents"], docs), None, 10, shard_bytes=1)
    ) == counted(docs, 10, 4)


def test_ranks_by_score_breaks_ties_and_drops_subsumed_phrases(table):
    scale = 10**16
    counts = {
        "a": 100,
        "b": 100,
        "c": 50,
        "d": 50,
        "a b": 50,
        "b c": 41,
        "c d": 25,
        "d c": 25,
        "b a": 51,
    }
    counts |= {"a b c": 40, "b a b": 40}
    counts_df = table(
        COUNTS_SCHEMA,
        [
            ("g", phrase, count * scale, len(phrase.split()), 7)
            for phrase, count in counts.items()
        ],
    )
    expected = [
        ("a b c", 40, 100, 41, 567_375),
        ("b a b", 40, 51, 100, 529_801),
        ("b a", 51, 100, 100, 510_000),
        ("c d", 25, 50, 50, 500_000),
        ("d c", 25, 50, 50, 500_000),
    ]
    expected_rows = [
        ("g", rank, phrase, *[count * scale for count in unscaled_counts], 7, score)
        for rank, (phrase, *unscaled_counts, score) in enumerate(expected, 1)
    ]
    assert rows(mine_collocations(counts_df, None)) == expected_rows
    assert rows(mine_collocations(counts_df, 4)) == expected_rows[:4]


@pytest.mark.parametrize(
    "texts",
    [[], [None, "", "..."], [*EDGE_CASE_TEXTS, *map(chatter, range(400))], None],
)
def test_report_matches_reference_sql(spark, tmp_path, texts):
    data_dir = (
        get_data_dir(SAMPLE_DATASET)
        if texts is None
        else write_tables(tmp_path, documents=documents(texts, None))
    )
    query = get_sql_path(phrase_collocations).read_text(encoding="utf-8")
    assert_matches_sql(phrase_collocations(spark, data_dir).toArrow(), query, data_dir)
