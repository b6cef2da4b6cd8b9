"""Tests for benchmark decontamination."""

import re
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from tallyworks.llm.decontamination import GramSet, decontaminate, find_contamination
from tallyworks.llm.jobs import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    TEXT_SCHEMA,
    generate_text,
    read_sample_rows,
    sha256,
)
from tests.support import SAMPLE_DATASET, get_data_dir, rows

QUESTION = generate_text("question", 30)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, " ".join(QUESTION.split()[5:20])),
    (3, "Naïve café?"),
    (4, "solo"),
    (5, "... !"),
    (6, None),
    (None, "nameless item"),
    (7, "echo " * 20),
]
DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    (
        10,
        f"{generate_text(1, 40)} {QUESTION.upper().replace(' ', ' -_')} {generate_text(2, 40)}",
    ),
    (11, " ".join(QUESTION.split()[:12])),
    (12, " ".join(QUESTION.split()[12:])),
    (13, "😀 naïve\ncafé, NAÏVE CAFÉ and naïve"),
    (14, "café " + "word " * 18 + "solo"),
    (15, "word " * 20 + "solo"),
    (15, "word " * 20 + "solo"),
    (None, "a nameless item"),
    (16, "echo " * 50_000),
]


def tokenize_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_report(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in (
        (item_id, tokenize_words(text))
        for item_id, text in items
        if tokenize_words(text)
    ):
        for start in range(max(len(words) - 12, 1)):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    report = []
    for doc_id, text in docs:
        words, matched_positions, matched_ids = tokenize_words(text), set(), set()
        for start, length in (
            (start, length)
            for length in lengths
            for start in range(len(words) - length + 1)
        ):
            if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                matched_positions.update(range(start, start + length))
                matched_ids |= ids - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        report.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids)),
                is_contaminated,
            )
        )
    return sorted(report, key=lambda row: (row[0] is not None, row[0]))


@pytest.mark.parametrize("broadcast_words", [1000, 30])
def test_contamination_matches_brute_force_with_single_broadcast_or_shards(
    table, broadcast_words
):
    docs_df = table(
        TEXT_SCHEMA + ", items int, n_hit string, `_digest` int",
        [(*row, 1, "ours", 2) for row in DOCS],
    )
    result_df = find_contamination(
        docs_df,
        table(SCHEMAS["benchmark"], BENCHMARK_ITEMS),
        broadcast_words=broadcast_words,
    )
    assert rows(
        result_df.select("doc_id", "n_words", "n_hit", "items", "contaminated")
    ) == reference_report(DOCS, BENCHMARK_ITEMS)
    assert "_digest" in result_df.columns


def test_hash_collision_does_not_count_as_match():
    gram_set = GramSet.of(["1"], [b"one two"], 13)
    colliding_set = replace(gram_set, grams=np.roll(gram_set.grams, 1, axis=1))
    assert gram_set.scan([b"one two"])["items"] == [["1"]]
    assert colliding_set.scan([b"one two"])["items"] == [[]]


def test_removes_contaminated_documents_or_spans(table):
    docs_df = table(
        TEXT_SCHEMA + ", row int, contaminated string",
        [(*row, 1, "ours") for row in DOCS],
    )
    benchmark_df = table(SCHEMAS["benchmark"], BENCHMARK_ITEMS)
    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert [row[0] for row in rows(clean_df)] == [
        *range(len(EDGE_CASE_TEXTS)),
        11,
        15,
        15,
    ]

    clean_texts = {
        row["doc_id"]: row["text"]
        for row in decontaminate(docs_df, benchmark_df, remove="spans").collect()
    }
    assert clean_texts[10] == f"{generate_text(1, 40)} . {generate_text(2, 40)}"
    assert clean_texts[13] == "😀 , NAÏVE CAFÉ and naïve"
    assert [
        clean_texts[doc_id] for doc_id in range(len(EDGE_CASE_TEXTS))
    ] == EDGE_CASE_TEXTS


def test_handles_empty_tables(table):
    assert (
        find_contamination(
            table(TEXT_SCHEMA), table(SCHEMAS["benchmark"], BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    unmatched_df = find_contamination(
        table(TEXT_SCHEMA, DOCS), table(SCHEMAS["benchmark"])
    )
    assert rows(unmatched_df.select("n_hit")) == [(0,)] * len(DOCS)


def test_sample_report_matches_brute_force(spark):
    reference_rows = reference_report(
        read_sample_rows("documents", "doc_id", "text"),
        read_sample_rows("benchmark", "item_id", "text"),
    )
    expected = [
        (*counts, len(items), sha256(",".join(items)), is_contaminated)
        for *counts, items, is_contaminated in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert (
        rows(benchmark_contamination(spark, get_data_dir(SAMPLE_DATASET))) == expected
    )
