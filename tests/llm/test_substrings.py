"""Tests for passage-level deduplication."""

import random
import re

import pytest

from tallyworks.llm.jobs import repeated_passages
from tallyworks.llm.substrings import (
    build_levels,
    longest_repeats,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    get_physical_plan,
    read_sample_rows,
    sha256,
)
from tests.support import SAMPLE_DATASET, get_data_dir, rows


def make_passage(prefix: str, num_words: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(num_words))


def reference_report(docs: list[tuple], window: int) -> list[tuple]:
    tokenized_docs = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in docs
    ]
    first_doc_by_ngram, report = {}, []
    for doc_id, words in sorted(
        tokenized_docs, key=lambda row: (row[0] is not None, row[0], len(row[1]))
    ):
        removed_positions = set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        kept_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        report.append((doc_id, len(words), len(removed_positions), kept_text))
    return report


def run_passage_dedup(docs, **options) -> list[tuple]:
    return rows(
        remove_repeated_passages(docs, **options).select(
            "doc_id", "n_words", "n_removed", "kept_text"
        )
    )


def test_level_lengths_double_up_to_window_size():
    assert [level.length for level in build_levels(50)] == [13, 25, 50]
    assert [level.length for level in build_levels(8, shortest=1)] == [1, 2, 4, 8]


def test_window_boundaries_and_edge_case_rows(table):
    shared = make_passage("s", 50)
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, f"{make_passage('a', 9)} {shared} {make_passage('b', 49)}"),
        (11, shared.replace(" ", " \n\t")),
        (12, make_passage("s", 49)),
        (13, "s49 " + make_passage("b", 49) + " end"),
        (14, shared.upper()),
        (15, f"{make_passage('c', 60)} {make_passage('c', 60)}"),
        (16, f"{shared} gap {shared}"),
        (16, make_passage("d", 70)),
        (17, "la " * 30_000),
        (17, "la " * 30_000),
        (18, "la " * 55),
        (None, shared),
    ]
    df = table(
        TEXT_SCHEMA + ", repeats int, `_repeats` int, n_words string",
        [(*row, 1, 2, "ours") for row in docs],
    )
    assert run_passage_dedup(df) == reference_report(docs, 50)
    assert rows(
        remove_repeated_passages(df).select("repeats", "_repeats").distinct()
    ) == [(1, 2)]


@pytest.mark.parametrize(("window", "shortest"), [(1, 1), (9, 1), (12, 3), (50, 8)])
def test_texts_with_shared_fragments_match_brute_force(
    scattered_table, window, shortest
):
    rng = random.Random(window)
    fragments = [" ".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(12)]
    docs = [
        (doc_id, " ".join(rng.choices(fragments, k=rng.randint(0, 7))))
        for doc_id in rng.sample(range(999), 150)
    ]
    assert run_passage_dedup(
        scattered_table(TEXT_SCHEMA, docs), window=window, shortest=shortest
    ) == reference_report(docs, window)


def test_removes_word_repeated_across_document_boundary(table):
    docs = [(1, "x a"), (2, "a y")]
    assert run_passage_dedup(table(TEXT_SCHEMA, docs).coalesce(1), window=1) == [
        (1, 2, 0, "x a"),
        (2, 2, 1, "y"),
    ]


def test_string_ids_are_compared_lexicographically(table):
    docs = [
        (doc_id, f"{doc_id} {make_passage('s', 50)}")
        for doc_id in ("b", "9", "10", "", None)
    ]
    df = table("doc_id string, text string", docs)
    assert run_passage_dedup(df) == reference_report(docs, 50)
    assert rows(longest_repeats(df)) == [("", 50), ("10", 50), ("9", 50), ("b", 50)]


def test_rows_with_duplicate_ids_match_brute_force(scattered_table):
    rng = random.Random(0)
    fragments = [
        " ".join(rng.choices("abcdef", k=rng.randint(5, 20))) for _ in range(60)
    ]
    docs = [
        (rng.choice([20, rng.randrange(40)]), " ".join(rng.choices(fragments, k=2)))
        for _ in range(120)
    ]
    docs += [(20, fragments[0])] * 60 + [(20, None)]
    df = scattered_table(
        TEXT_SCHEMA + ", rank int, `_variant` int", [(*row, 1, 2) for row in docs]
    )
    assert sorted(run_passage_dedup(df, window=12, shortest=3)) == sorted(
        reference_report(docs, 12)
    )


def test_longest_repeats_doubles_length_until_no_candidates_remain(table):
    lengths = {"a": 49, "b": 50, "c": 199, "d": 200}
    texts = [
        f"{delimiter} {make_passage(prefix, num_words)} {delimiter}"
        for prefix, num_words in lengths.items()
        for delimiter in "xy"
    ]
    actual = rows(longest_repeats(table(TEXT_SCHEMA, list(enumerate(texts)))))
    assert actual == [(2, 50), (3, 50), (4, 100), (5, 100), (6, 200), (7, 200)]


def test_empty_table(table):
    assert (
        run_passage_dedup(table(TEXT_SCHEMA))
        == rows(longest_repeats(table(TEXT_SCHEMA)))
        == []
    )


def test_sample_report_matches_brute_force_and_shuffles_text_once(spark, capsys):
    docs = read_sample_rows("documents", "doc_id", "text")
    expected = [
        (*counts, sha256(kept_text))
        for *counts, kept_text in reference_report(docs, 50)
    ]
    report_df = repeated_passages(spark, get_data_dir(SAMPLE_DATASET))
    assert rows(report_df) == expected
    final_plan = get_physical_plan(report_df, capsys).partition("Initial Plan")[0]
    assert len(re.findall(r"ReusedExchange \[doc_id#\w+, text#", final_plan)) == 2
