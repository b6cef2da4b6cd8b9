"""Tests for token alignment, checked against a sequential reference built on ``tokenizers`` and ``sentencepiece``."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyworks.llm.alignment import (
    SentencePieceVocabulary,
    align_tokenizers,
    count_links,
    assign_token_groups,
    score_links,
)
from tallyworks.llm.byte_pairs import BytePairs
from tallyworks.llm.jobs import BYTE_PAIR_FILE, PIECE_FILE, token_alignment
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    documents,
    generate_fuzz_text,
    read_sample_rows,
    sha256,
    get_tokenizer_path,
    write_tables,
)
from tests.support import SAMPLE_DATASET, get_data_dir, rows


@pytest.fixture(scope="module")
def both() -> tuple[BytePairs, SentencePieceVocabulary]:
    return BytePairs.load(get_tokenizer_path(BYTE_PAIR_FILE)), SentencePieceVocabulary(
        get_tokenizer_path(PIECE_FILE)
    )


def reference_groups(
    texts: list[str | None],
) -> list[list[tuple[list[int], list[int]]]]:
    bpe_tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_PAIR_FILE))
    bpe_tokenizer.encode_special_tokens = True
    sp_tokenizer = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_FILE))

    def get_piece_bytes(piece_id: int) -> bytes:
        piece = sp_tokenizer.id_to_piece(piece_id)
        return (
            bytes.fromhex(piece[3:5])
            if sp_tokenizer.is_byte(piece_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text: str) -> list[tuple[list[int], list[int]]]:
        if (
            not text
            or b"".join(map(get_piece_bytes, sp_tokenizer.encode(text)))
            != f" {text}".encode()
        ):
            return []
        groups = []
        offset_diff = 0
        piece_ids = iter(sp_tokenizer.encode(text))
        for token_id in bpe_tokenizer.encode(f" {text}", add_special_tokens=False).ids:
            if offset_diff == 0:
                groups.append(([], []))
            groups[-1][0].append(token_id)
            offset_diff += len(bpe_tokenizer.id_to_token(token_id))
            while offset_diff > 0:
                groups[-1][1].append(next(piece_ids))
                offset_diff -= len(get_piece_bytes(groups[-1][1][-1]))
        return groups

    return list(map(align_text, texts))


def reference_report(docs: list[tuple]) -> list[tuple]:
    doc_groups = reference_groups([row[1] for row in docs])
    link_counts = Counter((a[-1], b[-1]) for groups in doc_groups for a, b in groups)
    max_counts = Counter()
    report = []
    for (_, b), count in link_counts.items():
        max_counts[b] = max(max_counts[b], count)
    for row, groups in zip(docs, doc_groups):
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        doc_link_counts = [link_counts[a[-1], b[-1]] for a, b in groups]
        n_best = sum(
            count == max_counts[b[-1]] for count, (_, b) in zip(doc_link_counts, groups)
        )
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        report.append(
            (
                row[0],
                *token_counts,
                len(groups),
                len(groups),
                n_best,
                sum(doc_link_counts),
                serialized and sha256(serialized),
            )
        )
    return sorted(report)


def test_per_word_encoding_matches_sentencepiece_on_full_texts(both):
    alphabet = (" ", "a", "\n", "é", "\0")
    short_texts = [
        "".join(chars)
        for length in range(6)
        for chars in product(alphabet, repeat=length)
    ]
    padded_texts = [
        f"{' ' * (gap % 3)}the{' ' * gap}end{' ' * gap}" for gap in range(40)
    ]
    sp_tokenizer = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_FILE))
    for texts in (
        short_texts,
        padded_texts,
        [generate_fuzz_text(seed, seed % 40) for seed in range(2_000)],
        short_texts,
        [""],
        [],
    ):
        assert both[1].encode(texts).lists().to_pylist() == sp_tokenizer.encode(texts)


def test_long_chain_of_overlapping_tokens_forms_one_group():
    a_ends = np.array([*range(2, 10_001, 2), 10_003])
    b_ends = np.array([*range(1, 10_000, 2), 10_000, 10_001, 10_003])
    a_groups, b_groups = assign_token_groups(a_ends, b_ends)
    assert a_groups.tolist() == [0] * 5_000 + [1] and b_groups.tolist() == [
        0
    ] * 5_001 + [1, 1]


def test_report_handles_edge_cases_and_duplicates(spark, tmp_path):
    docs = documents(
        [
            *EDGE_CASE_TEXTS,
            "a ▁ is lost",
            " lead",
            "x",
            "x",
            *[generate_fuzz_text(seed, seed % 40) for seed in range(600)],
        ]
    )
    docs.append(docs[-1])
    report = rows(token_alignment(spark, write_tables(tmp_path, documents=docs)))
    assert report == reference_report(docs)
    assert [report[index][1:] for index in (0, 1, len(EDGE_CASE_TEXTS))] == [
        (0, 0, 0, 0, 0, 0, "")
    ] * 3


def test_sample_report_matches_reference(spark):
    expected = reference_report(read_sample_rows("documents", "doc_id", "text"))
    assert rows(token_alignment(spark, get_data_dir(SAMPLE_DATASET))) == expected


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_report_handles_corpus_without_tokens(spark, tmp_path, texts):
    docs = documents(texts)
    assert rows(
        token_alignment(spark, write_tables(tmp_path, documents=docs))
    ) == reference_report(docs)


def test_numbers_groups_per_row_and_overwrites_conflicting_columns(table, both):
    texts = ["Unbelievably 12345", "naïve tokenizers"]
    docs_df = table(
        f"{TEXT_SCHEMA}, links string, kept int",
        [(None, text, "old", 3) for text in texts],
    ).coalesce(1)
    for row, groups in zip(
        align_tokenizers(docs_df, *both).collect(), reference_groups(texts), strict=True
    ):
        assert row.a_groups == [
            group_id for group_id, (a, _) in enumerate(groups) for _ in a
        ]
        assert row.b_groups == [
            group_id for group_id, (_, b) in enumerate(groups) for _ in b
        ]
        assert row.links == [a[-1] * 2**32 + b[-1] for a, b in groups]
        assert (row.kept, row.groups.count(";")) == (3, len(groups) - 1)


def test_tied_links_all_count_as_best_and_unseen_links_score_zero(table):
    link_1, link_2, link_3, unseen_link = (a * 2**32 + 9 for a in (1, 2, 3, 4))
    counts_df = count_links(
        table(
            "links array<bigint>",
            [([link_1, link_2, link_3],), ([link_1, link_2],), (None,)],
        )
    )
    assert rows(counts_df) == [(1, 9, 2), (2, 9, 2), (3, 9, 1)]
    links_df = table(
        "id int, links array<bigint>, n_best string",
        [(1, [link_1, link_2, link_3, unseen_link], "old"), (2, None, "")],
    )
    assert rows(score_links(links_df, counts_df).drop("links")) == [
        (1, 2, 5),
        (2, 0, 0),
    ]
