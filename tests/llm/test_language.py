"""Tests for language identification."""

import math
import pickle
import random
import string
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyworks.llm.jobs import document_languages
from tallyworks.llm.language import (
    ALPHABET_SIZE,
    drop_rejected,
    fit_language_identifier,
    identify_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TEXT_SCHEMA,
    generate_text,
    read_sample_rows,
    write_tables,
)
from tests.support import SAMPLE_DATASET, get_data_dir, to_pandas

TRAINING_DOCS = [
    (generate_text(seed, 20 + 5 * seed, language), language)
    for seed in range(40)
    for language in SYLLABLES
]


@pytest.fixture(scope="module")
def identifier(table):
    edge_case_docs = [
        (None, "aa"),
        ("", "bb"),
        ("123", "dd"),
        (generate_text(1, 50, "cc"), None),
    ]
    return fit_language_identifier(
        table("text string, lang string", TRAINING_DOCS + edge_case_docs)
    )


@pytest.fixture(scope="module")
def sharded(table):
    return fit_language_identifier(
        table("text string, lang string", TRAINING_DOCS), 4, 900
    )


def shard_sizes(models) -> list[int]:
    return [
        len(models.store.shard(name)[0].hashes)
        for names in models.store.files.values()
        for name in names
        if name
    ]


def extract_ngrams(text: str) -> list[str]:
    words = "".join(
        character if character.isalpha() else " " for character in text.lower()
    ).split()
    padded = "   " + " ".join(words) + " "
    return [padded[start : start + 4] for start in range(len(padded) - 3)]


def reference_cross_entropy(training_texts: list[str], text: str) -> float:
    counts = {
        4: Counter(
            ngram
            for training_text in training_texts
            for ngram in extract_ngrams(training_text)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def estimate_probability(ngram: str) -> float:
        if not ngram:
            return 1 / ALPHABET_SIZE
        ngram_counts = counts[len(ngram)]
        successor_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return estimate_probability(ngram[1:])
        count_of_counts = Counter(ngram_counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * estimate_probability(ngram[1:])
        ) / sum(successor_counts)

    return -np.mean(
        [math.log2(estimate_probability(ngram)) for ngram in extract_ngrams(text)]
    )


def test_cross_entropy_matches_reference_kneser_ney(identifier):
    texts = [generate_text("new", 8, "bb"), "Zebra, 12 жук!"]
    entropies, _ = identifier.models.cross_entropies([text.encode() for text in texts])
    assert identifier.models.languages == ["aa", "bb", "cc"]
    for column, language in enumerate(identifier.models.languages):
        training_texts = [text for text, label in TRAINING_DOCS if label == language]
        assert entropies[:, column] == pytest.approx(
            [reference_cross_entropy(training_texts, text) for text in texts]
        )


def test_sharded_models_preserve_all_ngrams(table, identifier, sharded):
    docs_df = table(
        "lang string, text string",
        [(language, generate_text("new", 8, language)) for language in SYLLABLES],
    )
    for row in identify_languages(docs_df, sharded).collect():
        training_texts = [text for text, label in TRAINING_DOCS if label == row.lang]
        assert (row.lang_pred, row.cross_entropy) == (
            row.lang,
            pytest.approx(reference_cross_entropy(training_texts, row.text)),
        )
    assert sharded.limits == pytest.approx(identifier.limits)
    assert sum(shard_sizes(identifier.models)) == sum(shard_sizes(sharded.models))


def test_shards_respect_size_limit_and_probabilities_sum_to_one(sharded):
    models = sharded.models
    assert (
        len(shard_sizes(models)) > len(models.languages)
        and max(shard_sizes(models)) <= 900
    )
    assert (
        len(pickle.dumps(sharded)) < 3_000
    ), "tasks are sent the names of the shards, not their contents"
    ngrams = np.column_stack(
        [
            np.tile([ord(c) for c in " ka"], (ALPHABET_SIZE, 1)),
            np.arange(1, ALPHABET_SIZE + 1),
        ]
    )
    assert [
        probs.sum() for probs in models.probabilities(ngrams.astype(np.uint32))
    ] == pytest.approx([1, 1, 1])


def test_identifies_known_languages_and_rejects_unknown_ones(table, identifier):
    known_docs = [
        (language, generate_text(f"new{num_words}", num_words, language))
        for language in SYLLABLES
        for num_words in (3, 30, 40_000)
    ]
    noise = "".join(random.Random(0).choices(string.ascii_lowercase + " ", k=400))
    unknown_docs = [(None, noise), (None, "Съешь же ещё этих мягких булок " * 5)]
    predictions = to_pandas(
        identify_languages(
            table("truth string, text string", known_docs + unknown_docs), identifier
        )
    )
    known_predictions = predictions[predictions["truth"].notna()]
    assert (known_predictions["lang_pred"] == known_predictions["truth"]).all()
    assert (predictions["rejected"] == predictions["truth"].isna()).all()
    assert (predictions["rejected"] == (predictions["score"] < 0.5)).all()


def test_long_text_is_not_truncated(table, identifier):
    text = generate_text(1, 5000, "aa") + " " + generate_text(2, 20_000, "cc")
    assert (
        identify_languages(table(TEXT_SCHEMA, [(1, text)]), identifier).first()[
            "lang_pred"
        ]
        == "cc"
    )


def test_texts_without_letters_are_undetermined(table, identifier):
    docs_df = table(
        TEXT_SCHEMA + ", score string, rejected string",
        [(None, text, "ours", "too") for text in EDGE_CASE_TEXTS],
    )
    predictions = to_pandas(identify_languages(docs_df, identifier))
    assert list(predictions["lang_pred"] == "und") == [True] * 5 + [False] * 2
    assert (
        predictions["score"][:5].eq(0).all()
        and predictions["score"].between(0, 1).all()
    )
    assert (
        predictions["cross_entropy"][:5].isna().all()
        and predictions["rejected"][:5].all()
    )
    assert drop_rejected(docs_df, identifier).schema == docs_df.schema


def test_unlabelled_corpus_drops_only_texts_without_letters_and_keeps_duplicates(table):
    docs_df = table(
        "text string, lang string",
        [("Kaki no", None), ("Kaki no", None), ("123", None), (None, None)],
    )
    assert [
        row.text
        for row in drop_rejected(docs_df, fit_language_identifier(docs_df)).collect()
    ] == ["Kaki no"] * 2


def test_no_language_is_identified_without_training_rows(spark, tmp_path):
    assert document_languages(spark, write_tables(tmp_path, documents=[])).count() == 0
    held_out_id = next(
        doc_id for doc_id in range(9) if zlib.crc32(b"%d" % doc_id) % 3 == 1
    )
    data_dir = write_tables(
        tmp_path, documents=[(held_out_id, "Kaki no", "aa", None, None)]
    )
    assert tuple(document_languages(spark, data_dir).first()[:4]) == (
        held_out_id,
        True,
        "und",
        0.0,
    )


def test_accuracy_on_held_out_sample_documents(spark):
    predictions = to_pandas(document_languages(spark, get_data_dir(SAMPLE_DATASET)))
    labels = dict(read_sample_rows("documents", "doc_id", "lang"))
    assert sorted(predictions["doc_id"]) == sorted(labels)
    assert list(predictions["held_out"]) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in predictions["doc_id"]
    ]
    held_out = predictions[predictions["held_out"]]
    assert (held_out["lang_pred"] == held_out["doc_id"].map(labels)).mean() > 0.97
    assert held_out["rejected"].mean() < 0.01
