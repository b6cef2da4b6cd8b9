"""Tests for secret detection and redaction. All credentials in this file are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyworks.llm.credentials import (
    CHARACTER_CLASSES,
    find_secrets,
    peak_entropy,
    redact_secrets,
)
from tallyworks.llm.jobs import document_secrets
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA, generate_text
from tests.support import SAMPLE_DATASET, get_data_dir, rows

RANDOM_TOKEN = "q7Zx0/LmT4vB9+kWc2RyH8sJd5NfG1uPa6EoX3iV"
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def reference_span_digest(text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return corpus.span_digest(spans, list(PATTERNS))


def entropy(window: str) -> float:
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.name
)
def test_incremental_entropy_matches_brute_force(table, characters):
    rng = random.Random(0)
    window_size = characters.window
    tokens = [
        "".join(
            rng.choices(
                characters.alphabet[: rng.randint(1, 66)], k=window_size + extra_chars
            )
        )
        for extra_chars in range(40)
    ]
    actual = (
        table("token string", zip(tokens))
        .select(peak_entropy(F.col("token"), characters))
        .collect()
    )
    expected = [
        max(
            entropy(token[start : start + window_size])
            for start in range(len(token) - window_size + 1)
        )
        for token in tokens
    ]
    assert [row[0] for row in actual] == pytest.approx(expected, abs=1e-9)


def test_pattern_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    fragments = "token ToKeN ſecret secret api_key = : ' \" AKIA ABCDEF0 deadbeef 0123456 x.y 😀 é".split() + [
        " ",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghijklmn",
        "token = " + "0f" * 8 + " " * 3,
        "0f" * 8 + " 😀" * 9,
    ]
    texts += ["".join(rng.choices(fragments, k=300)) for _ in range(150)] + [
        ("0f" * 8 + " é") * 20_000
    ]
    report_df = document_secrets(
        spark, corpus.write_tables(tmp_path, documents=corpus.documents(texts))
    )
    assert [row[1:5] for row in rows(report_df)] == [
        reference_span_digest(text) for text in texts
    ]


def test_detects_high_entropy_tokens_unless_allowlisted(table):
    cases = {
        f"😀 key {RANDOM_TOKEN}.": [("entropy_base64", 6, 46)],
        "z" * 300 + RANDOM_TOKEN: [("entropy_base64", 0, 340)],
        "9F86D081884C7D659A2FEAA0C55AD015": [("entropy_hex", 0, 32)],
        f"token: {RANDOM_TOKEN}": [("assign", 0, 47)],
        "AbstractSingletonProxyFactoryBean /usr/share/doc/python3/changelog.gz uncopyrightablewordsjumpz": [],
        "3f2b8c1e-9d4a-4e7b-a6c5-0f1e2d3c4b5a sha512-" + RANDOM_TOKEN: [],
        "EXAMPLE" + RANDOM_TOKEN + " " + "A1" * 30: [],
        generate_text(1, 2000, "bb"): [],
    }
    actual = find_secrets(
        table("text string, spans int", [(text, 1) for text in cases])
    ).collect()
    assert {row["text"]: list(map(tuple, row["spans"])) for row in actual} == cases
    allowlisted_df = find_secrets(
        table("text string", [(RANDOM_TOKEN,)]), allow_list=["^q7Z"]
    )
    assert allowlisted_df.first()["spans"] == []


@pytest.mark.parametrize(
    "letters", [string.ascii_lowercase, string.ascii_uppercase], ids=["lower", "upper"]
)
@pytest.mark.parametrize("digits", [string.digits, "234567"], ids=["base36", "base32"])
def test_redacts_single_case_random_keys(table, letters, digits):
    # The keys are fake. Short keys can resemble words by chance, so their recall threshold is lower.
    rng = random.Random(2)
    min_recall = {20: 0.95, 32: 0.99, 64: 1.0}
    keys = [
        "".join(rng.choices(letters + digits, k=length))
        for length in min_recall
        for _ in range(1000)
    ]
    docs_df = table(
        "length int, text string",
        [(len(key), f"Authorization: Bearer {key}") for key in keys],
    )
    is_redacted = (F.col("text") == "Authorization: Bearer #").cast("int")
    recall = dict(
        redact_secrets(docs_df, "#").groupBy("length").agg(F.avg(is_redacted)).collect()
    )
    assert all(
        recall[length] >= threshold for length, threshold in min_recall.items()
    ), recall


def test_ignores_long_words_and_alphanumeric_identifiers(table):
    benign_texts = [
        "rechtsschutzversicherungsgesellschaften INTERNATIONALIZATION2024 convert2internationalformat",
        "Base64Utf8StringConverter /usr/lib/python3/lib2to3/pgen2/tokenize TLS_ECDHE_RSA_WITH_AES_128_GCM_SHA256",
    ]
    assert [
        row["spans"]
        for row in find_secrets(table("text string", zip(benign_texts))).collect()
    ] == [[], []]


def test_redacts_path_segments_independently_and_duplicate_rows_consistently(table):
    key = RANDOM_TOKEN[-26:]
    texts = [
        f"https://hooks.test/{segment}/{key}"
        for segment in ("services", "examples", "examples")
    ]
    benign_url = "https://docs.test/pub/x86_64/v2/KiB-3/Qt5j/mWz9f/index"
    redacted_df = redact_secrets(table("text string", zip([*texts, benign_url])), "#")
    assert [row.text for row in redacted_df.collect()] == [
        *[text.replace(key, "#") for text in texts],
        benign_url,
    ]


def test_redaction_changes_only_texts_with_secrets(table):
    text_with_secrets = f'é password = "{"5e" * 10}" and {RANDOM_TOKEN}'
    docs = [
        (doc_id, text, -1, 7)
        for doc_id, text in enumerate([text_with_secrets, *EDGE_CASE_TEXTS])
    ]
    redacted_df = redact_secrets(
        table(TEXT_SCHEMA + ", n_chars bigint, `_redacted` int", docs),
        "#",
        length_column="n_chars",
    )
    assert rows(redacted_df) == [(0, 'é #" and #', 10, 7), *docs[1:]]
    assert redact_secrets(table(TEXT_SCHEMA)).count() == 0


def test_sample_report_matches_brute_force_and_runs_in_one_native_stage(spark, capsys):
    report_df = document_secrets(spark, get_data_dir(SAMPLE_DATASET))
    corpus.assert_runs_in_one_native_stage(report_df, capsys)
    expected = [
        (doc_id, *reference_span_digest(text))
        for doc_id, text in corpus.read_sample_rows("documents", "doc_id", "text")
    ]
    assert [row[:5] for row in rows(report_df)] == sorted(expected)
