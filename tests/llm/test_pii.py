"""Tests for weakly supervised PII detection. All names, addresses and numbers are synthetic."""

import random
import re
import time

import numpy as np
import pytest

from tallyworks.llm.jobs import document_personal_data
from tallyworks.llm.pii import (
    detect_pii,
    fit_span_classifier,
    gazetteer_labelers,
    redact_pii,
)
from tallyworks.llm.pii_labelers import candidates
from tallyworks.llm.weak_labels import FEATURE_SLOTS, fit_label_model, fit_logistic
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    documents,
    generate_text,
    read_sample_rows,
    span_digest,
    write_tables,
)
from tests.support import SAMPLE_DATASET, get_data_dir, rows


def digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn_check(value: str) -> bool:
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(
            doubled[digit] if i % 2 else digit
            for i, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(digits(value)) <= 19 and passes_luhn_check(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits(value)) <= 15,
    ),
}
PII_EXAMPLES = {
    "Please ask Maria Schneider about it.": ("name", "Maria Schneider"),
    "We met Dr. Quorra Vantablack there.": ("name", "Quorra Vantablack"),
    "Just call (415) 555-0142 today.": ("local_phone", "(415) 555-0142"),
    "Her SSN is 219-09-9999.": ("national_id", "219-09-9999"),
    "Pay to GB82 WEST 1234 5698 7654 32 now.": ("iban", "GB82 WEST 1234 5698 7654 32"),
    "He was born on 1984-03-17 at home.": ("birth_date", "1984-03-17"),
    "She lives at 221 Quiet Elm Street now.": ("address", "221 Quiet Elm Street"),
    "Write to q.v [at] mail [dot] example soon.": (
        "masked_email",
        "q.v [at] mail [dot] example",
    ),
    "My credit card is 4539 1488 0343 6468.": ("likely_card", "4539 1488 0343 6468"),
}
NON_PII_EXAMPLES = [
    "The General Public License came to New York on 2007-06-29.",
    "Your order 415-555-0142 has the tracking code 9120394857102938.",
    "Kaki Nomo Kaki Kaki 999.1.2.3 and 000-12-3456.",
]


def reference_span_digest(text: str | None) -> tuple:
    search_text = "" if text is None or text.isalpha() else text
    matches = (
        (pii_type, match)
        for pii_type, (pattern, _) in PATTERNS.items()
        for match in re.finditer(pattern, search_text)
    )
    return span_digest(
        [
            (pii_type, *match.span())
            for pii_type, match in matches
            if PATTERNS[pii_type][1](match[0])
        ],
        list(PATTERNS),
    )


@pytest.fixture(scope="module")
def classifier(table):
    texts = [
        f"{generate_text(seed, 9)} {line} {generate_text(-seed, 9)}"
        for seed in range(3)
        for line in [*PII_EXAMPLES, *NON_PII_EXAMPLES]
    ]
    return fit_span_classifier(
        table("text string, found int", [(text, 1) for text in texts + EDGE_CASE_TEXTS])
    )


def test_recovers_labeler_accuracies_without_ground_truth(table):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = np.where(rng.random((20_000, 1)) < 0.4, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((20_000, 4)) < accuracies, 1, -1)
        * (rng.random((20_000, 4)) < 0.8)
    )
    votes_df = table(
        "kind int, votes array<tinyint>, certain boolean",
        [(0, row, False) for row in votes.tolist()],
    )
    model = fit_label_model(votes_df, 1, [0.7] * 4)
    assert model.reliabilities == pytest.approx(accuracies, abs=0.02)
    assert model.shares == pytest.approx([0.4], abs=0.02)


def test_classifier_learns_soft_labels():
    examples = [np.array([0, 1]), np.array([0, 2])] * 500
    soft_labels = np.array([0.9, 0.2] * 500)
    weights = fit_logistic(examples, soft_labels, np.zeros(FEATURE_SLOTS))
    assert [
        1 / (1 + np.exp(-weights[indices].sum())) for indices in examples[:2]
    ] == pytest.approx([0.9, 0.2], abs=0.01)


def test_detects_additional_pii_types_without_false_positives(classifier):
    detected = {
        text: [
            (pii_type, text[start:end])
            for pii_type, start, end in classifier.spans(text)
        ]
        for text in PII_EXAMPLES
    }
    assert detected == {text: [span] for text, span in PII_EXAMPLES.items()}
    assert [
        classifier.spans(text) for text in [*NON_PII_EXAMPLES, generate_text(5, 3000)]
    ] == [[]] * (len(NON_PII_EXAMPLES) + 1)


def test_pattern_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(2)
    fragments = "a b.c @ @x.y _ . . - + ( ) 1 25 007 256 +49 1.2.3 4111 1111 79927398713 é 😀".split() + [
        " ",
        " ",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f @g.h@i.j",
        "1.2.3.4.5.6.7.8",
        "4111 1111 1111 1111",
        f"+1{' ' * 900}234567890",
    ]
    texts += [
        "".join(rng.choices([*fragments, "z" * 130, "z" * 255], k=400))
        for _ in range(150)
    ]
    report = document_personal_data(
        spark, write_tables(tmp_path, documents=documents(texts))
    )
    assert [row[1:6] for row in rows(report)] == [
        reference_span_digest(text) for text in texts
    ]


@pytest.mark.parametrize(
    "unit",
    ["a", "7", "1 ", "1.", "a@", "+1", "Ab", "Ab Ab ", " (at) ", "1" + "(" * 300],
)
def test_scans_repetitive_text_in_linear_time(unit):
    start = time.process_time()
    sum(1 for _ in candidates(unit * (300_000 // len(unit))))
    assert time.process_time() - start < 5


def test_redacts_pii_and_handles_edge_cases(table, classifier):
    docs = [
        (None, text, 7)
        for text in ["😀 mail q@v.example or Maria Schneider", *EDGE_CASE_TEXTS] * 2
    ]
    redacted = redact_pii(
        table(TEXT_SCHEMA + ", spans int", docs), classifier, "#"
    ).collect()
    assert list(map(tuple, redacted)) == [
        (None, text, 7) for text in ["😀 mail # or #", *EDGE_CASE_TEXTS] * 2
    ]
    empty_df = table(TEXT_SCHEMA)
    assert detect_pii(empty_df, fit_span_classifier(empty_df)).count() == 0


def test_sample_report_matches_brute_force_with_few_extra_detections(spark):
    report = rows(document_personal_data(spark, get_data_dir(SAMPLE_DATASET)))
    expected = [
        (doc_id, *reference_span_digest(text))
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    ]
    assert [row[:6] for row in report] == sorted(expected)
    assert np.mean([bool(row[6]) for row in report if not any(row[1:5])]) < 0.01


def test_redacts_names_from_gazetteer_table(table):
    # These names are synthetic.
    docs = table("text string", [("We met Priya Raghunathan and Kwame Mensah there.",)])
    gazetteer_rows = zip(
        ["given", "family"] * 2, ["Priya", "Raghunathan", "Kwame", "MENSAH"]
    )
    classifier = fit_span_classifier(
        docs, gazetteer_labelers(table("kind string, name string", gazetteer_rows))
    )
    assert redact_pii(docs, classifier, "#").first().text == "We met # and # there."
