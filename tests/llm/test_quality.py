"""Tests for the additive quality classifier. Low-quality examples are deliberately corrupted."""

import math
import zlib
from itertools import combinations, product

import numpy as np
import pytest

from tallyworks.llm.additive import (
    LEAF_PENALTY,
    LEARNING_RATE,
    TREE_DEPTH,
    fit_additive_model,
    sigmoid,
)
from tallyworks.llm.jobs import document_quality
from tallyworks.llm.quality import (
    FEATURES,
    fit_quality_model,
    score_quality,
    shape_functions,
    text_features,
)
from tallyworks.llm.samples import bounded_sample
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    TEXT_SCHEMA,
    documents,
    generate_text,
    read_sample_rows,
    write_tables,
)
from tests.support import SAMPLE_DATASET, get_data_dir, to_pandas, rows


def text_of(number: int) -> str:
    clean_text = generate_text(number, 30 + number % 50)
    return {
        0: clean_text.replace(" ", "$$$ "),
        3: "spam " * (20 + number),
        6: clean_text.upper(),
    }.get(number % 9, clean_text)


def brute_force_log_odds(
    x: list[list[float]], labels: list[int], cycles: int
) -> list[float]:
    """Return log-odds from cyclically boosting each feature, then the best pair, using exhaustive split search."""
    margins = [math.log((sum(labels) + 1) / (labels.count(0) + 1))] * len(x)
    all_rows = range(len(x))
    features = range(len(x[0]))
    train_mask = [labels[: row + 1].count(labels[row]) % 5 != 0 for row in all_rows]

    def compute_step_and_gain(leaf: list[int]) -> tuple[float, float]:
        probs = {
            row: 1 / (1 + math.exp(-margins[row])) for row in leaf if train_mask[row]
        }
        gradient = sum(labels[row] - prob for row, prob in probs.items())
        step = gradient / (
            sum(prob * (1 - prob) for prob in probs.values()) + LEAF_PENALTY
        )
        return step, step * gradient

    def compute_gain(leaves: list[list[int]]) -> float:
        return sum(compute_step_and_gain(leaf)[1] for leaf in leaves)

    def split_leaf(leaf: list[int], feature: int, threshold: float) -> list[list[int]]:
        return [
            [row for row in leaf if (x[row][feature] > threshold) == is_right]
            for is_right in (False, True)
        ]

    def get_thresholds(leaf: list[int], feature: int) -> list[float]:
        return sorted({x[row][feature] for row in leaf})

    def grow_tree(leaf: list[int], feature: int, depth: int) -> list[list[int]]:
        splits = [
            split_leaf(leaf, feature, threshold)
            for threshold in get_thresholds(leaf, feature)[:-1]
        ]
        if not depth or not splits:
            return [leaf]
        return [
            node
            for child in max(splits, key=compute_gain)
            for node in grow_tree(child, feature, depth - 1)
        ]

    def find_best_pair_split(first: int, second: int) -> list[list[int]]:
        threshold_pairs = product(
            get_thresholds(all_rows, first), get_thresholds(all_rows, second)
        )
        splits = [
            [
                node
                for child in split_leaf(all_rows, first, a)
                for node in split_leaf(child, second, b)
            ]
            for a, b in threshold_pairs
        ]
        return max(splits, key=compute_gain)

    def update_margins(leaves: list[list[int]]) -> None:
        for leaf in leaves:
            step, _ = compute_step_and_gain(leaf)
            for row in leaf:
                margins[row] += LEARNING_RATE * step

    for _, feature in product(range(cycles), features):
        update_margins(grow_tree(all_rows, feature, TREE_DEPTH))
    best_pair = max(
        combinations(features, 2),
        key=lambda pair: compute_gain(find_best_pair_split(*pair)),
    )
    for _ in range(cycles):
        update_margins(find_best_pair_split(*best_pair))
    return margins


def test_additive_model_matches_brute_force():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 6, (600, 3)).astype(float)
    labels = (
        rng.random(600)
        < sigmoid(x[:, 0] / 2 - 1 + np.sign((x[:, 1] - 2.5) * (x[:, 2] - 2.5)))
    ).astype(int)
    model = fit_additive_model(x, labels, pairs=1, max_cycles=4)
    assert list(model.log_odds(x)) == pytest.approx(
        brute_force_log_odds(x.tolist(), labels.tolist(), 4)
    )


def test_text_features_match_hand_computed_values():
    features = dict(
        zip(FEATURES, text_features(["Éa go go!\ngo go 7\ngo go 7".encode(), b""])[0])
    )
    expected = {
        "upper_share": 1 / 25,
        "digit_share": 2 / 25,
        "words": 9,
        "top_word_share": 5 / 9,
        "stutter_share": 2 / 9,
    }
    expected |= {
        "lines": 3,
        "repeated_line_share": 7 / 24,
        "finished_line_share": 1 / 3,
        "distinct_word_share": 4 / 9,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)
    assert not text_features([b""]).any()


def test_additive_model_recovers_nonlinear_effect_and_pure_interaction():
    rng = np.random.default_rng(0)
    x = rng.uniform(-1, 1, (12_000, 4))
    true_probs = sigmoid(
        2 * (np.abs(x[:, 0]) > 0.5) - 1 + 2 * np.sign(x[:, 1] * x[:, 3])
    )
    labels = (rng.random(len(x)) < true_probs).astype(int)
    with_pair, without_pair = (
        fit_additive_model(x[:8000], labels[:8000], pairs=pairs) for pairs in (1, 0)
    )
    assert with_pair.terms[-1].features == (1, 3)
    errors = [
        np.abs(sigmoid(model.log_odds(x[8000:])) - true_probs[8000:]).mean()
        for model in (with_pair, without_pair)
    ]
    assert errors[0] < 0.08 and errors[1] > 0.3


def test_sample_is_bounded_and_reproducible(table):
    df = table("id bigint, kind int", [(i, min(i, 1)) for i in range(3000)])
    assert rows(bounded_sample(df, 50, "id")) == rows(
        bounded_sample(df.repartition(3), 50, "id")
    )
    assert bounded_sample(df, 50, "id").count() == 50
    assert rows(bounded_sample(df, 50, "id", by="kind").groupBy("kind").count()) == [
        (0, 1),
        (1, 50),
    ]


def test_corrupted_text_scores_low_with_bounded_sample_and_edge_case_labels(
    spark, table
):
    docs = [(doc_id, text_of(doc_id), "ours", "ours") for doc_id in range(400)]
    edge_cases = [(None, text, None, None) for text in EDGE_CASE_TEXTS]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    df = table(
        TEXT_SCHEMA + ", quality string, score string", docs + docs[:5] + edge_cases
    )
    model = fit_quality_model(
        df, table(SCHEMAS["labels"], labels), max_training_rows=200
    )
    scored = to_pandas(score_quality(df, model))
    unseen = scored[scored["doc_id"] >= 300]
    assert ((unseen["score"] > 0.5) == (unseen["doc_id"] % 3 > 0)).all()
    assert scored["score"].between(0, 1).all()
    assert shape_functions(spark, model).count() == sum(
        term.table.size for term in model.terms
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_is_constant_with_fewer_than_two_classes(table, labels, score):
    docs = table(TEXT_SCHEMA, list(enumerate(EDGE_CASE_TEXTS)))
    model = fit_quality_model(docs, table(SCHEMAS["labels"], labels))
    assert list(to_pandas(score_quality(docs, model))["score"]) == pytest.approx(
        [score] * len(EDGE_CASE_TEXTS)
    )
    assert score_quality(table(TEXT_SCHEMA), model).count() == 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def run_report(flip_held_out: bool) -> list[tuple]:
        labels = [
            (n, int((n % 3 > 0) ^ (flip_held_out and zlib.crc32(b"%d" % n) % 5 == 0)))
            for n in range(90)
        ]
        return rows(
            document_quality(
                spark, write_tables(tmp_path, documents=docs, labels=labels)
            )
        )

    docs = documents(map(text_of, range(90)))
    assert run_report(flip_held_out=False) == run_report(flip_held_out=True)


def test_per_class_recall_on_held_out_sample_documents(spark):
    scored = to_pandas(document_quality(spark, get_data_dir(SAMPLE_DATASET)))
    scored["truth"] = scored["doc_id"].map(
        dict(read_sample_rows("labels", "doc_id", "quality"))
    )
    held_out = scored[scored["held_out"]].dropna()
    assert (held_out["predicted"] == held_out["truth"]).groupby(
        held_out["truth"]
    ).mean().min() > 0.85
