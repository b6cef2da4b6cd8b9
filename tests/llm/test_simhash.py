"""Tests for SimHash fingerprints and near-duplicate grouping."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyworks.llm.jobs import near_duplicates
from tallyworks.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    near_duplicate_groups,
    simhash,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    read_sample_rows,
)
from tests.support import SAMPLE_DATASET, get_data_dir, rows


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_component_labels(
    fingerprints: list[int], labels: list[int], max_distance: int
) -> list[int]:
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.array(labels)
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = next_labels
    return labels.tolist()


@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS[1:],
        "One",
        "One TWO",
        "a b c d",
        "É é E\x1ce",
        generate_text(1, 5000),
    ],
)
def test_fingerprint(text):
    assert simhash(text.encode()) % 2**64 == fingerprint(text)


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(3, 1024), (3, 40), (1, 4), (0, 1)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    scattered_table, distance, bucket_size
):
    rng, values = random.Random(1), set()
    for centre in (0, -1, rng.getrandbits(63)):
        values |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(0, 5)))
            for _ in range(150)
        }
    values = sorted(
        values | {rng.getrandbits(64) - 2**63 for _ in range(100)} | {-(2**63)}
    )
    components_df = fingerprint_components(
        scattered_table("fingerprint bigint", zip(values)), distance, bucket_size
    )
    component_ids = dict(rows(components_df))
    assert [
        component_ids.get(value, value) for value in values
    ] == reference_component_labels(values, values, distance)


def test_groups_and_deduplicates_edge_case_rows(table):
    original = generate_text(1, 4000)
    other = generate_text(2, 300)
    docs = [
        (9, original),
        (4, original.upper()),
        (12, original + " more"),
        (None, original),
        (7, other),
        (7, other),
    ]
    docs += [
        (7, generate_text(3, 300)),
        (None, generate_text(4, 300)),
        (20, None),
        (21, ""),
        (22, " \n"),
    ]
    df = table(
        TEXT_SCHEMA + ", key int, row int, fingerprint int",
        [(*row, 1, 2, 3) for row in docs],
    )
    groups = rows(near_duplicate_groups(df).select("doc_id", "component_id"))
    assert groups == [
        (None, None),
        (None, 4),
        (4, 4),
        *[(7, 7)] * 3,
        (9, 4),
        (12, 4),
        (20, 20),
        (21, 20),
        (22, 20),
    ]
    expected = [docs[index] + (1, 2, 3) for index in (1, 4, 6, 7, 8)]
    assert sorted(rows(drop_near_duplicates(df)), key=repr) == sorted(
        expected, key=repr
    )


def test_dedup_is_order_independent_for_rows_with_same_id_and_text(table):
    duplicates = [(1, "the same text", source) for source in ("a", "b", None, "c")]
    forward_result, reverse_result = (
        rows(
            drop_near_duplicates(
                table(TEXT_SCHEMA + ", source string", duplicates[::step])
            )
        )
        for step in (1, -1)
    )
    assert forward_result == reverse_result and len(forward_result) == 1


def test_empty_table(table):
    assert (
        near_duplicate_groups(table(TEXT_SCHEMA)).count()
        == drop_near_duplicates(table(TEXT_SCHEMA)).count()
        == 0
    )


def test_sample_groups_match_brute_force(spark):
    ids, texts = zip(*sorted(read_sample_rows("documents", "doc_id", "text")))
    fingerprints = [fingerprint(text) for text in texts]
    expected = list(
        zip(
            ids,
            (f"{value:016x}" for value in fingerprints),
            reference_component_labels(fingerprints, ids, 3),
        )
    )
    assert rows(near_duplicates(spark, get_data_dir(SAMPLE_DATASET))) == expected
