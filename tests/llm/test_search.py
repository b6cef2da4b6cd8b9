"""Tests for exact top-k inner product search."""

import math
from operator import mul

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm.jobs import embedding_matches
from tallyworks.llm.search import (
    Rotated,
    _assign_bands,
    search_band,
    top_inner_products,
)
from tests.llm.corpus import read_sample_rows, write_tables
from tests.support import SAMPLE_DATASET, get_data_dir, rows

VECTORS = "vec_id bigint, vector array<bigint>"
QUERIES = "query_id bigint, vector array<bigint>"


def brute_force_top_k(
    queries: list[tuple], vectors: list[tuple], k: int
) -> list[tuple]:
    matches = []
    for query_id, query in sorted(queries):
        scored = sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return matches


def brute_force_report(embeddings: list[tuple]) -> list[tuple]:
    valid_embeddings = [
        row for row in embeddings if np.isfinite(np.array(row[1], float)).all()
    ]
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in valid_embeddings
    ]
    return brute_force_top_k([row for row in vectors if row[0] % 100 == 0], vectors, 10)


def make_skewed_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    rotated = (rng.normal(size=(count, 16)) * 0.7 ** np.arange(16)) @ np.linalg.qr(
        rng.normal(size=(16, 16))
    )[0]
    return (1000 * rotated * rng.lognormal(size=(count, 1))).astype(np.int64)


@pytest.mark.parametrize("shape", ["skewed", "tied", "opposed"])
def test_multiple_bands_and_blocks_match_brute_force(scattered_table, shape):
    ternary_vectors = np.random.default_rng(1).integers(-1, 2, (500, 3))
    matrix = {
        "skewed": make_skewed_vectors(500),
        "tied": ternary_vectors,
        "opposed": np.abs(make_skewed_vectors(500)),
    }[shape]
    vectors = list(enumerate(matrix.tolist()))
    queries = list(enumerate((-matrix if shape == "opposed" else matrix).tolist()))[::5]
    tables = scattered_table(QUERIES, queries), scattered_table(
        VECTORS + ", band int", [(*row, 1) for row in vectors]
    )
    matches_df = top_inner_products(*tables, 7, band_components=40 * matrix.shape[1])
    assert rows(matches_df) == brute_force_top_k(queries, vectors, 7)


def test_mixed_dimension_vectors_match_brute_force(scattered_table):
    rng = np.random.default_rng(2)
    dims = [*rng.choice([0, 1, 3, 4, 5, 16, 17], 300), 3000, 1500]
    vectors = [
        (vec_id, rng.integers(-9, 10, dim).tolist()) for vec_id, dim in enumerate(dims)
    ]
    matches_df = top_inner_products(
        scattered_table(QUERIES, vectors[::6]), scattered_table(VECTORS, vectors), 3, 64
    )
    assert rows(matches_df) == brute_force_top_k(vectors[::6], vectors, 3)


def test_high_dimensional_vector_does_not_affect_other_bands(table):
    vectors = [(vec_id, [1] * 4, 2.0) for vec_id in range(100)] + [
        (100, [1] * 10_000, 100.0)
    ]
    banded = _assign_bands(
        table("id bigint, vector array<bigint>, length double", vectors), 200, 2
    )
    assert sorted(count for _, count in rows(banded.groupBy("band").count())) == [
        1,
        50,
        50,
    ]


def test_bounds_prune_most_inner_products():
    matrix = make_skewed_vectors(5000)
    norms = np.linalg.norm(matrix, axis=1)
    table = pa.table(
        {"id": np.arange(5000), "vector": matrix.tolist(), "length": norms}
    ).take(np.argsort(-norms))
    basis = np.linalg.svd(matrix, full_matrices=False)[2][:4].T
    queries = Rotated.of(table[::50], basis)
    band = Rotated.of(table, basis)
    matches, num_products = search_band(queries, band, np.full(100, -np.inf), 10)
    assert len(matches) == 1000 and num_products < 0.03 * 100 * 5000


def test_edge_case_embeddings_match_brute_force(spark, tmp_path):
    embeddings = [
        (0, [0.5, -0.25]),
        (-100, [0.0, 0.0]),
        (100, None),
        (200, [1.0, None]),
        (300, [math.nan, 1.0]),
        (400, []),
        (1, [math.inf, 0.0]),
        (2, [-0.0001220703125, 2.0]),
        (3, [1.0]),
        (3, [1.0]),
        (4, [1.0, 1.0, 9.0]),
        (500, [2097152.0, 0.0009765625]),
        (5, [2097152.0, 0.0029296875]),
        (6, [2097152.0, 0.00390625]),
    ]
    data_dir = write_tables(tmp_path, embeddings=embeddings)
    assert rows(embedding_matches(spark, data_dir)) == brute_force_report(embeddings)


def test_scores_saturate_on_int64_overflow(table):
    vectors = table(VECTORS, [(1, [2**40]), (2, [-(2**40)]), (3, [1]), (None, [5])])
    matches_df = top_inner_products(table(QUERIES, [(0, [2**40])] * 2), vectors)
    assert rows(matches_df) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 3, 2**40),
        (0, 3, 2, -(2**63)),
    ]


@pytest.mark.parametrize("embeddings", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_no_queries_or_no_candidates(spark, tmp_path, embeddings):
    assert (
        embedding_matches(spark, write_tables(tmp_path, embeddings=embeddings)).count()
        == 0
    )


def test_sample_matches_brute_force(spark):
    expected = brute_force_report(read_sample_rows("embeddings", "vec_id", "embedding"))
    assert rows(embedding_matches(spark, get_data_dir(SAMPLE_DATASET))) == expected
