"""Tests for the per-task search in the k-nearest-neighbour join."""

import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import numpy as np
import pyarrow as pa

from tallyworks.plans.neighbours import _search


def points(ids: np.ndarray, matrix: np.ndarray) -> pa.Table:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.table(
        {"id": ids, "point": pa.ListArray.from_arrays(offsets, matrix.ravel())}
    )


def traced_search() -> tuple[list[int], list[int], float]:
    """Search data with many ties; return actual IDs, expected IDs and peak memory relative to the candidate matrix."""
    rng = np.random.default_rng(0)
    ids = rng.permutation(80_000)
    candidates = rng.integers(0, 2, (80_000, 64), np.int8).astype(float)
    inputs = points(np.arange(4), candidates[:4]), points(ids, candidates)
    tracemalloc.start()
    actual = _search(*inputs, 5)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    shifted_sq_distances = candidates.sum(axis=1) - 2 * candidates[:4] @ candidates.T
    expected = np.concatenate(
        [ids[np.lexsort((ids, row))[:5]] for row in shifted_sq_distances]
    )
    return (
        actual["neighbour_id"].to_pylist(),
        expected.tolist(),
        peak_bytes / candidates.nbytes,
    )


def test_search_does_not_copy_full_candidate_matrix():
    # Run in a separate process so that other threads' allocations are not counted.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        actual, expected, peak_memory_ratio = pool.submit(traced_search).result()
    assert actual == expected
    assert peak_memory_ratio < 0.5
