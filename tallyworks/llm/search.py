"""Exact top-k inner product search using norm ordering and SVD-based pruning (Li, Chan, Yiu and Mamoulis, 2017).

Vectors are sorted by descending norm and partitioned into bands, and queries are partitioned into blocks. Each task
searches one band for one block. The band with the largest norms is searched first to set a score threshold for each
query. The remaining search is pruned using the Cauchy-Schwarz inequality:

- a query skips a band, or stops scanning it early, once the product of norms falls below its threshold;
- the leading coordinates in the vectors' singular basis give a partial inner product, and a pair is pruned if this
  plus the product of the residual norms is below the threshold.

Only the remaining pairs are scored, using exact integer arithmetic. Vectors of very different dimensions go into
separate bands and blocks, so that a few high-dimensional vectors add no overhead for the rest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.draws import choice
from tallyworks.plans.bounded import collect_bounded
from tallyworks.plans.groups import map_cogroups
from tallyworks.plans.lineage import materialize
from tallyworks.plans.scan import number_rows

# Approximate number of vector components per band, so that its memory use is independent of the dimension.
BAND_COMPONENTS = 1 << 20
# Fraction of the vectors' energy (sum of squared singular values) covered by the partial inner products.
HEAD_ENERGY = 0.8
# Maximum number of leading components to rotate, which limits the basis size. The rest count towards the residual norm.
MAX_ROTATION_DIMS = 1024

_STEP = 512
# An array has fewer than 2**31 elements.
_SIZE_CLASSES = 31
_VERIFIED_COMPONENTS = 1 << 21
# Bounds are widened by this fraction of the product of norms, which far exceeds their floating-point error.
_BOUND_TOLERANCE = 1e-6
_SMALLEST = np.iinfo(np.int64).min
_LARGEST = np.iinfo(np.int64).max
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantise(vector: Column, scale: float) -> Column:
    """Quantise components to ``floor(scale * x)``. Return null for a null vector or a null or non-finite component."""
    components = vector.cast("array<double>")
    all_finite = F.forall(
        components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)
    )
    return F.when(
        all_finite, F.transform(components, lambda x: F.floor(x * float(scale)))
    )


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the largest dimension."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), sizes.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def singular_basis(
    vectors: DataFrame, dim: int, energy_fraction: float = HEAD_ENERGY
) -> np.ndarray:
    """Return, as columns, enough leading right singular vectors of the ``vector`` rows to cover ``energy_fraction``."""
    rotation_dims = min(dim, MAX_ROTATION_DIMS)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((rotation_dims, rotation_dims))
        for batch in batches:
            matrix = _to_padded_matrix(batch["vector"]).astype(float)
            gram[: matrix.shape[1], : matrix.shape[1]] += matrix.T @ matrix
        flat_indices = np.flatnonzero(np.tril(gram))
        yield pa.record_batch(
            [flat_indices, gram.take(flat_indices)], ["cell", "value"]
        )

    truncated = vectors.select(F.slice("vector", 1, rotation_dims).alias("vector"))
    sums = (
        truncated.mapInArrow(compute_partial_gram, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    gram = np.zeros((rotation_dims, rotation_dims))
    gram.put(sums[0].to_numpy(), sums[1].to_numpy())
    eigenvalues, basis = np.linalg.eigh(gram)
    num_components = (
        np.count_nonzero(
            eigenvalues[::-1].cumsum() < energy_fraction * eigenvalues.sum()
        )
        + 1
    )
    return np.ascontiguousarray(basis[:, ::-1][:, :num_components])


@dataclass(frozen=True)
class Rotated:
    """Vectors sorted by descending norm, with their singular-basis projection ``head`` and residual norm ``rest``."""

    ids: np.ndarray
    exact: np.ndarray
    lengths: np.ndarray
    head: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, basis: np.ndarray) -> "Rotated":
        """Build from pre-sorted ``(id, vector, length)`` rows."""
        matrix = _to_padded_matrix(table["vector"].combine_chunks())
        norms = table["length"].to_numpy()
        projection = matrix[:, : len(basis)] @ basis[: matrix.shape[1]]
        residual_norms = np.sqrt(np.maximum(norms**2 - (projection**2).sum(axis=1), 0))
        return cls(table["id"].to_numpy(), matrix, norms, projection, residual_norms)

    def bound_factors(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return rows whose inner products are upper bounds: partial product + residual norm product + tolerance."""
        return np.column_stack(
            [
                self.head[indices],
                self.rest[indices],
                math.sqrt(_BOUND_TOLERANCE) * self.lengths[indices],
            ]
        )


def _exact_scores(
    left: np.ndarray, right: np.ndarray, may_overflow: bool
) -> np.ndarray:
    scores = np.einsum("ij,ij->i", left, right)
    if may_overflow:
        unclipped = (left.astype(object) * right.astype(object)).sum(axis=1)
        scores = np.clip(unclipped, _SMALLEST, _LARGEST).astype(np.int64)
    return scores


def _select_top_k(matches: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` ``(query, id, score)`` rows per query, and the rows ranked exactly ``k``."""
    matches = matches[np.lexsort((matches[:, 1], ~matches[:, 2], matches[:, 0]))]
    rank = np.arange(1, len(matches) + 1) - np.searchsorted(
        matches[:, 0], matches[:, 0]
    )
    return matches[rank <= k], matches[rank == k]


def search_band(
    queries: Rotated, band: Rotated, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, int]:
    """Return each query's top ``k`` ``(query_id, vec_id, score)`` meeting its threshold, and the scored pair count."""
    thresholds = thresholds.copy()
    top_k = np.empty((0, 3), np.int64)
    num_scored = 0
    may_overflow = (
        queries.lengths[0] * band.lengths[0] * (1 + _BOUND_TOLERANCE) >= _LARGEST
    )
    dim = min(queries.exact.shape[1], band.exact.shape[1])
    batch_size = max(_VERIFIED_COMPONENTS // dim, 1)
    start = 0
    while start < len(band.ids):
        active = np.flatnonzero(
            queries.lengths * band.lengths[start] * (1 + _BOUND_TOLERANCE) >= thresholds
        )
        if not len(active):
            break
        # Start with small chunks, because little can be pruned until the thresholds have risen.
        chunk = slice(start, start + min(max(start, k + 1), _STEP))
        is_candidate = (
            queries.bound_factors(active) @ band.bound_factors(chunk).T
            >= thresholds[active, None]
        )
        rows, columns = np.nonzero(
            is_candidate & (queries.ids[active, None] != band.ids[chunk])
        )
        for offset in range(0, len(rows), batch_size):
            query_indices = active[rows[offset:][:batch_size]]
            vector_indices = start + columns[offset:][:batch_size]
            scores = _exact_scores(
                queries.exact[query_indices, :dim],
                band.exact[vector_indices, :dim],
                may_overflow,
            )
            matches = np.column_stack(
                [query_indices, band.ids[vector_indices], scores]
            )[scores >= thresholds[query_indices]]
            top_k, kth_best = _select_top_k(np.vstack([top_k, matches]), k)
            thresholds[kth_best[:, 0]] = np.where(
                kth_best[:, 2] == _SMALLEST, -np.inf, kth_best[:, 2]
            )
        start = chunk.stop
        num_scored = num_scored + len(rows)
    return np.column_stack([queries.ids[top_k[:, 0]], top_k[:, 1:]]), num_scored


def _vectors_with_norms(df: DataFrame, id_column: str) -> DataFrame:
    vector = F.col("vector").cast("array<bigint>")
    norm = F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return (
        df.select(F.col(id_column).cast("bigint"), vector, norm)
        .toDF("id", "vector", "length")
        .dropna()
    )


def _size_class() -> Column:
    """Return the smallest ``n >= 1`` such that ``vector`` has at most ``2**n`` components."""
    return F.length(F.bin(F.greatest(F.size("vector") - 1, F.lit(1))))


def _assign_bands(vectors: DataFrame, band_components: int, min_rows: int) -> DataFrame:
    """Add a ``band`` column. Bands up to ``_SIZE_CLASSES`` hold the largest-norm vectors of each size class."""
    numbered = number_rows(
        vectors.withColumn("size_class", _size_class()),
        ["size_class"],
        ["-length", "id"],
    )
    rows_per_band = f"greatest(shiftright({band_components}L, size_class), {min_rows})"
    band = F.expr(f"(position - 1) DIV {rows_per_band} * {_SIZE_CLASSES} + size_class")
    return numbered.select(*vectors.columns, band.alias("band"))


def _assign_blocks(
    queries: DataFrame, block_components: int, min_rows: int
) -> tuple[DataFrame, int]:
    """Hash-partition queries within each size class. Return them with a 1-based ``block``, and the block count."""
    block, num_blocks = F.lit(1).cast("bigint"), 0
    for size_class, count in sorted(
        collect_bounded(queries.groupBy(_size_class()).count(), _SIZE_CLASSES, "sizes")
    ):
        blocks_in_class = math.ceil(
            count / min(max(block_components >> size_class, min_rows), 8 * _STEP)
        )
        block = F.when(
            _size_class() == size_class,
            num_blocks + choice(blocks_in_class, "block", "id"),
        ).otherwise(block)
        num_blocks += blocks_in_class
    return queries.withColumn("block", block), max(num_blocks, 1)


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    band_components: int = BAND_COMPONENTS,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` ``(vec_id, vector)`` per ``(query_id, vector)``.

    Vectors are integer arrays (see ``quantise``). Ties go to the smaller id, and a query never matches its own id.
    A query with fewer than ``k`` candidates returns them all. Rows with a null id, vector or component are ignored.
    Shorter vectors are zero-padded. Duplicate candidates are ranked separately, while queries are deduplicated by id,
    keeping the smallest vector. Scores that overflow are clamped to the int64 range. The result is empty if either
    input is empty, and no other columns are read.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    banded = materialize(
        _assign_bands(_vectors_with_norms(vectors, "vec_id"), band_components, k + 1)
    )
    band_aggs = F.max("length").alias("longest"), F.max(F.size("vector")).alias("width")
    band_stats = materialize(banded.groupBy("band").agg(*band_aggs))
    basis = singular_basis(banded, band_stats.agg(F.max("width")).first()[0] or 1)

    deduplicated = (
        _vectors_with_norms(queries, "query_id")
        .groupBy("id")
        .agg(F.min(F.struct("vector", "length")).alias("query"))
    )
    queries, num_blocks = _assign_blocks(
        materialize(deduplicated.select("id", "query.*")), band_components, k + 1
    )
    tiles = materialize(
        band_stats.selectExpr(
            "band", "longest", f"explode(sequence(1L, {num_blocks}L)) AS block"
        )
    )

    def search_tile(block: pa.Table, band: pa.Table) -> dict[str, np.ndarray]:
        block, band = (
            table.sort_by([("length", "descending"), ("id", "ascending")])
            for table in (block, band)
        )
        rotated = (Rotated.of(table, basis) for table in (block, band))
        matches, _ = search_band(*rotated, block["to_beat"].to_numpy(), k)
        return dict(zip(("query_id", "vec_id", "score"), matches.T))

    def search(probes: DataFrame) -> DataFrame:
        candidates = banded.join(
            materialize(probes.select("band", "block").distinct()), "band"
        )
        return map_cogroups(
            probes, candidates, ["band", "block"], search_tile, _MATCHES_SCHEMA
        )

    is_first_band = F.col("band") <= _SIZE_CLASSES
    initial_probes = queries.withColumn("to_beat", F.lit(-math.inf)).join(
        tiles.filter(is_first_band).drop("longest"), "block"
    )
    initial_matches = materialize(_rank_matches(search(initial_probes), k))
    thresholds = initial_matches.filter(
        (F.col("rank") == k) & (F.col("score") > int(_SMALLEST))
    )
    thresholds = thresholds.select(
        F.col("query_id").alias("id"), F.col("score").cast("double").alias("to_beat")
    )

    probes = (
        queries.join(thresholds, "id", "left")
        .fillna({"to_beat": -math.inf})
        .join(tiles.filter(~is_first_band), "block")
    )
    probes = probes.filter(
        F.col("length") * F.col("longest") * (1 + _BOUND_TOLERANCE) >= F.col("to_beat")
    ).drop("longest")
    return _rank_matches(initial_matches.drop("rank").union(search(probes)), k)
