"""Single-pass matrix aggregates: tasks reduce Arrow batches with NumPy, and Spark merges the partial results.

Only the merged result, whose size depends solely on the number of columns, is collected to the driver.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import quoted
from tallyworks.plans.bounded import collect_bounded

MERGE_LANES = 64
MAX_GROUPS = 1_000
# Eigenvalues of the standardised covariance matrix below this threshold are treated as exact collinearity.
RANK_TOLERANCE = 1e-11

Terms = Sequence[str] | Mapping[str, str]


def normalise_terms(terms: Terms) -> dict[str, str]:
    """Return model terms as a mapping from name to SQL expression. A plain list is treated as column names."""
    return (
        dict(terms)
        if isinstance(terms, Mapping)
        else {name: quoted(name) for name in terms}
    )


def _as_doubles(df: DataFrame, expressions: Iterable[str]) -> DataFrame:
    return df.selectExpr(
        *[
            f"CAST({expr} AS DOUBLE) AS x{index}"
            for index, expr in enumerate(expressions)
        ]
    )


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )


def sum_blocks(
    df: DataFrame, summarise: Callable[[np.ndarray], np.ndarray], shape: Sequence[int]
) -> np.ndarray:
    """Sum ``summarise(block)``, an array of the given shape, over blocks of rows. Nulls are passed as NaN."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += summarise(_batch_to_matrix(batch))
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    partial_sums = _as_doubles(df, map(quoted, df.columns)).mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    merged = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(shape)
    result.ravel()[merged["cell"].to_numpy()] = merged["value"].to_numpy()
    return result


class LeastSquares(NamedTuple):
    """A least-squares fit with an intercept. The solution is not unique if ``rank`` is below the number of slopes."""

    intercept: float
    slopes: np.ndarray
    rss: float
    tss: float
    rank: int
    inverse: np.ndarray

    @property
    def r_squared(self) -> float:
        """Fraction of variance explained, or NaN for a constant response."""
        return 1 - self.rss / self.tss if self.tss > 0 else np.nan


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for a linear model: row count, means and centred cross-products of named columns."""

    names: tuple[str, ...]
    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, names: Sequence[str], block: np.ndarray | None = None) -> "Moments":
        """Compute the moments of ``block``, or empty moments if it is None. Constant columns have exactly 0 scatter."""
        if block is None:
            return cls(
                tuple(names),
                0,
                np.zeros(len(names)),
                np.zeros((len(names), len(names))),
            )
        shifted = block - block[0]
        offset = shifted.mean(axis=0)
        shifted -= offset
        return cls(tuple(names), len(block), block[0] + offset, shifted.T @ shifted)

    def __add__(self, other: "Moments") -> "Moments":
        if not self.n or not other.n:
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        return Moments(self.names, n, self.mean + delta * (other.n / n), scatter)

    def means(self, names: Sequence[str]) -> np.ndarray:
        """Return the means of the given columns."""
        return self.mean[self._indexes(names)]

    def products(self, rows: Sequence[str], columns: Sequence[str]) -> np.ndarray:
        """Return a submatrix of the centred cross-products."""
        return self.scatter[np.ix_(self._indexes(rows), self._indexes(columns))]

    def product(self, a: str, b: str) -> float:
        """Return the centred cross-product of two columns, which is the sum of squares when ``a == b``."""
        return self.products([a], [b])[0, 0]

    def scales(self, names: Sequence[str]) -> np.ndarray:
        """Return population standard deviations, using 1 for constant columns to avoid division by zero."""
        std = np.sqrt(np.diag(self.products(names, names)) / max(self.n, 1))
        return np.where(std > 0, std, 1.0)

    def regress(self, y: str, xs: Sequence[str]) -> LeastSquares:
        """Fit an ordinary least-squares regression of ``y`` on ``xs`` with an intercept."""
        scale = np.outer(self.scales(xs), self.scales(xs))
        eigenvalues, eigenvectors = np.linalg.eigh(self.products(xs, xs) / scale)
        nonzero = eigenvalues > RANK_TOLERANCE * self.n
        inverse = (
            (eigenvectors[:, nonzero] / eigenvalues[nonzero])
            @ eigenvectors[:, nonzero].T
            / scale
        )
        cross_products = self.products(xs, [y])[:, 0]
        tss = self.product(y, y)
        slopes = inverse @ cross_products
        rss = max(tss - slopes @ cross_products, np.float64(0))
        return LeastSquares(
            self.intercept(y, xs, slopes), slopes, rss, tss, int(nonzero.sum()), inverse
        )

    def intercept(self, y: str, xs: Sequence[str], slopes: np.ndarray) -> float:
        """Return the intercept that gives zero-mean residuals for the given slopes."""
        return self.means([y])[0] - self.means(xs) @ slopes

    def mean_squared_error(
        self, y: str, xs: Sequence[str], intercept: float, slopes: np.ndarray
    ) -> float:
        """Return a linear model's MSE on these rows, or NaN if there are none. The rows may be out of sample."""
        if not self.n:
            return np.nan
        names, weights = [*xs, y], np.append(slopes, -1)
        variance = max(weights @ self.products(names, names) @ weights, 0) / self.n
        return variance + (intercept + self.means(names) @ weights) ** 2

    def _indexes(self, names: Sequence[str]) -> np.ndarray:
        return np.array([self.names.index(name) for name in names], dtype=int)


def pooled(partials: Iterable[Moments], names: Sequence[str]) -> Moments:
    """Merge the moments of several sets of rows."""
    return reduce(Moments.__add__, partials, Moments.of(names))


def gather_moments_by(
    df: DataFrame, terms: Terms, group_expr: str
) -> dict[int, Moments]:
    """Compute moments of the complete rows, grouped by a low-cardinality integer expression such as a fold index."""
    terms = normalise_terms(terms)
    names, num_terms = tuple(terms), len(terms)
    schema = "label bigint, n bigint, mean array<double>, scatter array<double>"

    def merge_by_label(partials: Iterable[tuple[int, Moments]]) -> dict[int, Moments]:
        merged = {}
        for label, moments in partials:
            merged[label] = merged[label] + moments if label in merged else moments
        return merged

    def serialize(merged: Mapping[int, Moments]) -> Iterator[pa.RecordBatch]:
        for label, m in merged.items():
            yield pa.record_batch(
                {
                    "label": [label],
                    "n": [m.n],
                    "mean": [m.mean],
                    "scatter": [m.scatter.ravel()],
                }
            )

    def deserialize(row: Mapping) -> tuple[int, Moments]:
        return row["label"], Moments(
            names,
            row["n"],
            np.array(row["mean"]),
            np.reshape(row["scatter"], (num_terms, num_terms)),
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            block[np.isfinite(block).all(axis=1)]
            for block in map(_batch_to_matrix, batches)
        )
        partials = (
            (int(label), Moments.of(names, block[block[:, 0] == label, 1:]))
            for block in blocks
            for label in np.unique(block[:, 0])
        )
        return serialize(merge_by_label(partials))

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return serialize(
            merge_by_label(
                deserialize(row) for batch in batches for row in batch.to_pylist()
            )
        )

    partial_df = _as_doubles(df, [group_expr, *terms.values()]).mapInArrow(
        aggregate_partition, schema
    )
    merged_df = partial_df.repartition(
        F.pmod(F.xxhash64("mean"), F.lit(MERGE_LANES))
    ).mapInArrow(merge_partials, schema)
    rows = collect_bounded(
        merged_df, MERGE_LANES * MAX_GROUPS, "partial moments; group by fewer values"
    )
    return merge_by_label(map(deserialize, sorted(rows)))


def gather_moments(df: DataFrame, terms: Terms) -> Moments:
    """Compute moments of the rows in which every term is non-null and finite."""
    return pooled(gather_moments_by(df, terms, "0").values(), list(terms))
