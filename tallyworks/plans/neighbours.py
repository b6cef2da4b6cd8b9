"""Exact k-nearest-neighbour join in Euclidean space.

Candidates are broadcast if their row count is small. Otherwise the space is partitioned into cells around pivots. Each
query first searches its own cell, which gives an upper bound on the distance to its k-th neighbour. It then searches
only the other cells that the split planes and the triangle inequality cannot prune at that distance.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.draws import uniform
from tallyworks.plans.groups import TILE_KEYS, map_cogroups, tile, get_column_type
from tallyworks.plans.lineage import materialize
from tallyworks.plans.parallel import ensure_parallelism

# Distances that are equal to this many decimal places are ties, broken by the smaller id.
TIE_DECIMALS = 9
# Relative tolerance added to distance bounds, well above their floating-point error.
ROUNDING_TOLERANCE = 1e-12
BROADCAST_CELLS = 8
MAX_COLLECTED_VALUES = 16_000_000
SAMPLE_PER_CELL = 32
PIVOT_STEPS = 3
DISTANCES_PER_BLOCK = 2_000_000
# Maximum number of coordinates that a search copies at a time.
VALUES_PER_SLICE = 500_000

# Takes a batch, row indices and a cell for each index, and returns a mask of the (row, cell) pairs to keep.
CellFilter = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]


def point_matrix(points: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix."""
    return (
        pc.list_flatten(points).to_numpy(zero_copy_only=False).reshape(len(points), -1)
    )


def _top_k_pairs(
    query_idx: np.ndarray, candidate_rank: np.ndarray, distance: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the ``k`` closest pairs for each query, breaking ties by the lower candidate rank."""
    order = np.lexsort((candidate_rank, distance.round(TIE_DECIMALS), query_idx))
    top_k = order[
        np.arange(len(query_idx)) - np.searchsorted(query_idx[order], query_idx[order])
        < k
    ]
    return query_idx[top_k], candidate_rank[top_k], distance[top_k]


def _search_slice(
    queries: np.ndarray, candidates: np.ndarray, ranks: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each query's ``k`` nearest neighbours in a slice of candidates, identified by their ``ranks``.

    A matrix product shortlists the candidates, which are then ordered by exact distance.
    """
    centre = candidates.mean(axis=0)
    k = min(k, len(candidates))
    # Multiplying [centred query, 1] by this matrix gives the squared distances minus the query's squared norm.
    augmented = np.column_stack(
        [-2 * (candidates - centre), ((candidates - centre) ** 2).sum(axis=1)]
    ).T
    chunk_starts = np.arange(0, len(candidates), max(1, len(candidates) // (8 * k)))
    block_rows = max(1, DISTANCES_PER_BLOCK // len(candidates))
    for start in range(0, len(queries), block_rows):
        block = queries[start : start + block_rows] - centre
        scores = np.column_stack([block, np.ones(len(block))]) @ augmented
        # The k-th smallest chunk minimum is an upper bound on the k-th smallest score, and much cheaper to compute.
        bound = np.sort(np.minimum.reduceat(scores, chunk_starts, axis=1))[:, k - 1]
        tolerance = 1e-8 * (1 + np.abs(bound) + (block**2).sum(axis=1))
        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(scores <= (bound + tolerance)[:, None]), len(candidates)
        )
        distance = np.linalg.norm(
            queries[start + query_idx] - candidates[candidate_idx], axis=1
        )
        yield _top_k_pairs(start + query_idx, ranks[candidate_idx], distance, k)


def _search(
    queries: pa.Table | pa.RecordBatch, candidates: pa.Table, k: int
) -> dict[str, object]:
    """Find each query's ``k`` nearest candidates, scanning them in slices to avoid copying the whole table."""
    query_points = point_matrix(queries["point"])
    id_order = pc.sort_indices(candidates["id"]).to_numpy()
    ranks = np.argsort(id_order)
    slice_rows = max(1, VALUES_PER_SLICE // max(1, query_points.shape[1]))
    matches = []
    for start in range(0, len(candidates), slice_rows):
        matches += _search_slice(
            query_points,
            point_matrix(candidates["point"].slice(start, slice_rows)),
            ranks[start : start + slice_rows],
            k,
        )
        matches = [_top_k_pairs(*map(np.concatenate, zip(*matches)), k)]
    query_idx, candidate_rank, distance = matches[0]
    return {
        "id": queries["id"].take(query_idx),
        "neighbour_id": candidates["id"].take(id_order[candidate_rank]),
        "distance": distance,
    }


def _find_split_plane(points: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the unit normal and offset of a plane between two pivots found by a few iterations of 2-means.

    The plane passes through the sparsest region of the middle half of the points, which avoids splitting clusters
    and keeps the tree shallow.
    """
    normal = np.eye(1, points.shape[1], points.var(axis=0).argmax())[0]
    offset = points.mean(axis=0) @ normal
    for _ in range(PIVOT_STEPS):
        below = points @ normal <= offset
        if below.all() or not below.any():
            break
        low_centroid = points[below].mean(axis=0)
        high_centroid = points[~below].mean(axis=0)
        if not (separation := np.linalg.norm(high_centroid - low_centroid)) > 0:
            break
        normal = (high_centroid - low_centroid) / separation
        offset = (low_centroid + high_centroid) @ normal / 2
    projections = np.sort(points @ normal)[
        len(points) // 4 : len(points) - len(points) // 4
    ]
    window_size = math.isqrt(len(points)) // 4
    start = (projections[window_size:] - projections[:-window_size]).argmax()
    gap_idx = start + np.diff(projections[start : start + window_size + 1]).argmax()
    return normal, projections[gap_idx : gap_idx + 2].mean()


class PivotCells(NamedTuple):
    """A binary space partitioning tree. Node ``i`` has children ``child[i]`` (below its plane) and ``child[i] + 1``.

    A node whose ``child`` is 0 is a leaf cell, and its candidates lie within ``radius`` of its ``pivot``.
    """

    child: np.ndarray
    normal: np.ndarray
    offset: np.ndarray
    pivot: np.ndarray
    radius: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> "PivotCells":
        """Build the tree by splitting a sample until the leaves are small. Cell radii are initially infinite."""
        queue, nodes, num_nodes = deque([sample]), [], 1
        while queue:
            points = queue.popleft()
            normal, offset = (
                _find_split_plane(points)
                if len(points) > SAMPLE_PER_CELL
                else (np.zeros(points.shape[1]), 0.0)
            )
            below = points @ normal <= offset
            children = (
                [points[below], points[~below]]
                if below.any() and not below.all()
                else []
            )
            nodes.append(
                (
                    num_nodes if children else 0,
                    normal,
                    offset,
                    points.mean(axis=0),
                    np.inf,
                )
            )
            queue += children
            num_nodes += len(children)
        return cls(*map(np.array, zip(*nodes)))

    def enclosing(
        self, cell_ids: np.ndarray, pivot_distance: np.ndarray
    ) -> "PivotCells":
        """Return a copy in which each cell's radius is the distance from its pivot to its furthest candidate."""
        radius = np.zeros(len(self.radius))
        np.maximum.at(radius, cell_ids, pivot_distance)
        return self._replace(radius=radius)

    def within(
        self, points: np.ndarray, search_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the point index, cell and pivot distance for every cell within each point's search radius.

        A search radius of 0 matches only the point's own cell.
        """
        search_radius = search_radius + np.where(
            search_radius > 0, ROUNDING_TOLERANCE * np.linalg.norm(points, axis=1), 0
        )
        point_idx = np.arange(len(points))
        node = np.zeros(len(points), dtype=int)
        leaf_pairs = []
        while len(point_idx):
            child = self.child[node]
            leaf_pairs.append(np.stack([point_idx, node])[:, child == 0])
            signed_distance = (
                np.einsum("ij,ij->i", points[point_idx], self.normal[node])
                - self.offset[node]
            )
            below = (child > 0) & (signed_distance <= search_radius[point_idx])
            above = (child > 0) & (signed_distance > -search_radius[point_idx])
            point_idx = np.concatenate([point_idx[below], point_idx[above]])
            node = np.concatenate([child[below], child[above] + 1])
        point_idx, cell = np.hstack(leaf_pairs)
        pivot_distance = np.linalg.norm(points[point_idx] - self.pivot[cell], axis=1)
        in_range = pivot_distance <= (self.radius[cell] + search_radius[point_idx]) * (
            1 + ROUNDING_TOLERANCE
        )
        return point_idx[in_range], cell[in_range], pivot_distance[in_range]


def _rank_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    distance_window = Window.partitionBy("id").orderBy(
        F.rint(F.col("distance") * 10**TIE_DECIMALS), "neighbour_id"
    )
    return pairs.withColumn("position", F.row_number().over(distance_window)).filter(
        F.col("position") <= k
    )


def _search_broadcast(
    queries: DataFrame, candidates: DataFrame, k: int, schema: str
) -> DataFrame:
    broadcast_candidates = queries.sparkSession.sparkContext.broadcast(
        candidates.toArrow()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and broadcast_candidates.value.num_rows:
                yield from pa.table(
                    _search(batch, broadcast_candidates.value, k)
                ).to_batches()

    return ensure_parallelism(queries, "id").mapInArrow(search_partition, schema)


def build_pivot_cells(
    points: DataFrame, num_points: int, num_dims: int, cell_rows: int
) -> PivotCells:
    """Build cells of about ``cell_rows`` points from a bounded sample. The cells affect performance, not results."""
    sample_size = max(
        2 * SAMPLE_PER_CELL,
        min(SAMPLE_PER_CELL * num_points / cell_rows, MAX_COLLECTED_VALUES // num_dims),
    )
    sample = (
        points.filter(uniform("cells", "id") < sample_size / num_points)
        .select("point")
        .toArrow()
    )
    return PivotCells.fit(point_matrix(sample["point"]).astype(float))


def assign_to_cells(
    df: DataFrame, cells: PivotCells, cell_filter: CellFilter | None = None
) -> DataFrame:
    """Replicate each row for every ``cell`` within ``reach`` of its ``point``, adding the ``from_pivot`` distance."""
    broadcast_cells = df.sparkSession.sparkContext.broadcast(tuple(cells))

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = PivotCells(*broadcast_cells.value)
        # A query may match every cell, so process fewer queries at a time as the number of cells grows.
        chunk_rows = max(1, DISTANCES_PER_BLOCK // tree.pivot.size)
        for chunk in (
            batch.slice(start, chunk_rows)
            for batch in batches
            for start in range(0, batch.num_rows, chunk_rows)
        ):
            row_idx, cell, pivot_distance = tree.within(
                point_matrix(chunk["point"]), chunk["reach"].to_numpy()
            )
            if cell_filter:
                mask = cell_filter(chunk, row_idx, cell)
                row_idx = row_idx[mask]
                cell = cell[mask]
                pivot_distance = pivot_distance[mask]
            assigned = chunk.take(row_idx).append_column("cell", pa.array(cell))
            yield assigned.append_column(
                "from_pivot", pa.array(pivot_distance, pa.float64())
            )

    schema = df.withColumns(
        {"cell": F.lit(0).cast("bigint"), "from_pivot": F.lit(0.0)}
    ).schema
    return df.mapInArrow(assign_batches, schema).drop("reach")


def _search_cells(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    schema: str,
    cells: PivotCells,
    cell_rows: int,
) -> DataFrame:
    def search_assigned_cells(assigned_queries: DataFrame) -> DataFrame:
        sides = (
            side.select("id", "point", "cell")
            for side in (assigned_queries, assigned_candidates)
        )
        query_tiles, candidate_tiles = tile(*sides, "cell", "id", 4 * cell_rows)
        return map_cogroups(
            query_tiles,
            candidate_tiles,
            ["cell", *TILE_KEYS],
            lambda left, right: _search(left, right, k),
            schema,
        )

    assigned_candidates = materialize(
        assign_to_cells(candidates.withColumn("reach", F.lit(0.0)), cells)
    )
    own_cell_queries = materialize(
        assign_to_cells(queries.withColumn("reach", F.lit(0.0)), cells)
    )
    own_cell_neighbours = materialize(
        _rank_neighbours(search_assigned_cells(own_cell_queries), k)
    )
    # Safe to collect: there is one row per cell, and fewer cells than sampled points.
    radii = assigned_candidates.groupBy("cell").agg(F.max("from_pivot")).toArrow()
    cells = cells.enclosing(*[column.to_numpy() for column in radii.columns])

    search_radius = F.coalesce(
        F.col("distance") * (1 + ROUNDING_TOLERANCE) + 2 * 10.0**-TIE_DECIMALS,
        F.lit(math.inf),
    )
    bounded_queries = own_cell_queries.join(
        own_cell_neighbours.filter(F.col("position") == k), "id", "left"
    )
    replicated_queries = assign_to_cells(
        bounded_queries.select(
            "id", "point", F.col("cell").alias("home"), search_radius.alias("reach")
        ),
        cells,
    )
    # A query may match many cells, so its replicas are computed twice (to count, then to shuffle) and never stored.
    return own_cell_neighbours.drop("position").union(
        search_assigned_cells(replicated_queries.filter("cell != home"))
    )


def knn_join(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = False,
    cell_rows: int | None = None,
) -> DataFrame:
    """Join each query to its ``k`` nearest candidates, or to all candidates if there are fewer than ``k``.

    Both inputs must have a unique ``id`` and a ``point`` array without nulls. The result has ``id``, ``neighbour_id``,
    ``distance`` and a 1-based ``position``. With ``exclude_self``, a query never matches the candidate with its own id.
    """
    search_k = k + exclude_self
    schema = f"id {get_column_type(queries, 'id')}, neighbour_id {get_column_type(candidates, 'id')}, distance double"
    # Only the first ``search_k`` candidates at a point can be selected. Drop the rest so duplicates cannot skew a cell.
    duplicate_rank = F.row_number().over(Window.partitionBy("point").orderBy("id"))
    candidates = materialize(
        candidates.select("id", "point", duplicate_rank.alias("copy"))
        .filter(F.col("copy") <= search_k)
        .drop("copy")
    )
    num_candidates, num_dims = candidates.agg(
        F.count("*"), F.coalesce(F.max(F.size("point")), F.lit(1))
    ).first()
    # In high dimensions a query searches most cells, so fewer, larger cells are more efficient.
    cell_rows = cell_rows or (2_048 if num_dims <= 8 else 32_768)

    queries = queries.select("id", "point")
    if num_candidates <= min(
        BROADCAST_CELLS * cell_rows, MAX_COLLECTED_VALUES // num_dims
    ):
        pairs = _search_broadcast(queries, candidates, search_k, schema)
    else:
        pairs = _search_cells(
            queries,
            candidates,
            search_k,
            schema,
            build_pivot_cells(candidates, num_candidates, num_dims, cell_rows),
            cell_rows,
        )
    return _rank_neighbours(
        pairs.filter("id != neighbour_id") if exclude_self else pairs, k
    )
