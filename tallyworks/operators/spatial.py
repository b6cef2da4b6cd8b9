"""Spatial joins and neighbourhood sums on planar coordinates.

Points are DataFrames with ``x`` and ``y`` columns. A ring is an array of ``(x, y)`` structs, open or closed and in
either winding order. Polygons have either a single ``ring`` or non-overlapping ``parts``, where each part is an array
of its exterior ring followed by its holes.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.reshape import cross_grid
from tallyworks.plans.bounded import distinct_values
from tallyworks.plans.groups import Arrays, map_groups
from tallyworks.plans.lineage import materialize

TILE_UNITS = 4_096
# Polygons are indexed in a hierarchical grid whose cell size grows by this factor at each level.
GRID_GROWTH = 4
MAX_GRID_LEVELS = 1_100

_PARTS_TYPE = "array<array<array<struct<x: double, y: double>>>>"


def _explode_grid_cells(
    lower: Column, upper: Column, cell_size: Column | float
) -> Column:
    """Explode an interval into one row per grid cell it intersects along one axis."""
    return F.explode(F.sequence(F.floor(lower / cell_size), F.floor(upper / cell_size)))


def bbox_join(locations: DataFrame, points: DataFrame, half_width: float) -> DataFrame:
    """Join each location to the points strictly inside the square bounding box centred on it.

    Point coordinates are returned as ``point_x`` and ``point_y``. To count or sum the points, use ``box_sums``,
    which avoids generating the pairs.
    """
    cell_size = 2 * half_width
    points = points.withColumnsRenamed({"x": "point_x", "y": "point_y"})
    for axis in "xy":
        overlapping_cells = _explode_grid_cells(
            F.col(axis) - half_width, F.col(axis) + half_width, cell_size
        )
        locations = locations.withColumn(f"_cell_{axis}", overlapping_cells)
        points = points.withColumn(
            f"_cell_{axis}", F.floor(F.col(f"point_{axis}") / cell_size)
        )
    in_bbox = F.expr("greatest(abs(x - point_x), abs(y - point_y))") < half_width
    return (
        locations.join(points, ["_cell_x", "_cell_y"])
        .filter(in_bbox)
        .drop("_cell_x", "_cell_y")
    )


def _neighbourhood_sums(
    points: DataFrame, measures: Sequence[str], max_dy_by_dx: np.ndarray
) -> DataFrame:
    """Sum ``measures`` over each point's neighbours on an integer lattice, where ``|dy| <= max_dy_by_dx[|dx|]``.

    Points with the same coordinates are pre-aggregated, so the lattice bounds the number of rows per tile. Within a
    tile, neighbours with the same ``x`` are contiguous in sort order, so their sum is a difference of two prefix sums.
    """
    radius = len(max_dy_by_dx) - 1
    names = list(measures)
    stride = TILE_UNITS + 4 * radius + 1

    def sum_tile(tile: Arrays) -> Arrays:
        x = tile["x"] - tile["x"].min()
        y = tile["y"] - tile["y"].min()
        linear_keys = x * stride + y
        unique_x = np.unique(x)
        prefix_sums = np.vstack(
            [
                np.zeros(len(names)),
                np.column_stack([tile[name] for name in names]).cumsum(axis=0),
            ]
        )
        sums = np.zeros((len(x), len(names)))
        owned_idx = np.flatnonzero(tile["_own"])
        point_idx = owned_idx
        x_idx = np.searchsorted(unique_x, x[owned_idx] - radius)
        last_x_idx = np.searchsorted(unique_x, x + radius, side="right") - 1
        while len(point_idx):
            centre_key = unique_x[x_idx] * stride + y[point_idx]
            max_dy = max_dy_by_dx[np.abs(unique_x[x_idx] - x[point_idx])]
            stop = np.searchsorted(linear_keys, centre_key + max_dy + 1)
            start = np.searchsorted(linear_keys, centre_key - max_dy)
            sums[point_idx] += prefix_sums[stop] - prefix_sums[start]
            active_mask = x_idx < last_x_idx[point_idx]
            point_idx = point_idx[active_mask]
            x_idx = x_idx[active_mask] + 1
        return {
            "x": tile["x"][owned_idx],
            "y": tile["y"][owned_idx],
            **{f"{n}_sum": sums[owned_idx, i] for i, n in enumerate(names)},
        }

    agg_exprs = [
        F.coalesce(F.sum(name).cast("double"), F.lit(0.0)).alias(name) for name in names
    ]
    totals_df = points.groupBy("x", "y").agg(*agg_exprs)
    for axis in "xy":
        totals_df = totals_df.withColumn(
            f"_tile_{axis}",
            _explode_grid_cells(F.col(axis) - radius, F.col(axis) + radius, TILE_UNITS),
        )
    in_tile = F.expr(
        f"_tile_x = floor(x / {TILE_UNITS}) AND _tile_y = floor(y / {TILE_UNITS})"
    )
    schema = ", ".join(
        ["x bigint, y bigint", *[f"{name}_sum double" for name in names]]
    )
    sums_df = map_groups(
        totals_df.withColumn("_own", in_tile),
        ["_tile_x", "_tile_y"],
        ["x", "y"],
        sum_tile,
        schema,
    )
    return points.join(sums_df.drop("_tile_x", "_tile_y"), ["x", "y"])


def box_sums(points: DataFrame, measures: Sequence[str], half_width: int) -> DataFrame:
    """Add ``<measure>_sum`` over the lattice points strictly inside the square around each point, including itself."""
    return _neighbourhood_sums(points, measures, np.full(half_width, half_width - 1))


def disc_sums(points: DataFrame, measures: Sequence[str], radius: int) -> DataFrame:
    """Add ``<measure>_sum`` over the lattice points at most ``radius`` from each point, including itself."""
    return _neighbourhood_sums(
        points, measures, np.sqrt(radius**2 - np.arange(radius + 1) ** 2).astype(int)
    )


# Ray casting: a point is inside if it lies on an edge, or if a ray cast to its right crosses an odd number of edges.
_EDGE_CROSS_PRODUCT_SQL = (
    "((e.b.x - e.a.x) * (y - e.a.y) - (e.b.y - e.a.y) * (x - e.a.x))"
)
_POINT_IN_POLYGON_SQL = f"""
    exists(_edges, e -> {_EDGE_CROSS_PRODUCT_SQL} = 0 AND (x - e.a.x) * (x - e.b.x) <= 0 AND (y - e.a.y) * (y - e.b.y) <= 0)
    OR size(filter(_edges, e -> (e.a.y > y) != (e.b.y > y) AND ({_EDGE_CROSS_PRODUCT_SQL} > 0) = (e.b.y > e.a.y))) % 2 = 1"""


def _parts(polygons: DataFrame) -> str:
    return f"CAST({'parts' if 'parts' in polygons.columns else 'array(array(ring))'} AS {_PARTS_TYPE})"


def _edges(ring: str) -> str:
    return f"transform({ring}, (corner, i) -> struct(corner AS a, {ring}[(i + 1) % size({ring})] AS b))"


def centroids(polygons: DataFrame) -> DataFrame:
    """Add each polygon's ``area`` and centroid (``x``, ``y``), excluding holes.

    Sums are computed relative to the first vertex and divided once, to avoid precision loss with large coordinates.
    A zero-area polygon has a null centroid.
    """

    def build_sum_sql(array_sql: str, term: str) -> str:
        return f"aggregate({array_sql}, 0D, (total, item) -> total + {term})"

    ax, ay, bx, by = (
        f"(item.{endpoint}.{axis} - _origin.{axis})"
        for endpoint in "ab"
        for axis in "xy"
    )
    cross_product = f"({ax} * {by} - {bx} * {ay})"
    terms = {
        "twice": cross_product,
        "x": f"{cross_product} * ({ax} + {bx})",
        "y": f"{cross_product} * ({ay} + {by})",
    }
    sums_sql = ", ".join(
        f"{build_sum_sql(_edges('ring'), term)} AS {name}"
        for name, term in terms.items()
    )
    rings_sql = f"transform(_parts, part -> transform(part, (ring, k) -> struct(k > 0 AS hole, {sums_sql})))"
    twice_area, x_sum, y_sum = (
        build_sum_sql(
            "_rings", f"if(item.hole, -1, 1) * sign(item.twice) * item.{name}"
        )
        for name in terms
    )
    return (
        polygons.withColumn("_parts", F.expr(_parts(polygons)))
        .withColumn("_origin", F.expr("get(flatten(flatten(_parts)), 0)"))
        .withColumn("_rings", F.flatten(F.expr(rings_sql)))
        .withColumns(
            {
                "area": F.expr(f"{twice_area} / 2"),
                "x": F.expr(f"_origin.x + try_divide({x_sum}, 3 * {twice_area})"),
                "y": F.expr(f"_origin.y + try_divide({y_sum}, 3 * {twice_area})"),
            }
        )
        .drop("_parts", "_origin", "_rings")
    )


def polygon_join(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Join each point to every polygon that covers it, including edges and vertices but excluding hole interiors.

    Each polygon is indexed at the finest grid level whose cell size fits its bounding box, so it maps to at most four
    cells regardless of its size. To assign polygons to other polygons, pass their ``centroids`` as the points.
    """
    edges_sql = f"flatten(transform(flatten({_parts(polygons)}), outline -> {_edges('outline')}))"
    index_df = (
        polygons.withColumn("_edges", F.expr(edges_sql))
        .drop("ring", "parts")
        .selectExpr(
            "*",
            *[
                f"array_{bound}(_edges.a.{axis}) AS _{bound}_{axis}"
                for axis in "xy"
                for bound in ("min", "max")
            ],
        )
    )
    grid_level = F.expr(
        f"coalesce(ceil(log({GRID_GROWTH}, greatest(_max_x - _min_x, _max_y - _min_y))), 0)"
    )
    index_df = materialize(index_df.withColumn("_side", F.pow(GRID_GROWTH, grid_level)))
    probe_df = cross_grid(
        points, _side=distinct_values(index_df, "_side", MAX_GRID_LEVELS) or [1.0]
    )
    cell_size = F.col("_side")
    for axis in "xy":
        index_df = index_df.withColumn(
            f"_cell_{axis}",
            _explode_grid_cells(
                F.col(f"_min_{axis}"), F.col(f"_max_{axis}"), cell_size
            ),
        )
        probe_df = probe_df.withColumn(
            f"_cell_{axis}", F.floor(F.col(axis) / cell_size)
        )
    candidates_df = probe_df.join(index_df, ["_side", "_cell_x", "_cell_y"])
    matched_df = candidates_df.filter(
        f"x BETWEEN _min_x AND _max_x AND y BETWEEN _min_y AND _max_y AND ({_POINT_IN_POLYGON_SQL})"
    )
    return matched_df.select(
        *points.columns,
        *[name for name in polygons.columns if name not in ("ring", "parts")],
    )
