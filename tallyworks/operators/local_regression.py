"""Local quadratic regression with a nearest-neighbour bandwidth (LOESS) and standard errors, for groups of any size.

Partitioned scans compute the exact bandwidth for each distinct x. The values are then binned into cells that are narrow
relative to their bandwidth, so a group of any size has at most a few thousand cells. Local fits are computed from the
cell moments at both endpoints of every cell, and interior values are interpolated. Where values are sparse, every cell
contains at most two and the fit is exact.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.plans.groups import (
    Arrays,
    join_group_summary,
    map_groups,
    get_column_type,
)
from tallyworks.plans.lineage import materialize
from tallyworks.plans.scan import Scan

CELLS_PER_BANDWIDTH = 128
WEIGHTS_PER_BLOCK = 1_000_000

_CELL_KEYS = ("group", "level", "step")
# The fitted value, the sum of squared smoother weights, and the leverage (the weight of a row at the point itself).
_FIT_COLUMNS = ("fitted", "squares", "own")


class LocalFit(NamedTuple):
    """The input ``rows`` and an evenly spaced ``curve``, with ``fitted``, ``sigma``, ``std_error``, ``low``, ``high``."""

    rows: DataFrame
    curve: DataFrame


def _with_bandwidths(values: DataFrame, targets: DataFrame, span: float) -> DataFrame:
    """Add each target's bandwidth ``h``: the radius that covers a ``span`` fraction of its group's rows.

    Those rows form a contiguous window of the sorted values. Only two windows can minimise the radius: the last whose
    midpoint is below the target, and the first whose midpoint is not.
    """
    cumulative = materialize(
        Scan.over(values.select("group", "x", "n"), ["group"], ["x"])
        .sums({"upto": "n"})
        .result()
        .withColumn("wanted", F.expr(f"bigint(floor({span!r}BD * upto_total))"))
        .filter("wanted > 0")
    )
    ranks = cumulative.selectExpr(
        "group",
        "stack(2, upto - n + wanted, x, NULL, upto, NULL, x) AS (rank, low, high)",
    )
    windows = (
        Scan.over(ranks, ["group"], ["-rank", "high"])
        .minima({"end": "high"})
        .result()
        .dropna(subset=["low", "end"])
    )
    combined = targets.unionByName(
        windows.selectExpr("group", "low / 2 + end / 2 AS x", "low", "end"), True
    )
    with_lower = (
        Scan.over(combined, ["group"], ["x", "low"])
        .maxima({"last_low": "low"})
        .result()
    )
    with_bounds = (
        Scan.over(with_lower, ["group"], ["-x", "end"])
        .minima({"first_end": "end"})
        .result()
    )
    return with_bounds.filter("low IS NULL").select(
        *targets.columns, F.expr("least(x - last_low, first_end - x) AS h")
    )


def _summarise_cells(targets: DataFrame) -> DataFrame:
    """Return each cell's two endpoints and the moments of its interior rows."""
    endpoints = [
        agg(F.struct("x", "h", "n", "y")).alias(name)
        for agg, name in ((F.min, "first"), (F.max, "last"))
    ]
    endpoints = materialize(targets.groupBy(*_CELL_KEYS).agg(*endpoints))
    interior = (
        join_group_summary(targets, endpoints, _CELL_KEYS)
        .filter("x > first.x AND x < last.x")
        .withColumn("u", F.expr("x - first.x"))
    )
    terms = {"n": "1", "u": "u", "uu": "u * u", "y": "y", "uy": "u * y"}
    sums = [
        F.expr(f"double(sum(n * {term})) AS sum_{name}") for name, term in terms.items()
    ]
    flat_cols = [
        f"{end}.{name} AS {end}_{name}" for end in ("first", "last") for name in "xhny"
    ]
    return join_group_summary(
        endpoints.selectExpr(*_CELL_KEYS, *flat_cols),
        interior.groupBy(*_CELL_KEYS).agg(*sums),
        _CELL_KEYS,
    )


def _representative_points(cells: Arrays) -> np.ndarray:
    """Return the x, y and weight of points matching each cell's moments: two endpoints and two interior points."""
    count = cells["sum_n"]
    mean_u = cells["sum_u"] / count
    mean_y = cells["sum_y"] / count
    variance = cells["sum_uu"] / count - mean_u**2
    sd = np.sqrt(np.where(variance > 1e-12 * mean_u**2, variance, 0))
    y_offset = np.where(sd > 0, (cells["sum_uy"] / count - mean_u * mean_y) / sd, 0)
    points = np.hstack(
        [
            [cells["first_x"], cells["first_y"], cells["first_n"]],
            [
                cells["last_x"],
                cells["last_y"],
                cells["last_n"] * (cells["last_x"] > cells["first_x"]),
            ],
            *[
                [
                    cells["first_x"] + mean_u + sign * sd,
                    mean_y + sign * y_offset,
                    count / 2,
                ]
                for sign in (-1, 1)
            ],
        ]
    )
    return points[:, points[2] > 0]


def _fit_quadratics(
    x_eval: np.ndarray, h: np.ndarray, x: np.ndarray, y: np.ndarray, count: np.ndarray
) -> np.ndarray:
    """Compute ``_FIT_COLUMNS`` at each evaluation point, using polynomials orthogonal under that point's weights."""
    u = (x - x_eval[:, None]) / h[:, None]
    kernel = np.where(np.abs(u) < 1, (1 - np.abs(u) ** 3) ** 3, 0)
    # Append a zero-weight column to track each polynomial's value at the evaluation point.
    u, weight = (
        np.column_stack([arr, np.zeros(len(x_eval))])
        for arr in (np.where(kernel > 0, u, 0), kernel * count)
    )
    basis, influence = [], 0
    for _ in range(3):
        polynomial = u * basis[-1] if basis else np.ones(u.shape)
        for previous in basis:
            polynomial = polynomial - previous * (weight * previous * polynomial).sum(
                axis=1, keepdims=True
            )
        basis.append(
            polynomial / np.sqrt((weight * polynomial**2).sum(axis=1, keepdims=True))
        )
        influence = influence + basis[-1] * basis[-1][:, -1:]
    smoother_weights = kernel * influence[:, :-1]
    fit_stats = (
        smoother_weights @ (count * y),
        smoother_weights**2 @ count,
        influence[:, -1],
    )
    return np.where(
        (kernel[:, np.unique(x, return_index=True)[1]] > 0).sum(axis=1) >= 3,
        fit_stats,
        np.nan,
    )


def _fit_cells(cells: Arrays) -> Arrays:
    result = {name: cells[name] for name in ("level", "step", "first_x", "last_x")}
    with np.errstate(all="ignore"):
        points = _representative_points(cells)
        for end in ("first", "last"):
            targets = np.array([cells[f"{end}_x"], cells[f"{end}_h"]])
            blocks = np.array_split(
                targets,
                math.ceil(targets.shape[1] * points.shape[1] / WEIGHTS_PER_BLOCK),
                axis=1,
            )
            fit_stats = np.hstack(
                [_fit_quadratics(*block, *points) for block in blocks]
            )
            result |= {
                f"{end}_{name}": values for name, values in zip(_FIT_COLUMNS, fit_stats)
            }
    return result


def _fitted(targets: DataFrame, resolution: int) -> DataFrame:
    """Add ``_FIT_COLUMNS`` to each target. A target with no rows or no positive bandwidth gets its own cell."""
    level = F.expr("if(n > 0 AND h > 0, double(floor(log2(h))), NULL)")
    step = (
        F.coalesce(F.rint(F.col("x") * resolution / F.pow(2, level)), F.col("x")) + 0.0
    )
    targets = materialize(targets.withColumns({"level": level, "step": step}))
    fields = [
        "level",
        "step",
        *[
            f"{end}_{name}"
            for end in ("first", "last")
            for name in ("x", *_FIT_COLUMNS)
        ],
    ]
    fits = map_groups(
        _summarise_cells(targets),
        ["group"],
        ["first_x"],
        _fit_cells,
        ", ".join(f"{n} double" for n in fields),
    )
    fraction = "coalesce(try_divide(x - first_x, last_x - first_x), 0)"
    interpolated_cols = [
        f"CASE x WHEN first_x THEN first_{name} WHEN last_x THEN last_{name} "
        f"ELSE first_{name} + {fraction} * (last_{name} - first_{name}) END AS {name}"
        for name in _FIT_COLUMNS
    ]
    return materialize(
        join_group_summary(targets, fits, _CELL_KEYS).selectExpr(
            *targets.columns, *interpolated_cols
        )
    )


def local_regression(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    span: float = 0.75,
    critical_value: float = 1.96,
    curve_points: int = 80,
    resolution: int = CELLS_PER_BANDWIDTH,
) -> LocalFit:
    """Fit a tricube-weighted quadratic at each row's ``x``, using the nearest ``span`` fraction of its group's rows.

    ``x`` is a numeric or date column. Rows without a finite ``x`` and ``y`` are excluded from fitting. A row with fewer
    than three distinct weighted ``x`` values in its neighbourhood gets nulls and is excluded from ``sigma``, the
    group's residual standard deviation. The confidence band extends ``critical_value`` standard errors on either side.
    A higher ``resolution`` approximates the exact fit more closely.
    """
    if not 0 < span <= 1 or curve_points < 2:
        raise ValueError(
            "the span must be above 0 and at most 1, and a curve needs two points"
        )
    is_date = get_column_type(df, x) == "date"
    group = F.struct(F.lit(0).alias("_"), *keys)
    keyed = df.withColumns(
        {"_group": group, "_x": F.unix_date(x) if is_date else F.col(x)}
    )
    points = keyed.select(
        "_group", F.col("_x").cast("double"), F.col(y).cast("double")
    ).toDF("group", "x", "y")
    values = materialize(
        points.filter("abs(x) + abs(y) < double('inf')")
        .groupBy("group", "x")
        .agg(
            F.count("*").alias("n"),
            F.avg("y").alias("y"),
            F.expr("var_pop(y) * count(*) AS scatter"),
        )
    )
    grid_x = f"min(x) + (max(x) - min(x)) * i / {curve_points - 1}"
    grid = F.expr(
        f"array_distinct(transform(sequence(0, {curve_points - 1}), i -> {'rint' * is_date}({grid_x})))"
    )
    grid = (
        values.groupBy("group")
        .agg(grid.alias("marks"))
        .select("group", F.explode("marks").alias("x"))
    )
    unobserved = grid.join(values, ["group", "x"], "left_anti").withColumn(
        "n", F.lit(0)
    )
    fitted = _fitted(
        _with_bandwidths(values, values.unionByName(unobserved, True), span), resolution
    )

    dof = "sum(n * (1 + squares - 2 * own))"
    sigma = F.expr(
        f"if({dof} >= 1, sqrt(sum(scatter + n * pow(y - fitted, 2)) / {dof}), NULL) AS sigma"
    )
    predictions = join_group_summary(
        fitted.dropna(subset="fitted"), fitted.groupBy("group").agg(sigma), ["group"]
    ).selectExpr(
        "group AS _group",
        "x AS _x",
        "fitted",
        "sigma",
        "sigma * sqrt(squares) AS std_error",
        f"fitted - {critical_value} * std_error AS low",
        f"fitted + {critical_value} * std_error AS high",
    )
    result_cols = predictions.columns[2:]
    join_keys = predictions.columns[:2]
    output_x = (
        F.date_from_unix_date(F.col("_x").cast("int")) if is_date else F.col("_x")
    )
    return LocalFit(
        join_group_summary(keyed.drop(*result_cols), predictions, join_keys).drop(
            *join_keys
        ),
        join_group_summary(grid.toDF(*join_keys), predictions, join_keys).select(
            *[f"_group.{key}" for key in keys], output_x.alias(x), *result_cols
        ),
    )
