"""Compute return and risk for many portfolios in parallel.

Holdings have ``portfolio``, ``asset`` and ``weight`` columns. Returns have ``asset``, ``period`` and ``return``
columns. Each portfolio's returns form a small periods-by-assets matrix that is processed in a single task.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.dates import period_start
from tallyworks.operators.windows import Series
from tallyworks.plans.groups import Arrays, map_groups, get_column_type

MAX_MEMBERS = 1_000


def asset_returns(
    prices: DataFrame, asset: str, date: str, price: str, unit: str = "year"
) -> DataFrame:
    """Compute close-to-close simple returns per period, using the opening price for each asset's first period."""
    period_prices = prices.groupBy(
        F.col(asset).alias("asset"), period_start(date, unit).alias("period")
    ).agg(
        F.min_by(price, date).alias("opening"), F.max_by(price, date).alias("closing")
    )
    base_price = F.coalesce(
        F.lag("closing").over(Series(["asset"], "period", "closing").ordered), "opening"
    )
    return period_prices.select(
        "asset", "period", (F.try_divide("closing", base_price) - 1).alias("return")
    )


def _member_returns(holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Join holdings to returns, keeping only periods in which every asset in the portfolio has a return.

    The query fails if a portfolio has more than ``MAX_MEMBERS`` assets, since each must fit in a single task.
    """
    size_error = F.raise_error(
        F.lit(f"a portfolio has more than {MAX_MEMBERS} members")
    )
    num_assets = F.when(F.count("*") > MAX_MEMBERS, size_error).otherwise(F.count("*"))
    sizes = holdings.groupBy("portfolio").agg(num_assets.alias("members"))
    joined_df = holdings.join(returns.dropna(), "asset")
    complete_df = (
        joined_df.groupBy("portfolio", "period")
        .agg(F.count("*").alias("members"))
        .join(sizes, sizes.columns)
    )
    return joined_df.join(complete_df, ["portfolio", "period"])


def _return_matrix(rows: Arrays) -> np.ndarray:
    """Reshape returns into a periods-by-assets matrix. Rows must be sorted by period, then asset."""
    return rows["return"].reshape(-1, rows["members"][0])


def portfolio_moments(holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute mean asset returns, the covariance matrix's upper triangle, and weighted portfolio return and volatility.

    Only periods shared by all assets in a portfolio are used. Portfolios with fewer than two such periods are omitted.
    """

    def compute_moments(rows: Arrays) -> Arrays | None:
        return_matrix = _return_matrix(rows)
        num_periods, num_assets = return_matrix.shape
        if num_periods < 2:
            return None
        a, b = np.triu_indices(num_assets)
        portfolio_returns = return_matrix @ rows["weight"][:num_assets]
        volatility = (portfolio_returns - portfolio_returns[0]).std(ddof=1)
        return {
            "asset_a": rows["asset"][a],
            "asset_b": rows["asset"][b],
            "periods": num_periods,
            "mean_a": return_matrix.mean(axis=0)[a],
            "mean_b": return_matrix.mean(axis=0)[b],
            "covariance": np.atleast_2d(np.cov(return_matrix.T))[a, b],
            "portfolio_return": portfolio_returns.mean(),
            "portfolio_sd": volatility,
            "return_to_risk": (
                portfolio_returns.mean() / volatility if volatility else np.nan
            ),
        }

    dtype = get_column_type(holdings, "asset")
    schema = f"""asset_a {dtype}, asset_b {dtype}, periods int, mean_a double, mean_b double, covariance double,
                 portfolio_return double, portfolio_sd double, return_to_risk double"""
    return map_groups(
        _member_returns(holdings, returns),
        ["portfolio"],
        ["period", "asset"],
        compute_moments,
        schema,
    )


def _non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve a non-negative least squares problem using the Lawson-Hanson active-set method."""
    solution = np.zeros(matrix.shape[1])
    for _ in range(10 * len(solution)):
        passive_set = solution > 0
        neg_gradient = np.where(passive_set, 0, matrix.T @ (target - matrix @ solution))
        if neg_gradient.max() <= 1e-14:
            break
        passive_set[neg_gradient.argmax()] = True
        while True:
            candidate = np.zeros(len(solution))
            candidate[passive_set] = np.linalg.lstsq(matrix[:, passive_set], target)[0]
            infeasible = np.flatnonzero(candidate < 0)
            if not len(infeasible):
                break
            step_sizes = solution[infeasible] / (
                solution[infeasible] - candidate[infeasible]
            )
            solution += step_sizes.min() * (candidate - solution)
            passive_set[infeasible[step_sizes.argmin()]] = False
        solution = candidate
    return solution


def _min_variance_weights(
    return_matrix: np.ndarray, target_return: float
) -> np.ndarray:
    """Return long-only minimum-variance weights with a mean return of at least ``target_return``; NaN if infeasible.

    Feasible weights are convex combinations of vertices: single assets that meet the target, and pairs that match it
    exactly. Finding the minimum-norm combination of their centred returns needs no matrix inverse, so this also works
    with fewer periods than assets.
    """
    means = return_matrix.mean(axis=0)
    above_target = np.flatnonzero(means >= target_return)
    below_target = np.flatnonzero(means < target_return)
    if not len(above_target):
        return np.full(len(means), np.nan)
    upper, lower = (index.ravel() for index in np.meshgrid(above_target, below_target))
    alpha = np.append(
        np.ones(len(above_target)),
        (target_return - means[lower]) / (means[upper] - means[lower]),
    )
    upper = np.append(above_target, upper)
    lower = np.append(above_target, lower)
    centred = (return_matrix - means)[:, upper] * alpha + (return_matrix - means)[
        :, lower
    ] * (1 - alpha)
    coefs = _non_negative_least_squares(
        np.vstack([centred, np.ones(len(alpha))]), np.append(np.zeros(len(centred)), 1)
    )
    weights = np.bincount(upper, coefs * alpha, len(means)) + np.bincount(
        lower, coefs * (1 - alpha), len(means)
    )
    return weights / weights.sum()


def efficient_frontier(
    holdings: DataFrame, returns: DataFrame, targets: Sequence[float]
) -> DataFrame:
    """Compute each asset's ``weight`` in the long-only minimum-variance portfolio for each target mean return."""
    target_returns = np.array(targets, dtype=float)

    def compute_frontier(rows: Arrays) -> Arrays | None:
        return_matrix = _return_matrix(rows)
        if len(return_matrix) < 2:
            return None
        weights = np.array(
            [_min_variance_weights(return_matrix, target) for target in target_returns]
        )
        step, asset_index = np.indices(weights.shape).reshape(2, -1)
        return {
            "step": step,
            "asset": rows["asset"][asset_index],
            "required": target_returns[step],
            "feasible": ~np.isnan(weights.ravel()),
            "weight": weights.ravel(),
            "portfolio_sd": (return_matrix @ weights.T).std(axis=0, ddof=1)[step],
        }

    schema = f"""step int, asset {get_column_type(holdings, "asset")}, required double, feasible boolean, weight double,
                 portfolio_sd double"""
    return map_groups(
        _member_returns(holdings, returns),
        ["portfolio"],
        ["period", "asset"],
        compute_frontier,
        schema,
    )
