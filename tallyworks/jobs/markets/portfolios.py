"""Stock portfolio risk and optimisation. Holdings tables have ``portfolio``, ``symbol`` and ``weight`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs import job
from tallyworks.operators.portfolios import (
    asset_returns,
    efficient_frontier,
    portfolio_moments,
)
from tallyworks.plans.lineage import materialize
from tallyworks.sources.tables import load

TARGET_RETURNS = tuple(0.1 + 0.4 * step / 19 for step in range(20))


def load_yearly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each symbol's annual returns for the years in which it has a positive price."""
    prices = load(spark, data_dir, "stock_history", positive=["adjusted"])
    return materialize(asset_returns(prices, "symbol", "trade_date", "adjusted"))


def compute_portfolio_stats(holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute each portfolio's return and risk, plus the mean annual returns and covariances of its assets."""
    moments = portfolio_moments(holdings.withColumnRenamed("symbol", "asset"), returns)
    return moments.withColumnsRenamed(
        {"asset_a": "symbol_a", "asset_b": "symbol_b", "periods": "years"}
    )


def optimise_holdings(
    holdings: DataFrame,
    returns: DataFrame,
    target_returns: Sequence[float] = TARGET_RETURNS,
) -> DataFrame:
    """Compute each portfolio's minimum-variance long-only weights for every target return."""
    frontier = efficient_frontier(
        holdings.withColumnRenamed("symbol", "asset"), returns, target_returns
    )
    return frontier.withColumnRenamed("asset", "symbol")


@job
def portfolio_risk(spark: SparkSession, data_dir: str, holdings_dir: str) -> DataFrame:
    """Compute return and risk for each portfolio in a Parquet holdings table."""
    return compute_portfolio_stats(
        spark.read.parquet(holdings_dir), load_yearly_returns(spark, data_dir)
    )


@job
def portfolio_weights(
    spark: SparkSession, data_dir: str, holdings_dir: str
) -> DataFrame:
    """Compute the efficient frontier for each portfolio in a Parquet holdings table."""
    return optimise_holdings(
        spark.read.parquet(holdings_dir), load_yearly_returns(spark, data_dir)
    )
