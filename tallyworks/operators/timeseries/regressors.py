"""Expanding-window regression forecasts from arbitrary columns: calendar features, lags and exogenous regressors.

Rows have a ``fold`` number that increases over time. Each fold from 1 onward is forecast from all earlier rows of its
series by several named models, each defined by a list of non-null feature columns.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, product

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.columns import any_of
from tallyworks.functions.numeric import positive
from tallyworks.operators.features.recipe import Recipe
from tallyworks.operators.joins import union_rows
from tallyworks.operators.models.penalised import solve_elastic_net
from tallyworks.operators.models.training import train
from tallyworks.operators.reshape import pivot_wider
from tallyworks.operators.windows import Series, fill_gaps
from tallyworks.plans.bounded import distinct_values
from tallyworks.plans.groups import Arrays, map_groups
from tallyworks.plans.lineage import materialize
from tallyworks.plans.moments import RANK_TOLERANCE, Moments
from tallyworks.plans.parallel import map_concurrently

MAX_FOLDS = 1_000


def with_regressors(
    df: DataFrame, series: Series, regressors_df: DataFrame
) -> DataFrame:
    """As-of join ``regressors_df``, taking each column's latest non-null value on or before the row's date.

    ``regressors_df`` must be unique on the series keys and date. ``carried`` flags rows that needed a forward fill.
    """
    join_keys = [*series.keys, series.date]
    regressor_cols = [name for name in regressors_df.columns if name not in join_keys]
    joined_df = df.withColumn("_own", F.lit(True)).join(
        regressors_df, join_keys, "full"
    )
    flagged_df = joined_df.withColumn("carried", any_of(map(F.isnull, regressor_cols)))
    return fill_gaps(flagged_df, series, regressor_cols).filter("_own").drop("_own")


def _slopes(
    moments: Moments, feature_indices: np.ndarray, penalty: float, mix: float
) -> np.ndarray | None:
    """Return elastic net or OLS coefficients for predicting the last column, or None if OLS is rank-deficient."""
    scales = np.sqrt(np.diag(moments.scatter))
    scales = np.where(scales > 0, scales, np.inf)
    correlations = moments.scatter / np.outer(scales, scales)
    gram = correlations[np.ix_(feature_indices, feature_indices)]
    xty = correlations[feature_indices, -1]
    if not penalty and np.linalg.eigvalsh(gram)[0] <= RANK_TOLERANCE:
        return None
    standardised_coefs = (
        solve_elastic_net(gram, xty, penalty, mix)
        if penalty
        else np.linalg.solve(gram, xty)
    )
    return (
        standardised_coefs * np.sqrt(moments.scatter[-1, -1]) / scales[feature_indices]
    )


def rolling_linear(
    df: DataFrame,
    series: Series,
    models: Mapping[str, Sequence[str]],
    min_history: int,
    penalty: float = 0.0,
    mix: float = 0.5,
) -> DataFrame:
    """Fit linear regressions per series and return the keys, date, ``fold``, ``actual`` and each model's forecast.

    A fold is skipped if it has fewer than ``min_history`` earlier rows or, without a ``penalty``, if any model is
    rank-deficient. Moments accumulate across folds, so each series is read once regardless of the fold and model count.
    """
    columns = [*dict.fromkeys(chain.from_iterable(models.values())), series.value]
    feature_indices = {
        name: np.array([columns.index(term) for term in terms])
        for name, terms in models.items()
    }

    def backtest_series(rows: Arrays) -> Arrays:
        matrix = np.column_stack([rows[name].astype(float) for name in columns])
        moments = Moments.of(columns)
        predictions = np.full((len(models), len(matrix)), np.nan)
        folds = np.maximum(rows["fold"], 0)
        for fold in np.unique(folds):
            fold_rows = matrix[folds == fold]
            for forecasts, indices in (
                zip(predictions, feature_indices.values())
                if fold and moments.n >= max(min_history, 1)
                else ()
            ):
                if (coefs := _slopes(moments, indices, penalty, mix)) is not None:
                    forecasts[folds == fold] = (
                        moments.mean[-1]
                        + (fold_rows[:, indices] - moments.mean[indices]) @ coefs
                    )
            moments += Moments.of(columns, fold_rows)
        result = {
            series.date: rows[series.date],
            "fold": folds,
            "actual": matrix[:, -1],
            **dict(zip(models, predictions)),
        }
        return {
            name: values[~np.isnan(predictions).any(axis=0)]
            for name, values in result.items()
        }

    schema = ", ".join(
        [
            f"{series.date} date, fold int, actual double",
            *[f"{name} double" for name in models],
        ]
    )
    input_df = df.select(*series.keys, series.date, "fold", *columns)
    return map_groups(input_df, series.keys, [series.date], backtest_series, schema)


def rolling_pooled(
    df: DataFrame,
    series: Series,
    models: Mapping[str, Sequence[str]],
    min_history: int,
    learner: Estimator,
    scaled: Sequence[str] = (),
) -> DataFrame:
    """Forecast like ``rolling_linear``, but train one MLlib estimator across all series for each fold and model.

    The target and ``scaled`` features (e.g. its lags) are divided by the series' mean absolute value before the fold.
    """
    key_cols = [*series.keys, series.date]
    history_count = F.count("*").over(
        series.whole.orderBy("fold").rangeBetween(Window.unboundedPreceding, -1)
    )
    input_df = materialize(
        df.withColumn(
            "_ready", (F.col("fold") > 0) & (history_count >= max(min_history, 1))
        )
    )

    def forecast_fold(task: tuple[int, str]) -> DataFrame:
        fold, name = task
        scale = F.avg(F.when(F.col("fold") < fold, F.abs(series.value))).over(
            series.whole
        )
        scaled_df = input_df.withColumn(
            "_size", F.coalesce(positive(scale), F.lit(1.0))
        )
        scaled_df = scaled_df.withColumns(
            {
                column: F.col(column) / F.col("_size")
                for column in (series.value, *scaled)
            }
        )
        predictor = train(
            scaled_df.filter(F.col("fold") < fold),
            key_cols,
            series.value,
            Recipe(models[name]),
            learner,
        )
        predictions_df = predictor.predict(
            scaled_df.filter(f"_ready AND fold = {fold}")
        )
        return materialize(
            predictions_df.select(
                *key_cols,
                F.lit(name).alias("model"),
                F.expr("prediction * _size AS forecast"),
            )
        )

    folds = distinct_values(input_df.filter("_ready"), "fold", MAX_FOLDS)
    empty_df = input_df.selectExpr(*key_cols, "'' AS model", "0D AS forecast").limit(0)
    long_df = union_rows(
        empty_df,
        *map_concurrently(df.sparkSession, forecast_fold, product(folds, models)),
    )
    actuals_df = input_df.select(*key_cols, "fold", F.col(series.value).alias("actual"))
    return actuals_df.join(
        pivot_wider(long_df, key_cols, "model", "forecast", F.max, levels=models),
        key_cols,
    )
