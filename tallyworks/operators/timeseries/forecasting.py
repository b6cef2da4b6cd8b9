"""Model fitting, holdout splits, ensembling and backtesting for multiple time series.

Rows with a null value mark the dates to predict. ``hold_out`` creates them by masking the latest values, and
``extend`` by appending future dates, so evaluation data never leaks into training.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.dates import holiday_features, time_signature, weekday
from tallyworks.functions.numeric import positive
from tallyworks.functions.stats import sample_sd
from tallyworks.operators.features.recipe import Recipe
from tallyworks.operators.joins import union_rows
from tallyworks.operators.models.training import train
from tallyworks.operators.reshape import pivot_longer
from tallyworks.operators.timeseries.forecasters import Forecaster, MultiForecaster
from tallyworks.operators.timeseries.resampling import future_frame
from tallyworks.operators.windows import Series
from tallyworks.plans.groups import (
    Arrays,
    join_group_summary,
    map_groups,
    map_lots,
    get_column_type,
)
from tallyworks.plans.lineage import materialize

# Z-scores for common prediction intervals, keyed by coverage level in percent.
INTERVAL_Z_SCORES = {80: 1.28, 95: 1.96}


def hold_out(
    df: DataFrame, series: Series, size: int, by_rows: bool = False
) -> DataFrame:
    """Move the values of each series' last ``size`` days, or last ``size`` rows, into the column ``actual``."""
    newest_first = series.whole.orderBy(F.desc(series.date))
    days_from_end = F.datediff(F.max(series.date).over(series.whole), series.date)
    is_holdout = (
        F.row_number().over(newest_first) <= size if by_rows else days_from_end < size
    )
    split_cols = {"actual": F.when(F.col("_hidden"), F.col(series.value))}
    split_cols[series.value] = F.when(~F.col("_hidden"), F.col(series.value))
    return df.withColumn("_hidden", is_holdout).withColumns(split_cols).drop("_hidden")


def extend(df: DataFrame, series: Series, horizon: int) -> DataFrame:
    """Append a row with a null value for each of the ``horizon`` days after each series' last date."""
    return union_rows(df, future_frame(df, series, horizon))


def forecast(
    df: DataFrame,
    series: Series,
    model: Forecaster,
    min_history: int = 1,
    with_history: bool = False,
    settings: Sequence[str] = (),
) -> DataFrame:
    """Fit the model to each series and return the null-valued rows with the model's output columns added.

    Series that have too little history or cannot be fitted are skipped. ``with_history`` returns all rows. The
    ``settings`` columns must be constant within a series; their values are passed to the model as extra arguments.
    Models that implement ``fit_together`` receive series in batches.
    """

    def build_model_args(rows: Arrays) -> tuple | None:
        days = rows[series.date].astype(np.int64)
        values = rows[series.value].astype(float)
        observed = ~np.isnan(values)
        if observed.sum() < max(min_history, 1):
            return None
        return (
            days[observed],
            values[observed],
            days[~observed | with_history],
            *[rows[name].item(0) for name in settings],
        )

    def attach_predictions(rows: Arrays, predictions: Arrays | None) -> Arrays | None:
        output_mask = np.isnan(rows[series.value].astype(float)) | with_history
        return predictions and {
            **{name: column[output_mask] for name, column in rows.items()},
            **predictions,
        }

    def fit_series(rows: Arrays) -> Arrays | None:
        return (args := build_model_args(rows)) and attach_predictions(
            rows, model(*args)
        )

    def fit_batch(batch: list[Arrays]) -> dict[int, Arrays | None]:
        args_by_index = {
            i: args for i, args in enumerate(map(build_model_args, batch)) if args
        }
        results = (
            model.fit_together(list(args_by_index.values())) if args_by_index else ()
        )
        return {
            i: attach_predictions(batch[i], predictions)
            for i, predictions in zip(args_by_index, results)
        }

    passthrough_fields = [
        f"{name} {get_column_type(df, name)}"
        for name in df.columns
        if name not in series.keys
    ]
    map_fn, fit_fn = (
        (map_lots, fit_batch)
        if hasattr(model, "fit_together")
        else (map_groups, fit_series)
    )
    return map_fn(
        df,
        series.keys,
        [series.date],
        fit_fn,
        ", ".join([*passthrough_fields, model.schema]),
    )


def forecast_pooled(
    df: DataFrame, series: Series, base: str, learner: Estimator
) -> DataFrame:
    """Correct a ``base`` forecast with a single MLlib model trained on the scaled residuals of all series.

    ``df`` must include in-sample base forecasts. The model uses calendar features and the series' mean residual per
    weekday; for lags and exogenous regressors see ``regressors``. Returns the keys, date and ``forecast`` of the
    null-valued rows.
    """
    scale = F.coalesce(
        positive(F.avg(F.abs(series.value)).over(series.whole)), F.lit(1.0)
    )
    errors_df = df.withColumn("_size", scale).withColumn(
        "_error", (F.col(series.value) - F.col(base)) / F.col("_size")
    )
    weekday_window = Window.partitionBy(*series.keys, weekday(series.date))
    features = {
        **time_signature(series.date, ["weekday", "month", "day_of_year"]),
        "holiday": holiday_features(series.date)["holiday"].isNotNull().cast("int"),
        "weekday_error": F.round(
            F.coalesce(F.avg("_error").over(weekday_window), F.lit(0.0)), 6
        ),
    }
    # Most rows are historical and only need residuals and features from here on, so null out their base and scale.
    is_forecast = F.isnull(series.value)
    scaling_cols = [
        F.when(is_forecast, F.col(name)).alias(name) for name in (base, "_size")
    ]
    required_cols = dict.fromkeys([*series.keys, series.date, "_error", *features])
    features_df = materialize(
        errors_df.withColumns(features).select(
            *required_cols, is_forecast.alias("_ahead"), *scaling_cols
        )
    )
    if features_df.isEmpty():
        return features_df.select(
            *series.keys, series.date, F.col(base).alias("forecast")
        )
    predictor = train(
        features_df.dropna(subset=["_error"]),
        [*series.keys, series.date],
        "_error",
        Recipe(list(features)),
        learner,
    )
    corrections_df = predictor.predict(features_df.filter("_ahead"), "_correction")
    return corrections_df.select(
        *series.keys, series.date, F.expr(f"{base} + _size * _correction AS forecast")
    )


def forecast_intervals(
    forecasts_df: DataFrame, holdout_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``holdout_sd`` and prediction intervals based on it. Drop series with fewer than two holdout errors."""
    error_sd_df = holdout_df.groupBy(*keys).agg(
        sample_sd(F.expr("actual - forecast")).alias("holdout_sd")
    )
    bounds = {
        f"{prefix}{level}": F.col("forecast") + sign * z_score * F.col("holdout_sd")
        for level, z_score in INTERVAL_Z_SCORES.items()
        for prefix, sign in (("lo", -1), ("hi", 1))
    }
    return (
        join_group_summary(forecasts_df, error_sd_df, keys)
        .dropna(subset=["holdout_sd"])
        .withColumns(bounds)
    )


def forecast_ensemble(df: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Add ``blend_mean``, ``blend_median`` and ``blend_weighted`` of the model columns listed in ``weights``."""
    sorted_forecasts = F.sort_array(F.array(*weights))
    n_models = len(weights)
    return df.withColumns(
        {
            "blend_mean": sum(map(F.col, weights)) / n_models,
            "blend_median": (
                sorted_forecasts[(n_models - 1) // 2] + sorted_forecasts[n_models // 2]
            )
            / 2,
            "blend_weighted": sum(
                weight * F.col(name) for name, weight in weights.items()
            )
            / sum(weights.values()),
        }
    )


def accuracy_measures() -> list[Column]:
    """Return aggregate error metrics of ``forecast`` against ``actual``. MAPE and sMAPE skip zero denominators."""
    return [
        F.count("*").alias("points"),
        F.expr("avg(abs(actual - forecast)) AS mae"),
        F.expr("sqrt(avg(pow(actual - forecast, 2))) AS rmse"),
        F.expr("100 * avg(abs(try_divide(actual - forecast, actual))) AS mape"),
        F.expr(
            "200 * avg(try_divide(abs(actual - forecast), abs(actual) + abs(forecast))) AS smape"
        ),
    ]


def forecast_accuracy(
    df: DataFrame, keys: Sequence[str], models: Sequence[str]
) -> DataFrame:
    """Compute ``accuracy_measures`` per series for each forecast column in ``models``."""
    long_df = pivot_longer(df, [*keys, "actual"], models, "model", "forecast")
    return long_df.groupBy(*keys, "model").agg(*accuracy_measures())


class RollingOriginSplit(NamedTuple):
    """Rolling-origin split: ``blocks`` folds of ``assess`` days, ``skip`` days apart, counted back from a series' end.

    Each fold trains on all earlier values (expanding window), or on the preceding ``window`` days (sliding window).
    """

    blocks: int
    assess: int
    skip: int = 0
    window: int | None = None


def backtest(
    df: DataFrame,
    series: Series,
    models: Mapping[str, Forecaster],
    split: RollingOriginSplit,
) -> DataFrame:
    """Compute each model's accuracy per series, pooled over the folds that every model could forecast.

    ``best`` flags the lowest MAPE, with nulls ranked last. Ties are broken by the order of ``models``.
    """
    multi_forecaster = MultiForecaster(models)

    def backtest_series(rows: Arrays) -> Arrays | None:
        days = rows[series.date].astype(np.int64)
        values = rows[series.value].astype(float)
        results = []
        for fold in range(split.blocks):
            cutoff = days[-1] + 1 - split.assess - fold * (split.assess + split.skip)
            start, origin, stop = np.searchsorted(
                days, [cutoff - (split.window or np.inf), cutoff, cutoff + split.assess]
            )
            if start < origin < stop and (
                forecasts := multi_forecaster(
                    days[start:origin], values[start:origin], days[origin:stop]
                )
            ):
                results.append({"actual": values[origin:stop], **forecasts})
        if not results:
            return None
        stacked = {
            name: np.concatenate([result[name] for result in results])
            for name in results[0]
        }
        return {
            **stacked,
            "blocks": len(results),
            "usual_step": np.abs(np.diff(values)).mean(),
        }

    schema = f"blocks int, usual_step double, actual double, {multi_forecaster.schema}"
    forecasts_df = map_groups(
        df.select(*series.keys, series.date, series.value),
        series.keys,
        [series.date],
        backtest_series,
        schema,
    )
    group_cols = [*series.keys, "blocks", "usual_step"]
    scores_df = forecast_accuracy(forecasts_df, group_cols, list(models)).withColumn(
        "mase", F.try_divide("mae", "usual_step")
    )
    sort_order = F.asc_nulls_last(F.round("mape", 9)), F.array_position(
        F.lit(list(models)), F.col("model")
    )
    ranked_df = scores_df.withColumn(
        "best", F.row_number().over(series.whole.orderBy(*sort_order)) == 1
    )
    return ranked_df.select(
        *series.keys,
        "model",
        "blocks",
        "points",
        "mae",
        "rmse",
        "mape",
        "smape",
        "mase",
        "best",
    )


def forecast_best(
    df: DataFrame,
    series: Series,
    models: Mapping[str, Forecaster],
    scores_df: DataFrame,
    horizon: int,
) -> DataFrame:
    """Refit each series' best ``model`` from ``backtest`` on its full history and forecast ``horizon`` days."""
    selected_df = extend(df, series, horizon).join(
        scores_df.filter("best").select(*series.keys, "model"), list(series.keys)
    )
    forecasts = [
        forecast(selected_df.filter(F.col("model") == name), series, model)
        for name, model in models.items()
    ]
    return union_rows(*forecasts).select(*series.keys, series.date, "model", "forecast")
