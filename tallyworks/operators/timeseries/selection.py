"""Per-series model selection by the corrected Akaike information criterion (AICc).

The search returns a table of all candidate models. Forecasting joins the selected rows of that table, so a selection
made on training data can be applied to a holdout set, to the full series, or to new data.
"""

from collections.abc import Iterator, Sequence
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyworks.operators.timeseries.forecasting import forecast
from tallyworks.operators.windows import Series
from tallyworks.plans.groups import Arrays, map_groups, map_lots


class ModelFamily(Protocol):
    """A set of candidate models that differ in specification.

    ``form``, ``findings`` and ``schema`` are DDL strings for the specification columns, the fit result columns (which
    must include ``aicc``) and the forecast columns.
    """

    form: str
    findings: str
    schema: str

    def search(self, days: np.ndarray, values: np.ndarray) -> Iterator[tuple]:
        """Yield the specification and fit results of each candidate model."""

    def __call__(
        self, days: np.ndarray, values: np.ndarray, wanted: np.ndarray, *spec: object
    ) -> Arrays | None:
        """Fit the model given by ``spec`` and forecast the days in ``wanted``."""


def search_models(
    df: DataFrame, series: Series, family: ModelFamily, min_history: int = 1
) -> DataFrame:
    """Return one row per series and candidate model, flagging the lowest ``aicc`` in each series as ``chosen``.

    Series are processed in batches if the family implements ``search_together``.
    """
    candidate_schema = f"{family.form}, {family.findings}"
    column_names = StructType.fromDDL(candidate_schema).names

    def extract_history(rows: Arrays) -> tuple[np.ndarray, np.ndarray] | None:
        days = rows[series.date].astype(np.int64)
        values = rows[series.value].astype(float)
        return (days, values) if len(days) >= min_history else None

    def build_candidate_table(models: Sequence[tuple]) -> Arrays | None:
        if not models:
            return None
        table = dict(zip(column_names, map(np.array, zip(*models))))
        return {**table, "chosen": np.arange(len(models)) == table["aicc"].argmin()}

    def search_series(rows: Arrays) -> Arrays | None:
        return (history := extract_history(rows)) and build_candidate_table(
            list(family.search(*history))
        )

    def search_batch(batch: list[Arrays]) -> dict[int, Arrays | None]:
        histories = {
            index: history
            for index, history in enumerate(map(extract_history, batch))
            if history
        }
        return dict(
            zip(
                histories,
                map(
                    build_candidate_table,
                    (
                        family.search_together(list(histories.values()))
                        if histories
                        else ()
                    ),
                ),
            )
        )

    observed_df = df.select(*series.keys, series.date, series.value).dropna(
        subset=[series.value]
    )
    map_fn, search_fn = (
        (map_lots, search_batch)
        if hasattr(family, "search_together")
        else (map_groups, search_series)
    )
    return map_fn(
        observed_df,
        series.keys,
        [series.date],
        search_fn,
        f"{candidate_schema}, chosen boolean",
    )


def forecast_chosen(
    df: DataFrame, series: Series, family: ModelFamily, candidates_df: DataFrame
) -> DataFrame:
    """Refit each series' selected model on ``df`` and forecast it. Series without a selected model are skipped."""
    spec_columns = StructType.fromDDL(family.form).names
    with_spec_df = df.join(
        candidates_df.filter("chosen").select(*series.keys, *spec_columns),
        list(series.keys),
    )
    return forecast(with_spec_df, series, family, settings=spec_columns)
