"""Recipes: ordered preprocessing steps that are fitted once, saved, and applied to batches or streams.

A fitted step is plain SQL with the learned values inlined, so a whole recipe runs in a single codegen stage.
State that grows with the data, such as a median per neighbourhood, is kept in a lookup table and joined.

Cross-validation fits one recipe to several overlapping subsets of a table. These fits advance through the steps in
lockstep, and each aggregation is grouped by fit so that a single pass serves all of them.
"""

import json
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import Enum
from functools import reduce
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from tallyworks.functions.columns import quoted
from tallyworks.operators.profiling import column_value_counts, value_profile
from tallyworks.operators.reshape import column_names
from tallyworks.plans.bounded import (
    RowLimitExceededError,
    collect_bounded,
    create_local_dataframe,
)
from tallyworks.plans.quantiles import cumulative_counts, quantile_of

# Suffix for generated column names that differ only in case, since Spark resolves names case-insensitively.
NAME_MARK = "′"


class ColumnSelector(Enum):
    """Selects predictors by data type, based on the schema of a step's input."""

    NUMERIC = NumericType
    NOMINAL = StringType
    ANY = DataType


Columns = Sequence[str] | ColumnSelector
# Aggregates a DataFrame by the given grouping keys, which must be the leading columns of the result.
Summary = Callable[[DataFrame, list[str]], DataFrame]


@dataclass(frozen=True)
class SharedPasses:
    """Training data and cached aggregation results shared by several fits.

    ``rows`` repeats each row for every ``_fit`` that trains on it. ``common`` holds each row once, with its
    ``_fits`` array and the columns that are identical across fits.
    """

    rows: DataFrame
    common: DataFrame
    fits: int
    parted: bool = False
    answers: dict[Hashable, list[Row]] = field(default_factory=dict)

    def after(self, steps: Sequence["FittedStep"]) -> "SharedPasses | None":
        """Apply each fit's step to its rows. Return None if the steps have different columns or need lookup joins."""
        if (
            any(step.on for step in steps)
            or len({(*step.columns, None, *step.drop) for step in steps}) > 1
        ):
            return None
        columns = {
            name: _case_by_fit_sql([step.columns[name] for step in steps])
            for name in steps[0].columns
        }
        step = FittedStep(columns, steps[0].drop)
        if not self.parted and all(
            fitted_step.columns == columns for fitted_step in steps
        ):
            common_df = step.transform(self.common)
            return SharedPasses(_explode_fits(common_df), common_df, self.fits)
        return SharedPasses(
            step.transform(self.rows),
            self.common.drop(*columns, *step.drop),
            self.fits,
            parted=True,
        )

    def value_counts(self, names: Sequence[str], dtype: str) -> DataFrame:
        """Compute ``column_value_counts`` per ``_fit``. Columns common to all fits are counted only once."""
        if not set(names) <= set(self.common.columns):
            return column_value_counts(self.rows, names, dtype, ["_fit"])
        # A string is a cheaper grouping key than an array.
        keyed_df = self.common.withColumn(
            "_fits", F.array_join(F.col("_fits").cast("array<string>"), " ")
        )
        counts_df = column_value_counts(keyed_df, names, dtype, ["_fits"])
        parsed_df = counts_df.withColumn(
            "_fits", F.split("_fits", " ").try_cast("array<int>")
        )
        return (
            _explode_fits(parsed_df)
            .groupBy("_fit", "column_name", "_value")
            .agg(F.sum("_count").alias("_count"))
        )

    def gather(
        self,
        fit_index: int,
        cache_key: Hashable,
        agg_fn: Summary,
        limit: int,
        label: str,
    ) -> list[tuple]:
        """Return one fit's aggregated rows. The first call with ``cache_key`` computes and caches them for all fits."""
        if cache_key not in self.answers:
            self.answers[cache_key] = collect_bounded(
                agg_fn(self.rows, ["_fit"]), limit * self.fits, label
            )
        fit_rows = [row[1:] for row in self.answers[cache_key] if row[0] == fit_index]
        if len(fit_rows) > limit:
            raise RowLimitExceededError(f"more than {limit:,} {label}")
        return fit_rows


def _explode_fits(df: DataFrame) -> DataFrame:
    # With a plain explode, Spark adds a non-empty filter that evaluates the array expression again.
    return (
        df.withColumn("_fit", F.explode_outer("_fits"))
        .filter("_fit IS NOT NULL")
        .drop("_fits")
    )


def _case_by_fit_sql(expressions: Sequence[str]) -> str:
    cases = " ".join(
        f"WHEN {fit_index} THEN {expression}"
        for fit_index, expression in enumerate(expressions)
    )
    return expressions[0] if len(set(expressions)) == 1 else f"CASE _fit {cases} END"


@dataclass(frozen=True)
class Training:
    """Training input for a step: the output of the preceding steps and the current predictor columns.

    ``profiles`` caches the ``value_profile`` of each profiled column until a step modifies that column.
    When several fits run in lockstep, ``fit`` is the index of this fit within ``shared``.
    """

    rows: DataFrame
    predictors: list[str]
    profiles: dict[str, Row] = field(default_factory=dict)
    shared: SharedPasses | None = None
    fit: int = 0

    def after(self, step: "FittedStep") -> "Training":
        """Apply ``step`` and return the training input for the next step."""
        predictors = step.names_after(self.predictors)
        unchanged = (self.profiles.keys() & predictors) - step.columns.keys()
        return Training(
            step.transform(self.rows),
            predictors,
            {name: self.profiles[name] for name in unchanged},
        )

    def gather(
        self, cache_key: Hashable, agg_fn: Summary, limit: int, label: str
    ) -> list[tuple]:
        """Collect at most ``limit`` aggregated rows. Within a step, fits with the same ``cache_key`` share a pass."""
        if self.shared:
            return self.shared.gather(self.fit, cache_key, agg_fn, limit, label)
        return collect_bounded(agg_fn(self.rows, []), limit, label)

    def value_counts(self, names: Sequence[str], dtype: str) -> DataFrame:
        """Compute ``column_value_counts`` for the rows and grouping keys that ``gather`` passes to ``agg_fn``."""
        return (
            self.shared.value_counts(names, dtype)
            if self.shared
            else column_value_counts(self.rows, names, dtype)
        )

    def profile(self, names: Sequence[str]) -> dict[str, Row]:
        """Return the ``value_profile`` of each given column, computing any uncached profiles in one pass."""
        if uncached := [name for name in names if name not in self.profiles]:
            profile_rows = collect_bounded(
                value_profile(self.rows, uncached), len(uncached), "columns"
            )
            self.profiles.update((row.column_name, row) for row in profile_rows)
        return {name: self.profiles[name] for name in names}

    def known(self, names: Sequence[str], statistic: str) -> dict[str, object]:
        """Return ``statistic`` for the given columns that have a cached profile, without scanning the data."""
        return {
            name: self.profiles[name][statistic]
            for name in names
            if name in self.profiles
        }

    def pick(self, columns: Columns) -> list[str]:
        """Resolve ``columns`` to predictor names, skipping any that an earlier step dropped."""
        if isinstance(columns, ColumnSelector):
            return column_names(self.rows, self.predictors, dtype=columns.value)
        return [name for name in columns if name in self.predictors]

    def figures(
        self, names: Sequence[str], *aggregates: Callable[[Column], Column]
    ) -> dict[str, list]:
        """Compute numeric aggregates for each given column in one pass."""
        if not names:
            return {}
        exprs = [
            F.array(*[agg(F.col(quoted(name))).cast("double") for agg in aggregates])
            for name in names
        ]
        results = self.gather(
            tuple(map(str, exprs)),
            lambda df, keys: df.groupBy(*keys).agg(*exprs),
            1,
            "figures",
        )
        # A fit with no rows produces no group in a shared pass.
        return dict(
            zip(names, results[0] if results else self.rows.agg(*exprs).first())
        )

    def quantiles(
        self, names: Sequence[str], probabilities: Sequence[float]
    ) -> dict[str, list]:
        """Compute exact quantiles for each given column in one pass. All are None for an empty or all-null column."""

        def compute_quantiles(df: DataFrame, keys: list[str]) -> DataFrame:
            group_keys = [*keys, "column_name"]
            counts_df = cumulative_counts(
                column_value_counts(df, names, "double", keys).dropna(), group_keys
            )
            return counts_df.groupBy(*group_keys).agg(
                F.array(*map(quantile_of, probabilities))
            )

        results = {name: [None] * len(probabilities) for name in names}
        if names:
            results.update(
                self.gather(
                    ("quantiles", *names, *probabilities),
                    compute_quantiles,
                    len(names),
                    "columns",
                )
            )
        return results


@dataclass(frozen=True)
class FittedStep:
    """A fitted transformation: SQL for new or replaced ``columns``, columns to ``drop``, and ``learned`` parameters.

    The SQL may reference the columns of a ``lookup`` table, which is left-joined using the join keys in ``on``.
    """

    columns: Mapping[str, str] = field(default_factory=dict)
    drop: Sequence[str] = ()
    learned: Mapping[str, object] = field(default_factory=dict)
    on: Sequence[str] = ()
    lookup: DataFrame | None = None

    def names_after(self, names: Sequence[str]) -> list[str]:
        """Return the output column names for the given input column names."""
        return [
            name
            for name in dict.fromkeys([*names, *self.columns])
            if name not in self.drop
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the step."""
        source_df = (
            df if self.lookup is None else df.join(self.lookup, list(self.on), "left")
        )
        names = self.names_after(df.columns)
        return source_df.selectExpr(
            *[
                f"{self.columns.get(name, quoted(name))} AS {quoted(name)}"
                for name in names
            ]
        )


class Step(Protocol):
    """Interface for a preprocessing step that produces a ``FittedStep``."""

    def fit(self, training: Training) -> FittedStep:
        """Fit the step to the training data."""


@dataclass(frozen=True)
class FittedRecipe:
    """A sequence of fitted steps and their output ``predictors``."""

    steps: Sequence[FittedStep]
    predictors: Sequence[str]

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply all steps. Columns that are not predictors pass through."""
        return reduce(lambda acc, step: step.transform(acc), self.steps, df)

    def long_form(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Apply all steps and unpivot the predictors into ``feature`` and ``value`` columns."""
        labels = F.lit([name.rstrip(NAME_MARK) for name in self.predictors])
        values = F.expr(
            f"array({', '.join(f'double({quoted(name)})' for name in self.predictors)})"
        )
        return self.transform(df).select(
            *id_cols,
            F.explode(F.map_from_arrays(labels, values)).alias("feature", "value"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the recipe to ``path``, overwriting any existing one."""
        steps = [
            {name: value for name, value in vars(step).items() if name != "lookup"}
            for step in self.steps
        ]
        payload = json.dumps({"steps": steps, "predictors": self.predictors})
        create_local_dataframe(spark, [(payload,)], "value string").write.mode(
            "overwrite"
        ).text(f"{path}/steps")
        for index, step in enumerate(self.steps):
            if step.on:
                step.lookup.write.parquet(f"{path}/lookup_{index}", mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedRecipe":
        """Load a saved recipe from ``path``."""
        payload = json.loads(spark.read.text(f"{path}/steps").first().value)
        steps = [
            FittedStep(
                **step,
                lookup=(
                    spark.read.parquet(f"{path}/lookup_{index}") if step["on"] else None
                ),
            )
            for index, step in enumerate(payload["steps"])
        ]
        return cls(steps, payload["predictors"])


class Recipe(NamedTuple):
    """The raw ``predictors`` and the ordered ``steps`` that preprocess them."""

    predictors: Sequence[str]
    steps: Sequence[Step] = ()

    def fit(self, df: DataFrame) -> FittedRecipe:
        """Fit the steps to ``df`` in order, each on the output of the previous step."""
        return self._fit_side_by_side([df], None)[0]

    def fit_each(
        self, df: DataFrame, conditions: Sequence[Column]
    ) -> list[FittedRecipe]:
        """Fit one recipe per filter condition, sharing the scans for aggregates, quantiles and categorical levels.

        Other passes run separately for each subset, as do all passes after a step that needs a lookup join or
        produces different columns across subsets.
        """
        fit_indices = F.array_compact(
            F.array(*[F.when(condition, i) for i, condition in enumerate(conditions)])
        )
        common_df = df.withColumn("_fits", fit_indices)
        shared = SharedPasses(_explode_fits(common_df), common_df, len(conditions))
        return self._fit_side_by_side(
            [df.filter(condition) for condition in conditions], shared
        )

    def _fit_side_by_side(
        self, dfs: Sequence[DataFrame], shared: SharedPasses | None
    ) -> list[FittedRecipe]:
        states, fitted_steps = [Training(df, list(self.predictors)) for df in dfs], []
        for step in self.steps:
            fitted_steps.append(
                [
                    step.fit(replace(state, shared=shared, fit=i))
                    for i, state in enumerate(states)
                ]
            )
            states = [
                state.after(fitted_step)
                for state, fitted_step in zip(states, fitted_steps[-1])
            ]
            shared = shared and shared.after(fitted_steps[-1])
        return [
            FittedRecipe([steps[i] for steps in fitted_steps], state.predictors)
            for i, state in enumerate(states)
        ]
