"""Train a preprocessing recipe and a learner together, then save, load and score with the resulting predictor."""

import copy
import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain, product, repeat
from typing import NamedTuple

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column, quoted
from tallyworks.functions.draws import choice, uniform
from tallyworks.operators.features.recipe import FittedRecipe, Recipe
from tallyworks.operators.models.boosting import BoostedRegressionModel, BoostedTrees
from tallyworks.operators.models.networks import drop_training_summary
from tallyworks.plans.bounded import distinct_values, create_local_dataframe
from tallyworks.plans.lineage import materialize, get_checkpoint_dir
from tallyworks.plans.parallel import map_concurrently

# Learners run one Spark job per iteration, so use few partitions for small datasets and many for large ones.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 2_000_000
# Per-core limit on the preprocessed cells (rows x columns) cached when several training sets are persisted at once.
PREPARED_CELLS_PER_CORE = 30_000_000
# Fraction of rows that boosting and neural networks reserve for early stopping when no validation set is given.
VALIDATION_SHARE = 0.2

_COLUMN_PARAMS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "predictionCol": "_prediction",
    "probabilityCol": "_probability",
    "rawPredictionCol": "_margin",
}


def cache_for_training(
    df: DataFrame, id_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition and sort by ``id_cols``, then cache, so that training with a fixed seed is reproducible.

    The cache retains its lineage and MLlib checkpoints to the shared directory, so executor loss is recoverable.
    """
    get_checkpoint_dir(df.sparkSession)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        2,
        min(cores, row_count // MIN_ROWS_PER_TASK),
        math.ceil(row_count / MAX_ROWS_PER_TASK),
    )
    return (
        df.repartition(num_partitions, *id_cols)
        .sortWithinPartitions(*id_cols)
        .persist()
    )


def _with_features(df: DataFrame, recipe: FittedRecipe) -> DataFrame:
    features_sql = (
        ", ".join(f"double({quoted(name)})" for name in recipe.predictors) or "0D"
    )
    return recipe.transform(df).withColumn(
        "_features", array_to_vector(F.expr(f"array({features_sql})"))
    )


def _compact_features(
    df: DataFrame, recipe: FittedRecipe, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and an assembled ``_features`` column, using sparse vectors where they are smaller.

    MLlib validates and copies every stored value each time a fit reads a row, and encoded categories are mostly zeros.
    """
    exprs = {
        f"_value{index}": f"coalesce(double({value}), raise_error('a predictor is null after the recipe'))"
        for index, value in enumerate([*map(quoted, recipe.predictors)] or ["0"])
    }
    numeric_df = recipe.transform(df).selectExpr(
        *map(quoted, keep_cols), *[f"{sql} AS {name}" for name, sql in exprs.items()]
    )
    assembler = VectorAssembler(
        inputCols=list(exprs), outputCol="_features", handleInvalid="keep"
    )
    return assembler.transform(numeric_df).drop(*exprs)


def _score(model: Model) -> Column:
    """Return the probability of class 1 if available, falling back to the margin and then the prediction."""
    if model.hasParam("probabilityCol"):
        return F.coalesce(F.get(vector_to_array(F.col("_probability")), 1), F.lit(0.0))
    return (
        vector_to_array(F.col("_margin"))[1]
        if model.hasParam("rawPredictionCol")
        else F.col("_prediction")
    )


class Progress(NamedTuple):
    """A fit's tree or iteration count (``steps``) and whether it ``converged`` before the iteration limit."""

    steps: int | None = None
    converged: bool | None = None

    @classmethod
    def of(cls, model: Model) -> "Progress":
        """Extract progress from a newly trained model. Non-iterative models are reported as converged."""
        if isinstance(model, BoostedRegressionModel):
            _, trees, converged = model.parts()
            return cls(len(trees.values), converged)
        if hasattr(model, "stopping"):
            return cls(*model.stopping)
        if not model.hasParam("maxIter"):
            return cls(None, True)
        if model.hasParam("validationTol"):
            steps = len(model.treeWeights)
        else:
            steps = (
                model.summary() if callable(model.summary) else model.summary
            ).totalIterations
        return cls(steps, steps < model.getMaxIter())

    def table(self, spark: SparkSession) -> DataFrame:
        """Return ``steps`` and ``converged`` as a single-row DataFrame."""
        return create_local_dataframe(spark, [self], "steps int, converged boolean")


@dataclass(frozen=True)
class Predictor:
    """A fitted recipe and the model trained on its output, for scoring raw batch or streaming data."""

    recipe: FittedRecipe
    model: Model
    progress: Progress = Progress()

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the predicted value or, for a classifier, its score for class 1."""
        return self._add(df, output_col, _score(self.model))

    def classify(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the predicted class index."""
        return self._add(df, output_col, F.col("_prediction").cast("int"))

    def importance(self, spark: SparkSession) -> DataFrame:
        """Return a tree model's normalised gain for each preprocessed ``feature``, with its source ``predictor``."""
        gains = zip(
            self.recipe.predictors,
            chain(self.model.featureImportances.toArray(), repeat(0.0)),
        )
        rows = [(name.partition("=")[0], name, gain) for name, gain in gains]
        return create_local_dataframe(
            spark, rows, "predictor string, feature string, importance double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the recipe and model under ``path``, overwriting any existing predictor."""
        writers = [
            lambda: self.recipe.save(spark, f"{path}/recipe"),
            lambda: PipelineModel([self.model])
            .write()
            .overwrite()
            .save(f"{path}/model"),
        ]
        map_concurrently(spark, lambda write: write(), writers)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Predictor":
        """Load a saved predictor from ``path``."""
        return cls(
            FittedRecipe.load(spark, f"{path}/recipe"),
            PipelineModel.load(f"{path}/model").stages[0],
        )

    def _add(self, df: DataFrame, output_col: str, output_expr: Column) -> DataFrame:
        features_df = _with_features(
            df.withColumn("_input", F.struct("*")), self.recipe
        )
        return self.model.transform(features_df).select(
            "_input.*", output_expr.alias(output_col)
        )


class TrainingSet:
    """Preprocessed, cached training data that can be reused across learners. Use it as a context manager.

    ``held_out`` and ``validation`` rows are not used to fit the recipe or the learners. Boosting and neural networks
    use the validation rows for early stopping, or a random split of their training rows if none are given.

    An already fitted recipe is not refitted, which lets several sets share one DataFrame from ``cache_for_training``.
    """

    def __init__(
        self,
        df: DataFrame,
        id_cols: Sequence[str],
        label: ColumnOrName,
        recipe: Recipe | FittedRecipe,
        weight: ColumnOrName | None = None,
        held_out: Column | None = None,
        validation: Column | None = None,
    ) -> None:
        is_fitted = isinstance(recipe, FittedRecipe)
        # A lookup join may shuffle rows, and seeded training needs stable partitioning and row order.
        shares_cache = (
            is_fitted and df.is_cached and not any(step.on for step in recipe.steps)
        )
        default_validation = uniform("validation", *id_cols) < VALIDATION_SHARE
        internal_cols = {
            "_label": as_column(label).cast("double"),
            "_held_out": F.lit(False) if held_out is None else held_out,
            "_validation": default_validation if validation is None else validation,
            **({} if weight is None else {"_weight": as_column(weight)}),
        }
        df = df.withColumns(internal_cols)
        not_held_out = ~F.col("_held_out")
        self.identity = id_cols
        self.taught = (
            not_held_out if validation is None else not_held_out & ~F.col("_validation")
        )
        filters = (
            F.lit(True),
            self.taught,
            not_held_out & F.col("_validation"),
            not_held_out & ~F.col("_validation"),
        )
        row_count, train_count, *split_counts = df.agg(
            *map(F.count_if, filters)
        ).first()
        if not train_count:
            raise ValueError("there are no labelled rows to learn from")
        self.can_validate = all(split_counts)
        self.recipe = recipe if is_fitted else recipe.fit(df.filter(self.taught))
        features_df = _compact_features(df, self.recipe, [*id_cols, *internal_cols])
        self.rows = (
            features_df
            if shares_cache
            else cache_for_training(features_df, id_cols, row_count)
        )
        self.cells = row_count * (
            len(self.recipe.predictors) + len(features_df.columns)
        )

    def __enter__(self) -> "TrainingSet":
        return self

    def __exit__(self, *error: object) -> None:
        self.rows.unpersist()

    def fit(self, learner: Estimator, condition: Column | None = None) -> Predictor:
        """Fit a learner on the training rows, optionally filtered by ``condition``."""
        estimator, train_df = self.among(condition).wire(learner)
        return self.predictor(estimator.fit(train_df))

    def among(self, condition: Column | None) -> "TrainingSet":
        """Return the subset matching ``condition``, sharing this set's recipe and cache."""
        subset = copy.copy(self)
        subset.rows = self.rows if condition is None else self.rows.filter(condition)
        return subset

    def wire(self, learner: Estimator) -> tuple[Estimator, DataFrame]:
        """Return a copy of the learner configured for this set's columns, and the DataFrame to fit it on."""
        params = {
            name: column
            for name, column in _COLUMN_PARAMS.items()
            if learner.hasParam(name)
        }
        train_df = self.rows.filter(self.taught)
        if "_weight" in self.rows.columns:
            params["weightCol"] = "_weight"
        if learner.hasParam("validationIndicatorCol") and self.can_validate:
            params["validationIndicatorCol"], train_df = (
                "_validation",
                self.rows.filter("NOT _held_out"),
            )
        if learner.hasParam("layers"):
            params["layers"] = [
                max(len(self.recipe.predictors), 1),
                *learner.getLayers()[1:],
            ]
        return (
            learner.copy(
                {learner.getParam(name): value for name, value in params.items()}
            ),
            train_df,
        )

    def predictor(self, model: Model) -> Predictor:
        """Combine a newly trained model and this set's recipe into a ``Predictor``."""
        progress = Progress.of(model)
        return Predictor(self.recipe, drop_training_summary(model, self.rows), progress)

    def held_out_scores(self, predictor: Predictor) -> DataFrame:
        """Return the held-out rows with ``_label``, ``_prediction`` and ``_score`` columns."""
        return self._scores(predictor, F.col("_held_out"))

    def fit_with_fair_scores(
        self, learner: Estimator, num_folds: int = 2
    ) -> tuple[Predictor, DataFrame]:
        """Fit a learner and return the predictor with each training row's ``label`` and out-of-fold ``score``.

        Out-of-fold scores keep overfitting from biasing threshold selection. If all rows fall in a single fold,
        in-sample scores are returned instead.
        """
        fold = choice(num_folds, "fair", *self.identity)
        train_df = self.rows.filter("NOT _held_out AND NOT _validation")
        nonempty_folds = distinct_values(
            train_df.withColumn("_fold", fold), "_fold", num_folds
        )
        test_masks = (
            [fold == fold_id for fold_id in nonempty_folds]
            if len(nonempty_folds) > 1
            else []
        )
        predictor, *fold_models = fit_all(
            [learner], [self, *[self.among(~mask) for mask in test_masks]]
        )[0]
        fold_scores = [
            self._scores(model, self.taught & mask)
            for model, mask in zip(fold_models, test_masks)
        ]
        scored_df = reduce(
            DataFrame.union, fold_scores or [self._scores(predictor, self.taught)]
        )
        return predictor, materialize(
            scored_df.selectExpr("_label AS label", "_score AS score")
        )

    def _scores(self, predictor: Predictor, condition: Column) -> DataFrame:
        return predictor.model.transform(self.rows.filter(condition)).withColumn(
            "_score", _score(predictor.model)
        )


@contextmanager
def prepared_once(trainings: Sequence[TrainingSet]) -> Iterator[None]:
    """Temporarily persist the features of sets that share a source cache, to avoid rerunning the recipe on each pass.

    Partitioning and row order are preserved, so the fitted models are unaffected.
    """
    uncached_dfs = [
        training.rows for training in trainings if not training.rows.is_cached
    ]
    with ExitStack() as stack:
        for df in uncached_dfs:
            stack.callback(df.persist().unpersist)
        map_concurrently(
            trainings[0].rows.sparkSession, lambda df: df.count(), uncached_dfs
        )
        yield


def batch_training_sets(
    trainings: Sequence[TrainingSet],
) -> Iterator[Sequence[TrainingSet]]:
    """Batch the sets in order to fit the ``prepared_once`` cache budget, with at least one set per batch."""
    max_cells = (
        PREPARED_CELLS_PER_CORE
        * trainings[0].rows.sparkSession.sparkContext.defaultParallelism
    )
    return batched(
        trainings, max(max_cells // max(training.cells for training in trainings), 1)
    )


def fit_all(
    learners: Sequence[Estimator], trainings: Sequence[TrainingSet]
) -> list[list[Predictor]]:
    """Fit every learner on every training set concurrently, returning one list of predictors per learner.

    Boosted tree learners share their passes over the data if all sets agree on the use of validation and weights.
    """
    compatible = (
        len(
            {
                (training.can_validate, "_weight" in training.rows.columns)
                for training in trainings
            }
        )
        == 1
    )
    joint_learners = [
        learner
        for learner in learners
        if compatible and isinstance(learner, BoostedTrees)
    ]
    separate_trials = list(
        product(
            [learner for learner in learners if learner not in joint_learners],
            trainings,
        )
    )

    def fit(trial: tuple[Estimator, TrainingSet] | None) -> dict[tuple, Predictor]:
        if trial:
            return {trial: trial[1].fit(trial[0])}
        estimators, train_dfs = zip(
            *[training.wire(joint_learners[0]) for training in trainings]
        )
        models = chain(
            *estimators[0].fit_together(
                train_dfs, [learner.booster for learner in joint_learners]
            )
        )
        return {
            pair: pair[1].predictor(model)
            for pair, model in zip(product(joint_learners, trainings), models)
        }

    results = map_concurrently(
        trainings[0].rows.sparkSession,
        fit,
        [None] * bool(joint_learners) + separate_trials,
    )
    predictors = {
        pair: predictor for result in results for pair, predictor in result.items()
    }
    return [
        [predictors[learner, training] for training in trainings]
        for learner in learners
    ]


def train(
    df: DataFrame,
    id_cols: Sequence[str],
    label: ColumnOrName,
    recipe: Recipe,
    learner: Estimator,
    weight: ColumnOrName | None = None,
    validation: Column | None = None,
) -> Predictor:
    """Fit a recipe and a learner to labelled rows. Rows marked by ``validation`` are used only for early stopping."""
    with TrainingSet(
        df, id_cols, label, recipe, weight, validation=validation
    ) as training:
        return training.fit(learner)


def batch_score(df: DataFrame, path: str, output_col: str = "prediction") -> DataFrame:
    """Score raw rows with the predictor saved at ``path``."""
    return Predictor.load(df.sparkSession, path).predict(df, output_col)
