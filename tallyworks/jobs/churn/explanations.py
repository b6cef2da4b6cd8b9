"""Explainability jobs for churn models.

A job's ``model`` is any callable that adds a ``prediction`` column, and defaults to a fixed scorecard.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import linear_sql
from tallyworks.functions.numeric import expit
from tallyworks.jobs import job
from tallyworks.jobs.churn.inputs import (
    IS_MONTHLY_SQL,
    accounts,
    load_labelled_accounts,
    predictors,
)
from tallyworks.jobs.churn.models import NUMBERS_FILLED
from tallyworks.operators.features.encodings import OneHot
from tallyworks.operators.features.recipe import Recipe
from tallyworks.operators.models.explanations import (
    Model,
    attribute_predictions,
    local_surrogate,
    partial_dependence,
    permutation_importance,
    predict_on_grid,
)
from tallyworks.operators.models.learners import boosted_trees
from tallyworks.operators.models.metrics import MIN_PROBABILITY
from tallyworks.operators.models.sampling import split_labelled
from tallyworks.operators.models.shapley import TreeExplainer, linear_shapley
from tallyworks.operators.models.training import train
from tallyworks.plans.bounded import distinct_values
from tallyworks.plans.lineage import materialize
from tallyworks.plans.parallel import ensure_parallelism
from tallyworks.sources.outputs import OutputWriter

# Scorecard intercept and per-term coefficients on the log-odds scale.
SCORECARD_INTERCEPT = -2
SCORECARD_POINTS = {
    "tenure": -0.04,
    "monthly_charges": 0.015,
    "senior_citizen": 0.3,
    IS_MONTHLY_SQL: 1.8,
}
SCORECARD_FEATURES = ("contract", "tenure", "monthly_charges", "senior_citizen")
TENURE_GRID = (1, 3, 6, 9, 12, 18, 24, 36, 48, 60)
MAX_CONTRACTS = 1_000


def scorecard(df: DataFrame) -> DataFrame:
    """Add the fixed scorecard's churn probability as a ``prediction`` column."""
    log_odds = linear_sql(
        list(SCORECARD_POINTS), SCORECARD_POINTS.values(), SCORECARD_INTERCEPT
    )
    return df.withColumn("prediction", expit(F.expr(log_odds)))


@job
def churn_permutation_importance(
    spark: SparkSession,
    data_dir: str,
    model: Model = scorecard,
    features: Sequence[str] = (*SCORECARD_FEATURES, "gender"),
) -> DataFrame:
    """Compute each feature's permutation importance as the increase in log loss.

    The scorecard ignores gender, which serves as a control.
    """
    loss = F.expr(
        f"-ln(greatest(if(churned, prediction, 1 - prediction), {MIN_PROBABILITY}))"
    )
    return permutation_importance(
        load_labelled_accounts(spark, data_dir), "account_id", model, loss, features
    )


@job
def churn_partial_dependence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: Model = scorecard,
    features: Sequence[str] = SCORECARD_FEATURES,
) -> DataFrame:
    """Compute the partial dependence of predicted churn on tenure and contract.

    Writes each account's individual conditional expectation (ICE) curve to ``tenure_curves``.
    """
    df = accounts(spark, data_dir)
    ice_curves = predict_on_grid(df, model, {"tenure": TENURE_GRID}).select(
        "account_id", "set_tenure", "prediction"
    )
    OutputWriter(spark, "churn_partial_dependence", out_dir).tables(
        tenure_curves=ice_curves
    )
    grid = {
        "tenure": TENURE_GRID,
        "contract": [*distinct_values(df, "contract", MAX_CONTRACTS), None],
    }
    curves = partial_dependence(df, model, features, grid, {"p10": 0.1, "p90": 0.9})
    return curves.fillna("(own)", ["set_contract"]).withColumnRenamed(
        "mean_prediction", "mean_p"
    )


@job
def churn_prediction_attribution(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: Model = scorecard,
    features: Sequence[str] = SCORECARD_FEATURES,
    tolerance: float = 0.02,
    background: int | None = None,
) -> DataFrame:
    """Estimate Shapley values for each account's prediction, to within ``tolerance`` or from a ``background`` sample.

    Writes the values to ``contributions`` and the mean absolute value per feature to ``mean_sizes``.
    """
    writer = OutputWriter(spark, "churn_prediction_attribution", out_dir)
    shapley_df = attribute_predictions(
        accounts(spark, data_dir), "account_id", model, features, tolerance, background
    )
    contributions = writer.table("contributions", shapley_df)
    writer.tables(
        mean_sizes=contributions.groupBy("feature").agg(
            F.avg(F.abs("shapley")).alias("mean_absolute_shapley")
        )
    )
    return contributions


@job
def churn_local_surrogate(
    spark: SparkSession,
    data_dir: str,
    model: Model = scorecard,
    features: Sequence[str] = SCORECARD_FEATURES,
    samples: int = 5_000,
) -> DataFrame:
    """Use local surrogates to rank features that support or contradict each account's prediction, strongest first."""
    return local_surrogate(
        accounts(spark, data_dir), "account_id", model, features, samples
    )


@job
def churn_tree_shapley(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trees: int = 50,
    depth: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Train a boosted tree churn model and decompose each account's log-odds into exact Shapley values.

    Writes the ``model`` with its tree nodes, the ``contributions`` computed from the reloaded model, and
    ``mean_sizes``, the mean absolute Shapley value per feature in the train and test splits.
    """
    writer = OutputWriter(spark, "churn_tree_shapley", out_dir)
    label = F.col("churned")
    split_fractions = {"train": 0.6, "test": 0.4}
    df = materialize(
        split_labelled(
            accounts(spark, data_dir), "account_id", label, split_fractions, seed
        )
    )
    train_df = df.filter("split = 'train'")
    features = predictors(df)
    recipe = Recipe(
        features, [*NUMBERS_FILLED, OneHot(drop_first=False, min_share=0.005)]
    )
    learner = boosted_trees(
        "classify", trees, depth, min_leaf=20, seed=seed, tolerance=0
    )
    predictor = train(
        train_df, ["account_id"], label, recipe, learner, validation=F.lit(False)
    )
    TreeExplainer.of(predictor, train_df).save(spark, writer.path("model"))

    explainer = TreeExplainer.load(spark, writer.path("model"))
    shapley_df = explainer.explain(
        ensure_parallelism(df, "account_id"), ["account_id", "split"], features
    )
    columns = ["account_id", "feature", "split", "margin", "baseline", "shapley"]
    contributions = writer.table("contributions", shapley_df.select(columns))
    grouped = contributions.filter("split != 'score'").groupBy("split", "feature")
    writer.tables(
        mean_sizes=grouped.agg(F.avg(F.abs("shapley")).alias("mean_absolute_shapley"))
    )
    return contributions


@job
def churn_scorecard_shapley(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each account's log-odds under the fixed scorecard into exact Shapley values."""
    effects = {
        "contract" if term == IS_MONTHLY_SQL else term: linear_sql(
            [term], [coefficient]
        )
        for term, coefficient in SCORECARD_POINTS.items()
    }
    shapley_df = linear_shapley(
        accounts(spark, data_dir), ["account_id"], effects, SCORECARD_INTERCEPT
    )
    return shapley_df.select("account_id", "feature", "margin", "baseline", "shapley")
