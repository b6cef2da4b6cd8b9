"""Comparison of class imbalance strategies for a credit default model."""

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.jobs import job
from tallyworks.operators.features.cleaning import Impute
from tallyworks.operators.features.recipe import Recipe
from tallyworks.operators.features.transforms import Scale
from tallyworks.operators.joins import stack
from tallyworks.operators.models.learners import boosted_trees
from tallyworks.operators.models.metrics import compare_scores
from tallyworks.operators.models.remedies import (
    ImbalanceStrategy,
    add_synthetic,
    sample_down,
    sample_up,
    unchanged,
    weigh_classes,
)
from tallyworks.operators.models.sampling import stratified_split
from tallyworks.operators.models.synthetic import BinaryDataset
from tallyworks.operators.models.training import Predictor, train
from tallyworks.plans.lineage import materialize
from tallyworks.plans.parallel import map_concurrently
from tallyworks.sources.outputs import OutputWriter
from tallyworks.sources.tables import load

PREDICTORS = (
    "ext_source_1",
    "ext_source_2",
    "ext_source_3",
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "days_birth",
)
BALANCING_STRATEGIES = {
    "plain": unchanged,
    "weighted": weigh_classes,
    "down": sample_down,
    "up": sample_up,
    "synthetic": add_synthetic,
}


@job
def credit_rebalance_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learner: Estimator | None = None,
    remedies: Mapping[str, ImbalanceStrategy] = BALANCING_STRATEGIES,
    seed: int = 0,
) -> DataFrame:
    """Train one model per class imbalance strategy and predict each labelled application's probability of default.

    ``learner`` defaults to boosted trees. Test rows are excluded from rebalancing and training. Writes each strategy's
    ``training_classes`` and ``test_report`` and, for tree models, the feature ``importance``.
    """
    labelled = load(spark, data_dir, "loan_applications").filter("defaulted IN (0, 1)")
    labelled = labelled.select("sk_id_curr", "defaulted", *PREDICTORS)
    df = stratified_split(
        labelled, "sk_id_curr", {"train": 0.8, "test": 0.2}, ["defaulted"], seed
    )
    recipe = Recipe(PREDICTORS, [Impute(PREDICTORS, "mean", fallback=0), Scale()])
    df = materialize(recipe.fit(df.filter("split = 'train'")).transform(df))

    train_df = df.filter("split = 'train'")
    minority_label = train_df.agg(
        F.expr("coalesce(int(avg(defaulted) <= 0.5), 1)")
    ).first()[0]
    train_df = train_df.withColumn(
        "minority", (F.col("defaulted") == minority_label).cast("int")
    )
    dataset = BinaryDataset(train_df, "sk_id_curr", "minority", F.array(*PREDICTORS))
    learner = learner or boosted_trees("classify", rate=0.2, seed=seed)

    def train_with_strategy(name: str) -> tuple[DataFrame, Predictor]:
        rebalanced = remedies[name](dataset, PREDICTORS, seed)
        rebalanced = materialize(
            rebalanced.withColumn(
                "defaulted", (F.col("minority") == minority_label).cast("int")
            )
        )
        class_totals = rebalanced.groupBy("defaulted").agg(
            F.count("*").alias("row_count"), F.sum("weight").alias("weight")
        )
        return class_totals, train(
            rebalanced,
            ["sk_id_curr"],
            "defaulted",
            Recipe(PREDICTORS),
            learner,
            "weight",
        )

    class_totals, predictors = (
        dict(zip(remedies, values))
        for values in zip(*map_concurrently(spark, train_with_strategy, remedies))
    )
    for name, predictor in predictors.items():
        df = predictor.predict(df, name)
    writer = OutputWriter(spark, "credit_rebalance_comparison", out_dir)
    scores = writer.table(
        "scores", df.select("sk_id_curr", "defaulted", "split", *remedies)
    )
    tree_models = {
        name: predictor
        for name, predictor in predictors.items()
        if hasattr(predictor.model, "featureImportances")
    }
    writer.tables(
        training_classes=stack("model", class_totals),
        test_report=compare_scores(
            scores.filter("split = 'test'"), F.col("defaulted") == 1, list(remedies)
        ),
        **(
            {
                "importance": stack(
                    "model",
                    {name: tree_models[name].importance(spark) for name in tree_models},
                )
            }
            if tree_models
            else {}
        ),
    )
    return scores
