"""Dataset splitting and resampling jobs for highly imbalanced payment fraud data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.draws import poisson
from tallyworks.jobs import job
from tallyworks.jobs.fraud.detection import ANONYMISED, FEATURES, payments
from tallyworks.operators.joins import stack
from tallyworks.operators.models.sampling import (
    add_class_weights,
    assign_cv_folds,
    assign_group_folds,
    rebalance,
    stratified_split,
)
from tallyworks.operators.models.synthetic import (
    BinaryDataset,
    edited_nearest_neighbours,
    near_miss,
    smoothed_bootstrap,
    smote,
)
from tallyworks.operators.reshape import uncount
from tallyworks.plans.lineage import materialize
from tallyworks.sources.outputs import OutputWriter


def _load_fraud_classes(spark: SparkSession, data_dir: str) -> BinaryDataset:
    return BinaryDataset(
        payments(spark, data_dir), "txn_id", "is_fraud", F.array(*ANONYMISED)
    )


@job
def stratified_split_folds(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Assign each payment a stratified split, two independent CV folds and a group fold keyed by hour."""
    payments_df = payments(spark, data_dir).selectExpr(
        "txn_id", "is_fraud", "floor(elapsed_s / 3600) AS hour"
    )
    group_folds_df = assign_group_folds(payments_df, "hour", 10, "group_fold", seed)
    split_df = stratified_split(
        group_folds_df,
        "txn_id",
        {"train": 0.6, "valid": 0.2, "test": 0.2},
        ["is_fraud"],
        seed,
    )
    cv_folds_df = assign_cv_folds(
        split_df, "txn_id", 10, ["is_fraud"], ["fold_a", "fold_b"], seed
    )
    return cv_folds_df.select(
        "txn_id", "is_fraud", "split", "fold_a", "fold_b", "group_fold"
    )


@job
def fraud_class_rebalance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Compute each payment's class weight and its copy counts for downsampling, upsampling and bootstrapping.

    Writes the result as ``copies``, along with the ``down_sampled`` and ``up_sampled`` payments.
    """
    writer = OutputWriter(spark, "fraud_class_rebalance", out_dir)
    payments_df = payments(spark, data_dir)
    balanced_df = rebalance(
        add_class_weights(payments_df.select("txn_id", "is_fraud"), "is_fraud"),
        "txn_id",
        "is_fraud",
        seed,
    )
    copy_counts_df = writer.table(
        "copies",
        balanced_df.withColumn(
            "bootstrap_copies", poisson(1, f"{seed}/bootstrap", "txn_id")
        ),
    )
    joined_df = payments_df.join(copy_counts_df.drop("is_fraud"), "txn_id")
    writer.tables(
        **{
            f"{direction}_sampled": uncount(joined_df, f"{direction}_copies").select(
                *payments_df.columns
            )
            for direction in ("down", "up")
        }
    )
    return copy_counts_df


@job
def fraud_synthetic_oversample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    variant: str = "plain",
    seed: int = 0,
) -> DataFrame:
    """Generate synthetic fraud samples with SMOTE to balance the classes, and write the ``balanced`` table.

    The ``borderline`` and ``adaptive`` variants favour fraud cases close to legitimate payments.
    """
    dataset = _load_fraud_classes(spark, data_dir)
    synthetic_df = materialize(smote(dataset, FEATURES, variant=variant, seed=seed))
    balanced_df = stack(
        "synthetic",
        {False: dataset.df, True: synthetic_df.withColumn("is_fraud", F.lit(1))},
    )
    OutputWriter(spark, "fraud_synthetic_oversample", out_dir).tables(
        balanced=balanced_df
    )
    return synthetic_df.select(
        "source_id", "copy", "neighbour_id", "fraction", "v1", "v2", "amount"
    )


@job
def fraud_smoothed_bootstrap(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return all payments plus enough smoothed bootstrap fraud samples to balance the classes."""
    return smoothed_bootstrap(_load_fraud_classes(spark, data_dir), ANONYMISED, seed)


@job
def fraud_neighbour_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample with NearMiss, keeping all fraud cases and an equal number of the nearest legitimate payments."""
    return near_miss(_load_fraud_classes(spark, data_dir)).select(
        "txn_id", "is_fraud", "mean_distance"
    )


@job
def fraud_edited_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop legitimate payments whose three nearest neighbours are mostly fraud (edited nearest neighbours)."""
    return edited_nearest_neighbours(_load_fraud_classes(spark, data_dir)).select(
        "txn_id", "is_fraud"
    )
