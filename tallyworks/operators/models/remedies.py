"""Class imbalance strategies with a common interface so that they can be compared.

Each strategy takes a binary dataset, its feature columns and a seed, and returns training rows with a ``weight``.
Added rows keep the ID of their source row, so the two never end up on opposite sides of a validation split.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.draws import Seed
from tallyworks.operators.joins import union_rows
from tallyworks.operators.models.sampling import add_class_weights, rebalance
from tallyworks.operators.models.synthetic import BinaryDataset, smote
from tallyworks.operators.reshape import uncount

ImbalanceStrategy = Callable[[BinaryDataset, Sequence[str], Seed], DataFrame]


def _with_unit_weights(df: DataFrame) -> DataFrame:
    return df.withColumn("weight", F.lit(1.0))


def unchanged(classes: BinaryDataset, features: Sequence[str], seed: Seed) -> DataFrame:
    """Return the original rows with unit weights."""
    return _with_unit_weights(classes.df)


def weigh_classes(
    classes: BinaryDataset, features: Sequence[str], seed: Seed
) -> DataFrame:
    """Give both classes the same total weight."""
    return add_class_weights(classes.df, classes.label, total=sum(classes.sizes()) / 2)


def sample_down(
    classes: BinaryDataset, features: Sequence[str], seed: Seed
) -> DataFrame:
    """Randomly undersample the majority class until the classes are balanced."""
    return _with_unit_weights(
        rebalance(classes.df, classes.identity, classes.label, seed).filter(
            "down_copies = 1"
        )
    )


def sample_up(classes: BinaryDataset, features: Sequence[str], seed: Seed) -> DataFrame:
    """Randomly oversample the minority class until the classes are balanced."""
    return _with_unit_weights(
        uncount(
            rebalance(classes.df, classes.identity, classes.label, seed), "up_copies"
        )
    )


def add_synthetic(
    classes: BinaryDataset, features: Sequence[str], seed: Seed
) -> DataFrame:
    """Balance the classes with SMOTE, interpolating between minority rows and their 5 nearest minority neighbours."""
    synthetic = smote(classes, features, seed=seed).select(
        F.col("source_id").alias(classes.identity), *features
    )
    return _with_unit_weights(
        union_rows(classes.df, synthetic.withColumn(classes.label, F.lit(1)))
    )
