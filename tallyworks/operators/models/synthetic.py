"""Resampling for imbalanced binary data: synthetic oversampling and neighbour-based undersampling.

The label is 1 for the minority class and 0 for the majority class. ``point`` is the feature array used for distances.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.draws import Seed, choice, normal, uniform
from tallyworks.functions.stats import sample_sd
from tallyworks.operators.models.sampling import rebalance
from tallyworks.operators.reshape import uncount
from tallyworks.plans.groups import join_group_summary
from tallyworks.plans.lineage import materialize
from tallyworks.plans.neighbours import TIE_DECIMALS, knn_join
from tallyworks.plans.scan import Scan, number_rows

SCREENING_ROWS = 1_000


@dataclass(frozen=True)
class BinaryDataset:
    """A DataFrame with binary labels, plus the ID and feature columns needed for nearest-neighbour search."""

    df: DataFrame
    identity: str
    label: str
    point: Column

    def rows(self, label: int) -> DataFrame:
        """Return the rows with the given label."""
        return self.df.filter(F.col(self.label) == label)

    def points(self, label: int | None = None) -> DataFrame:
        """Return the ``id`` and ``point`` columns expected by ``knn_join``, optionally filtered by label."""
        df = self.df if label is None else self.rows(label)
        return df.select(F.col(self.identity).alias("id"), self.point.alias("point"))

    def sizes(self) -> tuple[int, int]:
        """Return the majority and minority row counts."""
        return tuple(
            self.df.agg(
                *[F.count_if(F.col(self.label) == label) for label in (0, 1)]
            ).first()
        )

    def votes(self, points: DataFrame, label: int, k: int) -> DataFrame:
        """Count ``votes`` for ``label`` among the ``k`` nearest other rows of each ``id``, omitting zero counts."""
        class_ids = self.rows(label).select(F.col(self.identity).alias("neighbour_id"))
        neighbours = knn_join(points, self.points(), k, exclude_self=True).join(
            class_ids, "neighbour_id"
        )
        return neighbours.groupBy("id").agg(F.count("*").alias("votes"))


def _source_weights(dataset: BinaryDataset, variant: str, k: int) -> DataFrame:
    """Return SMOTE sampling weights for minority rows, falling back to uniform weights if none are positive."""
    uniform_weights = dataset.points(1).select("id", F.lit(1).alias("weight"))
    if variant == "plain":
        return uniform_weights
    weight_sql = {
        "borderline": f"int(2 * votes >= {k} AND votes < {k})",
        "adaptive": "votes",
    }[variant]
    majority_votes = dataset.votes(dataset.points(1), 0, k)
    variant_weights = materialize(
        majority_votes.selectExpr("id", f"{weight_sql} AS weight").filter("weight > 0")
    )
    return uniform_weights if variant_weights.isEmpty() else variant_weights


def smote(
    dataset: BinaryDataset,
    features: Sequence[str],
    k: int = 5,
    variant: str = "plain",
    seed: Seed = 0,
) -> DataFrame:
    """Generate the synthetic minority rows needed to balance the classes using SMOTE.

    Each row interpolates by a random ``fraction`` between a source row and one of its nearest minority neighbours.
    ``plain`` weights all minority rows equally as sources. ``borderline`` uses those with at least half, but not all,
    of their neighbours in the majority class. ``adaptive`` weights them by their number of majority neighbours.
    """
    majority_count, minority_count = dataset.sizes()
    num_synthetic = max(majority_count - minority_count, 0) if minority_count > 1 else 0
    weights = (
        Scan.over(_source_weights(dataset, variant, k), [], ["id"])
        .sums({"upto": "weight"})
        .result()
    )
    remainder_sql = (
        f"least(weight, greatest({num_synthetic} % upto_total - (upto - weight), 0))"
    )
    quotas = weights.selectExpr(
        "id", f"({num_synthetic} div upto_total) * weight + {remainder_sql} AS quota"
    )

    vectors = dataset.rows(1).select(
        dataset.identity, F.array(*features).cast("array<double>")
    )
    neighbours = knn_join(dataset.points(1), dataset.points(1), k, exclude_self=True)
    candidates = (
        neighbours.join(vectors.toDF("neighbour_id", "far"), "neighbour_id")
        .groupBy("id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "neighbour_id", "far"))
            ).alias("options")
        )
    )
    replicated_df = uncount(
        quotas.join(candidates, "id").join(vectors.toDF("id", "near"), "id"),
        "quota",
        "copy",
    )
    sampled_df = replicated_df.withColumns(
        {
            "chosen": F.element_at(
                "options",
                choice(F.size("options"), f"{seed}/neighbour", "id", "copy").cast(
                    "int"
                ),
            ),
            "fraction": uniform(f"{seed}/fraction", "id", "copy"),
        }
    )
    exprs = [
        f"near[{i}] + fraction * (chosen.far[{i}] - near[{i}]) AS `{name}`"
        for i, name in enumerate(features)
    ]
    return sampled_df.selectExpr(
        "id AS source_id", "copy", "chosen.neighbour_id", "fraction", *exprs
    )


def smoothed_bootstrap(
    dataset: BinaryDataset, features: Sequence[str], seed: Seed = 0
) -> DataFrame:
    """Oversample to balance the classes, adding Gaussian noise with per-class bandwidths to each extra ``copy``."""
    silverman_factor = F.pow(
        4 / ((len(features) + 2) * F.count("*")), 1 / (len(features) + 4)
    )
    bandwidths = dataset.df.groupBy(dataset.label).agg(
        F.array(
            *[
                F.coalesce(silverman_factor * sample_sd(name), F.lit(0.0))
                for name in features
            ]
        ).alias("_widths")
    )
    copies = uncount(
        rebalance(dataset.df, dataset.identity, dataset.label, seed),
        "up_copies",
        "copy",
    )
    is_synthetic = (F.col("copy") > 1).cast("int")
    jittered = {
        name: F.col(name)
        + is_synthetic
        * F.col("_widths")[index]
        * normal(f"{seed}/{name}", dataset.identity, "copy")
        for index, name in enumerate(features)
    }
    return (
        join_group_summary(copies, bandwidths, [dataset.label])
        .withColumns(jittered)
        .select(*dataset.df.columns, "copy")
    )


def near_miss(dataset: BinaryDataset, k: int = 3) -> DataFrame:
    """Undersample the majority class to the size of the minority class using NearMiss-1.

    Keeps all minority rows, and the majority rows with the lowest ``mean_distance`` to their ``k`` nearest minority
    neighbours.
    """
    distances = (
        knn_join(dataset.points(0), dataset.points(1), k)
        .groupBy(F.col("id").alias(dataset.identity))
        .agg(
            F.avg("distance").alias("mean_distance"),
            F.rint(F.avg("distance") * 10**TIE_DECIMALS).alias("_rounded"),
        )
    )
    ranked_df = number_rows(materialize(distances), [], ["_rounded", dataset.identity])
    closest_df = ranked_df.filter(F.col("position") <= dataset.sizes()[1]).select(
        dataset.identity, "mean_distance"
    )
    return dataset.df.join(closest_df, dataset.identity).unionByName(
        dataset.rows(1), allowMissingColumns=True
    )


def edited_nearest_neighbours(dataset: BinaryDataset, k: int = 3) -> DataFrame:
    """Drop majority rows for which more than half of the ``k`` nearest neighbours are in the minority class.

    A first pass searches all minority rows and a sample of majority rows. Adding majority rows can only reduce the
    minority vote count, so only the few rows flagged in that pass need to be checked against the full dataset.
    """
    majority_count, minority_count = dataset.sizes()
    is_sampled = uniform("screen", dataset.identity) * majority_count < max(
        SCREENING_ROWS, 2 * minority_count
    )
    screening_set = replace(
        dataset, df=dataset.df.filter((F.col(dataset.label) == 1) | is_sampled)
    )
    flagged_df = screening_set.votes(dataset.points(0), 1, k).filter(f"2 * votes > {k}")
    candidate_points = materialize(
        dataset.points(0).join(flagged_df, "id", "left_semi")
    )
    misclassified_df = dataset.votes(candidate_points, 1, k).filter(f"2 * votes > {k}")
    return dataset.df.join(
        misclassified_df.select(F.col("id").alias(dataset.identity)),
        dataset.identity,
        "left_anti",
    )
