"""Model evaluation: confusion matrices, exact ROC and precision-recall curves, thresholds and regression metrics.

``label`` is a boolean column that is true for the positive class.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column, is_true
from tallyworks.functions.numeric import bucket
from tallyworks.functions.stats import pearson
from tallyworks.operators.ranking import top_k
from tallyworks.operators.reshape import pivot_longer
from tallyworks.plans.bounded import collect_bounded, create_local_dataframe
from tallyworks.plans.groups import join_group_summary
from tallyworks.plans.lineage import materialize
from tallyworks.plans.parallel import MAX_TASKS
from tallyworks.plans.quantiles import exact_quantiles
from tallyworks.plans.scan import Scan

MIN_PROBABILITY = 1e-15
RESIDUAL_QUANTILES = {
    f"residual_p{percent:02}": percent / 100 for percent in (5, 25, 50, 75, 95)
}

# Metrics derived from the four confusion matrix counts. Division by zero returns null.
METRIC_EXPRESSIONS = {
    "accuracy": "try_divide(tp + tn, tp + fp + tn + fn)",
    "precision": "try_divide(tp, tp + fp)",
    "recall": "try_divide(tp, tp + fn)",
    "specificity": "try_divide(tn, tn + fp)",
    "balanced_accuracy": "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2",
    "f1": "try_divide(2 * tp, 2 * tp + fp + fn)",
    "kappa": """try_divide(2 * (double(tp) * tn - double(fp) * fn),
                           double(tp + fp) * (fp + tn) + double(tp + fn) * (fn + tn))""",
    "mcc": "try_divide(double(tp) * tn - double(fp) * fn, sqrt(double(tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)))",
}


def _with_metrics(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in METRIC_EXPRESSIONS.items()]
    )


def classification_metrics(
    df: DataFrame, keys: Sequence[str], label: Column, prediction: Column
) -> DataFrame:
    """Compute the binary confusion counts ``tp``, ``fp``, ``tn`` and ``fn``, and the derived ``METRIC_EXPRESSIONS``."""
    conditions = {
        "tp": label & prediction,
        "fp": ~label & prediction,
        "tn": ~label & ~prediction,
        "fn": label & ~prediction,
    }
    return _with_metrics(
        df.groupBy(*keys).agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )


def multiclass_metrics(df: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Compute one-vs-rest metrics for each ``class``, along with macro averages across classes."""
    confusion = materialize(
        df.groupBy(
            F.col(label_col).alias("actual"), F.col(prediction_col).alias("called")
        )
        .count()
        .dropna()
    )
    exploded = confusion.selectExpr(
        "inline(array(struct(actual AS class, true AS real), struct(called AS class, false AS real)))",
        "actual = called AS right",
        "count",
    )
    counts = exploded.groupBy("class").agg(
        F.expr("sum(if(real AND `right`, count, 0)) AS tp"),
        F.expr("sum(if(real OR `right`, 0, count)) AS fp"),
        F.expr("sum(if(real AND NOT `right`, count, 0)) AS fn"),
    )
    metrics = _with_metrics(
        counts.withColumn(
            "tn", confusion.agg(F.sum("count")).scalar() - F.expr("tp + fp + fn")
        )
    )
    return join_group_summary(
        metrics,
        metrics.agg(
            *[
                F.avg(name).alias(f"macro_{name}")
                for name in ("precision", "recall", "f1")
            ]
        ),
        [],
    )


def _class_totals(
    df: DataFrame, keys: Sequence[ColumnOrName], label: Column
) -> DataFrame:
    labelled = df.filter(label.isNotNull())
    return labelled.groupBy(*keys).agg(
        F.count_if(label).alias("positives"), F.count_if(~label).alias("negatives")
    )


def roc_pr_curves(
    df: DataFrame, keys: Sequence[str], label: Column, score: ColumnOrName
) -> DataFrame:
    """Compute ROC and precision-recall points with each distinct ``score`` as an inclusive threshold, highest first."""
    score_counts = _class_totals(
        df, [*keys, as_column(score).alias("score")], label
    ).filter("score IS NOT NULL")
    running_sums = {"position": F.lit(1), "tp": "positives", "fp": "negatives"}
    return (
        Scan.over(score_counts, keys, ["-score"])
        .sums(running_sums)
        .result()
        .selectExpr(
            *keys,
            "position",
            "score",
            "positives",
            "negatives",
            "tp",
            "fp",
            "try_divide(tp, tp_total) AS tpr",
            "try_divide(fp, fp_total) AS fpr",
            "tp / (tp + fp) AS precision",
        )
    )


def curve_areas(curves: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the trapezoidal ``roc_area`` and ``pr_area``, and the ``log_loss``, from ``roc_pr_curves`` output."""
    previous_precision = (
        "coalesce(try_divide(tp - positives, tp + fp - positives - negatives), 1)"
    )
    log_likelihood = " + ".join(
        f"{count_col} * ln(greatest({probability}, {MIN_PROBABILITY}))"
        for count_col, probability in (
            ("positives", "score"),
            ("negatives", "1 - score"),
        )
    )
    return curves.groupBy(*keys).agg(
        F.expr(
            "try_divide(sum(negatives * (tp - positives / 2)), double(max(tp)) * max(fp)) AS roc_area"
        ),
        F.expr(
            f"try_divide(sum(positives * (precision + {previous_precision}) / 2), max(tp)) AS pr_area"
        ),
        F.expr(f"-sum({log_likelihood}) / sum(positives + negatives) AS log_loss"),
    )


def roc_area(df: DataFrame, label: Column, score: ColumnOrName) -> float:
    """Compute exact ROC AUC without building the curve. Return 0 with no positives, otherwise 1 with no negatives.

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counting as half.
    Distinct scores are range-partitioned. Each partition counts its own concordant pairs, and cross-partition pairs
    are derived from the partition totals.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = 0
        positives = 0
        negatives = 0
        concordant = 0.0
        for batch in batches:
            partition_ids, pos_counts, neg_counts = (
                column.to_numpy() for column in batch.columns
            )
            concordant += float(
                np.sum(
                    pos_counts * (negatives + np.cumsum(neg_counts) - neg_counts / 2)
                )
            )
            partition_id = int(partition_ids[0])
            positives = positives + int(pos_counts.sum())
            negatives = negatives + int(neg_counts.sum())
        yield pa.record_batch(
            {
                "place": [partition_id],
                "positives": [positives],
                "negatives": [negatives],
                "wins": [concordant],
            }
        )

    score_counts = _class_totals(df, [as_column(score).alias("score")], label)
    partitioned = score_counts.repartitionByRange("score").sortWithinPartitions("score")
    partition_counts = partitioned.select(
        F.spark_partition_id().alias("place"), "positives", "negatives"
    ).mapInArrow(
        count_pairs, "place bigint, positives bigint, negatives bigint, wins double"
    )
    positives, negatives, concordant = 0, 0, 0.0
    # Each partition yields one row. Repartitioning first lets all partitions run in parallel, which a limit would not.
    for row in sorted(
        collect_bounded(partition_counts.repartition(1), MAX_TASKS, "ranges of scores")
    ):
        concordant += row.wins + row.positives * negatives
        positives, negatives = positives + row.positives, negatives + row.negatives
    return (
        concordant / (positives * negatives)
        if positives and negatives
        else float(positives > 0)
    )


def classifier_report(
    df: DataFrame, label: Column, prediction: Column, score: ColumnOrName
) -> DataFrame:
    """Return one row with ``classification_metrics`` for the predictions and ``curve_areas`` for their scores."""
    return join_group_summary(
        classification_metrics(df, [], label, prediction),
        curve_areas(roc_pr_curves(df, [], label, score)),
        [],
    )


def compare_scores(
    df: DataFrame, label: Column, score_cols: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Return a ``classifier_report`` row per ``model`` score column. Scores above ``threshold`` count as positive."""
    unpivoted = pivot_longer(
        df.withColumn("_truth", label), ["_truth"], score_cols, "model", "score"
    )
    label = F.col("_truth")
    areas = curve_areas(roc_pr_curves(unpivoted, ["model"], label, "score"), ["model"])
    return classification_metrics(
        unpivoted, ["model"], label, F.col("score") > threshold
    ).join(areas, "model", "left")


def threshold_sweep(
    df: DataFrame, label: Column, score: ColumnOrName, thresholds: Sequence[float]
) -> DataFrame:
    """Compute ``classification_metrics`` with scores above each ``threshold`` as positive; ``best`` flags the top F1.

    Rows are first aggregated by how many thresholds they exceed, to avoid replicating the input for each threshold.
    """
    sorted_thresholds = sorted(set(map(float, thresholds)))
    num_exceeded = bucket(
        score, sorted_thresholds, range(len(sorted_thresholds) + 1), closed="right"
    )
    zero_counts = create_local_dataframe(
        df.sparkSession, [(0, 0, 0)], "passed int, positives bigint, negatives bigint"
    )
    bucket_counts = (
        _class_totals(df, [num_exceeded.alias("passed")], label)
        .dropna()
        .union(zero_counts)
    )
    counts = (
        bucket_counts.select(
            "*", F.posexplode(F.lit(sorted_thresholds)).alias("index", "threshold")
        )
        .groupBy("threshold")
        .agg(
            F.expr("sum(if(passed > index, positives, 0)) AS tp"),
            F.expr("sum(if(passed > index, negatives, 0)) AS fp"),
            F.expr("sum(if(passed > index, 0, negatives)) AS tn"),
            F.expr("sum(if(passed > index, 0, positives)) AS fn"),
        )
    )
    metrics = materialize(_with_metrics(counts))
    best_threshold = (
        top_k(metrics.dropna(subset=["f1"]), [], ["-f1", "threshold"], 1)
        .select("threshold")
        .scalar()
    )
    return metrics.withColumn("best", is_true(F.col("threshold") == best_threshold))


def find_best_threshold(
    df: DataFrame, label: Column, score: ColumnOrName, steps: int = 20
) -> float:
    """Return the grid threshold between 0 and 1 with the highest F1, or 0.5 if none yields a true positive."""
    sweep = threshold_sweep(
        df, label, score, [step / steps for step in range(1, steps)]
    )
    best_row = sweep.filter("best AND f1 > 0").first()
    return best_row.threshold if best_row else 0.5


def regression_metrics(
    df: DataFrame, keys: Sequence[str], target: ColumnOrName, prediction: ColumnOrName
) -> DataFrame:
    """Compute ``rmse``, ``mae``, ``r_squared`` (the squared Pearson correlation) and exact residual quantiles."""
    residual = as_column(target) - as_column(prediction)
    metrics = df.groupBy(*keys).agg(
        F.count(residual).alias("n"),
        F.sqrt(F.avg(F.pow(residual, 2))).alias("rmse"),
        F.avg(F.abs(residual)).alias("mae"),
        F.pow(pearson(target, prediction), 2).alias("r_squared"),
    )
    return join_group_summary(
        metrics, exact_quantiles(df, keys, residual, RESIDUAL_QUANTILES), keys
    )
