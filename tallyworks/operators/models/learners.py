"""Factories for MLlib estimators with fixed seeds. ``task`` is ``classify`` or ``regress``.

Solvers run until they meet their tolerance, while boosting and neural networks stop early on validation loss. Iteration
and tree counts are only upper bounds, and ``Predictor.progress`` reports whether a fit stopped before its limit.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, classification, regression

from tallyworks.operators.models.boosting import BoostedTrees
from tallyworks.operators.models.discriminant import DiscriminantClassifier
from tallyworks.operators.models.growing import Booster
from tallyworks.operators.models.networks import EarlyStoppingNetwork

MAX_STEPS = 500
MAX_TREES = 5_000
TOLERANCE = 1e-5


def _is_classification(task: str) -> bool:
    if task not in ("classify", "regress"):
        raise ValueError(f"task must be 'classify' or 'regress', not {task!r}")
    return task == "classify"


def _select_estimator(
    task: str, classifier: type[Estimator], regressor: type[Estimator]
) -> type[Estimator]:
    return classifier if _is_classification(task) else regressor


def penalised_linear(
    task: str,
    penalty: float = 0.0,
    l1_ratio: float = 0.0,
    iterations: int = MAX_STEPS,
    tolerance: float = TOLERANCE,
) -> Estimator:
    """Create a linear, logistic or multinomial regression with an elastic-net penalty."""
    estimator_cls = _select_estimator(
        task, classification.LogisticRegression, regression.LinearRegression
    )
    return estimator_cls(
        regParam=penalty, elasticNetParam=l1_ratio, maxIter=iterations, tol=tolerance
    )


def decision_tree(
    task: str, depth: int = 6, min_leaf: int = 20, min_gain: float = 0.0, seed: int = 0
) -> Estimator:
    """Create a decision tree constrained by maximum depth, minimum leaf size and minimum information gain."""
    estimator_cls = _select_estimator(
        task, classification.DecisionTreeClassifier, regression.DecisionTreeRegressor
    )
    return estimator_cls(
        maxDepth=depth, minInstancesPerNode=min_leaf, minInfoGain=min_gain, seed=seed
    )


def random_forest(
    task: str,
    trees: int = 100,
    depth: int = 6,
    mtry: int | str = "auto",
    min_leaf: int = 1,
    seed: int = 0,
) -> Estimator:
    """Create a random forest that considers ``mtry`` features per split; ``'all'`` is equivalent to bagging."""
    estimator_cls = _select_estimator(
        task, classification.RandomForestClassifier, regression.RandomForestRegressor
    )
    return estimator_cls(
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy=str(mtry),
        minInstancesPerNode=min_leaf,
        seed=seed,
    )


def boosted_trees(
    task: str,
    trees: int = MAX_TREES,
    depth: int = 3,
    rate: float = 0.1,
    sample: float = 1.0,
    min_leaf: int = 10,
    seed: int = 0,
    tolerance: float = 0.003,
    stride: float = 0.4,
) -> Estimator:
    """Create a gradient-boosted tree estimator with early stopping.

    Training stops once the relative improvement in validation loss over ``2 / rate`` trees is below ``tolerance``.

    Each tree is fitted to a random ``sample`` fraction of the whole table. A leaf holds at least ``min_leaf`` rows of
    average weight; for a classifier, the minimum is the initial Hessian sum of that many rows.

    Trees whose learning rates add up to ``stride`` get their leaf values from the same pass over the data. With 0, each
    tree's values account for all earlier trees, at the cost of one pass per tree.
    """
    if min(trees, depth) < 1 or rate <= 0 or not 0 <= stride <= 1:
        raise ValueError(
            "boosting needs at least one tree of one level, a positive rate, and a stride from 0 to 1"
        )
    classify = _is_classification(task)
    return BoostedTrees(
        Booster(classify, trees, depth, rate, sample, min_leaf, tolerance, stride, seed)
    )


def neural_classifier(
    hidden_layers: Sequence[int] = (4,),
    n_classes: int = 2,
    iterations: int = MAX_STEPS,
    seed: int = 0,
    tolerance: float = TOLERANCE,
) -> Estimator:
    """Create a feed-forward network that keeps the weights with the lowest validation loss.

    The input layer size is inferred during training.
    """
    return EarlyStoppingNetwork(
        layers=[1, *hidden_layers, n_classes],
        maxIter=iterations,
        tol=tolerance,
        seed=seed,
    )


def naive_bayes() -> Estimator:
    """Create a Gaussian naive Bayes classifier."""
    return classification.NaiveBayes(modelType="gaussian")


def linear_svm(
    penalty: float = 0.01, iterations: int = MAX_STEPS, tolerance: float = 1e-3
) -> Estimator:
    """Create a linear support vector machine. Its score is a margin, not a probability."""
    return classification.LinearSVC(regParam=penalty, maxIter=iterations, tol=tolerance)


def linear_discriminant() -> Estimator:
    """Create a binary linear discriminant analysis classifier that outputs posterior probabilities."""
    return DiscriminantClassifier()
