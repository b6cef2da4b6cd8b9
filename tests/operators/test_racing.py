"""Tests for racing learners under a budget and for neural network early stopping on the validation set."""

import time

import numpy as np
import pytest

from tallyworks.operators.features.recipe import Recipe
from tallyworks.operators.models import learners
from tallyworks.operators.models.training import TrainingSet, train
from tests.support import to_pandas, rows


def test_neural_network_learns_signal_and_stops_early_on_noise(spark):
    df = spark.range(400).selectExpr(
        "id",
        "sin(id) AS a",
        "cos(7 * id) AS b",
        "a + b > 0.3 AS y",
        "hash(id) > 0 AS noise",
    )
    network = learners.neural_classifier([12])
    recipe = Recipe(["a", "b"])
    assert train(df, ["id"], "noise", recipe, network).progress[0] <= 30
    with TrainingSet(df, ["id"], "y", recipe) as training:
        scored = to_pandas(training.fit(network).predict(df))
    assert ((scored.prediction > 0.5) == scored.y).mean() > 0.97
