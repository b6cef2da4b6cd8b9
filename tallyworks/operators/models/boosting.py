"""MLlib estimator and models for gradient-boosted trees. See ``growing`` for the training algorithm."""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, shared
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.draws import random_key
from tallyworks.functions.numeric import expit
from tallyworks.operators.models.growing import Booster, Ensemble, Trees, boost
from tallyworks.plans.neighbours import point_matrix


class BoostedRegressionModel(
    Model,
    shared.HasFeaturesCol,
    shared.HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Gradient-boosted regression model with standard MLlib scoring and persistence."""

    ensemble = Param(
        Params._dummy(),
        "ensemble",
        "JSON of the starting value, the trees and whether they converged",
    )

    def parts(self) -> Ensemble:
        """Deserialise the fitted ensemble from its JSON param."""
        base_score, trees, converged = json.loads(self.getOrDefault(self.ensemble))
        return Ensemble(base_score, Trees(*np.array(trees)), converged)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's fraction of the total split gain, up to the highest feature index used."""
        _, trees, _ = self.parts()
        gains = np.bincount(trees.features.astype(int).ravel(), trees.gains.ravel())
        return DenseVector(gains / (gains.sum() or 1))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        base_score, trees, _ = self.parts()

        @F.arrow_udf("double")
        def predict_margin(features: pa.Array) -> pa.Array:
            return pa.array(base_score + trees.total(point_matrix(features)))

        return dataset.withColumn(
            self.getPredictionCol(),
            predict_margin(vector_to_array(F.col(self.getFeaturesCol()))),
        )


class BoostedClassificationModel(BoostedRegressionModel, shared.HasProbabilityCol):
    """Gradient-boosted binary classifier whose raw margin is the log-odds of class 1."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        log_odds = F.col(self.getPredictionCol())
        return (
            super()
            ._transform(dataset)
            .withColumns(
                {
                    self.getProbabilityCol(): array_to_vector(
                        F.array(expit(-log_odds), expit(log_odds))
                    ),
                    self.getPredictionCol(): (log_odds > 0).cast("double"),
                }
            )
        )


class BoostedTrees(
    Estimator,
    shared.HasFeaturesCol,
    shared.HasLabelCol,
    shared.HasWeightCol,
    shared.HasValidationIndicatorCol,
    shared.HasPredictionCol,
    shared.HasProbabilityCol,
):
    """MLlib estimator that wraps a ``Booster``. Monitors training loss if there are no validation rows."""

    def __init__(self, booster: Booster) -> None:
        super().__init__()
        self.booster = booster

    def fit_together(
        self, datasets: Sequence[DataFrame], boosters: Sequence[Booster]
    ) -> list[list[Model]]:
        """Fit every booster on every dataset in shared passes, using this estimator's column params.

        The returned models are indexed by booster, then dataset.
        """
        results = boost([self._table(dataset) for dataset in datasets], boosters)
        return [
            [self._model(booster, ensemble) for ensemble in ensembles]
            for booster, ensembles in zip(boosters, results)
        ]

    def _fit(self, dataset: DataFrame) -> BoostedRegressionModel:
        return self.fit_together([dataset], [self.booster])[0][0]

    def _table(self, dataset: DataFrame) -> DataFrame:
        def get_column_or_default(param: Param, default: object) -> Column:
            return (
                F.col(self.getOrDefault(param)) if self.isSet(param) else F.lit(default)
            )

        features = vector_to_array(F.col(self.getFeaturesCol()))
        return dataset.select(
            features.alias("x"),
            F.col(self.getLabelCol()).cast("double").alias("label"),
            get_column_or_default(self.weightCol, 1).cast("double").alias("weight"),
            get_column_or_default(self.validationIndicatorCol, False)
            .eqNullSafe(True)
            .alias("validation"),
            random_key(
                "boosting", features, *dataset.drop(self.getFeaturesCol()).columns
            ).alias("draw"),
        )

    def _model(self, booster: Booster, ensemble: Ensemble) -> BoostedRegressionModel:
        model = self._copyValues(
            BoostedClassificationModel()
            if booster.classify
            else BoostedRegressionModel()
        )
        model.set(model.ensemble, json.dumps(ensemble, default=np.ndarray.tolist))
        return model
