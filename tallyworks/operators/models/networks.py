"""A multilayer perceptron classifier with early stopping on validation loss."""

from pyspark.ml import Model
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasValidationIndicatorCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.models.metrics import MIN_PROBABILITY

STEPS_PER_VALIDATION = 10
# Stop training when the last PATIENCE evaluations reduce validation loss by less than the fraction LEAST_IMPROVEMENT.
PATIENCE, LEAST_IMPROVEMENT = 2, 0.003


class EarlyStoppingNetwork(MultilayerPerceptronClassifier, HasValidationIndicatorCol):
    """A multilayer perceptron that stops early to prevent overfitting, since MLlib does not regularise its weights.

    The fitted model has the weights with the lowest validation loss. Its ``stopping`` attribute holds their iteration
    count and whether the loss had plateaued. Without a validation column, the solver runs to its tolerance.
    """

    def _transfer_params_to_java(self) -> None:
        for param, value in self.extractParamMap().items():
            if param != self.validationIndicatorCol:
                self._java_obj.set(self._make_java_param_pair(param, value))

    def _fit(self, dataset: DataFrame) -> Model:
        if not self.isSet(self.validationIndicatorCol):
            return super()._fit(dataset)
        is_validation = F.col(self.getValidationIndicatorCol())
        estimator = self.copy()
        history = []
        label_probability = vector_to_array(F.col(self.getProbabilityCol()))[
            F.col(self.getLabelCol()).cast("int")
        ]
        log_loss = F.avg(-F.log(F.greatest(label_probability, F.lit(MIN_PROBABILITY))))
        for start_step in range(0, self.getMaxIter(), STEPS_PER_VALIDATION):
            estimator.setMaxIter(
                min(STEPS_PER_VALIDATION, self.getMaxIter() - start_step)
            )
            model = MultilayerPerceptronClassifier._fit(
                estimator, dataset.filter(~is_validation)
            )
            total_steps = start_step + model.summary().totalIterations
            drop_training_summary(model, dataset)
            history.append(
                (
                    model.transform(dataset.filter(is_validation))
                    .agg(log_loss)
                    .first()[0],
                    start_step,
                    total_steps,
                    model,
                )
            )
            plateaued = (
                len(history) > PATIENCE
                and min(history)[0]
                >= (1 - LEAST_IMPROVEMENT) * min(history[:-PATIENCE])[0]
            )
            if plateaued:
                break
            estimator.setInitialWeights(model.weights)
        *_, total_steps, model = min(history)
        model.stopping = total_steps, plateaued
        return model


def drop_training_summary(model: Model, train_df: DataFrame) -> Model:
    """Drop the training summary. It references the session, which cannot be serialised after observing a metric."""
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(train_df.sparkSession._jvm.scala.Option.empty())
    return model
