"""Broadcast objects from this package to executors that do not have it installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object. A plain broadcast would pickle its class by reference."""

    def __init__(self, value: object) -> None:
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size. Each worker reuses one copy, including its cached state, across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
