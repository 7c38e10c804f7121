"""Broadcast this package's objects to executors that do not have it installed."""

from __future__ import annotations

import pickle
from typing import NamedTuple, TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

Value = TypeVar("Value")


class _PickleByValue(NamedTuple):
    """A cloudpickle wrapper that unpickles as ``value``. A plain broadcast would pickle its class by reference."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a value of bounded size. Each Python worker deserializes it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
