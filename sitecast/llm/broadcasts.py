"""Broadcast this library's objects to executors that may not have it installed."""

from __future__ import annotations

import pickle

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class CloudpickleBroadcast:
    """A `value` deserialised once per Python worker. A plain broadcast would pickle its classes only by reference."""

    def __init__(self, spark: SparkSession, value: object):
        self.value = value
        self._broadcast = spark.sparkContext.broadcast(_CloudpickleWrapper(value))

    def __reduce__(self) -> tuple:
        """Pickle as the underlying broadcast variable, so tasks receive it directly."""
        return self._broadcast.__reduce__()


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
