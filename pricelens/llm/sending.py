"""Objects that every executor needs once: models, indexes and vocabularies."""

from __future__ import annotations

from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def send(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object together with the code of its class."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def received(sent: Broadcast) -> Any:
    """The object, unpacked once per Python worker and shared by its later tasks."""
    if not hasattr(sent, "unpacked"):
        sent.unpacked = cloudpickle.loads(sent.value)
    return sent.unpacked


def received_once(sent: Broadcast) -> Any:
    """The object without keeping it, for one of many that don't fit in memory together."""
    value = cloudpickle.loads(sent.value)
    sent.__dict__.pop("_value", None)
    return value
