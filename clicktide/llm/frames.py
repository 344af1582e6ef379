"""Shared helpers for corpus operators."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.operators.joins import split_by_keys
from clicktide.storage.workspace import materialize


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2**52


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size to the executors, including its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Unpickles as the wrapped object. A plain broadcast would pickle its class by reference."""

    def __init__(self, model: object) -> None:
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


def select_texts_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for the documents in the single-column DataFrame ``ids``."""
    distinct_ids = materialize(ids.toDF("doc_id").distinct())
    texts, _ = split_by_keys(docs.select("doc_id", "text"), distinct_ids)
    return texts
