"""Reading the corpus tables and sending fitted models to tasks."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def broadcast_model(spark: SparkSession, model: Any) -> Callable[[], Any]:
    """Broadcast an object of this package with its code; the result gives a task its own copy.

    Only for models whose size does not depend on the corpus.
    """
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: pickle.loads(packed.value)
