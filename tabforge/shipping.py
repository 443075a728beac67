"""Send executor-side helpers to Python workers by value.

Functions handed to ``applyInPandas`` / ``mapInPandas`` are pickled. A
function from an importable module is normally pickled by reference, which
makes every Python worker import this package. Registering the few modules
whose helpers run inside tasks pickles those helpers by value instead, so
executors only need NumPy and pandas, not this package on their path.
"""

from __future__ import annotations

import sys
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def broadcast_by_value(spark: SparkSession, value: Any) -> Broadcast[bytes]:
    """Broadcast objects of this package's classes; tasks read them with ``pickle.loads``."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))
