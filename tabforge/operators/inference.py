"""Score rows with a saved model that someone else trained.

Models are ONNX files, which all common frameworks export. A model's folder holds
``model.onnx`` and ``classes.json``, the ordered class names. The file is read from
shared storage by the driver and sent to the executors; its size does not depend on
the data.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Callable
from functools import wraps

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tabforge.functions.arrays import argmax_index
from tabforge.shipping import ship_by_value
from tabforge.sources.files import read_file, write_file

ship_by_value(__name__)


def save_onnx_model(spark: SparkSession, path: str, model: bytes, classes: list[str]) -> None:
    write_file(spark, posixpath.join(path, "model.onnx"), model)
    write_file(spark, posixpath.join(path, "classes.json"), json.dumps(classes).encode())


def load_onnx_model(spark: SparkSession, path: str) -> tuple[bytes, list[str]]:
    return read_file(spark, posixpath.join(path, "model.onnx")), json.loads(read_file(spark, posixpath.join(path, "classes.json")))


def onnx_scores(model: bytes, prepare: Callable[..., np.ndarray], batch_size: int) -> Callable[..., Column]:
    """A function of columns that gives the model's scores, an array of doubles.

    ``prepare`` turns the columns' values of up to ``batch_size`` rows into the model's
    only input, one entry per row. A worker opens the model once.
    """
    def open_model():
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = options.inter_op_num_threads = 1  # Spark runs a task per core
        session = onnxruntime.InferenceSession(model, options, providers=["CPUExecutionProvider"])
        name = session.get_inputs()[0].name

        @wraps(prepare)  # Spark counts a model's inputs by its parameters
        def scores(*columns):
            return session.run(None, {name: prepare(*columns)})[0].astype(np.float64)
        return scores

    return predict_batch_udf(open_model, return_type=ArrayType(DoubleType()), batch_size=batch_size)


def class_probabilities(scores: Column) -> Column:
    """Exponentials of the scores, divided by their sum; the largest score is taken off first, which changes nothing else."""
    powers = F.transform(scores, lambda s: F.exp(s - F.array_max(scores)))
    return F.transform(powers, lambda p: p / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def class_name(values: Column, classes: list[str]) -> Column:
    """Name of the class with the largest value, the first on a tie."""
    return F.get(F.array(*[F.lit(c) for c in classes]), argmax_index(values))
