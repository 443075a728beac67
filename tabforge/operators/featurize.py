"""Run a caller's Python featurizer once per distinct text."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructField, StructType

from tabforge.shipping import ship_by_value

ship_by_value(__name__)


def featurize_distinct(df: DataFrame, column: str, featurizer: Callable[[str], tuple], features: str) -> DataFrame:
    """One row per distinct non-null text of ``column``: the text, ``valid`` and the featurizer's columns.

    ``featurizer`` takes a text and returns one value per column of ``features``, a
    schema. If it raises an exception for a text, that row stays, with ``valid`` false
    and null features. Texts are made distinct before Python sees them, so a text costs
    one call however many rows hold it. The featurizer travels to the executors; what
    it imports must be installed there.
    """
    texts = df.select(F.col(column).cast("string").alias(column)).where(F.col(column).isNotNull()).distinct()
    own = df.sparkSession.createDataFrame([], features).schema
    schema = StructType([texts.schema[0], StructField("valid", BooleanType()), *own])
    arrow, nothing = to_arrow_schema(schema), (None,) * len(own)

    def row(text: str) -> tuple:
        try:
            return text, True, *featurizer(text)
        except Exception:
            return text, False, *nothing

    def run(batches):
        for batch in batches:
            rows = [row(text) for text in batch[0].to_pylist()]
            yield pa.record_batch([pa.array(values, field.type) for values, field in zip(zip(*rows), arrow)], schema=arrow) \
                if rows else arrow.empty_table().to_batches(1)[0]

    return texts.mapInArrow(run, schema)
