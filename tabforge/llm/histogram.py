"""Counts by hashed number, summed over a whole table on the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tabforge.shipping import ship_by_value

ship_by_value(__name__)

#: Numbers that travel together.
BLOCK = 1 << 14


def _packed(counts: np.ndarray) -> bytes:
    """Whole numbers with their bytes sorted by place, so that small ones shrink to little."""
    return pa.compress(np.ascontiguousarray(counts.astype("<u8").view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    places = np.frombuffer(pa.decompress(data, 8 * BLOCK, "zstd", asbytes=True), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(places.T).view("<u8").ravel()


def summed_counts(rows: DataFrame, tally: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """The sum of the arrays of ``size`` counts that ``tally`` makes of each task's rows.

    The result has a fixed size, however many rows there are. ``size`` is a
    multiple of ``BLOCK``. Small partitions are read by one task together, two
    tasks a core, as every task sends its own counts.
    """
    rows = rows.coalesce(2 * rows.sparkSession.sparkContext.defaultParallelism)

    def run(batches):
        for i, block in enumerate(tally(batches).reshape(-1, BLOCK)):
            if block.any():
                yield pa.record_batch([pa.array([i], pa.int32()), pa.array([_packed(block)])], names=["block", "n"])

    def add(table):
        total = np.zeros(BLOCK, np.uint64)
        for n in table["n"]:
            total += _unpacked(n.as_py())
        return pa.table({"block": table["block"][:1], "n": pa.array([_packed(total)])})

    schema = "block int, n binary"
    out = np.zeros((size // BLOCK, BLOCK), np.float32)
    for block, n in rows.mapInArrow(run, schema).groupBy("block").applyInArrow(add, schema).toLocalIterator():
        out[block] = _unpacked(n)
    return out.ravel()
