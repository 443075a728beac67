"""Array expressions: one-hot vectors, argmax decoding, channel pooling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_hot(index: Column, size: Column | int) -> Column:
    """Length-``size`` integer array with 1 at ``index`` (0-based)."""
    size = F.lit(size) if isinstance(size, int) else size
    return F.transform(F.sequence(F.lit(0), size - 1),
                       lambda i: F.when(i == index, 1).otherwise(0))


def argmax_index(values: Column) -> Column:
    """0-based position of the first largest element."""
    return F.array_position(values, F.array_max(values)).cast("int") - 1


def channel_means(values: Column, positions: int, channels: int) -> Column:
    """Mean per channel of a channel-last feature map stored flat.

    Element ``p * channels + c`` holds position ``p``, channel ``c``.
    """
    return F.transform(
        F.sequence(F.lit(0), F.lit(channels - 1)),
        lambda c: F.aggregate(
            F.sequence(F.lit(0), F.lit(positions - 1)), F.lit(0.0).cast("double"),
            lambda acc, p: acc + F.element_at(values, p * channels + c + 1).cast("double"),
        ) / F.lit(float(positions)),
    )
