"""Column selection, dropping, renaming and row filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.numeric import nonfinite_to_null

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                 T.FloatType, T.DoubleType, T.DecimalType)


def q(name: str) -> Column:
    """A column by name, quoted so spaces, dots and brackets are safe."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_of_type(df: DataFrame, kind: str, exclude: tuple = ()) -> list[str]:
    """Names of ``numeric`` or ``string`` columns, in table order."""
    want = NUMERIC_TYPES if kind == "numeric" else (T.StringType,)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, want) and f.name not in exclude]


def select_columns(df: DataFrame, names: list[str] | None = None, dtype: str | None = None,
                   start: int | None = None) -> DataFrame:
    """Columns by name, by type (``numeric``/``string``) or from a position on."""
    if names is not None:
        cols = names
    elif dtype is not None:
        cols = columns_of_type(df, dtype)
    else:
        cols = df.columns[start or 0:]
    return df.select(*[q(c) for c in cols])


def drop_columns(df: DataFrame, names: list[str], strict: bool = True) -> DataFrame:
    """Drop columns, failing on a name the table does not have when ``strict``."""
    missing = [n for n in names if n not in df.columns]
    if strict and missing:
        raise KeyError(f"columns not found: {missing}")
    return df.drop(*[n for n in names if n in df.columns])


def rename_columns(df: DataFrame, mapping: dict[str, str] | list[str]) -> DataFrame:
    """Rename by mapping, or by position with a full list of new names."""
    if isinstance(mapping, dict):
        return df.withColumnsRenamed(mapping)
    return df.toDF(*mapping)


def nonfinite_columns_to_null(df: DataFrame, cols: list[str], sentinels: tuple = ()) -> DataFrame:
    """NaN, infinities and sentinels become null in every listed column, in one projection."""
    return df.withColumns({c: nonfinite_to_null(q(c), sentinels) for c in cols})


def filter_outliers(df: DataFrame, keep: Column, scope: Column | None = None) -> DataFrame:
    """Keep rows where ``keep`` is true; a null test drops the row.

    With ``scope``, only rows where ``scope`` is true are tested and the rest
    are kept (for example: filter training rows, keep every test row).
    """
    test = F.coalesce(keep, F.lit(False))
    if scope is not None:
        test = ~F.coalesce(scope, F.lit(False)) | test
    return df.where(test)


def as_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    """Integer codes to their decimal text, so they are treated as categories."""
    return df.withColumns({c: q(c).cast("string") for c in cols})
