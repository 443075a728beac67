"""Load the project's Parquet tables by name from a folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; selecting ``columns`` prunes the scan."""
    df = spark.read.parquet(table_path(folder, name))
    if columns is not None:
        df = df.select(*[F.col(f"`{c}`") for c in columns])
    return df


def _statuses(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, list(fs.listStatus(where))


def folder_state(spark: SparkSession, folder: str) -> list[tuple]:
    """Name, time of change, size and number of files of each table in ``folder``.

    Differs once a table was replaced, changed or appended to.
    """
    fs, found = _statuses(spark, folder)
    sizes = [fs.getContentSummary(s.getPath()) for s in found]
    return sorted((s.getPath().getName(), s.getModificationTime(), c.getLength(), c.getFileCount())
                  for s, c in zip(found, sizes))


def oldest_file(spark: SparkSession, path: str) -> tuple:
    """Time of change, name and size of the first written file of a table.

    Stays the same while files are added and differs once the table is replaced.
    """
    files = [s for s in _statuses(spark, path)[1] if s.isFile() and not s.getPath().getName().startswith(("_", "."))]
    return min((s.getModificationTime(), s.getPath().getName(), s.getLen()) for s in files)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is a folder of part files rather than one file."""
    found = _statuses(spark, path)[1]
    return len(found) != 1 or found[0].getPath().getName() != posixpath.basename(path)
