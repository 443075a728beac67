"""Helpers shared by the job modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabforge.sources.tables import read_table


def load(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, folder, name, columns)


def pair_correlation_sql(table: str, cols: list[str], where: str, names=("col_a", "col_b"), with_n=True) -> str:
    """SQL of pairwise-complete Pearson correlations, one UNION ALL branch per pair."""
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            sxx, syy, sxy = (f"regr_sxx({b}::DOUBLE, {a}::DOUBLE)", f"regr_syy({b}::DOUBLE, {a}::DOUBLE)",
                             f"regr_sxy({b}::DOUBLE, {a}::DOUBLE)")
            n = f"regr_count({b}::DOUBLE, {a}::DOUBLE) AS n, " if with_n else ""
            parts.append(f"SELECT '{a}' AS {names[0]}, '{b}' AS {names[1]}, {n}"
                         f"CASE WHEN {sxx} * {syy} > 0 THEN {sxy} / sqrt({sxx} * {syy}) END AS corr "
                         f"FROM {table} WHERE {where}")
    return "\nUNION ALL\n".join(parts)
