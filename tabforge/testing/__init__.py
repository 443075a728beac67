"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""
