"""Parquet sinks that return the number of rows written."""

from starloom.sinks.parquet import APPEND, REPLACE, append_parquet, replace_parquet, write_parquet

__all__ = ["APPEND", "REPLACE", "append_parquet", "replace_parquet", "write_parquet"]
