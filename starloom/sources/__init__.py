"""Table sources: Parquet files and folders, the session catalog, JDBC."""

from starloom.sources.catalog import read_catalog_table, register_parquet_table, source_database
from starloom.sources.jdbc import read_jdbc_query, read_jdbc_table
from starloom.sources.parquet import read_table, read_tables, scan_parquet_tree, table_path

__all__ = [
    "read_catalog_table",
    "read_jdbc_query",
    "read_jdbc_table",
    "read_table",
    "read_tables",
    "register_parquet_table",
    "scan_parquet_tree",
    "source_database",
    "table_path",
]
