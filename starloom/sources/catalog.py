"""Catalog sources: tables read by database and table name."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _location(spark: SparkSession, quoted_name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted_name}").collect()
    found = [r["data_type"] for r in rows if r["col_name"] == "Location"]
    return found[0] if found else None


def _bare(path: str) -> str:
    return path.removeprefix("file:").strip("/")


def _same_path(location: str | None, path: str) -> bool:
    return location is not None and _bare(location) == _bare(path)


def source_database(source_dir: str) -> str:
    """The database that holds the tables of one source folder, so that two
    folders can be read in one session."""
    return f"source_{hashlib.md5(source_dir.rstrip('/').encode()).hexdigest()[:12]}"


def register_parquet_table(spark: SparkSession, database: str, table: str, path: str) -> str:
    """Register the Parquet data at ``path`` as ``database.table`` in the
    session catalog, as an external table: the data stays where it is.

    A registration that already points at ``path`` is kept. Any other table of
    that name is left as it is, and an error is raised. Returns the qualified
    name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    if not spark.catalog.tableExists(f"{database}.{table}"):
        spark.catalog.createTable(f"{database}.{table}", path=path, source="parquet")
    elif not _same_path(found := _location(spark, f"{_quote(database)}.{_quote(table)}"), path):
        raise ValueError(f"{database}.{table} already exists and holds {found}, not {path}")
    return f"{database}.{table}"


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a table by its catalog name rather than by path."""
    return spark.read.table(f"{_quote(database)}.{_quote(table)}")
