"""Parquet sources.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files; Spark reads both the same way).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.operators.columns import require_columns


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read one source table; with ``columns``, check and project them so the
    scan's ``ReadSchema`` holds only what is used."""
    df = spark.read.parquet(table_path(source_dir, name))
    if columns is not None:
        cols = list(columns)
        require_columns(df, cols, name)
        df = df.select(*cols)
    return df


def read_tables(spark: SparkSession, source_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several source tables by name; a missing table fails here."""
    return {name: read_table(spark, source_dir, name) for name in names}


def scan_parquet_tree(spark: SparkSession, folder: str, schema: StructType | None = None) -> DataFrame:
    """Every Parquet file under ``folder`` at any depth, as one table.

    Files whose names do not end in ``.parquet`` are ignored, schemas that
    differ between files are merged (a column absent from a file reads as
    null), and folder names do not become columns. The listing and the read
    are distributed: no file is opened on the Spark driver.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(folder)
