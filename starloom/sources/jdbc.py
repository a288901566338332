"""Relational sources over JDBC.

Reads are parallel: a table is split into ``num_partitions`` ranges of a
numeric column, each read by its own task. The bounds only decide where the
ranges split; rows below the lower or above the upper bound are still read
by the first and last range. Filters on the result are pushed into each
range's ``WHERE`` clause by Spark.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 1,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a whole table (or a parenthesized subquery with an alias).

    With ``partition_column`` and ``num_partitions > 1`` the read is split
    into ranges; when ``bounds`` is not given, the column's minimum and
    maximum are fetched from the database first, in one small query.
    Timestamps without a zone are read as ``timestamp_ntz``.
    """
    options = {"url": url, "dbtable": table, "preferTimestampNTZ": "true", **dict(properties or {})}
    if partition_column and num_partitions > 1:
        if bounds is None:
            bounds = _column_bounds(spark, url, table, partition_column, options)
        lo, hi = bounds
        options.update(
            partitionColumn=partition_column,
            lowerBound=str(lo),
            upperBound=str(max(hi, lo + 1)),
            numPartitions=str(num_partitions),
        )
    return spark.read.format("jdbc").options(**options).load()


def read_jdbc_query(
    spark: SparkSession,
    url: str,
    query: str,
    *,
    alias: str = "q",
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Have the database evaluate ``query`` and read its result.

    The statement is wrapped as a derived table, so Spark can still push
    filters and column pruning on top of it.
    """
    return read_jdbc_table(spark, url, derived_table(query, alias), properties=properties)


def derived_table(query: str, alias: str) -> str:
    """A statement as a table that another statement can select from."""
    return f"({query.strip().rstrip(';')}) {alias}"


def bounds_query(table: str, column: str) -> str:
    """The smallest and largest value of a column, as a derived table.
    ``table`` is a name, or a derived table with its alias."""
    return derived_table(f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}", "bounds")


def _column_bounds(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    options: Mapping[str, str],
) -> tuple[int, int]:
    row = spark.read.format("jdbc").options(**{**options, "dbtable": bounds_query(table, column)}).load().first()
    if row is None or row["lo"] is None:
        return (0, 1)
    return (int(row["lo"]), int(row["hi"]))
