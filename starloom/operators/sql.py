"""Running a SQL statement over a map of names to DataFrames."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_over_tables(spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``statement`` with its ``{name}`` placeholders bound to DataFrames.

    Binding goes through Spark's parameterized ``spark.sql(statement,
    **tables)``, so nothing is left registered in the session catalog and
    two calls cannot see each other's tables. A placeholder that the map does
    not bind is an error before anything runs.
    """
    names = {field for _, field, _, _ in string.Formatter().parse(statement) if field}
    missing = sorted(names - set(tables))
    if missing:
        raise ValueError(f"statement names unbound table(s) {missing}; bound: {sorted(tables)}")
    return spark.sql(statement, **tables)
