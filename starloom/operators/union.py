"""Stacking tables by column name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Stack tables, matching columns by name and keeping duplicates.

    The result has the first table's columns in order, then columns that only
    later tables have; a column a row's table lacks is null. Shared columns
    must have compatible types.
    """
    if not frames:
        raise ValueError("union_by_name needs at least one table")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
