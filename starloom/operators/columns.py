"""Column-level operators: checks, projections, renames and stamps.

Spark's own ``withColumnRenamed`` silently ignores a missing column and can
create a duplicate name; the functions here refuse both, because a star join
on a key that was never renamed fails much later and far from the cause.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """A table lacks a column that a builder needs."""


def require_columns(df: DataFrame, columns: Iterable[str], table: str = "input") -> None:
    """Raise ``MissingColumnsError`` unless every column is present.

    Checks the analyzed schema only; no data is read.
    """
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks column(s) {missing}; it has {df.columns}")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place, keeping their positions.

    Renaming a column to itself is allowed and changes nothing. A missing
    source column or a target that already exists raises ``ValueError``.
    """
    present = list(df.columns)
    for old, new in mapping.items():
        if old not in present:
            raise MissingColumnsError(f"cannot rename {old!r}: no such column in {present}")
        if new != old and new in present:
            raise ValueError(f"cannot rename {old!r} to {new!r}: {new!r} already exists")
    targets = [mapping.get(c, c) for c in present]
    if len(set(targets)) != len(targets):
        raise ValueError(f"renaming {dict(mapping)} would repeat a column name")
    real = {old: new for old, new in mapping.items() if old != new}
    return df.withColumnsRenamed(real) if real else df


def rename_key(df: DataFrame, source: str, target: str) -> DataFrame:
    """Rename a natural key column, such as ``film_id`` to ``film_key``."""
    return rename_columns(df, {source: target})


def project(df: DataFrame, columns: Iterable[str | Column]) -> DataFrame:
    """Pick and order columns; ``Column`` items may carry an alias.

    Named columns are checked first so a typo fails with the table's columns
    in the message.
    """
    cols = list(columns)
    require_columns(df, [c for c in cols if isinstance(c, str)])
    return df.select(*cols)


def derive(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Append computed columns, in the given order, after the existing ones."""
    clash = [c for c in columns if c in df.columns]
    if clash:
        raise ValueError(f"derived column(s) {clash} already exist")
    return df.withColumns(dict(columns))


def with_literal(df: DataFrame, name: str, value: object) -> DataFrame:
    """Stamp every row with a constant, such as a partition label."""
    return derive(df, {name: F.lit(value)})
