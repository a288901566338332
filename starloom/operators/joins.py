"""Join building blocks for star-schema facts.

All joins are single-column equi-joins; null keys never match. None carries
a broadcast hint: Spark broadcasts a side only when its estimated size is
under ``spark.sql.autoBroadcastJoinThreshold`` and, with adaptive execution,
re-checks the measured size at run time; otherwise it falls back to a
shuffled sort-merge join, where adaptive skew handling splits partitions of
hot keys (such as a walk-in customer account) across several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.columns import require_columns


def keys_present(lookup: DataFrame, key: str, lookup_key: str | None = None) -> DataFrame:
    """The distinct non-null keys of a lookup table, as a one-column frame
    named ``key``.

    Used for existence checks: a semi join against it never multiplies rows,
    even when the lookup repeats a key (several versions of a customer).
    """
    source = lookup_key or key
    require_columns(lookup, [source])
    keys = lookup.select(source).where(lookup[source].isNotNull())
    if source != key:
        keys = keys.withColumnRenamed(source, key)
    return keys.distinct()


def join_existing(df: DataFrame, lookup: DataFrame, key: str, lookup_key: str | None = None) -> DataFrame:
    """Keep the rows of ``df`` whose ``key`` occurs in ``lookup``.

    A left semi join: no lookup column is taken and no row is multiplied, even
    where the lookup repeats a key. Both sides come straight from a shuffle,
    so Spark can split the partition of a hot key among several tasks.
    """
    source = lookup_key or key
    require_columns(df, [key])
    require_columns(lookup, [source])
    keys = lookup.select(lookup[source].alias(key)).where(F.col(key).isNotNull())
    return df.join(keys, on=key, how="left_semi")


def flag_known_keys(df: DataFrame, lookup: DataFrame, key: str, flag: str, candidates: DataFrame | None = None) -> DataFrame:
    """Add a boolean ``flag``: whether the row's ``key`` occurs in ``lookup``
    (false for a null key).

    Only the unknown keys are joined: those of ``candidates`` (a table that
    holds every key ``df`` can have; ``df`` itself by default) that ``lookup``
    lacks. They are usually few, in which case adaptive execution broadcasts
    them once it has measured them, and a hot key stays where it is.
    """
    require_columns(df, [key])
    unknown = keys_present(candidates if candidates is not None else df, key).join(keys_present(lookup, key), key, "left_anti")
    flagged = df.join(unknown.withColumn("_unknown", F.lit(True)), key, "left")
    return flagged.withColumn(flag, F.col(key).isNotNull() & F.col("_unknown").isNull()).drop("_unknown")


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    columns: list[str],
    how: str = "inner",
) -> DataFrame:
    """Attach ``columns`` of a lookup table that is unique on ``key``.

    ``how="inner"`` drops rows whose key is unknown; ``how="left"`` keeps them
    with null attributes. The lookup must hold one row per key, or matching
    rows are repeated.
    """
    require_columns(df, [key])
    require_columns(lookup, [key, *columns], "lookup")
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported lookup join {how!r}")
    return df.join(lookup.select(key, *columns), on=key, how=how)
