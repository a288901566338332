"""Blanking the personal data of erased customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.plans.dimensions import DIM_CUSTOMER_SQL

#: What each table tells about a person, and what stands there once erased.
PERSONAL = {"first_name": None, "last_name": None, "email": None, "address": None, "full_name": ""}


def blank_erased(table: DataFrame, key: str, erased: DataFrame) -> DataFrame:
    """``table`` with personal columns blanked where ``key`` is one of the
    ``erased`` customers (unique ``customer_key``); all else is unchanged.

    Pass written keys: a hot customer's rows can only be split where the other
    side is read, not aggregated, in the same stage.
    """
    flags = erased.select(F.col("customer_key").alias("_key"), F.lit(True).alias("_erased"))
    joined = table.join(flags, table[key] == flags["_key"], "left")

    def kept(name: str) -> Column:
        if name not in PERSONAL:
            return table[name]
        blank = F.lit(PERSONAL[name]).cast(table.schema[name].dataType)
        return F.when(F.col("_erased"), blank).otherwise(table[name]).alias(name)

    return joined.select(*map(kept, table.columns))


CUSTOMER_ERASURE_SQL = f"""
SELECT customer_key, store_id, CASE WHEN closed THEN NULL ELSE first_name END AS first_name,
       CASE WHEN closed THEN NULL ELSE last_name END AS last_name, CASE WHEN closed THEN NULL ELSE email END AS email,
       CASE WHEN closed THEN NULL ELSE address END AS address, active, create_date, last_update,
       CASE WHEN closed THEN '' ELSE full_name END AS full_name
FROM (SELECT *, active IS NOT DISTINCT FROM false AS closed FROM ({DIM_CUSTOMER_SQL}))
"""
