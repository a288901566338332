"""Customers as they were: one row per version with its period of validity.

A version holds from its ``last_update`` up to, but not including, that of the
customer's next version. Periods are worked out from all versions of a
customer together, so a version that arrives late takes its place between its
neighbours and closes the earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.columns import require_columns
from starloom.operators.dedup import one_row_per_key
from starloom.plans.dimensions import dim_customer

ASOF_COLUMNS = ["customer_valid_from", "customer_active", "customer_email"]


def customer_versions(customer: DataFrame) -> DataFrame:
    """The customer dimension's columns for every exported row."""
    return dim_customer(customer, latest_only=False)


def with_validity(versions: DataFrame) -> DataFrame:
    """Each version once, with ``valid_from``, ``valid_to`` (null for the
    newest) and ``is_current``. Repeated rows are removed while they are
    grouped, so a customer exported many times reaches the window as a few rows.
    """
    require_columns(versions, ["customer_key", "last_update"], "versions")
    newer = F.lead("last_update").over(Window.partitionBy("customer_key").orderBy("last_update"))
    dated = one_row_per_key(versions, ["customer_key", "last_update"]).withColumns({"valid_from": F.col("last_update"), "valid_to": newer})
    return dated.withColumn("is_current", F.col("valid_to").isNull())


def fact_customer_asof(fact: DataFrame, history: DataFrame) -> DataFrame:
    """The fact's rows with the customer's details at ``rental_date``.

    Periods of a customer don't overlap, so each row meets one version at most
    and none is repeated. Rows without a ``rental_date``, or booked before the
    customer's first version, keep null details. Read ``history`` from storage:
    Spark can then split the rentals of a hot customer among tasks.
    """
    version = history.select(
        F.col("customer_key").alias("_customer"), F.col("valid_from").alias("customer_valid_from"), F.col("valid_to").alias("_to"),
        F.col("active").alias("customer_active"), F.col("email").alias("customer_email"),
    )
    booked = F.col("rental_date")
    valid = (booked >= F.col("customer_valid_from")) & (F.col("_to").isNull() | (booked < F.col("_to")))
    return fact.join(version, (F.col("customer_id") == F.col("_customer")) & valid, "left").select(*fact.columns, *ASOF_COLUMNS)


CUSTOMER_HISTORY_SQL = """
SELECT customer_id AS customer_key, * EXCLUDE (customer_id), concat_ws(' ', first_name, last_name) AS full_name,
       last_update AS valid_from, lead(last_update) OVER later AS valid_to, lead(last_update) OVER later IS NULL AS is_current
FROM (SELECT DISTINCT * FROM renter)
WINDOW later AS (PARTITION BY customer_id ORDER BY last_update)
"""
