"""Jobs that keep and use the history of customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.jobs.incremental import current_ranged_table, merge_by_range
from starloom.jobs.star import all_fact_from_sources
from starloom.plans import history
from starloom.session import ensure_adaptive, new_work_folder
from starloom.sources.parquet import read_table

CUSTOMERS_PER_RANGE = 1_000_000


def merge_customer_history(spark: SparkSession, root: str, customers: DataFrame, customers_per_range: int = CUSTOMERS_PER_RANGE) -> None:
    """Merge customer-master rows into the history under ``root``.

    Rows may come in any order and repeat: known versions change nothing, and
    late ones take their place. Only the ranges of customers that the batch
    names are written anew.
    """
    merge_by_range(spark, root, history.customer_versions(customers), "customer_key", history.with_validity, customers_per_range)


def read_customer_history(spark: SparkSession, root: str, customer_schema: StructType) -> DataFrame:
    """The history under ``root``, for customer-master rows of that schema."""
    empty = spark.createDataFrame([], customer_schema)
    return current_ranged_table(spark, root, history.with_validity(history.customer_versions(empty)).schema)


def dim_customer_history(spark: SparkSession, source_dir: str, cutoff: dt.datetime | str = "2025-01-01 00:00:00", out_dir: str | None = None) -> DataFrame:
    """Keep the customer history current and return it.

    The customer master is merged in two batches, split at ``cutoff`` on
    ``last_update``. The newer rows come first, so the older ones have to take
    their place behind them.
    """
    ensure_adaptive(spark)
    root = out_dir or new_work_folder(spark, "dim_customer_history")
    renter = read_table(spark, source_dir, "renter")
    early = F.coalesce(F.col("last_update") < F.lit(str(cutoff)).cast("timestamp_ntz"), F.lit(False))
    merge_customer_history(spark, root, renter.where(~early))
    merge_customer_history(spark, root, renter.where(early))
    return read_customer_history(spark, root, renter.schema)


def fact_rental_customer_asof(spark: SparkSession, source_dir: str, history_dir: str | None = None) -> DataFrame:
    """The all-rental fact with each customer's details at booking time.

    ``history_dir`` names a history kept by ``merge_customer_history``; without
    it one is built from the customer master first.
    """
    ensure_adaptive(spark)
    renter = read_table(spark, source_dir, "renter")
    if history_dir is None:
        history_dir = new_work_folder(spark, "dim_customer_history")
        merge_customer_history(spark, history_dir, renter)
    fact = all_fact_from_sources(spark, source_dir).drop("partition_date")
    return history.fact_customer_asof(fact, read_customer_history(spark, history_dir, renter.schema))


def _asof_sql() -> str:
    from starloom.plans.facts import ALL_FACT_SQL

    return f"""
SELECT fact.* EXCLUDE (partition_date), v.last_update AS customer_valid_from, v.active AS customer_active, v.email AS customer_email
FROM ({ALL_FACT_SQL}) AS fact
ASOF LEFT JOIN (SELECT DISTINCT customer_id, last_update, active, email FROM renter) AS v
ON fact.customer_id = v.customer_id AND fact.rental_date >= v.last_update
"""


FACT_CUSTOMER_ASOF_SQL = _asof_sql()
