"""Erasing customers from the written star.

A star folder remembers who was erased, in ``erased_customers``. The request
is stored before any table changes, so a run that fails half way is finished
by running it again, and later loads into the folder keep to it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.star import ERASED, STATE, all_fact_from_sources, dim_customer_load, keep_erased
from starloom.plans.reports import fact_rental_wide
from starloom.session import discard_work_folder, ensure_adaptive, new_work_folder, path_exists
from starloom.sinks.parquet import append_parquet, replace_parquet, write_parquet
from starloom.sources.parquet import read_table
from starloom.state import commit_run, new_run_id

log = logging.getLogger("starloom.jobs")

WIDE = "fact_rental_wide"
CUSTOMERS_PER_RANGE = 100_000


def fact_rental_wide_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the wide fact and the customer dimension it is built from.

    The fact is laid out in ranges of customers, so that an erasure rewrites
    the ranges of those customers only.
    """
    ensure_adaptive(spark)
    root = out_dir or new_work_folder(spark, WIDE)
    customers = dim_customer_load(spark, source_dir, root)
    wide = fact_rental_wide(all_fact_from_sources(spark, source_dir), customers, read_table(spark, source_dir, "film"), read_table(spark, source_dir, "store"))
    ranges = F.floor(F.col("customer_id") / CUSTOMERS_PER_RANGE).alias("customer_range")
    rows = write_parquet(wide.select("*", ranges), f"{root}/{WIDE}", mode="overwrite", partition_by=["customer_range"], rebalance=True)
    log.info("%s: wrote %d rows to %s", WIDE, rows, root)
    return spark.read.parquet(f"{root}/{WIDE}").select(*wide.columns)


def erase_customers(spark: SparkSession, root: str, customers: DataFrame) -> int:
    """Blank the personal data of ``customers`` (column ``customer_key``) in the
    customer dimension and the wide fact below ``root``; how many were new.

    Keys that no customer has, nulls and repeats change nothing. Both tables
    are written anew, so that no file of theirs holds an erased value. Should
    the dimension's last write be interrupted, load it again: loads keep to
    the stored requests.
    """
    dim = spark.read.parquet(f"{root}/dim_customer")
    asked = dim.select("customer_key").join(customers.select("customer_key"), "customer_key", "left_semi")
    if path_exists(spark, f"{root}/{ERASED}"):
        asked = asked.join(spark.read.parquet(f"{root}/{ERASED}"), "customer_key", "left_anti")
    new = append_parquet(asked.distinct().withColumn("erased_at", F.current_timestamp()), f"{root}/{ERASED}")
    # The dimension is read while its clean copy is written elsewhere, and only then replaced.
    copy = new_work_folder(spark, "erased_dim_customer")
    replace_parquet(keep_erased(spark, dim, "customer_key", root), copy)
    replace_parquet(spark.read.schema(dim.schema).parquet(copy), f"{root}/dim_customer")
    discard_work_folder(spark, copy)  # customers erased later must not stay in it

    wide = spark.read.parquet(f"{root}/{WIDE}")
    # Ranges that still hold a name of an erased customer, all of them after an interrupted run too.
    keys = spark.read.parquet(f"{root}/{ERASED}").select(F.col("customer_key").alias("customer_id"))
    named = wide.where("full_name != ''").select("customer_range", "customer_id").join(keys, "customer_id", "left_semi")
    touched = [r[0] for r in named.select("customer_range").distinct().collect()]
    if touched:
        rows = keep_erased(spark, wide.where(F.col("customer_range").isin(touched)), "customer_id", root)
        # Only the ranges in question are replaced, each after its new files are complete.
        write_parquet(rows, f"{root}/{WIDE}", mode="overwrite", partition_by=["customer_range"], replace_partitions=True, rebalance=True)
    commit_run(spark, f"{root}/{STATE}", "customer_erasure", new_run_id(), new, f"{len(touched)} ranges of the wide fact rewritten")
    return new


def customer_erasure(spark: SparkSession, source_dir: str, customers: Iterable[int] | None = None, out_dir: str | None = None) -> DataFrame:
    """Erase customers from the written star and return the customer dimension.

    Without ``customers``, those whose account is closed are erased. The two
    tables are loaded first if the folder does not hold them yet.
    """
    ensure_adaptive(spark)
    root = out_dir or new_work_folder(spark, "customer_erasure")
    if not path_exists(spark, f"{root}/{WIDE}/_SUCCESS"):
        fact_rental_wide_load(spark, source_dir, root)
    dim = spark.read.parquet(f"{root}/dim_customer")
    if customers is None:
        wanted = dim.where("active = false")
    else:
        wanted = spark.createDataFrame([(int(c),) for c in customers], "customer_key long")
    log.info("customer_erasure: %d customers erased in %s", erase_customers(spark, root, wanted), root)
    return spark.read.schema(dim.schema).parquet(f"{root}/dim_customer")
