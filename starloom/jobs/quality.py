"""Validation and operational-view jobs over the raw exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.star import PAID_SOURCES, fact_rental_paid_load
from starloom.plans import quality, reconciliation
from starloom.session import ensure_adaptive, new_work_folder, shared_root
from starloom.sinks.parquet import write_parquet
from starloom.sources.parquet import read_table

CLEAN, QUARANTINE = "clean", "quarantine"


def _src(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    ensure_adaptive(spark)
    return read_table(spark, source_dir, name)


def write_checked(classified: DataFrame, path: str) -> None:
    """Write classified rows once, partitioned by outcome: valid rows under
    ``outcome=clean``, rejected ones with their reason under
    ``outcome=quarantine``. One pass over the data gives both tables."""
    outcome = F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    write_parquet(classified.withColumn("outcome", outcome), path, mode="overwrite", partition_by=["outcome"])


def payment_quarantine(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify payments: valid when tied to a known rental, else quarantined
    with 'missing_rental_id' or 'unknown_rental'. Copies are stored once."""
    classified = quality.classify_payments(_src(spark, source_dir, "payment"), _src(spark, source_dir, "rental"))
    path = f"{out_dir or new_work_folder(spark, 'payment_check')}/payment_checked"
    write_checked(classified, path)
    return spark.read.parquet(path).select("payment_id", "reason")


def rental_quarantine(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify rentals by the first reason they cannot enter the facts."""
    classified = quality.classify_rentals(
        _src(spark, source_dir, "rental"),
        _src(spark, source_dir, "inventory"),
        _src(spark, source_dir, "renter"),
        _src(spark, source_dir, "staff"),
        _src(spark, source_dir, "store"),
    )
    path = f"{out_dir or new_work_folder(spark, 'rental_check')}/rental_checked"
    write_checked(classified, path)
    return spark.read.parquet(path).select("rental_id", "reason")


def unpaid_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals with no payment at all."""
    return quality.unpaid_rentals(_src(spark, source_dir, "rental"), _src(spark, source_dir, "payment"))


def late_payments(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Payments made more than ``days`` days after their rental was booked."""
    return quality.late_payments(_src(spark, source_dir, "payment"), _src(spark, source_dir, "rental"), days)


def outstanding_rentals(spark: SparkSession, source_dir: str, as_of: dt.date | str = "2026-01-01") -> DataFrame:
    """Rentals still out, with days out as of ``as_of``."""
    return quality.outstanding_rentals(_src(spark, source_dir, "rental"), as_of)


def cross_store_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals of a copy held by another store than the staff member's."""
    return quality.cross_store_rentals(
        _src(spark, source_dir, "rental"),
        _src(spark, source_dir, "inventory"),
        _src(spark, source_dir, "staff"),
        _src(spark, source_dir, "store"),
    )


def rental_latest_version(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the versioned rental export into a current-state table.

    The export is applied as one upsert batch into an empty current-state
    table partitioned by ``rental_id`` ranges (see
    ``starloom.jobs.incremental.upsert_latest_by_range``); applying it again
    changes nothing.
    """
    from starloom.jobs.incremental import current_ranged_table, upsert_latest_by_range

    root = out_dir or new_work_folder(spark, "rental_current")
    rental = _src(spark, source_dir, "rental")
    upsert_latest_by_range(spark, root, rental, "rental_id", "last_update", order_is_unique=True)
    return current_ranged_table(spark, root, rental.schema)


def payment_reconciliation(spark: SparkSession, source_dir: str, fact_dir: str | None = None) -> DataFrame:
    """Per month, how much of the money received reached the paid-rental fact,
    and why the rest did not.

    The fact written in ``fact_dir`` is audited; without one it is loaded first.
    Raises ``ReconciliationError`` if its rows or money differ from what the
    payments say.
    """
    source = {n: _src(spark, source_dir, n) for n in PAID_SOURCES}
    fact = spark.read.parquet(fact_dir) if fact_dir else fact_rental_paid_load(spark, source_dir)
    monthly = reconciliation.by_month(reconciliation.payment_fates(source["payment"], source["rental"], source["inventory"], source["staff"], source["store"]))
    # A few rows for each month, kept for the check and the result.
    shared_root(spark)
    monthly = monthly.checkpoint()
    reconciliation.check_fact(monthly, fact)
    return monthly
