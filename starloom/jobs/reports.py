"""Report jobs: build the facts from the source tables and summarize them.

Each report is one Spark plan from the source scans to the summary; the
facts are not materialized first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.star import all_fact_from_sources, dim_customer_load, paid_fact_from_sources
from starloom.plans import reports
from starloom.plans.dimensions import dim_customer, dim_film, dim_store
from starloom.session import ensure_adaptive
from starloom.sources.parquet import read_table


def _src(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    ensure_adaptive(spark)
    return read_table(spark, source_dir, name)


def revenue_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid revenue and payments per store and month of rental."""
    return reports.revenue_by_store_month(paid_fact_from_sources(spark, source_dir),
                                          dim_store(_src(spark, source_dir, "store")))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals, paid rentals and revenue per film category."""
    return reports.revenue_by_category(all_fact_from_sources(spark, source_dir),
                                       dim_film(_src(spark, source_dir, "film")))


def revenue_by_calendar_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid revenue on weekend and holiday days compared with other days."""
    ensure_adaptive(spark)
    return reports.revenue_by_calendar_flags(paid_fact_from_sources(spark, source_dir))


def top_films_by_store(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The most rented films of each store."""
    return reports.top_films_by_store(all_fact_from_sources(spark, source_dir), _src(spark, source_dir, "film"), k)


def customer_rental_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals, money paid and first and last rental per customer."""
    return reports.customer_rental_summary(all_fact_from_sources(spark, source_dir),
                                           dim_customer(_src(spark, source_dir, "renter")))


def daily_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals, paid rentals and revenue per booking day."""
    ensure_adaptive(spark)
    return reports.daily_rentals(all_fact_from_sources(spark, source_dir))


def distinct_customers_by_store_month_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct renting customers per store and month."""
    ensure_adaptive(spark)
    return reports.distinct_customers_by_store_month_approx(all_fact_from_sources(spark, source_dir))


def payment_amount_quantiles_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of payment amount per store."""
    ensure_adaptive(spark)
    return reports.payment_amount_quantiles_by_store(paid_fact_from_sources(spark, source_dir))


def fact_rental_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """The all-rental fact denormalized with customer, film, store and calendar attributes."""
    return reports.fact_rental_wide(
        all_fact_from_sources(spark, source_dir),
        dim_customer_load(spark, source_dir),
        _src(spark, source_dir, "film"),
        _src(spark, source_dir, "store"),
    )


def revenue_by_staff_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals, paid rentals and revenue per staff member and month."""
    return reports.revenue_by_staff_month(
        _src(spark, source_dir, "rental"),
        _src(spark, source_dir, "payment"),
        _src(spark, source_dir, "staff"),
        _src(spark, source_dir, "store"),
    )


def lapsed_customers(spark: SparkSession, source_dir: str, as_of: str = "2026-01-01", days: int = 90) -> DataFrame:
    """Customers whose last rental is more than ``days`` days before ``as_of``."""
    return reports.lapsed_customers(all_fact_from_sources(spark, source_dir),
                                    dim_customer(_src(spark, source_dir, "renter")), as_of, days)
