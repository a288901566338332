"""Jobs about physical copies, over the source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starloom.plans import copies
from starloom.session import ensure_adaptive
from starloom.sources.parquet import read_table


def film_utilization(spark: SparkSession, source_dir: str, start: dt.date | str = "2023-01-01", end: dt.date | str = "2025-12-31") -> DataFrame:
    """Share of days each copy spends rented, to decide what to buy, move or sell."""
    ensure_adaptive(spark)
    return copies.film_utilization(read_table(spark, source_dir, "rental"), read_table(spark, source_dir, "inventory"), start, end)


def inventory_without_rentals(spark: SparkSession, source_dir: str, since: dt.date | str = "2025-10-01") -> DataFrame:
    """Copies never rented since a date, to find stock to sell or move."""
    ensure_adaptive(spark)
    return copies.inventory_without_rentals(read_table(spark, source_dir, "rental"), read_table(spark, source_dir, "inventory"), since)


def unrecorded_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals marked as out although their copy was rented again since."""
    ensure_adaptive(spark)
    return copies.unrecorded_returns(read_table(spark, source_dir, "rental"))
