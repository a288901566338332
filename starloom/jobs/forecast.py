"""Forecasting demand, to plan staff."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs.star import STATE
from starloom.plans.forecast import forecast_error, forecast_store_days, store_days
from starloom.session import ensure_adaptive, new_work_folder
from starloom.sinks.parquet import replace_parquet
from starloom.sources.parquet import read_table
from starloom.state import commit_run, new_run_id

log = logging.getLogger("starloom.jobs")


def _store_days(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Rentals per store and day, written once because forecasts read them often."""
    ensure_adaptive(spark)
    counts = store_days(*(read_table(spark, source_dir, name) for name in ("rental", "staff", "store")))
    replace_parquet(counts, f"{root}/store_days")
    return spark.read.schema(counts.schema).parquet(f"{root}/store_days")


def store_demand_forecast(spark: SparkSession, source_dir: str, days: int = 28, out_dir: str | None = None) -> DataFrame:
    """Each store's expected rentals per day for the next four weeks.

    The same forecast is first made for the last four weeks without knowing
    them, and its error is recorded with the run.
    """
    root = out_dir or new_work_folder(spark, "store_demand_forecast")
    counts, store = _store_days(spark, source_dir, root), read_table(spark, source_dir, "store", ["store_id"])
    error = forecast_error(counts, store, days).first().asDict()
    log.info("store_demand_forecast: %s", error)
    forecast = forecast_store_days(counts, store, days)
    rows = replace_parquet(forecast, f"{root}/store_demand_forecast")
    commit_run(spark, f"{root}/{STATE}", "store_demand_forecast", new_run_id(), rows, json.dumps(error))
    return spark.read.schema(forecast.schema).parquet(f"{root}/store_demand_forecast")


def store_demand_forecast_error(spark: SparkSession, source_dir: str, days: int = 28) -> DataFrame:
    """The forecast's error on the last days, next to that of plain averages."""
    root = new_work_folder(spark, "store_demand_forecast_error")
    return forecast_error(_store_days(spark, source_dir, root), read_table(spark, source_dir, "store", ["store_id"]), days)
