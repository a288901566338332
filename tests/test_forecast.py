"""Demand forecasts, on the given tables and on made-up rentals."""

import datetime as dt
import json

import pytest

from starloom.jobs.forecast import store_demand_forecast, store_demand_forecast_error
from starloom.plans.forecast import forecast_error, forecast_store_days
from starloom.state import committed_runs
from tests.conftest import data_root

DAYS = "store_id long, day date, rentals long"


def test_every_store_and_day_has_a_forecast(spark, odd, tmp_path):
    rows = store_demand_forecast(spark, odd, out_dir=str(tmp_path)).collect()
    stores = {r.store_id for r in spark.read.parquet(f"{odd}/store.parquet").collect()}
    last = spark.read.parquet(f"{tmp_path}/store_days").agg({"day": "max"}).first()[0]
    assert sorted((r.store_id, r.day) for r in rows) == sorted((s, last + dt.timedelta(days=i)) for s in stores for i in range(1, 29))
    assert all(r.expected_rentals >= 0 for r in rows)
    assert json.loads(committed_runs(spark, f"{tmp_path}/_state").first()["detail"])["store_days"] == 28 * len(stores)


def test_forecast_beats_plain_averages(spark):
    error = store_demand_forecast_error(spark, f"{data_root()}/sf0.1").first()
    assert error.model_error < error.average_error


def test_levels_and_weekdays_are_learned(spark):
    """Made-up weeks: store 1 rents 10 a day and 30 on Sundays, store 2 half of it, store 3 nothing."""
    monday = dt.date(2024, 1, 1)
    days = [monday + dt.timedelta(days=i) for i in range(70)]
    rows = [(s, d, (30 if d.weekday() == 6 else 10) // s) for d in days for s in (1, 2)]
    counts, store = spark.createDataFrame(rows, DAYS), spark.createDataFrame([(1,), (2,), (3,)], "store_id long")
    got = {(r.store_id, r.day): r.expected_rentals for r in forecast_store_days(counts, store, 7).collect()}
    nxt = [days[-1] + dt.timedelta(days=i) for i in range(1, 8)]
    assert got == pytest.approx({(s, d): 0 if s == 3 else (30 if d.weekday() == 6 else 10) / s for d in nxt for s in (1, 2, 3)})
    error = forecast_error(counts, store, 28).first()
    assert error.model_error == pytest.approx(0) and error.average_error > 10 and error.store_days == 84


@pytest.mark.parametrize("rows", [[], [(1, dt.date(2024, 5, 1), 4)]])
def test_little_or_no_history(spark, rows):
    counts, store = spark.createDataFrame(rows, DAYS), spark.createDataFrame([(1,), (2,)], "store_id long")
    got = forecast_store_days(counts, store, 2).collect()
    assert len(got) == (4 if rows else 0) and all(r.expected_rentals == (4 if (r.store_id, r.day.weekday()) == (1, 2) else r.expected_rentals) for r in got)
    assert forecast_error(counts, store).first().model_error is None
