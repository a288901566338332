"""Forecasts of each store's rentals per day.

A forecast is the store's own average, times how the chain's last weeks compare
with its average, times how the weekday does. A single store has too few
rentals a day to learn the last two from; the chain as a whole has enough.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import calendar_date
from starloom.plans.facts import bookings, staff_stores

RECENT_DAYS = 56  # whole weeks


def store_days(rental: DataFrame, staff: DataFrame, store: DataFrame) -> DataFrame:
    """``rentals`` per ``store_id`` and ``day``; days without any have no row.

    Each rental counts once, for the store of its staff member. Rentals without
    a date and those of unknown staff or stores are left out.
    """
    placed = bookings(rental).where("rental_date is not null").join(staff_stores(staff, store), "staff_id")
    return placed.groupBy("store_id", calendar_date("rental_date").alias("day")).agg(F.count(F.lit(1)).alias("rentals"))


def forecast_store_days(counts: DataFrame, store: DataFrame, days: int = 28) -> DataFrame:
    """``expected_rentals`` of every store for each of the ``days`` days after
    the last one in ``counts``. A store without rentals gets 0. Without any
    rentals there is no last day, and no row.

    Pass written ``counts``: they are read several times.
    """
    by_weekday = F.weekday("day").alias("weekday")
    first, last = counts.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return store.select("store_id", F.lit(None).cast("date").alias("day"), F.lit(0.0).alias("expected_rentals")).limit(0)
    length = (last - first).days + 1
    recent_length = min(length, RECENT_DAYS)
    since = last - dt.timedelta(days=recent_length - 1)
    totals = counts.groupBy(by_weekday).agg(F.sum("rentals").alias("all"), F.sum(F.when(F.col("day") >= F.lit(since), F.col("rentals"))).alias("recent")).collect()
    average = sum(r["all"] for r in totals) / length
    level = sum(r["recent"] or 0 for r in totals) / recent_length / average
    seen = [len(range((w - first.weekday()) % 7, length, 7)) for w in range(7)]  # how often each weekday occurred
    found = {r["weekday"]: r["all"] for r in totals}
    # Weekdays that never occurred count as average ones.
    factors = [found.get(w, 0) / seen[w] / average if seen[w] else 1.0 for w in range(7)]
    own = counts.groupBy("store_id").agg((F.sum("rentals") / length * level).alias("level"))
    coming = F.explode(F.array(*[F.lit(last + dt.timedelta(days=i + 1)) for i in range(days)])).alias("day")
    factor = F.get(F.array(*map(F.lit, factors)), F.weekday("day"))
    return store.select("store_id").distinct().join(own, "store_id", "left").select("store_id", "level", coming).select(
        "store_id", "day", F.coalesce(F.col("level") * factor, F.lit(0.0)).alias("expected_rentals")
    )


def forecast_error(counts: DataFrame, store: DataFrame, days: int = 28) -> DataFrame:
    """How well the last ``days`` days are forecast from those before them.

    One row: ``model_error`` and ``average_error``, the mean squared errors of
    the forecast and of each store's plain average, and ``store_days``, the
    number of values compared. Errors are null if there is nothing to learn from.
    """
    first, last = counts.agg(F.min("day"), F.max("day")).first()
    cut = last - dt.timedelta(days=days) if last else None
    known = counts.where(F.col("day") <= F.lit(cut).cast("date"))
    end = known.agg(F.max("day")).first()[0]
    length = (end - first).days + 1 if end else 1
    plain = known.groupBy("store_id").agg((F.sum("rentals") / length).alias("average"))
    # Learning may end before the cut, on days without rentals: forecast until the last day then.
    ahead = (last - end).days if end else days
    guesses = forecast_store_days(known, store, ahead).where(F.col("day") > F.lit(cut).cast("date"))
    compared = guesses.join(counts, ["store_id", "day"], "left").join(plain, "store_id", "left")
    actual = F.coalesce("rentals", F.lit(0))
    return compared.agg(
        F.avg((F.col("expected_rentals") - actual) ** 2).alias("model_error"),
        F.avg((F.coalesce("average", F.lit(0.0)) - actual) ** 2).alias("average_error"),
        F.count(F.lit(1)).alias("store_days"),
    )
