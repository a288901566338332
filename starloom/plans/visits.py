"""Visits: runs of one customer's rentals at one store, close in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.columns import require_columns


def visits(booked: DataFrame, staff: DataFrame, gap: int) -> DataFrame:
    """Visits in which each rental is booked less than ``gap`` minutes after
    the one before: ``customer_id``, ``store_id`` (the staff member's),
    ``visit_start``, ``visit_end`` and ``rentals``.

    ``booked`` holds one row per rental. Undated rentals and unknown staff are
    left out. Rentals within one stretch of ``gap`` minutes always belong
    together, so they are added up per stretch first, and only stretches are
    put in order. However busy an account is, it has no more of them than the
    calendar does.
    """
    require_columns(booked, ["customer_id", "staff_id", "rental_date"], "booked")
    if gap <= 0:
        raise ValueError("gap must be positive")
    placed = booked.where(F.col("rental_date").isNotNull()).join(staff.select("staff_id", "store_id"), "staff_id")
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "rental_date")
    stretch = F.floor(micros / F.lit(gap * 60_000_000)).alias("stretch")
    start, end = F.min("rental_date").alias("visit_start"), F.max("rental_date").alias("visit_end")
    busy = placed.groupBy("customer_id", "store_id", stretch).agg(start, end, F.count(F.lit(1)).alias("rentals"))

    of_customer = Window.partitionBy("customer_id", "store_id").orderBy("visit_start")
    apart = F.col("visit_start") >= F.lag("visit_end").over(of_customer) + F.expr(f"INTERVAL '{int(gap)}' MINUTE")
    numbered = busy.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("visit", F.sum("new").over(of_customer))
    whole = numbered.groupBy("customer_id", "store_id", "visit").agg(
        F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), F.sum("rentals").alias("rentals")
    )
    return whole.drop("visit")


def _sql() -> str:
    from starloom.plans.facts import BOOKINGS_SQL

    return f"""
WITH placed AS (SELECT customer_id, store_id, rental_id, rental_date FROM ({BOOKINGS_SQL}) JOIN (SELECT staff_id, store_id FROM staff) USING (staff_id) WHERE rental_date IS NOT NULL),
     marked AS (SELECT *, coalesce(rental_date - lag(rental_date) OVER w >= INTERVAL 120 MINUTE, true) AS opens FROM placed
                WINDOW w AS (PARTITION BY customer_id, store_id ORDER BY rental_date, rental_id)),
     numbered AS (SELECT *, count_if(opens) OVER (PARTITION BY customer_id, store_id ORDER BY rental_date, rental_id) AS visit FROM marked)
SELECT customer_id, store_id, min(rental_date) AS visit_start, max(rental_date) AS visit_end, count(*) AS rentals
FROM numbered GROUP BY customer_id, store_id, visit
"""


CUSTOMER_VISITS_SQL = _sql()
