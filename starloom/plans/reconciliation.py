"""Where the money went: received payments against the paid-rental fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.dedup import one_row_per_key
from starloom.plans.facts import bookings

MONEY = "decimal(18,2)"


class ReconciliationError(ValueError):
    """The written fact doesn't hold the money that should have reached it."""


def payment_fates(payment: DataFrame, rental: DataFrame, inventory: DataFrame, staff: DataFrame, store: DataFrame) -> DataFrame:
    """Each payment once, with ``month``, ``amount`` and ``status``: 'loaded',
    or the first reason why it can't reach the paid-rental fact.

    Payments that name no rental never enter a join, where they would all meet
    in one task.
    """
    paid = one_row_per_key(payment.select("payment_id", "rental_id", "amount", F.trunc(F.to_date("payment_date"), "month").alias("month")), ["payment_id"])
    desks = staff.select("staff_id", F.col("store_id").alias("desk")).join(store.select(F.col("store_id").alias("desk"), F.lit(True).alias("has_store")), "desk", "left")
    booked = bookings(rental).select("rental_id", "inventory_id", "staff_id", F.lit(True).alias("booked"))
    linked = (
        paid.where("rental_id IS NOT NULL").join(booked, "rental_id", "left")
        .join(inventory.select("inventory_id", F.lit(True).alias("has_copy")), "inventory_id", "left")
        .join(desks.select("staff_id", F.lit(True).alias("has_staff"), "has_store"), "staff_id", "left")
    )
    status = (
        F.when(F.col("booked").isNull(), "unknown_rental").when(F.col("has_copy").isNull(), "unknown_inventory")
        .when(F.col("has_staff").isNull(), "unknown_staff").when(F.col("has_store").isNull(), "unknown_store").otherwise("loaded")
    )
    lost = paid.where("rental_id IS NULL").select("month", "amount", F.lit("missing_rental_id").alias("status"))
    return linked.select("month", "amount", status.alias("status")).unionByName(lost)


def by_month(fates: DataFrame) -> DataFrame:
    """Payments and money per month and status."""
    return fates.groupBy("month", "status").agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(MONEY).alias("amount"))


def check_fact(monthly: DataFrame, fact: DataFrame) -> None:
    """Raise ``ReconciliationError`` unless the paid fact holds exactly the
    payments and the money that ``by_month`` reports as loaded."""
    due = monthly.where("status = 'loaded'").agg(F.coalesce(F.sum("payments"), F.lit(0)).alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("a"))
    held = fact.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("a"))
    (payments, money), (rows, amount) = due.first(), held.first()
    if (payments, money) != (rows, amount):
        raise ReconciliationError(f"{payments} payments of {money} should be in the paid fact, which holds {rows} rows of {amount}")


PAYMENT_RECONCILIATION_SQL = """
WITH newest AS (SELECT rental_id, arg_max(inventory_id, (rental_date IS NOT NULL, last_update)) AS copy, arg_max(staff_id, (rental_date IS NOT NULL, last_update)) AS clerk FROM rental GROUP BY 1),
     once AS (SELECT DISTINCT payment_id, rental_id, amount, payment_date FROM payment)
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month,
       CASE WHEN rental_id IS NULL THEN 'missing_rental_id'
            WHEN rental_id NOT IN (SELECT rental_id FROM newest) THEN 'unknown_rental'
            WHEN copy NOT IN (SELECT inventory_id FROM inventory) THEN 'unknown_inventory'
            WHEN clerk NOT IN (SELECT staff_id FROM staff) THEN 'unknown_staff'
            WHEN clerk NOT IN (SELECT staff_id FROM staff SEMI JOIN store USING (store_id)) THEN 'unknown_store'
            ELSE 'loaded' END AS status,
       count(*) AS payments, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
FROM once LEFT JOIN newest USING (rental_id)
GROUP BY 1, 2
"""
