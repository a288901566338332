"""Data-quality checks and operational views over the raw exports.

Checks classify every row with a reason instead of silently dropping it, so
a load can write clean rows to one place and rejected rows, with why, to
another. Existence tests are left joins against distinct key sets, which
never multiply rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import calendar_date
from starloom.operators.dedup import latest_per_key
from starloom.operators.joins import flag_known_keys, keys_present
from starloom.plans.facts import bookings, staff_stores

RENTAL_COLUMNS = ["rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id", "last_update"]


def rental_latest_version(rental: DataFrame) -> DataFrame:
    """Current state of each rental: its row with the greatest ``last_update``
    (a rental never has two different rows with the same ``last_update``)."""
    return latest_per_key(rental, ["rental_id"], "last_update", order_is_unique=True)


def unpaid_rentals(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Rentals that no payment names, whatever their lookups."""
    paid = keys_present(payment, "rental_id")
    return bookings(rental).join(paid, "rental_id", "left_anti").select("rental_id", "rental_date", "customer_id")


def late_payments(payment: DataFrame, rental: DataFrame, days: int = 30) -> DataFrame:
    """Payments made more than ``days`` calendar days after their rental's
    booking day."""
    pays = payment.select("payment_id", "rental_id", "payment_date").where(F.col("rental_id").isNotNull())
    booked = bookings(rental).where(F.col("rental_date").isNotNull()).select("rental_id", "rental_date")
    lag = F.datediff(calendar_date("payment_date"), calendar_date("rental_date"))
    return (
        pays.join(booked, "rental_id")
        .select("payment_id", "rental_id", lag.cast("int").alias("days_after"))
        .where(F.col("days_after") > days)
        .dropDuplicates(["payment_id"])
    )


def outstanding_rentals(rental: DataFrame, as_of: dt.date | str = "2026-01-01") -> DataFrame:
    """Rentals whose newest version has no return date, with days out as of
    ``as_of``."""
    as_of_date = F.lit(dt.date.fromisoformat(str(as_of)) if not isinstance(as_of, dt.date) else as_of)
    current = rental_latest_version(rental).where(F.col("return_date").isNull())
    return current.select(
        "rental_id",
        "customer_id",
        "rental_date",
        F.datediff(as_of_date, calendar_date("rental_date")).cast("int").alias("days_out"),
    )


def cross_store_rentals(rental: DataFrame, inventory: DataFrame, staff: DataFrame, store: DataFrame) -> DataFrame:
    """Rentals whose copy is held by another store than the handling staff
    member's (the store the facts report)."""
    copies = inventory.select("inventory_id", F.col("store_id").alias("copy_store_id"))
    staffed = staff_stores(staff, store).withColumnRenamed("store_id", "staff_store_id")
    return (
        bookings(rental)
        .join(copies, "inventory_id")
        .join(staffed, "staff_id")
        .where(F.col("copy_store_id") != F.col("staff_store_id"))
        .select("rental_id", "copy_store_id", "staff_store_id")
    )


def classify_payments(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Every distinct payment with ``reason``: 'missing_rental_id',
    'unknown_rental' or null for a valid payment. Refunds and zero amounts
    are valid."""
    pays = payment.dropDuplicates(["payment_id"])
    # Rows without a rental_id never reach the join: null keys would all hash
    # to one shuffle partition.
    missing = pays.where(F.col("rental_id").isNull()).withColumn("reason", F.lit("missing_rental_id"))
    known = keys_present(rental, "rental_id").withColumn("_known", F.lit(True))
    linked = pays.where(F.col("rental_id").isNotNull()).join(known, "rental_id", "left")
    checked = linked.withColumn("reason", F.when(F.col("_known").isNull(), F.lit("unknown_rental"))).drop("_known")
    return checked.select(*payment.columns, "reason").unionByName(missing.select(*payment.columns, "reason"))


def classify_rentals(
    rental: DataFrame,
    inventory: DataFrame,
    customer: DataFrame,
    staff: DataFrame,
    store: DataFrame,
) -> DataFrame:
    """Every distinct rental with the first reason it cannot enter the facts
    (missing date, unknown copy, customer, staff member or store), or null."""
    b = bookings(rental)
    b = flag_known_keys(b, inventory, "inventory_id", "_copy", rental)
    b = flag_known_keys(b, customer, "customer_id", "_customer", rental)
    staff_map = staff.select("staff_id", F.col("store_id").alias("_staff_store"))
    b = b.join(staff_map, "staff_id", "left")
    stores = keys_present(store, "_staff_store", "store_id").withColumn("_store", F.lit(True))
    b = b.join(stores, "_staff_store", "left")
    reason = (
        F.when(F.col("rental_date").isNull(), F.lit("missing_rental_date"))
        .when(~F.col("_copy"), F.lit("unknown_inventory"))
        .when(~F.col("_customer"), F.lit("unknown_customer"))
        .when(F.col("_staff_store").isNull(), F.lit("unknown_staff"))
        .when(F.col("_store").isNull(), F.lit("unknown_store"))
    )
    return b.select("rental_id", "rental_date", "inventory_id", "customer_id", "staff_id", reason.alias("reason"))


UNPAID_RENTALS_SQL = """
WITH r AS (SELECT rental_id, rental_date, customer_id FROM rental
           QUALIFY row_number() OVER (PARTITION BY rental_id
                                      ORDER BY rental_date IS NOT NULL DESC, last_update DESC) = 1)
SELECT rental_id, rental_date, customer_id FROM r
WHERE rental_id NOT IN (SELECT rental_id FROM payment WHERE rental_id IS NOT NULL)
"""

RENTAL_LATEST_VERSION_SQL = """
SELECT DISTINCT * FROM rental
QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
"""

OUTSTANDING_RENTALS_SQL = """
WITH cur AS (SELECT * FROM rental QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT rental_id, customer_id, rental_date,
       CAST(date_diff('day', CAST(rental_date AS DATE), DATE '2026-01-01') AS INTEGER) AS days_out
FROM cur WHERE return_date IS NULL
"""

LATE_PAYMENTS_SQL = """
WITH r AS (SELECT rental_id, rental_date FROM rental
           QUALIFY row_number() OVER (PARTITION BY rental_id
                                      ORDER BY rental_date IS NOT NULL DESC, last_update DESC) = 1),
     p AS (SELECT DISTINCT payment_id, rental_id, payment_date FROM payment)
SELECT p.payment_id, p.rental_id,
       CAST(date_diff('day', CAST(r.rental_date AS DATE), CAST(p.payment_date AS DATE)) AS INTEGER) AS days_after
FROM p JOIN r ON r.rental_id = p.rental_id
WHERE r.rental_date IS NOT NULL
  AND date_diff('day', CAST(r.rental_date AS DATE), CAST(p.payment_date AS DATE)) > 30
"""

CROSS_STORE_RENTALS_SQL = """
WITH r AS (SELECT DISTINCT rental_id, inventory_id, staff_id FROM rental)
SELECT r.rental_id, i.store_id AS copy_store_id, st.store_id AS staff_store_id
FROM r
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN staff st ON st.staff_id = r.staff_id
JOIN store s ON s.store_id = st.store_id
WHERE i.store_id <> st.store_id
"""

PAYMENT_QUARANTINE_SQL = """
WITH p AS (SELECT DISTINCT payment_id, rental_id FROM payment)
SELECT p.payment_id,
       CASE WHEN p.rental_id IS NULL THEN 'missing_rental_id'
            WHEN p.rental_id NOT IN (SELECT rental_id FROM rental) THEN 'unknown_rental' END AS reason
FROM p
"""

RENTAL_QUARANTINE_SQL = """
WITH r AS (SELECT rental_id, rental_date, inventory_id, customer_id, staff_id FROM rental
           QUALIFY row_number() OVER (PARTITION BY rental_id
                                      ORDER BY rental_date IS NOT NULL DESC, last_update DESC) = 1)
SELECT r.rental_id,
       CASE WHEN r.rental_date IS NULL THEN 'missing_rental_date'
            WHEN r.inventory_id NOT IN (SELECT inventory_id FROM inventory) THEN 'unknown_inventory'
            WHEN r.customer_id NOT IN (SELECT customer_id FROM renter) THEN 'unknown_customer'
            WHEN st.staff_id IS NULL THEN 'unknown_staff'
            WHEN st.store_id NOT IN (SELECT store_id FROM store) THEN 'unknown_store' END AS reason
FROM r LEFT JOIN staff st ON st.staff_id = r.staff_id
"""
