"""The two rental fact tables.

``fact_rental_paid``: one row per rental and payment pair. The rental's copy,
staff member and that staff member's store must be known; the customer may
be unknown. Unpaid rentals are absent.

``fact_rental_all``: every rental whose copy, film, customer, staff member
and store are known, with one row per payment or, when it has none, one row
with null payment columns.

In both, ``store_id`` is the store of the staff member who handled the
rental, not the store holding the copy; ``date_id`` is the ``yyyyMMdd`` key
of the rental date, never of the payment date; several payments of one
rental give several rows.

Plan shape. Exports repeat rows (re-deliveries, and a second version of a
rental once it is returned), so rentals are reduced to one row per
``rental_id`` first; that aggregate hash-partitions them on ``rental_id``,
and payments are joined next on the same key so the rental side is not
shuffled again. Payment copies are removed after that join, on
``(rental_id, payment_id)``: the join already groups every copy of a payment
into one partition, so this de-duplication needs no shuffle of its own.
Lookups follow. Staff and store are reduced to a staff-to-store map before
meeting the rentals, and films are checked against copies rather than
rentals, so the large side joins each lookup key once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.operators.columns import require_columns
from starloom.operators.joins import join_existing

# Rental columns that every exported version of a rental shares.
BOOKING_COLUMNS = ["rental_id", "rental_date", "inventory_id", "customer_id", "staff_id"]
PAYMENT_COLUMNS = ["payment_id", "rental_id", "amount", "payment_date"]

PAID_FACT_COLUMNS = ["amount", "rental_date", "date_id", "customer_id", "film_id", "store_id", "partition_date"]
ALL_FACT_COLUMNS = [
    "rental_id",
    "rental_date",
    "date_id",
    "customer_id",
    "film_id",
    "store_id",
    "amount",
    "payment_date",
    "partition_date",
]

STATIC_PARTITION = "static"


def bookings(rental: DataFrame) -> DataFrame:
    """One row per ``rental_id`` with its booking columns.

    Versions of a rental share these columns, except that a bad export can
    lose the ``rental_date`` of one version; each column is taken from the
    newest version that has a ``rental_date``, or from the newest version
    when none has. Without ``last_update`` any dated version is taken.

    Every value is a ``max_by`` over fixed-width columns, so Spark runs a
    hash aggregate with map-side combine (no sort), and the result is
    hash-partitioned on ``rental_id``.
    """
    require_columns(rental, BOOKING_COLUMNS, "rental")
    dated = F.col("rental_date").isNotNull()
    if "last_update" in rental.columns:
        newest = F.col("last_update")
        newest_dated = F.when(dated, F.col("last_update"))
    else:
        newest = F.lit(0)
        newest_dated = F.when(dated, F.lit(1))
    values = [
        F.coalesce(F.max_by(c, newest_dated), F.max_by(c, newest)).alias(c) if c != "rental_date"
        else F.max_by(c, newest_dated).alias(c)
        for c in BOOKING_COLUMNS[1:]
    ]
    return rental.groupBy("rental_id").agg(*values)


def linked_payments(payment: DataFrame) -> DataFrame:
    """Payment rows that name a rental, projected to the fact's columns.

    Copies are not removed here; ``attach_payments`` removes them after the
    join, where it costs no shuffle.
    """
    require_columns(payment, PAYMENT_COLUMNS, "payment")
    return payment.select(*PAYMENT_COLUMNS).where(F.col("rental_id").isNotNull())


def attach_payments(rentals: DataFrame, payment: DataFrame, how: str) -> DataFrame:
    """Join payments to rentals that are unique on ``rental_id``.

    ``how="inner"`` keeps paid rentals only; ``how="left"`` keeps unpaid ones
    with null ``payment_id``, ``amount`` and ``payment_date``. Exact payment
    copies count once.
    """
    joined = rentals.join(linked_payments(payment), on="rental_id", how=how)
    return joined.dropDuplicates(["rental_id", "payment_id"])


def staff_stores(staff: DataFrame, store: DataFrame) -> DataFrame:
    """``staff_id`` to ``store_id`` for staff members whose store exists."""
    require_columns(staff, ["staff_id", "store_id"], "staff")
    require_columns(store, ["store_id"], "store")
    return join_existing(staff.select("staff_id", "store_id"), store, "store_id")


def copy_films(inventory: DataFrame, film: DataFrame | None = None) -> DataFrame:
    """``inventory_id`` to ``film_id``; with ``film``, only copies of known films."""
    require_columns(inventory, ["inventory_id", "film_id"], "inventory")
    copies = inventory.select("inventory_id", "film_id")
    if film is not None:
        require_columns(film, ["film_id"], "film")
        copies = join_existing(copies, film, "film_id")
    return copies


def _partition_value(partition: str | Column) -> Column:
    return F.lit(partition) if isinstance(partition, str) else partition


def fact_rental_paid(
    rental: DataFrame,
    payment: DataFrame,
    inventory: DataFrame,
    staff: DataFrame,
    store: DataFrame,
    partition: str | Column = STATIC_PARTITION,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The paid-rental fact: columns ``PAID_FACT_COLUMNS``.

    ``partition`` fills ``partition_date``: a literal label (default
    'static') or any column expression over the output, such as the month of
    ``rental_date``, so written data can be pruned by it. ``carry`` names
    further columns of the rental or payment to keep.
    """
    paid = attach_payments(bookings(rental), payment, "inner")
    located = paid.join(copy_films(inventory), "inventory_id").join(staff_stores(staff, store), "staff_id")
    out = located.select(
        "amount",
        "rental_date",
        date_key("rental_date").alias("date_id"),
        "customer_id",
        "film_id",
        "store_id",
        *carry,
    )
    return out.withColumn("partition_date", _partition_value(partition))


def fact_rental_all(
    rental: DataFrame,
    payment: DataFrame,
    inventory: DataFrame,
    film: DataFrame,
    customer: DataFrame,
    staff: DataFrame,
    store: DataFrame,
    partition: str | Column = STATIC_PARTITION,
) -> DataFrame:
    """The all-rental fact: columns ``ALL_FACT_COLUMNS``.

    ``customer`` is the customer master (one or more rows per
    ``customer_id``); like ``film`` and ``store`` it only filters, so
    repeated customer rows never multiply fact rows. The walk-in account
    holds a large share of all rentals; where the customer table is too large
    to broadcast, Spark splits that account's partition.
    """
    require_columns(customer, ["customer_id"], "customer")
    with_payments = attach_payments(bookings(rental), payment, "left")
    located = with_payments.join(copy_films(inventory, film), "inventory_id")
    known_customer = join_existing(located, customer, "customer_id")
    staffed = known_customer.join(staff_stores(staff, store), "staff_id")
    out = staffed.select(
        "rental_id",
        "rental_date",
        date_key("rental_date").alias("date_id"),
        "customer_id",
        "film_id",
        "store_id",
        "amount",
        "payment_date",
    )
    return out.withColumn("partition_date", _partition_value(partition))


def rental_enrich(rental: DataFrame, partition: str | Column = STATIC_PARTITION) -> DataFrame:
    """Every rental row, unchanged and in order, plus ``date_id`` and
    ``partition_date``. No join, filter or de-duplication, so the row count
    is the input's."""
    require_columns(rental, ["rental_date"], "rental")
    return rental.withColumns(
        {"date_id": date_key("rental_date"), "partition_date": _partition_value(partition)}
    )


# The all-rental fact as one SQL statement over named tables (``{name}``
# placeholders), for callers that keep their transformations in SQL.
# Payments meet the rentals first, on the key that both are grouped by; the
# small lookups come after. ``customer`` may repeat a customer.
ALL_RENTALS_STATEMENT = """
WITH copy AS (
    SELECT inventory_id, film_id FROM {inventory} WHERE film_id IN (SELECT film_id FROM {film})
),
desk AS (
    SELECT staff_id, store_id FROM {staff} WHERE store_id IN (SELECT store_id FROM {store})
),
booked AS (
    SELECT * FROM {rental} LEFT JOIN (SELECT rental_id, amount, payment_date FROM {payment}) USING (rental_id)
)
SELECT rental_id, rental_date, CAST(date_format(rental_date, 'yyyyMMdd') AS INT) AS date_id,
       customer_id, film_id, store_id, amount, payment_date
FROM booked JOIN copy USING (inventory_id) JOIN desk USING (staff_id)
LEFT SEMI JOIN {customer} AS known USING (customer_id)
"""

# DuckDB statements over the raw source tables that state each fact's rows.
# One row per rental: the newest version with a rental_date, else the newest.
BOOKINGS_SQL = """
SELECT rental_id, rental_date, inventory_id, customer_id, staff_id FROM rental
QUALIFY row_number() OVER (PARTITION BY rental_id
                           ORDER BY rental_date IS NOT NULL DESC, last_update DESC) = 1
"""

# Those rentals with the film of their copy, the store of their staff member and their date key.
PLACED_SQL = f"""
SELECT *, CAST(year(rental_date) * 10000 + month(rental_date) * 100 + day(rental_date) AS INTEGER) AS date_id
FROM ({BOOKINGS_SQL})
NATURAL JOIN (SELECT inventory_id, film_id FROM inventory)
NATURAL JOIN (SELECT staff_id, store_id FROM staff WHERE store_id IN (SELECT store_id FROM store))
"""

# Money by rental, each payment once.
RECEIPTS_SQL = "SELECT DISTINCT payment_id, rental_id, amount, payment_date FROM payment"

PAID_FACT_SQL = f"""
SELECT amount, rental_date, date_id, customer_id, film_id, store_id, 'static' AS partition_date
FROM ({RECEIPTS_SQL}) JOIN ({PLACED_SQL}) USING (rental_id)
"""

ALL_FACT_SQL = f"""
SELECT rental_id, rental_date, date_id, customer_id, film_id, store_id, amount, payment_date, 'static' AS partition_date
FROM ({PLACED_SQL}) LEFT JOIN ({RECEIPTS_SQL}) USING (rental_id)
WHERE customer_id IN (SELECT customer_id FROM renter) AND film_id IN (SELECT film_id FROM film)
"""

RENTAL_ENRICH_SQL = """
SELECT *, CAST(strftime(rental_date, '%Y%m%d') AS INTEGER) AS date_id, 'static' AS partition_date
FROM rental
"""
