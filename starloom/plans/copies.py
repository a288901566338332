"""What happens to physical copies: how long they are out, which nobody rents,
and which rentals look open although the copy came back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.columns import require_columns


def rental_states(rental: DataFrame) -> DataFrame:
    """One row per ``rental_id``: ``rental_date`` from its newest row that has
    one, all else from its newest row."""
    require_columns(rental, ["rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "last_update"], "rental")
    dated = F.when(F.col("rental_date").isNotNull(), F.col("last_update"))
    newest = [F.max_by(c, "last_update").alias(c) for c in ("inventory_id", "customer_id", "return_date")]
    return rental.groupBy("rental_id").agg(F.max_by("rental_date", dated).alias("rental_date"), *newest)


def film_utilization(rental: DataFrame, inventory: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Days on which each copy was out from ``start`` to ``end``, both
    included, and their share of the period.

    A copy that isn't back counts as out through ``end``; days covered by
    several rentals count once. Rentals are reduced to one per copy and first
    day before they are put in order, so however often a copy was rented, no
    more rows than the period has days meet in one task.
    """
    first, last = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    days = (dt.date.fromisoformat(str(end)) - dt.date.fromisoformat(str(start))).days + 1
    if days < 1:
        raise ValueError(f"start {start} is after end {end}")
    out = rental_states(rental).select("inventory_id", F.to_date("rental_date").alias("out"), F.to_date("return_date").alias("back"))
    out = out.where(F.col("out").isNotNull() & (F.col("back").isNull() | (F.col("back") >= F.col("out"))))
    out = out.where((F.col("out") <= last) & (F.col("back").isNull() | (F.col("back") >= first)))
    out = out.groupBy("inventory_id", F.greatest("out", first).alias("out")).agg(F.max(F.least(F.coalesce("back", last), last)).alias("back"))
    # Days that no earlier rental covers.
    before = Window.partitionBy("inventory_id").orderBy("out").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("out"), F.date_add(F.max("back").over(before), 1))
    out = out.select("inventory_id", F.greatest(F.datediff("back", fresh) + 1, F.lit(0)).alias("days"))
    out = out.groupBy("inventory_id").agg(F.sum("days").cast("int").alias("rented_days"))
    copies = inventory.select("inventory_id", "film_id", "store_id").join(out, "inventory_id", "left")
    return copies.withColumn("rented_days", F.coalesce("rented_days", F.lit(0))).withColumn("utilization", F.col("rented_days") / F.lit(float(days)))


def inventory_without_rentals(rental: DataFrame, inventory: DataFrame, since: dt.date | str) -> DataFrame:
    """Copies that nobody has rented since a date, with their last rental."""
    last = rental.where(F.col("rental_date").isNotNull()).groupBy("inventory_id").agg(F.max("rental_date").alias("last_rental"))
    copies = inventory.select("inventory_id", "film_id", "store_id").join(last, "inventory_id", "left")
    return copies.where(F.col("last_rental").isNull() | (F.col("last_rental") < F.lit(str(since)).cast("timestamp_ntz")))


def unrecorded_returns(rental: DataFrame) -> DataFrame:
    """Open rentals whose copy was rented again later, and by which rental.

    Rentals are reduced to one per copy and moment before they are put in
    order; the next moment is then looked up for the open ones.
    """
    states = rental_states(rental).where(F.col("rental_date").isNotNull() & F.col("inventory_id").isNotNull())
    moments = states.groupBy("inventory_id", "rental_date").agg(F.min("rental_id").alias("first_id"))
    later = Window.partitionBy("inventory_id").orderBy("rental_date")
    moments = moments.select(
        "inventory_id", "rental_date", F.lead("first_id").over(later).alias("next_rental_id"), F.lead("rental_date").over(later).alias("back_by")
    ).where("back_by IS NOT NULL")
    found = states.where("return_date IS NULL").join(moments, ["inventory_id", "rental_date"])
    return found.select("rental_id", "inventory_id", "customer_id", "rental_date", "next_rental_id", "back_by")


_STATES_SQL = """
SELECT rental_id, arg_max(rental_date, last_update) AS rental_date, arg_max(inventory_id, last_update) AS inventory_id,
       arg_max(customer_id, last_update) AS customer_id, arg_max_null(return_date, last_update) AS return_date
FROM rental GROUP BY rental_id
"""

# Day by day, unlike the job.
FILM_UTILIZATION_SQL = f"""
SELECT i.inventory_id, i.film_id, i.store_id, CAST(count(DISTINCT day) AS INTEGER) AS rented_days, count(DISTINCT day) / 1096 AS utilization
FROM inventory AS i LEFT JOIN (
    SELECT inventory_id, unnest(generate_series(CAST(rental_date AS DATE), least(CAST(return_date AS DATE), DATE '2025-12-31'), INTERVAL 1 DAY)) AS day
    FROM (SELECT * REPLACE (coalesce(return_date, TIMESTAMP '2025-12-31') AS return_date) FROM ({_STATES_SQL}) WHERE rental_date IS NOT NULL)
) AS o ON o.inventory_id = i.inventory_id AND day BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
GROUP BY ALL
"""

INVENTORY_WITHOUT_RENTALS_SQL = """
SELECT inventory_id, film_id, i.store_id, max(rental_date) AS last_rental
FROM inventory AS i LEFT JOIN rental USING (inventory_id)
GROUP BY ALL HAVING coalesce(max(rental_date) < DATE '2025-10-01', true)
"""

UNRECORDED_RETURNS_SQL = f"""
WITH s AS ({_STATES_SQL})
SELECT s.rental_id, s.inventory_id, s.customer_id, s.rental_date, arg_min(n.rental_id, (n.rental_date, n.rental_id)) AS next_rental_id, min(n.rental_date) AS back_by
FROM s JOIN s AS n ON n.inventory_id = s.inventory_id AND n.rental_date > s.rental_date
WHERE s.return_date IS NULL GROUP BY ALL
"""
