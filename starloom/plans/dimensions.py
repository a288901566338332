"""Entity dimensions: customer, film and store.

Each dimension is its source table with the natural key renamed to
``<entity>_key`` and every other column passed through unchanged and in
order. There is no surrogate key and no history. Facts keep ``<entity>_id``,
so star joins read ``fact.film_id = dim_film.film_key``.

The customer master is exported in versions, so the customer dimension keeps
each customer's newest row; film and store hold one row per key already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.functions.names import full_name
from starloom.operators.columns import rename_key, require_columns
from starloom.operators.dedup import latest_per_key


def current_customers(customer: DataFrame) -> DataFrame:
    """One row per ``customer_id``: its row with the greatest ``last_update``."""
    return latest_per_key(customer, ["customer_id"], "last_update")


def dim_customer(customer: DataFrame, latest_only: bool = True) -> DataFrame:
    """Customer dimension: ``customer_key``, the other customer columns, then
    ``full_name``. Inactive customers are kept.

    With ``latest_only`` (the default) repeated versions of a customer reduce
    to the newest; pass ``False`` for input that is already one row per key.
    """
    require_columns(customer, ["customer_id", "first_name", "last_name"], "customer")
    if "customer_key" in customer.columns:
        raise ValueError("customer already has a customer_key column")
    rows = current_customers(customer) if latest_only else customer
    return rename_key(rows, "customer_id", "customer_key").withColumn("full_name", full_name())


def dim_film(film: DataFrame) -> DataFrame:
    """Film dimension: ``film_id`` renamed ``film_key``, all else unchanged."""
    return rename_key(film, "film_id", "film_key")


def dim_store(store: DataFrame) -> DataFrame:
    """Store dimension: ``store_id`` renamed ``store_key``, all else unchanged."""
    return rename_key(store, "store_id", "store_key")


DIM_CUSTOMER_SQL = """
SELECT customer_id AS customer_key, store_id, first_name, last_name, email, address, active,
       create_date, last_update, concat_ws(' ', first_name, last_name) AS full_name
FROM (SELECT DISTINCT * FROM renter)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1
"""

DIM_FILM_SQL = """
SELECT film_id AS film_key, title, description, release_year, language_id, rental_duration,
       rental_rate, length, replacement_cost, rating, special_features, category, last_update
FROM film
"""

DIM_STORE_SQL = """
SELECT store_id AS store_key, manager_staff_id, address, address2, district, city, postal_code,
       phone, last_update
FROM store
"""
