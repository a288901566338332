"""Reports on physical copies over made-up rentals."""

import datetime as dt

import pytest

from starloom.plans.copies import film_utilization, inventory_without_rentals, unrecorded_returns
from tests.conftest import INVENTORY_SCHEMA, RENTAL_SCHEMA

T = dt.datetime


def _rentals(spark, rows):
    """(rental, copy, booked, returned) in days of March 2024; each updated on its id's day."""
    day = lambda d: d and T(2024, 3, d, 18)
    return spark.createDataFrame([(r, day(out), copy, 1, day(back), 1, T(2024, 4, 1) + dt.timedelta(seconds=n)) for n, (r, copy, out, back) in enumerate(rows)], RENTAL_SCHEMA)


@pytest.fixture(scope="module")
def copies(spark):
    return spark.createDataFrame([(i, 7, 3, T(2024, 1, 1)) for i in range(1, 7)], INVENTORY_SCHEMA)


def test_days_out_count_once(spark, copies):
    rentals = _rentals(spark, [
        (1, 1, 2, 6), (2, 1, 5, 9), (3, 1, 6, 7), (4, 1, 20, None), (4, 1, 20, 21),  # overlapping, and returned in a later version
        (5, 2, 28, None),  # still out
        (6, 3, 9, 8), (7, 3, None, 9),  # returned before it left, and undated
        (8, 4, 1, 31), (9, 4, 4, 4), (10, 4, 30, 31),  # one rental inside and one behind another
        (11, 5, 1, 1),  # before the period
    ])
    got = {r.inventory_id: (r.rented_days, r.utilization) for r in film_utilization(rentals, copies, "2024-03-02", "2024-03-31").collect()}
    assert got == {1: (10, 10 / 30), 2: (4, 4 / 30), 3: (0, 0.0), 4: (30, 1.0), 5: (0, 0.0), 6: (0, 0.0)}
    with pytest.raises(ValueError):
        film_utilization(rentals, copies, "2024-03-02", "2024-03-01")


def test_copies_without_rentals_since_midnight(spark, copies):
    rentals = _rentals(spark, [(1, 1, 9, 10), (2, 2, 10, 11), (3, 2, 1, 2), (4, 3, None, 5)])
    got = {r.inventory_id: r.last_rental for r in inventory_without_rentals(rentals, copies, "2024-03-10").collect()}
    assert got == {1: T(2024, 3, 9, 18), 3: None, 4: None, 5: None, 6: None}


def test_open_rental_of_a_copy_that_left_again(spark):
    rentals = _rentals(spark, [(1, 1, 2, None), (2, 1, 2, None), (4, 1, 8, None), (3, 1, 8, 9), (5, 2, 1, None), (6, 2, None, None), (7, 3, 1, 4), (8, 3, 6, 7)])
    got = {(r.rental_id, r.next_rental_id, r.back_by.day) for r in unrecorded_returns(rentals).collect()}
    assert got == {(1, 3, 8), (2, 3, 8)}
