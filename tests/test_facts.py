"""Fact and dimension rules on small rows built for each case."""

import datetime as dt
from decimal import Decimal

import pytest

from starloom.plans.calendar import dim_date
from starloom.plans.dimensions import dim_customer, dim_film, dim_store
from starloom.plans.facts import bookings, fact_rental_all, fact_rental_paid, rental_enrich
from tests.conftest import (
    INVENTORY_SCHEMA,
    PAYMENT_SCHEMA,
    RENTAL_SCHEMA,
    RENTER_SCHEMA,
    STAFF_SCHEMA,
    STORE_SCHEMA,
    rows_of,
)

T = dt.datetime
D1, D2, D3 = T(2024, 3, 1, 10), T(2024, 3, 2, 11), T(2024, 3, 3, 23, 59, 59)


@pytest.fixture(scope="module")
def sources(spark):
    rental = spark.createDataFrame(
        [
            (1, D1, 100, 7, None, 1, T(2024, 3, 1, 10, 1)),     # paid twice (two payments)
            (1, D1, 100, 7, D2, 1, T(2024, 3, 2, 12)),          # its returned version
            (2, D2, 100, 7, None, 1, T(2024, 3, 2, 11, 1)),     # unpaid
            (2, D2, 100, 7, None, 1, T(2024, 3, 2, 11, 1)),     # re-delivered copy
            (3, D2, 101, 99, None, 2, T(2024, 3, 2, 11, 2)),    # unknown customer, copy of unknown film
            (4, D3, 555, 7, None, 1, T(2024, 3, 3, 23, 59)),    # unknown copy
            (5, D3, 100, 7, None, 9999, T(2024, 3, 3, 23, 59)), # unknown staff
            (6, D3, 100, 7, None, 3, T(2024, 3, 3, 23, 59)),    # staff of a store that does not exist
            (7, None, 100, 8, None, 1, T(2024, 3, 4)),          # no booking date
        ],
        RENTAL_SCHEMA,
    )
    payment = spark.createDataFrame(
        [
            (10, 7, 1, 1, Decimal("2.99"), D1, D1),
            (11, 7, 1, 1, Decimal("2.99"), D2, D2),   # a second, identical-looking payment
            (11, 7, 1, 1, Decimal("2.99"), D2, D2),   # exact copy of payment 11
            (12, 99, 2, 3, Decimal("-1.00"), D2, D2), # refund on a rental of an unknown customer
            (13, 7, 1, None, Decimal("5.00"), D2, D2),# account fee, no rental
            (14, 7, 1, 4, Decimal("1.00"), D3, D3),
            (15, 7, 1, 5, Decimal("1.00"), D3, D3),
            (16, 7, 1, 6, Decimal("1.00"), D3, D3),
            (17, 8, 1, 7, Decimal("3.00"), D3, D3),
            (18, 7, 1, 404, Decimal("9.00"), D3, D3), # unknown rental
        ],
        PAYMENT_SCHEMA,
    )
    inventory = spark.createDataFrame([(100, 50, 2, D1), (101, 51, 1, D1)], INVENTORY_SCHEMA)
    film = spark.createDataFrame([(50, "MATRIX", "Sci-Fi")], "film_id bigint, title string, category string")
    renter = spark.createDataFrame(
        [
            (7, 1, "A", None, "a@x", "street 1", True, D1, D1),
            (7, 1, "A", None, "A@X", "street 1", False, D1, D2),  # newer version of customer 7
            (8, 1, None, None, None, "street 2", True, D1, D1),
        ],
        RENTER_SCHEMA,
    )
    staff = spark.createDataFrame([(1, 1), (2, 1), (3, 41)], STAFF_SCHEMA)
    store = spark.createDataFrame([(1, "Miami"), (2, "Orlando")], STORE_SCHEMA)
    return dict(rental=rental, payment=payment, inventory=inventory, film=film, renter=renter, staff=staff, store=store)


def _paid(s):
    return fact_rental_paid(s["rental"], s["payment"], s["inventory"], s["staff"], s["store"])


def _all(s):
    return fact_rental_all(s["rental"], s["payment"], s["inventory"], s["film"], s["renter"], s["staff"], s["store"])


def test_paid_fact_rows(sources):
    got = rows_of(_paid(sources))
    assert got == sorted(
        [
            (Decimal("2.99"), D1, 20240301, 7, 50, 1, "static"),
            (Decimal("2.99"), D1, 20240301, 7, 50, 1, "static"),
            (Decimal("-1.00"), D2, 20240302, 99, 51, 1, "static"),
            (Decimal("3.00"), None, None, 8, 50, 1, "static"),
        ],
        key=repr,
    )


def test_all_fact_rows(sources):
    got = rows_of(_all(sources).select("rental_id", "amount", "store_id", "date_id"))
    assert got == sorted(
        [
            (1, Decimal("2.99"), 1, 20240301),
            (1, Decimal("2.99"), 1, 20240301),
            (2, None, 1, 20240302),
            (7, Decimal("3.00"), 1, None),
        ],
        key=repr,
    )


def test_store_is_the_staff_members(sources):
    stores = {r["store_id"] for r in _all(sources).collect()}
    assert stores == {1}  # copy 100 belongs to store 2, but staff 1 works in store 1


def test_repeated_customer_versions_do_not_multiply_rows(sources):
    assert _all(sources).where("rental_id = 2").count() == 1


def test_bookings_prefer_a_dated_version(spark):
    rental = spark.createDataFrame(
        [(1, D1, 100, 7, None, 1, T(2024, 1, 1)), (1, None, 100, 7, D2, 1, T(2024, 1, 5))], RENTAL_SCHEMA
    )
    assert rows_of(bookings(rental).select("rental_date")) == [(D1,)]


def test_rental_enrich_keeps_every_row_and_column(spark):
    df = spark.createDataFrame(
        [(31, "2023-12-31", "late"), (31, "2023-12-31", "late"), (32, "2024-02-29", None), (33, None, "undated")],
        "rental_id bigint, rental_date string, note string",
    )
    out = rental_enrich(df)
    assert out.columns == ["rental_id", "rental_date", "note", "date_id", "partition_date"]
    assert rows_of(out.select("rental_id", "note", "date_id").orderBy("rental_id")) == [
        (31, "late", 20231231), (31, "late", 20231231), (32, None, 20240229), (33, "undated", None)
    ]


def test_dim_customer_keeps_inactive_and_latest(sources):
    dim = dim_customer(sources["renter"])
    assert dim.columns[0] == "customer_key" and dim.columns[-1] == "full_name"
    got = {r["customer_key"]: (r["active"], r["email"], r["full_name"]) for r in dim.collect()}
    assert got == {7: (False, "A@X", "A"), 8: (True, None, "")}


def test_dimensions_rename_the_key_and_keep_the_rest(spark):
    customers = spark.createDataFrame(
        [(5, "Ana", None, True), (6, None, "Okafor", False), (6, None, "Okafor", False)],
        "customer_id bigint, first_name string, last_name string, active boolean",
    )
    dim = dim_customer(customers, latest_only=False)
    assert dim.columns == ["customer_key", "first_name", "last_name", "active", "full_name"]
    assert dim.count() == 3 and dim.where("active").count() == 1
    films = spark.createDataFrame([(70, "Dust", None), (71, None, 95)], "film_id bigint, title string, length bigint")
    assert dim_film(films).columns == ["film_key", "title", "length"]
    assert sorted(rows_of(dim_film(films)), key=lambda r: r[0]) == [(70, "Dust", None), (71, None, 95)]
    stores = spark.createDataFrame([(4, "Quay 9"), (5, None)], "store_id bigint, address string")
    assert dim_store(stores).columns == ["store_key", "address"]
    assert sorted(rows_of(dim_store(stores)), key=lambda r: r[0]) == [(4, "Quay 9"), (5, None)]


def test_dim_date_of_an_empty_or_undated_fact(spark):
    empty = spark.createDataFrame([], "rental_date timestamp_ntz")
    undated = spark.createDataFrame([(None,)], "rental_date timestamp_ntz")
    for fact in (empty, undated):
        dim = dim_date(fact)
        assert dim.count() == 0
        assert dim.columns == ["rental_date", "date_id", "day", "month", "year", "day_of_week",
                               "week_of_year", "quarter", "is_weekend", "is_holiday"]


def test_missing_required_column_fails_before_running(spark, sources):
    from starloom.operators import MissingColumnsError

    with pytest.raises(MissingColumnsError):
        fact_rental_paid(sources["rental"].drop("staff_id"), sources["payment"], sources["inventory"],
                         sources["staff"], sources["store"])
