"""Customer versions: batches in any order, periods, and details as of a booking."""

import datetime as dt
import random

from pyspark.sql import functions as F

from starloom.jobs.history import merge_customer_history, read_customer_history
from starloom.plans.dimensions import dim_customer
from starloom.plans.history import customer_versions, fact_customer_asof, with_validity
from tests.conftest import RENTER_SCHEMA, rows_of

T = dt.datetime


def _version(customer, day, email="a@x", active=True):
    """A made-up customer row, last changed on a day of January 2024."""
    return (customer, 1, "Ann", "Lee", email, "1 Road", active, T(2023, 1, 1), T(2024, 1, day))


def test_batches_in_any_order_give_the_same_history(spark, odd, tmp_path):
    renter = spark.read.parquet(f"{odd}/renter.parquet")
    wanted = rows_of(with_validity(customer_versions(renter)))
    shuffled = [renter.where(F.pmod(F.xxhash64("last_update", "email"), F.lit(3)) == part) for part in (2, 0, 1)]
    root = str(tmp_path)
    for batch in (*shuffled, shuffled[0], renter):
        merge_customer_history(spark, root, batch, customers_per_range=100)
    history = read_customer_history(spark, root, renter.schema)
    assert rows_of(history) == wanted
    current = history.where("is_current").drop("valid_from", "valid_to", "is_current")
    assert rows_of(current) == rows_of(dim_customer(renter))
    assert current.count() == current.select("customer_key").distinct().count()


def test_late_version_takes_its_place(spark, tmp_path):
    root = str(tmp_path)
    for days in ((20, 5), (10,), (10, 20)):
        merge_customer_history(spark, root, spark.createDataFrame([_version(1, d) for d in days], RENTER_SCHEMA))
    history = read_customer_history(spark, root, spark.createDataFrame([], RENTER_SCHEMA).schema)
    periods = [(r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in history.orderBy("valid_from").collect()]
    assert periods == [(5, 10, False), (10, 20, False), (20, None, True)]


def test_batch_leaves_other_ranges_alone(spark, tmp_path):
    root, schema = str(tmp_path), spark.createDataFrame([], RENTER_SCHEMA).schema
    merge_customer_history(spark, root, spark.createDataFrame([_version(i, 5) for i in range(30)], RENTER_SCHEMA), customers_per_range=10)
    before = set(read_customer_history(spark, root, schema).inputFiles())
    merge_customer_history(spark, root, spark.createDataFrame([_version(12, 6)], RENTER_SCHEMA), customers_per_range=10)
    after = set(read_customer_history(spark, root, schema).inputFiles())
    assert {f for f in before if "key_range=1/" not in f} == {f for f in after if "key_range=1/" not in f} and before != after


def test_details_as_of_the_booking_equal_a_plain_lookup(spark):
    rng = random.Random(4)
    versions = [_version(c, day, email=f"{c}-{day}", active=day % 2 == 0) for c in range(1, 8) for day in rng.sample(range(2, 28), rng.randint(1, 5))]
    # Customer 1 holds most rentals; some begin exactly with a version, some have no date or an unknown customer.
    fact = [(i, rng.choice((1, 1, 1, *range(9))), rng.choice((None, T(2024, 1, rng.randint(1, 28)), T(2024, 1, rng.randint(1, 28), 12)))) for i in range(400)]
    history = with_validity(customer_versions(spark.createDataFrame(versions + versions[:5], RENTER_SCHEMA)))
    got = fact_customer_asof(spark.createDataFrame(fact, "rental_id long, customer_id long, rental_date timestamp_ntz"), history)
    wanted = []
    for rental, customer, booked in fact:
        valid = [v for v in versions if v[0] == customer and booked and v[-1] <= booked]
        best = max(valid, key=lambda v: v[-1], default=None)
        wanted.append((rental, customer, booked, *((best[-1], best[6], best[4]) if best else (None,) * 3)))
    assert rows_of(got) == sorted(wanted, key=repr)
