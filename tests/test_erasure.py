"""Erased customers leave no personal data behind, and loads keep it so."""

from pyspark.sql import functions as F

from starloom.jobs import reports, star
from starloom.jobs.erasure import customer_erasure, fact_rental_wide_load
from starloom.plans.erasure import CUSTOMER_ERASURE_SQL
from tests.conftest import duckdb_rows, rows_of

BLANK = (None, None, None, None, "")


def personal(dim):
    return {r.customer_key: (r.first_name, r.last_name, r.email, r.address, r.full_name) for r in dim.collect()}


def test_closed_accounts_are_erased(spark, odd):
    assert rows_of(customer_erasure(spark, odd)) == sorted(duckdb_rows(odd, CUSTOMER_ERASURE_SQL), key=repr)


def test_erasure_lasts(spark, odd, tmp_path):
    root = str(tmp_path)
    wide = rows_of(fact_rental_wide_load(spark, odd, root))
    assert wide == rows_of(reports.fact_rental_wide(spark, odd))
    before = personal(spark.read.parquet(f"{root}/dim_customer"))
    after = personal(customer_erasure(spark, odd, [1, 2, 2, 987_654_321], root))
    assert after == before | {1: BLANK, 2: BLANK}
    read = lambda: spark.read.parquet(f"{root}/fact_rental_wide").drop("customer_range")
    place = read().columns.index("full_name"), read().columns.index("customer_id")
    wanted = sorted((tuple("" if n == place[0] and r[place[1]] in (1, 2) else v for n, v in enumerate(r)) for r in wide), key=repr)
    assert rows_of(read()) == wanted
    # Again, with another customer, and after loading the same exports once more.
    assert personal(customer_erasure(spark, odd, [2, 3], root)) == before | {1: BLANK, 2: BLANK, 3: BLANK}
    assert personal(star.dim_customer_load(spark, odd, root)) == before | {1: BLANK, 2: BLANK, 3: BLANK}
    assert fact_rental_wide_load(spark, odd, root).where(F.col("customer_id").isin(1, 2, 3) & (F.col("full_name") != "")).count() == 0
    assert spark.read.parquet(f"{root}/erased_customers").count() == 3


def test_only_ranges_of_erased_customers_are_rewritten(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr("starloom.jobs.erasure.CUSTOMERS_PER_RANGE", 50)
    root = str(tmp_path)
    fact_rental_wide_load(spark, odd, root)
    files = lambda: {f for f in (tmp_path / "fact_rental_wide").rglob("*.parquet")}
    before = files()
    customer_erasure(spark, odd, [2], root)
    assert {f.parent.name for f in before - files()} == {"customer_range=0"}
    assert len({f.parent.name for f in files()}) > 1
