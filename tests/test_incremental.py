"""Incremental loads: growing tables, reruns, retries and upsert order."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.jobs import incremental, io, star
from starloom.plans.dimensions import dim_customer
from starloom.state import read_mark
from tests.conftest import rows_of


def _fresh():
    return tempfile.mkdtemp(prefix="starloom-test-")


def _copy_tables(spark, src, dst, rental_filter=None, names=("rental", "payment", "inventory", "staff", "store")):
    for name in names:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if name == "rental" and rental_filter is not None:
            df = df.where(rental_filter)
        df.write.mode("append").parquet(f"{dst}/{name}.parquet")


def test_id_mark_load_survives_growth_reruns_and_retries(spark, sf0001):
    src = _fresh()
    _copy_tables(spark, sf0001, src, F.col("rental_id") <= 800)
    root = _fresh()
    assert incremental.load_paid_fact_batch(spark, src, root) > 0
    assert read_mark(spark, f"{root}/_state", "rental_id") is not None
    # No new rows: nothing written, mark kept.
    assert incremental.load_paid_fact_batch(spark, src, root) is None
    # The table grows; a new rental of an existing customer arrives with it.
    spark.read.parquet(f"{sf0001}/rental.parquet").where("rental_id > 800").write.mode("append").parquet(
        f"{src}/rental.parquet"
    )
    mark_before = read_mark(spark, f"{root}/_state", "rental_id")
    incremental.load_paid_fact_batch(spark, src, root)
    # Simulate a failure after the write but before the mark: restore the old mark and run again.
    from starloom.state import store_mark

    store_mark(spark, f"{root}/_state", "rental_id", mark_before, "retry")
    incremental.load_paid_fact_batch(spark, src, root)
    got = rows_of(incremental.read_paid_fact(spark, root))
    full = rows_of(star.paid_fact_from_sources(spark, sf0001))
    assert got == full


def test_load_incremental_reads_only_new_rows(spark, sf0001):
    root = _fresh()
    first = io.load_incremental(spark, sf0001, out_dir=root)
    assert first.count() == spark.read.parquet(f"{sf0001}/rental.parquet").count()
    assert io.load_incremental(spark, sf0001, out_dir=root).count() == 0
    rental = spark.read.parquet(f"{sf0001}/rental.parquet")
    from_mark = io.load_incremental(spark, sf0001, lo=500, out_dir=_fresh())
    assert rows_of(from_mark) == rows_of(rental.where("rental_id > 500"))


def test_all_fact_incremental_equals_full_build(spark, sf0001):
    root = _fresh()
    got = rows_of(incremental.fact_rental_all_incremental_load(spark, sf0001, out_dir=root))
    assert got == rows_of(star.all_fact_from_sources(spark, sf0001).drop())


def test_late_payment_replaces_the_unpaid_row(spark):
    # Made-up rows: one rental, paid in a later export.
    t = dt.datetime
    schemas = {
        "rental": ("rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
                   "return_date timestamp_ntz, staff_id bigint, last_update timestamp_ntz"),
        "payment": ("payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, amount decimal(5,2), "
                    "payment_date timestamp_ntz, last_update timestamp_ntz"),
    }
    tables = {
        "rental": spark.createDataFrame([(1, t(2024, 1, 5), 10, 7, None, 1, t(2024, 1, 5))], schemas["rental"]),
        "payment": spark.createDataFrame([], schemas["payment"]),
        "inventory": spark.createDataFrame([(10, 50)], "inventory_id bigint, film_id bigint"),
        "film": spark.createDataFrame([(50,)], "film_id bigint"),
        "renter": spark.createDataFrame([(7, t(2024, 1, 1))], "customer_id bigint, last_update timestamp_ntz"),
        "staff": spark.createDataFrame([(1, 1)], "staff_id bigint, store_id bigint"),
        "store": spark.createDataFrame([(1,)], "store_id bigint"),
    }
    root = _fresh()
    incremental.refresh_all_fact(spark, tables, root)
    assert [r["amount"] for r in incremental.read_all_fact(spark, root).collect()] == [None]
    late = spark.createDataFrame([(90, 7, 1, 1, Decimal("3.50"), t(2024, 4, 1), t(2024, 4, 1))], schemas["payment"])
    incremental.refresh_all_fact(spark, dict(tables, payment=late), root)
    incremental.refresh_all_fact(spark, dict(tables, payment=late), root)
    assert [r["amount"] for r in incremental.read_all_fact(spark, root).collect()] == [Decimal("3.50")]


def test_batches_in_any_order_give_the_full_build(spark, sf0001):
    full = {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in incremental.ALL_SOURCES}
    expected, root = rows_of(star.all_fact_from_sources(spark, sf0001)), _fresh()
    # Made-up arrivals: the newest rentals come first, payments and customers late, dates last.
    undated = full["rental"].withColumn("rental_date", F.when(F.col("rental_id") % 7 != 0, F.col("rental_date")))
    arrivals = [
        dict(full, rental=undated.where("rental_id % 3 = 0"), payment=full["payment"].where("payment_id % 2 = 0"), renter=full["renter"].where("customer_id % 5 > 0")),
        dict(full, rental=undated, payment=full["payment"].where("payment_id % 4 < 3")),
        full,
    ]
    for tables in arrivals:
        assert incremental.refresh_all_fact(spark, tables, root, width=500) > 0
    assert rows_of(incremental.read_all_fact(spark, root)) == expected
    assert incremental.refresh_all_fact(spark, full, root, width=500) is None


def test_upserts_in_any_order_keep_the_newest(spark, sf0001):
    renter = spark.read.parquet(f"{sf0001}/renter.parquet")
    expected = rows_of(dim_customer(renter))
    root = _fresh()
    newer = renter.where("last_update >= '2024-06-01'")
    older = renter.where("last_update < '2024-06-01'")
    for batch in (newer, older, newer, renter):
        incremental.merge_customer_batch(spark, root, batch)
        current = incremental.current_table(spark, root)
        assert current.count() == current.select("customer_key").distinct().count()
    assert rows_of(incremental.current_table(spark, root)) == expected


def test_star_refresh_equals_full_build(spark, sf0001):
    refreshed = _fresh()
    counts = {r["table_name"]: r["row_count"] for r in
              incremental.star_schema_incremental_refresh(spark, sf0001, out_dir=refreshed).collect()}
    full_root = _fresh()
    full = {r["table_name"]: r["row_count"] for r in star.star_schema_full_build(spark, sf0001, full_root).collect()}
    assert counts == full
    for table in ("fact_rental_paid", "fact_rental_all", "dim_customer", "dim_date"):
        a = incremental.read_refreshed_star_table(spark, refreshed, table)
        b = star.read_star_table(spark, full_root, table).select(*a.columns)
        assert rows_of(a) == rows_of(b), table
    # A second refresh changes nothing.
    again = incremental.refresh_star(spark, {n: spark.read.parquet(f"{sf0001}/{n}.parquet")
                                             for n in incremental.ALL_SOURCES}, refreshed)
    assert again == counts


def test_full_build_twice_replaces(spark, sf0001):
    root = _fresh()
    first = rows_of(star.star_schema_full_build(spark, sf0001, root))
    second = rows_of(star.star_schema_full_build(spark, sf0001, root))
    assert first == second
    dim = star.read_star_table(spark, root, "dim_customer")
    assert dim.count() == dim.select("customer_key").distinct().count()


def test_range_upsert_rewrites_only_touched_ranges(spark, sf0001):
    rental = spark.read.parquet(f"{sf0001}/rental.parquet")
    root = _fresh()
    older = rental.where("last_update < '2024-06-01'")
    newer = rental.where("last_update >= '2024-06-01'")
    for batch in (newer, older, newer):
        incremental.upsert_latest_by_range(spark, root, batch, "rental_id", "last_update",
                                           order_is_unique=True, keys_per_range=100)
    got = incremental.current_ranged_table(spark, root, rental.schema)
    from starloom.plans.quality import rental_latest_version

    assert rows_of(got) == rows_of(rental_latest_version(rental))
    # A batch of one rental leaves the files of every other range alone.
    before = {f for f in incremental.current_ranged_table(spark, root, rental.schema).inputFiles() if "key_range=0/" not in f}
    one = rental.where("rental_id = 1")
    incremental.upsert_latest_by_range(spark, root, one, "rental_id", "last_update",
                                       order_is_unique=True, keys_per_range=100)
    after = {f for f in incremental.current_ranged_table(spark, root, rental.schema).inputFiles() if "key_range=0/" not in f}
    assert before == after
    assert rows_of(incremental.current_ranged_table(spark, root, rental.schema)) == rows_of(
        rental_latest_version(rental)
    )


def test_emptied_ranges_lose_their_rows(spark, sf0001):
    full = {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in incremental.ALL_SOURCES}
    root = _fresh()
    assert incremental.refresh_all_fact(spark, full, root, width=500) > 0
    incremental.refresh_all_fact(spark, dict(full, inventory=full["inventory"].where("inventory_id < 0")), root, width=500)
    assert incremental.read_all_fact(spark, root).count() == 0
    few = dict(full, rental=full["rental"].where("rental_id < 700"), payment=full["payment"].where("rental_id < 700"))
    incremental.refresh_all_fact(spark, full, root, width=500)
    incremental.refresh_all_fact(spark, few, root, width=500)
    assert rows_of(incremental.read_all_fact(spark, root)) == rows_of(star.all_fact_from_sources(spark, sf0001).where("rental_id < 700"))


def test_run_without_new_files_reads_no_rows(spark, sf0001, monkeypatch):
    src = _fresh()
    _copy_tables(spark, sf0001, src, F.col("rental_id") <= 800, incremental.ALL_SOURCES)
    read = lambda: {n: spark.read.parquet(f"{src}/{n}.parquet") for n in incremental.ALL_SOURCES}
    root, real, runs = _fresh(), incremental.range_contents, []
    monkeypatch.setattr(incremental, "range_contents", lambda *a: runs.append(1) or real(*a))
    assert incremental.refresh_all_fact(spark, read(), root) > 0
    assert incremental.refresh_all_fact(spark, read(), root) is None and len(runs) == 1
    spark.read.parquet(f"{sf0001}/rental.parquet").where("rental_id > 800").write.mode("append").parquet(f"{src}/rental.parquet")
    assert incremental.refresh_all_fact(spark, read(), root) > 0 and len(runs) == 2
    assert rows_of(incremental.read_all_fact(spark, root)) == rows_of(star.all_fact_from_sources(spark, sf0001))
