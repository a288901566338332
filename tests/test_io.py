"""Sinks and sources on small rows written to fresh folders."""

import datetime as dt
import os
import tempfile

import pytest

from starloom.jobs import io, star
from starloom.sinks import append_parquet, replace_parquet, write_parquet
from starloom.sources import read_catalog_table, register_parquet_table, scan_parquet_tree


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="starloom-test-")


def _stores(spark):
    return spark.createDataFrame([(1, "Miami", None), (2, "Orlando", "B")], "store_id bigint, city string, address2 string")


def test_append_twice_doubles_rows(spark, folder):
    assert append_parquet(_stores(spark), f"{folder}/s") == 2
    assert append_parquet(_stores(spark), f"{folder}/s") == 2
    assert spark.read.parquet(f"{folder}/s").count() == 4


def test_replace_twice_leaves_one_copy(spark, folder):
    replace_parquet(_stores(spark), f"{folder}/s")
    replace_parquet(_stores(spark), f"{folder}/s")
    back = spark.read.parquet(f"{folder}/s")
    assert back.columns == ["store_id", "city", "address2"] and back.count() == 2


def test_partitioned_write_restores_the_label(spark, folder):
    df = _stores(spark).selectExpr("*", "'static' AS partition_date")
    write_parquet(df, f"{folder}/p", partition_by=["partition_date"])
    assert os.path.isdir(f"{folder}/p/partition_date=static")
    back = spark.read.parquet(f"{folder}/p")
    assert dict(back.dtypes)["partition_date"] == "string"
    assert {r["partition_date"] for r in back.collect()} == {"static"}


def test_replace_partitions_only_touches_written_months(spark, folder):
    jan = spark.createDataFrame([(1, "2024-01"), (2, "2024-02")], "id int, month string")
    write_parquet(jan, f"{folder}/m", mode="overwrite", partition_by=["month"], replace_partitions=True)
    feb_again = spark.createDataFrame([(3, "2024-02")], "id int, month string")
    write_parquet(feb_again, f"{folder}/m", mode="overwrite", partition_by=["month"], replace_partitions=True)
    got = sorted((r["id"], r["month"]) for r in spark.read.parquet(f"{folder}/m").collect())
    assert got == [(1, "2024-01"), (3, "2024-02")]


def test_write_counts_an_empty_frame(spark, folder):
    empty = spark.createDataFrame([], "id int")
    assert write_parquet(empty, f"{folder}/e", mode="overwrite") == 0


def test_scan_tree_ignores_other_files_and_merges_schemas(spark, folder):
    t = dt.datetime(2024, 5, 1)
    old = spark.createDataFrame([(1, t), (1, t)], "payment_id bigint, payment_date timestamp_ntz")
    new = spark.createDataFrame([(2, t, "v2")], "payment_id bigint, payment_date timestamp_ntz, note string")
    old.write.parquet(f"{folder}/tree/y=2024/m=5")
    new.write.parquet(f"{folder}/tree/deeper/y=2025/m=1")
    with open(f"{folder}/tree/README.txt", "w") as stray:
        stray.write("not data")
    got = scan_parquet_tree(spark, f"{folder}/tree")
    assert got.columns == ["payment_id", "payment_date", "note"]
    assert sorted((r["payment_id"], r["note"]) for r in got.collect()) == [(1, None), (1, None), (2, "v2")]


def test_catalog_table_reads_by_name(spark, folder):
    _stores(spark).write.parquet(f"{folder}/store")
    register_parquet_table(spark, "test_source", "store", f"{folder}/store")
    back = read_catalog_table(spark, "test_source", "store")
    assert back.columns == ["store_id", "city", "address2"] and back.count() == 2


def test_rebalanced_write_counts_rows_and_empty_input(spark, folder):
    rows = spark.createDataFrame([(i, f"2024-{i % 3 + 1:02d}") for i in range(30)], "id int, month string")
    assert write_parquet(rows, f"{folder}/r", mode="overwrite", partition_by=["month"], rebalance=True) == 30
    empty = rows.where("id < 0")
    assert write_parquet(empty, f"{folder}/r", mode="overwrite", partition_by=["month"],
                         replace_partitions=True, rebalance=True) == 0
    assert spark.read.parquet(f"{folder}/r").count() == 30


def test_registration_leaves_other_tables_alone(spark, folder):
    _stores(spark).write.parquet(f"{folder}/a")
    register_parquet_table(spark, "test_owned", "store", f"{folder}/a")
    register_parquet_table(spark, "test_owned", "store", f"{folder}/a")
    with pytest.raises(ValueError, match="already exists"):
        register_parquet_table(spark, "test_owned", "store", f"{folder}/b")
    spark.range(3).write.mode("overwrite").saveAsTable("test_owned.film")
    with pytest.raises(ValueError, match="already exists"):
        register_parquet_table(spark, "test_owned", "film", f"{folder}/a")
    assert spark.table("test_owned.film").count() == 3
    spark.sql("DROP TABLE test_owned.film")


def test_two_source_folders_in_one_session(spark, sf0001, sf001):
    assert io.scan_catalog_table(spark, sf0001).count() != io.scan_catalog_table(spark, sf001).count()


def test_a_lost_mark_does_not_double_the_batch(spark, sf0001, folder, monkeypatch):
    def fail(*args):
        raise OSError("no state")

    with monkeypatch.context() as m:
        m.setattr(io, "store_mark", fail)
        with pytest.raises(OSError):
            io.load_incremental(spark, sf0001, out_dir=folder)
    rows = io.load_incremental(spark, sf0001, out_dir=folder).count()
    assert rows == spark.read.parquet(f"{sf0001}/rental.parquet").count() == spark.read.parquet(f"{folder}/rental").count()


def test_date_dimension_leaves_the_written_fact_alone(spark, sf0001, folder):
    rows = star.fact_rental_paid_load(spark, sf0001, folder).count()
    star.dim_date_load(spark, sf0001, folder)
    assert spark.read.parquet(f"{folder}/fact_rental_paid").count() == rows
