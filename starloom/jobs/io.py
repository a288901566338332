"""Source and sink jobs: catalog reads, Parquet round trips and incremental reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import ensure_adaptive, new_work_folder
from starloom.sinks.parquet import append_parquet, replace_parquet, write_parquet
from starloom.sources.catalog import read_catalog_table, register_parquet_table, source_database
from starloom.sources.parquet import read_table, table_path
from starloom.state import new_run_id, read_mark, store_mark


def scan_catalog_table(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Register film in the session catalog and read it back by name."""
    database = database or source_database(source_dir)
    register_parquet_table(spark, database, "film", table_path(source_dir, "film"))
    return read_catalog_table(spark, database, "film")


def sink_parquet_partitioned(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append payments under ``partition_date=static/`` and read the folder back."""
    path = f"{out_dir or new_work_folder(spark, 'sink_partitioned')}/payment"
    rows = read_table(spark, source_dir, "payment").withColumn("partition_date", F.lit("static"))
    append_parquet(rows, path, ["partition_date"])
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def sink_parquet_append(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append store twice as unpartitioned Snappy Parquet; every row reads back twice."""
    path = f"{out_dir or new_work_folder(spark, 'sink_append')}/store"
    store = read_table(spark, source_dir, "store")
    append_parquet(store, path)
    append_parquet(store, path)
    return spark.read.parquet(path)


def sink_parquet_replace(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace a folder with store twice; one copy reads back."""
    path = f"{out_dir or new_work_folder(spark, 'sink_replace')}/store"
    store = read_table(spark, source_dir, "store")
    replace_parquet(store, path)
    replace_parquet(store, path)
    return spark.read.parquet(path)


def rows_after_mark(df: DataFrame, key: str, lo: int | None) -> DataFrame:
    """Rows whose ``key`` is greater than the mark ``lo`` (all rows for None)."""
    return df if lo is None else df.where(F.col(key) > F.lit(lo))


def max_key(df: DataFrame, key: str) -> int | None:
    """The largest ``key`` in ``df`` (one aggregate; a single value returns)."""
    return df.agg(F.max(key).alias("hi")).first()["hi"]


def load_incremental(
    spark: SparkSession,
    source_dir: str,
    lo: int | None = None,
    state_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Read the rental rows added since the last committed run.

    The mark is the largest ``rental_id`` consumed, kept in a small state
    table; ``lo`` is the mark to start from when the state holds none (None
    reads every row). The new rows are written (the caller's load), and only
    then is the mark advanced; a failed run therefore rereads the same rows,
    and a run with no new rows writes nothing and keeps the mark. Returns the
    rows this run read.
    """
    ensure_adaptive(spark)
    root = out_dir or new_work_folder(spark, "load_incremental")
    state = state_dir or f"{root}/_state"
    mark = read_mark(spark, state, "rental")
    if mark is not None:
        lo = int(mark)
    rental = read_table(spark, source_dir, "rental")
    hi = max_key(rental, "rental_id")
    if hi is None or (lo is not None and hi <= lo):
        return rental.limit(0)
    batch = rows_after_mark(rental, "rental_id", lo).where(F.col("rental_id") <= F.lit(hi))
    label = "first" if lo is None else f"after_{lo}"
    # The batch replaces its own partition, so a retry after a lost mark does not double it.
    write_parquet(batch.withColumn("load_batch", F.lit(label)), f"{root}/rental", mode="overwrite", partition_by=["load_batch"], replace_partitions=True)
    store_mark(spark, state, "rental", hi, new_run_id())
    return spark.read.parquet(f"{root}/rental/load_batch={label}")
