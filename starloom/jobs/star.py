"""Jobs that load the rental star schema from the source tables.

Every job reads its sources from a folder of Parquet tables, builds its
output with the plans in ``starloom.plans``, writes it, logs the rows written
(counted during the write), and returns what it wrote, read back from
storage. Jobs whose runs others depend on (the all-rental fact and the whole
star) also record the run in a state table, only after the write succeeded.
Outputs go to ``out_dir`` when given, else to a fresh folder under the
cluster's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from starloom.functions.dates import month_label
from starloom.operators.filters import filter_calendar_days
from starloom.plans.calendar import dim_date
from starloom.plans.dimensions import dim_customer, dim_film, dim_store
from starloom.plans.erasure import blank_erased
from starloom.plans.facts import fact_rental_all, fact_rental_paid
from starloom.session import ensure_adaptive, new_work_folder, path_exists
from starloom.sinks.parquet import append_parquet, replace_parquet, write_parquet
from starloom.sources.catalog import read_catalog_table, register_parquet_table, source_database
from starloom.sources.parquet import read_table, scan_parquet_tree, table_path
from starloom.state import commit_run, committed_runs, new_run_id

PAID_SOURCES = ("rental", "payment", "inventory", "staff", "store")
ALL_SOURCES = ("rental", "payment", "inventory", "film", "renter", "staff", "store")
STAR_TABLES = ("fact_rental_paid", "fact_rental_all", "dim_customer", "dim_film", "dim_store", "dim_date")

STATE = "_state"
ERASED = "erased_customers"

log = logging.getLogger("starloom.jobs")


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    ensure_adaptive(spark)
    return (out_dir or new_work_folder(spark, purpose)).rstrip("/")


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Rows written under ``path``, read with the schema of the frame that
    was written (partition columns keep their type; column order follows
    ``like``)."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def paid_fact_from_sources(spark: SparkSession, source_dir: str, rental: DataFrame | None = None,
                           partition=None) -> DataFrame:
    t = {n: read_table(spark, source_dir, n) for n in PAID_SOURCES}
    if rental is not None:
        t["rental"] = rental
    kwargs = {} if partition is None else {"partition": partition}
    return fact_rental_paid(t["rental"], t["payment"], t["inventory"], t["staff"], t["store"], **kwargs)


def all_fact_from_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    t = {n: read_table(spark, source_dir, n) for n in ALL_SOURCES}
    return fact_rental_all(t["rental"], t["payment"], t["inventory"], t["film"], t["renter"], t["staff"], t["store"])


def dim_customer_from_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension built from the source folder, not written."""
    return dim_customer(read_table(spark, source_dir, "renter"))


def dim_film_from_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The film dimension built from the source folder, not written."""
    return dim_film(read_table(spark, source_dir, "film"))


def dim_store_from_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The store dimension built from the source folder, not written."""
    return dim_store(read_table(spark, source_dir, "store"))


def dim_date_from_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sparse date dimension of the paid fact, in one plan from the
    sources (the fact is not written first)."""
    return dim_date(paid_fact_from_sources(spark, source_dir))


def fact_rental_paid_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the paid-rental fact and append it under ``partition_date=static``.

    Returns the rows now stored in the fact folder.
    """
    root = _out(spark, out_dir, "fact_rental_paid")
    fact = paid_fact_from_sources(spark, source_dir)
    rows = append_parquet(fact, f"{root}/fact_rental_paid", ["partition_date"])
    log.info("fact_rental_paid: appended %d rows to %s", rows, root)
    return read_back(spark, f"{root}/fact_rental_paid", fact)


def fact_rental_all_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the all-rental fact, count it while appending it under
    ``partition_date=static``, then commit the run."""
    root = _out(spark, out_dir, "fact_rental_all")
    fact = all_fact_from_sources(spark, source_dir)
    run = new_run_id()
    rows = append_parquet(fact, f"{root}/fact_rental_all", ["partition_date"])
    commit_run(spark, f"{root}/{STATE}", "fact_rental_all", run, rows)
    return read_back(spark, f"{root}/fact_rental_all", fact)


def count_rows(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The number of all-rental fact rows, counted during their write.

    The fact is computed once: the count is an observed metric of the write
    job, not a second action.
    """
    root = _out(spark, out_dir, "count_rows")
    fact = all_fact_from_sources(spark, source_dir)
    rows = append_parquet(fact, f"{root}/fact_rental_all", ["partition_date"])
    log.info("fact_rental_all: appended %d rows to %s", rows, root)
    return spark.createDataFrame([(rows,)], "row_count bigint")


def keep_erased(spark: SparkSession, table: DataFrame, key: str, root: str) -> DataFrame:
    """``table`` without the personal data of customers erased from ``root``."""
    if not path_exists(spark, f"{root}/{ERASED}"):
        return table
    return blank_erased(table, key, spark.read.parquet(f"{root}/{ERASED}"))


def _catalog_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    name = register_parquet_table(spark, source_database(source_dir), table, table_path(source_dir, table))
    database, table_name = name.split(".")
    return read_catalog_table(spark, database, table_name)


def dim_customer_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customer dimension from the catalog's customer master; replaces the
    dimension folder. Customers erased from it before stay erased."""
    root = _out(spark, out_dir, "dim_customer")
    dim = keep_erased(spark, dim_customer(_catalog_source(spark, source_dir, "renter")), "customer_key", root)
    rows = replace_parquet(dim, f"{root}/dim_customer")
    log.info("dim_customer: wrote %d rows to %s", rows, root)
    return read_back(spark, f"{root}/dim_customer", dim)


def dim_film_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Film dimension from the catalog; unpartitioned Snappy Parquet, replacing the previous build."""
    root = _out(spark, out_dir, "dim_film")
    dim = dim_film(_catalog_source(spark, source_dir, "film"))
    rows = replace_parquet(dim, f"{root}/dim_film")
    log.info("dim_film: wrote %d rows to %s", rows, root)
    return read_back(spark, f"{root}/dim_film", dim)


def dim_store_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store dimension from the catalog; unpartitioned Snappy Parquet, replacing the previous build."""
    root = _out(spark, out_dir, "dim_store")
    dim = dim_store(_catalog_source(spark, source_dir, "store"))
    rows = replace_parquet(dim, f"{root}/dim_store")
    log.info("dim_store: wrote %d rows to %s", rows, root)
    return read_back(spark, f"{root}/dim_store", dim)


RENTAL_DATE_ONLY = StructType([StructField("rental_date", TimestampNTZType())])


def dim_date_from_fact_folder(spark: SparkSession, fact_folder: str) -> DataFrame:
    """Sparse date dimension over every Parquet file under ``fact_folder``,
    reading the ``rental_date`` column only."""
    return dim_date(scan_parquet_tree(spark, fact_folder, RENTAL_DATE_ONLY))


def dim_date_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the date dimension from the paid fact as written under
    ``out_dir``, and replace the dimension with one Parquet file. The fact is
    written first only where there is none."""
    root = _out(spark, out_dir, "dim_date")
    if not path_exists(spark, f"{root}/fact_rental_paid"):
        fact_rental_paid_load(spark, source_dir, root)
    dim = dim_date_from_fact_folder(spark, f"{root}/fact_rental_paid")
    rows = replace_parquet(dim, f"{root}/dim_date", single_file=True)
    log.info("dim_date: wrote %d rows to %s", rows, root)
    return read_back(spark, f"{root}/dim_date", dim)


def fact_rental_paid_by_date_range(
    spark: SparkSession,
    source_dir: str,
    start_date: dt.date | str = "2024-01-01",
    end_date: dt.date | str = "2024-03-31",
    out_dir: str | None = None,
) -> DataFrame:
    """Paid-rental fact for rentals booked from ``start_date`` to
    ``end_date`` (calendar days, inclusive). The range is applied to the
    rental scan, where Parquet skips row groups outside it. A reversed range
    is an error."""
    rental = filter_calendar_days(read_table(spark, source_dir, "rental"), "rental_date", start_date, end_date)
    root = _out(spark, out_dir, "fact_rental_paid_by_date_range")
    fact = paid_fact_from_sources(spark, source_dir, rental=rental)
    rows = append_parquet(fact, f"{root}/fact_rental_paid", ["partition_date"])
    log.info("fact_rental_paid %s..%s: appended %d rows to %s", start_date, end_date, rows, root)
    return read_back(spark, f"{root}/fact_rental_paid", fact)


def fact_rental_paid_month_partitioned(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Paid-rental fact partitioned by rental month ('yyyy-MM').

    Written with dynamic partition overwrite: a rerun replaces exactly the
    months it writes and leaves the others, so reruns are idempotent.
    """
    root = _out(spark, out_dir, "fact_rental_paid_by_month")
    fact = paid_fact_from_sources(spark, source_dir, partition=month_label("rental_date"))
    write_parquet(fact, f"{root}/fact_rental_paid", mode="overwrite", partition_by=["partition_date"],
                  replace_partitions=True, rebalance=True)
    return read_back(spark, f"{root}/fact_rental_paid", fact)


# --- the whole star --------------------------------------------------------------------------

STAR_JOB = "star_schema"


def star_version_folder(root: str, run_id: str) -> str:
    return f"{root}/versions/{run_id}"


def current_star_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed star build under ``root``, or None."""
    runs = committed_runs(spark, f"{root}/{STATE}", STAR_JOB)
    row = runs.orderBy(runs.seq.desc()).select("detail").first()
    if row is None:
        return None
    return json.loads(row["detail"])["folder"]


def read_star_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table of the newest committed star build."""
    folder = current_star_version(spark, root)
    if folder is None:
        raise FileNotFoundError(f"no committed star build under {root}")
    return spark.read.parquet(f"{folder}/{table}")


def build_star(spark: SparkSession, source_dir: str, root: str) -> dict[str, int]:
    """Write all six tables into a new version folder and publish it.

    Each run writes a complete, fresh set of tables; the run is committed
    (and becomes the current star) only after all six writes succeeded, so a
    failure leaves the previous star current and intact. The date dimension
    is built from the paid fact as written by this run.
    """
    ensure_adaptive(spark)
    run = new_run_id()
    folder = star_version_folder(root, run)
    counts = {
        "fact_rental_paid": replace_parquet(paid_fact_from_sources(spark, source_dir),
                                            f"{folder}/fact_rental_paid", ["partition_date"]),
        "fact_rental_all": replace_parquet(all_fact_from_sources(spark, source_dir),
                                           f"{folder}/fact_rental_all", ["partition_date"]),
        "dim_customer": replace_parquet(dim_customer(read_table(spark, source_dir, "renter")),
                                        f"{folder}/dim_customer"),
        "dim_film": replace_parquet(dim_film(read_table(spark, source_dir, "film")), f"{folder}/dim_film"),
        "dim_store": replace_parquet(dim_store(read_table(spark, source_dir, "store")), f"{folder}/dim_store"),
    }
    counts["dim_date"] = replace_parquet(dim_date_from_fact_folder(spark, f"{folder}/fact_rental_paid"),
                                         f"{folder}/dim_date", single_file=True)
    commit_run(spark, f"{root}/{STATE}", STAR_JOB, run, sum(counts.values()),
               json.dumps({"folder": folder, "counts": counts}))
    return counts


def star_counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(t, int(counts[t])) for t in STAR_TABLES], "table_name string, row_count bigint")


def star_schema_full_build(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the whole star and return the rows written per table."""
    root = _out(spark, out_dir, "star")
    return star_counts_frame(spark, build_star(spark, source_dir, root))


def _star_counts_sql() -> str:
    from starloom.plans.calendar import CALENDAR_SQL_COLUMNS
    from starloom.plans.dimensions import DIM_CUSTOMER_SQL
    from starloom.plans.facts import ALL_FACT_SQL, PAID_FACT_SQL

    return f"""
WITH paid AS ({PAID_FACT_SQL}), every AS ({ALL_FACT_SQL}), cust AS ({DIM_CUSTOMER_SQL}),
days AS (SELECT d, {CALENDAR_SQL_COLUMNS}
         FROM (SELECT DISTINCT CAST(rental_date AS DATE) AS d FROM paid WHERE rental_date IS NOT NULL))
SELECT 'fact_rental_paid' AS table_name, count(*) AS row_count FROM paid
UNION ALL SELECT 'fact_rental_all', count(*) FROM every
UNION ALL SELECT 'dim_customer', count(*) FROM cust
UNION ALL SELECT 'dim_film', count(*) FROM film
UNION ALL SELECT 'dim_store', count(*) FROM store
UNION ALL SELECT 'dim_date', count(*) FROM days
"""


# DuckDB statement of the rows each table of a full star build holds.
STAR_COUNTS_SQL = _star_counts_sql()
