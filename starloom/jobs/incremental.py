"""Incremental loads: facts and dimensions kept current without full rebuilds.

Three patterns, all safe to rerun and to restart after a failure:

- Upsert by key (``upsert_latest_by_range``): the current table is kept in
  ranges of its key; a batch is merged into those it touches by keeping, per
  key, the row with the greatest ordering value, and merged ranges become
  current only when a record names them. An older version never replaces a
  newer one, and applying a batch twice changes nothing.
- Append by id high-water mark (``load_paid_fact_batch``): rows with an id
  above the stored mark are loaded into their own batch partition with
  dynamic partition overwrite, and the mark advances only after the write;
  a retry replaces its own partition instead of adding rows.
- Recompute touched ranges (``refresh_facts``): facts are partitioned by ranges
  of ``rental_id``, and a range is rebuilt when a checksum of the rows behind it
  differs from the recorded one. Batches may arrive in any order and overlap,
  and late payments, dates and lookup rows replace what was there before.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.jobs.io import max_key
from starloom.jobs.star import (
    PAID_SOURCES,
    STAR_JOB,
    STAR_TABLES,
    star_counts_frame,
)
from starloom.operators.dedup import latest_per_key
from starloom.operators.joins import flag_known_keys
from starloom.plans.calendar import dim_date
from starloom.plans.dimensions import dim_customer, dim_film, dim_store
from starloom.plans.facts import ALL_FACT_COLUMNS, PAID_FACT_COLUMNS, STATIC_PARTITION, copy_films, fact_rental_all, fact_rental_paid, staff_stores
from starloom.session import ensure_adaptive, new_work_folder
from starloom.sinks.parquet import replace_parquet, write_parquet
from starloom.sources.parquet import read_table
from starloom.state import commit_run, new_run_id, read_mark, read_marks, store_mark, store_marks

STATE = "_state"
RANGE_IDS = 1_000_000


# --- upsert by key ---------------------------------------------------------------------------


KEY_RANGE = "key_range"


def key_range(key: str, keys_per_range: int) -> Column:
    """The name of the range a numeric key lies in; 'none' without a key."""
    return F.coalesce(F.floor(F.col(key) / F.lit(keys_per_range)).cast("long").cast("string"), F.lit("none"))


def replace_ranges(spark: SparkSession, root: str, rows: DataFrame, ranges: Sequence[str], key: str, keys_per_range: int, under: str = "") -> int:
    """Let ``ranges`` of the table under ``root`` hold exactly ``rows``, and
    return their number. A range without rows is empty from now on.

    Rows are written once, to a new folder (in a subfolder named ``under``, if
    given), and become current together when one record names them. Until then
    readers see the old ones, and a run that failed is simply repeated. Replaced
    ranges stay on disk for readers that still use them.
    """
    run = new_run_id()
    folder = "/".join(filter(None, (f"{root}/ranges/{run}", under)))
    written = write_parquet(rows.withColumn(KEY_RANGE, key_range(key, keys_per_range)), folder, partition_by=[KEY_RANGE], rebalance=True)
    held = set()
    if written:
        named = spark.read.schema(f"{KEY_RANGE} string").parquet(folder)
        held = {r[0] for r in named.distinct().collect()}
    store_marks(spark, f"{root}/{STATE}", {r: f"{folder}/{KEY_RANGE}={r}" if r in held else None for r in ranges}, run)
    return written


def merge_by_range(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    key: str,
    merge: Callable[[DataFrame], DataFrame],
    keys_per_range: int = 10_000_000,
) -> list[str]:
    """Merge ``batch`` into a table kept in ranges of a numeric ``key``,
    rewriting only the ranges the batch touches, and return those ranges.

    ``merge`` gets the stored and the new rows of the touched ranges, with the
    batch's columns, and returns what the ranges hold from now on; it may add
    columns. Rows without a key share a range of their own.
    """
    touched = [r[0] for r in batch.select(key_range(key, keys_per_range)).distinct().collect()]
    if touched:
        rows = current_ranged_table(spark, root, batch.schema, touched).unionByName(batch)
        replace_ranges(spark, root, merge(rows), touched, key, keys_per_range)
    return touched


def upsert_latest_by_range(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    key: str,
    order_by: str | Column,
    order_is_unique: bool = False,
    keys_per_range: int = 10_000_000,
) -> list[str]:
    """Merge ``batch`` into a current-state table kept in ranges of ``key``
    (see ``merge_by_range``), the newest row of each key winning.

    Suited to keys that grow with arrival (rental ids follow booking order):
    new rows and updates of recent rows fall in the last few ranges, so a
    batch costs in proportion to its ranges, not to the table.
    """
    return merge_by_range(spark, root, batch, key, lambda rows: latest_per_key(rows, [key], order_by, order_is_unique), keys_per_range)


def current_ranged_table(spark: SparkSession, root: str, schema: StructType | str, ranges: Sequence[str] | None = None) -> DataFrame:
    """The table kept in ranges under ``root``, or some of its ranges; empty
    before its first batch."""
    marks = read_marks(spark, f"{root}/{STATE}")
    folders = [folder for name, folder in marks.items() if folder and (ranges is None or name in ranges)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_customer_batch(spark: SparkSession, root: str, customers: DataFrame, customers_per_range: int = 1_000_000) -> None:
    """Upsert a batch of customer-master rows into the customer dimension
    under ``root``; a row with an older ``last_update`` never replaces a newer
    one, and the dimension never holds a key twice. Only the ranges of
    customers that the batch names are written anew."""
    upsert_latest_by_range(spark, root, dim_customer(customers), "customer_key", "last_update", keys_per_range=customers_per_range)


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The table kept in ranges under ``root``, with the columns it was written with."""
    folders = [folder for folder in read_marks(spark, f"{root}/{STATE}").values() if folder]
    if not folders:
        raise FileNotFoundError(f"nothing was merged under {root} yet")
    return spark.read.parquet(*folders)


def dim_customer_merge(
    spark: SparkSession,
    source_dir: str,
    cutoff: dt.datetime | str = "2025-01-01 00:00:00",
    out_dir: str | None = None,
) -> DataFrame:
    """Keep the customer dimension current by upserts.

    The customer master arrives in two batches split at ``cutoff`` on
    ``last_update`` (the export before and after it); both are merged into an
    initially empty dimension, and the current dimension is returned.
    """
    ensure_adaptive(spark)
    root = out_dir or new_work_folder(spark, "dim_customer_merge")
    renter = read_table(spark, source_dir, "renter")
    at = F.lit(str(cutoff)).cast("timestamp_ntz")
    merge_customer_batch(spark, root, renter.where(F.col("last_update") < at))
    merge_customer_batch(spark, root, renter.where(~(F.col("last_update") < at)))
    return current_table(spark, root)


# --- append by id high-water mark --------------------------------------------------------------


def load_paid_fact_batch(spark: SparkSession, source_dir: str, root: str) -> int | None:
    """Add the paid-fact rows of rentals with ``lo < rental_id <= hi``.

    ``lo`` is the stored mark (none on the first run) and ``hi`` the largest
    ``rental_id`` present when the run starts; lookups and payments are read
    in full. The rows go to their own ``load_batch`` partition, written with
    dynamic partition overwrite, and the mark is stored only after the write,
    so a retried batch replaces its own output. Returns the rows written, or
    None when there was nothing new (the mark is then left alone).
    """
    ensure_adaptive(spark)
    state = f"{root}/{STATE}"
    mark = read_mark(spark, state, "rental_id")
    lo = None if mark is None else int(mark)
    rental = read_table(spark, source_dir, "rental")
    hi = max_key(rental, "rental_id")
    if hi is None or (lo is not None and hi <= lo):
        return None
    batch = rental.where(F.col("rental_id") <= F.lit(hi))
    if lo is not None:
        batch = batch.where(F.col("rental_id") > F.lit(lo))
    t = {n: read_table(spark, source_dir, n) for n in PAID_SOURCES if n != "rental"}
    fact = fact_rental_paid(batch, t["payment"], t["inventory"], t["staff"], t["store"])
    label = "first" if lo is None else f"after_{lo}"
    rows = write_parquet(
        fact.withColumn("load_batch", F.lit(label)),
        f"{root}/fact_rental_paid",
        mode="overwrite",
        partition_by=["partition_date", "load_batch"],
        replace_partitions=True,
    )
    store_mark(spark, state, "rental_id", hi, new_run_id())
    return rows


def read_paid_fact(spark: SparkSession, root: str) -> DataFrame:
    """The incrementally loaded paid fact under ``root``, fact columns only."""
    return spark.read.parquet(f"{root}/fact_rental_paid").select(*PAID_FACT_COLUMNS)


def fact_rental_incremental_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the paid fact by ``rental_id`` high-water mark and return the
    whole target. The load runs twice: the second run finds no new rentals,
    writes nothing and keeps the mark."""
    root = out_dir or new_work_folder(spark, "fact_rental_incremental")
    load_paid_fact_batch(spark, source_dir, root)
    load_paid_fact_batch(spark, source_dir, root)
    return read_paid_fact(spark, root)


# --- recompute touched ranges of rentals ----------------------------------------------------


def _id_range(width: int) -> Column:
    return F.floor(F.col("rental_id") / width).cast("long")


def range_contents(tables: dict[str, DataFrame], width: int = RANGE_IDS) -> dict[int, str]:
    """For each range of ``rental_id`` a count and checksum of all that its
    fact rows are made from: rentals, their payments, and what the lookups say
    about them. It does not depend on the order of rows or batches."""
    rental = flag_known_keys(tables["rental"].where("rental_id IS NOT NULL"), tables["renter"], "customer_id", "_customer")
    rental = rental.join(copy_films(tables["inventory"], tables["film"]), "inventory_id", "left").join(staff_stores(tables["staff"], tables["store"]), "staff_id", "left")
    payment = tables["payment"].where("rental_id IS NOT NULL")
    rows = rental.select(_id_range(width).alias("range"), F.xxhash64(*sorted(rental.columns)).alias("row")).unionByName(
        payment.select(_id_range(width).alias("range"), F.xxhash64(F.lit("payment"), *sorted(payment.columns)).alias("row"))
    )
    found = rows.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("row").cast("decimal(38,0)")).alias("sum"))
    return {r["range"]: f"{r['n']}:{r['sum']}" for r in found.collect()}


def arrived(tables: dict[str, DataFrame]) -> str | None:
    """A digest of the files behind ``tables`` and of what is taken from them,
    or null where a table isn't read from files."""
    digest = hashlib.sha256()
    for name, table in sorted(tables.items()):
        files = sorted(table.inputFiles())
        if not files:
            return None
        plan = table._jdf.queryExecution().analyzed().canonicalized().toString()
        digest.update("\n".join((name, plan, *files, "")).encode())
    return digest.hexdigest()


def refresh_facts(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    root: str,
    builds: dict[str, Callable[[dict[str, DataFrame]], DataFrame]],
    width: int = RANGE_IDS,
) -> int | None:
    """Bring the facts under ``root`` up to date with ``tables``.

    A range of rentals is rebuilt if its contents differ from those recorded
    when it was last written, whatever brought the change: new rentals or
    versions, late payments with old stamps, or a lookup row that arrived
    after its rentals or left. A rental never leaves its range, so its old rows
    are always replaced, also by none. Where no file has arrived since the last
    run, no table is read. State is recorded after the write; a failed run is
    simply repeated. Returns the rows written, or None when nothing changed.
    """
    state = f"{root}/{STATE}"
    seen, files = read_marks(spark, state), arrived(tables)
    if files is not None and seen.get("files") == files:
        return None
    now = range_contents(tables, width)
    known = {int(name.removeprefix("range.")) for name, contents in seen.items() if name.startswith("range.") and contents}
    touched = sorted(r for r in now.keys() | known if seen.get(f"range.{r}") != now.get(r))
    rows = 0
    if touched:
        inside = F.col("rental_id").between(touched[0] * width, (touched[-1] + 1) * width - 1) & _id_range(width).isin(touched)
        part = dict(tables, rental=tables["rental"].where(inside), payment=tables["payment"].where(inside))
        for name, build in builds.items():
            fact = build(part).drop("partition_date")
            rows += replace_ranges(spark, f"{root}/{name}", fact, [str(r) for r in touched], "rental_id", width, f"partition_date={STATIC_PARTITION}")
    store_marks(spark, state, {"files": files, **{f"range.{r}": now.get(r) for r in touched}}, new_run_id())
    return rows if touched else None


# What an empty fact looks like, and the types read back.
FACT_TYPES = {
    "rental_id": "long", "rental_date": "timestamp_ntz", "date_id": "int", "customer_id": "long",
    "film_id": "long", "store_id": "long", "amount": "decimal(5,2)", "payment_date": "timestamp_ntz",
}


def read_ranged_fact(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame:
    """A fact kept in ranges of rentals under ``root``."""
    schema = ", ".join(f"{c} {FACT_TYPES[c]}" for c in columns if c in FACT_TYPES)
    return current_ranged_table(spark, root, schema).withColumn("partition_date", F.lit(STATIC_PARTITION)).select(*columns)


def _paid_fact(t: dict[str, DataFrame]) -> DataFrame:
    return fact_rental_paid(t["rental"], t["payment"], t["inventory"], t["staff"], t["store"], carry=("rental_id",))


def _all_fact(t: dict[str, DataFrame]) -> DataFrame:
    return fact_rental_all(t["rental"], t["payment"], t["inventory"], t["film"], t["renter"], t["staff"], t["store"])


def refresh_all_fact(spark: SparkSession, tables: dict[str, DataFrame], root: str, width: int = RANGE_IDS) -> int | None:
    """Bring the all-rental fact under ``root`` up to date (see ``refresh_facts``)."""
    return refresh_facts(spark, tables, root, {"fact_rental_all": _all_fact}, width)


def read_all_fact(spark: SparkSession, root: str) -> DataFrame:
    """The incrementally maintained all-rental fact, fact columns only."""
    return read_ranged_fact(spark, f"{root}/fact_rental_all", ALL_FACT_COLUMNS)


ALL_SOURCES = ("rental", "payment", "inventory", "film", "renter", "staff", "store")


def fact_rental_all_incremental_load(
    spark: SparkSession,
    source_dir: str,
    cutoff: dt.datetime | str = "2025-01-01 00:00:00",
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain the all-rental fact incrementally and return the target.

    Rentals and payments arrive as two exports split at ``cutoff`` on
    ``last_update``: the first run sees the rows before it, the second the
    whole tables (new rentals, return updates and late payments); a third run
    finds nothing new.
    """
    ensure_adaptive(spark)
    root = out_dir or new_work_folder(spark, "fact_rental_all_incremental")
    full = {n: read_table(spark, source_dir, n) for n in ALL_SOURCES}
    at = F.lit(str(cutoff)).cast("timestamp_ntz")
    early = dict(full, rental=full["rental"].where(F.col("last_update") < at),
                 payment=full["payment"].where(F.col("last_update") < at))
    refresh_all_fact(spark, early, root)
    refresh_all_fact(spark, full, root)
    refresh_all_fact(spark, full, root)
    return read_all_fact(spark, root)


# --- the whole star, refreshed -----------------------------------------------------------------


def refresh_star(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> dict[str, int]:
    """Bring a star under ``root`` up to date with ``tables``.

    Facts recompute the ranges of rentals whose contents changed; the customer
    dimension takes an upsert, in which the newest version wins; film and
    store are small and replaced; so is the date dimension, made from one
    column of the paid fact.
    State advances only after its write. Returns the rows each table holds
    afterwards.
    """
    ensure_adaptive(spark)
    state = f"{root}/{STATE}"
    refresh_facts(spark, tables, root, {"fact_rental_paid": _paid_fact, "fact_rental_all": _all_fact})
    merge_customer_batch(spark, f"{root}/dim_customer", tables["renter"])
    replace_parquet(dim_film(tables["film"]), f"{root}/dim_film")
    replace_parquet(dim_store(tables["store"]), f"{root}/dim_store")
    days = dim_date(read_refreshed_star_table(spark, root, "fact_rental_paid").select("rental_date"))
    replace_parquet(days, f"{root}/dim_date", single_file=True)
    run = new_run_id()
    counts = star_table_counts(spark, root)
    commit_run(spark, state, STAR_JOB, run, sum(counts.values()), json.dumps({"folder": root, "counts": counts}))
    return counts


def star_table_counts(spark: SparkSession, root: str) -> dict[str, int]:
    """Rows currently held by each table of the incrementally kept star."""
    tables = {
        "fact_rental_paid": read_ranged_fact(spark, f"{root}/fact_rental_paid", PAID_FACT_COLUMNS),
        "fact_rental_all": read_all_fact(spark, root),
        "dim_customer": current_table(spark, f"{root}/dim_customer"),
        "dim_film": spark.read.parquet(f"{root}/dim_film"),
        "dim_store": spark.read.parquet(f"{root}/dim_store"),
        "dim_date": spark.read.parquet(f"{root}/dim_date"),
    }
    counted = None
    for name in STAR_TABLES:
        one = tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counted = one if counted is None else counted.unionByName(one)
    return {r["table_name"]: int(r["row_count"]) for r in counted.collect()}


def read_refreshed_star_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table of the incrementally kept star under ``root``."""
    if table == "dim_customer":
        return current_table(spark, f"{root}/dim_customer")
    if table == "fact_rental_paid":
        return read_ranged_fact(spark, f"{root}/fact_rental_paid", PAID_FACT_COLUMNS)
    if table == "fact_rental_all":
        return read_all_fact(spark, root)
    return spark.read.parquet(f"{root}/{table}")


def star_schema_incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    cutoff: dt.datetime | str = "2025-01-01 00:00:00",
    out_dir: str | None = None,
) -> DataFrame:
    """Build a star from the rental, payment and customer rows updated before
    ``cutoff`` (other tables in full), refresh it with the whole tables, and
    return the rows each table holds after the refresh."""
    root = out_dir or new_work_folder(spark, "star_refresh")
    full = {n: read_table(spark, source_dir, n) for n in ALL_SOURCES}
    at = F.lit(str(cutoff)).cast("timestamp_ntz")
    early = dict(full)
    for name in ("rental", "payment", "renter"):
        early[name] = full[name].where(F.col("last_update") < at)
    refresh_star(spark, early, root)
    counts = refresh_star(spark, full, root)
    return star_counts_frame(spark, counts)


__all__ = [
    "current_table",
    "dim_customer_merge",
    "fact_rental_all_incremental_load",
    "fact_rental_incremental_load",
    "refresh_star",
    "star_schema_incremental_refresh",
    "upsert_latest_by_range",
]
