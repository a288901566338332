import os

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("starloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf0001() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_root()}/odd"


TABLES = ("rental", "payment", "renter", "film", "inventory", "staff", "store")


def duckdb_rows(source_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


RENTAL_SCHEMA = (
    "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
    "return_date timestamp_ntz, staff_id bigint, last_update timestamp_ntz"
)
PAYMENT_SCHEMA = (
    "payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, amount decimal(5,2), "
    "payment_date timestamp_ntz, last_update timestamp_ntz"
)
INVENTORY_SCHEMA = "inventory_id bigint, film_id bigint, store_id bigint, last_update timestamp_ntz"
FILM_SCHEMA = "film_id bigint, title string, category string"
RENTER_SCHEMA = (
    "customer_id bigint, store_id bigint, first_name string, last_name string, email string, "
    "address string, active boolean, create_date timestamp_ntz, last_update timestamp_ntz"
)
STAFF_SCHEMA = "staff_id bigint, store_id bigint"
STORE_SCHEMA = "store_id bigint, city string"


def rows_of(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)
