"""The statements that the JDBC readers send, evaluated by DuckDB."""

import duckdb
import pytest

from starloom.sources.jdbc import bounds_query, derived_table


@pytest.fixture
def database():
    con = duckdb.connect()
    con.execute("CREATE TABLE film AS SELECT * FROM (VALUES (4, 'PG'), (9, 'R'), (12, 'PG')) t(film_id, rating)")
    return con


def test_query_becomes_a_table(database):
    table = derived_table("SELECT film_id FROM film WHERE rating = 'PG';\n", "q")
    assert sorted(database.execute(f"SELECT * FROM {table}").fetchall()) == [(4,), (12,)]


@pytest.mark.parametrize(
    ("table", "expected"),
    [("film", (4, 12)), (derived_table("SELECT * FROM film WHERE rating = 'R'", "q"), (9, 9))],
)
def test_bounds_of_a_table_and_of_a_query(database, table, expected):
    assert database.execute(f"SELECT * FROM {bounds_query(table, 'film_id')}").fetchone() == expected
