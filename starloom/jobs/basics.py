"""Column-level queries over the source tables.

Each is a small Spark plan: a scan with only the columns it needs, a few
built-in expressions, and at most one aggregation. They are the building
blocks of the loads, exposed one by one so each rule can be run and checked
on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import dates as D
from starloom.functions.holidays import holidays_between, is_us_federal_holiday
from starloom.functions.names import full_name as full_name_expr
from starloom.jobs.star import all_fact_from_sources, dim_date_from_sources
from starloom.operators.columns import project, rename_key, with_literal
from starloom.operators.filters import filter_between, filter_equals
from starloom.operators.joins import join_existing
from starloom.operators.sql import sql_over_tables as run_sql
from starloom.operators.union import union_by_name as stack
from starloom.plans import calendar, facts
from starloom.plans.dimensions import current_customers
from starloom.plans.reports import money_sum
from starloom.session import ensure_adaptive
from starloom.sources.parquet import read_table


def _src(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    ensure_adaptive(spark)
    return read_table(spark, source_dir, name)


def _rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per rental with its booking columns."""
    return facts.bookings(_src(spark, source_dir, "rental"))


# --- calendar days -------------------------------------------------------------------------


def distinct_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct calendar days on which rentals were booked."""
    return calendar.distinct_days(_src(spark, source_dir, "rental"), "rental_date", "rental_day")


def sort_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct rental days in ascending order."""
    return calendar.sort_days(distinct_dates(spark, source_dir), "rental_day")


def flag_holiday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct rental day with whether it is a US federal holiday."""
    days = distinct_dates(spark, source_dir)
    return days.select("rental_day", is_us_federal_holiday("rental_day").alias("is_holiday"))


def holiday_calendar_us(spark: SparkSession, source_dir: str) -> DataFrame:
    """US federal holidays and observed days of every year that rentals were
    booked in.

    The years are found with one aggregate and expanded into days inside
    Spark (a few hundred days per year), then filtered by the holiday rules.
    """
    d = D.calendar_date("rental_date")
    years = _src(spark, source_dir, "rental").agg(F.min(F.year(d)).alias("lo"), F.max(F.year(d)).alias("hi"))
    days = years.select(
        F.explode(F.sequence(F.make_date("lo", F.lit(1), F.lit(1)), F.make_date("hi", F.lit(12), F.lit(31)))).alias("date")
    )
    return holidays_between(days)


def first_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The row of the date dimension with the smallest ``date_id``."""
    return calendar.first_by_key(dim_date_from_sources(spark, source_dir), "date_id")


def date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day from the first to the last booking day of the rental table,
    with ``date_key`` (yyyyMMdd), ``date``, ``year``, ``month``, ``day`` and
    ``weekday`` (Monday 0)."""
    d = D.calendar_date("rental_date")
    first, last = _src(spark, source_dir, "rental").agg(F.min(d), F.max(d)).first()
    if first is None:
        return calendar.calendar_range(spark, "1970-01-01", "1970-01-01").limit(0)
    return calendar.calendar_range(spark, first, last)


def dim_date_dense(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day from the first to the last rental day of the all-rental fact."""
    return calendar.dim_date_dense(all_fact_from_sources(spark, source_dir))


# --- per-rental calendar attributes ---------------------------------------------------------


def to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar day of each rental's booking time."""
    return _rentals(spark, source_dir).select("rental_id", D.calendar_date("rental_date").alias("rental_day"))


def date_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integer yyyyMMdd key of each rental's booking day."""
    return _rentals(spark, source_dir).select("rental_id", D.date_key("rental_date").alias("date_id"))


def date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day, month, calendar year and quarter of each rental's booking day."""
    d = D.calendar_date("rental_date")
    return _rentals(spark, source_dir).select(
        "rental_id",
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
    )


def day_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full English weekday name of each rental's booking day."""
    return _rentals(spark, source_dir).select("rental_id", D.day_name("rental_date").alias("day_of_week"))


def iso_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """ISO 8601 week number of each rental's booking day."""
    return _rentals(spark, source_dir).select("rental_id", D.iso_week("rental_date").alias("week_of_year"))


def is_weekend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekday number (Monday 0) and weekend flag of each rental's booking day."""
    return _rentals(spark, source_dir).select(
        "rental_id",
        D.weekday_number("rental_date").alias("weekday"),
        D.is_weekend("rental_date").alias("is_weekend"),
    )


def rental_enrich(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rental row with its date key and the partition label."""
    return facts.rental_enrich(_src(spark, source_dir, "rental"))


# --- projections, renames, derived and literal columns ----------------------------------------


def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """rental_id, rental_date as booked_at, customer_id and staff_id of every rental row."""
    rental = _src(spark, source_dir, "rental")
    return project(rental, ["rental_id", F.col("rental_date").alias("booked_at"), "customer_id", "staff_id"])


def rename_key_film(spark: SparkSession, source_dir: str) -> DataFrame:
    """Film with ``film_id`` renamed ``film_key`` in place."""
    return rename_key(_src(spark, source_dir, "film"), "film_id", "film_key")


def derive_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every payment row with the yyyyMMdd key of its payment day appended."""
    payment = _src(spark, source_dir, "payment")
    return payment.withColumn("pay_date_id", D.date_key("payment_date"))


def literal_column(spark: SparkSession, source_dir: str, label: str = "static") -> DataFrame:
    """Every copy stamped with a constant partition label."""
    return with_literal(_src(spark, source_dir, "inventory"), "partition_date", label)


def full_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's first and last name joined by one space."""
    customers = current_customers(_src(spark, source_dir, "renter"))
    return customers.select("customer_id", full_name_expr().alias("full_name"))


# --- filters ----------------------------------------------------------------------------------


def filter_at_source(
    spark: SparkSession,
    source_dir: str,
    lo: dt.datetime | str = "2024-01-01 00:00:00",
    hi: dt.datetime | str = "2024-04-01 00:00:00",
) -> DataFrame:
    """Rental rows booked in ``[lo, hi)``; the range reaches the Parquet scan."""
    return filter_between(_src(spark, source_dir, "rental"), "rental_date", _ts(lo), _ts(hi))


def filter_equals_category(spark: SparkSession, source_dir: str, value: str = "Sci-Fi") -> DataFrame:
    """Films whose category equals ``value`` exactly."""
    return filter_equals(_src(spark, source_dir, "film"), "category", value)


def _ts(value: dt.datetime | str) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


# --- aggregates -------------------------------------------------------------------------------


def sum_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total of all payments, each payment counted once."""
    payment = _src(spark, source_dir, "payment").select("payment_id", "amount").dropDuplicates(["payment_id"])
    return payment.agg(F.round(money_sum(), 2).cast("decimal(18,2)").alias("total"))


# --- joins ------------------------------------------------------------------------------------


def join_inner_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each rental's film, through its copy, and store, through its staff member."""
    rentals = _rentals(spark, source_dir)
    chained = rentals.join(facts.copy_films(_src(spark, source_dir, "inventory")), "inventory_id").join(
        facts.staff_stores(_src(spark, source_dir, "staff"), _src(spark, source_dir, "store")), "staff_id"
    )
    return chained.select("rental_id", "film_id", "store_id")


def join_left_outer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments attached to rentals; unpaid rentals keep null payment columns."""
    rentals = _rentals(spark, source_dir).select("rental_id")
    joined = facts.attach_payments(rentals, _src(spark, source_dir, "payment"), "left")
    return joined.select("rental_id", "payment_id", "amount", "payment_date")


def join_existence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals whose customer exists and whose copy's film exists."""
    rentals = _rentals(spark, source_dir).select("rental_id", "customer_id", "inventory_id")
    copies = facts.copy_films(_src(spark, source_dir, "inventory"), _src(spark, source_dir, "film"))
    known_copy = join_existing(rentals, copies, "inventory_id")
    return join_existing(known_copy, _src(spark, source_dir, "renter"), "customer_id").select(
        "rental_id", "customer_id"
    )


def sql_over_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The all-rental SQL statement run over a map of names to tables."""
    tables = {
        "rental": facts.bookings(_src(spark, source_dir, "rental")),
        "payment": _src(spark, source_dir, "payment").dropDuplicates(["payment_id"]),
        "customer": _src(spark, source_dir, "renter"),
        "inventory": _src(spark, source_dir, "inventory"),
        "film": _src(spark, source_dir, "film"),
        "staff": _src(spark, source_dir, "staff"),
        "store": _src(spark, source_dir, "store"),
    }
    return run_sql(spark, facts.ALL_RENTALS_STATEMENT, tables)


# --- set operations ---------------------------------------------------------------------------


def union_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, then staff, stacked by column name with nulls for missing columns."""
    return stack(_src(spark, source_dir, "renter"), _src(spark, source_dir, "staff"))


# DuckDB statements over the source tables that state each query's rows.
_ONE_PER_RENTAL = """WITH r AS (SELECT rental_id, rental_date FROM rental
    QUALIFY row_number() OVER (PARTITION BY rental_id
                               ORDER BY rental_date IS NOT NULL DESC, last_update DESC) = 1)"""


def _basic_sql() -> dict[str, str]:
    from starloom.plans.calendar import CALENDAR_SQL_COLUMNS
    from starloom.plans.facts import ALL_FACT_SQL, PAID_FACT_SQL, RENTAL_ENRICH_SQL

    holiday = CALENDAR_SQL_COLUMNS.split("(  (", 1)[1].rsplit(") AS is_holiday", 1)[0]
    days = "SELECT DISTINCT CAST(rental_date AS DATE) AS d FROM rental WHERE rental_date IS NOT NULL"
    return {
        "distinct_dates": f"SELECT d AS rental_day FROM ({days})",
        "sort_dates": f"SELECT d AS rental_day FROM ({days}) ORDER BY d",
        "flag_holiday": f"SELECT d AS rental_day, ((({holiday})) AS is_holiday FROM ({days})",
        "holiday_calendar_us": f"""WITH b AS (SELECT min(year(rental_date)) AS lo, max(year(rental_date)) AS hi FROM rental),
s AS (SELECT CAST(unnest(generate_series(make_date(lo, 1, 1), make_date(hi, 12, 31), INTERVAL 1 DAY)) AS DATE) AS d
      FROM b WHERE lo IS NOT NULL)
SELECT d AS date,
       NOT ((month(d) = 1 AND day(d) = 1) OR (month(d) = 6 AND day(d) = 19 AND year(d) >= 2021)
            OR (month(d) = 7 AND day(d) = 4) OR (month(d) = 11 AND day(d) = 11) OR (month(d) = 12 AND day(d) = 25)
            OR (isodow(d) = 1 AND month(d) = 1 AND day(d) BETWEEN 15 AND 21 AND year(d) >= 1986)
            OR (isodow(d) = 1 AND month(d) = 2 AND day(d) BETWEEN 15 AND 21)
            OR (isodow(d) = 1 AND month(d) = 5 AND day(d) >= 25)
            OR (isodow(d) = 1 AND month(d) = 9 AND day(d) <= 7)
            OR (isodow(d) = 1 AND month(d) = 10 AND day(d) BETWEEN 8 AND 14)
            OR (isodow(d) = 4 AND month(d) = 11 AND day(d) BETWEEN 22 AND 28)) AS is_observed
FROM s WHERE ((({holiday}))""",
        "first_by_key": f"""WITH f AS ({PAID_FACT_SQL})
SELECT d AS rental_date, {CALENDAR_SQL_COLUMNS}
FROM (SELECT DISTINCT CAST(rental_date AS DATE) AS d FROM f WHERE rental_date IS NOT NULL)
ORDER BY date_id LIMIT 1""",
        "dim_date_load": f"""WITH f AS ({PAID_FACT_SQL})
SELECT d AS rental_date, {CALENDAR_SQL_COLUMNS}
FROM (SELECT DISTINCT CAST(rental_date AS DATE) AS d FROM f WHERE rental_date IS NOT NULL)""",
        "dim_date_dense": f"""WITH f AS ({ALL_FACT_SQL}),
b AS (SELECT min(CAST(rental_date AS DATE)) AS lo, max(CAST(rental_date AS DATE)) AS hi FROM f)
SELECT d AS date, {CALENDAR_SQL_COLUMNS}
FROM (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b WHERE lo IS NOT NULL)""",
        "date_spine": """WITH b AS (SELECT min(CAST(rental_date AS DATE)) AS lo, max(CAST(rental_date AS DATE)) AS hi
           FROM rental)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date, CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day, CAST(isodow(d) - 1 AS INTEGER) AS weekday
FROM (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b WHERE lo IS NOT NULL)""",
        "to_date": f"{_ONE_PER_RENTAL} SELECT rental_id, CAST(rental_date AS DATE) AS rental_day FROM r",
        "date_key": f"{_ONE_PER_RENTAL} SELECT rental_id, CAST(strftime(rental_date, '%Y%m%d') AS INTEGER) AS date_id FROM r",
        "date_parts": f"""{_ONE_PER_RENTAL}
SELECT rental_id, CAST(day(rental_date) AS INTEGER) AS day, CAST(month(rental_date) AS INTEGER) AS month,
       CAST(year(rental_date) AS INTEGER) AS year, CAST(quarter(rental_date) AS INTEGER) AS quarter FROM r""",
        "day_name": f"{_ONE_PER_RENTAL} SELECT rental_id, dayname(rental_date) AS day_of_week FROM r",
        "iso_week": f"{_ONE_PER_RENTAL} SELECT rental_id, CAST(weekofyear(rental_date) AS INTEGER) AS week_of_year FROM r",
        "is_weekend": f"""{_ONE_PER_RENTAL}
SELECT rental_id, CAST(isodow(rental_date) - 1 AS INTEGER) AS weekday, isodow(rental_date) >= 6 AS is_weekend FROM r""",
        "rental_enrich": RENTAL_ENRICH_SQL,
        "project_columns": "SELECT rental_id, rental_date AS booked_at, customer_id, staff_id FROM rental",
        "rename_key": """SELECT film_id AS film_key, title, description, release_year, language_id, rental_duration,
       rental_rate, length, replacement_cost, rating, special_features, category, last_update FROM film""",
        "derive_column": "SELECT *, CAST(strftime(payment_date, '%Y%m%d') AS INTEGER) AS pay_date_id FROM payment",
        "literal_column": "SELECT *, 'static' AS partition_date FROM inventory",
        "full_name": """SELECT customer_id, concat_ws(' ', first_name, last_name) AS full_name FROM renter
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1""",
        "filter_at_source": """SELECT * FROM rental
WHERE rental_date >= TIMESTAMP '2024-01-01 00:00:00' AND rental_date < TIMESTAMP '2024-04-01 00:00:00'""",
        "filter_equals": "SELECT * FROM film WHERE category = 'Sci-Fi'",
        "sum_amount": """SELECT CAST(round(sum(amount), 2) AS DECIMAL(18,2)) AS total
FROM (SELECT DISTINCT payment_id, amount FROM payment)""",
        "join_inner_chain": """WITH r AS (SELECT DISTINCT rental_id, inventory_id, staff_id FROM rental)
SELECT r.rental_id, i.film_id, st.store_id FROM r
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN staff st ON st.staff_id = r.staff_id
JOIN store s ON s.store_id = st.store_id""",
        "join_left_outer": """WITH r AS (SELECT DISTINCT rental_id FROM rental),
p AS (SELECT DISTINCT payment_id, rental_id, amount, payment_date FROM payment)
SELECT r.rental_id, p.payment_id, p.amount, p.payment_date FROM r LEFT JOIN p ON p.rental_id = r.rental_id""",
        "join_existence": """WITH r AS (SELECT DISTINCT rental_id, customer_id, inventory_id FROM rental)
SELECT rental_id, customer_id FROM r
WHERE customer_id IN (SELECT customer_id FROM renter)
  AND inventory_id IN (SELECT i.inventory_id FROM inventory i JOIN film f ON f.film_id = i.film_id)""",
        "sql_over_tables": f"SELECT * EXCLUDE (partition_date) FROM ({ALL_FACT_SQL})",
        "union_by_name": """SELECT customer_id, store_id, first_name, last_name, email, address, active, create_date,
       last_update, NULL::BIGINT AS staff_id, NULL::VARCHAR AS username FROM renter
UNION ALL
SELECT NULL::BIGINT, store_id, first_name, last_name, email, NULL::VARCHAR, active, NULL::TIMESTAMP,
       last_update, staff_id, username FROM staff""",
    }


BASIC_SQL = _basic_sql()
