"""Analyst reports over the rental star.

Every report aggregates the fact before it meets a dimension. Grouped
aggregates run in two phases (per task, then per key after the shuffle), so
a hot key such as the walk-in customer account or a blockbuster film is
combined on the map side and never reaches one task row by row; the
dimension is then joined to an aggregate whose size is bounded by the
dimension's, not the fact's.

A rental belongs to exactly one film, customer, staff member and day, so its
payments can be summed before any of these are grouped, and counts per finer
key add up exactly to the coarser one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import calendar_attributes, calendar_date, day_name, is_weekend
from starloom.functions.holidays import is_us_federal_holiday

MONEY = "decimal(18,2)"


def money_sum(column: str = "amount") -> F.Column:
    """Exact sum of a decimal amount as ``decimal(18,2)``.

    Amounts are widened before summing so a very large fact cannot overflow
    the narrow source type.
    """
    return F.sum(F.col(column).cast(MONEY)).cast(MONEY)


def _paid_money() -> F.Column:
    return F.coalesce(money_sum(), F.lit(0).cast(MONEY))


def count_rentals(fact: DataFrame, *keys: str) -> DataFrame:
    """Rentals, paid rentals and revenue per ``keys``, which every row of a
    rental shares.

    Payments are first summed per rental, on the key the fact is already
    grouped by, so plain counts follow where distinct ones would copy rows.
    """
    rentals = fact.groupBy("rental_id", *keys).agg(F.count("amount").alias("payments"), money_sum().alias("amount"))
    return rentals.groupBy(*keys).agg(
        F.count("rental_id").alias("rentals"),
        F.count(F.when(F.col("payments") > 0, F.col("rental_id"))).alias("paid_rentals"),
        _paid_money().alias("revenue"),
    )


def revenue_by_store_month(paid_fact: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Paid revenue and payment count per store and calendar month of rental."""
    d = calendar_date("rental_date")
    monthly = (
        paid_fact.where(F.col("rental_date").isNotNull())
        .groupBy("store_id", F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(money_sum().alias("revenue"), F.count(F.lit(1)).alias("payments"))
    )
    stores = dim_store.select(F.col("store_key").alias("store_id"), "city")
    return monthly.join(stores, "store_id").select("store_id", "city", "year", "month", "revenue", "payments")


def revenue_by_category(all_fact: DataFrame, dim_film: DataFrame) -> DataFrame:
    """Rentals, paid rentals and revenue per film category as stored."""
    per_film = count_rentals(all_fact, "film_id")
    films = dim_film.select(F.col("film_key").alias("film_id"), "category")
    return (
        per_film.join(films, "film_id")
        .groupBy("category")
        .agg(
            F.sum("rentals").cast("bigint").alias("rentals"),
            F.sum("paid_rentals").cast("bigint").alias("paid_rentals"),
            F.sum("revenue").cast(MONEY).alias("revenue"),
        )
    )


def revenue_by_calendar_flags(paid_fact: DataFrame) -> DataFrame:
    """Days, payments and revenue on weekends and holidays versus other days.

    Per-day totals are computed first; each day's flags are then columns of it.
    """
    day = calendar_date("rental_date")
    daily = (
        paid_fact.where(F.col("date_id").isNotNull())
        .groupBy(day.alias("rental_date"))
        .agg(money_sum().alias("revenue"), F.count(F.lit(1)).alias("payments"))
    )
    return (
        daily.select("revenue", "payments", *calendar_attributes(F.col("rental_date")))
        .groupBy("is_weekend", "is_holiday")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.sum("payments").cast("bigint").alias("payments"),
            F.sum("revenue").cast(MONEY).alias("revenue"),
        )
    )


def top_films_by_store(all_fact: DataFrame, film: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most rented films of each store by distinct rentals; ties go
    to the smaller ``film_id``.

    The rank filter is applied per task before the shuffle (Spark's window
    group limit), so each task sends at most ``k`` films per store.
    """
    counts = all_fact.groupBy("store_id", "film_id").agg(F.countDistinct("rental_id").alias("rentals"))
    order = Window.partitionBy("store_id").orderBy(F.col("rentals").desc(), F.col("film_id").asc())
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    titles = film.select("film_id", "title")
    return top.join(titles, "film_id", "left").select(
        "store_id", F.col("rank").cast("int").alias("rank"), "film_id", "title", "rentals"
    )


def customer_rental_summary(all_fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Rentals, money paid and first and last rental per customer of the
    dimension; customers without rentals get zeros and null dates."""
    per_customer = all_fact.groupBy(F.col("customer_id").alias("customer_key")).agg(
        F.countDistinct("rental_id").alias("rentals"),
        money_sum().alias("paid"),
        F.min("rental_date").alias("first_rental"),
        F.max("rental_date").alias("last_rental"),
    )
    joined = dim_customer.select("customer_key", "full_name").join(per_customer, "customer_key", "left")
    return joined.select(
        "customer_key",
        "full_name",
        F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
        F.coalesce("paid", F.lit(0).cast(MONEY)).alias("paid"),
        "first_rental",
        "last_rental",
    )


def daily_rentals(all_fact: DataFrame) -> DataFrame:
    """Rentals, paid rentals and revenue per booking day (``date_id``)."""
    return count_rentals(all_fact.where(F.col("date_id").isNotNull()), "date_id")


def distinct_customers_by_store_month_approx(all_fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct renting customers per store and month.

    One HyperLogLog sketch (Apache DataSketches) per group, built per task
    and merged after the shuffle, so memory per group is bounded however
    many rentals it has. Small groups are counted from the sketch's exact
    list of hashes; large ones are estimated with a relative standard error
    of about ``1.04 / sqrt(2 ** lg_config_k)`` (0.8% at the default 14).
    """
    d = calendar_date("rental_date")
    return (
        all_fact.where(F.col("rental_date").isNotNull())
        .groupBy("store_id", F.year(d).alias("year"), F.month(d).alias("month"))
        .agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("_sketch"))
        .select("store_id", "year", "month", F.hll_sketch_estimate("_sketch").cast("double").alias("customers"))
    )


def payment_amount_quantiles_by_store(paid_fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of payment amount per store.

    Greenwald-Khanna summaries per group, merged across tasks; the rank
    error is at most ``n / accuracy`` and every returned value occurs in the
    group.
    """
    return paid_fact.groupBy("store_id").agg(
        F.percentile_approx("amount", [0.5, 0.9], accuracy).alias("_q"),
        F.count(F.lit(1)).alias("payments"),
    ).select(
        "store_id",
        F.col("_q")[0].cast("decimal(5,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(5,2)").alias("p90"),
        "payments",
    )


def fact_rental_wide(
    all_fact: DataFrame,
    dim_customer: DataFrame,
    film: DataFrame,
    store: DataFrame,
) -> DataFrame:
    """The all-rental fact with customer, film, store and calendar attributes.

    Every attribute comes from a lookup that is unique on its key, through a
    left join, so no row is dropped or repeated; calendar attributes are
    computed from the rental date by the date dimension's rules. Pass a
    written customer dimension: a hot customer's rows can only be split
    where the other side is read, not aggregated, in the same stage.
    """
    customers = dim_customer.select(F.col("customer_key").alias("customer_id"), "full_name")
    films = film.select("film_id", "title", "category", "rating")
    stores = store.select("store_id", "city")
    d = calendar_date("rental_date")
    return (
        all_fact.join(customers, "customer_id", "left")
        .join(films, "film_id", "left")
        .join(stores, "store_id", "left")
        .select(
            "rental_id",
            "rental_date",
            "date_id",
            "customer_id",
            "film_id",
            "store_id",
            "amount",
            "payment_date",
            "full_name",
            "title",
            "category",
            "rating",
            "city",
            day_name(d).alias("day_of_week"),
            is_weekend(d).alias("is_weekend"),
            is_us_federal_holiday(d).alias("is_holiday"),
        )
    )


def revenue_by_staff_month(rental: DataFrame, payment: DataFrame, staff: DataFrame, store: DataFrame) -> DataFrame:
    """Rentals, paid rentals and revenue per staff member and calendar month
    of booking, over rentals whose staff member and store are known (as in
    the facts). Payment copies count once; undated rentals are left out.

    Busy staff members are combined per task before the shuffle (partial
    aggregation), and the staff map is joined to rentals, not the reverse.
    """
    from starloom.plans.facts import attach_payments, bookings, staff_stores

    d = calendar_date("rental_date")
    booked = bookings(rental).where(F.col("rental_date").isNotNull()).join(staff_stores(staff, store), "staff_id")
    paid = attach_payments(booked.select("rental_id", "rental_date", "staff_id"), payment, "left")
    return count_rentals(paid.withColumns({"year": F.year(d), "month": F.month(d)}), "staff_id", "year", "month")


def lapsed_customers(all_fact: DataFrame, dim_customer: DataFrame, as_of: str = "2026-01-01", days: int = 90) -> DataFrame:
    """Customers of the dimension whose last rental in the all-rental fact
    was booked more than ``days`` calendar days before ``as_of``, with that
    rental's time and the days since. Customers who never rented are not
    listed (they have no last rental)."""
    last = all_fact.groupBy(F.col("customer_id").alias("customer_key")).agg(F.max("rental_date").alias("last_rental"))
    since = F.datediff(F.lit(as_of).cast("date"), calendar_date("last_rental"))
    return (
        dim_customer.select("customer_key", "full_name")
        .join(last, "customer_key")
        .select("customer_key", "full_name", "last_rental", since.cast("int").alias("days_since"))
        .where(F.col("days_since") > days)
    )


# DuckDB statements over the source tables that state each report's rows.
def _over(fact_sql: str) -> str:
    return f"WITH f AS ({fact_sql})"


def _report_sql():
    from starloom.plans.calendar import CALENDAR_SQL_COLUMNS
    from starloom.plans.dimensions import DIM_CUSTOMER_SQL
    from starloom.plans.facts import ALL_FACT_SQL, PAID_FACT_SQL

    paid, every = _over(PAID_FACT_SQL), _over(ALL_FACT_SQL)
    calendar = f"SELECT d, {CALENDAR_SQL_COLUMNS} FROM (SELECT DISTINCT CAST(rental_date AS DATE) AS d FROM f)"
    return {
        "revenue_by_store_month": f"""{paid}
SELECT f.store_id, s.city, CAST(year(f.rental_date) AS INTEGER) AS year,
       CAST(month(f.rental_date) AS INTEGER) AS month,
       CAST(sum(f.amount) AS DECIMAL(18,2)) AS revenue, count(*) AS payments
FROM f JOIN store s ON s.store_id = f.store_id
WHERE f.rental_date IS NOT NULL GROUP BY ALL""",
        "revenue_by_category": f"""{every}
SELECT fm.category, count(DISTINCT f.rental_id) AS rentals,
       count(DISTINCT f.rental_id) FILTER (WHERE f.amount IS NOT NULL) AS paid_rentals,
       CAST(COALESCE(sum(f.amount), 0) AS DECIMAL(18,2)) AS revenue
FROM f JOIN film fm ON fm.film_id = f.film_id GROUP BY fm.category""",
        "revenue_by_calendar_flags": f"""{paid}, cal AS ({calendar})
SELECT cal.is_weekend, cal.is_holiday, count(DISTINCT f.date_id) AS days, count(*) AS payments,
       CAST(sum(f.amount) AS DECIMAL(18,2)) AS revenue
FROM f JOIN cal ON cal.date_id = f.date_id GROUP BY ALL""",
        "top_films_by_store": f"""{every},
c AS (SELECT store_id, film_id, count(DISTINCT rental_id) AS rentals FROM f GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY rentals DESC, film_id) AS rank FROM c)
SELECT r.store_id, CAST(r.rank AS INTEGER) AS rank, r.film_id, fm.title, r.rentals
FROM r LEFT JOIN film fm ON fm.film_id = r.film_id WHERE r.rank <= 10""",
        "customer_rental_summary": f"""{every}, dc AS ({DIM_CUSTOMER_SQL}),
a AS (SELECT customer_id, count(DISTINCT rental_id) AS rentals, sum(amount) AS paid,
             min(rental_date) AS first_rental, max(rental_date) AS last_rental FROM f GROUP BY 1)
SELECT dc.customer_key, dc.full_name, COALESCE(a.rentals, 0) AS rentals,
       CAST(COALESCE(a.paid, 0) AS DECIMAL(18,2)) AS paid, a.first_rental, a.last_rental
FROM dc LEFT JOIN a ON a.customer_id = dc.customer_key""",
        "daily_rentals": f"""{every}
SELECT date_id, count(DISTINCT rental_id) AS rentals,
       count(DISTINCT rental_id) FILTER (WHERE amount IS NOT NULL) AS paid_rentals,
       CAST(COALESCE(sum(amount), 0) AS DECIMAL(18,2)) AS revenue
FROM f WHERE date_id IS NOT NULL GROUP BY date_id""",
        "revenue_by_staff_month": """WITH r AS (SELECT rental_id, rental_date, staff_id FROM rental
           QUALIFY row_number() OVER (PARTITION BY rental_id
                                      ORDER BY rental_date IS NOT NULL DESC, last_update DESC) = 1),
p AS (SELECT DISTINCT payment_id, rental_id, amount FROM payment WHERE rental_id IS NOT NULL),
k AS (SELECT r.* FROM r JOIN staff st ON st.staff_id = r.staff_id JOIN store s ON s.store_id = st.store_id
      WHERE r.rental_date IS NOT NULL)
SELECT k.staff_id, CAST(year(k.rental_date) AS INTEGER) AS year, CAST(month(k.rental_date) AS INTEGER) AS month,
       count(DISTINCT k.rental_id) AS rentals,
       count(DISTINCT k.rental_id) FILTER (WHERE p.amount IS NOT NULL) AS paid_rentals,
       CAST(COALESCE(sum(p.amount), 0) AS DECIMAL(18,2)) AS revenue
FROM k LEFT JOIN p ON p.rental_id = k.rental_id GROUP BY ALL""",
        "lapsed_customers": f"""{every}, dc AS ({DIM_CUSTOMER_SQL}),
l AS (SELECT customer_id, max(rental_date) AS last_rental FROM f GROUP BY 1)
SELECT dc.customer_key, dc.full_name, l.last_rental,
       CAST(date_diff('day', CAST(l.last_rental AS DATE), DATE '2026-01-01') AS INTEGER) AS days_since
FROM dc JOIN l ON l.customer_id = dc.customer_key
WHERE date_diff('day', CAST(l.last_rental AS DATE), DATE '2026-01-01') > 90""",
        "fact_rental_wide": f"""{every}, dc AS ({DIM_CUSTOMER_SQL}), cal AS ({calendar})
SELECT f.rental_id, f.rental_date, f.date_id, f.customer_id, f.film_id, f.store_id, f.amount,
       f.payment_date, dc.full_name, fm.title, fm.category, fm.rating, s.city,
       cal.day_of_week, cal.is_weekend, cal.is_holiday
FROM f
LEFT JOIN dc ON dc.customer_key = f.customer_id
LEFT JOIN film fm ON fm.film_id = f.film_id
LEFT JOIN store s ON s.store_id = f.store_id
LEFT JOIN cal ON cal.d = CAST(f.rental_date AS DATE)""",
    }


REPORT_SQL = _report_sql()
