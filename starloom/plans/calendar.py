"""Date dimensions.

``dim_date`` is sparse: one row per calendar day that occurs in a fact.
``dim_date_dense`` covers every day from a fact's first to its last day.
Both carry the same attributes (``starloom.functions.CALENDAR_COLUMNS``).

Days are de-duplicated before any attribute is derived, so the attribute
expressions run once per distinct day, not once per fact row; the distinct
is a hash aggregate with map-side combine, so each task ships at most one row
per day it saw.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import calendar_attributes, calendar_date, date_key, weekday_number
from starloom.operators.columns import require_columns

DIM_DATE_COLUMNS = ["rental_date", "date_id", "day", "month", "year", "day_of_week", "week_of_year",
                    "quarter", "is_weekend", "is_holiday"]


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str, date_column: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Generated with ``spark.range`` so the days are spread over tasks. A start
    after the end is an error (Spark's ``sequence`` would count down).
    """
    lo, hi = _as_date(start), _as_date(end)
    if lo > hi:
        raise ValueError(f"start {lo} is after end {hi}")
    n_days = (hi - lo).days + 1
    return spark.range(n_days).select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias(date_column))


def calendar_range(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every day from ``start`` to ``end``, both included: ``date_key``
    (yyyyMMdd), ``date``, ``year``, ``month``, ``day`` and ``weekday``
    (Monday 0). A start after the end is an error."""
    return date_spine(spark, start, end).select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        weekday_number("date").alias("weekday"),
    )


def with_calendar(days: DataFrame, date_column: str) -> DataFrame:
    """Append the calendar attributes of a ``date`` column."""
    return days.select(date_column, *calendar_attributes(F.col(date_column)))


def distinct_days(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """The distinct non-null calendar days of a date or timestamp column."""
    require_columns(df, [column])
    out = name or column
    return df.select(calendar_date(column).alias(out)).where(F.col(out).isNotNull()).distinct()


def dim_date(fact: DataFrame, date_column: str = "rental_date") -> DataFrame:
    """Sparse date dimension over the distinct days of ``date_column``.

    Null dates are dropped; an empty fact gives an empty table with the full
    schema.
    """
    days = distinct_days(fact, date_column, "rental_date")
    return with_calendar(days, "rental_date")


def dense_calendar(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Every day from ``start`` to ``end`` with its calendar attributes."""
    return with_calendar(date_spine(spark, start, end, "date"), "date")


def dim_date_dense(fact: DataFrame, date_column: str = "rental_date") -> DataFrame:
    """Every day from the first to the last calendar day of ``date_column``.

    The range is found with one aggregate and expanded inside Spark, so no
    value passes through the Spark driver; empty or all-null input gives no
    rows.
    """
    require_columns(fact, [date_column])
    day = calendar_date(date_column)
    bounds = fact.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return with_calendar(days, "date")


def sort_days(days: DataFrame, column: str) -> DataFrame:
    """Days in ascending order (a range-partitioned global sort)."""
    return days.orderBy(F.col(column).asc())


def first_by_key(df: DataFrame, key: str) -> DataFrame:
    """The row with the smallest ``key``; a top-1 that keeps one candidate
    per task rather than sorting the table."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(1)


# DuckDB expression of the calendar attributes of a DATE column ``d``.
CALENDAR_SQL_COLUMNS = """
CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id,
CAST(day(d) AS INTEGER) AS day,
CAST(month(d) AS INTEGER) AS month,
CAST(year(d) AS INTEGER) AS year,
dayname(d) AS day_of_week,
CAST(weekofyear(d) AS INTEGER) AS week_of_year,
CAST(quarter(d) AS INTEGER) AS quarter,
isodow(d) >= 6 AS is_weekend,
(  (month(d) = 1 AND day(d) = 1) OR (month(d) = 6 AND day(d) = 19 AND year(d) >= 2021)
 OR (month(d) = 7 AND day(d) = 4) OR (month(d) = 11 AND day(d) = 11) OR (month(d) = 12 AND day(d) = 25)
 OR (isodow(d) = 5 AND ((month(d + 1) = 1 AND day(d + 1) = 1)
        OR (month(d + 1) = 6 AND day(d + 1) = 19 AND year(d + 1) >= 2021)
        OR (month(d + 1) = 7 AND day(d + 1) = 4) OR (month(d + 1) = 11 AND day(d + 1) = 11)
        OR (month(d + 1) = 12 AND day(d + 1) = 25)))
 OR (isodow(d) = 1 AND ((month(d - 1) = 1 AND day(d - 1) = 1)
        OR (month(d - 1) = 6 AND day(d - 1) = 19 AND year(d - 1) >= 2021)
        OR (month(d - 1) = 7 AND day(d - 1) = 4) OR (month(d - 1) = 11 AND day(d - 1) = 11)
        OR (month(d - 1) = 12 AND day(d - 1) = 25)))
 OR (isodow(d) = 1 AND month(d) = 1 AND day(d) BETWEEN 15 AND 21 AND year(d) >= 1986)
 OR (isodow(d) = 1 AND month(d) = 2 AND day(d) BETWEEN 15 AND 21)
 OR (isodow(d) = 1 AND month(d) = 5 AND day(d) >= 25)
 OR (isodow(d) = 1 AND month(d) = 9 AND day(d) <= 7)
 OR (isodow(d) = 1 AND month(d) = 10 AND day(d) BETWEEN 8 AND 14)
 OR (isodow(d) = 4 AND month(d) = 11 AND day(d) BETWEEN 22 AND 28)
) AS is_holiday
"""
