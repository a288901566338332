"""Calendar expressions over dates and wall-clock timestamps.

Every function takes and returns a ``Column`` built from Spark's own date
functions, so the work stays in the JVM inside whole-stage code generation.
Timestamps are read as wall-clock values: ``timestamp_ntz`` input is never
shifted by the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The calendar attributes of one day, in the order the date dimension lists them.
CALENDAR_COLUMNS = (
    "date_id",
    "day",
    "month",
    "year",
    "day_of_week",
    "week_of_year",
    "quarter",
    "is_weekend",
    "is_holiday",
)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(c: ColumnOrName) -> Column:
    """The calendar day of a date, wall-clock timestamp or ISO date string.

    The time of day is dropped without a time-zone conversion for
    ``timestamp_ntz`` and ``date`` input. A malformed string raises under
    ANSI mode, as Spark does.
    """
    return F.to_date(_col(c))


def date_key(c: ColumnOrName) -> Column:
    """Integer ``yyyyMMdd`` key of the calendar day of ``c``; null stays null.

    Built arithmetically (year * 10000 + month * 100 + day) rather than by
    formatting and parsing a string.
    """
    d = calendar_date(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday_number(c: ColumnOrName) -> Column:
    """Day of the week with Monday as 0 and Sunday as 6."""
    return F.weekday(calendar_date(c))


def is_weekend(c: ColumnOrName) -> Column:
    """True on Saturday and Sunday, null for a null date."""
    return weekday_number(c) >= 5


def day_name(c: ColumnOrName) -> Column:
    """Full English weekday name, such as 'Thursday'."""
    return F.date_format(calendar_date(c), "EEEE")


def iso_week(c: ColumnOrName) -> Column:
    """ISO 8601 week number, 1 to 53; weeks start on Monday."""
    return F.weekofyear(calendar_date(c))


def month_label(c: ColumnOrName) -> Column:
    """The month of ``c`` as the string 'yyyy-MM', null for a null date."""
    return F.date_format(calendar_date(c), "yyyy-MM")


def calendar_attributes(d: ColumnOrName) -> list[Column]:
    """All calendar attributes of a date column, named as in the date dimension.

    ``d`` must already be a ``date``; it is converted once by the caller so
    that the attributes share one expression.
    """
    from starloom.functions.holidays import is_us_federal_holiday

    day = _col(d)
    return [
        date_key(day).alias("date_id"),
        F.dayofmonth(day).alias("day"),
        F.month(day).alias("month"),
        F.year(day).alias("year"),
        day_name(day).alias("day_of_week"),
        iso_week(day).alias("week_of_year"),
        F.quarter(day).alias("quarter"),
        is_weekend(day).alias("is_weekend"),
        is_us_federal_holiday(day).alias("is_holiday"),
    ]
