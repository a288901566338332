"""US federal holidays as column predicates.

The calendar is expressed as rules over a date's month, day of month and
weekday, so flagging a day is a scalar expression: no holiday table has to be
shipped to executors, and any range of years is covered.

Rules (actual days):

- fixed dates: 1 January, 19 June (from 2021), 4 July, 11 November, 25 December;
- Mondays: third of January (from 1986), third of February, last of May,
  first of September, second of October;
- Thursday: fourth of November.

A fixed-date holiday that falls on a Saturday is also observed on the Friday
before, and one on a Sunday on the Monday after. Both the actual and the
observed day are flagged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import ColumnOrName, calendar_date

MONDAY, THURSDAY, FRIDAY = 0, 3, 4

# First year of the holidays that did not always exist.
MLK_DAY_FIRST_YEAR = 1986
JUNETEENTH_FIRST_YEAR = 2021


def _is_fixed_date_holiday(d: Column) -> Column:
    m, dom, y = F.month(d), F.dayofmonth(d), F.year(d)
    return (
        ((m == 1) & (dom == 1))
        | ((m == 6) & (dom == 19) & (y >= JUNETEENTH_FIRST_YEAR))
        | ((m == 7) & (dom == 4))
        | ((m == 11) & (dom == 11))
        | ((m == 12) & (dom == 25))
    )


def _is_weekday_rule_holiday(d: Column) -> Column:
    m, dom, y, wd = F.month(d), F.dayofmonth(d), F.year(d), F.weekday(d)
    nth = F.floor((dom - 1) / 7) + 1
    last_of_month = dom + 7 > F.dayofmonth(F.last_day(d))
    mondays = (
        ((m == 1) & (nth == 3) & (y >= MLK_DAY_FIRST_YEAR))
        | ((m == 2) & (nth == 3))
        | ((m == 5) & last_of_month)
        | ((m == 9) & (nth == 1))
        | ((m == 10) & (nth == 2))
    )
    thanksgiving = (m == 11) & (nth == 4)
    return ((wd == MONDAY) & mondays) | ((wd == THURSDAY) & thanksgiving)


def is_us_federal_holiday(c: ColumnOrName) -> Column:
    """True when the calendar day of ``c`` is a US federal holiday or its
    observed day; false otherwise, null for a null date."""
    d = calendar_date(c)
    wd = F.weekday(d)
    observed = ((wd == FRIDAY) & _is_fixed_date_holiday(F.date_add(d, 1))) | (
        (wd == MONDAY) & _is_fixed_date_holiday(F.date_sub(d, 1))
    )
    return _is_fixed_date_holiday(d) | _is_weekday_rule_holiday(d) | observed


def holidays_between(days: DataFrame, date_column: str = "date") -> DataFrame:
    """The holidays among the days of a one-column table of dates, with
    ``is_observed`` true when the day is only the observed stand-in."""
    d = F.col(date_column)
    actual = _is_fixed_date_holiday(d) | _is_weekday_rule_holiday(d)
    return days.where(is_us_federal_holiday(d)).select(d.alias("date"), (~actual).alias("is_observed"))


def holiday_calendar_us(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Every US federal holiday and observed day from 1 January of
    ``first_year`` to 31 December of ``last_year``: columns ``date`` and
    ``is_observed`` (true when the day is only the observed stand-in).

    The observed Friday of a Saturday 1 January falls on 31 December of the
    year before, so it is listed under that year.
    """
    from starloom.plans.calendar import date_spine

    if first_year > last_year:
        raise ValueError(f"first_year {first_year} is after last_year {last_year}")
    return holidays_between(date_spine(spark, f"{first_year}-01-01", f"{last_year}-12-31", date_column="date"))
