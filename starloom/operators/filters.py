"""Row filters that Catalyst pushes into the scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.columns import require_columns


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly.

    Strings compare case- and blank-sensitively; a null never matches.
    """
    require_columns(df, [column])
    return df.where(F.col(column) == F.lit(value))


def filter_between(
    df: DataFrame,
    column: str,
    lo: object | None = None,
    hi: object | None = None,
) -> DataFrame:
    """Rows with ``lo <= column < hi``; either bound may be left open.

    The comparison is against literals of the column's own type, so on a
    Parquet scan it appears under ``PushedFilters`` and row groups outside
    the range are skipped. Null values never match.
    """
    require_columns(df, [column])
    cond = F.col(column).isNotNull()
    if lo is not None:
        cond = cond & (F.col(column) >= _typed_literal(df, column, lo))
    if hi is not None:
        cond = cond & (F.col(column) < _typed_literal(df, column, hi))
    return df.where(cond)


def _typed_literal(df: DataFrame, column: str, value: object):
    """``value`` as a literal of the column's own type.

    Dates and times go through their ISO text, so a wall-clock
    ``timestamp_ntz`` bound is never shifted by the session time zone; the
    cast is folded at planning time and the bound still reaches the scan.
    """
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast(df.schema[column].dataType)


def filter_calendar_days(
    df: DataFrame,
    column: str,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Rows whose timestamp ``column`` falls on a calendar day from ``start``
    to ``end``, both included.

    Expressed as a half-open timestamp range so the predicate reaches the
    scan. A start after the end is an error.
    """
    start, end = _as_date(start), _as_date(end)
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    return filter_between(df, column, lo, hi)


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
