"""Column expressions: calendar parts, date keys, US holidays and names."""

from starloom.functions.dates import (
    CALENDAR_COLUMNS,
    calendar_attributes,
    calendar_date,
    date_key,
    day_name,
    is_weekend,
    iso_week,
    month_label,
    weekday_number,
)
from starloom.functions.holidays import holiday_calendar_us, is_us_federal_holiday
from starloom.functions.names import full_name

__all__ = [
    "CALENDAR_COLUMNS",
    "calendar_attributes",
    "calendar_date",
    "date_key",
    "day_name",
    "full_name",
    "holiday_calendar_us",
    "is_us_federal_holiday",
    "is_weekend",
    "iso_week",
    "month_label",
    "weekday_number",
]
