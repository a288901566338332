import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.functions import (
    calendar_attributes,
    date_key,
    day_name,
    full_name,
    holiday_calendar_us,
    is_us_federal_holiday,
    is_weekend,
    iso_week,
    weekday_number,
)
from starloom.plans.calendar import calendar_range, date_spine, dense_calendar


def _one_date(spark, value):
    return spark.createDataFrame([(value,)], "d date")


@pytest.mark.parametrize(
    "day, week, year, name, holiday",
    [
        (dt.date(2021, 1, 1), 53, 2021, "Friday", True),
        (dt.date(2024, 12, 30), 1, 2024, "Monday", False),
        (dt.date(2024, 2, 29), 9, 2024, "Thursday", False),
        (dt.date(2021, 12, 31), 52, 2021, "Friday", True),
        (dt.date(2022, 1, 1), 52, 2022, "Saturday", True),
        (dt.date(2020, 6, 19), 25, 2020, "Friday", False),
        (dt.date(2023, 6, 19), 25, 2023, "Monday", True),
    ],
)
def test_calendar_edge_days(spark, day, week, year, name, holiday):
    row = _one_date(spark, day).select(*calendar_attributes("d")).first()
    assert row["week_of_year"] == week
    assert row["year"] == year
    assert row["day_of_week"] == name
    assert row["is_holiday"] is holiday
    assert row["date_id"] == day.year * 10000 + day.month * 100 + day.day


def test_quarter_uses_calendar_year(spark):
    row = _one_date(spark, dt.date(2024, 12, 30)).select(*calendar_attributes("d")).first()
    assert (row["year"], row["quarter"], row["week_of_year"]) == (2024, 4, 1)


def test_weekend_and_weekday_numbers(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 3),), (dt.date(2025, 1, 4),), (dt.date(2025, 1, 5),)], "d date")
    got = [(r[0], r[1]) for r in df.orderBy("d").select(weekday_number("d"), is_weekend("d")).collect()]
    assert got == [(4, False), (5, True), (6, True)]


def test_wall_clock_timestamps_keep_their_day(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 23, 59, 59, 999999),), (None,)], "t timestamp_ntz")
        got = df.select(date_key("t").alias("k"), day_name("t").alias("n"), iso_week("t").alias("w")).collect()
        assert (got[0]["k"], got[0]["n"], got[0]["w"]) == (20240229, "Thursday", 9)
        assert (got[1]["k"], got[1]["n"], got[1]["w"]) == (None, None, None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_holiday_calendar_2024_matches_the_federal_list(spark):
    # The eleven US federal holidays of 2024, none of them on a weekend.
    expected = [
        dt.date(2024, 1, 1), dt.date(2024, 1, 15), dt.date(2024, 2, 19), dt.date(2024, 5, 27),
        dt.date(2024, 6, 19), dt.date(2024, 7, 4), dt.date(2024, 9, 2), dt.date(2024, 10, 14),
        dt.date(2024, 11, 11), dt.date(2024, 11, 28), dt.date(2024, 12, 25),
    ]
    got = [r["date"] for r in holiday_calendar_us(spark, 2024, 2024).orderBy("date").collect()]
    assert got == expected


def _brute_force_holidays(year: int) -> set[dt.date]:
    def nth(month, weekday, n):
        first = dt.date(year, month, 1)
        return first + dt.timedelta(days=(weekday - first.weekday()) % 7 + 7 * (n - 1))

    def last_monday(month):
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        d = nxt - dt.timedelta(days=1)
        return d - dt.timedelta(days=d.weekday())

    fixed = [dt.date(year, 1, 1), dt.date(year, 7, 4), dt.date(year, 11, 11), dt.date(year, 12, 25)]
    if year >= 2021:
        fixed.append(dt.date(year, 6, 19))
    days = set(fixed)
    for d in fixed:
        if d.weekday() == 5:
            days.add(d - dt.timedelta(days=1))
        if d.weekday() == 6:
            days.add(d + dt.timedelta(days=1))
    days |= {nth(2, 0, 3), last_monday(5), nth(9, 0, 1), nth(10, 0, 2), nth(11, 3, 4)}
    if year >= 1986:
        days.add(nth(1, 0, 3))
    return days


def test_holiday_rules_match_a_brute_force_calendar(spark):
    days = date_spine(spark, "2015-01-01", "2030-12-31", "d")
    flagged = {r["d"] for r in days.where(is_us_federal_holiday("d")).collect()}
    expected = set()
    for year in range(2014, 2032):
        expected |= _brute_force_holidays(year)
    expected = {d for d in expected if dt.date(2015, 1, 1) <= d <= dt.date(2030, 12, 31)}
    assert flagged == expected


def test_date_range_is_inclusive_and_starts_in_january(spark):
    cal = dense_calendar(spark, "2025-01-01", "2025-01-05")
    assert {"date_id", "date", "year", "month", "day", "day_of_week"} <= set(cal.columns)
    assert cal.count() == 5
    first = cal.orderBy("date_id").first()
    assert (first["year"], first["month"]) == (2025, 1)


def test_calendar_of_a_given_range(spark):
    rows = [tuple(r) for r in calendar_range(spark, "2024-02-27", "2024-03-02").orderBy("date_key").collect()]
    days = [dt.date(2024, 2, 27) + dt.timedelta(n) for n in range(5)]
    assert rows == [(int(f"{d:%Y%m%d}"), d, d.year, d.month, d.day, d.weekday()) for d in days]
    assert calendar_range(spark, "2024-02-27", "2024-03-02").columns == ["date_key", "date", "year", "month", "day", "weekday"]


def test_reversed_date_range_is_an_error(spark):
    with pytest.raises(ValueError):
        calendar_range(spark, "2025-01-05", "2025-01-01")
    with pytest.raises(ValueError):
        date_spine(spark, "2025-01-05", "2025-01-01")


def test_full_name_skips_missing_parts(spark):
    # Made-up names for the test.
    df = spark.createDataFrame(
        [(1, "A", None), (2, None, None), (3, "", "B"), (4, "  Ana ", "Li")], "id int, first_name string, last_name string"
    )
    got = dict(df.select("id", full_name().alias("n")).collect())
    assert got == {1: "A", 2: "", 3: " B", 4: "  Ana  Li"}


def test_null_date_gives_null_attributes(spark):
    row = spark.createDataFrame([(None,)], "d date").select(*calendar_attributes(F.col("d"))).first()
    assert all(v is None for v in row)


def test_calendar_attributes_match_python_for_every_day(spark):
    days = date_spine(spark, "1990-01-01", "2035-12-31", "d")
    got = {r["d"]: r for r in days.select("d", *calendar_attributes("d")).collect()}
    assert len(got) == (dt.date(2035, 12, 31) - dt.date(1990, 1, 1)).days + 1
    for day, row in got.items():
        iso = day.isocalendar()
        expected = (
            day.year * 10000 + day.month * 100 + day.day,
            day.day,
            day.month,
            day.year,
            day.strftime("%A"),
            iso[1],
            (day.month - 1) // 3 + 1,
            day.weekday() >= 5,
        )
        assert tuple(row)[1:9] == expected, day
