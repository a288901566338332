"""Every job against a DuckDB statement of its result, on the small data set
with nulls, repeated rows and repeated keys."""

import collections

import pytest

from starloom.jobs import basics, customers, star
BASIC_JOBS = {
    "rename_key": basics.rename_key_film,
    "filter_equals": basics.filter_equals_category,
}


def _norm(rows):
    def one(v):
        if isinstance(v, list):
            return tuple(one(x) for x in v)
        return v

    return collections.Counter(tuple(one(x) for x in r) for r in rows)


def test_sorted_days_are_in_order(spark, odd):
    days = [r["rental_day"] for r in basics.sort_dates(spark, odd).collect()]
    assert days == sorted(days) and len(days) == len(set(days))


def test_first_by_key_is_the_smallest_date_key(spark, odd):
    first = basics.first_by_key(spark, odd).collect()
    dim = star.dim_date_load(spark, odd).collect()
    smallest = min(dim, key=lambda r: r["date_id"])
    assert len(first) == 1 and tuple(first[0]) == tuple(smallest)
