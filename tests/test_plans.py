"""Physical plans: filters reach the scan, scans read only used columns,
no Python runs per row, and exported repeats are removed without sorting."""

import io
from contextlib import redirect_stdout

from starloom.jobs import basics, reports, star
from starloom.jobs.star import RENTAL_DATE_ONLY
from starloom.plans.calendar import dim_date
from starloom.sources.parquet import scan_parquet_tree


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_booking_range_reaches_the_scan(spark, sf001):
    plan = _plan(basics.filter_at_source(spark, sf001))
    assert "PushedFilters" in plan and "rental_date" in plan.split("PushedFilters")[1].split("\n")[0]


def test_date_dimension_reads_one_column(spark, sf001, tmp_path):
    star.paid_fact_from_sources(spark, sf001).write.parquet(str(tmp_path / "fact"))
    plan = _plan(dim_date(scan_parquet_tree(spark, str(tmp_path / "fact"), RENTAL_DATE_ONLY)))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all(line.strip().endswith("struct<rental_date:timestamp_ntz>") for line in schemas)


def test_no_python_in_the_facts(spark, sf001):
    for df in (star.paid_fact_from_sources(spark, sf001), star.all_fact_from_sources(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "SortAggregate" not in plan


def test_fact_scans_prune_columns(spark, sf001):
    plan = _plan(star.paid_fact_from_sources(spark, sf001))
    rental_schema = [line for line in plan.splitlines() if "ReadSchema" in line and "rental_id" in line][0]
    assert "return_date" not in rental_schema


def test_date_range_load_pushes_its_range_and_rejects_a_reversed_one(spark, sf001):
    import pytest

    from starloom.operators.filters import filter_calendar_days
    from starloom.sources.parquet import read_table

    rental = filter_calendar_days(read_table(spark, sf001, "rental"), "rental_date", "2024-01-01", "2024-03-31")
    plan = _plan(star.paid_fact_from_sources(spark, sf001, rental=rental))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "rental_date" in line]
    assert pushed and "GreaterThanOrEqual(rental_date" in pushed[0] and "LessThan(rental_date" in pushed[0]
    with pytest.raises(ValueError):
        star.fact_rental_paid_by_date_range(spark, sf001, "2024-03-31", "2024-01-01")


def test_rental_counts_need_no_copies_of_rows(spark, sf001):
    for report in (reports.revenue_by_category, reports.daily_rentals, reports.revenue_by_staff_month):
        assert "Expand" not in _plan(report(spark, sf001))


def test_a_hot_customer_is_split_where_the_wide_fact_meets_customers(spark, sf001):
    # Small partitions, so that several tasks feed each join: Spark splits a key by the tasks it came from.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2", "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    wide = reports.fact_rental_wide(spark, sf001)
    wide.collect()
    plan = wide._jdf.queryExecution().executedPlan().toString()
    for k, v in old.items():
        spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
    joins = [line for line in plan.split("Initial Plan")[0].splitlines() if "SortMergeJoin" in line and "customer" in line]
    assert len(joins) == 2 and all("skew=true" in line for line in joins), joins
