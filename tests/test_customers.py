"""Retention, distinct customers and recommendations."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starloom.jobs import star
from starloom.jobs.customers import film_recommendation_quality, film_recommendations, store_customer_sketches
from starloom.plans import customers as plans
from starloom.plans.customers import cohort_retention, customers_by_period, recommend_films, taken_films
from starloom.state import committed_runs

SKETCHES = "store_id long, month date, sketch binary"


def test_cohorts_hold_all_customers(spark, sf0001):
    fact = star.all_fact_from_sources(spark, sf0001)
    rows = cohort_retention(fact).collect()
    first = [r for r in rows if r.months_since == 0]
    assert {r.cohort for r in rows} == {r.cohort for r in first} and all(r.retention == 1 for r in first)
    assert sum(r.cohort_size for r in first) == fact.where("rental_date IS NOT NULL").select("customer_id").distinct().count()
    assert all(0 < r.customers <= r.cohort_size and r.retention == r.customers / r.cohort_size for r in rows)


def test_new_month_changes_only_its_periods(spark, tmp_path):
    # Made-up rentals: customers overlap between months.
    day = lambda m: dt.datetime(2024, m, 15)
    rows = [(1, c, day(m)) for m in (1, 2, 5) for c in range(m * 100, m * 100 + 300)] + [(2, 5, None)]
    fact = spark.createDataFrame(rows, "store_id long, customer_id long, rental_date timestamp_ntz")
    folder = str(tmp_path / "sketches")
    read = lambda: {(r.period, r.period_start.month): r.customers for r in customers_by_period(spark.read.schema(SKETCHES).parquet(folder)).collect()}
    store_customer_sketches(fact.where("month(rental_date) < 5"), folder)
    files, before = set(spark.read.parquet(folder).inputFiles()), read()
    assert before == pytest.approx({("month", 1): 300, ("month", 2): 300, ("quarter", 1): 400, ("year", 1): 400}, rel=0.05)
    store_customer_sketches(fact.where("month(rental_date) = 5"), folder)
    assert files < set(spark.read.parquet(folder).inputFiles())
    wanted = before | {("month", 5): 300, ("quarter", 4): 300, ("year", 1): 700}
    assert read() == pytest.approx(wanted, rel=0.05)


def test_suggestions_are_new_and_beat_chance(spark, sf001, tmp_path):
    got = film_recommendations(spark, sf001, out_dir=str(tmp_path))
    taken = taken_films(star.all_fact_from_sources(spark, sf001))
    assert got.join(taken, ["customer_id", "film_id"]).count() == 0
    films = taken.select("film_id").distinct().count()
    candidates = {r.customer_id: films - r.n for r in taken.groupBy("customer_id").agg(F.count("film_id").alias("n")).collect()}
    by_customer = {}
    for r in got.orderBy("customer_id", "rank").collect():
        by_customer.setdefault(r.customer_id, []).append(r)
    assert set(by_customer) == {c for c, n in candidates.items() if n}
    for customer, rows in by_customer.items():
        assert [r["rank"] for r in rows] == list(range(1, min(10, candidates[customer]) + 1))
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
        assert len({r.film_id for r in rows}) == len(rows)
    quality = film_recommendation_quality(spark, sf001).first()
    assert quality.hit_rate > 1.3 * quality.random_rate
    assert str(quality.hits) in committed_runs(spark, f"{tmp_path}/_state", "film_recommendations").first()["detail"]


def _films(spark):
    kinds = ("Drama", " drama", "Horror", None)
    return spark.createDataFrame([(f, f"F{f}", kinds[f % 4]) for f in range(200)], "film_id long, title string, category string")


def test_tastes_are_learned_where_customers_have_them(spark):
    rng = random.Random(2)
    # Made-up customers: even ones mostly rent horror films, odd ones hardly ever.
    rows = []
    for customer in range(60):
        for _ in range(25):
            horror = rng.random() < (0.9 if customer % 2 == 0 else 0.05)
            rows.append((customer, rng.choice([f for f in range(200) if (f % 4 == 2) == horror]), 1))
    taken = spark.createDataFrame(rows, "customer_id long, film_id long, rentals long").groupBy("customer_id", "film_id").agg(F.sum("rentals").alias("rentals"))
    got = recommend_films(taken, _films(spark)).groupBy(F.col("customer_id") % 2).agg(F.avg((F.col("film_id") % 4 == 2).cast("int")))
    share = dict(map(tuple, got.collect()))
    assert share[0] > 0.9 and share[1] < 0.2


def test_few_candidates_and_no_rentals(spark):
    schema = "customer_id long, film_id long, rentals long"
    taken = spark.createDataFrame([(1, f, 1) for f in range(12)] + [(2, f, 1) for f in range(9)] + [(3, 0, 4)], schema)
    got = {c: {r.film_id for r in recommend_films(taken, _films(spark)).collect() if r.customer_id == c} for c in (1, 2, 3)}
    assert got[1] == set() and got[2] == {9, 10, 11} and len(got[3]) == 10 and 0 not in got[3]
    assert recommend_films(spark.createDataFrame([], schema), _films(spark)).collect() == []


def test_customers_are_dealt_to_more_tasks_as_they_grow(spark, monkeypatch):
    # Made-up rentals: customer 0 knows most films, so that their gaps lie far down each category.
    rows = [(0, f, 1) for f in range(170)] + [(c, c * f % 200, f) for c in range(1, 400) for f in (1, 3, 7)]
    taken = spark.createDataFrame(rows, "customer_id long, film_id long, rentals long").dropDuplicates(["customer_id", "film_id"])
    taken = taken.localCheckpoint()
    wanted = {tuple(r) for r in recommend_films(taken, _films(spark)).collect()}
    monkeypatch.setattr(plans, "CANDIDATES_A_TASK", 400 * 3 * 10 // 20)
    monkeypatch.setattr(plans, "COMMON_PLACES", 15)
    got = recommend_films(taken, _films(spark)).withColumn("task", F.spark_partition_id()).collect()
    assert {tuple(r)[:-1] for r in got} == wanted and len(got) == len(wanted) == 4000
    largest = max(len({r.customer_id for r in got if r.task == task}) for task in {r.task for r in got})
    assert largest < 50
