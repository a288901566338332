"""Jobs about customers' behaviour, over the source tables."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.jobs.star import STATE, all_fact_from_sources
from starloom.plans import customers
from starloom.session import ensure_adaptive, new_work_folder
from starloom.sinks.parquet import replace_parquet, write_parquet
from starloom.sources.parquet import read_table
from starloom.state import commit_run, new_run_id

log = logging.getLogger("starloom.jobs")


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of customers who still rent, by months since their first rental."""
    ensure_adaptive(spark)
    return customers.cohort_retention(all_fact_from_sources(spark, source_dir))


def store_customer_sketches(fact: DataFrame, folder: str) -> None:
    """Write a summary for each store and month of ``fact``. Months that it
    holds are replaced, so it has to hold them whole; others stay untouched."""
    sketches = customers.customer_sketches(fact).withColumn("in_month", F.date_format("month", "yyyy-MM"))
    write_parquet(sketches, folder, mode="overwrite", partition_by=["in_month"], replace_partitions=True, rebalance=True)


def distinct_customers_by_period(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct renting customers per store for months, quarters and years,
    from stored monthly summaries."""
    ensure_adaptive(spark)
    folder = f"{out_dir or new_work_folder(spark, 'distinct_customers')}/customer_sketches"
    store_customer_sketches(all_fact_from_sources(spark, source_dir), folder)
    return customers.customers_by_period(spark.read.schema("store_id long, month date, sketch binary").parquet(folder))


def _taken(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Films by customer, written once because learning reads them often."""
    replace_parquet(customers.taken_films(all_fact_from_sources(spark, source_dir)), f"{root}/taken_films")
    return spark.read.parquet(f"{root}/taken_films")


def film_recommendations(spark: SparkSession, source_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Ten films for each customer that they have not rented yet.

    How well such suggestions do is measured first, on films left out of
    learning, and recorded with the run.
    """
    ensure_adaptive(spark)
    root = out_dir or new_work_folder(spark, "film_recommendations")
    taken, film = _taken(spark, source_dir, root), read_table(spark, source_dir, "film")
    quality = customers.recommendation_quality(taken, film, k).first().asDict()
    log.info("film_recommendations: %s", quality)
    suggested = customers.recommend_films(taken, film, k)
    rows = replace_parquet(suggested, f"{root}/film_recommendations")
    commit_run(spark, f"{root}/{STATE}", "film_recommendations", new_run_id(), rows, json.dumps(quality))
    return spark.read.schema(suggested.schema).parquet(f"{root}/film_recommendations")


def film_recommendation_quality(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """How often suggestions hold a film left out of learning, and how often
    films drawn at random would."""
    ensure_adaptive(spark)
    taken = _taken(spark, source_dir, new_work_folder(spark, "film_recommendation_quality"))
    return customers.recommendation_quality(taken, read_table(spark, source_dir, "film"), k)


def _cohort_sql() -> str:
    from starloom.plans.facts import ALL_FACT_SQL

    return f"""
WITH dated AS (SELECT customer_id, rental_date FROM ({ALL_FACT_SQL}) WHERE rental_date IS NOT NULL),
     joined AS (SELECT customer_id, date_trunc('month', min(rental_date)) AS cohort FROM dated GROUP BY 1),
     sizes AS (SELECT cohort, count(*) AS cohort_size FROM joined GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort, CAST(datediff('month', cohort, rental_date) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS customers, cohort_size, count(DISTINCT customer_id) / cohort_size AS retention
FROM dated JOIN joined USING (customer_id) JOIN sizes USING (cohort)
GROUP BY 1, 2, cohort_size
"""


COHORT_RETENTION_SQL = _cohort_sql()
