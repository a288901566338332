"""Approximate aggregates against exact brute-force answers."""

from pyspark.sql import functions as F

from starloom.jobs import reports, star


def test_distinct_customers_within_five_percent(spark, sf001):
    approx = {(r[0], r[1], r[2]): r[3] for r in reports.distinct_customers_by_store_month_approx(spark, sf001).collect()}
    fact = star.all_fact_from_sources(spark, sf001).where("rental_date IS NOT NULL")
    exact = {
        (r[0], r[1], r[2]): r[3]
        for r in fact.groupBy("store_id", F.year("rental_date"), F.month("rental_date"))
        .agg(F.countDistinct("customer_id"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_are_members_within_rank_error(spark, sf001):
    got = {r["store_id"]: r for r in reports.payment_amount_quantiles_by_store(spark, sf001).collect()}
    amounts = {}
    for r in star.paid_fact_from_sources(spark, sf001).select("store_id", "amount").collect():
        amounts.setdefault(r["store_id"], []).append(r["amount"])
    assert got.keys() == amounts.keys()
    for store, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[store]["payments"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[store][col]
            assert v in values
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n
