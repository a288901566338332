"""Payments against the paid fact as written."""

import pytest
from pyspark.sql import functions as F

from starloom.jobs import quality, star
from starloom.plans.reconciliation import ReconciliationError


def test_money_adds_up_and_a_lost_row_is_an_error(spark, odd, tmp_path):
    fact = star.fact_rental_paid_load(spark, odd, str(tmp_path / "star"))
    rows = quality.payment_reconciliation(spark, odd, f"{tmp_path}/star/fact_rental_paid").collect()
    payment = spark.read.parquet(f"{odd}/payment.parquet").dropDuplicates(["payment_id"])
    total = payment.agg(F.count("payment_id"), F.sum("amount")).first()
    assert (sum(r.payments for r in rows), sum(r.amount for r in rows)) == tuple(total)
    loaded = [r for r in rows if r.status == "loaded"]
    assert (sum(r.payments for r in loaded), sum(r.amount for r in loaded)) == tuple(fact.agg(F.count("*"), F.sum("amount")).first())
    # The same fact without one of its rows.
    one = fact.where("amount > 0").limit(1)
    fact.exceptAll(one).write.parquet(str(tmp_path / "short"))
    with pytest.raises(ReconciliationError):
        quality.payment_reconciliation(spark, odd, str(tmp_path / "short"))
