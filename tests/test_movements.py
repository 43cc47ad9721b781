"""Plan movements and survival against SQL, and the laws that tie their columns together."""

from __future__ import annotations

from telcolens.plans import movements
from tests.sql_compare import assert_same


def test_subscriber_movements(spark, sf001):
    result = movements.subscriber_movements_job(spark, sf001).cache()
    assert_same(result, sf001, movements.SUBSCRIBER_MOVEMENTS_SQL, key=["month", "product_id"])
    rows = {(r.month, r.product_id): r for r in result.collect()}
    assert all(r.opening + r.joined + r.switched_in - r.switched_out - r.lost == r.closing for r in rows.values())
    assert all(rows[month, plan].opening == before.closing for (m, plan), before in rows.items()
               if before.closing and (month := f"{int(m) + (1 if m[4:] != '12' else 89)}") <= "202412")


def test_plan_survival(spark, sf001):
    assert_same(movements.plan_survival_job(spark, sf001), sf001, movements.PLAN_SURVIVAL_SQL, key=["product_id", "tenure_month"])
