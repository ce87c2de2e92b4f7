"""Approximate analyses stay within their stated error of the exact results."""

import math

from pyspark.sql import functions as F

from emporium.operators.marts import buyer_orders, order_amounts
from emporium.plans import customers, outliers
from emporium.sources.tables import Tables


def test_monthly_buyers_within_five_percent(spark, data_root):
    src = f"{data_root}/sf0.1"
    got = {r[0]: r[1] for r in customers.monthly_buyers_approx(spark, src).collect()}
    o = buyer_orders(Tables(spark, src), "delivered", "order_purchase_timestamp")
    exact = {r[0]: r[1] for r in o.groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM"))
             .agg(F.count_distinct("customer_unique_id")).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        if n <= 100:
            assert got[month] == n
        assert abs(got[month] - n) <= 0.05 * n


def test_quartiles_within_rank_error(spark, data_root):
    src = f"{data_root}/sf0.01"
    got = outliers.order_amount_quartiles_approx(spark, src).first()
    amounts = sorted(float(r[0]) for r in order_amounts(Tables(spark, src)).select("order_amount").collect())
    n = len(amounts)
    assert got["orders"] == n
    slack = max(1.0, 0.001 * n)
    for f, q in ((0.25, got["q1"]), (0.75, got["q3"])):
        target = 1 + (n - 1) * f
        positions = [i + 1 for i, v in enumerate(amounts) if v == q]
        assert positions and min(abs(p - target) for p in positions) <= slack
    assert math.isclose(got["upper_fence"], got["q3"] + 1.5 * (got["q3"] - got["q1"]))


def test_rfm_approx_scores_near_exact_tiles(spark, data_root):
    src = f"{data_root}/sf0.01"
    exact = {r[0]: r for r in customers.rfm_scores(spark, src).collect()}
    approx = customers.rfm_scores_approx(spark, src).collect()
    assert len(approx) == len(exact)
    n = len(approx)
    for col in ("r_score", "m_score"):
        assert all(abs(r[col] - exact[r[0]][col]) <= 1 for r in approx)
        sizes = [sum(1 for r in approx if r[col] == s) for s in (1, 2, 3, 4)]
        assert all(0.2 * n <= s <= 0.3 * n for s in sizes), sizes
    # Equal metric values share a score.
    by_value = {}
    for r in approx:
        by_value.setdefault(r["frequency"], set()).add(r["f_score"])
    assert all(len(s) == 1 for s in by_value.values())
    # Most buyers ordered once; they stand in the middle, and all others at the top.
    assert by_value[1] == {2} and all(s == {4} for v, s in by_value.items() if v > 1)
