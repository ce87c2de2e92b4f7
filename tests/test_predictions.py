"""Predictions: later events move nothing, and quality holds on the larger tables."""

import pytest
from pyspark.sql import functions as F

from emporium.plans.forecasts import product_demand_forecast
from emporium.plans.propensity import late_delivery_risk, repurchase_propensity
from emporium.sources.tables import Tables
from tests.fixtures import market


def chances(frame, key: str) -> dict:
    return {r[key]: r.probability for r in frame.collect()}


def quality(rows: list, outcome: str) -> tuple[float, float, float]:
    """The share of pairs in the right order, the mean probability and the mean outcome."""
    known = sorted((r.probability, r[outcome]) for r in rows if r[outcome] is not None)
    right = seen_zero = at = 0
    while at < len(known):
        end = at
        while end < len(known) and known[end][0] == known[at][0]:
            end += 1
        ones = sum(y for _, y in known[at:end])
        right += ones * (seen_zero + (end - at - ones) / 2)
        seen_zero += end - at - ones
        at = end
    total = sum(y for _, y in known)
    return right / (total * seen_zero), sum(p for p, _ in known) / len(known), total / len(known)


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.01"


def test_repurchase_ignores_what_comes_later(spark, small):
    t = Tables(spark, small)
    earlier = Tables(spark, small, {
        "order_headers": t.order_headers.where("order_purchase_timestamp < '2018-06-01'"),
        "order_reviews": t.order_reviews.where("review_creation_date < '2018-06-01'")})
    got = repurchase_propensity(spark, earlier)
    assert chances(got, "customer_unique_id") == pytest.approx(chances(repurchase_propensity(spark, t), "customer_unique_id"), abs=1e-9)
    assert {r.bought_again for r in got.collect()} == {0}


def test_repurchase_ranks_buyers(spark, data_root):
    rows = repurchase_propensity(spark, f"{data_root}/sf0.1").collect()
    order, mean, real = quality(rows, "bought_again")
    assert order >= 0.65 and real / 2 < mean < real * 2
    assert all(0 <= r.probability <= 1 for r in rows)


def test_moments_do_not_depend_on_the_session_zone(spark):
    # Made-up orders one minute before and after the moment.
    t = market(spark, [(1, 1, "2018-05-31 23:59:00"), (2, 2, "2018-05-31 23:59:00"), (3, 2, "2018-06-01 00:01:00")])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            got = {tuple(r)[:3] for r in repurchase_propensity(spark, t).collect()}
            assert got == {(1, 1, 0), (2, 1, 1)}
            assert [r.order_id for r in late_delivery_risk(spark, t).collect()] == [3]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_repurchase_without_history(spark, small):
    assert repurchase_propensity(spark, small, as_of="2000-01-01").count() == 0
    first = repurchase_propensity(spark, small, as_of="2016-11-01").collect()  # no earlier moment to learn from
    assert first and all(0 <= r.probability <= 1 for r in first)


def test_late_risk_ignores_what_was_not_known(spark, small):
    t = Tables(spark, small)
    changed = F.when((F.col("order_purchase_timestamp") >= "2018-06-01") | (F.col("order_delivered_customer_date") >= "2018-06-01"),
                     F.col("order_delivered_customer_date") + F.expr("INTERVAL 90 DAYS")).otherwise(F.col("order_delivered_customer_date"))
    later = Tables(spark, small, {"order_headers": t.order_headers.withColumn("order_delivered_customer_date", changed)})
    got = chances(late_delivery_risk(spark, later), "order_id")
    assert got == pytest.approx(chances(late_delivery_risk(spark, t), "order_id"), abs=1e-9)


def test_late_risk_ranks_orders(spark, data_root):
    rows = late_delivery_risk(spark, f"{data_root}/sf0.1").collect()
    order, mean, real = quality(rows, "late")
    assert order >= 0.7 and real / 1.5 < mean < real * 1.5
    assert all(0 <= r.probability <= 1 for r in rows)


def test_demand_beats_the_last_weeks(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = product_demand_forecast(spark, folder).collect()
    # The units of the 28 days before, as actual units of a forecast made then.
    last = {r.product_id: r.actual_units for r in product_demand_forecast(spark, folder, as_of="2018-05-04").collect()}
    error = sum((r.expected_units - r.actual_units) ** 2 / r.past_units for r in rows)
    assert error <= 0.75 * sum((last.get(r.product_id, 0) - r.actual_units) ** 2 / r.past_units for r in rows)
    expected, actual = sum(r.expected_units for r in rows), sum(r.actual_units for r in rows)
    assert 0.8 < expected / actual < 1.25


def test_demand_ignores_later_orders(spark, small):
    t = Tables(spark, small)
    earlier = Tables(spark, small, {"order_headers": t.order_headers.where("order_purchase_timestamp < '2018-06-01'")})
    got = {r.product_id: r.expected_units for r in product_demand_forecast(spark, earlier).collect()}
    assert got == pytest.approx({r.product_id: r.expected_units for r in product_demand_forecast(spark, t).collect()}, abs=1e-9)
