"""Expected results on the hand-made eight-order marketplace, worked out by hand."""

from decimal import Decimal as D

import pytest

from emporium.plans import basics, categories, customers, enrich, outliers, payments, sales
from tests.fixtures import golden_tables


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_gmv(spark, t):
    # 420.50 rounds up; the canceled order and the order without items drop out.
    assert rows(sales.monthly_gmv(spark, t)) == [
        ("2016-12", 1, 1, 0.0, 0.4), ("2017-01", 3, 3, 421.0, 140.2), ("2017-02", 1, 1, 120.0, 120.0),
        ("2017-04", 1, 1, 60.0, 60.0)]


def test_category_pareto_ties_share_cumulative_value(spark, t):
    assert rows(categories.category_pareto(spark, t)) == [
        ("alpha", 280.0, 3, 0.5, 1.0, 1), ("beta", 280.0, 3, 0.5, 1.0, 2)]


def test_category_mom_growth_lag_crosses_gap_and_zero_divisor(spark, t):
    got = rows(categories.category_mom_growth(spark, t, categories=["alpha", "beta"]))
    assert got == [("2017-01", "alpha", 100.0, None, None), ("2017-02", "alpha", 120.0, 100.0, 0.2),
                   ("2017-04", "alpha", 60.0, 120.0, -0.5), ("2016-12", "beta", 0.0, None, None),
                   ("2017-01", "beta", 280.0, 0.0, None)]


def test_rfm_scores_with_fewer_buyers_than_tiles(spark, t):
    got = sorted(rows(customers.rfm_scores(spark, t)))
    assert got == [(1, 546, 3, 331.0, 3, 3, 3), (2, 624, 2, 230.0, 1, 2, 2), (3, 619, 1, 41.0, 2, 1, 1)]


def test_rfm_segments_mean_of_rounded_values(spark, t):
    assert rows(customers.rfm_segments(spark, t)) == [
        ("lost", 2, 66.7, 621.5, 1.5, 135.5), ("high_value", 1, 33.3, 546.0, 3.0, 331.0)]


def test_cohort_retention(spark, t):
    assert rows(customers.cohort_retention(spark, t)) == [
        ("2017-01", 2, "2017-02", 1, 50.0), ("2017-01", 2, "2017-04", 1, 50.0)]


def test_repurchase_funnel_counts_orders_without_items(spark, t):
    assert rows(customers.repurchase_funnel(spark, t)) == [
        ("orders_1_plus", 4), ("orders_2_plus", 2), ("orders_3_plus", 1)]


def test_category_rating_sales_counts_twice_reviewed_order_twice(spark, t):
    got = [r[1:] for r in rows(categories.category_rating_sales(spark, t, min_orders=1))]
    assert got == [("alpha", 2, 4.0, 320.0, 106.67, 160.0), ("beta", 3, 3.5, 330.5, 82.63, 110.17)]


def test_payment_mix_by_year(spark, t):
    assert rows(payments.payment_mix_by_year(spark, t)) == [
        ("2016", "boleto", 1, 0.0, None, 1.0, 0.0), ("2017", "credit_card", 3, 389.0, 69.5, 3.3, 130.0),
        ("2017", "boleto", 1, 120.0, 21.4, 1.0, 120.0), ("2017", "voucher", 1, 51.0, 9.1, 1.0, 51.0)]


def test_order_outliers_include_canceled_orders(spark, t):
    assert rows(outliers.order_outliers(spark, t)) == [(7, D("5000.00"), 399.0, "high")]


def test_payment_rollup(spark, t):
    got = {r[0]: r[1:] for r in rows(basics.payment_rollup(spark, t))}
    assert got[1] == (D("150.50"), 2, "credit_card|voucher")


def test_order_item_fact_grain(spark, t):
    fact = enrich.order_item_fact(spark, t)
    assert fact.count() == 10  # nine items plus the order without items
    o1 = fact.where("order_id = 1").select("total_payment", "payment_methods", "payment_types",
                                           "avg_review_score").distinct().collect()
    assert [tuple(r) for r in o1] == [(D("150.50"), 2, "credit_card|voucher", 4.0)]


def test_empty_input(spark, t):
    empty = golden_tables(spark)
    empty._frames["order_headers"] = empty.order_headers.limit(0)
    assert rows(customers.repurchase_funnel(spark, empty)) == [
        ("orders_1_plus", 0), ("orders_2_plus", 0), ("orders_3_plus", 0)]
    assert rows(sales.monthly_gmv(spark, empty)) == []
