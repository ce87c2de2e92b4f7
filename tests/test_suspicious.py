"""Suspicious orders, one made-up case for each reason."""

from emporium.plans.suspicious import copied_review_rings, suspicious_orders
from tests.fixtures import market


def test_every_reason_once(spark):
    orders = [(i, 100 + i, "2018-01-05") for i in range(1, 12)]
    orders += [(i, 7, f"2018-02-{i:02}", "canceled") for i in (20, 21, 22)] + [(23, 7, "2018-03-01")]
    items = [(i, 1, 10 + i % 3) for i in range(1, 11)] + [(11, 1, 500), (11, 1, 500)]
    items += [(i, 2, 5, 9) for i in (20, 20, 21, 22, 23)]
    payments = [(1, "boleto", 11), (2, "boleto", "12.01"), (3, "voucher", 0), (12, "boleto", 5)] + [(4, "voucher", 1)] * 5 + [(5, "boleto", 1)] * 6
    got = suspicious_orders(spark, market(spark, orders, items, payments)).collect()
    # Order 12 has no header; orders 20 to 22 have one seller in one month, order 23 is alone in its month.
    assert sorted(map(tuple, got)) == [(2, "cash_out"), (3, "zero_value"), (4, "voucher_abuse"), (11, "wrong_price"),
                                       (20, "fake_sales"), (21, "fake_sales"), (22, "fake_sales")]


def test_order_without_items_is_cash_out(spark):
    t = market(spark, [(1, 1, "2018-01-01"), (2, 1, "2018-01-01")], payments=[(1, "boleto", 3), (2, "boleto", 0)])
    assert sorted(map(tuple, suspicious_orders(spark, t).collect())) == [(1, "cash_out"), (2, "zero_value")]


def test_rings_reach_through_others(spark):
    # Made-up reviews: buyers 5 and 6 share a text, 6 and 7 another one, 8 only repeats their own.
    one, two, own = ("this text is just long enough to tell them apart " + x for x in "abc")
    orders = [(i, b, "2018-01-01", "canceled") for i, b in enumerate((5, 6, 6, 7, 8, 8, 5, 9), 1)]
    reviews = [(1, 5, one), (2, 5, one.upper().replace(" ", "\u00a0\n ")), (3, 1, two), (2, 1, two), (4, 1, " " + two), (5, 1, own), (6, 1, own),
               (7, 1, "too short"), (8, 1, "too short"), (8, 1)]
    got = copied_review_rings(spark, market(spark, orders, reviews=reviews)).collect()
    assert sorted(map(tuple, got)) == [(1, 5, 5, 3), (2, 6, 5, 3), (3, 6, 5, 3), (4, 7, 5, 3)]
