"""Hand-worked cases of the analyses that explain sales; all rows are made up."""

import datetime as dt
import re
import unicodedata
from decimal import Decimal as D

from emporium.plans.audit import audit_marketplace_tables
from emporium.plans.baskets import categories_bought_together
from emporium.plans.customers import buyer_profile
from emporium.plans.forecasts import returning_gmv_forecast
from emporium.plans.growth_drivers import category_growth_drivers
from emporium.plans.review_words import complaint_words
from emporium.sources.store import read_latest
from tests.fixtures import market

PRODUCTS = {1: "a", 2: "b", 3: "c", 4: None}


def test_pairs_of_categories(spark):
    orders = [(i, i, "2018-01-01") for i in range(1, 6)]
    items = [(1, 1, 5), (1, 1, 5), (1, 2, 5), (2, 1, 5), (2, 2, 5), (2, 3, 5), (3, 1, 5), (4, 3, 5), (5, 4, 5)]
    got = {r[:2]: r[2:] for r in categories_bought_together(spark, market(spark, orders, items, products=PRODUCTS)).collect()}
    assert got["a", "b"] == (2, 2 / 3, 2 * 4 / (3 * 2)) and got["b", "a"] == (2, 1.0, 2 * 4 / (3 * 2))
    assert len(got) == 6 and all(got[a, b][::2] == got[b, a][::2] for a, b in got)
    repeated = market(spark, orders, items * 2, products=PRODUCTS)
    assert {r[:2]: r[2:] for r in categories_bought_together(spark, repeated).collect()} == got


def test_growth_drivers_add_up(spark):
    orders = [(1, 1, "2018-01-05"), (2, 1, "2018-03-05")]
    # January: three of product 1 for 10.00 in all, one of product 2; March: one of product 1, one of product 5.
    items = [(1, 1, "3.33"), (1, 1, "3.33"), (1, 1, "3.34"), (1, 2, 7), (2, 1, 4), (2, 5, 20)]
    t = market(spark, orders, items, products={1: "a", 2: "a", 5: "a"})
    got = category_growth_drivers(spark, t).collect()
    assert [tuple(r) for r in got] == [("a", "2018-03", 24.0, 17.0, 20.0, -7.0, -6.67, 0.67)]


def test_half_cents_round_away_from_zero(spark):
    # Volume effects of three products: 1.00 / 2, 0.01 / 6 and 0.01 / 3 add up to 0.505.
    orders = [(1, 1, "2018-01-05"), (2, 1, "2018-02-05")]
    items = [(1, 1, "0.50")] * 2 + [(2, 1, "0.50")] * 3
    items += [(1, 2, "0.01")] + [(1, 2, "0.00")] * 5 + [(2, 2, "0.00")] * 7 + [(1, 3, "0.01")] + [(1, 3, "0.00")] * 2 + [(2, 3, "0.00")] * 4
    got = category_growth_drivers(spark, market(spark, orders, items, products={1: "a", 2: "a", 3: "a"})).first()
    assert (got.volume_effect, got.price_effect) == (0.51, -0.03)


def test_forecast_counts_quiet_months_and_only_reached_ages(spark):
    # Buyers 1 and 2 start in May, 3 in July; buyer 1 comes back in July, nobody at age 1.
    orders = [(1, 1, "2018-05-01"), (2, 2, "2018-05-09"), (3, 3, "2018-07-02"), (4, 1, "2018-07-30"), (5, 3, "2018-09-01")]
    t = market(spark, orders, [(o, 1, 10 * o) for o in range(1, 6)])
    got = [tuple(r) for r in returning_gmv_forecast(spark, t, last_month="2018-07", horizon=2).collect()]
    # In August the July cohort has age 1 (rate 0) and May age 3 (never reached); in September July has age 2.
    assert got == [("2018-08", 0.0, 0.0), ("2018-09", 0.5, 20.0)]
    none = returning_gmv_forecast(spark, t, last_month="2001-12").collect()
    assert [tuple(r) for r in none] == [(f"2002-0{m}", 0.0, 0.0) for m in (1, 2, 3)]


def test_audit_stores_what_it_counts(spark, scratch):
    orders = [(1, 1, "2018-01-01"), (2, 2, "2018-01-01", " Delivered"), (3, 3, "2018-01-01", "created")]
    t = market(spark, orders, [(1, 1, 5), (1, 4, 5), (9, 8, 5)], [(1, "boleto", 5), (2, "boleto", 5)], products=PRODUCTS)
    t._frames["category_translation"] = t.category_translation.where("product_category_name <> 'c'")
    got = {r.check_name: r.bad_rows for r in audit_marketplace_tables(spark, t, scratch).collect()}
    assert len(got) == 12
    assert {k: n for k, n in got.items() if n} == {"order_without_items": 2, "order_without_payment": 1, "unclean_status": 1,
                                                   "item_without_order": 1, "item_without_product": 1, "category_without_translation": 1}
    stored = read_latest(spark, f"{scratch}/rejected_order_headers").select("failed_check", "order_id").collect()
    assert sorted(map(tuple, stored)) == [("order_without_items", 2), ("order_without_items", 3), ("order_without_payment", 3), ("unclean_status", 2)]


def test_buyer_profile_ties_and_several_children(spark):
    orders = [(1, 1, "2018-01-01 09:00"), (2, 1, "2018-02-01 21:00"), (3, 1, "2018-02-01 21:00", "canceled"), (4, 2, "2018-01-01 00:10")]
    t = market(spark, orders, [(1, 2, 5), (1, 1, 7), (2, 4, 1), (3, 3, 100)],
               [(1, "voucher", 1), (1, "voucher", 1), (2, "boleto", 1), (3, "credit_card", 1)], [(1, 5), (1, 2), (2, 1)], PRODUCTS)
    got = {r.customer_unique_id: tuple(r)[3:] for r in buyer_profile(spark, t).collect()}
    assert got[1] == (2, dt.datetime(2018, 1, 1, 9), dt.datetime(2018, 2, 1, 21), D("13.00"), "a", "boleto", 9, 2.25)
    assert got[2] == (1, dt.datetime(2018, 1, 1, 0, 10), dt.datetime(2018, 1, 1, 0, 10), D("0.00"), None, None, 0, None)


def test_complaint_words_follow_unicode(spark):
    texts = ["Péssimo! PESSIMO\r\nproduto 😀", "ΟΔΟΣ οδός", "한국 배송", "  \t", "otimo-produto2dia", "Łódź"]
    rows = [(i, 1 + i % 3, text) for i, text in enumerate(texts)]
    t = market(spark, [(i, i, "2018-01-01") for i in range(6)], reviews=rows)
    t._frames["order_reviews"] = t.order_reviews.union(t.order_reviews)  # repeated rows don't count
    want = {}
    for _, score, text in rows:
        plain = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if unicodedata.category(c)[0] != "M")
        for word in set(re.findall(r"[^\W\d_]+", plain)):
            want.setdefault(word, []).append(score <= 2)
    got = {r.word: r for r in complaint_words(spark, t).collect()}
    assert {w: (r.reviews, r.low_reviews) for w, r in got.items()} == {w: (len(x), sum(x)) for w, x in want.items()}
    assert got["pessimo"].lift == 1 / (3 / 5)
