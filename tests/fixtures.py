"""A hand-made eight-order marketplace (all rows invented for the tests).

Orders 1-8 belong to customer records 1-8 and buyers 1-5; products 1 and 2 are in categories
'alpha' and 'beta', product 3 has an untranslated category and product 4 none.  Order 7 is
canceled and order 8 has no items.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from emporium.sources.tables import SCHEMAS, Tables


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


ORDERS = [  # order, customer, status, purchased
    (1, 1, "delivered", "2017-01-10 09:00:00"), (2, 2, "delivered", "2017-02-11 21:30:00"),
    (3, 3, "delivered", "2017-04-03 09:15:00"), (4, 4, "delivered", "2016-12-31 23:59:59"),
    (5, 5, "delivered", "2017-01-15 12:00:00"), (6, 6, "delivered", "2017-01-20 08:00:00"),
    (7, 7, "canceled", "2017-02-01 10:00:00"), (8, 8, "delivered", "2017-02-05 10:00:00"),
]
BUYER_OF_CUSTOMER = {1: 1, 2: 1, 3: 1, 4: 2, 5: 2, 6: 3, 7: 4, 8: 5}
ITEMS = [  # order, item, product, seller, price
    (1, 1, 1, 1, "100.00"), (1, 2, 2, 2, "50.50"), (2, 1, 1, 1, "120.00"), (3, 1, 1, 2, "60.00"),
    (4, 1, 2, 2, "0.40"), (5, 1, 2, 2, "229.10"), (6, 1, 3, 1, "30.00"), (6, 2, 4, 1, "10.90"),
    (7, 1, 1, 1, "5000.00"),
]
PAYMENTS = [  # order, sequential, type, instalments, value
    (1, 1, "credit_card", 3, "100.00"), (1, 2, "voucher", 1, "30.00"), (1, 3, "voucher", 1, "20.50"),
    (2, 1, "boleto", 1, "120.00"), (3, 1, "credit_card", 6, "60.00"), (4, 1, "boleto", 1, "0.40"),
    (5, 1, "credit_card", 1, "229.10"), (7, 1, "credit_card", 10, "5000.00"),
]
REVIEWS = [(101, 1, 5), (102, 1, 3), (103, 2, 4), (104, 4, 1), (105, 5, 5), (106, 6, 2)]  # review, order, score
PRODUCTS = [(1, "alfa"), (2, "beta_src"), (3, "gama_src"), (4, None)]
TRANSLATION = [("alfa", "alpha"), ("beta_src", "beta"), ("unused_src", "unused")]


def golden_tables(spark: SparkSession) -> Tables:
    def frame(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    orders = [(o, c, s, _ts(t), _ts(t) + dt.timedelta(hours=2), None, _ts(t) + dt.timedelta(days=5),
               dt.datetime.combine(_ts(t).date() + dt.timedelta(days=10), dt.time())) for o, c, s, t in ORDERS]
    frames = {
        "order_headers": frame("order_headers", orders),
        "customers": frame("customers", [(c, b, 1000 + c, "city", "SP") for c, b in BUYER_OF_CUSTOMER.items()]),
        "order_items": frame("order_items", [(o, i, p, s, _ts("2017-01-01 00:00:00"), D(v), D("5.00"))
                                             for o, i, p, s, v in ITEMS]),
        "order_payments": frame("order_payments", [(o, q, ty, n, D(v)) for o, q, ty, n, v in PAYMENTS]),
        "order_reviews": frame("order_reviews", [(r, o, s, None, None, _ts("2017-06-01 00:00:00"),
                                                  _ts("2017-06-02 00:00:00")) for r, o, s in REVIEWS]),
        "products": frame("products", [(p, c, None, None, None, 100, 10, 10, 10) for p, c in PRODUCTS]),
        "sellers": frame("sellers", [(1, 100, "a", "SP"), (2, 200, "b", "RJ")]),
        "geolocation": frame("geolocation", []),
        "category_translation": frame("category_translation", TRANSLATION),
    }
    return Tables(spark, frames=frames)


def market(spark: SparkSession, orders: list[tuple], items: list[tuple] = (), payments: list[tuple] = (),
           reviews: list[tuple] = (), products: dict = {}, states: dict = {}) -> Tables:
    """A marketplace from short rows; everything else is filled in.

    ``orders``: (order, buyer, time of purchase[, status]), ``items``: (order, product, price[, seller]),
    ``payments``: (order, type, value), ``reviews``: (order, score[, text[, created]]), ``products``:
    product to English category, ``states``: buyer to state.
    """
    heads, people = [], []
    for o, buyer, when, *status in orders:
        at = _ts(when)
        heads.append((o, 1000 + o, status[0] if status else "delivered", at, at, at + dt.timedelta(days=2), at + dt.timedelta(days=5),
                      dt.datetime.combine(at.date() + dt.timedelta(days=10), dt.time())))
        people.append((1000 + o, buyer, 1, "city", states.get(buyer, "SP")))
    lines = [(o, i, p, (*seller, 1)[0], _ts("2030-01-01"), D(str(price)), D("0.00")) for i, (o, p, price, *seller) in enumerate(items, 1)]
    notes = [(i, o, score, None, (*more, None)[0], _ts(more[1] if len(more) > 1 else "2017-01-01"), _ts("2017-01-02"))
             for i, (o, score, *more) in enumerate(reviews, 1)]
    categories = sorted(set(filter(None, products.values())))
    rows = {
        "order_headers": heads, "customers": people, "order_items": lines,
        "order_payments": [(o, i, kind, 1, D(str(value))) for i, (o, kind, value) in enumerate(payments, 1)],
        "order_reviews": notes, "products": [(p, c, *[None] * 7) for p, c in products.items()],
        "sellers": [(s, 1, "city", "SP") for s in {x[3] for x in lines}], "geolocation": [],
        "category_translation": [(c, c) for c in categories]}
    return Tables(spark, frames={name: spark.createDataFrame(found, SCHEMAS[name]) for name, found in rows.items()})
