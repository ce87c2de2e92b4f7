"""Hand-worked cases of price reactions, sales gaps and daily alerts; all rows are made up."""

import datetime as dt
import math
from decimal import Decimal as D

from emporium.plans.alerts import daily_sales_alerts
from emporium.plans.products import price_elasticity, product_sales_gaps
from tests.fixtures import market


def day(n: int) -> dt.date:
    return dt.date(2018, 1, 1) + dt.timedelta(days=n)


def test_elasticity_of_one_product(spark):
    # Product 1 sells 4 of 8 units at 10 and 1 of 8 at 20; product 2 never changes its price.
    orders = [(1, 1, "2018-01-05"), (2, 1, "2018-02-05")]
    items = [(1, 1, 10)] * 4 + [(1, 2, 5)] * 4 + [(2, 1, 20)] + [(2, 2, 5)] * 7
    got = price_elasticity(spark, market(spark, orders, items, products={1: "a", 2: "b"})).collect()
    assert [tuple(r)[:3] for r in got] == [("a", 1, 2)]
    assert math.isclose(got[0].elasticity, -2, rel_tol=1e-12)


def test_constant_price_has_no_elasticity(spark):
    # The mean of three prices of 0.10 differs from 0.10 in binary fractions.
    orders = [(1, 1, "2018-01-05"), (2, 1, "2018-02-05")]
    items = [(1, 1, "0.10")] + [(2, 1, "0.10")] * 3
    assert price_elasticity(spark, market(spark, orders, items, products={1: "a"})).isEmpty()


def test_gaps_follow_the_market(spark):
    # Product 1 sells ten units on day 0 and one on day 3; product 2 ten on days 0, 1 and 5. Nothing sells on days 2 and 4.
    sales = [(0, 1, 10), (0, 2, 10), (1, 2, 10), (3, 1, 1), (5, 2, 10)]
    orders = [(i, 1, day(d).isoformat()) for i, (d, _, _) in enumerate(sales)]
    items = [(i, p, 5) for i, (_, p, n) in enumerate(sales) for _ in range(n)]
    got = {(r.product_id, r.last_sold): tuple(r)[2:] for r in product_sales_gaps(spark, market(spark, orders, items), min_missed=3).collect()}
    assert got == {(1, day(0)): (day(3), 10, 5.0), (1, day(3)): (None, 11, 11 * 10 / 31)}


def test_alerts_compare_with_the_same_weekday(spark):
    # Ten weeks of Mondays at 10.00 to 17.00; the ninth sells 30.00, the tenth nothing. Another day ends the span.
    amounts = [*range(10, 18), 30]
    orders = [(i, 1, day(7 * i).isoformat()) for i in range(9)] + [(9, 1, day(64).isoformat())]
    items = [(i, 1, x) for i, x in enumerate(amounts)] + [(9, 2, 5)]
    got = {(r.scope, r.name, r.day): (r.gmv, r.usual_gmv, r.flag) for r in daily_sales_alerts(
        spark, market(spark, orders, items, products={1: "a", 2: None})).collect()}
    high, low = (D("30.00"), 13.5, "high"), (D("0.00"), 14.5, "low")
    assert got == {(*series, day(7 * i)): x for series in (("all", "all"), ("category", "a"), ("state", "SP")) for i, x in ((8, high), (9, low))}
