"""Recommendations stay with a buyer's kind and never repeat what the buyer has; all rows are made up."""

import random

from emporium.plans import recommendations
from tests.fixtures import market


def test_two_kinds_of_buyers_stay_apart(spark):
    rng = random.Random(1)
    owned = {b: rng.sample(range(1 + b % 2 * 100, 61 + b % 2 * 100), rng.randrange(3, 11)) for b in range(600)}
    owned[600] = list(range(1, 200))  # a dealer with almost everything
    t = market(spark, [(b, b, "2018-01-01") for b in owned] + [(999, 1, "2018-07-01")],
               [(b, p, 5) for b, products in owned.items() for p in products] + [(999, 777, 5)])
    got = recommendations.product_recommendations(spark, t, n=5).collect()
    by_buyer = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        by_buyer.setdefault(r.customer_unique_id, []).append(r.product_id)
    assert set(by_buyer) == set(range(600)) and all(len(set(x)) == 5 for x in by_buyer.values())
    assert not any(set(x) & set(owned[b]) for b, x in by_buyer.items())
    inside = sum((p > 100) == (b % 2 == 1) for b, x in by_buyer.items() for p in x)
    assert inside >= 0.9 * len(got)


def test_few_products(spark):
    t = market(spark, [(1, 1, "2018-01-01"), (2, 2, "2018-01-01"), (3, 3, "2018-01-01")], [(1, 1, 5), (1, 2, 5), (2, 1, 5), (3, 3, 5)])
    got = recommendations.product_recommendations(spark, t).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 3), (2, 1, 2), (2, 2, 3), (3, 1, 1), (3, 2, 2)]
    assert recommendations.product_recommendations(spark, t, as_of="2001-01-01").count() == 0
