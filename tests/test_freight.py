"""Freight by weight band on hand-made rows (all invented for the test): band edges, products
without a weight, items whose product is missing and an order of another status; and the
great-circle distance behind the distance bands."""

import datetime as dt
import math
from decimal import Decimal as D

from pyspark.sql import functions as F

from emporium.plans.delivery import EARTH_RADIUS_KM, freight_by_weight_band, great_circle_km
from emporium.sources.tables import SCHEMAS, Tables

_T = dt.datetime(2017, 3, 1, 10, 0)
# product -> weight in grams; 7 is sold but absent from the product table
WEIGHTS = {1: 0, 2: 499, 3: 500, 4: 9999, 5: 10000, 6: None}
ITEMS = [  # order, item, product, price, freight
    (1, 1, 1, "10.00", "1.00"), (1, 2, 2, "20.00", "2.50"), (2, 1, 3, "30.00", "3.00"),
    (2, 2, 3, "30.00", "3.00"), (3, 1, 4, "99.99", "0.01"), (3, 2, 5, "200.00", "50.00"),
    (4, 1, 6, "15.00", "4.00"), (4, 2, 7, "5.00", "1.00"), (5, 1, 1, "1000.00", "100.00"),
]


def _tables(spark):
    orders = [(o, o, "canceled" if o == 5 else "delivered", _T, None, None, None, _T) for o in range(1, 6)]
    products = [(p, "c", None, None, None, w, None, None, None) for p, w in WEIGHTS.items()]
    items = [(o, i, p, 1, _T, D(v), D(f)) for o, i, p, v, f in ITEMS]
    return Tables(spark, frames={
        "order_headers": spark.createDataFrame(orders, SCHEMAS["order_headers"]),
        "products": spark.createDataFrame(products, SCHEMAS["products"]),
        "order_items": spark.createDataFrame(items, SCHEMAS["order_items"]),
    })


def test_bands_edges_and_unknown(spark):
    got = [tuple(r) for r in freight_by_weight_band(spark, _tables(spark)).collect()]
    assert got == [
        ("0-0.5kg", 2, 30.0, 3.5, 1.75, 15.0, 0.1167),
        ("0.5-2kg", 2, 60.0, 6.0, 3.0, 30.0, 0.1),
        ("5-10kg", 1, 99.99, 0.01, 0.01, 99.99, 0.0001),
        ("10kg+", 1, 200.0, 50.0, 50.0, 200.0, 0.25),
        ("unknown", 2, 20.0, 5.0, 2.5, 10.0, 0.25),
    ]


def test_great_circle_distance(spark):
    row = spark.range(1).select(
        great_circle_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("degree"),
        great_circle_km(F.lit(90.0), F.lit(0.0), F.lit(-90.0), F.lit(0.0)).alias("poles"),
        great_circle_km(F.lit(-23.5), F.lit(-46.6), F.lit(-23.5), F.lit(-46.6)).alias("same"),
        great_circle_km(F.lit(None).cast("double"), F.lit(0.0), F.lit(1.0), F.lit(1.0)).alias("unknown")).first()
    assert math.isclose(row.degree, 2 * math.pi * EARTH_RADIUS_KM / 360, rel_tol=1e-12)
    assert math.isclose(row.poles, math.pi * EARTH_RADIUS_KM, rel_tol=1e-12)
    assert row.same == 0.0
    assert row.unknown is None
