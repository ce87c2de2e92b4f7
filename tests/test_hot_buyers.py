"""A buyer who holds most orders is numbered and counted by day, like any other."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from emporium.operators.marts import buyer_orders
from emporium.plans import customers, primitives
from emporium.sources.tables import SCHEMAS, Tables

TS = "order_purchase_timestamp"


@pytest.fixture(scope="module")
def hot(spark):
    """600 orders made up for the test; buyer 1 placed two thirds of them, many at equal times."""
    start = dt.datetime(2018, 1, 1)
    orders = [(i, i, "delivered", start + dt.timedelta(hours=i * 7 % 400), None, None, None, None) for i in range(600)]
    buyers = [(i, 1 if i % 3 else i, 1, "city", "SP") for i in range(600)]
    return Tables(spark, frames={"order_headers": spark.createDataFrame(orders, SCHEMAS["order_headers"]),
                                 "customers": spark.createDataFrame(buyers, SCHEMAS["customers"])})


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_hot_buyer(spark, hot):
    o = buyer_orders(hot, "delivered", TS)
    buyer = Window.partitionBy("customer_unique_id")
    number = F.row_number().over(buyer.orderBy(TS, "order_id"))
    assert _rows(customers.order_sequence(spark, hot)) == _rows(o.select("customer_unique_id", "order_id", TS, number))
    counted = o.select("customer_unique_id", "order_id", TS, F.count("*").over(buyer).alias("n")).where("n > 1")
    assert _rows(primitives.cte_subquery(spark, hot)) == _rows(counted)
    first = o.select("order_id", "customer_unique_id", TS, F.min(TS).over(buyer))
    assert _rows(primitives.join_back_to_detail(spark, hot)) == _rows(first)
