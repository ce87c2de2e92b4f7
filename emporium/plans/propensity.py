"""Predictions about buyers and orders, learned from what was known at a given moment."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators.marts import DELIVERED, buyer_orders
from emporium.operators.rates import with_learned_rate
from emporium.plans.delivery import great_circle_km, zip_centroids_of
from emporium.session import saved
from emporium.sources.tables import Tables, tables

BUYER = "customer_unique_id"
_TS = "order_purchase_timestamp"


def moment(value: str | _dt.datetime) -> _dt.datetime:
    """A point in time from a time stamp or its ISO text."""
    return value if isinstance(value, _dt.datetime) else _dt.datetime.fromisoformat(value)


def _at(cut: _dt.datetime) -> Column:
    """``cut`` without a zone, as the tables have their times, whatever zone the session is in."""
    return F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz")


def _buyer_state(cut: _dt.datetime, horizon: _dt.timedelta) -> Column:
    """What a buyer's orders show at ``cut``, and whether the buyer comes back within ``horizon``."""
    before = F.col(_TS) < _at(cut)
    soon = (F.col(_TS) >= _at(cut)) & (F.col(_TS) < _at(cut + horizon))
    score = F.col("review_score_at")[cut.isoformat()]
    return F.struct(
        F.count_if(before).alias("past_orders"),
        F.datediff(_at(cut), F.max(F.when(before, F.col(_TS)))).alias("days_since"),
        F.max(soon.cast("int")).alias("bought_again"),
        F.avg(F.when(before, score)).alias("score"))


def repurchase_propensity(spark: SparkSession, source: str | Tables, as_of: str | _dt.datetime = "2018-06-01",
                          horizon_days: int = 90, lookbacks: int = 4, status: str = DELIVERED) -> DataFrame:
    """How likely each buyer is to buy again within ``horizon_days`` of ``as_of``.

    A buyer is described by the number of past orders, the time since the last one and the mean
    review score.  The chance for such a buyer is learned at ``lookbacks`` earlier moments, each
    ``horizon_days`` before the next, so that what it is learned from lies before ``as_of`` too.
    All moments come from one aggregate per buyer.  ``bought_again`` tells what then happened.
    """
    t = tables(spark, source)
    horizon = _dt.timedelta(days=horizon_days)
    cuts = [moment(as_of) - i * horizon for i in range(lookbacks + 1)]
    scores = t.order_reviews.groupBy("order_id").agg(F.create_map(*(
        x for cut in cuts for x in (F.lit(cut.isoformat()), F.avg(F.when(F.col("review_creation_date") < _at(cut),
                                                                        F.col("review_score")))))).alias("review_score_at"))
    orders = buyer_orders(t, status, _TS).join(scores, "order_id", "left")
    states = orders.groupBy(BUYER).agg(F.array(*(_buyer_state(cut, horizon) for cut in cuts)).alias("states"))
    described = (states.select(BUYER, F.posexplode("states").alias("back", "state")).select(BUYER, "back", "state.*")
                 .where("past_orders > 0").select(
        BUYER, "back", "past_orders", "bought_again",
        F.least("past_orders", F.lit(6)).alias("_orders"),
        F.least(F.floor(F.col("days_since") / 60), F.lit(6)).alias("_since"),
        F.when(F.col("score").isNull(), 0).when(F.col("score") < 3, 1).otherwise(2).alias("_score")))
    found = with_learned_rate(described.where("back = 0"), described.where("back > 0"), ["_orders", "_since", "_score"], "bought_again")
    return found.select(BUYER, "past_orders", "bought_again", "probability")


# Upper bounds of the distance bands in kilometres; unknown distances have a band of their own.
_KILOMETRES = (100, 500, 1000, 2000)


def _farthest_seller(t: Tables, orders: DataFrame) -> DataFrame:
    """``(order_id, km, sellers)``: how far an order's farthest seller is from the buyer, and how many sellers it has."""
    places = saved(zip_centroids_of(t.geolocation))
    parcels = t.order_items.select("order_id", "seller_id").distinct().join(
        t.sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("from")), "seller_id")
    buyers = orders.join(t.customers.select("customer_id", F.col("customer_zip_code_prefix").alias("to")), "customer_id")
    parcels = parcels.join(buyers.select("order_id", "to"), "order_id")
    # Routes between places repeat, so each is measured once.
    routes = (parcels.select("from", "to").distinct()
              .join(places.toDF("from", "lat_1", "lng_1"), "from").join(places.toDF("to", "lat_2", "lng_2"), "to")
              .select("from", "to", great_circle_km(F.col("lat_1"), F.col("lng_1"), F.col("lat_2"), F.col("lng_2")).alias("km")))
    return parcels.join(routes, ["from", "to"], "left").groupBy("order_id").agg(F.max("km").alias("km"), F.count("*").alias("sellers"))


def late_delivery_risk(spark: SparkSession, source: str | Tables, as_of: str | _dt.datetime = "2018-06-01") -> DataFrame:
    """How likely each order purchased from ``as_of`` on is to arrive after its estimated date.

    An order is described by what is known at purchase: the days promised, the distance to its
    farthest seller and whether it has several.  The chance is learned from earlier orders whose
    estimated date had passed by ``as_of``: whether those were late was known by then, also where
    they were still on their way.  ``late`` tells what then happened, null without a delivery date.
    """
    t = tables(spark, source)
    cut = moment(as_of)
    delivered, promised = F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date")
    orders = t.order_headers.select("order_id", "customer_id", _TS, (delivered > promised).cast("int").alias("late"), promised.alias("promised"))
    band = F.when(F.col("km").isNull(), 0).otherwise(1 + sum((F.col("km") >= km).cast("int") for km in _KILOMETRES))
    described = orders.join(_farthest_seller(t, orders), "order_id", "left").select(
        "order_id", "late", _TS, "promised",
        F.greatest(F.lit(-1), F.least(F.lit(20), F.floor(F.datediff("promised", _TS) / 2))).alias("_days"), band.alias("_distance"),
        F.coalesce(F.col("sellers") > 1, F.lit(False)).alias("_several"))
    known = described.where((F.col(_TS) < _at(cut)) & (F.col("promised") < F.lit(cut.date())) & F.col("late").isNotNull())
    found = with_learned_rate(described.where(F.col(_TS) >= _at(cut)), known, ["_days", "_distance", "_several"], "late")
    return found.select("order_id", "late", "probability")
