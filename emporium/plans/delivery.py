"""Delivery analyses: speed and lateness by month, customer state and category, review score by
days late, and freight cost by product weight and by shipping distance.

Days are differences of calendar dates, ignoring time of day.  Only delivered orders with a
delivery date count.  Every report is built from additive per-group sums (orders, day totals,
late orders), so partial sums combine map-side before any shuffle and the rounded means are
exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.dates import month_label
from emporium.functions.numeric import round_double, round_money, round_ratio
from emporium.operators.marts import DELIVERED, category_map, orders_with_status
from emporium.operators.rollups import review_sums_of
from emporium.sources.tables import Tables, tables

_TS = "order_purchase_timestamp"
_DELIVERED_AT = "order_delivered_customer_date"
_ESTIMATE = "order_estimated_delivery_date"


def delivered_with_date(t: Tables, status: str = DELIVERED, *cols: str) -> DataFrame:
    """Orders with the status and a delivery date, with any further order columns."""
    return orders_with_status(t, status, "order_id", _TS, _DELIVERED_AT, _ESTIMATE, *cols).where(
        F.col(_DELIVERED_AT).isNotNull())


def delivery_days(df: DataFrame, *keep: str) -> DataFrame:
    """Adds ``month``, ``days_to_deliver`` and ``days_vs_estimate`` (negative when early)."""
    return df.select("order_id", *keep, month_label(F.col(_TS)).alias("month"),
                     F.datediff(F.col(_DELIVERED_AT), F.col(_TS)).alias("days_to_deliver"),
                     F.datediff(F.col(_DELIVERED_AT), F.col(_ESTIMATE)).alias("days_vs_estimate"))


def timeliness_of(days: DataFrame, key: str = "month") -> DataFrame:
    """Per-``key`` sums behind the timeliness report (additive, so also usable as running state)."""
    return days.groupBy(key).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("days_to_deliver").alias("_deliver"),
        F.sum("days_vs_estimate").alias("_vs"), F.count_if(F.col("days_vs_estimate") > 0).alias("_late"))


def combine_timeliness(sums: DataFrame, key: str) -> DataFrame:
    """Adds finer timeliness sums up to ``key`` grain."""
    return sums.groupBy(key).agg(*(F.sum(c).alias(c) for c in ("orders", "_deliver", "_vs", "_late")))


def timeliness_columns() -> list[Column]:
    """Orders, rounded mean days and late share from the timeliness sums."""
    return ["orders",
            round_ratio(F.col("_deliver"), F.col("orders"), 2).alias("avg_days_to_deliver"),
            round_ratio(F.col("_vs"), F.col("orders"), 2).alias("avg_days_vs_estimate"),
            round_ratio(F.col("_late"), F.col("orders"), 4).alias("late_share")]


def timeliness_report(sums: DataFrame) -> DataFrame:
    """Rounded means and late share from the monthly sums."""
    return sums.select("month", *timeliness_columns()).orderBy("month")


def delivery_timeliness(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Monthly delivery speed, days against the estimate and late share of delivered orders."""
    return timeliness_report(timeliness_of(delivery_days(delivered_with_date(tables(spark, source), status))))


def _delay_bucket(delay: Column) -> Column:
    return (F.when(delay <= 0, "on_time").when(delay <= 3, "1-3").when(delay <= 7, "4-7").otherwise("8+"))


def delay_vs_rating(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Mean order review score of delivered, reviewed orders by days late."""
    t = tables(spark, source)
    o = delivery_days(delivered_with_date(t, status)).join(review_sums_of(t.order_reviews), "order_id")
    score = F.col("score_sum").cast("double") / F.col("score_rows").cast("double")
    g = o.groupBy(_delay_bucket(F.col("days_vs_estimate")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("reviewed_orders"), F.avg(score).alias("_score"))
    return g.select("bucket", "reviewed_orders", round_double(F.col("_score"), 2).alias("avg_score")).orderBy("bucket")


def state_delivery_timeliness(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Delivery speed, days against the estimate and late share of delivered orders per customer
    state, busiest states first.

    Orders are summed per customer record before they meet the customer table, so the join sees
    one row per customer record however many orders one record holds; the state totals then add
    those sums.  Orders whose customer record is missing drop, as in the other customer views.
    """
    t = tables(spark, source)
    per_customer = timeliness_of(delivery_days(delivered_with_date(t, status, "customer_id"), "customer_id"),
                                 "customer_id")
    states = per_customer.join(t.customers.select("customer_id", "customer_state"), "customer_id")
    return (combine_timeliness(states, "customer_state")
            .select("customer_state", *timeliness_columns())
            .orderBy(F.col("orders").desc(), F.col("customer_state")))


def category_delivery_delay(spark: SparkSession, source: str | Tables, status: str = DELIVERED,
                            min_orders: int = 1) -> DataFrame:
    """Delivery speed, lateness and review score of delivered orders per product category, the
    latest-delivering categories first.

    An order counts once in every translated category it holds an item of, however many items of
    that category it has.  ``avg_review_score`` is the mean over the category's reviewed orders
    of each order's mean score, so an order with several reviews still counts once.  Categories
    with fewer than ``min_orders`` orders drop.

    Items are reduced to distinct (order, category) pairs with a map-side partial aggregate
    before the order join, and reviews to one row per order before theirs.
    """
    t = tables(spark, source)
    pairs = (t.order_items.select("order_id", "product_id")
             .join(category_map(t).select("product_id", F.col("product_category_name_english").alias("category")),
                   "product_id")
             .select("order_id", "category").distinct())
    days = delivery_days(delivered_with_date(t, status))
    reviews = review_sums_of(t.order_reviews)
    j = pairs.join(days, "order_id").join(reviews, "order_id", "left")
    score = F.col("score_sum").cast("double") / F.col("score_rows").cast("double")
    g = j.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("days_to_deliver").alias("_deliver"),
        F.sum("days_vs_estimate").alias("_vs"), F.count_if(F.col("days_vs_estimate") > 0).alias("_late"),
        F.count("score_rows").alias("reviewed_orders"), F.avg(score).alias("_score"))
    return (g.where(F.col("orders") >= min_orders)
            .select("category", *timeliness_columns(), "reviewed_orders",
                    round_double(F.col("_score"), 2).alias("avg_review_score"))
            .orderBy(F.col("late_share").desc(), F.col("orders").desc(), F.col("category")))


# Product weight bands for the freight report: upper bounds in grams (exclusive) and labels, in
# order; heavier products fall in the last band and products without a weight in "unknown".
WEIGHT_BANDS: tuple[tuple[int, str], ...] = ((500, "0-0.5kg"), (2000, "0.5-2kg"), (5000, "2-5kg"),
                                             (10000, "5-10kg"))
HEAVIEST_BAND = "10kg+"
UNKNOWN_BAND = "unknown"


def _weight_band(grams: Column) -> tuple[Column, Column]:
    """Band label and its 1-based position (``unknown`` last) for a weight in grams."""
    label = F.when(grams.isNull(), F.lit(UNKNOWN_BAND))
    order = F.when(grams.isNull(), F.lit(len(WEIGHT_BANDS) + 2))
    for i, (upper, name) in enumerate(WEIGHT_BANDS, start=1):
        label = label.when(grams < upper, F.lit(name))
        order = order.when(grams < upper, F.lit(i))
    return label.otherwise(F.lit(HEAVIEST_BAND)), order.otherwise(F.lit(len(WEIGHT_BANDS) + 1))


def freight_by_weight_band(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Freight against price of delivered items per product weight band: items, GMV, freight,
    mean freight and mean price per item and freight as a share of GMV, lightest band first.

    Every item row of an order with the status counts once; items whose product is unknown or has
    no weight fall in the ``unknown`` band.  Items are summed per product before the product
    join, so a product holding a large share of all items is one partial row per task when it
    meets the product table.
    """
    t = tables(spark, source)
    items = t.order_items.select("order_id", "product_id", "price", "freight_value").join(
        orders_with_status(t, status, "order_id"), "order_id")
    per_product = items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("_gmv"), F.sum("freight_value").alias("_freight"))
    label, order = _weight_band(F.col("product_weight_g"))
    banded = per_product.join(t.products.select("product_id", "product_weight_g"), "product_id", "left")
    g = banded.groupBy(label.alias("weight_band"), order.alias("band_order")).agg(
        F.sum("items").alias("items"), F.sum("_gmv").alias("_gmv"), F.sum("_freight").alias("_freight"))
    return g.select(
        "weight_band", "items", round_money(F.col("_gmv"), 2).alias("gmv"),
        round_money(F.col("_freight"), 2).alias("freight"),
        round_ratio(F.col("_freight"), F.col("items"), 2, scale=2).alias("avg_freight_per_item"),
        round_ratio(F.col("_gmv"), F.col("items"), 2, scale=2).alias("avg_price_per_item"),
        round_ratio(F.col("_freight"), F.col("_gmv"), 4, scale=2).alias("freight_share"),
    ).orderBy("band_order")


# Great-circle distance bands for the freight report: upper bounds in kilometres (exclusive) and
# labels, in order; longer routes fall in the last band, and routes with an end of unknown
# position in "unknown".
DISTANCE_BANDS: tuple[tuple[int, str], ...] = ((100, "0-100km"), (500, "100-500km"), (1000, "500-1000km"),
                                               (2000, "1000-2000km"))
FARTHEST_BAND = "2000km+"
EARTH_RADIUS_KM = 6371.0  # mean Earth radius used by the great-circle distance


def zip_centroids_of(geo: DataFrame) -> DataFrame:
    """Geolocation points reduced to one mean position per zip prefix; repeats count."""
    return geo.groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"))


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance in kilometres between two positions in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    h = (F.pow(F.sin((p2 - p1) / 2), 2)
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin((F.radians(lng2) - F.radians(lng1)) / 2), 2))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))


def _distance_band(km: Column) -> tuple[Column, Column]:
    """Band label and its 1-based position (``unknown`` last) for a distance in kilometres."""
    label = F.when(km.isNull(), F.lit(UNKNOWN_BAND))
    order = F.when(km.isNull(), F.lit(len(DISTANCE_BANDS) + 2))
    for i, (upper, name) in enumerate(DISTANCE_BANDS, start=1):
        label = label.when(km < upper, F.lit(name))
        order = order.when(km < upper, F.lit(i))
    return label.otherwise(F.lit(FARTHEST_BAND)), order.otherwise(F.lit(len(DISTANCE_BANDS) + 1))


def freight_by_distance_band(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Freight against price of delivered items per band of great-circle distance from the
    seller's zip prefix to the customer's: items, GMV, freight, mean freight per item and
    freight as a share of GMV, shortest band first.

    A zip prefix's position is the mean of its geolocation points; routes with an end whose
    prefix has no point fall in the ``unknown`` band.  Items whose seller or customer record is
    missing drop.  Items are summed to (seller prefix, customer prefix) grain before the
    positions are looked up, so a busy route is one partial row per task, and the distance is
    computed once per route.
    """
    t = tables(spark, source)
    orders = orders_with_status(t, status, "order_id", "customer_id")
    items = t.order_items.select("order_id", "seller_id", "price", "freight_value").join(orders, "order_id")
    sellers = t.sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("seller_zip"))
    customers = t.customers.select("customer_id", F.col("customer_zip_code_prefix").alias("customer_zip"))
    routes = (items.join(sellers, "seller_id").join(customers, "customer_id")
              .groupBy("seller_zip", "customer_zip")
              .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("_gmv"),
                   F.sum("freight_value").alias("_freight")))
    centroids = zip_centroids_of(t.geolocation)
    s_pos = centroids.select(F.col("zip").alias("seller_zip"), F.col("lat").alias("_slat"), F.col("lng").alias("_slng"))
    c_pos = centroids.select(F.col("zip").alias("customer_zip"), F.col("lat").alias("_clat"),
                             F.col("lng").alias("_clng"))
    placed = routes.join(s_pos, "seller_zip", "left").join(c_pos, "customer_zip", "left")
    label, order = _distance_band(great_circle_km(F.col("_slat"), F.col("_slng"), F.col("_clat"), F.col("_clng")))
    g = placed.groupBy(label.alias("distance_band"), order.alias("band_order")).agg(
        F.sum("items").alias("items"), F.sum("_gmv").alias("_gmv"), F.sum("_freight").alias("_freight"))
    return g.select(
        "distance_band", "items", round_money(F.col("_gmv"), 2).alias("gmv"),
        round_money(F.col("_freight"), 2).alias("freight"),
        round_ratio(F.col("_freight"), F.col("items"), 2, scale=2).alias("avg_freight_per_item"),
        round_ratio(F.col("_freight"), F.col("_gmv"), 4, scale=2).alias("freight_share"),
    ).orderBy("band_order")
