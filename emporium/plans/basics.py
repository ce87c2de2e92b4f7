"""Table sizes, order-grain rollups, order status mix, time span and place centroids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.numeric import round_ratio
from emporium.functions.text import place_key
from emporium.operators.rollups import payment_rollup_of, review_rollup_of
from emporium.sources.tables import TABLE_NAMES, Tables, tables


def table_shapes(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Rows (repeats counted) and stored columns of each of the nine tables.

    Row counts of Parquet scans without filters are answered from file metadata.
    """
    t = tables(spark, source)
    parts = [stored.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(len(stored.columns)).cast("int").alias("column_count"))
             for name, stored in ((name, t.stored(name)) for name in TABLE_NAMES)]
    return reduce(DataFrame.unionByName, parts)


def payment_rollup(spark: SparkSession, source: str | Tables) -> DataFrame:
    """One row per paid order: exact total, number of distinct methods, sorted method list."""
    return payment_rollup_of(tables(spark, source).order_payments)


def review_rollup(spark: SparkSession, source: str | Tables) -> DataFrame:
    """One row per reviewed order: mean score over all its review rows."""
    return review_rollup_of(tables(spark, source).order_reviews)


def purchase_time_span(spark: SparkSession, source: str | Tables) -> DataFrame:
    """First and last purchase time over all orders of any status."""
    oh = tables(spark, source).order_headers
    return oh.agg(F.min("order_purchase_timestamp").alias("first_purchase"),
                  F.max("order_purchase_timestamp").alias("last_purchase"))


def order_status_mix(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Orders per status exactly as stored, with each status's share of all orders."""
    oh = tables(spark, source).order_headers
    return status_mix_of(oh.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders")))


def status_mix_of(counts: DataFrame) -> DataFrame:
    """Shares of per-status counts (one row per status, so the total is a tiny window)."""
    total = F.sum("orders").over(Window.partitionBy())
    return (counts.select("order_status", "orders", round_ratio(F.col("orders"), total, 4).alias("share"))
            .orderBy(F.col("orders").desc(), F.col("order_status")))


def geolocation_city_centroids(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Mean position and point count per state and city key (spelling variants merged)."""
    geo = tables(spark, source).geolocation
    return city_centroids_of(geo).orderBy("state", "city")


def city_centroids_of(geo: DataFrame) -> DataFrame:
    """Geolocation points reduced to one row per (state, city key); repeats count."""
    return (geo.groupBy(F.col("geolocation_state").alias("state"),
                        place_key(F.col("geolocation_city")).alias("city"))
            .agg(F.avg("geolocation_lat").alias("latitude"),
                 F.avg("geolocation_lng").alias("longitude"),
                 F.count(F.lit(1)).alias("points")))
