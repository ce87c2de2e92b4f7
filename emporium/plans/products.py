"""How products sell: reactions to price, and gaps in steady sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.dates import month_label
from emporium.operators.marts import DELIVERED, categorized_items, delivered_items
from emporium.sources.tables import Tables, tables

_TS = "order_purchase_timestamp"


def price_elasticity(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """By how many percent a category's products sell more when they cost one percent more; -1 means one percent less.

    A product is compared with itself: its monthly share of all sales against its mean price of the
    month, both as logarithms and as distances from the product's own means.  Products that always
    cost the same say nothing and are left out.
    """
    items = categorized_items(tables(spark, source), status, order_cols=(_TS,), item_cols=("price", "product_id")).where("price > 0")
    # Decimals keep equal mean prices equal, however many units they are taken over.
    mean = F.sum("price").cast("decimal(24,2)") / F.count("*").cast("decimal(13,0)")
    monthly = items.groupBy("category", "product_id", month_label(F.col(_TS)).alias("month")).agg(
        F.count("*").alias("units"), mean.alias("price"))
    market = monthly.groupBy("month").agg(F.sum("units").alias("all_units"))
    points = monthly.join(market, "month").select("category", "product_id", "price", F.log("price").alias("x"),
                                                  F.log(F.col("units") / F.col("all_units")).alias("y"))
    products = points.groupBy("category", "product_id").agg(
        F.count("*").alias("months"), (F.covar_pop("x", "y") * F.count("*")).alias("xy"), (F.var_pop("x") * F.count("*")).alias("xx"),
        (F.min("price") < F.max("price")).alias("varies")).where("varies")
    return products.groupBy("category").agg(
        F.count("*").alias("products"), F.sum("months").alias("product_months"),
        F.try_divide(F.sum("xy"), F.sum("xx")).alias("elasticity")).orderBy("category")


def product_sales_gaps(spark: SparkSession, source: str | Tables, min_units: int = 10, min_missed: float = 5,
                       status: str = DELIVERED) -> DataFrame:
    """Stretches in which a product that sold before did not sell, with the units it would have sold.

    A product that has ``min_units`` behind it is expected to keep its share of all units; a gap
    counts when ``min_missed`` units or more are missing by that measure, so a quiet time of the
    whole market makes no gaps.  ``sold_again`` is null for products that have not come back.
    """
    items = delivered_items(tables(spark, source), status, order_cols=(_TS,), item_cols=("product_id",))
    sold = items.groupBy("product_id", F.to_date(_TS).alias("day")).agg(F.count("*").alias("units"))
    # One row for each day of the calendar: all units sold up to it, and before it.
    upto = F.sum("units").over(Window.orderBy("day"))
    market = sold.groupBy("day").agg(F.sum("units").alias("units")).select("day", upto.alias("upto"), (upto - F.col("units")).alias("before"))
    by_day = Window.partitionBy("product_id").orderBy("day")
    days = sold.join(F.broadcast(market), "day").select(
        "product_id", F.col("day").alias("last_sold"), F.lead("day").over(by_day).alias("sold_again"),
        F.sum("units").over(by_day).alias("units_before"),
        (F.col("upto") - F.min("before").over(by_day)).alias("all_before"),
        (F.coalesce(F.lead("before").over(by_day), market.agg(F.max("upto")).scalar()) - F.col("upto")).alias("all_missed"))
    expected = F.col("units_before") * F.col("all_missed")
    # Compared in whole numbers, so that a gap of exactly the least size counts.
    return days.where((F.col("units_before") >= min_units) & (expected >= F.col("all_before") * min_missed)).select(
        "product_id", "last_sold", "sold_again", "units_before", (expected / F.col("all_before")).alias("missed_units"))
