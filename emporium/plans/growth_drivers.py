"""Why a category's sales changed from one month to the next."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.dates import month_label
from emporium.functions.numeric import round_money
from emporium.operators.marts import DELIVERED, categorized_items
from emporium.sources.tables import Tables, tables

# Ratios are added up with 18 decimals.  Rounding to a few less first brings a sum that is a whole
# number of half cents back to it.
_SETTLED = 14


def _settled(col: Column) -> Column:
    return round_money(F.round(col, _SETTLED), 2)


def category_growth_drivers(spark: SparkSession, source: str | Tables, status: str = DELIVERED) -> DataFrame:
    """Each category's monthly GMV against its previous month with sales, and what made the difference:
    products that are new, products that no longer sell, units sold and prices.

    A month's sales of a product are put beside those of the month before by dealing each to both
    months, so one grouping replaces a full outer join of the products.
    """
    items = categorized_items(tables(spark, source), status, order_cols=("order_purchase_timestamp",), item_cols=("price", "product_id"))
    sold = (items.groupBy("category", month_label(F.col("order_purchase_timestamp")).alias("month"), "product_id")
            .agg(F.count("*").alias("units"), F.sum("price").alias("sales")))
    # One row for each category and month.
    by_category = Window.partitionBy("category").orderBy("month")
    months = sold.select("category", "month").distinct().withColumn("next_month", F.lead("month").over(by_category))
    now = sold.select("category", "month", "product_id", "units", "sales", F.lit(None).cast("long").alias("old_units"),
                      F.lit(None).cast("decimal(28,2)").alias("old_sales"))
    then = sold.join(months.where("next_month IS NOT NULL"), ["category", "month"]).select(
        "category", F.col("next_month").alias("month"), "product_id", F.lit(None).cast("long").alias("units"),
        F.lit(None).cast("decimal(28,2)").alias("sales"), F.col("units").alias("old_units"), F.col("sales").alias("old_sales"))
    both = now.unionByName(then).groupBy("category", "month", "product_id").agg(
        *(F.max(c).alias(c) for c in ("units", "sales", "old_units", "old_sales")))
    # Sales per old unit are added up for each number of old units before they are divided.
    change = F.when(F.col("sales").isNotNull(), (F.col("units") - F.col("old_units")).cast("decimal(10,0)") * F.col("old_sales"))
    parts = both.groupBy("category", "month", "old_units").agg(
        F.sum("sales").alias("gmv"), F.sum("old_sales").alias("prev_gmv"),
        F.sum(F.when(F.col("old_sales").isNull(), F.col("sales"))).alias("new"),
        F.sum(F.when(F.col("sales").isNull(), F.col("old_sales"))).alias("lost"),
        F.sum(change).alias("change"))
    volume = F.coalesce(F.sum(F.col("change").cast("decimal(22,2)") / F.col("old_units").cast("decimal(15,0)")), F.lit(Decimal(0)))
    zero = F.lit(Decimal("0.00"))
    g = parts.groupBy("category", "month").agg(
        F.sum("gmv").alias("gmv"), F.sum("prev_gmv").alias("prev_gmv"), F.coalesce(F.sum("new"), zero).alias("new"),
        F.coalesce(F.sum("lost"), zero).alias("lost"), volume.alias("volume")).where("prev_gmv IS NOT NULL")
    price = F.col("gmv") - F.col("prev_gmv") - F.col("new") + F.col("lost") - F.col("volume")
    return g.select(
        "category", "month", round_money(F.col("gmv"), 2).alias("gmv"), round_money(F.col("prev_gmv"), 2).alias("prev_gmv"),
        round_money(F.col("new"), 2).alias("new_products"), round_money(-F.col("lost"), 2).alias("lost_products"),
        _settled(F.col("volume")).alias("volume_effect"), _settled(price).alias("price_effect")).orderBy("category", "month")
