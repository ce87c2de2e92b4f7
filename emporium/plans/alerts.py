"""Days on which sales are far from usual."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.operators.marts import DELIVERED, category_map, delivered_items
from emporium.sources.tables import Tables, tables

WEEKS = 8


def _quantile(values: Column, fraction: str) -> Column:
    """The continuous percentile of a sorted array of ``WEEKS`` decimals."""
    place = (WEEKS - 1) * Decimal(fraction)
    low = int(place)
    return values[low] + F.lit(place - low) * (values[low + 1] - values[low])


def daily_sales_alerts(spark: SparkSession, source: str | Tables, k: float = 1.5, status: str = DELIVERED) -> DataFrame:
    """Days whose GMV lies more than ``k`` quartile ranges outside what the same weekday brought in the
    eight weeks before, for the marketplace, each category and each customer state.

    Days without sales count as 0 from a series' first selling day on.  Items are summed by day before
    anything is compared, so what follows is bounded by the calendar, the categories and the states.
    """
    t = tables(spark, source)
    items = delivered_items(t, status, ("order_purchase_timestamp", "customer_id"), ("product_id", "price"))
    daily = items.select("product_id", "customer_id", "price", F.to_date("order_purchase_timestamp").alias("day"))

    def series(scope: str, name: Column, rows: DataFrame) -> DataFrame:
        return rows.groupBy(F.lit(scope).alias("scope"), name.alias("name"), "day").agg(F.sum("price").alias("gmv"))

    categories = daily.join(category_map(t).select("product_id", "product_category_name_english"), "product_id")
    states = daily.join(t.customers.select("customer_id", "customer_state"), "customer_id")
    sold = (series("all", F.lit("all"), daily)
            .unionByName(series("category", F.col("product_category_name_english"), categories))
            .unionByName(series("state", F.col("customer_state"), states)))
    last = sold.agg(F.max("day")).scalar()
    days = sold.groupBy("scope", "name").agg(F.min("day").alias("first")).select(
        "scope", "name", F.explode(F.sequence("first", last)).alias("day"))
    filled = days.join(sold, ["scope", "name", "day"], "left").withColumn("gmv", F.coalesce("gmv", F.lit(Decimal("0.00"))).cast("decimal(28,2)"))
    weeks_before = Window.partitionBy("scope", "name", F.weekday("day")).orderBy("day").rowsBetween(-WEEKS, -1)
    judged = filled.withColumn("usual", F.sort_array(F.collect_list("gmv").over(weeks_before))).where(F.size("usual") == WEEKS)
    judged = judged.withColumns({"q1": _quantile(F.col("usual"), "0.25"), "q3": _quantile(F.col("usual"), "0.75")}).where("q1 > 0")
    reach = F.lit(Decimal(str(k))) * (F.col("q3") - F.col("q1"))
    flag = F.when(F.col("gmv") > F.col("q3") + reach, "high").when(F.col("gmv") < F.col("q1") - reach, "low")
    return judged.select("scope", "name", "day", "gmv", _quantile(F.col("usual"), "0.5").cast("double").alias("usual_gmv"),
                         flag.alias("flag")).where("flag IS NOT NULL").orderBy("scope", "name", "day")
